"""Web archives: round trips of made-up pages and damaged archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import tempfile

from quadro.llm import warc


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int, payload: bytes) -> bytes:
    return warc.member("response", f"urn:page:{page}", "http://a.example/", "2024-01-01T00:00:00Z", len(payload), sha1(payload), payload)


SCHEMA = "page_id long, url string, html string, record string, first long, sha1 string"


def table(spark, rows):
    """The last three columns share their names with some that the operator makes."""
    return spark.createDataFrame([(*r, "r", 0, "s") for r in rows], SCHEMA).repartition(4)


def test_pages_survive_the_round_trip(spark):
    rows = [(i, f"http://h{i}.example/ä b\r\nX: y", f"<p>é{i % 40}</p>" * (i % 9)) for i in range(300)]
    rows += [(1000 + i, None, "<hot>") for i in range(200)]
    rows += [(2000, "u", None), (2001, "u", ""), (2002, "u", "x\r\n\r\n" * 700_000), (5, rows[5][1], rows[5][2])]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    files = warc.write_archives(table(spark, rows), folder).collect()
    assert sum(f.records for f in files) == len(rows)
    got = warc.read_archives(spark, folder).collect()
    assert len(got) == len(rows) and all(r.intact for r in got)

    first: dict[str, int] = {}
    for page, _, html in rows:
        first[html or ""] = min(page, first.get(html or "", page))
    by_page = {int(r.record_id.rsplit(":", 1)[1]): r for r in got}
    for page, url, html in rows:
        r, payload = by_page[page], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), sha1(payload))
        assert (r.target_uri is None) == (url is None)
        if first[html or ""] == page:
            assert r.record_type == "response" and r.payload == payload and r.refers_to is None
        else:
            assert r.record_type == "revisit" and r.refers_to == f"urn:page:{first[html or '']}"


def test_archived_pages_of_nothing_and_of_pages_without_id(spark):
    assert warc.archived_pages(table(spark, [])).count() == 0
    got = warc.archived_pages(table(spark, [(None, None, "a"), (None, "u", "a"), (3, "u", "a"), (4, "u", "a")])).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got) == [
        (0, "response", None), (0, "response", None), (3, "response", None), (4, "revisit", 3)]


def test_each_record_is_a_gzip_member_read_in_pieces(monkeypatch):
    payloads = [random.Random(i).randbytes(i * 37) for i in range(60)]
    archive = b"".join(record(i, p) for i, p in enumerate(payloads))
    assert gzip.decompress(archive).count(b"WARC/1.1\r\n") == 60
    for chunk in (1, 19, 4096, 1 << 20):
        monkeypatch.setattr(warc, "CHUNK", chunk)
        rows = list(warc.read_records(io.BytesIO(archive)))
        assert [r["payload"] for r in rows] == payloads and all(r["intact"] for r in rows)


def test_damaged_records_are_marked_and_passed_over():
    """The archive is deliberately corrupted for the test."""
    good = [record(i, random.Random(i).randbytes(500)) for i in range(4)]
    torn = bytearray(good[1])
    torn[200:260] = bytes(60)
    rows = list(warc.read_records(io.BytesIO(good[0] + bytes(torn) + good[2] + good[3][:-40])))
    assert [r["intact"] for r in rows if r["record_id"] in ("urn:page:0", "urn:page:2")] == [True, True]
    assert not rows[-1]["intact"] and sum(r["intact"] for r in rows) == 2
    lying = warc.member("response", "urn:page:9", "u", "2024-01-01T00:00:00Z", 3, sha1(b"other"), b"abc")
    assert [r["intact"] for r in warc.read_records(io.BytesIO(lying))] == [False]
    assert list(warc.read_records(io.BytesIO(b""))) == []
