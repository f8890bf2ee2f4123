"""Sources and sinks: registry CSV shards, ZIP members, snapshot choice and
versioned writes, each in a fresh temporary folder."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest

from quadro.plans import build
from quadro.sources import archives
from quadro.sources import files as S

# Made-up rows: Latin-1 text, a ';' inside quotes, doubled quotes, a
# trailing backslash, a newline inside quotes and an empty field.
TRICKY = [
    ["00000001", "SÃO JOÃO; LTDA", "2062", "49", "1000,50", "01", ""],
    ["00000002", 'ACME "BRASIL" S.A.', "2062", "49", "0,00", "03", "x\\"],
    ["00000003", "LINHA\nDUPLA", "", "", "", "", ""],
]


def _csv_text(rows) -> str:
    def field(v):
        return '"' + v.replace('"', '""') + '"'
    return "".join(";".join(field(v) for v in r) + "\n" for r in rows)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-sources-", dir="/tmp")


def test_registry_csv_keeps_every_field(spark, scratch):
    os.makedirs(f"{scratch}/shard0")
    with open(f"{scratch}/shard0/K3241.K03200Y0.D40608.EMPRECSV", "w", encoding="ISO-8859-1") as f:
        f.write(_csv_text(TRICKY))
    got = S.scan_registry_csv(spark, scratch, "empresas", S.FILE_PATTERNS["empresas"]).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in TRICKY)


def _land(folder, members, encoding="ISO-8859-1"):
    """One archive per (member name, rows)."""
    os.makedirs(folder, exist_ok=True)
    for i, (name, rows) in enumerate(members):
        with zipfile.ZipFile(f"{folder}/Part{i}.zip", "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr(name, _csv_text(rows).encode(encoding))


def test_members_are_dealt_to_tables_and_read_exactly(spark, scratch):
    rows = TRICKY + [["00000004", " edge \r\n spaces ", "\r", "'", "\\;", '""', "\t "]]
    _land(scratch, [("K3241.K03200Y0.D40608.EMPRECSV", rows), ("K3241.K03200Y1.D40608.EMPRECSV", rows),
                    ("K3241.K03200Y2.D40608.EMPRECSV", []), ("F.K03200$Z.D40608.PAISCSV", [["105", "BRASIL"]]),
                    ("readme.txt", [["x"]])])
    with pytest.warns(UserWarning, match="found 5 archives"):
        members = archives.archive_members(spark, scratch)
    assert {r.member for r in members.filter("tabela IS NULL").collect()} == {"readme.txt"}
    got = archives.scan_members(members, "empresas").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, rows * 2))
    assert [tuple(r) for r in archives.scan_members(members, "pais").collect()] == [("105", "BRASIL")]
    assert archives.scan_members(members, "socios").count() == 0


def test_a_row_larger_than_a_block_is_read(spark, scratch):
    """Blocks are small, as many are read ahead; rows may be of any size."""
    assert archives.BLOCK_BYTES * 32 <= 64 << 20
    rows = [[str(i), "x" * (20_000_000 if i == 40_000 else 50)] for i in range(40_010)]
    _land(scratch, [("K.PAISCSV", rows)])
    members = archives.archive_members(spark, scratch, expected=None)
    got = archives.scan_members(members, "pais").selectExpr("codigo", "length(descricao) AS n").collect()
    assert [(r.codigo, r.n) for r in got] == [(c, len(d)) for c, d in rows]


def test_import_takes_the_newest_snapshot_and_replaces_the_last(spark, scratch):
    site = ["00000001", "0001", "91", "1", "LOJA"] + [""] * 25
    partner = ["00000001", "2", "ANA", "***000001**", "49"] + [""] * 6
    for month, names in (("2024-05", ["OLD", "OLDER"]), ("2024-06", ["SÃO JOÃO; \n \"X\""])):
        _land(f"{scratch}/in/{month}", [
            ("K.EMPRECSV", [["00000001", n, "2062", "49", "1,50", "01", ""] for n in names]), ("K.ESTABELE", [site]),
            ("K.SOCIOCSV", [partner, partner]), ("K.SIMPLES.CSV.D40608", []), ("K.CNAECSV", [["0111301", "Arroz"]])])
    for _ in range(2):
        with pytest.warns(UserWarning, match="expected 37"):
            got = build.published_import(spark, f"{scratch}/in", f"{scratch}/out").collect()
        counts = {r.table_name: (r.rows, r.caracteres) for r in got}
        assert len(got) == 10 and counts["empresas"] == (1, 8 + 15 + 4 + 2 + 2)
        assert counts["estabelecimentos"] == (1, 8 + 4 + 2 + 1 + 4) and counts["socios"] == (2, 2 * 25)
        assert counts["simples"] == (0, 0) and counts["cnae"] == (1, 12) and counts["pais"] == (0, 0)
        company = S.read_table(spark, f"{scratch}/out", "empresas").collect()
        assert [(r.razao_social, str(r.capital_social)) for r in company] == [('SÃO JOÃO; \n "X"', "1.50")]
        assert {r.cnpj for r in S.read_table(spark, f"{scratch}/out", "socios").collect()} == {"00000001000191"}


def test_latest_snapshot_is_the_greatest_dated_folder(spark, scratch):
    for name in ("2024-05", "2024-06", "x-2099", "2023-12"):
        os.makedirs(f"{scratch}/{name}/shard0")
        with open(f"{scratch}/{name}/shard0/K3241.K03200Y0.D40608.EMPRECSV", "w", encoding="ISO-8859-1") as f:
            f.write(_csv_text(TRICKY[:1]))
    assert S.latest_snapshot(spark, scratch).endswith("/2024-06")


def test_writes_are_new_versions(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    p1 = S.write_table(df, scratch, "t")
    p2 = S.write_table(df, scratch, "t")
    assert p1 != p2
    assert spark.read.parquet(p1).count() == 1 and spark.read.parquet(p2).count() == 1


def test_code_table_and_latest_snapshot_scan(spark, scratch):
    for name in ("2024-05", "2024-06"):
        os.makedirs(f"{scratch}/{name}/shard0")
        with open(f"{scratch}/{name}/shard0/F.K03200$W.SIMPLES.CSV.D40608", "w", encoding="ISO-8859-1") as f:
            f.write(_csv_text([[name[-2:] + "000000", "S", "", "", "N", "", ""]]))
        with open(f"{scratch}/{name}/shard0/F.K03200$W.K3241.D40608.MUNICCSV", "w", encoding="ISO-8859-1") as f:
            f.write(_csv_text([["0001", "SÃO PAULO"], ["0002", ""]]))
    rows = S.scan_latest_snapshot(spark, scratch, "simples").collect()
    assert [r.cnpj_basico for r in rows] == ["06000000"]
    codes = S.scan_code_table(spark, f"{scratch}/2024-06", "municipio").orderBy("codigo").collect()
    assert [tuple(r) for r in codes] == [("0001", "SÃO PAULO"), ("0002", "")]


def test_only_saved_tables_are_discarded(spark, tmp_path):
    from quadro.sources.scratch import discard, save
    spark.range(3).write.parquet(f"{tmp_path}/own")
    kept, saved = spark.read.parquet(f"{tmp_path}/own"), save(spark.range(5), "numbers")
    folder = saved.inputFiles()[0].removeprefix("file:").replace("///", "/").rsplit("/", 1)[0]
    assert saved.count() == 5 and os.path.isdir(folder)
    discard(saved)
    discard(kept)
    assert not os.path.exists(folder) and kept.count() == 3
