"""The whole corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline

QUESTION = "Anna buys 3 kg of apples and 5 kg of pears at the market, then gives away 2 kg. How many kg does she keep?"


def _prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(words)) + "."


def test_stages_take_effect_one_after_the_other(spark, tmp_path):
    good = {i: _prose(i) for i in range(1, 61)}
    copies = {100 + i: good[i] + " end" for i in range(1, 11)}
    leaks = {200: f"{_prose(200)} {QUESTION} {_prose(201)}", 201: f"{_prose(202)} {QUESTION.replace('3', '7')} {_prose(203)}"}
    junk = {300 + i: "buy now" for i in range(10)} | {310: None, 311: ""}
    rows = [(i, text, "en", "web" if i % 2 else "books", len(text or "")) for i, text in (good | copies | leaks | junk).items()]
    tables = {
        "documents": spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": spark.createDataFrame([(1, QUESTION)], "item_id long, text string"),
        "labels": spark.createDataFrame([(i, int(i < 300), 0) for i in (*good, *junk)], "doc_id long, quality int, toxic int")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*tables["documents"].columns, "shard", "slot"]
    got = got.collect()
    assert {r.doc_id for r in got} <= set(good)
    assert len({r.doc_id for r in got}) > 40
    assert all(r.text == good[r.doc_id] for r in got)
    assert {r.shard for r in got} == set(range(8))
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
