"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from quadro.llm import near_duplicates as N

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, k):
    w = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else ({tuple(w)} if w else set())


def groups(rows, k, percent=80):
    root = {d: d for d, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    sets = [(d, shingles(t, k)) for d, t in rows]
    for i, (a, x) in enumerate(sets):
        for b, y in sets[i + 1:]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return {d: (len(s), find(d)) for d, s in sets}


def made_up_texts():
    """Families of edited copies, exact copies, and odd texts, all made up."""
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for family in range(12):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice([6, 60, 300]))]
        for _ in range(9):
            copy = list(base)
            for _ in range(rnd.randrange(0, 1 + len(base) // 25)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), None, "", " \n\t", "one", "One", "one two", "é ñ", " ".join(vocabulary) * 3]
    return list(enumerate(texts))


def test_groups_equal_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component_id string")
    for k in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in N.near_duplicates(df, k).collect()}
        assert got == groups(rows, k)


def test_links_that_no_leader_has(spark):
    """A chain: each text is close to the next only, so the smallest id of a
    bucket does not link them all."""
    words = [f"v{i}" for i in range(260)]
    rows = [(i, " ".join(words[6 * i:6 * i + 120])) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in N.near_duplicates(df, 4).collect()}
    assert got == groups(rows, 4)


def test_many_short_texts_meet_in_small_blocks(spark, monkeypatch):
    """Short texts with a common beginning share buckets without being linked."""
    compare = N._block_links

    def bounded(percent, table):
        assert table.num_rows <= 200, table.num_rows
        return compare(percent, table)

    monkeypatch.setattr(N, "BLOCK_DOCS", 50, raising=False)
    monkeypatch.setattr(N, "_block_links", bounded)
    rows = [(i, f"dear reader of this {i // 2 if i < 40 else i}") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in N.near_duplicates(df, 4).collect()}
    assert got == groups(rows, 4)


def test_empty_table_and_missing_ids(spark):
    assert N.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "a b c d e f g"
    df = spark.createDataFrame([(None, text), (3, text), (3, text), (5, text)], "doc_id long, text string")
    got = sorted(((r.doc_id or -1, r.component_id, r.kept) for r in N.near_duplicates(df).collect()))
    assert got == [(-1, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]
    assert N.without_near_duplicates(df).count() == 3


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    b = np.concatenate([a[:800], rng.integers(0, 1 << 63, 200, dtype=np.uint64)])
    same = np.mean(N.signature(a) == N.signature(b))
    assert abs(same - 800 / 1200) < 0.15
