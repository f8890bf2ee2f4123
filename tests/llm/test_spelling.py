"""Spelling variants of small made-up vocabularies against all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from quadro.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(occurrences, min_length, min_count):
    n = {w: k for w, k in Counter(w for w in occurrences if w is not None and len(w) >= min_length).items() if k >= min_count}
    form, near = {}, {}
    for w in n:
        close = [v for v in n if one_apart(w, v)]
        near[w] = len(close)
        best = min(close, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, n[w], near[w], n.get(form[w])))
    return sorted(rows, key=repr)


def table(spark, occurrences):
    return spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int").repartition(3)


def test_variants_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    occurrences = []
    for _ in range(700):
        word = "".join(draw.choice("aabé\U0001F600") for _ in range(draw.randint(1, 7)))
        occurrences += [word] * draw.choice([1, 2, 3, 5, 9, 40])
    occurrences += ["aaaa"] * 3000 + [None] * 5 + [""] * 9
    got = spelling.spelling_variants(table(spark, occurrences), min_length=3, min_count=2).collect()
    assert sorted(map(tuple, got), key=repr) == expected(occurrences, 3, 2)
    assert any(r.root != (r.form or r.word) for r in got)


def test_very_long_words_and_no_words(spark):
    long = "ab" * 100_000
    words = [long] * 3 + [long + "b"] * 7 + [long[:50_000] + long[50_001:]] * 3
    got = {len(r.word): r for r in spelling.spelling_variants(table(spark, words)).collect()}
    assert [got[k].n_near for k in sorted(got)] == [1, 2, 1]
    assert got[len(long)].form == long + "b" and got[len(long) - 1].form is None
    assert spelling.spelling_variants(table(spark, [])).count() == 0


def test_shared_nodes_have_one_number():
    """Equal prefixes and suffixes have equal numbers in any company of words."""
    word, _, before, after, kind = spelling.node_pairs(["banana", "bandana", "x"])
    cuts = {(w, b, a) for w, b, a, k in zip(word, before, after, kind) if k == spelling.CUT}
    alone = spelling.node_pairs(["bandana"])
    left_out = {(b, a) for b, a, k in zip(*alone[2:]) if k == spelling.LETTER}
    assert len({(b, a) for w, b, a in cuts if w == 0} & left_out) == 1
    assert len(np.unique(before[word == 0])) == 7


def test_no_vocabulary_is_broadcast(spark):
    """A small vocabulary has many pairs of nodes, which the driver can't hold."""
    words = spark.createDataFrame([(1, "planet", 5), (2, "planets", 3)], "id long, word string, n long")
    near = spelling.near_words(words)
    assert near.count() == 2
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    whole = spelling.spelling_variants(table(spark, ["planet"] * 7 + ["planets"] * 3))
    assert whole.count() == 2
    assert "Broadcast" not in whole._jdf.queryExecution().executedPlan().toString()
