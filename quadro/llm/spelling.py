"""Groups of words that differ by single letters, over a whole vocabulary.

Every word is a path from the root of a trie and, read backwards, of a second
one. A node's number is its parent's number plus the letter's value times a
power of its depth, so all tasks number both tries alike without sharing them.
A pair (node before a place, node after it) stands for a word with a place
left open. Two words differ by one replaced letter when they share such a
pair around one letter each, and by one inserted letter when the pair around a
letter of the longer word is a cut through the shorter one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.words import mix
from quadro.sources.scratch import save

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: What a pair of nodes stands for: a cut between two letters, or a letter left
#: out, which may repeat the letter before it.
CUT, LETTER, REPEATED_LETTER = 0, 1, 2


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of trie nodes of the words: index of the word, place in it,
    number of the node before, number of the node after, and kind."""
    size = np.array([len(w) for w in words], np.int64)
    end = np.cumsum(size)
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), size)
    at = np.arange(len(letters)) - np.repeat(end - size, size)
    power = np.cumprod(np.full(int(size.max(initial=0)) + 1, _BASE))
    value = mix(letters + np.uint64(1))

    def sums(depth: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * power[depth])])

    forward, backward = sums(at), sums(size[word] - 1 - at)
    first = np.repeat(end - size, size)
    letter = np.arange(len(letters))
    before = forward[letter] - forward[first]
    after = backward[end[word]] - backward[letter + 1]
    repeated = np.zeros(len(letters), bool)
    repeated[1:] = (letters[1:] == letters[:-1]) & (at[1:] > 0)
    none = np.zeros(len(words), np.uint64)
    whole = forward[end] - forward[end - size]
    return (np.concatenate([word, word, np.arange(len(words))]),
            np.concatenate([at, at, size]),
            np.concatenate([before, before, whole]),
            np.concatenate([after, after + value * power[size[word] - 1 - at], none]),
            np.concatenate([np.where(repeated, REPEATED_LETTER, LETTER), np.full(len(letters) + len(words), CUT)]))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word, at, before, after, kind = node_pairs(batch.column(1).to_pylist())
        yield pa.record_batch([batch.column(0).take(pa.array(word)), pa.array(at.astype(np.int32)),
                               pa.array(before.view(np.int64)), pa.array(after.view(np.int64)), pa.array(kind.astype(np.int8))],
                              ["id", "at", "before", "after", "kind"])


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of `words` (id, word, n), all distinct, that differ by
    exactly one inserted, deleted or replaced code point: word, n, near, near_n.

    A pair of nodes is shared by at most one word per letter of the alphabet
    and one shorter word. Each two words meet once: a letter that repeats the
    one before it is left out only to be replaced. Equal numbers of different
    nodes merely add candidates, which the last step drops.

    All joins are merge joins: the planner takes the pairs to be as few as the
    words, and a vocabulary to be as small as its compressed files, and would
    collect them on the driver to broadcast them."""
    pairs = words.select("id", "word").mapInArrow(_pairs, "id long, at int, before long, after long, kind byte")
    one, other = pairs.filter(F.col("kind") != CUT).alias("one"), pairs.alias("other")
    replaced = (F.col("other.kind") != CUT) & (F.col("one.id") < F.col("other.id"))
    inserted = (F.col("other.kind") == CUT) & (F.col("one.kind") == LETTER)
    found = one.join(other.hint("merge"), ["before", "after"]).filter(replaced | inserted).select(
        F.col("one.id").alias("id"), F.col("other.id").alias("near_id"), F.col("one.at").alias("at"))

    def without_letter(word: str) -> Column:
        return F.concat(F.substring(word, F.lit(1), F.col("at")), F.substring(word, F.col("at") + 2, F.char_length(word)))

    both = (found.join(words.hint("merge"), "id")
            .join(words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near_id")
            .filter(without_letter("word").isin(F.col("near"), without_letter("near"))))
    sides = F.array(F.struct("word", "n", "near", "near_n"),
                    F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                             F.col("n").alias("near_n")))
    return both.select(F.inline(sides))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of forms. Every pass doubles the
    part of the chains that is followed. Counts at least double along a chain,
    so chains are short and never closed."""
    roots = save(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = save(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "roots")
        if step.filter("moved").isEmpty():
            return roots
        roots = step.drop("moved")


def spelling_variants(occurrences: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Likely right spellings of the column `word` of `occurrences`, one row
    per occurrence: a row for each distinct word of at least `min_length` code
    points and `min_count` occurrences.

    n counts the word, n_near the words one code point away. form is the most
    frequent of those (ties: the smallest in code-point order) if it occurs at
    least twice as often, with form_n occurrences; else both are NULL. root is
    reached from the word by following forms to the last. NULL words are left
    out, an empty table gives no rows, and other columns are ignored."""
    counts = (occurrences.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
              .filter(F.col("n") >= min_count))
    words = save(counts.withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= 2 * F.col("n")
    known = save(words.drop("id").join(near.hint("merge"), "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    return known.join(_roots(known.filter("form IS NOT NULL")).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
