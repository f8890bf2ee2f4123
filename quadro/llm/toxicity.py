"""Toxicity by a weighted lexicon.

Texts are folded first: compatibility forms, look-alike letters of other
scripts and digits that stand for letters become plain lower-case letters. An
Aho-Corasick automaton then finds all word beginnings of the lexicon in one
pass. Exception phrases cancel the entries inside them. The sum of weights is
set against the length of the text and mapped to a probability.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.words import slices
from quadro.sources.scratch import save

STEM_CHARS = range(3, 13)
TRAINING_ROWS = 8000       # labelled documents the lexicon is learned from at most
MIN_TOXIC_DOCS = 4
MIN_WEIGHT = 3.0           # log-odds of an entry: 20 times likelier in toxic texts

#: Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
    "@": "a", "$": "s",
}


class _Fold(dict):
    """Translation table that learns each character once: letters and marks
    stay, look-alikes are replaced, everything else separates words."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = out = LOOKALIKES.get(c) or (c if c.isalpha() or unicodedata.combining(c) else " ")
        return out


_FOLD = _Fold()


def fold(text: str | None) -> str:
    """Words of plain letters, each with one separator or more before it."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return " " + text.lower().translate(_FOLD) + " "


@dataclass
class Lexicon:
    """`weights` of word beginnings; `exceptions` are whole phrases in which
    entries do not count; `curve` maps log(1 + sum), log(1 + words) and 1 to
    log-odds."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    curve: tuple[float, float, float] = (2.0, -0.3, -3.0)
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            a = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                a.add_word(" " + fold(stem).strip(), (len(fold(stem).strip()) + 1, weight))
            for phrase in self.exceptions:
                words = " " + " ".join(fold(phrase).split()) + " "
                a.add_word(words, (len(words), 0.0))
            if len(a):
                a.make_automaton()
            self._automaton = a
        return self._automaton

    def total(self, folded: str) -> float:
        """Sum of the weights of all entries outside exception phrases."""
        if not len(self.automaton()):
            return 0.0
        hits = [(end - size + 1, end, weight) for end, (size, weight) in self.automaton().iter(folded)]
        spared = sorted((start, end) for start, end, weight in hits if not weight)
        starts, reach = [a for a, _ in spared], [-1, *accumulate((b for _, b in spared), max)]
        return sum(w for start, end, w in hits if w and reach[bisect_right(starts, start)] < end)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each text being toxic."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ np.array(self.curve), -30, 30)))

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        rows = [(self.total(f), len(f.split())) for f in map(fold, texts)]
        x = np.log1p(np.array(rows, float).reshape(-1, 2))
        return np.column_stack([x, np.ones(len(x))])


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents per word beginning and per whole word; the
    latter end in a space."""
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = set()
            for word in set(fold(text).split()):
                found.update(word[:k] for k in STEM_CHARS if k <= len(word))
                found.add(word + " ")
            (toxic if label else clean).update(found)
        stems = list(toxic.keys() | clean.keys())
        yield pa.record_batch([pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()),
                               pa.array([clean[s] for s in stems], pa.int64())], ["stem", "toxic", "clean"])


def _select(rows: list, toxic_docs: int, clean_docs: int) -> dict[str, float]:
    """Of nested beginnings, the longest that still has (nearly) all toxic
    documents of the shorter ones, and nothing that such an entry covers."""
    weight = {r.stem: float(np.log((r.toxic + 0.5) / (toxic_docs + 1) / ((r.clean + 0.5) / (clean_docs + 1)))) for r in rows}
    count = {r.stem: r.toxic for r in rows}
    longer: dict[str, int] = {}
    for s, n in count.items():
        longer[s[:-1]] = max(longer.get(s[:-1], 0), n)
    kept: dict[str, float] = {}
    for s in sorted(count, key=len):
        if longer.get(s, 0) < 0.95 * count[s] and not any(s[:k] in kept for k in range(1, len(s))):
            kept[s] = weight[s]
    return kept


def _clean_words(counts: DataFrame, entries: Iterable[str], toxic_docs: int, clean_docs: int) -> tuple[str, ...]:
    """Whole words that begin like an entry, but that clean texts use at least
    as often as toxic ones."""
    stems = counts.sparkSession.createDataFrame([(s,) for s in entries], "entry string")
    begins = F.transform(F.sequence(F.lit(STEM_CHARS.start), F.lit(STEM_CHARS.stop - 1)), lambda k: F.substring("stem", F.lit(1), k))
    words = (counts.filter(F.col("stem").endswith(" ") & (F.col("clean") > 0)
                           & (F.col("clean") * toxic_docs >= F.col("toxic") * clean_docs))
             .select("stem", F.explode(begins).alias("entry")))
    return tuple(sorted(r.stem.strip() for r in words.join(F.broadcast(stems), "entry").select("stem").distinct().collect()))


def train(documents: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = (), rows: int = TRAINING_ROWS) -> Lexicon:
    """Learns lexicon, exceptions and curve from at most `rows` documents of
    `labels` (doc_id, toxic 0 or 1). Whole words that clean texts use although
    they begin like an entry become exceptions beside those given."""
    chosen = (labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    toxic_docs, all_docs = chosen.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    clean_docs = all_docs - toxic_docs
    if not toxic_docs or not clean_docs:
        return Lexicon({}, exceptions)
    counts = save(sample.mapInArrow(_stem_counts, "stem string, toxic long, clean long")
                  .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "stems")
    odds = F.log((F.col("toxic") + 0.5) / (toxic_docs + 1) / ((F.col("clean") + 0.5) / (clean_docs + 1)))
    telling = counts.filter(~F.col("stem").endswith(" ") & (F.col("toxic") >= MIN_TOXIC_DOCS) & (odds >= MIN_WEIGHT))
    weights = _select(telling.collect(), toxic_docs, clean_docs)
    exceptions = (*exceptions, *_clean_words(counts, weights, toxic_docs, clean_docs))
    lexicon = Lexicon(weights, exceptions)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = lexicon.evidence(batch.column(0).to_pylist())
            yield pa.record_batch([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column(1)], ["sum", "words", "toxic"])

    found = sample.mapInArrow(evidence, "sum double, words double, toxic int").toPandas().sort_values(["sum", "words"])
    x = np.column_stack([found["sum"], found["words"], np.ones(len(found))])
    return Lexicon(lexicon.weights, exceptions, _curve(x, found["toxic"].to_numpy()))


def _curve(x: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, lightly regularised."""
    b, pull = np.zeros(3), np.array([0.1, 0.1, 1e-3])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pull)
        b += np.clip(np.linalg.solve(hessian, x.T @ (label - p) - pull * b), -2, 2)
    return tuple(float(v) for v in b)


def score(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) for every row of `documents` (doc_id, text); NULL
    counts as empty. Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                yield pa.record_batch([part.column(0), pa.array(lexicon.score(part.column(1).to_pylist()))],
                                      ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """One in five documents, which training leaves out."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every document, with a lexicon
    learned from the labels that are not held out."""
    lexicon = train(documents, labels.filter(~held_out()))
    return (score(documents, lexicon)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
