"""Document quality: fixed rules and a trained classifier.

The classifier is a logistic regression over hashed words, word pairs and
character 4-grams, trained on labelled documents and calibrated on some that
it has not seen. It rejects documents below a fixed probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm import words as W

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

BUCKETS = 1 << 17
TRAINING_ROWS = 2000       # labelled documents used at most, chosen by a hash of their ids
MIN_PROBABILITY = 0.2      # of good quality; below it a document is rejected
_STEPS = 60
_RATE = 0.5


def _repeated(words: W.Words) -> np.ndarray:
    """Per text, the words in windows that occur twice or more in it."""
    n = len(words.hash)
    hashes, inside = words.windows(REPEAT_WINDOW)
    at = np.flatnonzero(inside)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    keyed = W.mix(hashes[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.subtract.at(cover, at[twice] + REPEAT_WINDOW, 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return covered[words.first[1:]] - covered[words.first[:-1]]


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.encode().split(b"\n") if x.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every
    text; NULL counts as empty."""
    columns: dict[str, list] = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    for lo, hi in W.slices(texts):
        part = texts.slice(lo, hi - lo)
        words = W.split(part, fold_case=False)

        def per_text(flags: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags)])
            return total[words.text_start[1:]] - total[words.text_start[:-1]]

        columns["n_words"].append(np.diff(words.first))
        columns["word_chars"].append(per_text(~W.SPACE[words.data] & ((words.data & 0xC0) != 0x80)))
        columns["n_symbols"].append(per_text(_IS_SYMBOL[words.data]))
        columns["n_dup_lines"].append(np.array([_repeated_lines(t or "") for t in part.to_pylist()], np.int64))
        columns["n_repeat_words"].append(_repeated(words))
    return {k: np.concatenate(v).astype(np.int64) if v else np.zeros(0, np.int64) for k, v in columns.items()}


_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
_SHIFT = np.uint64(64 - 17)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts: bucket numbers, and where each text's begin.
    A text's n-grams of all kinds follow each other."""
    for lo, hi in W.slices(texts):
        words = W.split(texts.slice(lo, hi - lo), fold_case=True)
        data = words.data.astype(np.uint64)
        text_words = np.repeat(np.arange(hi - lo), np.diff(words.first))
        text_bytes = np.repeat(np.arange(hi - lo), np.diff(words.text_start))
        pairs, inside = words.windows(2)
        grams = np.zeros(max(len(data) - 3, 0), np.uint64)
        for i in range(4):
            grams = (grams << np.uint64(8)) | data[i:i + len(grams)]
        whole = text_bytes[:len(grams)] == text_bytes[3:] if len(grams) else np.zeros(0, bool)
        bucket = np.concatenate([words.hash >> _SHIFT, W.mix(pairs[inside] + np.uint64(1)) >> _SHIFT,
                                 W.mix(grams[whole] + np.uint64(1 << 40)) >> _SHIFT]).astype(np.int32)
        owner = np.concatenate([text_words, text_words[inside], text_bytes[:len(grams)][whole]])
        order = np.argsort(owner, kind="stable")
        yield bucket[order], np.searchsorted(owner[order], np.arange(hi - lo + 1))


def _sums(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[start[1:]] - total[start[:-1]]


@dataclass
class Classifier:
    """Weights per bucket; a text's score is their mean over its n-grams,
    and `slope` and `offset` turn the score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Of each text being good."""
        scores = [_sums(self.weights[b], s) / np.maximum(np.diff(s), 1) for b, s in features(texts)]
        return _sigmoid(self.slope * np.concatenate(scores) + self.offset) if scores else np.zeros(0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best maps scores to
    labels, by Newton steps with a weak pull towards zero."""
    x = np.stack([score, np.ones(len(score))], axis=1)
    b = np.zeros(2)
    for _ in range(30):
        p = _sigmoid(x @ b)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-6])
        b += np.clip(np.linalg.solve(hessian, x.T @ (label - p) - np.array([1e-3, 1e-6]) * b), -5, 5)
    return float(b[0]), float(b[1])


def fit(texts: pa.Array, good: np.ndarray) -> Classifier:
    """Trains on four fifths of the rows and calibrates on the rest. Without
    labels of both kinds every text gets the share of good ones, or 1 if
    there are no labels."""
    if not 0 < good.sum() < len(good) or len(good) < 10:
        rate = (good.sum() + 1) / (len(good) + 1)
        return Classifier(np.zeros(BUCKETS, np.float32), 0.0, float(np.log(rate / max(1 - rate, 1e-9))))
    parts, starts, base = [], [np.zeros(1, np.int64)], 0
    for b, s in features(texts):
        parts.append(b)
        starts.append(s[1:] + base)
        base += len(b)
    bucket, start = np.concatenate(parts), np.concatenate(starts)
    length = np.maximum(np.diff(start), 1)
    held = np.arange(len(good)) % 5 == 0
    # Both classes weigh the same in training.
    weight = np.where(good == 1, 0.5 / max(good[~held].mean(), 1e-6), 0.5 / max(1 - good[~held].mean(), 1e-6)) * ~held
    weights, squares, bias = np.zeros(BUCKETS), np.full(BUCKETS, 1e-12), 0.0
    for _ in range(_STEPS):
        error = (_sigmoid(_sums(weights[bucket], start) / length + bias) - good) * weight / len(good)
        gradient = np.bincount(bucket, np.repeat(error / length, np.diff(start)), BUCKETS)
        squares += gradient ** 2
        weights -= _RATE * gradient / np.sqrt(squares)
        bias -= error.sum()
    score = _sums(weights[bucket], start) / length
    return Classifier(weights.astype(np.float32), *calibrate(score[held], good[held]))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """Fits the classifier on at most `rows` labelled documents. `labels`
    has doc_id and quality (1 good, 0 bad); other values are left out."""
    chosen = (labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    table = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select(F.xxhash64("doc_id").alias("order"), "text", "quality").toArrow().sort_by("order"))
    return fit(table["text"].combine_chunks(), table["quality"].to_numpy())


SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, probability double, kept boolean")


def assess(documents: DataFrame, classifier: Classifier, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The measures of every row of `documents` (doc_id, text), whether the
    fixed rules fail it (under MIN_WORDS words, or over MAX_REPEAT_PERCENT of
    its words in repeated windows), its probability of being good, and
    whether it is kept: not failed and probable enough. NULL counts as an
    empty text, which fails. Other columns are ignored."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            m = measures(texts)
            failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
            p = classifier.probability(texts)
            yield pa.record_batch([batch.column(0), *map(pa.array, (*m.values(), failed, p, ~failed & (p >= min_probability)))],
                                  ["doc_id", *m, "base_failed", "probability", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {SCHEMA}")


def good_documents(documents: DataFrame, classifier: Classifier, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The rows of `documents` that are kept, with all their columns."""
    names = documents.columns
    at = names.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = measures(batch.column(at))
            failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
            yield batch.filter(pa.array(~failed & (classifier.probability(batch.column(at)) >= min_probability)))

    return documents.mapInArrow(keep, documents.schema)
