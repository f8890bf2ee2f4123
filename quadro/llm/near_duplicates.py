"""Near-duplicate documents by min-max hashing.

Each document becomes the set of its word shingles. Under every random
permutation both the smallest and the largest value are kept, so half the
permutations give a signature of the same length as plain MinHash, with
lower variance. Bands of the signature put similar documents into common
buckets; links are then confirmed on the full shingle sets.

No bucket is expanded into rows of pairs. Documents with equal sets are
merged first, then the members of each bucket are compared with one member
that leads it, which connects a group of near copies in linear work. Only
buckets whose members are still not all connected are looked at again: their
documents meet in blocks of bounded size, where matrix products give the
intersection sizes of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm import words as W
from quadro.operators.components import connected_components
from quadro.sources.scratch import save

PERMUTATIONS = 64      # each gives a minimum and a maximum: 128 signature values
BAND_ROWS = 4          # 32 bands; a pair at similarity 0.8 is missed once in 20 million
BLOCK_SHINGLES = 250_000   # shingles of the documents in one block, about
BLOCK_DOCS = 2000      # documents in one block, about; two blocks meet in a matrix of documents by documents
_BLOCK = 8192
_TOKENS = 4096
_draw = np.random.default_rng(9)
_FACTOR = _draw.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _draw.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: runs of `size` words
    with A-Z lower-cased; a shorter text is one shingle, a text without
    words has none."""
    for lo, hi in W.slices(texts):
        words = W.split(texts.slice(lo, hi - lo), fold_case=True)
        hashes, _ = words.windows(size)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= size:
                yield np.unique(hashes[a:b - size + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in words.hash[a:b]:
                    whole = W.mix(np.array([whole ^ h]))[0]
                yield np.array([whole])
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minima, then maxima, of a non-empty set under every permutation."""
    low, high = None, None
    for i in range(0, len(shingles), _BLOCK):
        values = shingles[i:i + _BLOCK, None] * _FACTOR + _SHIFT
        lo, hi = values.min(axis=0), values.max(axis=0)
        low, high = (lo, hi) if low is None else (np.minimum(low, lo), np.maximum(high, hi))
    return np.concatenate([low, high])


def bands(sig: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band. A band takes its minima and its maxima
    from different permutations."""
    low, high = sig[:PERMUTATIONS], np.roll(sig[PERMUTATIONS:], BAND_ROWS // 2)
    half = BAND_ROWS // 2
    rows = np.concatenate([low.reshape(-1, half), high.reshape(-1, half)], axis=1)
    key = np.arange(len(rows), dtype=np.uint64)
    for column in rows.T:
        key = W.mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def _fingerprints(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, keys = [], [], []
        for s in shingle_sets(batch.column(1), size):
            counts.append(len(s))
            digests.append(W.mix(s).sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(s).tobytes())
            keys.append(bands(signature(s)).view(np.int64) if len(s) else np.zeros(0, np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        values = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                               pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                              ["doc_id", "n_shingles", "digest", "bands"])


def _sets(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in W.slices(batch.column(1)):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1).slice(lo, hi - lo), size)]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.record_batch([batch.column(0).slice(lo, hi - lo),
                                   pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))],
                                  ["doc_id", "shingles"])


def _block_links(percent: int, table: pa.Table) -> pa.Table:
    """Links across components among the documents of one group.

    Intersection sizes of all pairs at once are the product of the document
    by shingle matrix with its transpose, summed over slices of shingles.
    Each link found joins its two components, so at most one row leaves per
    pair of components."""
    ids = table["doc_id"].to_numpy()
    component = table["component"].to_numpy()
    lists = table["shingles"].combine_chunks()
    size = np.diff(np.asarray(lists.offsets)).astype(np.float32)
    owner = np.repeat(np.arange(len(ids)), size.astype(np.int64))
    _, token, shared = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    rank = np.where(shared > 1, np.cumsum(shared > 1) - 1, -1)[token]
    order = np.argsort(rank, kind="stable")
    order = order[np.searchsorted(rank[order], 0):]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for lo in range(0, int(rank.max(initial=-1)) + 1, _TOKENS):
        part = order[np.searchsorted(rank[order], lo):np.searchsorted(rank[order], lo + _TOKENS)]
        seen = np.zeros((len(ids), _TOKENS), np.float32)
        seen[owner[part], rank[part] - lo] = 1
        common += seen @ seen.T
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    a, b = np.nonzero(np.triu(linked & (component[:, None] != component[None, :]), 1))
    _, one = np.unique(np.stack([component[a], component[b]]), axis=1, return_index=True)
    return pa.table({"src": ids[a[one]], "dst": ids[b[one]]})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * common >= percent * (F.size("x") + F.size("y") - common))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document of `docs` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links) and kept, true
    for the document that stands for its component.

    Two documents are linked when their shingle sets share at least
    `percent` hundredths of their union. Documents without words are linked
    with nothing. Repeated rows give equal rows; a row without doc_id is
    kept and has no component. Other columns are ignored."""
    slim = docs.select(F.col("doc_id").cast("long"), "text")
    prints = save(slim.mapInArrow(partial(_fingerprints, shingle_words),
                                  "doc_id long, n_shingles long, digest binary, bands array<long>"), "prints")
    distinct = save(prints.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
                    .groupBy("digest", "n_shingles").agg(F.min(F.struct("doc_id", "bands")).alias("m"))
                    .select("digest", "n_shingles", "m.doc_id", "m.bands"), "distinct")
    groups = _components(slim, distinct, shingle_words, percent)
    classes = save(distinct.select("digest", "n_shingles", F.col("doc_id").alias("node")).join(groups, "node", "left")
                   .select("digest", "n_shingles", F.coalesce("component", "node").alias("component_id")), "classes")
    return (prints.drop("bands").join(classes, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of near copies; documents
    without words all stay, and so do repeated rows of a document that stays."""
    groups = near_duplicates(docs, shingle_words, percent)
    copies = save(groups.filter(~F.col("kept")).select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def _components(docs: DataFrame, distinct: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) of the linked documents among those in `distinct`."""
    entries = distinct.select(F.explode("bands").alias("key"), "doc_id", "n_shingles")
    leaders = save(entries.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("leader"),
                                              F.count("*").alias("members")).filter("members > 1"), "leaders")
    buckets = save(entries.join(leaders.select("key", "leader"), "key"), "buckets")
    wanted = save(buckets.select("doc_id").distinct(), "wanted")
    sets = save(docs.join(wanted, "doc_id", "left_semi")
                .mapInArrow(partial(_sets, size), "doc_id long, shingles array<long>"), "sets")

    a, b = F.col("n_shingles"), F.col("leader.n_shingles")
    stars = (buckets.filter((F.col("doc_id") != F.col("leader.doc_id"))
                            & (100 * F.least(a, b) >= percent * F.greatest(a, b)))
             .select(F.col("doc_id").alias("a"), F.col("leader.doc_id").alias("b")).distinct())
    links = save(_confirmed(stars, sets, percent), "links")
    groups = save(connected_components(links), "groups")

    # Buckets whose members are not all connected yet may hide links between
    # two members other than the leader. Overlapping buckets form a family,
    # whose members are compared in blocks.
    labelled = save(buckets.join(groups, buckets.doc_id == groups.node, "left")
                    .select("key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")), "labelled")
    mixed = save(labelled.groupBy("key").agg(F.min("doc_id").alias("head"), F.min("component").alias("lo"),
                                             F.max("component").alias("hi")).filter("lo < hi").select("key", "head"), "mixed")
    open_ = save(labelled.join(mixed, "key"), "open")
    family = connected_components(open_.select(F.col("doc_id").alias("src"), F.col("head").alias("dst")))
    members = save(open_.select("doc_id", "n_shingles", "component").distinct()
                   .join(family.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id"), "members")
    sizes = members.groupBy("family").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS))
                                          .cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = (members.join(save(sizes, "sizes"), "family").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    more = (placed.join(sets, "doc_id").select("family", "low", "high", "doc_id", "component", "shingles")
            .groupBy("family", "low", "high").applyInArrow(lambda block: _block_links(percent, block), "src long, dst long"))
    return connected_components(links.unionByName(more))
