"""Mixing sources to target weights by balanced sampling.

A source whose target is r times its size gives every document floor(r)
whole copies and one more with probability r - floor(r). Which documents get
the extra copy is decided by the cube method: inclusion probabilities move
along directions that leave both the tokens and the number of documents
unchanged, until each is 0 or 1. Blocks of documents do this in parallel;
the two or so left undecided in each block meet in the next pass, and the
last few of a source form a small problem that is solved by enumeration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.sources.scratch import save

BLOCK_DOCS = 20_000
LANDING_DOCS = 12
WORDS = r"[^\x20\x09-\x0D]+"
DECIDED, UNDECIDED = "p IN (0, 1)", "p NOT IN (0, 1)"


def count_words(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Adds `weight`: the given weights in turn, over the sources by name
    with NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def source_targets(sources: DataFrame, max_repeat: int = 3) -> DataFrame:
    """Adds `target` to (source, source_size, weight): the share of all sizes
    by weight, at most `max_repeat` times the source's size, with any excess
    shared among the others in the same way.

    Sorted by the level at which a source is full, the sources before the
    final level are full and the rest get the level times their weight."""
    full = F.col("source_size") * max_repeat
    by_level = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = left / weight_left
    ranked = sources.withColumn("level", F.when(level <= full / F.col("weight"), level))
    reached = F.first("level", ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (ranked.withColumn("target", F.least(full.cast("double"), F.coalesce(reached * F.col("weight"), full)))
            .drop("level"))


def flight(size: np.ndarray, p: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping sum(p) and sum(size * p), until
    at most two lie between. `draw` holds one uniform number per document."""
    size, p, draw = size.tolist(), p.tolist(), draw.tolist()
    active: list[int] = []
    for i in range(len(p)):
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if u == (0, 0, 0):
            u = (1, -1, 0)
        up = min((1 - p[k]) / x if x > 0 else -p[k] / x for k, x in zip(active, u) if x)
        down = min(p[k] / x if x > 0 else (p[k] - 1) / x for k, x in zip(active, u) if x)
        step = up if draw[i] * (up + down) < down else -down
        for k, x in zip(active, u):
            p[k] = min(1.0, max(0.0, p[k] + step * x))
            if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                p[k] = float(round(p[k]))
        active = [k for k in active if 0 < p[k] < 1]
    return np.array(p)


def landing(size: np.ndarray, p: np.ndarray) -> np.ndarray:
    """The 0/1 choice that keeps sum(size * p) best, then sum(p)."""
    n = len(p)
    choices = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
    tokens = np.abs(choices @ size - size @ p)
    docs = np.abs(choices.sum(axis=1) - p.sum())
    return choices[np.lexsort((docs, np.round(tokens, 6)))[0]].astype(float)


def _decide(final: bool, table: pa.Table) -> pa.Table:
    """One pass over a block of undecided documents."""
    size, p = table["size"].to_numpy().astype(float), table["p"].to_numpy().astype(float)
    order = np.lexsort((size, table["draw"].to_numpy()))
    size, p, draw = size[order], p[order], table["draw"].to_numpy()[order]
    held = np.zeros(len(p), bool)
    if final:
        by_size = np.argsort(size, kind="stable")
        held[by_size[np.linspace(0, len(p) - 1, min(len(p), LANDING_DOCS)).astype(int)]] = True
    p[~held] = flight(size[~held], p[~held], draw[~held])
    if final:
        last = (p > 0) & (p < 1)
        p[last] = landing(size[last], p[last])
    table = table.take(pa.array(order))
    return table.set_column(table.schema.get_field_index("p"), "p", pa.array(p))


def _pass(final: bool):
    return lambda block: _decide(final, block)


def _rated(units: DataFrame, max_repeat: int, seed: int) -> DataFrame:
    """Adds to `units` (doc_id, source, size) what their source gets:
    source_size, target and docs, its number of units; whole, the copies that
    each takes for certain; p, the probability of one more; and draw."""
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = save(source_targets(repeating_weights(sources), max_repeat), "targets").withColumnRenamed("source", "name")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + 1e-9)
    return (units.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name", "weight")
            .withColumn("whole", whole).withColumn("p", F.greatest(rate - whole, F.lit(0.0)))
            .withColumn("draw", F.pmod(F.xxhash64("doc_id", "source", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)))


def _settled(rated: DataFrame) -> DataFrame:
    """The stored rows `rated` with every p moved to 0 or 1."""
    done, rest = rated.filter(DECIDED), rated.filter(UNDECIDED)
    while True:
        largest = rest.agg(F.max("docs")).first()[0] or 0
        final = largest <= BLOCK_DOCS
        blocks = F.ceil(F.col("docs") / BLOCK_DOCS)
        moved = save(rest.groupBy("source", F.pmod(F.xxhash64("draw", F.lit(largest)), blocks))
                     .applyInArrow(_pass(final), rest.schema), "moved")
        done, rest = done.unionByName(moved.filter(DECIDED)), moved.filter(UNDECIDED)
        if final:
            return done
        rest = rest.withColumn("docs", 2 * blocks)  # at most two are left in a block


def mix_sources(documents: DataFrame, max_repeat: int = 3, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): how often each of
    the `documents` (doc_id, source, size) enters the mix, 0 to `max_repeat`.

    Sources take part by `repeating_weights`. Rows that share doc_id and
    source are one document whose size is their sum. The same input and seed
    give the same mix."""
    units = save(documents.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "units")
    return (_settled(save(_rated(units, max_repeat, seed), "rated"))
            .select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("p")).cast("int").alias("copies")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """What the mix takes of every document: doc_id, size in words,
    source_size, target and taken, all words counted as often as they are
    taken."""
    sized = documents.select("doc_id", "source", count_words().alias("size"))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("copies")).alias("taken"))


def _decide_in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Moves the probabilities of each source within a batch; at most two of
    them stay between 0 and 1. All other columns pass through."""
    for batch in batches:
        p, size = batch["p"].to_numpy().copy(), batch["size"].to_numpy().astype(float)
        draw, source = batch["draw"].to_numpy(), batch["source"].dictionary_encode().indices.fill_null(-1).to_numpy()
        order = np.lexsort((size, draw, source))
        for rows in np.split(order, np.flatnonzero(np.diff(source[order])) + 1):
            p[rows] = flight(size[rows], p[rows], draw[rows])
        yield batch.set_column(batch.schema.get_field_index("p"), "p", pa.array(p))


def mixed(documents: DataFrame, max_repeat: int = 3, seed: int = 0) -> DataFrame:
    """`documents` (doc_id, source, text and any other columns) as the mix
    takes them: each row 0 to `max_repeat` times.

    Every row is a document of its own here, repeated rows too. Most are
    decided where they are read. Only the few left open in each batch are
    settled together and joined with their rows, so texts aren't shuffled."""
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "source", count_words().alias("size"))
    rated = _rated(rows, max_repeat, seed).withColumn("at", F.monotonically_increasing_id())
    rated = rated.select("row", "at", "source", "size", "whole", "p", "draw")
    flown = save(rated.mapInArrow(_decide_in_place, rated.schema), "flown")
    open_ = save(flown.filter(UNDECIDED).drop("row"), "open")
    left = save(open_.groupBy(F.col("source").alias("name")).agg(F.count("*").alias("docs")), "left")
    late = _settled(save(open_.join(left, F.col("source").eqNullSafe(F.col("name"))).drop("name"), "open"))
    copies = (F.col("whole") + F.col("p")).cast("int").alias("copies")
    chosen = (flown.filter(DECIDED).select("row", copies)
              .unionByName(flown.filter(UNDECIDED).select("row", "at").join(late.select("at", copies), "at").drop("at")))
    return chosen.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
