"""Searchable terms and entity search.

Probes are a table. Terms are found through an index of their trigrams: a term
that matches a probe holds one of the probe's rarest trigrams, so only the terms
listed under these are read and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions import text as T
from quadro.sources.scratch import save
from quadro.sources.tables import Registry, spread


def search_terms(reg: Registry, edges: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct terms naming companies, trade names and every non-company
    endpoint of both graphs."""
    sites = reg.sites()
    legal = (sites.filter(F.col("matriz_filial") == "1").select("cnpj_basico", "cnpj")
             .join(reg.empresas.select("cnpj_basico", "razao_social"), "cnpj_basico")
             .select(F.concat(F.lit("PJ_"), F.col("cnpj"), F.lit("-"), F.col("razao_social")).alias("term")))
    trade = (sites.filter(F.col("nome_fantasia") != "")
             .select(F.concat(F.lit("PJ_"), F.col("cnpj"), F.lit("-"), F.col("nome_fantasia")).alias("term")))
    ends = (edges.select(F.explode(F.array("id1", "id2")).alias("term"))
            .unionByName(links.select(F.explode(F.array("id1", "id2")).alias("term"))))
    ends = ends.filter(F.col("term").isNotNull() & ~F.col("term").startswith("PJ_"))
    return legal.unionByName(trade).unionByName(ends).distinct()


def with_trigrams(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the distinct 3-character substrings of the lower-cased text. The
    lower-cased text is a column of its own, or each substring would make it anew."""
    low, n = F.col("_low"), F.length("_low")
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(low, i, 3)))
    return (df.withColumn("_low", F.lower(text))
            .withColumn(name, F.when(n < 3, F.array().cast("array<string>")).otherwise(grams)).drop("_low"))


SEGMENT = 50_000   # terms indexed together, at least
FILTERED = 1000    # up to so many trigrams, pages without them are skipped


@dataclass
class TrigramIndex:
    """Search terms (`term`), the terms listed under their trigrams (`gram`,
    `ids`, `sizes`: one row per trigram of a segment, with the number of
    trigrams of each term) and the number of terms that hold each (`gram`,
    `terms`). A term's id is its hash."""

    terms: DataFrame
    postings: DataFrame
    counts: DataFrame

    def found(self, candidates: DataFrame) -> DataFrame:
        """`candidates` (id and more) with their terms."""
        return candidates.join(self.terms.select(F.xxhash64("term").alias("id"), "term"), "id")


def _segment(ids: pa.Array, texts: list[str]) -> Iterator[pa.RecordBatch]:
    """The lists of some terms, by trigram in code-point order."""
    length = np.array([len(t) for t in texts], np.int64)
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    used = np.flatnonzero(np.bincount(letters, minlength=1))
    if len(used) ** 3 * len(texts) >= 1 << 63:     # a trigram and its term must fit in one number
        half = len(texts) // 2
        yield from _segment(ids[:half], texts[:half])
        yield from _segment(ids[half:], texts[half:])
        return
    number = np.zeros(int(letters.max(initial=0)) + 1, np.int64)
    number[used] = np.arange(len(used))
    letter, term = number[letters], np.repeat(np.arange(len(texts)), length)
    inside = term[2:] == term[:-2]
    rows = np.sort((((letter[:-2] * len(used) + letter[1:-1]) * len(used) + letter[2:]) * len(texts) + term[2:])[inside])
    rows = rows[np.diff(rows, prepend=-1) > 0]
    gram, term = np.divmod(rows, len(texts))
    first = np.flatnonzero(np.diff(gram, prepend=-1))
    pair, last = np.divmod(gram[first], max(len(used), 1))
    names = used[np.stack([*np.divmod(pair, max(len(used), 1)), last], 1)].astype("<u4").tobytes().decode("utf-32-le")
    size = np.bincount(term, minlength=len(texts)).astype(np.int32)
    offsets = pa.array(np.append(first, len(rows)), pa.int32())
    yield pa.record_batch([pa.array([names[i:i + 3] for i in range(0, len(names), 3)], pa.string()),
                           pa.ListArray.from_arrays(offsets, ids.take(pa.array(term))),
                           pa.ListArray.from_arrays(offsets, pa.array(size[term]))], ["gram", "ids", "sizes"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts = [], []
    for batch in batches:
        ids.append(batch.column(0))
        texts += batch.column(1).to_pylist()
        if len(texts) >= SEGMENT:
            yield from _segment(pa.concat_arrays(ids), texts)
            ids, texts = [], []
    if texts:
        yield from _segment(pa.concat_arrays(ids), texts)


def postings(terms: DataFrame) -> DataFrame:
    """(gram, ids, sizes) of all terms. Terms are indexed in segments where they
    are read, so no list moves or grows with the table."""
    return (spread(terms).filter("term IS NOT NULL").select(F.xxhash64("term").alias("id"), F.lower("term").alias("low"))
            .mapInArrow(_segments, "gram string, ids array<long>, sizes array<int>"))


def trigram_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("gram").agg(F.sum(F.size("ids")).alias("terms"))


def _listed(index: TrigramIndex, rare: DataFrame) -> DataFrame:
    """`rare` with the terms (`id`, `size`) listed under each `gram`."""
    grams = [r["gram"] for r in rare.select("gram").distinct().limit(FILTERED + 1).collect()]
    listed = index.postings.filter(F.col("gram").isin(grams)) if len(grams) <= FILTERED else index.postings
    return (listed.join(rare, "gram").select(*rare.columns, F.explode(F.arrays_zip("ids", "sizes")).alias("_t"))
            .select(*rare.columns, F.col("_t.ids").alias("id"), F.col("_t.sizes").alias("size")))


def _rarest(index: TrigramIndex, probes: DataFrame, needed: Column) -> DataFrame:
    """(probe, grams, gram): of each probe's trigrams the rarest ones, so many
    that a term without any of them holds fewer than `needed` of `grams`."""
    grams = with_trigrams(probes, "probe", "grams")
    counted = (grams.select("probe", "grams", F.explode("grams").alias("gram")).join(index.counts, "gram", "left")
               .withColumn("_n", F.row_number().over(Window.partitionBy("probe").orderBy(F.coalesce("terms", F.lit(0)), "gram"))))
    return save(counted.filter(F.col("_n") <= F.size("grams") - needed + 1).select("probe", "grams", "gram"), "rare_trigrams")


def search_substring(index: TrigramIndex, probes: DataFrame) -> DataFrame:
    """(probe, term) where the lower-cased term contains the lower-cased
    `probe`. The terms that hold the probe's rarest trigram are looked
    through; for probes without a trigram, all terms are."""
    probes = probes.select("probe").filter("probe IS NOT NULL").distinct()
    holds = F.instr(F.lower("term"), F.lower("probe")) > 0
    long = (index.found(_listed(index, _rarest(index, probes, F.size("grams"))).select("probe", "id"))
            .filter(holds).select("probe", "term"))
    # Texts of at most two characters: a bounded list.
    short = [r["probe"] for r in probes.filter(F.char_length(F.lower("probe")) < 3).collect()]
    if not short:
        return long
    return long.unionByName(index.terms.withColumn("probe", F.explode(F.lit(short))).filter(holds).select("probe", "term"))


def search_trigram(index: TrigramIndex, probes: DataFrame, threshold: float = 0.3, k: int = 10) -> DataFrame:
    """(probe, term, similarity, rank): per `probe` the `k` most similar terms
    with Jaccard similarity of trigram sets at least `threshold`, above 0.

    Such a term shares at least that part of the probe's trigrams, so it holds
    one of the probe's rarest, and its own number of trigrams is near the
    probe's. Of these terms only those are compared that would be similar enough
    if they held all the trigrams that were not looked up."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    probes = probes.select("probe").filter("probe IS NOT NULL").distinct()
    slack = 1e-9
    rare = _rarest(index, probes, F.ceil(F.size("grams") * threshold - slack))
    asked = rare.groupBy("probe").agg(F.first("grams").alias("grams"), F.count("*").alias("_asked"))
    near = F.col("size").between(F.col("_size") * threshold - slack, F.col("_size") / threshold + slack)
    most = F.col("_held") + F.size("grams") - F.col("_asked")
    candidates = (_listed(index, rare.select("probe", "gram", F.size("grams").alias("_size"))).filter(near)
                  .groupBy("probe", "id").agg(F.count("*").alias("_held"), F.first("size").alias("size")).join(asked, "probe")
                  .filter(most >= threshold * (F.size("grams") + F.col("size") - most) - slack).select("probe", "grams", "id"))
    scored = (with_trigrams(index.found(candidates), "term", "_own")
              .withColumn("_shared", F.size(F.array_intersect("grams", "_own")))
              .withColumn("similarity", F.col("_shared") / (F.size("grams") + F.size("_own") - F.col("_shared")))
              .filter(F.col("similarity") >= threshold))
    w = Window.partitionBy("probe").orderBy(F.desc("similarity"), F.asc("term"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("probe", "term", "similarity", "rank"))


def node_types(edges: DataFrame, links: DataFrame) -> DataFrame:
    """(id, tipo, label) for every distinct non-NULL endpoint of both graphs."""
    ids = (edges.select(F.explode(F.array("id1", "id2")).alias("id"))
           .unionByName(links.select(F.explode(F.array("id1", "id2")).alias("id")))
           .filter(F.col("id").isNotNull()).distinct())
    return ids.select("id", T.node_type("id").alias("tipo"), T.node_label("id").alias("label"))
