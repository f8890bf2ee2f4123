"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.sources.scratch import save

_INDEX_BITS = 33  # monotonically_increasing_id: partition number above, row index below


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one separator byte; NULL has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def contiguous_shards(rows: DataFrame, shards: int, size: Column, order_by: str = "doc_id") -> DataFrame:
    """`rows` with `shard` (0 to shards - 1) and `slot` (the row's place in its
    shard, from 0). Shards are consecutive ranges in the order of `order_by`,
    cut at equal shares of the total of `size`, a positive long.

    Rows are range-partitioned once and stored. The totals of the stored
    partitions give every partition its byte and row offset; only partitions
    in which a cut falls are then summed row by row. Rows with equal order
    keys may part at a cut, so a repeated key never makes a shard too large.
    NULL keys come first. Columns named shard or slot are replaced; no rows
    give no rows."""
    rows = rows.drop("shard", "slot")
    ordered = (rows.select(F.struct("*").alias("row"), F.col(order_by).alias("key"), size.alias("size"),
                           F.monotonically_increasing_id().alias("tie"))
               .repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
               .select("row", "size", F.monotonically_increasing_id().alias("at")))
    stored = save(ordered.withColumn("part", F.shiftright("at", _INDEX_BITS)), "ordered")

    # One row per stored partition, whatever the number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = save(stored.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
                 .select("part", "bytes", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                         F.sum("bytes").over(Window.partitionBy()).alias("total")), "parts")

    def shard_at(middle_twice: Column) -> Column:
        share = F.floor(middle_twice / 2 / F.col("total") * shards)
        return F.least(share, F.lit(shards - 1)).cast("int")

    ends = parts.select("part", "bytes_before", "rows_before", "total",
                        shard_at(2 * F.col("bytes_before")).alias("low"),
                        shard_at(2 * (F.col("bytes_before") + F.col("bytes"))).alias("high"))
    running = F.sum("size").over(Window.partitionBy("part").orderBy("at"))
    within = (stored.select("part", "at", "size").join(F.broadcast(ends.filter("low < high")), "part")
              .withColumn("end", F.col("bytes_before") + running)
              .withColumn("shard", shard_at(2 * F.col("end") - F.col("size"))))
    whole = ends.filter("low = high").select(
        "part", F.shiftleft("part", _INDEX_BITS).alias("at"), F.col("low").alias("shard"), "rows_before")
    starts = (within.select("part", "at", "shard", "rows_before").unionByName(whole)
              .groupBy("shard").agg(F.min(F.struct("at", "part", "rows_before")).alias("s"))
              .select("s.part", F.struct("s.at", "shard", (F.col("s.rows_before") + _index(F.col("s.at"))).alias("row"))
                      .alias("start")))

    # Each partition learns the shard open at its first row and the cuts inside.
    own = starts.groupBy("part").agg(F.sort_array(F.collect_list("start")).alias("own"))
    open_ = F.last(F.element_at("own", -1), ignorenulls=True).over(before)
    cuts = (parts.select("part", "rows_before").join(own, "part", "left")
            .select("part", "rows_before", F.array_compact(F.concat(F.array(open_), F.coalesce("own", F.array())))
                    .alias("cuts")))
    placed = stored.join(F.broadcast(cuts), "part").withColumn(
        "start", F.element_at(F.filter("cuts", lambda c: c["at"] <= F.col("at")), -1))
    return placed.select("row.*", F.col("start.shard").alias("shard"),
                         (F.col("rows_before") + _index(F.col("at")) - F.col("start.row")).alias("slot"))


def _index(at: Column) -> Column:
    return at.bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))


def document_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Where every document goes: doc_id, size in bytes, CRC-32 of the text,
    the law the shards follow, shard and slot. `grown_shard` is NULL, since
    ranges of equal size move when a shard is added."""
    text = F.coalesce("text", F.lit(""))
    slim = documents.select("doc_id", text_bytes().alias("size"), F.crc32(text).alias("text_crc32"),
                            F.lit("bytes").alias("law"))
    return contiguous_shards(slim, shards, F.col("size")).withColumn("grown_shard", F.lit(None).cast("int"))
