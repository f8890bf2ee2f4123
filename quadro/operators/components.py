"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.sources.scratch import save


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge (`src`, `dst`); the
    component is its smallest reachable node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Every step keeps at most as many edges as before, and chains shrink
    exponentially, so a few passes suffice. The smallest neighbours are
    saved before they are joined back, which leaves a plain join of two
    stored tables that Spark can split where one node has most edges.
    Loops and edges with a NULL end are ignored; no edges give no rows."""
    links = save(edges.filter(F.col("src") != F.col("dst"))
                 .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                 .distinct(), "edges")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = save(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root")), "nearest")
        links = save(both.filter(F.col("dst") > F.col("src")).join(nearest, "src")
                     .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct(), "large")
        nearest = links.groupBy("src").agg(F.min("dst").alias("root"))
        moved = links.join(nearest, "src").filter(F.col("dst") != F.col("root")).select(
            F.col("dst").alias("src"), F.col("root").alias("dst"))
        links = save(moved.unionByName(nearest.withColumnRenamed("root", "dst")).distinct(), "small")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    return (links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .unionByName(links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()))
