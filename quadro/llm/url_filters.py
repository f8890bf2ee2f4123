"""Page filtering by URL rules and by trust spread over host links.

URLs that a rule covers are allowed or blocked by it. Trust starts at hosts
with allowed pages and follows links; distrust starts at hosts with blocked
pages and follows links backwards, to those who link there. Both are
personalised PageRanks. A host whose distrust outweighs its trust is blocked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.sources.scratch import save

DAMPING = 0.85
STEPS = 44                 # less than a thousandth of the rank is still on its way then
SAVE_EVERY = 4
PARENT_WEIGHT = 0.1        # of a host and its parent domain, against 1 for each link
MAX_DISTRUST = 0.5         # share of distrust in a host's rank from which it is blocked

#: (verdict, host and path) of the production list; a rule also covers subdomains.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))

_LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host(url: str | Column) -> Column:
    """What follows the first '://' up to '/', '?' or '#', A-Z lower-cased;
    '' for NULL and for URLs without '://'."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: str | Column) -> Column:
    """What follows the host up to '?' or '#'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """struct(verdict, rule) of the longest rule that fits the columns host
    and path, or NULL. For lists of up to some hundred rules."""
    out = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(out)
    return out


def host_edges(pages: DataFrame) -> DataFrame:
    """(src, dst, weight) between hosts: links in the pages' HTML and, much
    weaker, each host with the domains above it that have pages too, in both
    directions. Domains without pages may be shared suffixes such as com.br,
    whose hosts have nothing to do with one another."""
    links = (pages.select(host("url").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("link"))
             .select("src", host(F.regexp_replace("link", "^//", "http://")).alias("dst")))
    hosts = save(pages.select(host("url").alias("src")).distinct(), "hosts")
    labels = F.split("src", r"\.")
    above = F.transform(F.sequence(F.lit(2), F.size(labels) - 1), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    tree = (hosts.filter(F.size(labels) > 2).select("src", F.explode(above).alias("dst"))
            .join(hosts.withColumnRenamed("src", "dst"), "dst", "left_semi").select("src", "dst"))
    both = tree.unionByName(tree.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (links.withColumn("weight", F.lit(1.0)).unionByName(both.withColumn("weight", F.lit(PARENT_WEIGHT)))
            .filter((F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank for each `kind` of (kind, host, seed), over
    edges (kind, src, dst, weight): rows (kind, host, rank). Hosts without
    outgoing edges keep what reaches them."""
    total = edges.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    shares = save(edges.join(total, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("total")).alias("share")),
                  "shares")
    sums = seeds.groupBy("kind").agg(F.sum("seed").alias("total"))
    start = save(seeds.join(sums, "kind").select("kind", "host", (F.col("seed") / F.col("total")).alias("rank")), "seeds")
    rank = start
    for step in range(1, STEPS + 1):
        moved = (rank.withColumnRenamed("host", "src").join(shares, ["kind", "src"])
                 .select("kind", F.col("dst").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank")))
        back = start.withColumn("rank", (1 - DAMPING) * F.col("rank"))
        rank = moved.unionByName(back).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % SAVE_EVERY == 0:
            rank = save(rank, "rank")
    return rank


def judge_pages(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """One row per page of `pages` (page_id, url, html): page_id, host, path,
    rule (NULL if none fits), verdict, and the host's trust and distrust.

    Without a fitting rule a page is blocked if its host's share of distrust
    is at least MAX_DISTRUST, and allowed if nothing is known of the host.
    NULL or malformed URLs have an empty host and are allowed. Repeated rows
    give equal rows; other columns are ignored."""
    ruled = (pages.select("page_id", host("url").alias("host"), path("url").alias("path"))
             .withColumn("match", matching_rule(rules)))
    seeds = (ruled.filter((F.col("host") != "") & F.col("match").isNotNull())
             .groupBy(F.col("match.verdict").alias("kind"), "host").agg(F.count("*").alias("seed")))
    forward = save(host_edges(pages), "edges")
    backward = forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    edges = forward.withColumn("kind", F.lit("allow")).unionByName(backward.withColumn("kind", F.lit("block")))
    ranks = spread(edges, seeds)
    trust = save(ranks.groupBy(F.col("host").alias("name")).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "allow", F.col("rank"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("kind") == "block", F.col("rank"))), F.lit(0.0)).alias("distrust")), "trust")
    doubtful = F.col("distrust") >= MAX_DISTRUST * (F.col("trust") + F.col("distrust"))
    return (ruled.join(trust, F.col("host") == F.col("name"), "left")
            .select("page_id", "host", "path", "match.rule",
                    F.coalesce("match.verdict", F.when(doubtful, F.lit("block")).otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
