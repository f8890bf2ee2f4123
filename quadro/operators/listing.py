"""Site listings by state, municipality and activity, answered for every
logged request at once.

Every listing is an equi-join between the probe table and the sites. Texts
that merely contain a probe are found by equality too: the distinct
municipality names and activity codes are few and short, so their substrings
are listed and the probes looked up among them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions import text as T
from quadro.operators import requests as R
from quadro.sources.scratch import save
from quadro.sources.tables import Registry

# LIKE escape character that a typed value never holds, so only '%' and '_'
# act as wildcards and no input can make the pattern invalid.
_NO_ESCAPE = "\u0001"
_SPECIAL = "[,%_]"
BROADCAST_ROWS = 200_000


def _like(value: str, pattern: str) -> F.Column:
    return F.expr(f"{value} LIKE concat('%', {pattern}, '%') ESCAPE '{_NO_ESCAPE}'")


def _dictionary(df: DataFrame, name: str) -> DataFrame:
    """`df` stored, and sent to every task unless it has too many rows for that.
    What probes match in code tables is as bounded as these are."""
    table = save(df, name)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def like_matches(rows: DataFrame, probes: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """`rows` with every distinct `probe` for which their `text` is LIKE '%probe%'.
    `texts` is another table that holds all their texts, if one is cheaper to read.

    The longest run of a probe without ',', '%' or '_' must lie inside a comma
    piece of the text, which an equality join with the substrings of the
    distinct pieces tells. A row meets a probe only at the first piece that holds
    the run, so no pair comes twice. Only probes with such characters are then
    matched against the whole text."""
    runs = F.transform(F.split("probe", _SPECIAL), lambda r: F.struct(F.length(r).alias("size"), r.alias("run")))
    wanted = probes.select("probe", F.array_max(runs)["run"].alias("run"))
    size = F.length("piece")
    parts = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(
        F.sequence(F.lit(1), size - i + 1), lambda n: F.substring(F.col("piece"), i, n))))
    none = F.array(F.lit(""))
    substrings = F.array_distinct(F.when(size > 0, F.concat(none, parts)).otherwise(none))
    hits = ((texts or rows).select(F.explode(F.split("text", ",")).alias("piece")).distinct()
            .select("piece", F.explode(substrings).alias("run")).join(wanted, "run"))
    earlier = F.expr("substring_index(text, ',', _place)")
    return (rows.select("*", F.posexplode(F.split("text", ",")).alias("_place", "piece"))
            .join(_dictionary(hits, "piece_matches"), "piece")
            .filter((F.col("_place") == 0) | ~F.contains(earlier, F.col("run")))
            .filter(~F.col("probe").rlike(_SPECIAL) | _like("text", "probe")).select(*rows.columns, "probe"))


def state_probes(reg: Registry) -> DataFrame:
    return R.probes(reg.acessos, R.BY_STATE)


def name_probes(reg: Registry) -> DataFrame:
    return R.probes(reg.acessos, R.BY_MUNICIPALITY)


def primary_probes(reg: Registry) -> DataFrame:
    return R.probes(reg.acessos, R.BY_PRIMARY)


def secondary_probes(reg: Registry) -> DataFrame:
    return R.probes(reg.acessos, R.BY_SECONDARY)


def municipality_codes(reg: Registry, probes: DataFrame) -> DataFrame:
    """(probe, codigo): municipality codes whose upper-cased name contains
    the probe, with '%' and '_' in the probe acting as wildcards."""
    names = reg.codigos.filter(F.col("tabela") == "municipio").select(
        "codigo", F.upper("descricao").alias("text")).distinct()
    return names.join(like_matches(names.select("text").distinct(), probes), "text").select("probe", "codigo").distinct()


def _sites(reg: Registry, *cols: str | F.Column) -> DataFrame:
    return reg.estabelecimentos.select(T.site_id().alias("cnpj"), *cols)


def _secondary_tokens(reg: Registry, *cols: str) -> DataFrame:
    return _sites(reg, "cnae_fiscal_secundaria", *cols).select(
        "cnpj", *cols, F.explode(F.split("cnae_fiscal_secundaria", ",")).alias("token"))


def by_state(reg: Registry) -> DataFrame:
    p = state_probes(reg)
    s = _sites(reg, "uf")
    return s.join(p, s.uf == p.probe).select("probe", "cnpj").distinct()


def by_municipality(reg: Registry) -> DataFrame:
    codes = municipality_codes(reg, name_probes(reg))
    s = _sites(reg, "municipio")
    return s.join(codes, s.municipio == codes.codigo).select("probe", "cnpj").distinct()


def by_primary_activity(reg: Registry) -> DataFrame:
    p = primary_probes(reg)
    s = _sites(reg, "cnae_fiscal")
    return s.join(p, s.cnae_fiscal == p.probe).select("probe", "cnpj").distinct()


def by_secondary_activity(reg: Registry) -> DataFrame:
    p = secondary_probes(reg)
    t = _secondary_tokens(reg)
    return t.join(p, t.token == p.probe).select("probe", "cnpj").distinct()


def by_state_primary(reg: Registry) -> DataFrame:
    u = state_probes(reg).withColumnRenamed("probe", "uf_probe")
    c = primary_probes(reg).withColumnRenamed("probe", "cnae_probe")
    s = _sites(reg, "uf", "cnae_fiscal")
    return (s.join(u, s.uf == u.uf_probe).join(c, s.cnae_fiscal == c.cnae_probe)
            .select("uf_probe", "cnae_probe", "cnpj").distinct())


def by_state_secondary(reg: Registry) -> DataFrame:
    u = state_probes(reg).withColumnRenamed("probe", "uf_probe")
    c = secondary_probes(reg).withColumnRenamed("probe", "cnae_probe")
    t = _secondary_tokens(reg, "uf")
    return (t.join(u, t.uf == u.uf_probe).join(c, t.token == c.cnae_probe)
            .select("uf_probe", "cnae_probe", "cnpj").distinct())


def by_municipality_primary(reg: Registry) -> DataFrame:
    codes = municipality_codes(reg, name_probes(reg)).withColumnRenamed("probe", "nome_probe")
    c = primary_probes(reg).withColumnRenamed("probe", "cnae_probe")
    s = _sites(reg, "municipio", "cnae_fiscal")
    return (s.join(codes, s.municipio == codes.codigo).join(c, s.cnae_fiscal == c.cnae_probe)
            .select("nome_probe", "cnae_probe", "cnpj").distinct())


def by_municipality_secondary(reg: Registry) -> DataFrame:
    codes = _dictionary(municipality_codes(reg, name_probes(reg)).withColumnRenamed("probe", "nome_probe"), "municipality_matches")
    sites = _sites(reg, "municipio", F.col("cnae_fiscal_secundaria").alias("text")).join(
        codes.select(F.col("codigo").alias("municipio")).distinct(), "municipio", "left_semi")
    # A site has far more matches than rows, so its rows are compared before they
    # are matched. Only matches of sites whose rows differ can then repeat.
    rows = (sites.repartition("cnpj").distinct()
            .withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("cnpj"))))
    found = (like_matches(rows, secondary_probes(reg), sites).withColumnRenamed("probe", "cnae_probe")
             .join(codes, F.col("municipio") == F.col("codigo")))
    listed = ["nome_probe", "cnae_probe", "cnpj"]
    return (found.filter(F.col("_rows") == 1).select(listed)
            .unionByName(found.filter(F.col("_rows") > 1).select(listed).distinct()))


def all_listings(reg: Registry) -> DataFrame:
    """(rota, probe, cnpj) of all four one-key listings."""
    kinds = {"uf": by_state, "municipio": by_municipality, "cnae_principal": by_primary_activity,
             "cnae_secundaria": by_secondary_activity}
    return reduce(DataFrame.unionByName, [
        find(reg).select(F.lit(name).alias("rota"), "probe", "cnpj") for name, find in kinds.items()])


def combined_listings(reg: Registry) -> DataFrame:
    """(rota, local_probe, cnae_probe, cnpj) of all four listings of a place
    with an activity."""
    kinds = {"uf_cnae_principal": by_state_primary, "uf_cnae_secundaria": by_state_secondary,
             "municipio_cnae_principal": by_municipality_primary, "municipio_cnae_secundaria": by_municipality_secondary}
    return reduce(DataFrame.unionByName, [
        find(reg).toDF("local_probe", "cnae_probe", "cnpj").withColumn("rota", F.lit(name)) for name, find in kinds.items()])


def with_position(listing: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Adds `position`, a row's place from 1 among those of its key by `order`.

    One key may hold a large part of all rows, so rows are dealt by ranges of
    (key, order) and numbered inside each range; the counts of earlier ranges
    are then added."""
    by = [*keys, order]
    ranges = save(listing.repartitionByRange(*by).withColumn("_range", F.spark_partition_id()), "listing_ranges")
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy(*keys, "_range").agg(F.count("*").alias("_rows"))
              .select(*keys, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(order))
    return (ranges.withColumn("_n", inside).join(before, [*keys, "_range"])
            .withColumn("position", F.col("_before") + F.col("_n")).drop("_range", "_before", "_n"))


def cap_per_key(df: DataFrame, keys: list[str], order: list, n: int, position: str | None = None) -> DataFrame:
    """At most `n` rows per key in `order` (n=1 is a first-row lookup). A
    partitioned row number with a limit filter, which Spark plans as a
    group limit applied before and after the shuffle. `position` keeps the
    1-based place as a column."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= n)
    return out.withColumnRenamed("_n", position) if position else out.drop("_n")


def paginate(listing: DataFrame, key: str = "probe", order: str = "cnpj", page: int = 1,
             size: int = 50) -> DataFrame:
    """Page `page` of each key's listing ordered by `order`, with a 1-based
    position; a group limit keeps only the needed rows per key."""
    page = max(int(page), 1)
    lo, hi = (page - 1) * size, page * size
    w = Window.partitionBy(key).orderBy(order)
    return (listing.withColumn("_n", F.row_number().over(w))
            .filter((F.col("_n") > lo) & (F.col("_n") <= hi))
            .select(key, (F.col("_n") - lo).cast("int").alias("position"), order))
