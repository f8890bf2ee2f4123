"""The import pipeline: load a registry snapshot into typed tables, split
the code tables, and build the contact and ownership graphs, the search
terms and the load metadata.

Each step writes a new version of its table under an output root (the
cluster's shared folder) and reads it back by name. Readers take the newest
complete version, so a load replaces the one before it.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions import text as T
from quadro.operators import changes, contacts, listing, ownership, profile, search, stats
from quadro.sources import archives
from quadro.sources.files import latest_snapshot, read_table, write_measured, write_table
from quadro.sources.scratch import save
from quadro.sources.tables import CODE_TABLES, Registry


REGISTRY_TABLES = ("empresas", "estabelecimentos", "socios", "simples")


def loaded_frames(reg: Registry) -> dict[str, DataFrame]:
    """The four loaded tables as lazy frames: capital parsed, site ids and
    partners' head-office ids derived; no row added or dropped."""
    empresas = (reg.empresas.withColumn("capital_social", T.parse_capital("capital_social_str"))
                .drop("capital_social_str"))
    # Ranges of (state, id): a large state spans several files, small ones
    # share a file, and file statistics let readers skip the other states.
    sites = reg.sites().repartitionByRange("uf", "cnpj").sortWithinPartitions("uf", "cnpj")
    return {"empresas": empresas, "estabelecimentos": sites, "socios": ownership.attach_headquarters(reg),
            "simples": reg.simples}


def characters(columns: list[str]) -> Column:
    """Sum of the characters in the text columns."""
    return F.sum(reduce(Column.__add__, [F.char_length(F.coalesce(c, F.lit(""))).cast("bigint") for c in columns]))


def _store(frames: dict[str, DataFrame], out: str) -> list[tuple[str, int, int]]:
    """Write loaded tables, replacing those of an earlier load; returns name,
    rows and characters of the published fields of each, counted on the way."""
    stored = []
    for name, frame in frames.items():
        published = [c for c in archives.table_columns(name) if c in frame.columns]
        seen = write_measured(frame, out, name, rows=F.count(F.lit(1)), characters=characters(published))
        stored.append((name, seen["rows"], seen["characters"]))
    return stored


def code_frames(reg: Registry) -> dict[str, DataFrame]:
    """One lookup table (codigo, descricao) per code table, rows kept as they are."""
    return {name: reg.codigos.filter(F.col("tabela") == name).select("codigo", "descricao") for name in CODE_TABLES}


def registry_load(spark: SparkSession, reg: Registry, out: str) -> DataFrame:
    """Write the four loaded tables, replacing those of an earlier load;
    returns (table_name, rows)."""
    return spark.createDataFrame([s[:2] for s in _store(loaded_frames(reg), out)], "table_name string, rows bigint")


def code_tables_load(spark: SparkSession, reg: Registry, out: str) -> DataFrame:
    """Write the six code tables, replacing those of an earlier load; returns
    (tabela, rows) of those that hold rows."""
    return spark.createDataFrame([s[:2] for s in _store(code_frames(reg), out) if s[1]], "tabela string, rows bigint")


def published_import(spark: SparkSession, root: str, out: str, encoding: str = archives.PUBLISHED_ENCODING) -> DataFrame:
    """Import the newest snapshot of published ZIP archives under `root`:
    (table_name, rows, caracteres) of the four loaded tables and six code
    tables, which replace those of an earlier import.

    caracteres counts the text of all published fields but the capital, which
    is stored as a number. Extracts are unpacked once, into stored tables that
    later steps read in parallel. Warns unless the snapshot is complete."""
    members = archives.archive_members(spark, latest_snapshot(spark, root))
    tables = {name: save(archives.scan_members(members, name, encoding), name) for name in REGISTRY_TABLES}
    reg = Registry.from_frames(spark, tables)
    codes = {name: archives.scan_members(members, name, encoding) for name in CODE_TABLES}
    return spark.createDataFrame(_store(loaded_frames(reg) | codes, out), "table_name string, rows bigint, caracteres bigint")


def contact_keys_load(spark: SparkSession, reg: Registry, out: str) -> DataFrame:
    """Store every site's contact keys (cnpj, situacao, kind, key), shared or
    not, replacing those of an earlier load; returns the stored rows."""
    keys = contacts.contact_keys(reg, unknown_country=True)
    write_table(keys.withColumnRenamed("situacao_cadastral", "situacao"), out, "contact_keys")
    return read_table(spark, out, "contact_keys")


def compare_snapshots(spark: SparkSession, old: DataFrame, new: DataFrame, out: str) -> DataFrame:
    """Store the sites of two snapshots as successive versions of one table,
    both of which stay readable, and return what changed between them."""
    paths = [write_table(df, out, "site_snapshots") for df in (old, new)]
    return changes.site_changes(*[spark.read.schema(new.schema).parquet(p) for p in paths])


def listing_profiles_build(spark: SparkSession, reg: Registry, out: str, page_size: int = 50) -> DataFrame:
    """Store all pages of every logged listing with the whole profile of each
    listed site; returns the head of the profile for every place in a listing.

    A row of the stored table is a site: its profile, and as `listagens` its
    places in all listings."""
    return _pages_with_profiles(spark, reg, out, "listing_profiles", listing.all_listings(reg), page_size)


def combined_listing_profiles_build(spark: SparkSession, reg: Registry, out: str, page_size: int = 50) -> DataFrame:
    """As `listing_profiles_build`, for the listings of a place with an activity."""
    return _pages_with_profiles(spark, reg, out, "combined_listing_profiles", listing.combined_listings(reg), page_size)


def _pages_with_profiles(spark: SparkSession, reg: Registry, out: str, name: str, listed: DataFrame, page_size: int) -> DataFrame:
    keys = ["rota", *[c for c in listed.columns if c.endswith("probe")]]
    pages = (save(listing.with_position(listed, keys, "cnpj"), "pages")
             .withColumn("page", F.ceil(F.col("position") / page_size)))
    # Sites stand in many listings, and a profile is far larger than a place in one.
    places = save(pages.groupBy("cnpj").agg(F.collect_list(F.struct(*keys, "position", "page")).alias("listagens")), "places")
    sites = places.select(F.col("cnpj").alias("seed"))
    write_table(places.join(profile.company_profile(reg, sites, repeats=False), "cnpj"), out, name)
    heads = read_table(spark, out, name).select(
        F.explode("listagens").alias("_place"), "cnpj", "empresa.razao_social", "empresa.situacao_cadastral",
        "empresa.municipio", "empresa.cnae_fiscal", F.size("socios").cast("bigint").alias("socios"))
    return heads.select("_place.*", *heads.columns[1:])


def contact_links_build(spark: SparkSession, reg: Registry, out: str) -> DataFrame:
    write_table(contacts.contact_links(reg), out, "link_ete")
    return read_table(spark, out, "link_ete")


def ownership_edges_build(spark: SparkSession, reg: Registry, out: str) -> DataFrame:
    write_table(ownership.ownership_edges(reg), out, "ligacao")
    return read_table(spark, out, "ligacao")


def search_terms_build(spark: SparkSession, reg: Registry, edges: DataFrame, links: DataFrame,
                       out: str) -> DataFrame:
    write_table(search.search_terms(reg, edges, links), out, "id_search")
    return read_table(spark, out, "id_search")


def load_metadata_build(spark: SparkSession, reg: Registry, as_of: _dt.date, out: str) -> DataFrame:
    write_table(stats.load_metadata(reg, as_of, spark), out, "referencia")
    return read_table(spark, out, "referencia")


def registry_build(spark: SparkSession, reg: Registry, out: str, as_of: _dt.date) -> DataFrame:
    """The whole import over one snapshot; returns one row of counts over
    what it wrote."""
    counts = registry_load(spark, reg, out)
    code_tables_load(spark, reg, out)
    links = contact_links_build(spark, reg, out)
    edges = ownership_edges_build(spark, reg, out)
    search_terms_build(spark, reg, edges, links, out).count()
    load_metadata_build(spark, reg, as_of, out)
    sites = read_table(spark, out, "estabelecimentos")
    parts = [
        counts.select(F.col("table_name").alias("metric"), F.col("rows").alias("value"))
        .filter(F.col("metric").isin("empresas", "estabelecimentos", "socios")),
        stats.measures(sites, ativos=F.count_if(F.col("situacao_cadastral") == "02")),
        stats.measures(edges, ligacoes=F.count(F.lit(1))),
        stats.measures(links, links=F.count(F.lit(1))),
    ]
    return stats.one_row(parts, ["empresas", "estabelecimentos", "socios", "ativos", "ligacoes", "links"])
