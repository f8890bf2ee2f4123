"""Shared-contact linkage: addresses, phones and e-mails held by several sites.

Keys are computed with native expressions in one pass over the sites. A
key's active-holder count is a partial (map-side) aggregate, and the
count is joined back to every holding row. Adaptive execution splits a hub
key only if both sides of a join come straight from a shuffle, so counts and
trimmed holder lists are stored before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions import text as T
from quadro.operators import requests as R
from quadro.sources.scratch import save
from quadro.sources.tables import Registry

ACTIVE = "02"

# kind -> (node prefix, key column name in the per-kind views)
KINDS = {"end": ("EN_", "endereco"), "tel": ("TE_", "telefone"), "email": ("EM_", "email")}


def _located_sites(reg: Registry) -> DataFrame:
    """Sites with the normalised street text and the city and state that
    address keys use (both code tables are broadcast lookups)."""
    mun = reg.lookup("municipio").select(F.col("codigo").alias("_mun"), F.col("descricao").alias("_city"))
    pais = reg.lookup("pais").select(F.col("codigo").alias("_pais"), F.col("descricao").alias("_country"))
    s = T.with_address(reg.sites(spread_out=True), T.street_text(), "_norm")
    return (s.join(mun, s.municipio == mun._mun, "left")
            .join(pais, s.pais == pais._pais, "left"))


def _address_key():
    city = F.coalesce(F.col("_city"), F.col("nome_cidade_exterior"))
    state = F.when(F.col("uf") != "EX", F.col("uf")).otherwise(F.col("_country"))
    return F.concat(F.col("_norm"), F.lit("-"), city, F.lit("-"), state)


def address_keys(reg: Registry) -> DataFrame:
    """(cnpj, situacao_cadastral, endereco) for sites with a non-empty
    normalised address; endereco is NULL for a foreign site whose country
    is unknown."""
    return contact_keys(reg, ("end",), unknown_country=True).select(
        "cnpj", "situacao_cadastral", F.col("key").alias("endereco"))


PHONE_PAIRS = [("ddd1", "telefone1"), ("ddd2", "telefone2"), ("ddd_fax", "fax")]
PHONE_COLUMNS = ["_tel1", "_tel2", "_tel3"]


def _phones():
    """Distinct non-blank phones of a row carrying PHONE_COLUMNS."""
    return F.array_distinct(F.filter(F.array(*[F.col(c) for c in PHONE_COLUMNS]), lambda x: x != ""))


def phone_keys(reg: Registry) -> DataFrame:
    """(cnpj, situacao_cadastral, telefone): each site row's distinct phones."""
    sites = T.with_phones(reg.sites(spread_out=True), PHONE_PAIRS, PHONE_COLUMNS)
    return sites.select("cnpj", "situacao_cadastral", F.explode(_phones()).alias("telefone"))


def email_keys(reg: Registry) -> DataFrame:
    """(cnpj, situacao_cadastral, email) for sites with a usable e-mail."""
    sites = T.with_email(reg.sites(), F.col("correio_eletronico"), "email")
    return sites.select("cnpj", "situacao_cadastral", "email").filter(F.col("email") != "")


def _entry(kind: str, key: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), key.alias("key"))


def contact_keys(reg: Registry, kinds=("end", "tel", "email"), unknown_country: bool = False) -> DataFrame:
    """(cnpj, situacao_cadastral, kind, key) for the requested kinds, from
    one scan of the sites: each row yields an array of (kind, key) entries
    that is exploded, so the kinds share the read. Blank keys are left
    out, and so are addresses in an unknown country, whose key is NULL, unless
    `unknown_country` is set.

    The entries are a fixed array, blank ones and all, as lambda functions over
    arrays are not compiled and cost more than the keys themselves."""
    base = _located_sites(reg) if "end" in kinds else reg.sites(spread_out=True)
    entries = []
    if "end" in kinds:
        entries.append(_entry("end", F.when(F.col("_norm") != "", _address_key()).otherwise("")))
    if "tel" in kinds:
        base = T.with_phones(base, PHONE_PAIRS, PHONE_COLUMNS)
        for i, phone in enumerate(PHONE_COLUMNS):   # a repeated phone counts once
            entries.append(_entry("tel", F.when(F.col(phone).isin([F.col(c) for c in PHONE_COLUMNS[:i]]), "").otherwise(F.col(phone))))
    if "email" in kinds:
        base = T.with_email(base, F.col("correio_eletronico"), "_mail")
        entries.append(_entry("email", F.col("_mail")))
    kept = F.col("e.key") != ""
    return (base.select("cnpj", "situacao_cadastral", F.explode(F.array(*entries)).alias("e"))
            .filter(kept | F.col("e.key").isNull() if unknown_country else kept)
            .select("cnpj", "situacao_cadastral", "e.kind", "e.key"))


def _prefixed_key():
    return F.concat(F.when(F.col("kind") == "end", F.lit("EN_"))
                    .when(F.col("kind") == "tel", F.lit("TE_")).otherwise(F.lit("EM_")), F.col("key"))


def shared_contacts(reg: Registry, kinds=("end", "tel", "email")) -> DataFrame:
    """(id2, descricao, valor, linhas) for each key that more than one active
    site row holds: its active rows and all its rows. Rankings and totals need
    only these counts, so no holder is joined back."""
    return (contact_keys(reg, kinds).groupBy("kind", "key")
            .agg(F.count_if(F.col("situacao_cadastral") == ACTIVE).alias("valor"), F.count(F.lit(1)).alias("linhas"))
            .filter(F.col("valor") > 1)
            .select(_prefixed_key().alias("id2"), F.col("kind").alias("descricao"), "valor", "linhas"))


def links_from_keys(keys: DataFrame) -> DataFrame:
    """Contact edges (id1, id2, descricao, valor) from keyed rows: keys held
    by more than one active row, linked to every holding row."""
    counts = (keys.groupBy("kind", "key")
              .agg(F.count_if(F.col("situacao_cadastral") == ACTIVE).alias("valor"))
              .filter(F.col("valor") > 1))
    counts = save(counts, "holder_counts")
    return (keys.join(counts, ["kind", "key"])
            .select(F.concat(F.lit("PJ_"), F.col("cnpj")).alias("id1"),
                    _prefixed_key().alias("id2"),
                    F.col("kind").alias("descricao"),
                    F.col("valor").cast("bigint").alias("valor")))


def contact_links(reg: Registry, kinds=("end", "tel", "email")) -> DataFrame:
    """The shared-contact edge table over the requested kinds.

    The keys feed both the holder counts and the join back. They are
    computed once and saved to shared storage, so the normalisation is not
    evaluated twice and a lost executor does not recompute it behind the
    skewed join."""
    return links_from_keys(save(contact_keys(reg, kinds), "contact_keys"))


def sharing(links: DataFrame, probes: DataFrame, kind: str, name: str) -> DataFrame:
    """For every probe key: how many link rows of `kind` point at it and
    the sorted holder ids (repeats kept); no link gives 0 and []."""
    prefix = KINDS[kind][0]
    hits = (links.filter(F.col("descricao") == kind)
            .select(F.col("id2"), T.strip_prefix("id1").alias("holder")))
    p = probes.select(F.col("probe").alias(name), F.concat(F.lit(prefix), F.col("probe")).alias("id2"))
    found = hits.join(p, "id2").groupBy(name).agg(F.sort_array(F.collect_list("holder")).alias("cnpjs"))
    cnpjs = F.coalesce("cnpjs", F.array().cast("array<string>"))
    return p.select(name).join(found, name, "left").select(name, F.size(cnpjs).cast("bigint").alias("total"), cnpjs.alias("cnpjs"))


def sharing_address(requests: DataFrame, links: DataFrame) -> DataFrame:
    """`sharing` for the addresses typed in logged `requests`."""
    return sharing(links, save(R.probes(requests, R.SHARED_ADDRESS), "probes"), "end", "endereco")


def sharing_email(requests: DataFrame, links: DataFrame) -> DataFrame:
    """`sharing` for the e-mails typed in logged `requests`."""
    return sharing(links, save(R.probes(requests, R.SHARED_EMAIL), "probes"), "email", "email")


def sharing_phone(requests: DataFrame, links: DataFrame) -> DataFrame:
    """`sharing` for the phones typed in logged `requests`."""
    return sharing(links, save(R.probes(requests, R.SHARED_PHONE), "probes"), "tel", "telefone")


def first_holders(links: DataFrame, cap: int = 50) -> DataFrame:
    """(descricao, id2, peer_id): the `cap` + 1 smallest holders of each contact."""
    order = Window.partitionBy("descricao", "id2").orderBy("id1")
    return (links.select("id1", "id2", "descricao").distinct().withColumn("_r", F.row_number().over(order))
            .filter(F.col("_r") <= cap + 1).select("descricao", "id2", F.col("id1").alias("peer_id")))


def contact_peers(links: DataFrame, holders: DataFrame, seeds: DataFrame | None = None, cap: int = 50) -> DataFrame:
    """For each seed site (all sites without `seeds`) and contact kind, the
    first `cap` distinct (peer, shared value) pairs ordered by peer then
    value. `holders` are the stored `first_holders` of `links`.

    A value with n holders would give n^2 pairs. Only the cap+1 smallest
    holders of a value can ever appear in a seed's first `cap` pairs (any
    larger holder is preceded by `cap` smaller ones that are not the
    seed), so holders are trimmed per value before the self-join; this
    keeps the join linear in the number of links and is exact."""
    mine = links.select("id1", "id2", "descricao")
    if seeds is not None:
        mine = mine.join(seeds.select(F.concat(F.lit("PJ_"), F.col("seed")).alias("id1")), "id1", "left_semi")
    pairs = (save(mine.distinct(), "contact_edges").join(holders, ["descricao", "id2"])
             .filter(F.col("peer_id") != F.col("id1")))
    w = Window.partitionBy("id1", "descricao").orderBy("peer_id", "id2")
    return (pairs.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= cap)
            .select(T.strip_prefix("id1").alias("cnpj"), "descricao",
                    F.col("position").cast("int").alias("position"),
                    T.strip_prefix("peer_id").alias("peer"),
                    T.strip_prefix("id2").alias("valor_compartilhado")))


def top_shared(links: DataFrame, kind: str, name: str, minimum: int = 2, limit: int = 100,
               distinct: bool = True) -> DataFrame:
    """The `limit` keys of `kind` with the most active holders (at least
    `minimum`), ranked by count then key. `links` are contact links or the
    counts of `shared_contacts`. With `distinct=False` link rows
    are ranked as they are, so a key repeats once per holder."""
    minimum = max(int(minimum), 2)
    limit = min(max(int(limit), 1), 1000)
    rows = links.filter((F.col("descricao") == kind) & (F.col("valor") >= minimum))
    if distinct:
        rows = rows.groupBy("id2").agg(F.max("valor").alias("valor"))
    ranked = rows.select("id2", "valor").orderBy(F.desc("valor"), F.asc("id2")).limit(limit)
    # At most 1000 rows remain, so numbering them in one partition is bounded.
    return ranked.select(F.row_number().over(Window.orderBy(F.desc("valor"), F.asc("id2"))).cast("int").alias("rank"),
                         T.strip_prefix("id2").alias(name),
                         F.col("valor").cast("bigint").alias("qtd_cnpjs"))
