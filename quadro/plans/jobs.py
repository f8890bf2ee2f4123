"""Ready-to-run jobs over a folder of landed tables.

Every function takes a SparkSession and the folder holding the tables
(one Parquet dataset per table: empresas, estabelecimentos, socios,
simples, codigos, usuarios, acessos, cep_linhas, cep_respostas,
cep_cache) and returns a DataFrame. Jobs that answer logged API requests
read their keys from the request log `acessos`, so one run answers every
request. Jobs that persist tables write new versions under the output
root (`quadro.output.dir`, or the session's checkpoint folder).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions import text as T
from quadro.functions import vocab
from quadro.operators import changes, contacts, groups, listing, network, ownership, postal, profile, search, stats
from quadro.operators import requests as R
from quadro.plans import build
from quadro.plans.stored import Stored, snapshot_root
from quadro.sources.files import output_root, write_table
from quadro.sources.scratch import save
from quadro.sources.tables import Registry
from quadro.streaming import usage

# Parameters of the example runs.
SEARCH_PROBES = ["CENTRAL", "participações", "***482913**"]
LOAD_DATE = _dt.date(2024, 7, 1)


def _reg(spark: SparkSession, root: str) -> Registry:
    return Registry(spark, root)


# ------------------------------------------------------------ cleaning

def derive_cnpj(spark, root):
    return _reg(spark, root).estabelecimentos.select(
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", T.site_id().alias("cnpj"))


def parse_capital(spark, root):
    return _reg(spark, root).empresas.select(
        "cnpj_basico", T.parse_capital("capital_social_str").alias("capital_social"))


def clean_cnpj(spark, root):
    a = _reg(spark, root).acessos
    return a.filter(F.col("endpoint").contains("{cnpj}")).select(
        "request_id", "param", T.clean_cnpj("param").alias("cnpj"))


def mask_documents(spark, root):
    return _reg(spark, root).socios.select(
        "cnpj_basico", T.mask_document("cnpj_cpf_socio").alias("cnpj_cpf_socio"),
        T.mask_document("representante_legal").alias("representante_legal"))


def squeeze_spaces(spark, root):
    return _reg(spark, root).estabelecimentos.select(
        T.site_id().alias("cnpj"), T.squeeze_spaces("complemento").alias("complemento"))


def fold_ascii(spark, root):
    return _reg(spark, root).empresas.select(
        "cnpj_basico", T.fold_ascii("razao_social").alias("razao_social_ascii"))


def clean_postal_codes(spark, root):
    return _reg(spark, root).table("cep_linhas").select(
        "row_id", "cep_encontrado", T.clean_postal_code("cep_encontrado").alias("cep"))


def normalize_addresses(spark, root):
    sites = _reg(spark, root).estabelecimentos.select(
        T.site_id().alias("cnpj"), T.street_text().alias("_street"))
    return T.with_address(sites, F.col("_street"), "endereco").select("cnpj", "endereco")


def normalize_phones(spark, root):
    sites = _reg(spark, root).estabelecimentos.select(
        T.site_id().alias("cnpj"), *[c for pair in contacts.PHONE_PAIRS for c in pair])
    out = ["telefone1", "telefone2", "fax"]
    return T.with_phones(sites, contacts.PHONE_PAIRS, out).select("cnpj", *out)


def normalize_emails(spark, root):
    return _reg(spark, root).estabelecimentos.select(
        T.site_id().alias("cnpj"), T.normalize_email("correio_eletronico").alias("email"))


def normalize_probes(spark, root):
    return R.normalize_probes(_reg(spark, root).acessos)


def decode_enums(spark, root):
    return _reg(spark, root).estabelecimentos.select(
        T.site_id().alias("cnpj"),
        T.label_enum("matriz_filial", vocab.HQ_FLAG).alias("matriz_filial"),
        T.label_enum("situacao_cadastral", vocab.REGISTRY_STATUS).alias("situacao_cadastral"))


def format_dates(spark, root):
    return _reg(spark, root).estabelecimentos.select(
        T.site_id().alias("cnpj"),
        *[T.format_date(c).alias(c) for c in ("data_situacao_cadastral", "data_inicio_atividades",
                                               "data_situacao_especial")])


def decode_nodes(spark, root):
    reg = _reg(spark, root)
    return search.node_types(ownership.ownership_edges(reg), contacts.contact_links(reg))


# ------------------------------------------------------------ contacts

def address_keys(spark, root):
    return contacts.address_keys(_reg(spark, root))


def phone_keys(spark, root):
    return contacts.phone_keys(_reg(spark, root))


def email_keys(spark, root):
    return contacts.email_keys(_reg(spark, root))


def address_links(spark, root):
    return contacts.contact_links(_reg(spark, root), ("end",))


def phone_links(spark, root):
    return contacts.contact_links(_reg(spark, root), ("tel",))


def email_links(spark, root):
    return contacts.contact_links(_reg(spark, root), ("email",))


def sharing_address(spark, root):
    stored = Stored(spark, root)
    return contacts.sharing_address(stored.reg.acessos, stored.links)


def sharing_email(spark, root):
    stored = Stored(spark, root)
    return contacts.sharing_email(stored.reg.acessos, stored.links)


def sharing_phone(spark, root):
    stored = Stored(spark, root)
    return contacts.sharing_phone(stored.reg.acessos, stored.links)


def contact_peers(spark, root):
    stored = Stored(spark, root)
    return contacts.contact_peers(stored.links, stored.first_holders)


def top_shared_addresses(spark, root):
    return contacts.top_shared(contacts.shared_contacts(_reg(spark, root), ("end",)), "end", "endereco")


def top_shared_phones(spark, root):
    return contacts.top_shared(contacts.shared_contacts(_reg(spark, root), ("tel",)), "tel", "telefone")


def top_shared_emails(spark, root):
    return contacts.top_shared(contacts.shared_contacts(_reg(spark, root), ("email",)), "email", "email")


# ------------------------------------------------------------ listings

def by_state(spark, root):
    return listing.by_state(_reg(spark, root))


def by_municipality(spark, root):
    return listing.by_municipality(_reg(spark, root))


def by_primary_activity(spark, root):
    return listing.by_primary_activity(_reg(spark, root))


def by_secondary_activity(spark, root):
    return listing.by_secondary_activity(_reg(spark, root))


def by_state_primary(spark, root):
    return listing.by_state_primary(_reg(spark, root))


def by_state_secondary(spark, root):
    return listing.by_state_secondary(_reg(spark, root))


def by_municipality_primary(spark, root):
    return listing.by_municipality_primary(_reg(spark, root))


def by_municipality_secondary(spark, root):
    return listing.by_municipality_secondary(_reg(spark, root))


def municipality_codes(spark, root):
    """(probe, codigo): the municipality codes each logged name matched."""
    reg = _reg(spark, root)
    return listing.municipality_codes(reg, listing.name_probes(reg))


def paginate_listing(spark, root):
    return listing.paginate(listing.by_state(_reg(spark, root)))


def listing_profiles(spark, root):
    """All pages of every logged listing, each site with its profile."""
    return build.listing_profiles_build(spark, _reg(spark, root), output_root(spark))


def combined_listing_profiles(spark, root):
    """All pages of every logged listing of a place with an activity, each
    site with its profile."""
    return build.combined_listing_profiles_build(spark, _reg(spark, root), output_root(spark))


# ------------------------------------------------------------ search

def _search_probes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(p,) for p in SEARCH_PROBES], "probe string")


def search_entities_substring(spark, root):
    return search.search_substring(Stored(spark, root).index, _search_probes(spark))


def search_entities_trigram(spark, root):
    return search.search_trigram(Stored(spark, root).index, _search_probes(spark), 0.3, 10)


# ------------------------------------------------------------ ownership graph

def edges_company_partner(spark, root):
    return ownership.arm(_reg(spark, root), "company_partner")


def edges_person_partner(spark, root):
    return ownership.arm(_reg(spark, root), "person_partner")


def edges_foreign_partner(spark, root):
    return ownership.arm(_reg(spark, root), "foreign_partner")


def edges_rep_of_foreign(spark, root):
    return ownership.arm(_reg(spark, root), "rep_of_foreign")


def edges_rep_of_company(spark, root):
    return ownership.arm(_reg(spark, root), "rep_of_company")


def edges_rep_of_person(spark, root):
    return ownership.arm(_reg(spark, root), "rep_of_person")


def edges_branch(spark, root):
    return ownership.arm(_reg(spark, root), "branch")


def attach_headquarters(spark, root):
    return ownership.attach_headquarters(_reg(spark, root)).select(
        "cnpj_basico", "nome_socio", "cnpj_cpf_socio", "cnpj")


def _seeds(reg: Registry, route: str) -> DataFrame:
    """Site ids asked for on a route; stored, so that joins know how few they are."""
    return save(R.seeds(reg.acessos, route), "seeds")


def direct_links(spark, root):
    stored = Stored(spark, root)
    return network.direct_links(stored.edges, stored.links, _seeds(stored.reg, R.DIRECT_LINKS))


def direct_link_totals(spark, root):
    stored = Stored(spark, root)
    return network.direct_link_totals(stored.edges, _seeds(stored.reg, R.DIRECT_LINKS))


def network_requests(reg: Registry) -> DataFrame:
    """Distinct (seed, nivel) network requests with depth 1 to 3."""
    a = reg.acessos
    return (a.filter((F.col("endpoint") == R.NETWORK) & F.col("param").isNotNull()
                     & F.col("nivel").between(1, 3))
            .select(T.clean_cnpj("param").alias("seed"), F.col("nivel").cast("int").alias("nivel"))
            .filter(F.col("seed").isNotNull()).distinct())


def network_nodes(spark, root):
    stored = Stored(spark, root)
    return network.network_nodes(stored.neighbours, network_requests(stored.reg))


def network_edges(spark, root):
    stored = Stored(spark, root)
    return network.network_edges(stored.neighbours, network_requests(stored.reg))


def network_totals(spark, root):
    """(seed, nivel, total_nos, total_arestas) per network request."""
    stored = Stored(spark, root)
    return network.network_totals(stored.neighbours, network_requests(stored.reg))


def held_companies(spark, root):
    stored = Stored(spark, root)
    return network.held_companies(stored.edges, _seeds(stored.reg, R.ECONOMIC_GROUP))


def holding_companies(spark, root):
    stored = Stored(spark, root)
    return network.holding_companies(stored.edges, _seeds(stored.reg, R.ECONOMIC_GROUP))


def person_partners(spark, root):
    stored = Stored(spark, root)
    return network.person_partners(stored.edges, _seeds(stored.reg, R.ECONOMIC_GROUP))


def corporate_partners(spark, root):
    stored = Stored(spark, root)
    return network.corporate_partners(stored.edges, _seeds(stored.reg, R.ECONOMIC_GROUP))


def economic_group_members(spark, root):
    stored = Stored(spark, root)
    seeds = _seeds(stored.reg, R.ECONOMIC_GROUP)
    peers = contacts.contact_peers(stored.links, stored.first_holders, seeds)
    return network.economic_group_members(stored.edges, peers, seeds)


def economic_group(spark, root):
    return network.economic_group(economic_group_members(spark, root), R.seeds(_reg(spark, root).acessos, R.ECONOMIC_GROUP))


# ------------------------------------------------------------ profiles

def label_codes(spark, root):
    reg = _reg(spark, root)
    s = reg.sites().select("cnpj", "municipio", "cnae_fiscal", "motivo_situacao_cadastral")
    return profile.label_codes(s, reg, {"municipio": "municipio", "cnae_fiscal": "cnae",
                                        "motivo_situacao_cadastral": "motivo"})


def label_code_list(spark, root):
    reg = _reg(spark, root)
    return profile.label_code_list(reg.sites().select("cnpj", "cnae_fiscal_secundaria"), reg)


def active_companies(spark, root):
    return profile.active_companies(_reg(spark, root))


def partner_roster(spark, root):
    return profile.partner_roster(_reg(spark, root))


def company_profile(spark, root):
    return profile.company_profile(_reg(spark, root))


def requested_profiles(spark, root):
    reg = _reg(spark, root)
    return profile.company_profile(reg, R.seeds(reg.acessos, R.PROFILE))


def profile_export_json(spark, root):
    """Writes every profile as one nested JSON document (nulls kept) and
    returns the written documents."""
    profiles = profile.company_profile(_reg(spark, root)).select("empresa", "socios")
    return spark.read.schema(profiles.schema).json(profile.export_profile_json(profiles, output_root(spark)))


def profile_export_flat(spark, root):
    path = profile.export_profile_flat(profile.company_profile(_reg(spark, root)), output_root(spark))
    return spark.read.parquet(path)


def profile_export_split(spark, root):
    """Writes the company and partner tables; returns one row per written
    row, tagged with its table."""
    cpath, ppath = profile.export_profile_split(profile.company_profile(_reg(spark, root)), output_root(spark))
    c = spark.read.parquet(cpath)
    p = spark.read.parquet(ppath)
    return (c.select("cnpj", F.lit("empresa").alias("tabela"))
            .unionByName(p.select("cnpj", F.lit("socio").alias("tabela"))))


# ------------------------------------------------------------ statistics

def table_counts(spark, root):
    reg = _reg(spark, root)
    return stats.table_counts(reg, ownership.ownership_edges(reg), contacts.shared_contacts(reg))


def registry_stats(spark, root):
    reg = _reg(spark, root)
    return stats.registry_stats(reg, ownership.ownership_edges(reg), contacts.shared_contacts(reg))


def accounts_by_plan(spark, root):
    return stats.accounts_by_plan(_reg(spark, root).usuarios)


def load_metadata(spark, root):
    reg = _reg(spark, root)
    return build.load_metadata_build(spark, reg, LOAD_DATE, output_root(spark))


def site_demography(spark, root):
    return changes.site_demography(_reg(spark, root).sites())


def request_report(spark, root):
    """Daily load per route, with the requests that quotas refused."""
    reg = _reg(spark, root)
    decisions = usage.meter_usage(usage.metered_requests(reg.acessos), reg.usuarios)
    return stats.request_report(reg.acessos, decisions)


# ------------------------------------------------------------ company groups

def corporate_groups(spark, root):
    return groups.corporate_groups(_reg(spark, root))


def final_owners(spark, root):
    return groups.final_owners(_reg(spark, root).socios)


# ------------------------------------------------------------ import pipeline

def registry_load(spark, root):
    return build.registry_load(spark, _reg(spark, root), output_root(spark))


def code_tables_load(spark, root):
    return build.code_tables_load(spark, _reg(spark, root), output_root(spark))


def contact_keys_table(spark, root):
    return build.contact_keys_load(spark, _reg(spark, root), output_root(spark))


def contact_links_build(spark, root):
    return build.contact_links_build(spark, _reg(spark, root), snapshot_root(spark, root))


def ownership_edges_build(spark, root):
    return build.ownership_edges_build(spark, _reg(spark, root), snapshot_root(spark, root))


def search_terms_build(spark, root):
    stored = Stored(spark, root)
    return build.search_terms_build(spark, stored.reg, stored.edges, stored.links, stored.base)


def registry_build(spark, root):
    return build.registry_build(spark, _reg(spark, root), output_root(spark), LOAD_DATE)


# ------------------------------------------------------------ postal enrichment

def harmonize_postal(spark, root):
    return postal.harmonize(_reg(spark, root).table("cep_respostas"))


def resolve_postal(spark, root):
    return postal.resolve(postal.harmonize(_reg(spark, root).table("cep_respostas")))


def _merged_cache(reg: Registry) -> DataFrame:
    resolved = postal.resolve(postal.harmonize(reg.table("cep_respostas")))
    return postal.merge_cache(reg.table("cep_cache"), resolved)


def update_postal_cache(spark, root):
    path = write_table(_merged_cache(_reg(spark, root)), output_root(spark), "cep_cache")
    return spark.read.parquet(path)


def backfill_location(spark, root):
    reg = _reg(spark, root)
    return postal.backfill(reg.table("cep_linhas"), _merged_cache(reg)).select(
        "row_id", "cidade", "uf", "api_usada")


def enrichment_stats(spark, root):
    reg = _reg(spark, root)
    filled = postal.backfill(reg.table("cep_linhas"), _merged_cache(reg))
    return postal.enrichment_stats(filled, reg.table("cep_respostas"), reg.table("cep_cache"))


def postal_enrichment(spark, root):
    """The whole fill-in: writes the merged cache, the filled rows and the
    run statistics as new versions; returns the filled rows."""
    reg = _reg(spark, root)
    out = output_root(spark)
    cache_path = write_table(_merged_cache(reg), out, "cep_cache")
    merged = spark.read.parquet(cache_path)
    filled = postal.backfill(reg.table("cep_linhas"), merged)
    rows_path = write_table(filled, out, "cep_linhas_filled")
    filled = spark.read.parquet(rows_path)
    write_table(postal.enrichment_stats(filled, reg.table("cep_respostas"), reg.table("cep_cache")),
                out, "cep_stats")
    return filled.select("row_id", "cep_encontrado", "cidade", "uf", "api_usada")


# ------------------------------------------------------------ usage metering

def usage_metering(spark, root):
    reg = _reg(spark, root)
    return usage.meter_usage(usage.metered_requests(reg.acessos), reg.usuarios)


def account_usage(spark, root):
    reg = _reg(spark, root)
    decisions = usage.meter_usage(usage.metered_requests(reg.acessos), reg.usuarios, keep_ts=True)
    return usage.account_usage(reg.usuarios, decisions)
