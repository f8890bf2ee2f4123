"""Company groups, owners, site changes, stored tables and the daily report.
All small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import tempfile
from collections import Counter

import pytest

from quadro.operators import changes, groups, stats
from quadro.plans import build, jobs
from quadro.sources import files as S
from quadro.sources.tables import Registry


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def company(letter):
    return letter * 8


def partners(spark, *entries):
    return spark.createDataFrame(entries, "cnpj_basico string, cnpj_cpf_socio string, nome_socio string")


def owned(child, parent):
    return company(child), company(parent) + "000100", "holding"


def test_groups_join_companies_over_any_chain(spark):
    socios = partners(spark, owned("B", "A"), owned("B", "C"), owned("D", "C"), owned("D", "C"), owned("E", "E"),
                      (company("F"), "***123456**", "ANA"))
    reg = Registry.from_frames(spark, {"socios": socios, "empresas": spark.createDataFrame(
        [(company("G"),), (company("A"),)], "cnpj_basico string")})
    assert rows(groups.corporate_groups(reg)) == sorted(
        [(company(x), company("A"), 4) for x in "ABCD"] + [(company(x), company(x), 1) for x in "EFG"])


def test_owners_are_found_through_cycles_and_at_the_fewest_steps(spark):
    person, ana = "***123456**", "PF_***123456**-ANA"
    socios = partners(spark, owned("A", "B"), owned("B", "C"), owned("C", "A"), owned("A", "C"),
                      (company("C"), person, "ANA"), (company("C"), person, "ANA"), (company("B"), "", "ACME INC"),
                      (company("D"), person, ""))
    assert rows(groups.final_owners(socios)) == sorted([
        (company("C"), ana, 1), (company("A"), ana, 2), (company("B"), ana, 2),
        (company("B"), "PE_ACME INC", 1), (company("A"), "PE_ACME INC", 2), (company("C"), "PE_ACME INC", 3)])
    assert rows(groups.final_owners(socios.limit(0))) == []


def test_site_changes(spark):
    schema = "cnpj_basico string, cnpj_ordem string, cnpj_dv string, situacao_cadastral string, bairro string"
    old = spark.createDataFrame([("1", "1", "1", "02", "x"), ("2", "1", "1", "02", "x"), ("3", "1", "1", "02", "x")], schema)
    new = spark.createDataFrame([("1", "1", "1", "02", "x"), ("1", "1", "1", "02", "x"), ("2", "1", "1", "08", "x"),
                                 ("4", "1", "1", "03", "x")], schema)
    assert {tuple(r) for r in changes.site_changes(old, new).collect()} == {
        ("211", "alterada", "02", "08"), ("311", "removida", "02", None), ("411", "nova", None, "03")}
    assert changes.site_changes(new, new).isEmpty()


def test_daily_report_counts_each_request_once(spark):
    ts = dt.datetime(2024, 5, 1, 12)
    log = spark.createDataFrame([(1, ts, "/a", "x", 10), (1, ts, "/a", "x", 10), (2, ts, "/a", None, None),
                                 (3, ts, "/b", "y", None)],
                                "request_id long, ts timestamp, endpoint string, user_email string, response_time_ms int")
    decisions = spark.createDataFrame([(1, True), (2, False)], "request_id long, accepted boolean")
    day = dt.date(2024, 5, 1)
    assert rows(stats.request_report(log, decisions)) == [(day, "/a", 2, 1, 1, 10.0, 10), (day, "/b", 1, 1, 0, None, None)]


def test_report_adds_up_to_all_requests(spark, sf0001):
    report = jobs.request_report(spark, sf0001).collect()
    log = Registry(spark, sf0001).acessos
    assert sum(r.requisicoes for r in report) == log.select("request_id").distinct().count()
    refused = jobs.usage_metering(spark, sf0001).filter("not accepted").count()
    assert sum(r.recusadas for r in report) == refused


def test_loading_twice_leaves_one_load(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-load-", dir="/tmp")
    reg = Registry(spark, sf0001)
    for _ in range(2):
        counts = dict(tuple(r) for r in build.registry_load(spark, reg, out).collect())
        codes = dict(tuple(r) for r in build.code_tables_load(spark, reg, out).collect())
    for name in build.REGISTRY_TABLES:
        assert S.read_table(spark, out, name).count() == counts[name] == reg.table(name).count()
        assert len(S.versions(spark, out, name)) == 2
    for name, n in codes.items():
        assert S.read_table(spark, out, name).count() == n
    loaded = S.read_table(spark, out, "estabelecimentos")
    assert Counter(r.uf for r in loaded.select("uf").collect()) == Counter(
        r.uf for r in reg.estabelecimentos.select("uf").collect())
    os.makedirs(f"{out}/simples/v=9")     # an interrupted write has no marker file
    assert S.read_table(spark, out, "simples").count() == counts["simples"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_contact_keys_hold_all_keys(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    stored = Counter(tuple(r) for r in jobs.contact_keys_table(spark, root).collect())
    expected = Counter()
    for kind, job in (("end", jobs.address_keys), ("tel", jobs.phone_keys), ("email", jobs.email_keys)):
        expected.update((r[0], r[1], kind, r[2]) for r in job(spark, root).collect())
    assert stored == expected


def test_profile_exports(spark, sf0001):
    profiles = {r.cnpj: r for r in jobs.company_profile(spark, sf0001).collect()}
    documents = jobs.profile_export_json(spark, sf0001).collect()
    assert {d.empresa.cnpj for d in documents} == set(profiles)
    with_partners = [d for d in documents if d.socios]
    assert with_partners and all(p.cnpj == d.empresa.cnpj for d in with_partners for p in d.socios)
    assert all(len(p) == 11 for d in with_partners for p in d.socios)
    split = Counter(r.tabela for r in jobs.profile_export_split(spark, sf0001).collect())
    assert split == {"empresa": len(documents), "socio": sum(len(d.socios) for d in documents)}
    flat = jobs.profile_export_flat(spark, sf0001)
    assert flat.count() == len(documents) and "cnpj" in flat.columns
    asked = {r.cnpj for r in jobs.requested_profiles(spark, sf0001).collect()}
    assert asked and asked <= set(profiles)


def test_indexed_search_equals_a_full_comparison(spark):
    """Made-up terms and probes, short and empty ones included."""
    from quadro.operators import search
    draw = random.Random(5)
    terms = {"".join(draw.choice("aAbçÇ ") for _ in range(draw.randint(0, 12))) for _ in range(400)} | {"İstanbul", "ab" * 3000}
    probes = ["", "a", "ÇB", "aab", "abab", "bça ab", "xyz", "istanbul", "aab"]

    def grams(text):
        low = text.lower()
        return {low[i:i + 3] for i in range(len(low) - 2)}

    table = spark.createDataFrame([(t,) for t in terms], "term string")
    asked = spark.createDataFrame([(p,) for p in [*probes, None]], "probe string")
    listed = search.postings(table)
    index = search.TrigramIndex(table, listed, search.trigram_counts(listed))
    got = sorted(map(tuple, search.search_substring(index, asked).collect()))
    assert got == sorted({(p, t) for p in probes for t in terms if p.lower() in t.lower()})
    for threshold, k in ((0.3, 10), (0.01, 1000), (1, 5)):
        expected = []
        for p in set(probes):
            a = grams(p)
            scores = sorted((-len(a & grams(t)) / len(a | grams(t)), t) for t in terms if a & grams(t))
            kept = [(s, t) for s, t in scores if -s >= threshold][:k]
            expected += [(p, t, -s, i) for i, (s, t) in enumerate(kept, 1)]
        got = search.search_trigram(index, asked, threshold, k).collect()
        assert sorted(map(tuple, got)) == sorted(expected)


def test_terms_are_indexed_where_they_are_read(spark):
    """Lists of trigrams outweigh the terms many times: they must not be shuffled."""
    from quadro.operators import search
    table = spark.range(0, 300, 1, 8).selectExpr("concat('Term ', id) AS term")
    listed = search.postings(table)
    assert "Exchange" not in listed._jdf.queryExecution().executedPlan().toString()
    assert {r.gram: r.terms for r in search.trigram_counts(listed).collect()}["ter"] == 300


def test_stored_tables_follow_their_folder(spark):
    from quadro.plans.stored import Stored
    folder = tempfile.mkdtemp(prefix="run-stored-", dir="/tmp")
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("empresas", "estabelecimentos", "socios", "codigos"):
        shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    first = Stored(spark, folder)
    edges = first.edges.count()
    assert Stored(spark, folder).base == first.base and len(S.versions(spark, first.base, "ligacao")) == 1
    spark.read.parquet(f"{source}/socios.parquet").limit(5).toPandas().to_parquet(f"{folder}/socios.parquet", index=False)
    second = Stored(spark, folder)
    assert second.base != first.base and second.edges.count() < edges
