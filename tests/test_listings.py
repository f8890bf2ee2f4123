"""Listings: substring matches, positions, and stored pages with profiles.
All small rows are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from quadro.operators import listing, profile
from quadro.plans import build, jobs
from quadro.sources import files
from quadro.sources.tables import Registry


def test_like_matches_equal_a_pattern_search(spark):
    texts = ["", "4711301", "4711302,5611201", "4711302, 5611201", "SÃO PAULO", "SÃO_PAULO DO %", "A\nB"]
    probes = ["", "47", "4711302,56", "47%01", "%", "_", "1_", "PAULO", "O P", "ã", ",", "A_B", "9999999"]

    def like(text, probe):
        pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in probe)
        return re.search(pattern, text, re.DOTALL) is not None

    got = listing.like_matches(spark.createDataFrame([(t,) for t in texts], "text string"),
                               spark.createDataFrame([(p,) for p in probes], "probe string"))
    assert sorted(map(tuple, got.collect())) == sorted((t, p) for t in texts for p in probes if like(t, p))


def test_activity_matches_move_no_texts_and_come_once(spark):
    """Long lists match many codes. Only the sites are shuffled, not the matches."""
    codes = [f"{i:07d}" for i in range(1, 60)]
    lists = {"00000001": [",".join(codes)], "00000002": [codes[0] + "," + codes[0], codes[0], codes[0]], "00000003": [""]}
    sites = [{"cnpj_basico": root, "cnpj_ordem": "0001", "cnpj_dv": "91", "municipio": "1", "cnae_fiscal_secundaria": t}
             for root, texts in lists.items() for t in texts]
    asked = [(listing.R.BY_SECONDARY, c) for c in codes] + [(listing.R.BY_MUNICIPALITY, n) for n in ("NOVA", "A")]
    reg = Registry.from_frames(spark, {
        "estabelecimentos": spark.createDataFrame([[s.get(c, "") for c in files.LAYOUTS["estabelecimentos"]] for s in sites],
                                                  files.layout_schema("estabelecimentos")),
        "codigos": spark.createDataFrame([("municipio", "1", "Nova")], "tabela string, codigo string, descricao string"),
        "acessos": spark.createDataFrame(asked, "endpoint string, param string")})
    found = listing.by_municipality_secondary(reg)
    assert sorted(map(tuple, found.collect())) == sorted(
        (n, c, root + "000191") for n in ("NOVA", "A") for root, held in (("00000001", codes), ("00000002", codes[:1])) for c in held)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    unique = [line for line in plan.splitlines() if "Aggregate [nome_probe" in line]
    assert len(unique) == 1 and "_rows#" in plan   # only for sites whose rows differ


def test_positions_are_gapless_in_a_key_that_spans_ranges(spark):
    rows = spark.range(5000).selectExpr("if(id % 50 = 0, 'b', 'a') AS key", "5000 - id AS value")
    by_key = defaultdict(list)
    for r in listing.with_position(rows, ["key"], "value").collect():
        by_key[r.key].append((r.value, r.position))
    assert {k: len(v) for k, v in by_key.items()} == {"a": 4900, "b": 100}
    for found in by_key.values():
        assert [p for _, p in sorted(found)] == list(range(1, len(found) + 1))


SINGLE = {"uf": jobs.by_state, "municipio": jobs.by_municipality, "cnae_principal": jobs.by_primary_activity,
          "cnae_secundaria": jobs.by_secondary_activity}
COMBINED = {"uf_cnae_principal": jobs.by_state_primary, "uf_cnae_secundaria": jobs.by_state_secondary,
            "municipio_cnae_principal": jobs.by_municipality_primary,
            "municipio_cnae_secundaria": jobs.by_municipality_secondary}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_listed_sites_come_with_their_profiles(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    profiles = defaultdict(set)
    for r in jobs.company_profile(spark, root).collect():
        e = r.empresa
        profiles[r.cnpj].add((e.razao_social, e.situacao_cadastral, e.municipio, e.cnae_fiscal, len(r.socios)))
    shown = defaultdict(set)
    for listings, job in ((SINGLE, jobs.listing_profiles), (COMBINED, jobs.combined_listing_profiles)):
        pages = defaultdict(list)
        for r in job(spark, root).collect():
            rota, *asked = r[:r.__fields__.index("position")]
            assert r.page == (r.position + 49) // 50
            pages[rota, *asked].append((r.position, r.cnpj))
            shown[r.cnpj].add((r.razao_social, r.situacao_cadastral, r.municipio, r.cnae_fiscal, r.socios))
        expected = defaultdict(set)
        for rota, find in listings.items():
            for *asked, cnpj in find(spark, root).collect():
                expected[rota, *asked].add(cnpj)
        assert expected and {k: sorted(v) for k, v in pages.items()} == {
            k: list(enumerate(sorted(sites), 1)) for k, sites in expected.items()}
    assert shown and all(len(v) == 1 and v <= profiles[k] for k, v in shown.items())


def _registry(spark, sites):
    """A registry of made-up sites (root, activity), each of its own company."""
    def rows(name, values):
        return spark.createDataFrame([[v.get(c, "") for c in files.LAYOUTS[name]] for v in values], files.layout_schema(name))
    return Registry.from_frames(spark, {
        "estabelecimentos": rows("estabelecimentos", [
            {"cnpj_basico": root, "cnpj_ordem": "0001", "cnpj_dv": "91", "matriz_filial": "1", "cnae_fiscal": a} for root, a in sites]),
        "empresas": rows("empresas", [{"cnpj_basico": root, "razao_social": "CASA " + root, "capital_social_str": "1,00"} for root, _ in sites]),
        "socios": rows("socios", []), "simples": rows("simples", []),
        "codigos": spark.createDataFrame([], "tabela string, codigo string, descricao string")})


def test_a_site_in_many_listings_is_stored_once(spark, tmp_path):
    reg = _registry(spark, [("00000001", "1"), ("00000002", "2")])
    listed = spark.createDataFrame([("uf", p, "00000001000191") for p in ("A", "B", "C")], "rota string, probe string, cnpj string")
    got = build._pages_with_profiles(spark, reg, str(tmp_path), "paginas", listed, 50)
    assert sorted((r.probe, r.position, r.page, r.razao_social) for r in got.collect()) == [(p, 1, 1, "CASA 00000001") for p in "ABC"]
    assert files.read_table(spark, str(tmp_path), "paginas").count() == 1


def test_only_sites_asked_for_are_reduced_to_one_row(spark):
    reg = _registry(spark, [("00000001", "2"), ("00000001", "1"), ("00000002", "2")])
    asked = spark.createDataFrame([("00000001000191",)], "seed string")
    found = profile.company_profile(reg, asked, repeats=False)
    assert [r.empresa.cnae_fiscal for r in found.collect()] == ["1"]
    plan = found._jdf.queryExecution().analyzed().toString()
    lines = plan[plan.index("min(struct(cnpj_basico"):].splitlines()
    assert "LeftSemi" in lines[1] + lines[2]
