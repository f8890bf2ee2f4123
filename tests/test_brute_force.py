"""Jobs without reference SQL, checked against plain-Python statements of
their rules over whole small tables (sf0.001 and the odd-row folder)."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from quadro.operators import contacts, network, ownership
from quadro.plans import jobs
from quadro.sources.tables import Registry

from . import brute
from .compare import diff, rows_of


def folders():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.001"), os.path.join(base, "odd")]


@pytest.fixture(params=folders(), ids=["sf0.001", "odd"])
def root(request):
    return request.param


def check(expected, df):
    e, a = rows_of(expected), rows_of(df.collect())
    assert e == a, diff(e, a)


def test_address_links(spark, root):
    keys = brute.address_keys(root)
    check(brute.links(keys, "EN_", "end"), jobs.address_links(spark, root))


def test_contact_links_build_and_peers(spark, root):
    all_links = brute.contact_links(root)
    reg = Registry(spark, root)
    check(all_links, contacts.contact_links(reg))
    check(brute.contact_peers(all_links), jobs.contact_peers(spark, root))


def test_top_shared_addresses(spark, root):
    keys = brute.address_keys(root)
    counts = {l[1]: l[3] for l in brute.links(keys, "EN_", "end")}
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    expected = [(i, k[3:], v) for i, (k, v) in enumerate(ranked, 1)]
    check(expected, jobs.top_shared_addresses(spark, root))


def test_sharing_address(spark, root):
    keys = brute.address_keys(root)
    holders = {}
    for id1, id2, _, _ in brute.links(keys, "EN_", "end"):
        holders.setdefault(id2, []).append(id1[3:])
    a = brute.read(root, "acessos")
    probes = set(a[(a.endpoint == "/api/cruzamentos/enderecos/compartilhados") & a.param.notna()].param)
    expected = [(p, len(holders.get("EN_" + p, [])), tuple(sorted(holders.get("EN_" + p, [])))) for p in probes]
    check(expected, jobs.sharing_address(spark, root))


def test_ownership_edges(spark, root):
    check(brute.ownership_edges(root), ownership.ownership_edges(Registry(spark, root)))


def _network_requests(root):
    a = brute.read(root, "acessos")
    a = a[(a.endpoint == "/api/cruzamentos/rede/{cnpj}") & a.param.notna() & a.nivel.between(1, 3)]
    out = set()
    for r in a.itertuples():
        d = "".join(ch for ch in r.param if ch in "0123456789")
        if len(d) <= 14:
            out.add((d.zfill(14), int(r.nivel)))
    return out


def test_network(spark, root):
    edges = brute.ownership_edges(root)
    nodes, kept = [], []
    for seed, nivel in _network_requests(root):
        dist, cand = brute.network(edges, seed, nivel)
        nodes += [(seed, nivel, n, d) for n, d in dist.items()]
        kept += [(seed, nivel, f"{o}->{d}", o, d, v[2], v[1]) for (o, d), v in cand.items()]
    check(nodes, jobs.network_nodes(spark, root))
    check(kept, jobs.network_edges(spark, root))


def test_network_example(spark):
    # A made-up graph: R->A, R->B, A->B, B->C, C->D.
    rows = [("PJ_R", "PJ_A"), ("PJ_R", "PJ_B"), ("PJ_A", "PJ_B"), ("PJ_B", "PJ_C"), ("PJ_C", "PJ_D")]
    edges = spark.createDataFrame([(a, b, "Sócio", "socios") for a, b in rows],
                                  "id1 string, id2 string, descricao string, comentario string")
    req = spark.createDataFrame([("R", 1), ("R", 2), ("R", 3), ("unknown", 2)], "seed string, nivel int")
    near = network.capped_adjacency(edges)
    n = Counter((r.seed, r.nivel) for r in network.network_nodes(near, req).collect())
    e = Counter((r.seed, r.nivel) for r in network.network_edges(near, req).collect())
    assert [n[("R", k)] for k in (1, 2, 3)] == [3, 4, 5]
    assert [e[("R", k)] for k in (1, 2, 3)] == [2, 4, 5]
    assert n[("unknown", 2)] == 1 and e[("unknown", 2)] == 0


def test_usage_metering(spark, root):
    a, u = brute.read(root, "acessos"), brute.read(root, "usuarios")
    check(brute.meter(a, u), jobs.usage_metering(spark, root))


def test_quota_fold_example(spark):
    from quadro.streaming import usage
    # Made-up requests of one free-plan account on one day.
    req = pd.DataFrame({"request_id": [1, 2, 3, 4], "user_email": ["a@x.example"] * 4,
                        "endpoint": ["/api/cnpj/{cnpj}"] * 4, "cost": [30, 30, 20, 1],
                        "ts": pd.to_datetime(["2024-01-01 10:00", "2024-01-01 11:00",
                                              "2024-01-01 12:00", "2024-01-01 13:00"])})
    acc = pd.DataFrame({"email": ["a@x.example"], "is_active": [0]})
    out = usage.meter_usage(spark.createDataFrame(req), spark.createDataFrame(acc)).orderBy("request_id").collect()
    assert [r.accepted for r in out] == [True, False, True, False]
    assert [r.uso for r in out] == [30, 30, 50, 50]


def test_postal_resolution(spark, root):
    resp = brute.read(root, "cep_respostas")
    recs = brute.harmonize(resp)
    fields = ("cidade", "uf", "bairro", "logradouro", "complemento", "ddd")
    check([(r["cep"], r["provider"], r["fetched_at"].to_pydatetime(), r["success"], *[r[f] for f in fields])
           for r in recs], jobs.harmonize_postal(spark, root))
    best = brute.resolve(recs)
    expected = [(c, r is not None, None if r is None else r["provider"],
                 *[None if r is None else r[f] for f in fields]) for c, r in best.items()]
    check(expected, jobs.resolve_postal(spark, root))


def test_search(spark, root):
    terms = [r.term for r in jobs.search_terms_build(spark, root).collect()]
    assert len(terms) == len(set(terms))
    probes = jobs.SEARCH_PROBES
    sub = [(p, t) for p in probes for t in terms if p.lower() in t.lower()]
    check(sub, jobs.search_entities_substring(spark, root))
    tri = []
    for p in probes:
        a = brute.trigrams(p)
        scored = []
        for t in terms:
            b = brute.trigrams(t)
            s = 0.0 if not (a | b) else len(a & b) / len(a | b)
            if s >= 0.3:
                scored.append((-s, t))
        tri += [(p, t, -s, i) for i, (s, t) in enumerate(sorted(scored)[:10], 1)]
    check(tri, jobs.search_entities_trigram(spark, root))


def test_network_totals(spark, root):
    edges = brute.ownership_edges(root)
    expected = []
    for seed, nivel in _network_requests(root):
        dist, cand = brute.network(edges, seed, nivel)
        expected.append((seed, nivel, len(dist), len(cand)))
    check(expected, jobs.network_totals(spark, root))
