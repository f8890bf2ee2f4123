"""More jobs checked against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from quadro.functions import vocab
from quadro.plans import jobs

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


def _seeds(root, endpoint):
    a = brute.read(root, "acessos")
    out = set()
    for p in a[(a.endpoint == endpoint) & a.param.notna()].param:
        d = re.sub(r"[^0-9]", "", p)
        if len(d) <= 14:
            out.add(d.zfill(14))
    return out


def _sections(edges, seed, cap=100):
    sid = "PJ_" + seed
    good = [e for e in edges if e[0] is not None and e[1] is not None]
    held = sorted({(e[1], e[2]) for e in good if e[0] == sid and e[1].startswith("PJ_") and e[2] != "filial"})
    holding = sorted({(e[0], e[2]) for e in good if e[1] == sid and e[0].startswith("PJ_") and e[2] != "filial"})
    persons = sorted({(e[0], e[2]) for e in good if e[1] == sid and e[0].startswith("PF_")})
    corp = sorted({(e[0], e[2]) for e in good if e[1] == sid and e[0].startswith("PJ_")
                   and e[2] in vocab.CORPORATE_ROLES})
    return [x[:cap] for x in (held, holding, persons, corp)]


def test_economic_group(spark, root):
    edges = brute.ownership_edges(root)
    peers = brute.contact_peers(brute.contact_links(root))
    per_seed = {}
    for cnpj, kind, _, _, _ in peers:
        per_seed.setdefault((cnpj, kind), 0)
        per_seed[(cnpj, kind)] += 1
    expected, held_rows = [], []
    for seed in _seeds(root, "/api/cruzamentos/analise/grupo_economico/{cnpj}"):
        held, holding, persons, corp = _sections(edges, seed)
        held_rows += [(seed, i, m[3:], d) for i, (m, d) in enumerate(held, 1)]
        expected.append((seed, len(held), len(holding), len(persons), len(corp),
                         per_seed.get((seed, "end"), 0), per_seed.get((seed, "tel"), 0),
                         per_seed.get((seed, "email"), 0)))
    check(expected, jobs.economic_group(spark, root))
    check(held_rows, jobs.held_companies(spark, root))


def test_direct_links(spark, root):
    edges = [e for e in brute.ownership_edges(root) if e[0] is not None and e[1] is not None]
    links = brute.contact_links(root)
    expected = []
    for seed in _seeds(root, "/api/cruzamentos/vinculos/{cnpj}"):
        sid = "PJ_" + seed
        contato = sorted((l[1][3:], l[2], str(l[3])) for l in links if l[0] == sid)
        expected += [(seed, "contato", i, *c) for i, c in enumerate(contato, 1)]
        out = sorted({(e[1], e[2], e[3]) for e in edges if e[0] == sid})[:50]
        inc = sorted({(e[0], e[2], e[3]) for e in edges if e[1] == sid})[:50]
        expected += [(seed, "saida", i, *c) for i, c in enumerate(out, 1)]
        expected += [(seed, "entrada", i, *c) for i, c in enumerate(inc, 1)]
    check(expected, jobs.direct_links(spark, root))


def test_account_usage(spark, root):
    a, u = brute.read(root, "acessos"), brute.read(root, "usuarios")
    decided = brute.meter(a, u)
    ts = dict(zip(a.request_id, a.ts))
    last = {}
    for rid, email, _, _, uso in decided:
        key = (ts[rid], rid)
        if email is not None and (email not in last or key > last[email][0]):
            last[email] = (key, uso)
    expected = []
    for r in u.itertuples():
        plan = None if pd.isna(r.is_active) else int(r.is_active)
        label = vocab.PLAN_LABELS.get(plan, f"Desconhecido ({plan})")
        used = last.get(r.email, (None, None))[1] or 0
        expected.append((r.id, r.email, label, r.email_confirmed == 1, used if plan == 0 else 0,
                         used if plan in (1, 2) else 0, None if pd.isna(r.created_at) else r.created_at.to_pydatetime()))
    check(expected, jobs.account_usage(spark, root))


def _merged(root):
    cache = brute.read(root, "cep_cache")
    best = brute.resolve(brute.harmonize(brute.read(root, "cep_respostas")))
    fields = ("cidade", "uf", "bairro", "logradouro", "complemento", "ddd")
    merged = {}
    for r in cache.itertuples():
        merged[r.cep] = (r.cep, bool(r.found), *[getattr(r, f) for f in fields], r.provider, "cache")
    for c, rec in best.items():
        if c not in merged:
            merged[c] = (c, rec is not None, *[None if rec is None else rec[f] for f in fields],
                         None if rec is None else rec["provider"], "novo")
    return merged


def test_postal_cache_and_fill(spark, root):
    merged = _merged(root)
    check(list(merged.values()), jobs.update_postal_cache(spark, root))
    rows = brute.read(root, "cep_linhas")
    filled, stats = [], {"total": 0, "elegiveis": 0, "atualizadas": 0, "nao_encontradas": 0, "cache_hits": 0}
    cached = set(brute.read(root, "cep_cache").cep)
    seen = set()
    for r in rows.sort_values("row_id").itertuples():
        stats["total"] += 1
        cidade, uf, api = r.cidade, r.uf, r.api_usada
        eligible = r.cep_encontrado is not None and (cidade is None or uf is None)
        if eligible:
            stats["elegiveis"] += 1
            d = re.sub(r"[^0-9]", "", r.cep_encontrado)
            code = d if len(d) == 8 else None
            rec = merged.get(code) if code else None
            if rec is not None and rec[1]:
                cidade, uf, api = rec[2], rec[3], rec[8]
                stats["atualizadas"] += 1
            else:
                api = "NÃO ENCONTRADO"
                stats["nao_encontradas"] += 1
            if code is not None:
                if code in cached or code in seen:
                    stats["cache_hits"] += 1
                seen.add(code)
        filled.append((r.row_id, cidade, uf, api))
    check(filled, jobs.backfill_location(spark, root))
    got = {(r.metric, r.provider): r.value for r in jobs.enrichment_stats(spark, root).collect()}
    for k, v in stats.items():
        assert got[(k, None)] == v, k
    recs = brute.harmonize(brute.read(root, "cep_respostas"))
    resp = brute.read(root, "cep_respostas")
    for prov in set(resp.provider):
        ok = [i for i, r in enumerate(recs) if r["provider"] == prov and r["success"]]
        bad = [i for i, r in enumerate(recs) if r["provider"] == prov and not r["success"]]
        times = [resp.elapsed_s.iloc[i] for i in ok if not pd.isna(resp.elapsed_s.iloc[i])]
        assert got[("sucessos", prov)] == len(ok)
        assert got[("erros", prov)] == len(bad)
        assert got[("taxa_sucesso", prov)] == pytest.approx(len(ok) / (len(ok) + len(bad)) if ok or bad else 0)
        assert got[("tempo_medio", prov)] == pytest.approx(sum(times) / len(times) if times else 0.0)


def test_label_code_list_and_roster(spark, root):
    cnae = brute.lookup(root, "cnae")

    def lab(c, table):
        return None if not c else (f"{c} - {table[c]}" if c in table else c)
    e = brute.sites(root)
    expected = [(r.cnpj, tuple(lab(x.strip(), cnae) for x in r.cnae_fiscal_secundaria.split(",") if x.strip()))
                for r in e.itertuples()]
    check(expected, jobs.label_code_list(spark, root))
    q, pais = brute.lookup(root, "qualificacao_socio"), brute.lookup(root, "pais")
    hq = e[e.matriz_filial == "1"].groupby("cnpj_basico").cnpj.min().to_dict()

    def mask(x):
        return f"***{x[3:9]}**" if len(x) == 11 else f"***{x[6:9]}**" if len(x) == 14 else x
    roster = []
    for r in brute.read(root, "socios").itertuples():
        if r.cnpj_basico not in hq:
            continue
        roster.append((hq[r.cnpj_basico],
                       f"{r.identificador_de_socio} - {vocab.PARTNER_TYPE[r.identificador_de_socio]}"
                       if r.identificador_de_socio in vocab.PARTNER_TYPE else r.identificador_de_socio,
                       r.nome_socio, mask(r.cnpj_cpf_socio), lab(r.qualificacao_socio, q),
                       r.data_entrada_sociedade, lab(r.pais, pais), mask(r.representante_legal),
                       r.nome_representante, lab(r.qualificacao_representante_legal, q),
                       f"{r.faixa_etaria} - {vocab.AGE_BAND[r.faixa_etaria]}"
                       if r.faixa_etaria in vocab.AGE_BAND else r.faixa_etaria))
    check(roster, jobs.partner_roster(spark, root))


def test_counts_nodes_terms(spark, root):
    e, s, emp = brute.sites(root), brute.read(root, "socios"), brute.read(root, "empresas")
    edges, links = brute.ownership_edges(root), brute.contact_links(root)
    active = int((e.situacao_cadastral == "02").sum())
    check([(len(emp), len(e), len(s), active, len(edges), len(links))], jobs.table_counts(spark, root))
    docs = s.cnpj_cpf_socio
    check([(len(emp), len(e), int((e.matriz_filial == "1").sum()), int((e.matriz_filial == "2").sum()), active,
            len(s), docs[docs.str.len() == 11].nunique(), docs[docs.str.len() == 14].nunique(), len(edges),
            sum(l[2] == "end" for l in links), sum(l[2] == "tel" for l in links),
            sum(l[2] == "email" for l in links))], jobs.registry_stats(spark, root))
    ids = {x for ed in edges for x in ed[:2] if x is not None} | {x for l in links for x in l[:2]}
    types = dict(vocab.NODE_TYPES)
    check([(i, types.get(i[:3], "Desconhecido"), i[3:] if i[:3] in types else i) for i in ids],
          jobs.decode_nodes(spark, root))
    hq = e[e.matriz_filial == "1"].merge(emp, on="cnpj_basico")
    terms = {f"PJ_{r.cnpj}-{r.razao_social}" for r in hq.itertuples()}
    terms |= {f"PJ_{r.cnpj}-{r.nome_fantasia}" for r in e.itertuples() if r.nome_fantasia != ""}
    terms |= {i for i in ids if not i.startswith("PJ_")}
    check([(t,) for t in terms], jobs.search_terms_build(spark, root))


def test_loads(spark, root):
    counts = {r.table_name: r.rows for r in jobs.registry_load(spark, root).collect()}
    for t in ("empresas", "estabelecimentos", "socios", "simples"):
        assert counts[t] == len(brute.read(root, t))
    c = brute.read(root, "codigos")
    check(list(c.groupby("tabela").size().items()), jobs.code_tables_load(spark, root))
    meta = dict((r.referencia, r.valor) for r in jobs.load_metadata(spark, root).collect())
    assert meta["data_importacao"] == dt.date(2024, 7, 1).strftime("%d/%m/%Y")
    assert meta["total_estabelecimentos"] == str(len(brute.read(root, "estabelecimentos")))
    assert set(meta) == {"data_importacao", "total_empresas", "total_estabelecimentos", "total_socios",
                         "versao", "backend"}
    built = jobs.registry_build(spark, root).collect()[0]
    again = jobs.registry_build(spark, root).collect()[0]
    assert built == again
    assert built.estabelecimentos == counts["estabelecimentos"]


def _label(c, table):
    return None if not c else (f"{c} - {table[c]}" if c in table else c)


def _enum(c, labels):
    return f"{c} - {labels[c]}" if c in labels else c


def _capital(text):
    t = text.replace(",", ".").strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(round(float(t), 2)) if abs(float(t)) < 1e16 else None


def test_company_profile(spark, root):
    e = brute.sites(root)
    emp = brute.read(root, "empresas")
    simp = brute.read(root, "simples")
    first_company = {k: min(map(tuple, g.drop(columns="cnpj_basico").values.tolist()))
                     for k, g in emp.groupby("cnpj_basico")}
    first_tax = {k: min(map(tuple, g.drop(columns="cnpj_basico").values.tolist()))
                 for k, g in simp.groupby("cnpj_basico")}
    mun, nat, mot = brute.lookup(root, "municipio"), brute.lookup(root, "natureza_juridica"), brute.lookup(root, "motivo")
    cnae, q, pais = brute.lookup(root, "cnae"), brute.lookup(root, "qualificacao_socio"), brute.lookup(root, "pais")
    hq = e[e.matriz_filial == "1"].groupby("cnpj_basico").cnpj.min().to_dict()

    def mask(x):
        return f"***{x[3:9]}**" if len(x) == 11 else f"***{x[6:9]}**" if len(x) == 14 else x
    partners = {}
    for r in brute.read(root, "socios").itertuples():
        if r.cnpj_basico in hq:
            partners.setdefault(hq[r.cnpj_basico], []).append((
                hq[r.cnpj_basico],
                _enum(r.identificador_de_socio, vocab.PARTNER_TYPE), r.nome_socio, mask(r.cnpj_cpf_socio),
                _label(r.qualificacao_socio, q), r.data_entrada_sociedade, _label(r.pais, pais),
                mask(r.representante_legal), r.nome_representante, _label(r.qualificacao_representante_legal, q),
                _enum(r.faixa_etaria, vocab.AGE_BAND)))
    expected = []
    for r in e.itertuples():
        c = first_company.get(r.cnpj_basico)
        t = first_tax.get(r.cnpj_basico)
        # company: razao_social, natureza_juridica, qualificacao_responsavel, capital, porte, ente
        company = (None,) * 6 if c is None else (
            c[0], _label(c[1], nat), _label(c[2], q), _capital(c[3]), _enum(c[4], vocab.COMPANY_SIZE), c[5])
        company = company[:3] + (company[3] if company[3] is not None else 0.0,) + company[4:]
        tax = (None,) * 6 if t is None else t
        tax = ("SIM" if tax[0] == "S" else "NÃO",) + tuple(tax[1:3]) + ("SIM" if tax[3] == "S" else "NÃO",) + tuple(tax[4:6])
        site = (r.cnpj, r.cnpj_basico, r.cnpj_ordem, r.cnpj_dv, _enum(r.matriz_filial, vocab.HQ_FLAG), r.nome_fantasia,
                _enum(r.situacao_cadastral, vocab.REGISTRY_STATUS), r.data_situacao_cadastral,
                _label(r.motivo_situacao_cadastral, mot), r.nome_cidade_exterior, r.pais, r.data_inicio_atividades,
                _label(r.cnae_fiscal, cnae),
                tuple(_label(x.strip(), cnae) for x in r.cnae_fiscal_secundaria.split(",") if x.strip()),
                r.tipo_logradouro, r.logradouro, r.numero, " ".join(r.complemento.split()), r.bairro, r.cep, r.uf,
                _label(r.municipio, mun), r.ddd1, r.telefone1, r.ddd2, r.telefone2, r.ddd_fax, r.fax,
                r.correio_eletronico, r.situacao_especial, r.data_situacao_especial)
        expected.append((r.cnpj, site + company + tax, tuple(sorted(partners.get(r.cnpj, [])))))
    check(expected, jobs.company_profile(spark, root))
