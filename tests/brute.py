"""Plain-Python statements of the jobs' rules, used as slow references on
small tables. Written from the rules, not from the Spark code."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pandas as pd
from pyspark.sql import SparkSession

from quadro.operators import contacts
from quadro.sources.tables import Registry


def read(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def sites(root: str) -> pd.DataFrame:
    e = read(root, "estabelecimentos")
    e["cnpj"] = e.cnpj_basico + e.cnpj_ordem + e.cnpj_dv
    return e


def lookup(root: str, tabela: str) -> dict:
    c = read(root, "codigos")
    c = c[c.tabela == tabela]
    return c.groupby("codigo").descricao.min().to_dict()


def links(keys: list[tuple], prefix: str, kind: str) -> list[tuple]:
    active = defaultdict(int)
    for _, status, key in keys:
        if key is not None and status == "02":
            active[key] += 1
    return [("PJ_" + c, prefix + k, kind, active[k]) for c, _, k in keys
            if k is not None and active[k] > 1]


def address_keys(root: str) -> list[tuple]:
    """Address keys as the library gives them; their rules are tested by
    written examples."""
    return _keys(root, "end")


def _keys(root: str, kind: str) -> list[tuple]:
    rows = contacts.contact_keys(Registry(SparkSession.getActiveSession(), root), (kind,)).collect()
    return [(r.cnpj, r.situacao_cadastral, r.key) for r in rows]


def contact_links(root: str) -> list[tuple]:
    return [link for kind, prefix in (("end", "EN_"), ("tel", "TE_"), ("email", "EM_"))
            for link in links(_keys(root, kind), prefix, kind)]


def contact_peers(all_links: list[tuple], cap: int = 50) -> list[tuple]:
    by_value = defaultdict(set)
    by_seed = defaultdict(set)
    for id1, id2, kind, _ in all_links:
        by_value[(kind, id2)].add(id1)
        by_seed[(id1, kind)].add(id2)
    out = []
    for (seed, kind), values in by_seed.items():
        pairs = sorted({(p, v) for v in values for p in by_value[(kind, v)] if p != seed})
        for i, (p, v) in enumerate(pairs[:cap], 1):
            out.append((seed[3:], kind, i, p[3:], v[3:]))
    return out


def ownership_edges(root: str) -> list[tuple]:
    e = sites(root)
    s = read(root, "socios")
    q = lookup(root, "qualificacao_socio")
    hq = e[e.matriz_filial == "1"].groupby("cnpj_basico").cnpj.min().to_dict()
    out = []
    for r in s.itertuples():
        held = hq.get(r.cnpj_basico)
        held = None if held is None else "PJ_" + held
        doc, name = r.cnpj_cpf_socio, r.nome_socio
        rep = f"PF_{r.representante_legal}-{r.nome_representante}"
        has_rep = r.representante_legal != "***000000**"
        rdesc = "rep-sócio-" + q.get(r.qualificacao_representante_legal, "Representante")
        if len(doc) == 14:
            out.append(("PJ_" + doc, held, q.get(r.qualificacao_socio, "Sócio"), "socios"))
            if has_rep:
                out.append((rep, "PJ_" + doc, rdesc, "socios"))
        if len(doc) == 11:
            if name != "":
                out.append((f"PF_{doc}-{name}", held, q.get(r.qualificacao_socio, "Sócio"), "socios"))
            if has_rep:
                out.append((rep, f"PF_{doc}-{name}", rdesc, "socios"))
        if doc == "":
            out.append(("PE_" + name, held, q.get(r.qualificacao_socio, "Sócio Exterior"), "socios"))
            if has_rep:
                out.append((rep, "PE_" + name, rdesc, "socios"))
    branches = e[e.matriz_filial == "2"]
    heads = e[e.matriz_filial == "1"]
    for b in branches.itertuples():
        for h in heads[heads.cnpj_basico == b.cnpj_basico].itertuples():
            out.append(("PJ_" + b.cnpj, "PJ_" + h.cnpj, "filial", "estabelecimento"))
    return out


def network(edges: list[tuple], seed: str, depth: int, fanout: int = 50):
    """(nodes {id: distance}, edges {(origem, destino): (distance, direcao, tipo)})."""
    good = [e for e in edges if e[0] is not None and e[1] is not None]
    out_adj, in_adj = defaultdict(list), defaultdict(list)
    for e in good:
        out_adj[e[0]].append(e)
        in_adj[e[1]].append(e)
    for k in out_adj:
        out_adj[k] = sorted(out_adj[k], key=lambda e: (e[1], e[2], e[3]))[:fanout]
    for k in in_adj:
        in_adj[k] = sorted(in_adj[k], key=lambda e: (e[0], e[2], e[3]))[:fanout]
    dist = {"PJ_" + seed: 0}
    frontier = ["PJ_" + seed]
    cand = {}
    for r in range(depth):
        nxt = []
        for node in frontier:
            for e, direcao, other in ([(e, "saida", e[1]) for e in out_adj.get(node, [])]
                                      + [(e, "entrada", e[0]) for e in in_adj.get(node, [])]):
                key = (e[0], e[1])
                val = (r, direcao, e[2])
                if key not in cand or val < cand[key]:
                    cand[key] = val
                if other not in dist:
                    dist[other] = r + 1
                    nxt.append(other)
        frontier = nxt
    return dist, cand


def meter(requests: pd.DataFrame, accounts: pd.DataFrame, daily: int = 50, monthly: int = 3000) -> list[tuple]:
    plan_of = dict(zip(accounts.email, accounts.is_active))
    r = requests[requests.endpoint.str.startswith("/api/")].drop_duplicates("request_id")
    r = r.sort_values(["ts", "request_id"])
    state = {}
    out = []
    for x in r.itertuples():
        plan = plan_of.get(x.user_email) if x.user_email is not None else None
        if plan is None or pd.isna(plan) or int(plan) not in (0, 1, 2):
            out.append((x.request_id, x.user_email, False, None, None))
            continue
        plan = int(plan)
        per = x.ts.strftime("%Y-%m-%d") if plan == 0 else x.ts.strftime("%Y-%m")
        key = (x.user_email, per)
        used = state.get(key, 0)
        lim = daily if plan == 0 else monthly if plan == 1 else None
        ok = (plan != 0 or x.endpoint == "/api/cnpj/{cnpj}") and (lim is None or used + x.cost <= lim)
        if ok:
            used += int(x.cost)
        state[key] = used
        out.append((x.request_id, x.user_email, ok, per, used))
    return out


def drop_late(requests: pd.DataFrame, hours: int = 2) -> pd.DataFrame:
    """Rows kept by the stream: first copy of each id, not late for its account."""
    r = requests.sort_values("request_id")
    seen, best, keep = set(), {}, []
    for x in r.itertuples():
        if x.request_id in seen:
            keep.append(False)
            continue
        seen.add(x.request_id)
        m = best.get(x.user_email)
        late = m is not None and x.ts < m - dt.timedelta(hours=hours)
        if m is None or x.ts > m:
            best[x.user_email] = x.ts
        keep.append(not late)
    return r[keep]


PROVIDER_KEYS = {"viacep": ("localidade", "uf", "bairro", "logradouro", "complemento", "ddd"),
                 "awesomeapi": ("city", "state", "district", "address", None, "ddd"),
                 "brasilapi": ("city", "state", "neighborhood", "street", None, None)}


def harmonize(responses: pd.DataFrame) -> list[dict]:
    out = []
    for r in responses.itertuples():
        data = None
        if r.body is not None:
            try:
                data = json.loads(r.body)
            except ValueError:
                data = None
        if not isinstance(data, dict):
            data = None
        ok = r.http_status == 200 and data is not None
        if r.provider == "viacep":
            ok = ok and "erro" not in data
        elif r.provider == "awesomeapi":
            ok = ok and not (isinstance(data.get("status"), (int, float)) and not isinstance(data.get("status"), bool)
                             and data.get("status") == 400)
        rec = {"cep": r.cep, "provider": r.provider, "fetched_at": r.fetched_at, "success": bool(ok)}
        for i, f in enumerate(("cidade", "uf", "bairro", "logradouro", "complemento", "ddd")):
            key = PROVIDER_KEYS[r.provider][i]
            if not ok:
                rec[f] = None
            elif key is None or data.get(key) is None:
                rec[f] = ""
            else:
                v = data[key]
                rec[f] = v if isinstance(v, str) else json.dumps(v)
        out.append(rec)
    return out


def resolve(records: list[dict]) -> dict:
    order = {"viacep": 0, "awesomeapi": 1, "brasilapi": 2}
    best = {}
    codes = set()
    for r in records:
        codes.add(r["cep"])
        if not r["success"]:
            continue
        k = (order[r["provider"]], -r["fetched_at"].value, r["cidade"])
        if r["cep"] not in best or k < best[r["cep"]][0]:
            best[r["cep"]] = (k, r)
    return {c: (best[c][1] if c in best else None) for c in codes}


def trigrams(s: str) -> set:
    low = s.lower()
    return {low[i:i + 3] for i in range(len(low) - 2)}
