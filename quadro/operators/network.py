"""Graph questions over the ownership and contact edge tables, answered for
a whole table of seed sites at once.

Per-seed caps are `row_number` windows partitioned by seed (Spark plans
them as a group limit that is also applied before the shuffle). The
network expansion goes breadth-first: each round looks only at the edges of
the nodes just reached, and a seed stops at the depth it asked for. Rounds
are stored in the session's shared folder, so the plan never grows with the
depth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions import text as T
from quadro.functions.vocab import CORPORATE_ROLES
from quadro.sources.scratch import save


def _seed_ids(seeds: DataFrame) -> DataFrame:
    return seeds.select("seed", F.concat(F.lit("PJ_"), F.col("seed")).alias("sid")).distinct()


def _numbered(df: DataFrame, part: list[str], order: list[str], cap: int | None) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    out = df.withColumn("position", F.row_number().over(w).cast("int"))
    return out.filter(F.col("position") <= cap) if cap is not None else out


def direct_links(edges: DataFrame, links: DataFrame, seeds: DataFrame, cap: int = 50) -> DataFrame:
    """(cnpj, secao, position, node, tipo, detalhe): every contact link of
    the seed ('contato'), and its first `cap` distinct outgoing ('saida')
    and incoming ('entrada') ownership edges."""
    s = _seed_ids(seeds)
    contato = (links.join(s, links.id1 == s.sid)
               .select("seed", F.lit("contato").alias("secao"), T.strip_prefix("id2").alias("node"),
                       F.col("descricao").alias("tipo"), F.col("valor").cast("string").alias("detalhe")))
    contato = _numbered(contato, ["seed"], ["node", "tipo", "detalhe"], None)
    e = edges.filter(F.col("id1").isNotNull() & F.col("id2").isNotNull())
    saida = (e.join(s, e.id1 == s.sid)
             .select("seed", F.col("id2").alias("node"), F.col("descricao").alias("tipo"),
                     F.col("comentario").alias("detalhe")).distinct()
             .withColumn("secao", F.lit("saida")))
    entrada = (e.join(s, e.id2 == s.sid)
               .select("seed", F.col("id1").alias("node"), F.col("descricao").alias("tipo"),
                       F.col("comentario").alias("detalhe")).distinct()
               .withColumn("secao", F.lit("entrada")))
    ownership = _numbered(saida.unionByName(entrada), ["seed", "secao"], ["node", "tipo", "detalhe"], cap)
    cols = [F.col("seed").alias("cnpj"), "secao", "position", "node", "tipo", "detalhe"]
    return contato.select(*cols).unionByName(ownership.select(*cols))


def direct_link_totals(edges: DataFrame, seeds: DataFrame, cap: int = 100) -> DataFrame:
    """(cnpj, total_saida, total_entrada): distinct outgoing and incoming
    ownership edges per seed, each reported up to `cap`."""
    s = _seed_ids(seeds)
    e = edges.filter(F.col("id1").isNotNull() & F.col("id2").isNotNull())
    out = (e.join(s, e.id1 == s.sid).select("seed", "id2", "descricao", "comentario").distinct()
           .groupBy("seed").agg(F.count("*").alias("n_out")))
    inc = (e.join(s, e.id2 == s.sid).select("seed", "id1", "descricao", "comentario").distinct()
           .groupBy("seed").agg(F.count("*").alias("n_in")))
    return (s.select("seed").join(out, "seed", "left").join(inc, "seed", "left")
            .select(F.col("seed").alias("cnpj"),
                    F.least(F.coalesce("n_out", F.lit(0)), F.lit(cap)).cast("bigint").alias("total_saida"),
                    F.least(F.coalesce("n_in", F.lit(0)), F.lit(cap)).cast("bigint").alias("total_entrada")))


def capped_adjacency(edges: DataFrame, fanout: int = 50) -> DataFrame:
    """(node, other, origem, destino, tipo, direcao): for each node its first
    `fanout` outgoing edge rows by (id2, descricao, comentario) and first
    `fanout` incoming rows by (id1, descricao, comentario)."""
    e = edges.filter(F.col("id1").isNotNull() & F.col("id2").isNotNull())

    def side(node: str, other: str, direction: str) -> DataFrame:
        return _numbered(e, [node], [other, "descricao", "comentario"], fanout).select(
            F.col(node).alias("node"), F.col(other).alias("other"), F.col("id1").alias("origem"),
            F.col("id2").alias("destino"), F.col("descricao").alias("tipo"), F.lit(direction).alias("direcao"))

    return side("id1", "id2", "saida").unionByName(side("id2", "id1", "entrada"))


def expand(neighbours: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Breadth-first expansion from the seed of every request (seed, nivel)
    over a stored `capped_adjacency`, up to the seed's greatest `nivel` in hops.
    Returns (nodes, candidates): nodes are (seed, id, distance) with the
    shortest distance; candidates are every edge row read while expanding a
    node, with that node's distance."""
    seeds = requests.groupBy("seed").agg(F.max("nivel").alias("depth"))
    frontier = save(seeds.select("seed", "depth", F.concat(F.lit("PJ_"), F.col("seed")).alias("id"),
                                 F.lit(0).alias("distance")), "seeds")
    deepest = frontier.agg(F.max("depth")).first()[0] or 1
    visited, steps = frontier, []
    for r in range(deepest):
        frontier = frontier.filter(F.col("depth") > r)
        step = save(frontier.join(neighbours, F.col("id") == F.col("node"))
                    .select("seed", "depth", "other", "origem", "destino", "tipo", "direcao", "distance"), "steps")
        steps.append(step)
        frontier = save(step.select("seed", "depth", F.col("other").alias("id")).distinct()
                        .join(visited.select("seed", "id"), ["seed", "id"], "left_anti")
                        .select("seed", "depth", "id", F.lit(r + 1).alias("distance")), "frontier")
        visited = visited.unionByName(frontier)
    return visited.drop("depth"), reduce(DataFrame.unionByName, steps).drop("depth")


def _reached(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    return requests.join(nodes, "seed").filter(F.col("distance") <= F.col("nivel"))


def _read_edges(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    return requests.join(candidates, "seed").filter(F.col("distance") < F.col("nivel"))


def network_nodes(neighbours: DataFrame, requests: DataFrame) -> DataFrame:
    """(seed, nivel, id, distance) for each (seed, nivel) request."""
    nodes, _ = expand(neighbours, requests)
    return _reached(requests, nodes).select("seed", F.col("nivel").cast("int"), "id", F.col("distance").cast("int"))


def network_edges(neighbours: DataFrame, requests: DataFrame) -> DataFrame:
    """(seed, nivel, id, origem, destino, tipo, direcao): distinct edges read
    while expanding, keeping the least (distance, direcao, tipo) per pair."""
    _, candidates = expand(neighbours, requests)
    best = (_read_edges(requests, candidates).groupBy("seed", "nivel", "origem", "destino")
            .agg(F.min(F.struct("distance", "direcao", "tipo")).alias("b")))
    return best.select("seed", F.col("nivel").cast("int"),
                       F.concat(F.col("origem"), F.lit("->"), F.col("destino")).alias("id"),
                       "origem", "destino", F.col("b.tipo").alias("tipo"), F.col("b.direcao").alias("direcao"))


def network_totals(neighbours: DataFrame, requests: DataFrame) -> DataFrame:
    """(seed, nivel, total_nos, total_arestas): node and distinct-edge
    totals of each network request, from one expansion."""
    nodes, candidates = expand(neighbours, requests)
    n = _reached(requests, nodes).groupBy("seed", "nivel").agg(F.count(F.lit(1)).alias("total_nos"))
    e = (_read_edges(requests, candidates).select("seed", "nivel", "origem", "destino").distinct()
         .groupBy("seed", "nivel").agg(F.count(F.lit(1)).alias("total_arestas")))
    return (n.join(e, ["seed", "nivel"], "left")
            .select("seed", F.col("nivel").cast("int"), F.col("total_nos").cast("bigint"),
                    F.coalesce("total_arestas", F.lit(0)).cast("bigint").alias("total_arestas")))


# Section -> (direction seen from the seed, member prefix, skip branch edges, roles)
SECTION_RULES = {
    "empresas_controladas": ("saida", "PJ_", True, None),
    "empresas_controladoras": ("entrada", "PJ_", True, None),
    "socios_pf": ("entrada", "PF_", False, None),
    "socios_pj": ("entrada", "PJ_", False, CORPORATE_ROLES),
}


def group_sections(edges: DataFrame, seeds: DataFrame, cap: int = 100, sections=tuple(SECTION_RULES)) -> DataFrame:
    """(seed, secao, position, member, descricao): the one-hop ownership
    sections of every seed, each capped at `cap` distinct (member,
    descricao) pairs in that order.

    One pass: every edge is seen from both ends (an array of two views,
    exploded), joined once with the seeds, tagged with the sections it
    belongs to, de-duplicated and numbered per (seed, section)."""
    s = _seed_ids(seeds)
    e = edges.filter(F.col("id1").isNotNull() & F.col("id2").isNotNull())
    sides = e.select(F.explode(F.array(
        F.struct(F.lit("saida").alias("dir"), F.col("id1").alias("sid"), F.col("id2").alias("member"),
                 F.col("descricao")),
        F.struct(F.lit("entrada").alias("dir"), F.col("id2").alias("sid"), F.col("id1").alias("member"),
                 F.col("descricao")))).alias("x")).select("x.*")
    tags = []
    for name in sections:
        direction, prefix, skip_branch, roles = SECTION_RULES[name]
        cond = (F.col("dir") == direction) & F.col("member").startswith(prefix)
        if skip_branch:
            cond = cond & (F.col("descricao") != "filial")
        if roles is not None:
            cond = cond & F.col("descricao").isin(*roles)
        tags.append(F.when(cond, F.lit(name)))
    tagged = (sides.join(s, "sid")
              .select("seed", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("secao"),
                      "member", "descricao")
              .distinct())
    return _numbered(tagged, ["seed", "secao"], ["member", "descricao"], cap)


def _section(edges: DataFrame, seeds: DataFrame, name: str, cap: int) -> DataFrame:
    return group_sections(edges, seeds, cap, (name,))


def held_companies(edges: DataFrame, seeds: DataFrame, cap: int = 100) -> DataFrame:
    return _section(edges, seeds, "empresas_controladas", cap).select(
        F.col("seed").alias("cnpj"), "position", T.strip_prefix("member").alias("empresa"), "descricao")


def holding_companies(edges: DataFrame, seeds: DataFrame, cap: int = 100) -> DataFrame:
    return _section(edges, seeds, "empresas_controladoras", cap).select(
        F.col("seed").alias("cnpj"), "position", T.strip_prefix("member").alias("empresa"), "descricao")


def person_partners(edges: DataFrame, seeds: DataFrame, cap: int = 100) -> DataFrame:
    return _section(edges, seeds, "socios_pf", cap).select(
        F.col("seed").alias("cnpj"), "position", T.strip_prefix("member").alias("pessoa"), "descricao")


def corporate_partners(edges: DataFrame, seeds: DataFrame, cap: int = 100) -> DataFrame:
    return _section(edges, seeds, "socios_pj", cap).select(
        F.col("seed").alias("cnpj"), "position", T.strip_prefix("member").alias("empresa"), "descricao")


def economic_group_members(edges: DataFrame, peers: DataFrame, seeds: DataFrame, cap: int = 100) -> DataFrame:
    """The seven member lists of each seed's one-hop group in one long
    table: (cnpj, secao, position, membro, detalhe)."""
    ownership = group_sections(edges, seeds, cap).select(
        F.col("seed").alias("cnpj"), "secao", "position", T.strip_prefix("member").alias("membro"),
        F.col("descricao").alias("detalhe"))
    names = {"end": "enderecos_compartilhados", "tel": "telefones_compartilhados",
             "email": "emails_compartilhados"}
    secao = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])[F.col("descricao")]
    shared = peers.select("cnpj", secao.alias("secao"), "position", F.col("peer").alias("membro"),
                          F.col("valor_compartilhado").alias("detalhe"))
    return ownership.unionByName(shared)


ECONOMIC_SECTIONS = ("empresas_controladas", "empresas_controladoras", "socios_pf", "socios_pj",
                     "enderecos_compartilhados", "telefones_compartilhados", "emails_compartilhados")


def economic_group(members: DataFrame, seeds: DataFrame) -> DataFrame:
    """One row per seed with the row count of each section (0 if empty)."""
    counts = members.groupBy("cnpj").agg(
        *[F.count_if(F.col("secao") == s).cast("bigint").alias(s) for s in ECONOMIC_SECTIONS])
    s = seeds.select(F.col("seed").alias("cnpj")).distinct()
    return s.join(counts, "cnpj", "left").select(
        "cnpj", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ECONOMIC_SECTIONS])
