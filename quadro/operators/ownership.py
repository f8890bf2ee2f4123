"""The ownership multigraph: partners, representatives and branches pointing
at what they hold or represent.

Partner arms are built from one scan of the partner rows: each row becomes
an array of up to three optional edges that is exploded, so the six
partner arms share the read and the two code lookups (broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.functions import text as T
from quadro.functions.vocab import NO_REPRESENTATIVE
from quadro.sources.tables import Registry

PARTNER_ARMS = ("company_partner", "person_partner", "foreign_partner",
                "rep_of_foreign", "rep_of_company", "rep_of_person")
EDGE_COLUMNS = ["id1", "id2", "descricao", "comentario"]


def headquarters(reg: Registry) -> DataFrame:
    """(cnpj_basico, hq): the smallest head-office site id of each root."""
    return (reg.estabelecimentos.filter(F.col("matriz_filial") == "1")
            .groupBy("cnpj_basico").agg(F.min(T.site_id()).alias("hq")))


def attach_headquarters(reg: Registry, partners: DataFrame | None = None) -> DataFrame:
    """Partner rows with `cnpj`, their company's head office (NULL without
    one). A left join against one row per root, so the row count of the
    partners never changes."""
    partners = partners if partners is not None else reg.socios
    return (partners.join(headquarters(reg), "cnpj_basico", "left")
            .withColumnRenamed("hq", "cnpj"))


def _partner_rows(reg: Registry) -> DataFrame:
    qual = reg.lookup("qualificacao_socio")
    q1 = qual.select(F.col("codigo").alias("_q"), F.col("descricao").alias("_qdesc"))
    q2 = qual.select(F.col("codigo").alias("_r"), F.col("descricao").alias("_rdesc"))
    p = attach_headquarters(reg)
    return (p.join(q1, p.qualificacao_socio == q1._q, "left")
            .join(q2, p.qualificacao_representante_legal == q2._r, "left"))


def _edge(arm: str, cond: Column, id1: Column, id2: Column, descricao: Column) -> Column:
    e = F.struct(F.lit(arm).alias("arm"), id1.alias("id1"), id2.alias("id2"),
                 descricao.alias("descricao"), F.lit("socios").alias("comentario"))
    return F.when(cond, e)


def _partner_edge_array(arms) -> Column:
    doc, nome = F.col("cnpj_cpf_socio"), F.col("nome_socio")
    n = F.length(doc)
    has_rep = F.col("representante_legal") != NO_REPRESENTATIVE
    held = F.concat(F.lit("PJ_"), F.col("cnpj"))
    rep = F.concat(F.lit("PF_"), F.col("representante_legal"), F.lit("-"), F.col("nome_representante"))
    person = F.concat(F.lit("PF_"), doc, F.lit("-"), nome)
    foreign = F.concat(F.lit("PE_"), nome)
    company = F.concat(F.lit("PJ_"), doc)
    rdesc = F.concat(F.lit("rep-sócio-"), F.coalesce(F.col("_rdesc"), F.lit("Representante")))
    spec = {
        "company_partner": (n == 14, company, held, F.coalesce(F.col("_qdesc"), F.lit("Sócio"))),
        "person_partner": ((n == 11) & (nome != ""), person, held, F.coalesce(F.col("_qdesc"), F.lit("Sócio"))),
        "foreign_partner": (doc == "", foreign, held, F.coalesce(F.col("_qdesc"), F.lit("Sócio Exterior"))),
        "rep_of_foreign": ((doc == "") & has_rep, rep, foreign, rdesc),
        "rep_of_company": ((n == 14) & has_rep, rep, company, rdesc),
        "rep_of_person": ((n == 11) & has_rep, rep, person, rdesc),
    }
    return F.filter(F.array(*[_edge(a, *spec[a]) for a in arms]), lambda e: e.isNotNull())


def partner_edges(reg: Registry, arms=PARTNER_ARMS) -> DataFrame:
    """Edges of the requested partner arms, with an `arm` column."""
    return (_partner_rows(reg).select(F.explode(_partner_edge_array(arms)).alias("e"))
            .select("e.arm", *[f"e.{c}" for c in EDGE_COLUMNS]))


def branch_edges(reg: Registry) -> DataFrame:
    """PJ_branch -> PJ_hq for every pair of branch and head-office rows of a
    root (two head offices give two edges; repeated rows multiply)."""
    sites = reg.estabelecimentos.select("cnpj_basico", "matriz_filial", T.site_id().alias("cnpj"))
    branches = sites.filter(F.col("matriz_filial") == "2").select("cnpj_basico", F.col("cnpj").alias("b"))
    hqs = sites.filter(F.col("matriz_filial") == "1").select("cnpj_basico", F.col("cnpj").alias("h"))
    return (branches.join(hqs, "cnpj_basico")
            .select(F.concat(F.lit("PJ_"), F.col("b")).alias("id1"),
                    F.concat(F.lit("PJ_"), F.col("h")).alias("id2"),
                    F.lit("filial").alias("descricao"), F.lit("estabelecimento").alias("comentario")))


def arm(reg: Registry, name: str) -> DataFrame:
    """One arm of the graph by name (a partner arm or 'branch')."""
    if name == "branch":
        return branch_edges(reg)
    return partner_edges(reg, (name,)).select(*EDGE_COLUMNS)


def ownership_edges(reg: Registry) -> DataFrame:
    """All arms: (id1 holder, id2 held, descricao, comentario). Partner
    edges of a company without a head office keep id2 NULL."""
    return partner_edges(reg).select(*EDGE_COLUMNS).unionByName(branch_edges(reg))
