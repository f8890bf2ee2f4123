"""Companies joined by ownership, and who stands behind them, over chains of
any length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.operators.components import connected_components
from quadro.sources.scratch import save
from quadro.sources.tables import Registry


def company_partners(partners: DataFrame) -> DataFrame:
    """Distinct (cnpj_basico, socia): companies and their partner companies."""
    return (partners.filter(F.length("cnpj_cpf_socio") == 14)
            .select("cnpj_basico", F.substring("cnpj_cpf_socio", 1, 8).alias("socia")).distinct())


def corporate_groups(reg: Registry) -> DataFrame:
    """(cnpj_basico, grupo, empresas) for every company that the registry names:
    the smallest company joined to it by ownership in any direction, and how
    many companies the group has. A company without links is its own group."""
    links = company_partners(reg.socios)
    named = (reg.empresas.select("cnpj_basico").unionByName(reg.socios.select("cnpj_basico"))
             .unionByName(links.select(F.col("socia").alias("cnpj_basico"))).distinct())
    # Members and sizes are stored, so that a very large group's rows can be split in the join.
    members = save(connected_components(links.toDF("src", "dst")), "group_members")
    sizes = save(members.groupBy("component").agg(F.count(F.lit(1)).alias("empresas")), "group_sizes")
    grouped = members.join(sizes, "component").select(F.col("node").alias("cnpj_basico"), "component", "empresas")
    return (named.join(grouped, "cnpj_basico", "left")
            .select("cnpj_basico", F.coalesce("component", "cnpj_basico").alias("grupo"),
                    F.coalesce("empresas", F.lit(1)).cast("bigint").alias("empresas")))


def final_owners(partners: DataFrame) -> DataFrame:
    """(cnpj_basico, socio, niveis): the persons and foreign partners behind
    every company, directly (1) or through partner companies, with the fewest
    steps. Each pass hands the owners found last to the companies that their
    company is a partner of; cycles end because known owners are left out."""
    document, name = F.col("cnpj_cpf_socio"), F.col("nome_socio")
    owner = (F.when((F.length(document) == 11) & (name != ""), F.concat(F.lit("PF_"), document, F.lit("-"), name))
             .when(document == "", F.concat(F.lit("PE_"), name)))
    held = save(company_partners(partners), "company_partners")
    last = save(partners.select("cnpj_basico", owner.alias("socio")).filter(F.col("socio").isNotNull()).distinct(), "owners")
    levels: list[DataFrame] = []
    while not last.isEmpty():
        levels.append(last.withColumn("niveis", F.lit(len(levels) + 1)))
        known = reduce(DataFrame.unionByName, levels).select("cnpj_basico", "socio")
        behind = held.join(last.withColumnRenamed("cnpj_basico", "socia"), "socia").select("cnpj_basico", "socio").distinct()
        last = save(behind.join(known, ["cnpj_basico", "socio"], "left_anti"), "owners")
    return reduce(DataFrame.unionByName, levels) if levels else last.withColumn("niveis", F.lit(1))
