"""How the registry's sites change: between snapshots and over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions import text as T


def site_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(cnpj, mudanca, situacao_anterior, situacao_atual) for every site that
    differs between two snapshots of the sites table.

    A site is 'nova' if only `new` has it, 'removida' if only `old` has it, and
    'alterada' if its sets of distinct rows differ; repeated rows and row order
    do not matter. The status columns hold a site's smallest status in each
    snapshot, NULL where it is absent."""
    columns = new.columns
    rows = (old.select(*columns, F.lit(True).alias("_old"), F.lit(False).alias("_new"))
            .unionByName(new.select(*columns, F.lit(False).alias("_old"), F.lit(True).alias("_new")))
            .groupBy(*columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")))
    status = F.col("situacao_cadastral")
    sites = rows.groupBy(T.site_id().alias("cnpj")).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new"),
        F.max(F.col("_old") != F.col("_new")).alias("_differs"),
        F.min(F.when(F.col("_old"), status)).alias("situacao_anterior"),
        F.min(F.when(F.col("_new"), status)).alias("situacao_atual"))
    change = F.when(~F.col("_old"), "nova").when(~F.col("_new"), "removida").otherwise("alterada")
    return sites.filter("_differs").select("cnpj", change.alias("mudanca"), "situacao_anterior", "situacao_atual")


def _year(date: str):
    """Year of a yyyyMMdd text; NULL unless it is eight digits, not all 0."""
    return F.when(F.col(date).rlike(r"\A[0-9]{8}\z") & (F.col(date) != "00000000"), F.substring(date, 1, 4).cast("int"))


def site_demography(sites: DataFrame) -> DataFrame:
    """(ano, uf, divisao, abertos, baixados, saldo): sites opened and closed per
    year, state and activity division, and openings minus closures so far.
    A site's repeated rows count once."""
    closed = F.when(F.col("situacao_cadastral") == "08", _year("data_situacao_cadastral"))
    events = (sites.select("cnpj", "uf", F.substring("cnae_fiscal", 1, 2).alias("divisao"),
                           F.explode(F.array(F.struct(_year("data_inicio_atividades").alias("ano"), F.lit(1).alias("aberto")),
                                             F.struct(closed.alias("ano"), F.lit(0).alias("aberto")))).alias("e"))
              .select("cnpj", "uf", "divisao", "e.*").filter(F.col("ano").isNotNull()).distinct())
    so_far = Window.partitionBy("uf", "divisao").orderBy("ano")
    return (events.groupBy("ano", "uf", "divisao")
            .agg(F.sum("aberto").alias("abertos"), F.sum(1 - F.col("aberto")).alias("baixados"))
            .withColumn("saldo", F.sum(F.col("abertos") - F.col("baixados")).over(so_far)))
