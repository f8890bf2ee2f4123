"""Headline counts over the registry, the graphs and the accounts.

Every measure is one conditional aggregate over one table (partial
aggregation, no joins); the one-row results are stacked as (metric,
value) rows and pivoted into a single row by a final tiny aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.sources.tables import Registry


def measures(df: DataFrame, **named: Column) -> DataFrame:
    """(metric, value) rows of named aggregates over one table."""
    row = df.agg(*[m.cast("bigint").alias(k) for k, m in named.items()])
    return row.select(F.explode(F.map_from_arrays(
        F.array(*[F.lit(k) for k in named]), F.array(*[F.col(k) for k in named]))).alias("metric", "value"))


def one_row(parts: list[DataFrame], order: list[str]) -> DataFrame:
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy().agg(
        *[F.coalesce(F.max(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).cast("bigint").alias(m)
          for m in order])


def table_counts(reg: Registry, edges: DataFrame, shared: DataFrame) -> DataFrame:
    """Headline counts; `shared` are the counts of `contacts.shared_contacts`."""
    parts = [
        measures(reg.empresas, total_empresas=F.count(F.lit(1))),
        measures(reg.estabelecimentos, total_estabelecimentos=F.count(F.lit(1)),
                  estabelecimentos_ativos=F.count_if(F.col("situacao_cadastral") == "02")),
        measures(reg.socios, total_socios=F.count(F.lit(1))),
        measures(edges, total_ligacoes=F.count(F.lit(1))),
        measures(shared, total_links=F.sum("linhas")),
    ]
    return one_row(parts, ["total_empresas", "total_estabelecimentos", "total_socios",
                           "estabelecimentos_ativos", "total_ligacoes", "total_links"])


def registry_stats(reg: Registry, edges: DataFrame, shared: DataFrame) -> DataFrame:
    """The statistics page; `shared` as in `table_counts`."""
    doc = F.col("cnpj_cpf_socio")
    parts = [
        measures(reg.empresas, empresas=F.count(F.lit(1))),
        measures(reg.estabelecimentos, estabelecimentos=F.count(F.lit(1)),
                  matrizes=F.count_if(F.col("matriz_filial") == "1"),
                  filiais=F.count_if(F.col("matriz_filial") == "2"),
                  ativos=F.count_if(F.col("situacao_cadastral") == "02")),
        measures(reg.socios, socios=F.count(F.lit(1)),
                  socios_pf=F.count_distinct(F.when(F.length(doc) == 11, doc)),
                  socios_pj=F.count_distinct(F.when(F.length(doc) == 14, doc))),
        measures(edges, ligacoes=F.count(F.lit(1))),
        measures(shared, **{name: F.sum(F.when(F.col("descricao") == kind, F.col("linhas")))
                            for name, kind in (("links_endereco", "end"), ("links_telefone", "tel"),
                                               ("links_email", "email"))}),
    ]
    return one_row(parts, ["empresas", "estabelecimentos", "matrizes", "filiais", "ativos", "socios",
                           "socios_pf", "socios_pj", "ligacoes", "links_endereco", "links_telefone",
                           "links_email"])


def accounts_by_plan(accounts: DataFrame) -> DataFrame:
    plan = F.col("is_active")
    return accounts.agg(F.count(F.lit(1)).cast("bigint").alias("total_usuarios"),
                        F.count_if(plan == 0).cast("bigint").alias("plano_gratuito"),
                        F.count_if(plan == 1).cast("bigint").alias("plano_pago"),
                        F.count_if(plan == 2).cast("bigint").alias("plano_ilimitado"))


VERSION = "quadro 0.1"
BACKEND = "Apache Spark (Parquet)"


def load_metadata(reg: Registry, as_of: _dt.date, spark: SparkSession | None = None) -> DataFrame:
    """Six (referencia, valor) rows: load date, three row counts, version
    and backend. The date is a parameter; the clock is never read."""
    spark = spark or reg.spark
    counts = one_row([measures(reg.empresas, total_empresas=F.count(F.lit(1))),
                      measures(reg.estabelecimentos, total_estabelecimentos=F.count(F.lit(1))),
                      measures(reg.socios, total_socios=F.count(F.lit(1)))],
                     ["total_empresas", "total_estabelecimentos", "total_socios"])
    fixed = spark.createDataFrame(
        [("data_importacao", as_of.strftime("%d/%m/%Y")), ("versao", VERSION), ("backend", BACKEND)],
        "referencia string, valor string")
    counted = counts.select(F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in counts.columns]),
        F.array(*[F.col(c).cast("string") for c in counts.columns]))).alias("referencia", "valor"))
    return fixed.unionByName(counted)


def request_report(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Requests, accounts, refusals and response times (mean, and approximate
    95th percentile) per UTC day and route. A request logged several times
    counts once. `decisions` (request_id, accepted) are those of the metering;
    routes that it leaves out have no refusals."""
    refused = decisions.filter(~F.col("accepted")).select("request_id", F.lit(1).alias("refused"))
    once = (requests.select("request_id", F.to_date(F.col("ts").cast("timestamp_ntz")).alias("dia"), "endpoint",
                            "user_email", "response_time_ms").dropDuplicates(["request_id"]))
    # Accounts are counted from distinct rows: a busy route's accounts spread over tasks.
    return (once.join(refused, "request_id", "left").groupBy("dia", "endpoint")
            .agg(F.count(F.lit(1)).alias("requisicoes"), F.count_distinct("user_email").alias("contas"),
                 F.count("refused").alias("recusadas"), F.avg("response_time_ms").alias("tempo_medio"),
                 F.percentile_approx("response_time_ms", 0.95, 10_000).cast("int").alias("tempo_p95")))
