"""Access to the landed registry tables.

`Registry` bundles the registry extracts, the code tables, the API account
and request tables and the postal-enrichment inputs of one snapshot folder
(one Parquet dataset per table). Everything is lazy; reading a table only
plans a scan, so column pruning and filter push-down reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions import text as T
from quadro.sources.files import LAYOUTS, layout_schema

# Above this many rows a code table is joined without a broadcast hint and
# the planner decides from runtime statistics.
CODE_BROADCAST_MAX_ROWS = 2_000_000

CODE_TABLES = ("cnae", "motivo", "municipio", "natureza_juridica", "pais", "qualificacao_socio")


@dataclass
class Registry:
    """Lazy handles on the tables of one snapshot folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Registry":
        """A registry over DataFrames already read (CSV scans, loaded tables)."""
        reg = cls(spark, "")
        reg._cache.update(frames)
        return reg

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read.schema(layout_schema(name)) if name in LAYOUTS else self.spark.read
            self._cache[name] = reader.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        return self._cache[name]

    @property
    def empresas(self) -> DataFrame:
        return self.table("empresas")

    @property
    def estabelecimentos(self) -> DataFrame:
        return self.table("estabelecimentos")

    @property
    def socios(self) -> DataFrame:
        return self.table("socios")

    @property
    def simples(self) -> DataFrame:
        return self.table("simples")

    @property
    def codigos(self) -> DataFrame:
        return self.table("codigos")

    @property
    def usuarios(self) -> DataFrame:
        return self.table("usuarios")

    @property
    def acessos(self) -> DataFrame:
        return self.table("acessos")

    def sites(self, spread_out: bool = False) -> DataFrame:
        """Site rows with their derived 14-character id; `spread_out` for
        CPU-heavy per-row work (see `spread`)."""
        df = self.estabelecimentos
        return (spread(df) if spread_out else df).withColumn("cnpj", T.site_id())

    @cached_property
    def codes_are_small(self) -> bool:
        """Whether the code tables may be broadcast. The registry's code
        tables are fixed dictionaries; the row count proves it per load."""
        return self.codigos.count() <= CODE_BROADCAST_MAX_ROWS

    def lookup(self, tabela: str) -> DataFrame:
        """(codigo, descricao) of one code table, one row per code: a code
        listed twice resolves to its smallest description."""
        df = (self.codigos.filter(F.col("tabela") == tabela)
              .groupBy("codigo").agg(F.min("descricao").alias("descricao")))
        return F.broadcast(df) if self.codes_are_small else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer partitions than the cluster
    has cores (a small table stored as one row group), so expensive per-row
    expressions run on every core. Large scans already have many splits
    and are returned unchanged, without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
