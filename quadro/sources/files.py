"""File sources and sinks: registry CSV shards, snapshot folders, and versioned
Parquet outputs. Published ZIP archives are read by `archives`.

Writes never delete: every run writes a new version folder, so a rerun
replaces what readers see (they read the newest version) without touching
files an earlier run made.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column layouts of the headerless registry extracts, in file order.
LAYOUTS: dict[str, list[str]] = {
    "empresas": ["cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
                 "capital_social_str", "porte_empresa", "ente_federativo_responsavel"],
    "estabelecimentos": ["cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia",
                         "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao_cadastral",
                         "nome_cidade_exterior", "pais", "data_inicio_atividades", "cnae_fiscal",
                         "cnae_fiscal_secundaria", "tipo_logradouro", "logradouro", "numero", "complemento",
                         "bairro", "cep", "uf", "municipio", "ddd1", "telefone1", "ddd2", "telefone2",
                         "ddd_fax", "fax", "correio_eletronico", "situacao_especial", "data_situacao_especial"],
    "socios": ["cnpj_basico", "identificador_de_socio", "nome_socio", "cnpj_cpf_socio", "qualificacao_socio",
               "data_entrada_sociedade", "pais", "representante_legal", "nome_representante",
               "qualificacao_representante_legal", "faixa_etaria"],
    "simples": ["cnpj_basico", "opcao_simples", "data_opcao_simples", "data_exclusao_simples", "opcao_mei",
                "data_opcao_mei", "data_exclusao_mei"],
    "codes": ["codigo", "descricao"],
}
# File-name patterns of each extract in a landed snapshot.
FILE_PATTERNS = {"empresas": "*EMPRECSV*", "estabelecimentos": "*ESTABELE*", "socios": "*SOCIOCSV*",
                 "simples": "*SIMPLES.CSV*", "cnae": "*CNAECSV*", "motivo": "*MOTICSV*",
                 "municipio": "*MUNICCSV*", "natureza_juridica": "*NATJUCSV*", "pais": "*PAISCSV*",
                 "qualificacao_socio": "*QUALSCSV*"}
EXPECTED_ARCHIVES = 37
CSV_OPTIONS = {"sep": ";", "encoding": "ISO-8859-1", "quote": '"', "escape": '"', "header": "false",
               "multiLine": "true", "mode": "PERMISSIVE"}


def layout_schema(layout: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in LAYOUTS[layout]])


def scan_registry_csv(spark: SparkSession, path: str, layout: str, pattern: str | None = None) -> DataFrame:
    """Every shard of one extract under `path`: fixed all-string schema,
    Latin-1, ';'-separated, no header; blanks are '' (never NULL)."""
    reader = spark.read.schema(layout_schema(layout)).options(**CSV_OPTIONS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.option("recursiveFileLookup", "true").csv(path).fillna("")


def scan_code_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return scan_registry_csv(spark, path, "codes", FILE_PATTERNS[name])


def latest_snapshot(spark: SparkSession, root: str) -> str:
    """The lexically greatest folder directly under `root` whose name
    starts with '20' (files listed by Spark, the maximum taken as an
    aggregate; only the one folder name reaches the driver)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.regexp_replace("path", r"^file:", "").alias("p")))
    base = root.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    after = F.substring(F.col("p"), len(base) + 2, 1 << 30)
    best = (files.filter(F.col("p").startswith(base + "/"))
            .select(after.alias("a")).filter(F.col("a").contains("/"))
            .select(F.substring_index("a", "/", 1).alias("f")).filter(F.col("f").startswith("20"))
            .agg(F.max("f").alias("f")).first())
    if best is None or best["f"] is None:
        raise FileNotFoundError(f"no snapshot folder starting with '20' under {root}")
    return f"{root.rstrip('/')}/{best['f']}"


def scan_latest_snapshot(spark: SparkSession, root: str, layout: str) -> DataFrame:
    """One registry extract (a layout of LAYOUTS other than 'codes') of the
    latest dated snapshot under `root`; only that folder is read."""
    return scan_registry_csv(spark, latest_snapshot(spark, root), layout, FILE_PATTERNS[layout])


def new_version(base: str, name: str) -> str:
    """A fresh folder for one write of table `name`: base/name/v=<time>-<id>.
    Later versions have greater names."""
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + f".{now % 10**9:09d}"
    return f"{base.rstrip('/')}/{name}/v={stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Write `df` as a new version of table `name` under `base`; returns the path."""
    path = new_version(base, name)
    _write(df, path, partition_by, fmt, options)
    return path


def write_measured(df: DataFrame, base: str, name: str, **measures: Column) -> dict[str, int]:
    """Writes `df` as a new version of table `name` and returns the aggregates
    `measures` over its rows, taken while they are written; 0 without rows."""
    seen = Observation(name)
    _write(df.observe(seen, *[m.alias(k) for k, m in measures.items()]), new_version(base, name))
    return {k: seen.get.get(k) or 0 for k in measures}


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
           options: dict[str, str] | None = None) -> None:
    w = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def versions(spark: SparkSession, base: str, name: str) -> list[str]:
    """Paths of the completely written versions of a table, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}/v=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(s.getPath().getParent().toString() for s in found or [])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The newest complete version of a table, so a load replaces the one
    before it. Interrupted writes are passed over."""
    found = versions(spark, base, name)
    if not found:
        raise FileNotFoundError(f"no complete version of table {name} under {base}")
    return spark.read.parquet(found[-1])


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: `quadro.output.dir` if set, else the
    session's checkpoint folder (the cluster's shared storage), else the
    session's table warehouse."""
    out = spark.conf.get("quadro.output.dir", None)
    if out:
        return out
    cp = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if cp:
        return cp.rstrip("/") + "/quadro"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/quadro"
