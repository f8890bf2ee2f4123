"""Intermediate tables on storage that every executor can read.

Iterative jobs save their intermediate results here, so a lost executor
costs a re-read and not a recomputation of everything before it. The
folder is the one the cluster names in `spark.checkpoint.dir`; a temporary
one is made only where that setting is absent, as on a single machine.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_saved: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()   # tables that `save` wrote, and where


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for intermediate data, as a URI or path."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="quadro-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that nothing has used before."""
    return f"{shared_dir(spark)}/quadro-{uuid.uuid4().hex}/{name}"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back: lineage ends here,
    and the planner knows the size of what it reads."""
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _saved[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Removes the files of a table that came from `save`, once nothing reads
    it any more. Other tables are left alone."""
    path = _saved.pop(table, None)
    if path:
        spark = table.sparkSession
        files = spark._jvm.org.apache.hadoop.fs.Path(path)
        files.getFileSystem(spark._jsc.hadoopConfiguration()).delete(files, True)
