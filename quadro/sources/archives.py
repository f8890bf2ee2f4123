"""The registry as published: one dated folder per month, holding ZIP archives
whose members are headerless ';' CSV extracts.

A member belongs to a table by its name. Members can't be read in parts, so
each is one task's work, parsed in blocks.
"""

from __future__ import annotations

import fnmatch
import warnings
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as csv
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.sources.files import EXPECTED_ARCHIVES, FILE_PATTERNS, LAYOUTS
from quadro.sources.scratch import save

PUBLISHED_ENCODING = "ISO-8859-1"
BLOCK_BYTES = 2 << 20    # up to 32 blocks are read ahead of the parser


def table_columns(table: str) -> list[str]:
    """The columns of one of the ten published tables, in file order."""
    return LAYOUTS.get(table, LAYOUTS["codes"])


def _open(path: str) -> zipfile.ZipFile:
    files, inner = fs.FileSystem.from_uri(path)
    return zipfile.ZipFile(files.open_input_file(inner))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with _open(path) as archive:
                names = [i.filename for i in archive.infolist() if not i.is_dir()]
            tables = [next((t for t, p in FILE_PATTERNS.items() if fnmatch.fnmatchcase(n.upper(), p)), None) for n in names]
            yield pa.record_batch([pa.array([path] * len(names), pa.string()), pa.array(names, pa.string()),
                                   pa.array(tables, pa.string())], ["path", "member", "tabela"])


def archive_members(spark: SparkSession, folder: str, expected: int | None = EXPECTED_ARCHIVES) -> DataFrame:
    """(path, member, tabela) of every file inside the ZIP archives under
    `folder`; tabela is NULL for files that hold none of the ten tables. Warns
    unless `expected` archives are found."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
                .option("recursiveFileLookup", "true").load(folder).select("path"))
    n = archives.count()
    if expected is not None and n != expected:
        warnings.warn(f"found {n} archives under {folder}, expected {expected}", stacklevel=2)
    return save(archives.repartition(max(n, 1)).mapInArrow(_members, "path string, member string, tabela string"), "members")


def _rows(path: str, member: str, columns: list[str], encoding: str) -> Iterator[pa.RecordBatch]:
    """The rows of one member. A row must fit in a block: where one doesn't, the
    rest is read in larger blocks."""
    layout = pa.schema([(c, pa.string()) for c in columns])
    done, block = 0, BLOCK_BYTES
    while True:
        with _open(path) as archive, archive.open(member) as text:
            size = archive.getinfo(member).file_size
            if not size:
                return
            try:
                for rows in csv.open_csv(
                        text, csv.ReadOptions(column_names=columns, encoding=encoding, block_size=block, skip_rows_after_names=done),
                        csv.ParseOptions(delimiter=";", newlines_in_values=True),
                        csv.ConvertOptions(column_types=layout, strings_can_be_null=False)):
                    yield rows
                    done += rows.num_rows
                return
            except pa.ArrowInvalid as error:
                if "straddling" not in str(error) or block > size:
                    raise
        block *= 8


def scan_members(members: DataFrame, table: str, encoding: str = PUBLISHED_ENCODING) -> DataFrame:
    """The rows of one table from all its `members`, every field as text and
    exactly as written; blanks are ''."""
    columns = table_columns(table)
    chosen = members.filter(F.col("tabela") == table).select("path", "member")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, member in zip(*(c.to_pylist() for c in batch.columns)):
                yield from _rows(path, member, columns, encoding)

    # Dealt round-robin, so that each task gets one member.
    return chosen.repartition(max(chosen.count(), 1)).mapInArrow(read, ", ".join(f"{c} string" for c in columns))
