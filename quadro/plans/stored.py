"""Tables derived from a registry folder, kept for all questions about it.

Normalising every site's contacts, building the graphs and indexing the search
terms is the work of an import; a question about a few sites should not repeat
it. Each table is stored when it is first needed and read from then on. It
belongs to the folder's files as they were, so a changed folder gets new ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.operators import contacts, network, ownership, search
from quadro.sources.files import output_root, read_table, versions, write_table
from quadro.sources.tables import Registry

SOURCES = ("empresas", "estabelecimentos", "socios", "codigos")


def snapshot_root(spark: SparkSession, root: str) -> str:
    """The folder for tables derived from the registry files in `root`, named
    by their names, sizes and times."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load([f"{root.rstrip('/')}/{name}.parquet" for name in SOURCES]))
    state = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    return f"{output_root(spark)}/snapshot-{int(state or 0) % 2**64:016x}"


class Stored:
    """The stored tables of one registry folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.reg, self.base = spark, Registry(spark, root), snapshot_root(spark, root)

    def _table(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        if not versions(self.spark, self.base, name):
            write_table(make(), self.base, name)
        return read_table(self.spark, self.base, name)

    @property
    def links(self) -> DataFrame:
        """Sites and the contacts they share: `contacts.contact_links`."""
        return self._table("link_ete", lambda: contacts.contact_links(self.reg))

    @property
    def first_holders(self) -> DataFrame:
        """`contacts.first_holders` of every shared contact."""
        return self._table("link_ete_primeiros", lambda: contacts.first_holders(self.links))

    @property
    def edges(self) -> DataFrame:
        """`ownership.ownership_edges`."""
        return self._table("ligacao", lambda: ownership.ownership_edges(self.reg))

    @property
    def neighbours(self) -> DataFrame:
        """`network.capped_adjacency` of every node."""
        return self._table("ligacao_vizinhos", lambda: network.capped_adjacency(self.edges))

    @property
    def terms(self) -> DataFrame:
        """`search.search_terms`."""
        return self._table("id_search", lambda: search.search_terms(self.reg, self.edges, self.links))

    @property
    def index(self) -> search.TrigramIndex:
        """Search terms with their trigrams and how many terms hold each."""
        postings = self._table("id_search_listas", lambda: search.postings(self.terms))
        counts = self._table("id_search_contagens", lambda: search.trigram_counts(postings))
        return search.TrigramIndex(self.terms, postings, counts)
