"""Ready-to-run jobs over a folder with the tables documents, pages, labels,
benchmark and embeddings, each with its production parameters.

Every function takes a SparkSession and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadro.llm import (decontamination, language_model, mixing, near_duplicates, personal_data, quality, sharding,
                        token_files, toxicity, url_filters, warc, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark text, re-parameterised or not."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    return sharding.document_shards(_table(spark, folder, "documents"), shards=8)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by URL rules and host trust."""
    return url_filters.judge_pages(_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity of every document."""
    return toxicity.scored_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data, and words that reveal it, in every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under the corpus's own model."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, as read back from them."""
    return token_files.tokenized_documents(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    documents = _table(spark, folder, "documents")
    return quality.assess(documents, quality.train(documents, _table(spark, folder, "labels")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, by four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter the weighted mix of sources."""
    return mixing.mixed_documents(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its table's first 16 principal components."""
    return whitening.whitened_vectors(_table(spark, folder, "embeddings"), components=16)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Web archives of all pages, as read back from them."""
    return warc.archived_pages(_table(spark, folder, "pages"))


# ------------------------------------------------- stages over documents

def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that quality rules or the classifier reject."""
    return quality.good_documents(docs, quality.train(docs, _table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, by five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark text."""
    return decontamination.remove_contaminated(docs, _table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that sources reach their shares."""
    return mixing.mixed(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds shard and slot: eight contiguous shards of nearly equal bytes."""
    return sharding.contiguous_shards(docs, 8, sharding.text_bytes())
