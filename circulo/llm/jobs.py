"""Runnable jobs: each reads its table from a data folder and returns one operator's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circulo.llm import decontaminate, exactduplicates, language, licences, mixing, nearduplicates, nearest, passages, personal, secrets, warc
from circulo.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = nearest.usable(_read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest.nearest(vectors, vectors.where("id % 100 = 0"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by fixed rules and by Markov models."""
    return secrets.find_secrets(_read(spark, data_dir, "documents"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return nearduplicates.near_duplicates(_read(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return warc.archived_pages(_read(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are labelled and not held out."""
    return language.identify(_read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mixed_sizes(_read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold copies of benchmark items, exact or edited."""
    return decontaminate.contaminated(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat across documents."""
    return passages.repeated_passages(_read(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return licences.find_licences(_read(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by fixed rules and a trained sequence model."""
    return personal.find_personal_data(_read(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that is kept."""
    return exactduplicates.exact_copies(_read(spark, data_dir, "documents"))
