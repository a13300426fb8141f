"""Training corpus in five stages: language, near-duplicates, benchmark leaks, secrets and the mix of sources.

Each stage takes the documents that the one before it kept and returns those that it keeps.
``run`` writes every stage's result to the cluster's shared folder and goes on from there, so
a lost executor repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulo.llm import decontaminate, language, mixing, nearduplicates, secrets
from circulo.llm.stored import stored
from circulo.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those unlike any language that the corpus is labelled with."""
    return docs.where(~language.train(docs).column("text")["rejected"])


def without_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, and one row of each doc_id."""
    gone = nearduplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    kept = docs.join(stored(gone, "duplicates"), "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    single = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a copy of a benchmark item."""
    leaks = decontaminate.contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret by its kind in brackets and keeps all documents."""
    clean = docs.withColumn("text", secrets.train(docs).redact("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often each is to be read."""
    return mixing.mix(docs).where("copies > 0")


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_duplicates),
    ("benchmark_leaks", without_benchmarks),
    ("secrets", without_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
