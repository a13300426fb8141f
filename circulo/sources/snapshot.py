"""Verifiable snapshots of the five stored tables.

``snapshot_export`` writes every table to a new folder and, last, a
manifest with each table's row count and content digest.  The digest is
taken from the rows as they are written (Spark observes the aggregate during
the write job), so export reads the source once.  The per-table jobs are
independent and run concurrently.  ``snapshot_verify`` re-reads
each table, recomputes count and digest and compares them with the manifest;
a table that cannot be read is a failed verdict, not an error.
``restore_snapshot`` restores all tables to a new folder only when every
table verifies.  ``snapshot_changes`` lists the rows that differ between two
snapshots.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from circulo.functions.hashing import digest_columns
from circulo.operators.changes import compared, differing_ranges
from circulo.sources.outputs import path_exists, read_text, write_table, write_text
from circulo.sources.schemas import PRIMARY_KEYS, STORED_TABLES

MANIFEST = "_MANIFEST.json"

MANIFEST_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("row_count", LongType()),
    StructField("digest", StringType()),
])
VERDICT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("ok", BooleanType()),
    StructField("rows_expected", LongType()), StructField("rows_found", LongType()),
    StructField("reason", StringType()),
])
CHANGES_SCHEMA = "table_name string, row_key string, change string, changed_columns array<string>"
RESTORE_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("restored", BooleanType()),
    StructField("rows_restored", LongType()),
])


def table_digest(df: DataFrame) -> tuple[int, str]:
    """Row count and content digest of a table, in one aggregation."""
    row = df.agg(*digest_columns(df)).first()
    return int(row["row_count"]), str(row["digest"])


def snapshot_export(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write ``tables`` under ``folder`` (which must not exist) and the manifest last."""
    if path_exists(spark, folder):
        raise FileExistsError(f"snapshot folder already exists: {folder}")

    def export(item):
        name, df = item
        obs = Observation(f"snapshot_{name}")
        write_table(df.observe(obs, *digest_columns(df)), f"{folder}/{name}")
        m = obs.get
        return {"table_name": name, "row_count": int(m["row_count"]), "digest": str(m["digest"])}

    entries = _each(export, list(tables.items()))
    write_text(spark, f"{folder}/{MANIFEST}", json.dumps({"tables": entries}, sort_keys=True))
    return spark.createDataFrame([(e["table_name"], e["row_count"], e["digest"]) for e in entries],
                                 MANIFEST_SCHEMA)


def _each(fn, items: list) -> list:
    """Run independent per-table Spark jobs concurrently; results keep the input order."""
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(fn, items))


def read_manifest(spark: SparkSession, folder: str) -> list[dict]:
    return json.loads(read_text(spark, f"{folder}/{MANIFEST}"))["tables"]


def _verify_one(spark: SparkSession, folder: str, entry: dict) -> tuple:
    name, expected = entry["table_name"], int(entry["row_count"])
    schema = STORED_TABLES.get(name)
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        found, digest = table_digest(reader.parquet(f"{folder}/{name}"))
    except Exception as exc:  # an unreadable table is a verdict, not a failure of the job
        return (name, False, expected, None, f"unreadable: {type(exc).__name__}")
    if found != expected:
        return (name, False, expected, found, "row count differs")
    if digest != entry["digest"]:
        return (name, False, expected, found, "digest differs")
    return (name, True, expected, found, None)


def snapshot_verify(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per table named in the manifest."""
    verdicts = _each(lambda e: _verify_one(spark, folder, e), read_manifest(spark, folder))
    return spark.createDataFrame(verdicts, VERDICT_SCHEMA)


def restore_snapshot(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Restore every table to ``target`` if the whole snapshot verifies, else restore none."""
    verdicts = _each(lambda e: _verify_one(spark, folder, e), read_manifest(spark, folder))
    if not all(v[1] for v in verdicts):
        return spark.createDataFrame([(v[0], False, 0) for v in verdicts], RESTORE_SCHEMA)
    if path_exists(spark, target):
        raise FileExistsError(f"restore target already exists: {target}")

    def restore(verdict):
        name, expected = verdict[0], verdict[2]
        schema = STORED_TABLES.get(name)
        reader = spark.read.schema(schema) if schema is not None else spark.read
        write_table(reader.parquet(f"{folder}/{name}"), f"{target}/{name}")
        return (name, True, expected)

    restored = _each(restore, verdicts)
    write_text(spark, f"{target}/_RESTORED.json",
               json.dumps({"from": folder, "tables": [r[0] for r in restored]}, sort_keys=True))
    return spark.createDataFrame(restored, RESTORE_SCHEMA)


def snapshot_changes(spark: SparkSession, older: str, newer: str) -> DataFrame:
    """One row per table and key that was added, removed or changed between two snapshots.

    ``changed_columns`` names the columns that differ.  A table whose manifests agree is not
    read, and of the others only ranges of keys that differ are compared row by row.
    """
    old, new = ({e["table_name"]: e for e in read_manifest(spark, folder)} for folder in (older, newer))
    if old.keys() != new.keys():
        raise ValueError(f"the snapshots hold different tables: {sorted(old.keys() ^ new.keys())}")

    def changes(name: str) -> DataFrame:
        key = PRIMARY_KEYS[name]
        tables = (spark.read.schema(STORED_TABLES[name]).parquet(f"{folder}/{name}") for folder in (older, newer))
        rows = compared(*differing_ranges(*tables, key), key).where("change is not null")
        return rows.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), "change", "changed_columns")

    return reduce(DataFrame.unionByName, [changes(name) for name in old if old[name] != new[name]], spark.createDataFrame([], CHANGES_SCHEMA))
