"""Comparing two states of a table row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.functions.hashing import digest_columns, row_hash

#: Digests are taken for at most so many ranges of keys, so the list of those that differ stays small.
KEY_RANGES = 4096


def compared(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per key of either state: the key, ``change`` and ``changed_columns``.

    ``change`` is added, removed, changed or null.  Values are compared exactly, and null
    equals only null.  Rows that repeat a key must be copies and count once.
    """
    columns = sorted(c for c in before.columns if c != key)
    # Null keys match too.  Written as two plain columns, one shuffle serves both steps.
    held = [F.col(key).isNull().alias("none"), F.coalesce(key, F.lit(0)).alias("held")]
    old, new = (df.select(*held, *columns).repartition("none", "held").dropDuplicates(["none", "held"]).select("none", "held", F.struct(*columns).alias(side))
                for side, df in (("old", before), ("new", after)))
    rows = old.join(new, ["none", "held"], "full")
    differs = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
              .when(F.size(differs) > 0, F.lit("changed")))
    return rows.select(F.when(~F.col("none"), F.col("held")).alias(key), change.alias("change"), F.when(change == "changed", differs).alias("changed_columns"))


def change_counts(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: ``rows_before``, ``rows_added`` and ``rows_changed``, counting distinct keys.

    Rows are compared by their 64-bit hashes, so only keys and hashes are shuffled.
    """
    old, new = (df.select(F.col(key).alias("key"), row_hash(df.select(sorted(df.columns))).cast("long").alias("hash"), F.lit(is_new).alias("is_new"))
                for df, is_new in ((before, False), (after, True)))
    keys = old.unionByName(new).repartition("key").groupBy("key").agg(
        F.max(F.when(~F.col("is_new"), F.col("hash"))).alias("old"), F.max(F.when(F.col("is_new"), F.col("hash"))).alias("new"))
    return keys.agg(F.count("old").alias("rows_before"), F.count_if(F.col("old").isNull()).alias("rows_added"), F.count_if(F.col("old") != F.col("new")).alias("rows_changed"))


def differing_ranges(before: DataFrame, after: DataFrame, key: str, ranges: int = KEY_RANGES) -> tuple[DataFrame, DataFrame]:
    """The rows of both states in those ranges of the integer ``key`` where the states differ.

    Each range is reduced to a row count and a digest inside the scans, so rows of equal
    ranges are never shuffled.
    """
    low, high = before.select(key).unionByName(after.select(key)).agg(F.min(key), F.max(key)).first()
    width = 1 if low is None else (high - low) // ranges + 1
    number = F.coalesce(F.floor((F.col(key) - F.lit(low or 0)) / F.lit(width)), F.lit(-1)).cast("long")
    old, new = (df.groupBy(number.alias("range")).agg(*digest_columns(df)) for df in (before, after))
    same = old.join(new, ["range", "row_count", "digest"])
    apart = F.broadcast(old.select("range").union(new.select("range")).distinct().join(same, "range", "left_anti"))
    return tuple(df.withColumn("range", number).join(apart, "range", "left_semi").select(df.columns) for df in (before, after))
