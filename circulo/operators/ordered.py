"""Running values over ordered groups of any size.

A window over a group puts the whole group into one task.  Here the rows are sorted in ranges
instead, so a large group covers several parts.  A window runs inside each part, and what the
parts pass on to each other is worked out from one row per group and part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.sources.outputs import materialize


def in_parts(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Adds ``part``: the rows of a group are in order within and between its parts."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(tasks, *keys, *order).withColumn("part", F.spark_partition_id()))


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Adds ``out``, the sum of ``value`` over a row's group up to and with the row.

    ``order`` must tell the rows of a group apart, and ``keys`` must not be null.
    """
    rows = in_parts(df, keys, order)
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys, "part").agg(F.sum(value).alias("whole"))
              .select(*keys, "part", F.coalesce(F.sum("whole").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy(*keys, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn(out, F.sum(value).over(within)).join(before, [*keys, "part"])
            .withColumn(out, F.col(out) + F.col("before")).drop("part", "before"))
