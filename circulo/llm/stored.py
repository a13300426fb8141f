"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulo.sources.outputs import new_output_dir, write_table


#: Rows go to Python in batches of at most so many bytes.  A batch lies outside the heap, in
#: buffers that double as they grow, so that large ones take an executor over its limit.
BATCH = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    name, size = BATCH
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the stored table.

    Later steps read it instead of repeating the work, and a lost executor costs no more
    than its running tasks.
    """
    path = new_output_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Size of the filter in bits: 8 MB at most are broadcast, however many ids there are.
FILTER_BITS = 1 << 26


def possibly_in(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Adds ``flag``: false where ``column`` is surely not in the one column of ``ids``.

    The test is a bitmap of fixed size with a bit for each id's hash.  If there are so many
    ids that it fills up, it only says "possibly" more often.
    """
    def bit(name: str):
        return F.pmod(F.xxhash64(name), F.lit(FILTER_BITS)) + 1

    name = ids.columns[0]
    bitmap = (ids.groupBy(F.bitmap_bucket_number(bit(name)).alias("id_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit(name))).alias("id_bits")))
    place = F.bitmap_bit_position(bit(column))
    byte = F.conv(F.hex(F.substring(F.col("id_bits"), (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return (df.join(F.broadcast(bitmap), F.bitmap_bucket_number(bit(column)) == F.col("id_bucket"), "left")
            .withColumn(flag, is_set).drop("id_bucket", "id_bits"))


def rows_of(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in the one column of ``ids``; other rows are mostly not shuffled."""
    likely = possibly_in(df, column, ids, "id_likely").where("id_likely")
    return likely.join(ids.withColumnRenamed(ids.columns[0], column), column, "left_semi").select(df.columns)
