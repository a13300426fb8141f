"""Spark settings the jobs are designed around.

The jobs never force a join strategy; they rely on adaptive query execution
to choose broadcast or sort-merge joins from runtime sizes, to coalesce small
shuffle partitions, and to split skewed partitions (one member holds a large
share of the loans).  These settings make that explicit.  Shuffle partitions
should be sized so that one partition holds roughly 128 MiB: start from
total shuffle bytes / 128 MiB and let AQE coalesce from there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app_name: str = "circulo", master: str | None = None,
            shuffle_partitions: int | None = None, **extra: str) -> SparkSession.Builder:
    """A session builder with the settings above; ``extra`` adds or overrides settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(int(shuffle_partitions))
    conf.update(extra)
    for key, value in conf.items():
        b = b.config(key, value)
    return b
