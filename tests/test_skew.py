"""Results stay exact when one member and one item hold a large share of all loans.

The test builds its own copy of the small tables in which member 1 holds a
third of the loans and item 1 a quarter, forces sort-merge joins and a tiny
skew threshold so that adaptive execution actually splits the hot
partitions, and compares the jobs with their reference SQL.
"""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from circulo.plans import jobs
from tests.oracle import TABLES, compare, reference_sql

SKEWED_JOBS = ["loan_history", "items_overdue", "member_loan_summary", "item_loan_summary",
               "monthly_circulation", "overdue_loans_report", "check_foreign_keys",
               "members_without_loans", "record_returns", "process_returns", "dedupe_loans",
               "fee_fine_reconciliation", "top_borrowed_items"]


@pytest.fixture(scope="module")
def skewed_dir(small_dir):
    folder = tempfile.mkdtemp(prefix="circulo-skewed-")
    for t in TABLES:
        shutil.copy(f"{small_dir}/{t}.parquet", f"{folder}/{t}.parquet")
    loans = pq.read_table(f"{small_dir}/loans.parquet")
    ids = loans.column("loan_id")
    hot_member = pc.equal(pc.bit_wise_and(ids, 3), 0)
    hot_item = pc.equal(pc.bit_wise_and(ids, 7), 1)
    member = pc.if_else(pc.or_(hot_member, pc.equal(pc.bit_wise_and(ids, 7), 2)), pa.scalar(1, pa.int64()),
                        loans.column("member_id"))
    item = pc.if_else(pc.or_(hot_item, pc.equal(pc.bit_wise_and(ids, 7), 3)), pa.scalar(1, pa.int64()),
                      loans.column("item_id"))
    loans = loans.set_column(loans.schema.get_field_index("member_id"), "member_id", member)
    loans = loans.set_column(loans.schema.get_field_index("item_id"), "item_id", item)
    os.remove(f"{folder}/loans.parquet")
    # Many row groups give many map tasks, so a hot partition can be split.
    pq.write_table(loans, f"{folder}/loans.parquet", row_group_size=300)
    return folder


@pytest.fixture()
def skew_settings(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1k"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", SKEWED_JOBS)
def test_exact_under_skew(spark, skewed_dir, skew_settings, name):
    ok, why = compare(getattr(jobs, name)(spark, skewed_dir), skewed_dir, reference_sql(name))
    assert ok, why


def test_hot_member_share(spark, skewed_dir):
    loans = pq.read_table(f"{skewed_dir}/loans.parquet").to_pandas()
    assert (loans.member_id == 1).mean() > 0.33 and (loans.item_id == 1).mean() > 0.24


def test_salted_join_equals_plain_join_and_spreads_hot_keys(spark):
    from pyspark.sql import functions as F
    from circulo.operators.skew import hot_keys, salted_join
    big = spark.range(0, 6000).select(F.col("id").alias("row"),
                                      F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 97).alias("k"))
    small = spark.createDataFrame([(k, f"v{k}-{j}") for k in range(0, 50) for j in range(3)], "k long, v string")
    hot = hot_keys(big, "k", 0.2, buckets=8).collect()
    assert [(r.k, r[1]) for r in hot] == [(1, 3)]
    for how in ["inner", "left"]:
        want = sorted(big.join(small, "k", how).collect())
        got = salted_join(big, small, "k", how, min_share=0.2, buckets=8)
        assert sorted(got.select(*big.join(small, "k", how).columns).collect()) == want
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        joined = salted_join(big, small, "k", "inner", min_share=0.2, buckets=8)
        parts = joined.where("k = 1").select(F.spark_partition_id().alias("p")).distinct().count()
        plain = big.join(small, "k").where("k = 1").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert plain == 1 and parts > 1


@pytest.mark.parametrize("name", ["monthly_circulation", "overdue_loans_report", "loans_due",
                                  "check_foreign_keys"])
def test_adaptive_execution_splits_hot_partitions(spark, skewed_dir, skew_settings, name):
    # Many-to-one joins on member or item are left to adaptive execution; with
    # enough map tasks (coalescing off here, as on a large input) it splits them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = getattr(jobs, name)(spark, skewed_dir)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert "skew=true" in plan
