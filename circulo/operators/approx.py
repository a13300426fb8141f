"""Approximate circulation statistics with bounded memory.

* distinct borrowers per month use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, so the aggregation state per month
  is a fixed-size sketch however many members borrow;
* loan-duration quantiles use Spark's Greenwald-Khanna sketch
  (``percentile_approx``), whose answers are durations present in the group
  and whose rank error is at most n / accuracy;
* heavily borrowed items come from one scan of loans: copies collapse in a
  (item, loan) partial aggregation, item counts are combined map-side, and
  only items above a threshold between the required bounds are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.functions.dates import month_start
from circulo.operators.loans import distinct_loans, with_item_type

# Relative standard deviation of the HyperLogLog++ sketch.
HLL_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Items whose share of all loans is at least 1/HEAVY_SHARE are reported.
HEAVY_SHARE = 1500


def approx_distinct_borrowers_by_month(loans: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Approximate distinct non-null borrowers per loan month."""
    return (loans.select(month_start("loan_date").alias("month"), "member_id")
                 .groupBy("month")
                 .agg(F.approx_count_distinct("member_id", rsd).cast("long").alias("approx_borrowers")))


def approx_loan_duration_quantiles(loans: DataFrame, catalogue: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of days on loan per folded item type, closed loans only."""
    closed = distinct_loans(
        loans,
        F.col("loan_return_date").isNotNull() & (F.col("loan_return_date") >= F.col("loan_date")),
        ["loan_id", "item_id", "loan_date", "loan_return_date"])
    typed = with_item_type(closed, catalogue).withColumn(
        "duration", F.datediff("loan_return_date", "loan_date"))
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (typed.groupBy("item_type").agg(q.alias("q"))
                 .select("item_type",
                         F.col("q")[0].cast("int").alias("p50"),
                         F.col("q")[1].cast("int").alias("p90"),
                         F.col("q")[2].cast("int").alias("p99")))


def approx_top_borrowed_items(loans: DataFrame, heavy_share: int = HEAVY_SHARE) -> DataFrame:
    """Items holding at least 1/``heavy_share`` of all distinct loans, with their counts.

    Counts are exact distinct-loan counts; the total is the sum of the item
    counts, computed as a scalar subquery over the same aggregate.
    """
    per_item = (loans.select("item_id", "loan_id").distinct()
                     .groupBy("item_id").agg(F.count(F.lit(1)).alias("approx_loans")))
    total = per_item.select(F.sum("approx_loans")).scalar()
    return per_item.where(F.col("approx_loans") * F.lit(heavy_share) >= total)
