"""Expected loans per item type and month, from past circulation.

Single item types have few loans a month, so the shape of the year and the trend come from all
types together: a straight line through the loans per day of the last three years, corrected
by how far each calendar month usually lies from it.  A type gets its share of those years'
loans.  Only monthly counts are read by the model, a table that doesn't grow with the loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.functions.dates import month_start
from circulo.operators.loans import distinct_loans, with_item_type
from circulo.sources.outputs import materialize

#: Months that the line is fitted to.
HISTORY = 36
#: A calendar month's own pattern counts fully only where it rests on many more loans than these.
STEADY_LOANS = 1000


def monthly_loans(loans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Loans per month and item type; the type is null for items that are not catalogued."""
    typed = with_item_type(distinct_loans(loans, columns=["loan_id", "item_id", "loan_date"]), catalogue)
    return typed.groupBy(month_start("loan_date").alias("month"), "item_type").agg(F.count("*").alias("loans"))


def forecast_year(counts: DataFrame, year: int) -> DataFrame:
    """Expected loans of each month of ``year`` and type, from the months before that year only."""
    spark = counts.sparkSession
    past = counts.where(F.col("month") < F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    months = spark.range(-HISTORY, 12).select(
        F.col("id").alias("at"), F.add_months(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.col("id").cast("int")).alias("month"))
    days = F.dayofmonth(F.last_day("month"))
    totals = (months.join(past.groupBy("month").agg(F.sum("loans").alias("loans")), "month", "left")
              .withColumn("loans", F.when(F.col("at") < 0, F.coalesce("loans", F.lit(0)))))
    whole = Window.partitionBy()
    rate = F.col("loans") / days
    line = F.regr_intercept(rate, F.col("at")).over(whole) + F.regr_slope(rate, F.col("at")).over(whole) * F.col("at")
    trend = totals.withColumn("trend", F.greatest(F.lit(0.0), line) * days)
    same = Window.partitionBy(F.month("month"))
    usual = F.sum(F.when(F.col("at") < 0, F.col("trend"))).over(same)
    season = (F.sum("loans").over(same) + STEADY_LOANS) / (usual + STEADY_LOANS)
    expected = trend.withColumn("expected", F.col("trend") * season).where("at >= 0").select("month", "expected")

    recent = F.when(F.col("month") >= F.make_date(F.lit(year - HISTORY // 12), F.lit(1), F.lit(1)), F.col("loans")).otherwise(0)
    types = past.groupBy("item_type").agg(F.sum(recent).alias("recent"))
    shares = types.withColumn("share", F.coalesce(F.try_divide("recent", F.sum("recent").over(whole)), F.lit(0.0)))
    # Twelve months for each type that has a loan.
    return (shares.withColumn("at", F.explode(F.sequence(F.lit(1), F.lit(12))))
            .join(F.broadcast(expected.withColumn("at", F.month("month"))), "at")
            .select("month", "item_type", (F.col("expected") * F.col("share")).alias("expected_loans")))


def item_demand_forecast(loans: DataFrame, catalogue: DataFrame, year: int = 2025) -> DataFrame:
    """The forecast for ``year``, and that for the year before beside what happened."""
    counts = materialize(monthly_loans(loans, catalogue))
    tested = forecast_year(counts, year - 1).alias("f").join(
        counts.alias("c"), F.expr("f.month = c.month and f.item_type <=> c.item_type"), "left").select(
        "f.month", "f.item_type", "expected_loans", F.coalesce("c.loans", F.lit(0)).alias("actual_loans"))
    return tested.unionByName(forecast_year(counts, year).withColumn("actual_loans", F.lit(None).cast("long")))
