"""Per-member, per-item and per-period summaries of loans, fines and repayments.

Aggregations run with partial (map-side) aggregation, so a member or item
that holds a large share of the rows sends one partial row per task into the
shuffle instead of all of its rows.  Money is summed as exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.functions.dates import month_start
from circulo.functions.fees import DEFAULT_RATE, as_date, is_overdue, overdue_fee
from circulo.functions.text import fold
from circulo.operators.loans import distinct_loans, open_loan, with_item_type


def _flag(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def member_loan_summary(members: DataFrame, loans: DataFrame, as_of="2025-01-01",
                        rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Per member: loans, open and overdue loans, accrued fee and last loan date."""
    due, ret = F.col("loan_due_date"), F.col("loan_return_date")
    l = distinct_loans(loans, F.col("member_id").isNotNull(),
                       ["loan_id", "member_id", "loan_date", "loan_due_date", "loan_return_date"])
    per = l.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans"),
        _flag(open_loan()).alias("open_loans"),
        _flag(is_overdue(due, ret, as_of)).alias("overdue_loans"),
        F.sum(overdue_fee(due, ret, as_of, rate).cast("decimal(12,1)")).alias("accrued_fee"),
        F.max("loan_date").alias("last_loan_date"),
    )
    return members.select("member_id").join(per, "member_id", "left").select(
        "member_id",
        F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
        F.coalesce("open_loans", F.lit(0)).cast("long").alias("open_loans"),
        F.coalesce("overdue_loans", F.lit(0)).cast("long").alias("overdue_loans"),
        F.coalesce("accrued_fee", F.lit(0)).cast("decimal(22,1)").alias("accrued_fee"),
        "last_loan_date",
    )


def item_loan_summary(catalogue: DataFrame, loans: DataFrame) -> DataFrame:
    """Per catalogue item: loans, open loans, distinct borrowers, first and last loan date.

    The distinct borrower count is planned by Spark as a two-level
    aggregation keyed first by (item, member), which spreads hot items.
    """
    l = distinct_loans(loans, columns=["loan_id", "item_id", "member_id", "loan_date",
                                       "loan_return_date"])
    per = l.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("loans"),
        _flag(open_loan()).alias("open_loans"),
        F.count_distinct("member_id").alias("borrowers"),
        F.min("loan_date").alias("first_loan_date"),
        F.max("loan_date").alias("last_loan_date"),
    )
    return catalogue.select("item_id").join(per, "item_id", "left").select(
        "item_id",
        F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
        F.coalesce("open_loans", F.lit(0)).cast("long").alias("open_loans"),
        F.coalesce("borrowers", F.lit(0)).cast("long").alias("borrowers"),
        "first_loan_date", "last_loan_date",
    )


def member_fine_summary(fines: DataFrame) -> DataFrame:
    """Per member id in the fines table: number of fines and exact totals as stored."""
    return fines.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("fines"),
        F.sum("total_overdue_fine").cast("decimal(20,4)").alias("total_fined"),
        F.sum("fines_paid").cast("decimal(20,4)").alias("total_paid"),
        F.sum("fines_outstanding").cast("decimal(20,4)").alias("total_outstanding"),
    )


def monthly_circulation(loans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Loans and distinct borrowers per month and folded item type."""
    l = distinct_loans(loans, columns=["loan_id", "member_id", "item_id", "loan_date"])
    typed = with_item_type(l, catalogue).withColumn("month", month_start("loan_date"))
    return typed.groupBy("month", "item_type").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_distinct("member_id").alias("borrowers"),
    )


def overdue_by_item_type(loans: DataFrame, catalogue: DataFrame, as_of="2025-01-01",
                         rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Open overdue loans and their accrued fees per folded item type."""
    due, ret = F.col("loan_due_date"), F.col("loan_return_date")
    late = distinct_loans(loans, is_overdue(due, ret, as_of),
                          ["loan_id", "item_id", "loan_due_date", "loan_return_date"])
    typed = with_item_type(late, catalogue)
    return typed.groupBy("item_type").agg(
        F.count(F.lit(1)).alias("overdue_loans"),
        F.sum(overdue_fee(due, ret, as_of, rate).cast("decimal(12,1)")).cast("decimal(22,1)").alias("total_fee"),
    )


def repayment_daily_totals(repayments: DataFrame) -> DataFrame:
    """Number and exact amount of repayments per calendar day and folded method."""
    return (repayments
            .select(F.to_date("repayment_date").alias("repayment_day"),
                    fold("repayment_method").alias("repayment_method"), "amount_repaid")
            .groupBy("repayment_day", "repayment_method")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount_repaid").cast("decimal(29,4)").alias("amount")))


def fine_balance_reconciliation(fines: DataFrame, repayments: DataFrame) -> DataFrame:
    """Fines whose figures do not add up or whose repayments disagree with ``fines_paid``."""
    repaid = repayments.groupBy("fine_id").agg(F.sum("amount_repaid").alias("repaid"))
    joined = fines.join(repaid, "fine_id", "left").select(
        "fine_id", "member_id", "total_overdue_fine", "fines_paid", "fines_outstanding",
        F.coalesce("repaid", F.lit(0)).cast("decimal(29,4)").alias("repaid"))
    checked = (joined
               .withColumn("balance_ok", F.col("total_overdue_fine")
                           == F.col("fines_paid") + F.col("fines_outstanding"))
               .withColumn("repaid_ok", F.col("repaid") == F.col("fines_paid")))
    return checked.where(~F.col("balance_ok") | ~F.col("repaid_ok"))


def fee_fine_reconciliation(loans: DataFrame, fines: DataFrame, as_of="2025-01-01",
                            rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Members whose accrued fees on open loans differ from their recorded outstanding fines."""
    due, ret = F.col("loan_due_date"), F.col("loan_return_date")
    late = distinct_loans(loans, is_overdue(due, ret, as_of) & F.col("member_id").isNotNull(),
                          ["loan_id", "member_id", "loan_due_date", "loan_return_date"])
    accrued = late.groupBy("member_id").agg(
        F.sum(overdue_fee(due, ret, as_of, rate).cast("decimal(12,1)")).alias("accrued_fee"))
    owed = (fines.where(F.col("member_id").isNotNull())
                 .groupBy("member_id").agg(F.sum("fines_outstanding").alias("fines_outstanding")))
    # A member absent from both sides has 0 against 0, so the full outer join
    # of the two per-member totals covers every member that can differ.
    both = (accrued.join(owed, "member_id", "full")
            .select("member_id",
                    F.coalesce("accrued_fee", F.lit(0)).cast("decimal(22,1)").alias("accrued_fee"),
                    F.coalesce("fines_outstanding", F.lit(0)).cast("decimal(20,4)").alias("fines_outstanding")))
    return both.where(F.col("accrued_fee") != F.col("fines_outstanding"))


# Activity segments: days since the last loan that separate active, lapsing and dormant members.
ACTIVE_DAYS = 90
LAPSING_DAYS = 365


def member_activity_segments(members: DataFrame, loans: DataFrame, as_of="2025-01-01") -> DataFrame:
    """Per member: last loan, loans in the past year, and an outreach segment as of ``as_of``.

    Segments: ``departed`` (left on or before ``as_of``), ``never`` (no loan
    on or before ``as_of``), ``active`` (last loan within 90 days),
    ``lapsing`` (within 365 days) and ``dormant``.  Loans after ``as_of`` are
    ignored, so the report can be rerun for any past date.
    """
    day = as_date(as_of)
    l = distinct_loans(loans, (F.col("loan_date") <= day) & F.col("member_id").isNotNull(),
                       ["loan_id", "member_id", "loan_date"])
    per = l.groupBy("member_id").agg(
        F.max("loan_date").alias("last_loan_date"),
        _flag(F.col("loan_date") > F.date_sub(day, LAPSING_DAYS)).alias("loans_last_year"))
    m = members.select("member_id", "date_left").join(per, "member_id", "left")
    days = F.datediff(day, F.col("last_loan_date"))
    segment = (F.when(F.col("date_left") <= day, F.lit("departed"))
                .when(F.col("last_loan_date").isNull(), F.lit("never"))
                .when(days <= ACTIVE_DAYS, F.lit("active"))
                .when(days <= LAPSING_DAYS, F.lit("lapsing"))
                .otherwise(F.lit("dormant")))
    return m.select("member_id", "last_loan_date", days.cast("int").alias("days_since_last_loan"),
                    F.coalesce("loans_last_year", F.lit(0)).cast("long").alias("loans_last_year"),
                    segment.alias("segment"))
