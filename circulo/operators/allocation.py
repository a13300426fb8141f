"""Paying fines from repayments in order.

A member's fines, laid end to end, cover a stretch of money from zero to all they owe, and so
do their repayments.  Each place where a fine or a repayment ends cuts both stretches, and
the piece before it belongs to exactly one fine and one repayment: those that end next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.operators.ordered import in_parts, running_total
from circulo.sources.schemas import FINE_MONEY, PAYMENT_MONEY


def _pieces(ends: DataFrame) -> DataFrame:
    """Pieces between neighbouring ends (member_id, upto, fine_id or repayment_id) of both series."""
    order = ["upto", "is_repayment"]
    rows = in_parts(ends, ["member_id"], order)

    def following(name: str) -> F.Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct("upto", name)))[name].alias(f"first_{name}")

    parts = Window.partitionBy("member_id").orderBy("part")
    later = parts.rowsBetween(1, Window.unboundedFollowing)
    edges = (rows.groupBy("member_id", "part").agg(F.max("upto").alias("last"), following("fine_id"), following("repayment_id"))
             .select("member_id", "part", F.lag("last").over(parts).alias("before"),
                     *[F.first(f"first_{name}", ignorenulls=True).over(later).alias(f"next_{name}") for name in ("fine_id", "repayment_id")]))
    within = Window.partitionBy("member_id", "part").orderBy(*order)
    onward = within.rowsBetween(0, Window.unboundedFollowing)
    cut = rows.select("member_id", "part", "upto", F.lag("upto").over(within).alias("start"),
                      *[F.first(name, ignorenulls=True).over(onward).alias(name) for name in ("fine_id", "repayment_id")])
    return cut.join(edges, ["member_id", "part"]).select(
        "member_id", F.coalesce("fine_id", "next_fine_id").alias("fine_id"), F.coalesce("repayment_id", "next_repayment_id").alias("repayment_id"),
        (F.col("upto") - F.coalesce("start", "before", F.lit(0))).alias("amount"))


def allocate_repayments(repayments: DataFrame, fines: DataFrame) -> DataFrame:
    """Which fine each repayment pays, and with how much.

    A member's repayments pay their fines in order of fine_id, each up to its total before
    the next one.  What is left over, amounts that aren't positive, and payments for fines
    or members that don't exist keep a row without a fine.  A repayment's rows sum to its amount.
    """
    holders = fines.select("fine_id", "member_id")
    paid = repayments.select("repayment_id", "fine_id", "repayment_date", "amount_repaid").join(holders, "fine_id", "left")
    usable = (F.col("amount_repaid") > 0) & F.col("member_id").isNotNull()
    owed = fines.where("total_overdue_fine > 0 and member_id is not null").select(
        "member_id", F.lit(False).alias("is_repayment"), F.lit(None).cast("timestamp_ntz").alias("at"), F.col("fine_id").alias("id"),
        "fine_id", F.lit(None).cast("long").alias("repayment_id"), F.col("total_overdue_fine").cast(PAYMENT_MONEY).alias("amount"))
    given = paid.where(usable).select(
        "member_id", F.lit(True).alias("is_repayment"), F.col("repayment_date").alias("at"), F.col("repayment_id").alias("id"),
        F.lit(None).cast("long").alias("fine_id"), "repayment_id", F.col("amount_repaid").alias("amount"))
    ends = running_total(owed.unionByName(given), ["member_id", "is_repayment"], ["at", "id"], "amount", "upto")
    pieces = _pieces(ends.select("member_id", "is_repayment", "upto", "fine_id", "repayment_id")).where("amount > 0 and repayment_id is not null")
    unused = paid.where(~F.coalesce(usable, F.lit(False))).select(
        "repayment_id", F.lit(None).cast("long").alias("fine_id"), "member_id", F.col("amount_repaid").alias("amount"))
    return pieces.select("repayment_id", "fine_id", "member_id", F.col("amount").cast(PAYMENT_MONEY).alias("amount")).unionByName(unused)


def fines_after_repayments(fines: DataFrame, allocation: DataFrame) -> DataFrame:
    """All fines with their paid and outstanding amounts worked out from the allocation."""
    paid = allocation.where("fine_id is not null").groupBy("fine_id").agg(F.sum("amount").alias("paid"))
    amount = F.coalesce(F.col("paid"), F.lit(0))
    return fines.join(paid, "fine_id", "left").select(
        "fine_id", "member_id", "total_overdue_fine", amount.cast(FINE_MONEY).alias("fines_paid"),
        (F.col("total_overdue_fine") - amount).cast(FINE_MONEY).alias("fines_outstanding"))
