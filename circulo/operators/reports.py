"""Circulation reports: searches, fees, due lists, views and contact lists.

Every report is a lazy DataFrame plan.  Filters are written on stored
columns (date ranges rather than functions of a column) so that they reach
the Parquet scan, loans are deduplicated by ``loan_id`` after filtering, and
no join is forced to broadcast: Spark's adaptive execution picks broadcast
or sort-merge from runtime sizes and splits skewed partitions, which matters
because one member (the inter-branch account) holds a large share of loans.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.functions.fees import DEFAULT_RATE, as_date, days_overdue, is_overdue, overdue_fee
from circulo.functions.text import fold, with_title_match
from circulo.operators.loans import distinct_loans, open_loan
from circulo.operators.skew import salted_join
from circulo.sources.outputs import materialize

OVERDUE = "overdue"
LOST = "lost/removed"


def title_search(catalogue: DataFrame, term: str | None = "the") -> DataFrame:
    """Titles containing ``term`` (LIKE dialect, any case), newest publication first."""
    matched = with_title_match(catalogue.select("item_title", "year_of_publication"),
                               "item_title", term, "_match")
    return (matched.where("_match").drop("_match")
                   .orderBy(F.col("year_of_publication").desc()))


def overdue_fees(loans: DataFrame, as_of="2025-01-01", rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Each distinct loan with its overdue fee as of ``as_of``."""
    fee = overdue_fee(F.col("loan_due_date"), F.col("loan_return_date"), as_of, rate)
    return distinct_loans(loans).withColumn("overdue_fee", fee.cast("decimal(12,1)"))


def overdue_items(catalogue: DataFrame, columns: list[str]) -> DataFrame:
    """Catalogue rows whose status is Overdue, ignoring case and trailing spaces."""
    return catalogue.where(fold("current_status") == OVERDUE).select(*columns)


def loans_due(loans: DataFrame, catalogue: DataFrame, as_of="2025-01-01", days: int = 5) -> DataFrame:
    """Loans of items marked Overdue that are due on or before ``as_of`` + ``days``.

    No lower bound, no return-date test; loans without a due date drop out.
    """
    limit = F.date_add(as_date(as_of), int(days))
    items = overdue_items(catalogue, ["item_id", "item_title"])
    due = loans.where(F.col("loan_due_date") <= limit).join(items, "item_id")
    return distinct_loans(due, columns=["loan_id", "item_id", "item_title", "loan_due_date"])


def _fines_of_known_members(members: DataFrame, fines: DataFrame, contact_columns: list[str]) -> DataFrame:
    """Fines joined to their (existing) member, with the member columns a view needs.

    Joining members and fines first keeps the loans side to a single join on
    ``member_id``: one shuffle of loans instead of one per member-keyed join.
    """
    f = fines.select("member_id", "total_overdue_fine", "fines_outstanding")
    return members.select("member_id", *contact_columns).join(f, "member_id")


def loan_history(members: DataFrame, catalogue: DataFrame, loans: DataFrame,
                 fines: DataFrame) -> DataFrame:
    """Each distinct loan with its item and every fine of its member.

    Fines belong to members, not loans: m loans and n fines of one member
    give m x n rows.  Loans of unknown members or items are left out.  The
    fan-out join is salted, so a member holding a large share of the loans
    is spread over many tasks.
    """
    l = distinct_loans(loans, F.col("member_id").isNotNull(),
                       ["loan_id", "member_id", "item_id", "loan_date", "loan_due_date"])
    with_item = l.join(catalogue.select("item_id", "item_title"), "item_id")
    owed = _fines_of_known_members(members, fines, [])
    return salted_join(with_item, owed, "member_id", hot_from=loans).select(
        "loan_id", "member_id", "item_id", "item_title", "loan_date", "loan_due_date",
        "total_overdue_fine", "fines_outstanding")


def items_overdue(members: DataFrame, catalogue: DataFrame, loans: DataFrame,
                  fines: DataFrame) -> DataFrame:
    """Items marked Overdue with each loan's borrower contact details and each of their fines."""
    items = overdue_items(catalogue, ["item_id", "item_title"])
    lent = distinct_loans(loans.join(items, "item_id"), F.col("member_id").isNotNull(),
                          ["loan_id", "member_id", "item_title"])
    owed = _fines_of_known_members(members, fines, ["first_name", "last_name", "email", "telephone"])
    return (salted_join(lent, owed, "member_id", hot_from=loans)
                .select("item_title", "total_overdue_fine", "fines_outstanding", "member_id",
                        "first_name", "last_name", "email", "telephone"))


def total_loans(loans: DataFrame, on_date="2024-02-24") -> DataFrame:
    """One row: the number of distinct loans made on ``on_date`` (0 for none or a null date)."""
    day = F.lit(None).cast("date") if on_date is None else as_date(on_date)
    matched = loans.where(F.col("loan_date") == day).select("loan_id")
    return matched.agg(F.count_distinct("loan_id").cast("int").alias("no_of_loans"))


def total_loans_on_dates(loans: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct loans made on each date of the ``loan_date`` column of ``dates``, zeros included.

    Loans are counted once per date with partial aggregation, then joined to
    the requested dates; a null or unmatched date gets 0.
    """
    wanted = dates.select("loan_date")
    counts = (distinct_loans(loans.join(wanted.distinct(), "loan_date", "left_semi"),
                             columns=["loan_id", "loan_date"])
              .groupBy("loan_date").agg(F.count(F.lit(1)).alias("n")))
    return (wanted.join(counts, "loan_date", "left")
                  .select("loan_date", F.coalesce("n", F.lit(0)).cast("int").alias("no_of_loans")))


def total_loans_by_date(loans: DataFrame, start="2019-01-01", end="2024-12-31") -> DataFrame:
    """Distinct loans made on every date from ``start`` to ``end``, zeros included.

    The calendar is generated from the two dates, so its size is bounded by
    the range, not by the data.
    """
    spark = loans.sparkSession
    lo, hi = as_date(start), as_date(end)
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("loan_date"))
    return total_loans_on_dates(loans.where(F.col("loan_date").between(lo, hi)), days)


def members_joined_by(members: DataFrame, year: int = 2020) -> DataFrame:
    """Members who joined before 1 January of ``year`` + 1, leavers included."""
    return members.where(F.col("date_joined") < F.lit(_dt.date(int(year) + 1, 1, 1)))


def borrower_ids(loans: DataFrame) -> DataFrame:
    """Distinct non-null member ids with a loan; map-side combine absorbs hot members."""
    return loans.select("member_id").where(F.col("member_id").isNotNull()).distinct()


def members_without_loans(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Members whose id appears in no loan, with contact details."""
    return (members.join(borrower_ids(loans), "member_id", "left_anti")
                   .select("member_id", "first_name", "middle_name", "last_name", "email", "telephone"))


def distinct_borrowers(loans: DataFrame) -> DataFrame:
    return borrower_ids(loans)


def departed_members_with_open_loans(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Leavers still holding unreturned loans, with their count and oldest loan date."""
    leavers = members.where(F.col("date_left").isNotNull()).select("member_id", "date_left")
    open_ = distinct_loans(loans.join(leavers, "member_id", "left_semi"), open_loan(),
                           ["loan_id", "member_id", "loan_date"])
    per_member = open_.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("open_loans"), F.min("loan_date").alias("oldest_open_loan_date"))
    return leavers.join(per_member, "member_id").select(
        "member_id", "date_left", "open_loans", "oldest_open_loan_date")


def loans_open_on_date(loans: DataFrame, on_date="2024-06-30") -> DataFrame:
    """Loans out on ``on_date``: lent on or before it and not returned by then."""
    d = as_date(on_date)
    cond = (F.col("loan_date") <= d) & (open_loan() | (F.col("loan_return_date") > d))
    return distinct_loans(loans, cond, ["loan_id", "member_id", "item_id", "loan_date", "loan_due_date"])


def late_returns_report(loans: DataFrame) -> DataFrame:
    """Closed loans returned after their due date, with the days late."""
    cond = (F.col("loan_due_date").isNotNull() & F.col("loan_return_date").isNotNull()
            & (F.col("loan_return_date") > F.col("loan_due_date")))
    return (distinct_loans(loans, cond, ["loan_id", "member_id", "item_id", "loan_due_date",
                                          "loan_return_date"])
            .withColumn("days_late", F.datediff("loan_return_date", "loan_due_date").cast("int")))


def overdue_loans_report(loans: DataFrame, catalogue: DataFrame, members: DataFrame,
                         as_of="2025-01-01", rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Every open loan past due with its fee, title and borrower contact; one row per loan."""
    due, ret = F.col("loan_due_date"), F.col("loan_return_date")
    late = distinct_loans(loans, is_overdue(due, ret, as_of),
                          ["loan_id", "member_id", "item_id", "loan_due_date"])
    days = days_overdue(due, as_of).cast("int")
    late = (late.withColumn("days_overdue", days)
                .withColumn("overdue_fee", (F.col("days_overdue") * F.lit(Decimal(rate))).cast("decimal(12,1)")))
    titles = catalogue.select("item_id", "item_title")
    contacts = members.select("member_id", "first_name", "last_name", "email", "telephone")
    return (late.join(titles, "item_id", "left").join(contacts, "member_id", "left")
                .select("loan_id", "member_id", "item_id", "item_title", "loan_due_date",
                        "days_overdue", "overdue_fee", "first_name", "last_name", "email", "telephone"))


def never_borrowed_items(catalogue: DataFrame, loans: DataFrame) -> DataFrame:
    """Catalogue items that no loan names, for stock weeding."""
    lent = loans.select("item_id").distinct()
    return (catalogue.join(lent, "item_id", "left_anti")
                     .select("item_id", "item_title", "item_type", "date_added"))


def lost_items_report(catalogue: DataFrame, loans: DataFrame) -> DataFrame:
    """Items recorded as lost or removed, with their number of open loans."""
    lost = catalogue.where(fold("current_status") == LOST).select(
        "item_id", "item_title", "date_lost_or_removed")
    open_ = (distinct_loans(loans.join(lost, "item_id", "left_semi"), open_loan(), ["loan_id", "item_id"])
             .groupBy("item_id").agg(F.count(F.lit(1)).alias("n")))
    return (lost.join(open_, "item_id", "left")
                .select("item_id", "item_title", "date_lost_or_removed",
                        F.coalesce("n", F.lit(0)).cast("long").alias("open_loans")))


def loans_per_item(loans: DataFrame) -> DataFrame:
    """Distinct loans per item; the count's partial aggregation absorbs hot items."""
    return (distinct_loans(loans, columns=["loan_id", "item_id"])
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("loans")))


def top_borrowed_items(loans: DataFrame, catalogue: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most borrowed items, by distinct loans then item id, ranked 1..k.

    The top-k keeps at most ``k`` rows per task before merging; the ranked
    result (at most ``k`` rows) is checkpointed once and is what gets
    broadcast to fetch titles, so loans are read once.
    """
    top = loans_per_item(loans).orderBy(F.col("loans").desc(), F.col("item_id").asc()).limit(int(k))
    ranked = materialize(top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("loans").desc(), F.col("item_id").asc())).cast("int")))
    titles = catalogue.select("item_id", "item_title").join(
        F.broadcast(ranked.select("item_id")), "item_id", "left_semi")
    return (ranked.join(titles, "item_id", "left")
                  .select("rank", "item_id", "item_title", "loans"))


def repayment_history(repayments: DataFrame, fines: DataFrame) -> DataFrame:
    """Each repayment with its fine's member and outstanding balance (null for unknown fines)."""
    f = fines.select("fine_id", "member_id", "fines_outstanding")
    return repayments.join(f, "fine_id", "left").select(
        "repayment_id", "repayment_date", "amount_repaid", "repayment_method", "fine_id",
        "member_id", "fines_outstanding")


def members_with_outstanding_fines(members: DataFrame, fines: DataFrame) -> DataFrame:
    """Contact list of members whose fines still have a positive outstanding total."""
    owed = fines.groupBy("member_id").agg(F.sum("fines_outstanding").alias("outstanding"))
    contacts = members.select("member_id", "first_name", "last_name", "email", "telephone")
    return (contacts.join(owed.where(F.col("outstanding") > 0), "member_id")
                    .select("member_id", "first_name", "last_name", "email", "telephone", "outstanding"))


# Reminder tiers by the longest overdue loan, in days past due.
REMINDER_DAYS = 14
SECOND_NOTICE_DAYS = 30


def overdue_escalation_list(loans: DataFrame, members: DataFrame, as_of="2025-01-01",
                            rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Members with open overdue loans, tiered by their longest overdue loan.

    ``notice`` is ``reminder`` up to 14 days past due, ``second_notice`` up to
    30 and ``final_notice`` beyond.  Loans of unknown members are listed with
    null contact columns, so no overdue loan is missed.
    """
    due, ret = F.col("loan_due_date"), F.col("loan_return_date")
    late = distinct_loans(loans, is_overdue(due, ret, as_of) & F.col("member_id").isNotNull(),
                          ["loan_id", "member_id", "loan_due_date"])
    per = late.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("overdue_loans"),
        F.max(days_overdue(due, as_of)).cast("int").alias("max_days_overdue"),
        F.sum((days_overdue(due, as_of) * F.lit(Decimal(rate))).cast("decimal(12,1)"))
         .cast("decimal(22,1)").alias("accrued_fee"))
    notice = (F.when(F.col("max_days_overdue") <= REMINDER_DAYS, F.lit("reminder"))
               .when(F.col("max_days_overdue") <= SECOND_NOTICE_DAYS, F.lit("second_notice"))
               .otherwise(F.lit("final_notice")))
    contacts = members.select("member_id", "first_name", "last_name", "email", "telephone")
    return (per.join(contacts, "member_id", "left")
               .select("member_id", "overdue_loans", "max_days_overdue", "accrued_fee",
                       notice.alias("notice"), "first_name", "last_name", "email", "telephone"))


def loans_out_by_date(loans: DataFrame, start, end) -> DataFrame:
    """Loans out, and those of them overdue, on every date from ``start`` to ``end``.

    A loan adds one on the day it begins (or becomes overdue) and takes it away on the day it
    is returned.  The sums of a day are small, so one pass over the loans serves all dates.
    """
    made, due, returned = F.col("loan_date"), F.col("loan_due_date"), F.col("loan_return_date")
    out = distinct_loans(loans, (returned.isNull() | (returned > made)) & (made <= as_date(end)), ["loan_id", "loan_date", "loan_due_date", "loan_return_date"])
    late = F.greatest(made, F.date_add(due, 1))
    was_late = due.isNotNull() & (returned.isNull() | (late < returned))

    def step(at, change: int, overdue) -> F.Column:
        return F.struct(F.greatest(at, as_date(start)).alias("on_date"), F.lit(change).alias("out"), overdue.alias("late"))

    none = F.lit(0)
    steps = F.array(step(made, 1, none), F.when(returned.isNotNull(), step(returned, -1, F.when(was_late, -1).otherwise(0))),
                    F.when(was_late, step(late, 0, F.lit(1))))
    changes = out.select(F.inline(F.array_compact(steps))).groupBy("on_date").agg(F.sum("out").alias("out"), F.sum("late").alias("late"))
    dates = loans.sparkSession.range(1).select(F.explode(F.sequence(as_date(start), as_date(end))).alias("on_date"))
    so_far = Window.orderBy("on_date").rowsBetween(Window.unboundedPreceding, 0)
    return dates.join(changes, "on_date", "left").select(
        "on_date", F.coalesce(F.sum("out").over(so_far), none).alias("loans_out"), F.coalesce(F.sum("late").over(so_far), none).alias("overdue"))
