"""Return processing: applying return scans to loans and freeing returned books.

Scans arrive from the desks, sometimes twice and sometimes late.  For each
target (an item, or a loan) the scan with the highest ``return_seq`` wins;
redelivered copies of a scan agree, so the winner is well defined.  Winners
are computed with one aggregation per target key and applied with a left
join, so each loans row is matched at most once and the row count never
changes.  Joins on ``item_id`` are salted, because a few items hold a
large share of the loans.  Applying the same scans again gives the same tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.functions.fees import DEFAULT_RATE, is_overdue
from circulo.functions.text import fold
from circulo.operators.ids import assign_dense_ids
from circulo.operators.loans import LOAN_COLUMNS, open_loan
from circulo.operators.skew import salted_join
from circulo.sources.outputs import materialize
from circulo.sources.schemas import FINE_MONEY

CATALOGUE_COLUMNS = ["item_id", "item_title", "item_type", "author", "year_of_publication",
                     "date_added", "current_status", "date_lost_or_removed", "isbn_no"]


def winning_scans(scans: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the return date of the scan with the highest ``return_seq``."""
    best = (scans.where(F.col(key).isNotNull() & F.col("loan_return_date").isNotNull())
                 .groupBy(key)
                 .agg(F.max(F.struct("return_seq", "loan_return_date")).alias("_w")))
    return best.select(key, F.col("_w.return_seq").alias("_seq"),
                       F.col("_w.loan_return_date").alias("_new_return"))


def _apply(loans: DataFrame, winners: DataFrame, key: str) -> DataFrame:
    # Items are skewed (a few hold a large share of loans); loan ids are not.
    joined = (salted_join(loans, winners, key, "left", hot_from=loans) if key == "item_id"
              else loans.join(winners, key, "left"))
    changed = F.col("_seq").isNotNull()
    return joined.select(
        *[F.when(changed, F.col("_new_return")).otherwise(F.col(c)).alias(c)
          if c == "loan_return_date" else F.col(c) for c in LOAN_COLUMNS],
        changed.alias("changed"))


def record_returns(loans: DataFrame, scans: DataFrame) -> DataFrame:
    """Apply scans by item: every loan of a scanned item takes the winning scan's date.

    This is the library's own update, which matches on the item and so also
    rewrites the return dates of the item's earlier, closed loans.
    """
    return _apply(loans, winning_scans(scans.drop("loan_id"), "item_id"), "item_id")


def record_returns_by_loan(loans: DataFrame, scans: DataFrame) -> DataFrame:
    """Apply scans by loan id: each scan closes only the loan it names."""
    return _apply(loans, winning_scans(scans, "loan_id"), "loan_id")


def release_items(catalogue: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Set Available on books that are On Loan or Overdue and appear in ``item_ids``."""
    touched = item_ids.select("item_id").distinct().withColumn("_touched", F.lit(True))
    c = catalogue.join(touched, "item_id", "left")
    release = (F.coalesce(F.col("_touched"), F.lit(False)) & (fold("item_type") == "book")
               & fold("current_status").isin("on loan", "overdue"))
    return c.select(*[F.when(release, F.lit("Available")).otherwise(F.col(col)).alias(col)
                      if col == "current_status" else F.col(col) for col in CATALOGUE_COLUMNS])


def release_returned_books(catalogue: DataFrame, changed_loans: DataFrame) -> DataFrame:
    """The library's trigger on loan updates, applied to a batch of changed loans."""
    return release_items(catalogue, changed_loans.where(F.col("changed")).select("item_id"))


def mark_overdue_items(catalogue: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Set Overdue on items with an open loan due before ``as_of``, unless they are Lost/Removed.

    Items already marked keep their text, also where no such loan is left.
    """
    late = loans.where(is_overdue(F.col("loan_due_date"), F.col("loan_return_date"), as_of)).select("item_id").distinct()
    marked = catalogue.join(late.withColumn("_late", F.lit(True)), "item_id", "left")
    mark = F.col("_late") & ~F.coalesce(fold("current_status").isin("overdue", "lost/removed"), F.lit(False))
    return marked.withColumn("current_status", F.when(mark, F.lit("Overdue")).otherwise(F.col("current_status"))).select(*CATALOGUE_COLUMNS)


def returned_loans(loans: DataFrame, scans: DataFrame) -> DataFrame:
    """The loans that scans return: loan_id, item_id and the date of the deciding scan.

    A scan with a loan id targets that loan; a scan without one targets every loan of its
    item.  Item-only scans are first reduced to one winner per item, so a busy item costs one
    row per loan, not one per scan and loan.  The highest ``return_seq`` decides, and the
    latest date where scans share it.  Loans are joined before repeated ones are collapsed, so
    only rows that a scan returns are grouped.  The result is small and stored, as several tables follow from it.
    """
    dated = scans.where(F.col("loan_return_date").isNotNull())
    by_loan = winning_scans(dated.where(F.col("loan_id").isNotNull()).drop("item_id"), "loan_id")
    by_item = winning_scans(dated.where(F.col("loan_id").isNull()).drop("loan_id"), "item_id")
    loan_keys = loans.select("loan_id", "item_id")
    via_item = salted_join(loan_keys, by_item, "item_id", hot_from=loans)
    # Nearly every loan comes once, so collapsing them ahead of the shuffle would only take memory.
    targets = (loan_keys.join(by_loan, "loan_id").unionByName(via_item).repartition("loan_id").groupBy("loan_id")
                        .agg(F.max(F.struct("_seq", "_new_return", "item_id")).alias("_w")))
    return materialize(targets.select("loan_id", "_w.item_id", "_w._seq", "_w._new_return"))


def apply_returns(loans: DataFrame, returned: DataFrame, catalogue: DataFrame):
    """Apply ``returned_loans`` to both tables.  Returns ``(next_loans, next_catalogue, item_report)``.

    Only the next loans need the loans table; the others follow from the returned loans.
    """
    next_loans = _apply(loans, returned.drop("item_id"), "loan_id").drop("changed")
    next_catalogue = release_items(catalogue, returned)
    per_item = returned.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("loans_updated"),
        F.max("_new_return").alias("last_return_date"))
    report = per_item.join(next_catalogue.select("item_id", F.col("current_status").alias("new_status")),
                           "item_id", "left")
    return next_loans, next_catalogue, report


def process_returns(loans: DataFrame, scans: DataFrame, catalogue: DataFrame):
    """A whole return run.  Returns ``(next_loans, next_catalogue, item_report)``."""
    return apply_returns(loans, returned_loans(loans, scans), catalogue)


def fine_late_returns(loans: DataFrame, returned: DataFrame, members: DataFrame, fines: DataFrame, rate: Decimal = DEFAULT_RATE):
    """New fines for the open loans that are returned after their due date.  Returns ``(fines, refused)``.

    A loan's accrued fee drops to zero once it is returned, so the fine records it: ``rate``
    for each day late.  Loans without a known member are refused with a reason.  Applied to the
    loans as returned, it finds nothing more to fine.
    """
    open_loans = loans.where(open_loan() & F.col("loan_due_date").isNotNull()).select("loan_id", "member_id", "loan_due_date")
    # Repeated loans are collapsed last, among the few that are late.
    late = (open_loans.join(returned.select("loan_id", F.col("_new_return").alias("loan_return_date")), "loan_id")
            .where("loan_return_date > loan_due_date").dropDuplicates(["loan_id"]))
    known = members.select("member_id", F.lit(True).alias("_known"))
    amount = (F.date_diff("loan_return_date", "loan_due_date") * F.lit(rate)).cast(FINE_MONEY)
    judged = materialize(late.join(known, "member_id", "left").withColumn("total_overdue_fine", amount))
    start = fines.select(F.max("fine_id")).scalar()
    new = assign_dense_ids(judged.where("_known"), "loan_id", "fine_id", start).select(
        "fine_id", "loan_id", "member_id", "total_overdue_fine", F.lit(0).cast(FINE_MONEY).alias("fines_paid"),
        F.col("total_overdue_fine").alias("fines_outstanding"))
    reason = F.when(F.col("member_id").isNull(), F.lit("no_member")).otherwise(F.lit("unknown_member"))
    refused = judged.where("_known is null").drop("_known").withColumn("reasons", F.array(reason))
    return new, refused


def unused_scans(scans: DataFrame, loans: DataFrame) -> DataFrame:
    """Scans that return no loan, one row per ``return_seq``, with the reason of each delivery."""
    known = loans.select("loan_id").distinct().withColumn("_loan", F.lit(True))
    lent = loans.select("item_id").distinct().withColumn("_lent", F.lit(True))
    judged = scans.join(known, "loan_id", "left").join(lent, "item_id", "left")
    reason = (F.when(F.col("loan_return_date").isNull(), F.lit("no_return_date"))
              .when(F.col("loan_id").isNotNull() & F.col("_loan").isNull(), F.lit("unknown_loan"))
              .when(F.col("loan_id").isNull() & F.col("_lent").isNull(), F.lit("item_never_lent")))
    # Reasons are null for deliveries that return a loan; one such delivery is enough.
    return (judged.groupBy("return_seq").agg(F.count("*").alias("_rows"), F.count(reason).alias("_unused"), F.array_sort(F.collect_set(reason)).alias("reasons"))
            .where("_rows = _unused").select("return_seq", "reasons"))


def dedupe_loan_returns(scans: DataFrame) -> DataFrame:
    """One row per scan: the first delivery (earliest ``received_at``) of each ``return_seq``."""
    others = [c for c in scans.columns if c not in ("return_seq", "received_at")]
    first = (scans.groupBy("return_seq")
                  .agg(F.min(F.struct("received_at", *others)).alias("_f")))
    return first.select("return_seq", *[F.col(f"_f.{c}").alias(c) for c in others],
                        F.col("_f.received_at").alias("received_at"))
