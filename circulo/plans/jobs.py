"""Runnable jobs of the library.

Each job takes a SparkSession and the folder holding the library tables
(``<data_dir>/<table>.parquet``), reads what it needs with the declared
schemas, and returns a DataFrame.  Jobs that change or export data write
their results to a fresh folder under the session's checkpoint folder (see
``circulo.sources.outputs``) and return what they wrote, read back, so the
returned rows are exactly the stored ones.  Parameters have the defaults the
library's reports use; pass others as keyword arguments.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from circulo.operators import acquisitions as acq
from circulo.operators import allocation, approx, forecast, holdings, ingest, members, nightly, quality, reports, returns, risk, suggestions, summaries
from circulo.plans import sql as sqlreg
from circulo.sources import snapshot as snap
from circulo.sources.outputs import ensure_checkpoint_dir, is_folder, new_output_dir, publish, read_published, write_table
from circulo.sources.schemas import CATALOGUE, INCOMING_TABLES, LOANS, MEMBERS, STORED_TABLES
from circulo.sources.tables import Library, read_table, table_path
from circulo.streaming import returns as streams

DEFAULT_AS_OF = "2025-01-01"
RATE = Decimal("0.1")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _db(spark: SparkSession, data_dir: str) -> Library:
    return Library.read(spark, data_dir)


# ---------------------------------------------------------------- reads and reports

def table_scan(spark: SparkSession, data_dir: str, name: str = "members") -> DataFrame:
    """A library table (members by default) with its declared schema, every row and column."""
    return _t(spark, data_dir, name)


def title_search(spark: SparkSession, data_dir: str, term: str | None = "the") -> DataFrame:
    """Catalogue titles containing ``term``, newest publication first."""
    db = sqlreg.register_library(spark, data_dir)
    return reports.title_search(db.catalogue, term)


def overdue_fee(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, rate: Decimal = RATE) -> DataFrame:
    """Every loan with its overdue fee as of ``as_of``."""
    return reports.overdue_fees(_t(spark, data_dir, "loans"), as_of, rate)


def loans_due(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 5) -> DataFrame:
    """Loans of Overdue items due by ``as_of`` + ``days``; also registered as SQL ``loans_due``."""
    db = sqlreg.register_library(spark, data_dir)
    return reports.loans_due(db.loans, db.catalogue, as_of, days)


def loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan history view; also registered as the SQL view ``loan_history``."""
    sqlreg.register_library(spark, data_dir)
    return spark.table("loan_history")


def items_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overdue items view; also registered as the SQL view ``items_overdue``."""
    sqlreg.register_library(spark, data_dir)
    return spark.table("items_overdue")


def total_loans(spark: SparkSession, data_dir: str, on_date="2024-02-24") -> DataFrame:
    """Distinct loans made on ``on_date``; also registered as SQL ``total_loans(date)``."""
    db = sqlreg.register_library(spark, data_dir)
    return reports.total_loans(db.loans, on_date)


def total_loans_by_date(spark: SparkSession, data_dir: str, start="2019-01-01",
                        end="2024-12-31") -> DataFrame:
    """Distinct loans made on every date from start to end, zeros included."""
    return reports.total_loans_by_date(_t(spark, data_dir, "loans"), start, end)


def members_joined_by(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Members who joined in or before a year, leavers included."""
    return reports.members_joined_by(_t(spark, data_dir, "members"), year)


def members_without_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who have never borrowed, with contact details."""
    return reports.members_without_loans(_t(spark, data_dir, "members"), _t(spark, data_dir, "loans"))


def distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member id with at least one loan."""
    return reports.distinct_borrowers(_t(spark, data_dir, "loans"))


def departed_members_with_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leavers still holding unreturned loans."""
    return reports.departed_members_with_open_loans(_t(spark, data_dir, "members"),
                                                    _t(spark, data_dir, "loans"))


def loans_open_on_date(spark: SparkSession, data_dir: str, on_date="2024-06-30") -> DataFrame:
    """Loans that were out on a given date."""
    return reports.loans_open_on_date(_t(spark, data_dir, "loans"), on_date)


def loans_out_by_date(spark: SparkSession, data_dir: str, start="2019-01-01", end="2024-12-31") -> DataFrame:
    """Loans out, and overdue ones among them, on every date from start to end."""
    return reports.loans_out_by_date(_t(spark, data_dir, "loans"), start, end)


def items_lent_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans of an item made while an earlier loan of it was still out: missed return scans or wrong item ids."""
    return holdings.items_lent_twice(_t(spark, data_dir, "loans"))


def titles_already_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item of the acquisitions batch, the catalogue titles that contain its title."""
    return holdings.titles_already_held(_t(spark, data_dir, "acquisitions"), _t(spark, data_dir, "catalogue"))


def late_returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed loans returned after their due date, with days late."""
    return reports.late_returns_report(_t(spark, data_dir, "loans"))


def overdue_loans_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open loans past due with fee, title and borrower contact."""
    return reports.overdue_loans_report(_t(spark, data_dir, "loans"), _t(spark, data_dir, "catalogue"),
                                        _t(spark, data_dir, "members"), as_of)


def overdue_escalation_list(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members with overdue loans, tiered reminder, second or final notice, with contacts."""
    return reports.overdue_escalation_list(_t(spark, data_dir, "loans"), _t(spark, data_dir, "members"), as_of)


def never_borrowed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue items never lent, for stock weeding."""
    return reports.never_borrowed_items(_t(spark, data_dir, "catalogue"), _t(spark, data_dir, "loans"))


def lost_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost or removed items with their open loans."""
    return reports.lost_items_report(_t(spark, data_dir, "catalogue"), _t(spark, data_dir, "loans"))


def top_borrowed_items(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most borrowed items, ranked."""
    return reports.top_borrowed_items(_t(spark, data_dir, "loans"), _t(spark, data_dir, "catalogue"), k)


def repayment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repayment with its fine and the fine's member."""
    return reports.repayment_history(_t(spark, data_dir, "repayments"), _t(spark, data_dir, "overdue_fines"))


def members_with_outstanding_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact list of members who still owe money on fines."""
    return reports.members_with_outstanding_fines(_t(spark, data_dir, "members"),
                                                  _t(spark, data_dir, "overdue_fines"))


# ---------------------------------------------------------------- summaries

def member_loan_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per member: loans, open and overdue loans, accrued fee, last loan date."""
    return summaries.member_loan_summary(_t(spark, data_dir, "members"), _t(spark, data_dir, "loans"), as_of)


def item_loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: loans, open loans, borrowers, first and last loan dates."""
    return summaries.item_loan_summary(_t(spark, data_dir, "catalogue"), _t(spark, data_dir, "loans"))


def member_activity_segments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members by borrowing recency for outreach: active, lapsing, dormant, never, departed."""
    return summaries.member_activity_segments(_t(spark, data_dir, "members"), _t(spark, data_dir, "loans"), as_of)


def member_fine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: fines charged, paid and outstanding."""
    return summaries.member_fine_summary(_t(spark, data_dir, "overdue_fines"))


def monthly_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and distinct borrowers per month and item type."""
    return summaries.monthly_circulation(_t(spark, data_dir, "loans"), _t(spark, data_dir, "catalogue"))


def overdue_by_item_type(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open overdue loans and accrued fees per item type."""
    return summaries.overdue_by_item_type(_t(spark, data_dir, "loans"), _t(spark, data_dir, "catalogue"), as_of)


def repayment_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayments and takings per day and payment method."""
    return summaries.repayment_daily_totals(_t(spark, data_dir, "repayments"))


def fine_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fines whose figures do not add up or disagree with repayments."""
    return summaries.fine_balance_reconciliation(_t(spark, data_dir, "overdue_fines"),
                                                 _t(spark, data_dir, "repayments"))


def fee_fine_reconciliation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members whose accrued fees differ from their outstanding fines."""
    return summaries.fee_fine_reconciliation(_t(spark, data_dir, "loans"),
                                             _t(spark, data_dir, "overdue_fines"), as_of)


def repayment_allocation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which fines each repayment pays; writes all fines with the balances that follow."""
    out = out_dir or new_output_dir(spark, "repayment_allocation")
    fines = _t(spark, data_dir, "overdue_fines")
    write_table(allocation.allocate_repayments(_t(spark, data_dir, "repayments"), fines), f"{out}/allocation")
    stored = spark.read.parquet(f"{out}/allocation")
    write_table(allocation.fines_after_repayments(fines, stored), f"{out}/overdue_fines")
    publish(spark, out, {"overdue_fines": f"{out}/overdue_fines"})
    return stored


def borrowed_together(spark: SparkSession, data_dir: str, k: int = 5, min_shared: int = 3) -> DataFrame:
    """For each item the ``k`` items most often borrowed by the same members."""
    return suggestions.borrowed_together(_t(spark, data_dir, "loans"), k, min_shared)


def item_demand_forecast(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Expected loans per item type and month of a year, and the year before beside what happened."""
    return forecast.item_demand_forecast(_t(spark, data_dir, "loans"), _t(spark, data_dir, "catalogue"), year)


# ---------------------------------------------------------------- approximate statistics

def approx_distinct_borrowers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct borrowers per month (HyperLogLog++)."""
    return approx.approx_distinct_borrowers_by_month(_t(spark, data_dir, "loans"))


def approx_loan_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of days on loan per item type."""
    return approx.approx_loan_duration_quantiles(_t(spark, data_dir, "loans"), _t(spark, data_dir, "catalogue"))


def approx_top_borrowed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items holding at least 1/1500 of all loans, from one scan."""
    return approx.approx_top_borrowed_items(_t(spark, data_dir, "loans"))


def late_return_risk(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Open loans scored with a model of late returns trained on closed loans."""
    out = out_dir or new_output_dir(spark, "late_return_risk")
    return risk.late_return_risk(_t(spark, data_dir, "loans"), _t(spark, data_dir, "members"),
                                 _t(spark, data_dir, "catalogue"), as_of, f"{out}/model")


# ---------------------------------------------------------------- data quality

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in columns the schema declares NOT NULL."""
    return quality.check_not_null(_db(spark, data_dir).tables())


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated primary keys."""
    return quality.check_primary_key(_db(spark, data_dir).tables())


def check_unique_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usernames that clash ignoring case and trailing spaces."""
    return quality.check_unique_username(_t(spark, data_dir, "members"))


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null emails that clash ignoring case and trailing spaces."""
    return quality.check_unique_email(_t(spark, data_dir, "members"))


def check_unique_isbn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null ISBNs that clash ignoring case and trailing spaces."""
    return quality.check_unique_isbn(_t(spark, data_dir, "catalogue"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References that point to no parent row."""
    return quality.check_foreign_keys(_db(spark, data_dir).tables())


def check_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails that fail the schema's LIKE pattern."""
    return quality.check_email_format(_t(spark, data_dir, "members"))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text over its declared length and money outside its declared range."""
    return quality.check_type_bounds(_db(spark, data_dir).tables())


def integrity_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nightly audit: writes the violations and their counts per table and rule."""
    out = out_dir or new_output_dir(spark, "integrity_audit")
    violations = quality.integrity_audit(_db(spark, data_dir).tables())
    write_table(violations, f"{out}/violations")
    stored = spark.read.parquet(f"{out}/violations")
    write_table(quality.violation_counts(stored), f"{out}/violation_counts")
    return stored


def status_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue statuses that disagree with open loans or known values."""
    return quality.status_consistency_audit(_t(spark, data_dir, "catalogue"), _t(spark, data_dir, "loans"))


def credential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose hash or salt is missing, malformed or shared."""
    return quality.credential_audit(_t(spark, data_dir, "members"))


# ---------------------------------------------------------------- loading and member maintenance

def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New item ids for every acquisitions row, continuing after the largest catalogue id."""
    ensure_checkpoint_dir(spark)
    return acq.assign_item_ids(_t(spark, data_dir, "catalogue"), _t(spark, data_dir, "acquisitions"))


def load_library(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load an export of all five tables into a new library without violations; returns the refused rows."""
    out = out_dir or new_output_dir(spark, "load_library")
    exports = {name: spark.read.parquet(table_path(data_dir, name)) for name in STORED_TABLES}
    loaded, refused, unreadable = ingest.load_tables(exports)
    for name in STORED_TABLES:
        write_table(loaded[name], f"{out}/{name}")
        write_table(refused[name], f"{out}/refused/{name}")
        write_table(unreadable[name], f"{out}/unreadable/{name}")
    publish(spark, out, {name: f"{out}/{name}" for name in STORED_TABLES})
    return ingest.refusals({name: spark.read.parquet(f"{out}/refused/{name}") for name in STORED_TABLES}).unionByName(
        ingest.refusals({name: spark.read.parquet(f"{out}/unreadable/{name}") for name in STORED_TABLES}))


def load_acquisitions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and append new items; writes the next catalogue and the rejects."""
    out = out_dir or new_output_dir(spark, "load_acquisitions")
    catalogue = _t(spark, data_dir, "catalogue")
    accepted, rejected = acq.load_acquisitions(catalogue, _t(spark, data_dir, "acquisitions"))
    write_table(accepted, f"{out}/accepted")
    stored = spark.read.parquet(f"{out}/accepted")
    write_table(catalogue.unionByName(stored.select(*CATALOGUE.fieldNames())), f"{out}/catalogue")
    write_table(rejected, f"{out}/rejected")
    publish(spark, out, {"catalogue": f"{out}/catalogue"})
    return stored


def validate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reason each membership application would be rejected."""
    return members.validate_applications(_t(spark, data_dir, "members"),
                                         _t(spark, data_dir, "member_applications"))


def validate_applications_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application batch judged as one all-or-nothing insert."""
    return members.validate_applications_atomic(_t(spark, data_dir, "members"),
                                                _t(spark, data_dir, "member_applications"))


def register_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register accepted applications; writes the next members table and the rejects."""
    out = out_dir or new_output_dir(spark, "register_members")
    current = _t(spark, data_dir, "members")
    accepted, rejected = members.register_members(current, _t(spark, data_dir, "member_applications"))
    write_table(accepted, f"{out}/accepted")
    stored = spark.read.parquet(f"{out}/accepted")
    write_table(current.unionByName(stored.select(*MEMBERS.fieldNames())), f"{out}/members")
    write_table(rejected, f"{out}/rejected")
    publish(spark, out, {"members": f"{out}/members"})
    return stored


def update_member_details(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply change requests; writes the next members table and the rejected requests."""
    ensure_checkpoint_dir(spark)
    out = out_dir or new_output_dir(spark, "update_member_details")
    nxt, rejected = members.update_member_details(_t(spark, data_dir, "members"),
                                                  _t(spark, data_dir, "member_patches"))
    write_table(nxt, f"{out}/members")
    write_table(rejected, f"{out}/rejected")
    publish(spark, out, {"members": f"{out}/members"})
    return spark.read.schema(MEMBERS).parquet(f"{out}/members")


def password_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hash for each change request that sets a new password."""
    return members.patch_password_hashes(_t(spark, data_dir, "members"), _t(spark, data_dir, "member_patches"))


# ---------------------------------------------------------------- returns

def dedupe_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes loans with one row per loan id to a new location."""
    out = out_dir or new_output_dir(spark, "dedupe_loans")
    write_table(_t(spark, data_dir, "loans").dropDuplicates(["loan_id"]), f"{out}/loans")
    return spark.read.schema(LOANS).parquet(f"{out}/loans")


def dedupe_loan_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the return scans with each scan's first delivery only."""
    out = out_dir or new_output_dir(spark, "dedupe_loan_returns")
    write_table(returns.dedupe_loan_returns(_t(spark, data_dir, "loan_returns")), f"{out}/loan_returns")
    return spark.read.parquet(f"{out}/loan_returns")


def _write_loan_changes(spark: SparkSession, result: DataFrame, out: str) -> DataFrame:
    write_table(result, f"{out}/flagged")
    flagged = spark.read.parquet(f"{out}/flagged")
    write_table(flagged.drop("changed"), f"{out}/loans")
    write_table(flagged.where("changed").drop("changed"), f"{out}/changes")
    publish(spark, out, {"loans": f"{out}/loans", "changes": f"{out}/changes"})
    return flagged


def record_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply return scans by item; writes the next loans table and the change set."""
    out = out_dir or new_output_dir(spark, "record_returns")
    result = returns.record_returns(_t(spark, data_dir, "loans"), _t(spark, data_dir, "loan_returns"))
    return _write_loan_changes(spark, result, out)


def record_returns_by_loan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply return scans by loan id; writes the next loans table and the change set."""
    out = out_dir or new_output_dir(spark, "record_returns_by_loan")
    result = returns.record_returns_by_loan(_t(spark, data_dir, "loans"), _t(spark, data_dir, "loan_returns"))
    return _write_loan_changes(spark, result, out)


def release_returned_books(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Free books whose loans the scans closed; writes the next catalogue."""
    out = out_dir or new_output_dir(spark, "release_returned_books")
    changed = returns.record_returns_by_loan(_t(spark, data_dir, "loans"), _t(spark, data_dir, "loan_returns"))
    nxt = returns.release_returned_books(_t(spark, data_dir, "catalogue"), changed)
    write_table(nxt, f"{out}/catalogue")
    return spark.read.schema(CATALOGUE).parquet(f"{out}/catalogue")


def process_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A whole return run; writes and publishes the next loans and catalogue together."""
    out = out_dir or new_output_dir(spark, "process_returns")
    nxt_loans, nxt_cat, report = returns.process_returns(
        _t(spark, data_dir, "loans"), _t(spark, data_dir, "loan_returns"), _t(spark, data_dir, "catalogue"))
    write_table(nxt_loans, f"{out}/loans")
    write_table(nxt_cat, f"{out}/catalogue")
    write_table(report, f"{out}/report")
    publish(spark, out, {"loans": f"{out}/loans", "catalogue": f"{out}/catalogue"})
    return spark.read.parquet(f"{out}/report")


def fine_late_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fine every loan that a scan returns late; writes the next fines table and the refused fines."""
    out = out_dir or new_output_dir(spark, "fine_late_returns")
    loans, fines = _t(spark, data_dir, "loans"), _t(spark, data_dir, "overdue_fines")
    returned = returns.returned_loans(loans, _t(spark, data_dir, "loan_returns"))
    new, refused = returns.fine_late_returns(loans, returned, _t(spark, data_dir, "members"), fines)
    write_table(new, f"{out}/new_fines")
    write_table(refused, f"{out}/refused")
    stored = spark.read.parquet(f"{out}/new_fines")
    write_table(fines.unionByName(stored.select(fines.columns)), f"{out}/overdue_fines")
    publish(spark, out, {"overdue_fines": f"{out}/overdue_fines"})
    return stored


def mark_overdue_items(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Mark items with an overdue loan as Overdue; writes the next catalogue."""
    out = out_dir or new_output_dir(spark, "mark_overdue_items")
    write_table(returns.mark_overdue_items(_t(spark, data_dir, "catalogue"), _t(spark, data_dir, "loans"), as_of), f"{out}/catalogue")
    publish(spark, out, {"catalogue": f"{out}/catalogue"})
    return spark.read.schema(CATALOGUE).parquet(f"{out}/catalogue")


def nightly_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole nightly run over all four batches, published at once; returns the changes per table."""
    out = out_dir or new_output_dir(spark, "nightly_update")
    before = {name: _t(spark, data_dir, name) for name in nightly.TABLES}
    batches = {name: _t(spark, data_dir, name) for name in INCOMING_TABLES}

    def store(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    after, rejected = nightly.apply_batches(before, batches, store)
    publish(spark, out, {name: f"{out}/{name}" for name in after})
    return store(nightly.report(before, after, rejected), "report")


# ---------------------------------------------------------------- snapshots

def snapshot_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a verifiable snapshot of the five stored tables; returns its manifest."""
    out = out_dir or new_output_dir(spark, "snapshot")
    return snap.snapshot_export(spark, _db(spark, data_dir).tables(), out)


def snapshot_verify(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Verify a snapshot (by default, a fresh one of ``data_dir``); one verdict per table."""
    if snapshot_dir is None:
        snapshot_dir = new_output_dir(spark, "snapshot")
        snap.snapshot_export(spark, _db(spark, data_dir).tables(), snapshot_dir)
    return snap.snapshot_verify(spark, snapshot_dir)


def restore_snapshot(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Restore a snapshot (by default, a fresh one of ``data_dir``) if it verifies."""
    if snapshot_dir is None:
        snapshot_dir = new_output_dir(spark, "snapshot")
        snap.snapshot_export(spark, _db(spark, data_dir).tables(), snapshot_dir)
    target = out_dir or new_output_dir(spark, "restore")
    return snap.restore_snapshot(spark, snapshot_dir, target)


def snapshot_changes(spark: SparkSession, data_dir: str, older_dir: str | None = None, newer_dir: str | None = None) -> DataFrame:
    """Every row that differs between two snapshots (by default, of ``data_dir`` before and after a nightly run)."""
    tables = _db(spark, data_dir).tables()
    if older_dir is None:
        older_dir = new_output_dir(spark, "snapshot")
        snap.snapshot_export(spark, tables, older_dir)
    if newer_dir is None:
        run = new_output_dir(spark, "nightly_update")
        nightly_update(spark, data_dir, run)
        updated = {name: spark.read.schema(STORED_TABLES[name]).parquet(path) for name, path in read_published(spark, run).items()}
        newer_dir = new_output_dir(spark, "snapshot")
        snap.snapshot_export(spark, tables | updated, newer_dir)
    return snap.snapshot_changes(spark, older_dir, newer_dir)


# ---------------------------------------------------------------- streaming

# Files per micro-batch of the scan stream: bounds each micro-batch's size.
SCAN_FILES_PER_TRIGGER = 64


def _scan_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table is one file of the data folder, or a folder of part files."""
    table = table_path(data_dir, "loan_returns")
    source, names = (table, "*.parquet") if is_folder(spark, table) else (data_dir.rstrip("/"), "loan_returns.parquet")
    return streams.read_scan_stream(spark, source, names, max_files_per_trigger=SCAN_FILES_PER_TRIGGER)


def stream_book_releases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming availability events for return scans that free a book."""
    out = out_dir or new_output_dir(spark, "stream_book_releases")
    return streams.stream_book_releases(spark, _scan_stream(spark, data_dir), _t(spark, data_dir, "loans"),
                                        _t(spark, data_dir, "catalogue"), out)


def stream_daily_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming distinct scans and items per scan day."""
    out = out_dir or new_output_dir(spark, "stream_daily_returns")
    return streams.stream_daily_returns(spark, _scan_stream(spark, data_dir), out)


def stream_loan_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming upsert of return scans into loans by loan id."""
    out = out_dir or new_output_dir(spark, "stream_loan_returns")
    return streams.stream_loan_returns(spark, _scan_stream(spark, data_dir), _t(spark, data_dir, "loans"), out)
