"""The nightly run and its steps: fines for late returns, overdue marks, and counted changes."""

import datetime as dt
from decimal import Decimal

import pytest

from circulo.operators import changes, returns
from circulo.operators.nightly import TABLES
from circulo.plans import jobs
from circulo.sources.outputs import new_output_dir, path_exists, read_published
from circulo.sources.schemas import PRIMARY_KEYS
from circulo.sources.tables import read_path, read_table
from tests.builders import catalogue_df, fines_df, item, loan, loans_df, member, members_df, scan, scans_df

D = dt.date


def test_late_returns_are_fined_once(spark):
    due = D(2025, 1, 1)
    loans = loans_df(spark, [loan(1, 1, 1, due=due), loan(1, 1, 1, due=due), loan(2, 1, 2, due=due), loan(3, 1, 3), loan(4, None, 4, due=due),
                             loan(5, 9, 5, due=due), loan(6, 1, 6, due=due, returned=D(2024, 12, 1)), loan(7, 2, 7, due=due)])
    scans = scans_df(spark, [scan(1, 1, 1, D(2025, 1, 3)), scan(1, 1, 1, D(2025, 1, 8)), scan(2, 2, 2, due), *[scan(i, i, i, D(2025, 2, 1)) for i in (3, 4, 5, 6)],
                             scan(7, None, 7, D(2025, 1, 2))])
    members, fines = members_df(spark, [member(1, "a"), member(2, "b")]), fines_df(spark, [(41, 1, Decimal(1), Decimal(0), Decimal(1))])
    returned = returns.returned_loans(loans, scans)
    new, refused = returns.fine_late_returns(loans, returned, members, fines)
    assert sorted((r.fine_id, r.loan_id, r.member_id, r.total_overdue_fine, r.fines_outstanding) for r in new.collect()) == [
        (42, 1, 1, Decimal("0.7"), Decimal("0.7")), (43, 7, 2, Decimal("0.1"), Decimal("0.1"))]
    assert {r.loan_id: r.reasons for r in refused.collect()} == {4: ["no_member"], 5: ["unknown_member"]}
    after, _, _ = returns.apply_returns(loans, returned, catalogue_df(spark, []))
    again, refused = returns.fine_late_returns(after, returns.returned_loans(after, scans), members, fines)
    assert again.count() == 0 and refused.count() == 0


def test_overdue_items_are_marked_once(spark, small_dir):
    items = catalogue_df(spark, [item(1, status="On Loan"), item(2, status="OVERDUE "), item(3, status="Lost/Removed"), item(4, status="Available"),
                                 item(5, status="overdue"), item(6, status=None)])
    loans = loans_df(spark, [loan(i, 1, i, due=D(2024, 12, 31) if i < 4 or i == 6 else D(2025, 1, 1)) for i in range(1, 7)])
    got = {r.item_id: r.current_status for r in returns.mark_overdue_items(items, loans, "2025-01-01").collect()}
    assert got == {1: "Overdue", 2: "OVERDUE ", 3: "Lost/Removed", 4: "Available", 5: "overdue", 6: "Overdue"}
    marked = jobs.mark_overdue_items(spark, small_dir)
    assert marked.exceptAll(returns.mark_overdue_items(marked, read_table(spark, small_dir, "loans"), "2025-01-01")).count() == 0


def test_changes_between_two_states(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 1), (3, "c", 1), (4, "d", None)], "id long, name string, n int")
    new = spark.createDataFrame([(1, "a", None), (2, "B", None), (3, "c", 1), (5, "e", 1)], "id long, name string, n int")
    got = {r.id: (r.change, r.changed_columns) for r in changes.compared(old, new, "id").collect()}
    assert got == {1: (None, None), 2: ("changed", ["n", "name"]), 3: (None, None), 4: ("removed", None), 5: ("added", None)}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_nightly_update_reports_what_it_published(spark, data_root, dataset):
    data_dir, out = f"{data_root}/{dataset}", new_output_dir(spark, "nightly")
    report = {r.table_name: r for r in jobs.nightly_update(spark, data_dir, out_dir=out).collect()}
    published = read_published(spark, out)
    assert set(report) == set(published) == set(TABLES)
    for name, path in published.items():
        key = PRIMARY_KEYS[name]
        before, after = ({r[key]: tuple(r) for r in df.collect()} for df in (read_table(spark, data_dir, name), read_path(spark, path, name)))
        assert before.keys() <= after.keys()
        assert tuple(report[name])[1:4] == (len(before), len(after) - len(before), sum(after[k] != row for k, row in before.items()))
    rejected = {name: spark.read.parquet(f"{out}/rejected/{name}") for name in ("patches", "applications", "acquisitions", "scans", "fines")}
    assert all("reasons" in df.columns and not {"password", "password_hash"} & set(df.columns) for df in rejected.values())
    assert report["members"].rejected == rejected["patches"].count() + rejected["applications"].count()
    # Steps that don't depend on each other give what they give alone.
    assert report["overdue_fines"].rows_added == jobs.fine_late_returns(spark, data_dir).count()
    alone = new_output_dir(spark, "alone")
    jobs.process_returns(spark, data_dir, out_dir=alone)
    assert read_path(spark, published["loans"], "loans").exceptAll(spark.read.parquet(f"{alone}/loans")).count() == 0
    loans = read_table(spark, data_dir, "loans").collect()
    ids, items = {r.loan_id for r in loans}, {r.item_id for r in loans}
    scans = read_table(spark, data_dir, "loan_returns").collect()
    used = {s.return_seq for s in scans if s.loan_return_date and (s.loan_id in ids if s.loan_id is not None else s.item_id in items)}
    assert report["loans"].rejected == len({s.return_seq for s in scans} - used)


def test_a_failed_run_publishes_nothing(spark, small_dir, monkeypatch):
    out = new_output_dir(spark, "nightly")
    monkeypatch.setattr("circulo.operators.nightly.fine_late_returns", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.nightly_update(spark, small_dir, out_dir=out)
    assert not path_exists(spark, f"{out}/_PUBLISHED.json")
