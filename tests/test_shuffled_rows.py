"""Jobs over the whole loans table shuffle it once per step, and don't collapse it ahead of a shuffle."""

import re

import pytest

from circulo.operators import changes, ingest, returns
from circulo.sources.schemas import STORED_TABLES
from circulo.sources.tables import read_table
from tests.builders import loan, loans_df


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collapsed_first(df) -> list[str]:
    """Aggregations by loan that hold a row for every loan of a scan before they are shuffled."""
    return re.findall(r"Exchange hashpartitioning\(loan_id.*\n.*HashAggregate\(keys=\[loan_id.*", plan(df))


@pytest.fixture()
def shuffled_joins(spark):
    """Joins as on large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture()
def unstored(monkeypatch, shuffled_joins):
    """Steps stay in one plan, so that it can be read."""
    for module in (returns, ingest):
        monkeypatch.setattr(module, "materialize", lambda df: df)


def test_loading_an_export_collapses_loans_after_the_shuffle(spark, small_dir, unstored):
    loaded, _, _ = ingest.load_tables({name: read_table(spark, small_dir, name) for name in STORED_TABLES})
    assert not collapsed_first(loaded["loans"])


def test_returned_loans_are_collapsed_after_the_joins(spark, small_dir, unstored):
    assert not collapsed_first(returns.returned_loans(read_table(spark, small_dir, "loans"), read_table(spark, small_dir, "loan_returns")))


def test_late_loans_are_collapsed_after_the_join(spark, small_dir, unstored):
    loans, scans, members, fines = (read_table(spark, small_dir, name) for name in ("loans", "loan_returns", "members", "overdue_fines"))
    _, refused = returns.fine_late_returns(loans, returns.returned_loans(loans, scans), members, fines)
    assert not collapsed_first(refused)


@pytest.fixture()
def two_states(spark):
    before = [loan(n, n % 5, n) for n in range(40)] + [loan(3, 3, 3), loan(None, 1, 1)]
    after = [loan(n, n % 5 if n % 4 else None, n) for n in range(5, 50)] + [loan(7, 2, 7), loan(None, 1, 2)]
    return loans_df(spark, before), loans_df(spark, after)


def test_comparing_two_states_shuffles_each_once(two_states, shuffled_joins):
    assert plan(changes.compared(*two_states, "loan_id")).count("Exchange hashpartitioning") == 2


def test_counted_changes_are_those_found_by_comparing(two_states):
    rows = [r.change for r in changes.compared(*two_states, "loan_id").collect()]
    counts = changes.change_counts(*two_states, "loan_id")
    assert tuple(counts.first()) == (41, rows.count("added"), rows.count("changed")) == (41, 10, 9)
    assert plan(counts).count("Exchange hashpartitioning") == 1 and "Join" not in plan(counts)
