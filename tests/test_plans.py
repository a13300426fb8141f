"""Physical plans: filters reach the Parquet scan, scans read only needed columns, no Python UDFs."""

import pytest

from circulo.plans import jobs

READ_ONLY_JOBS = [
    "table_scan", "title_search", "overdue_fee", "loans_due", "loan_history", "items_overdue",
    "total_loans", "total_loans_by_date", "members_joined_by", "members_without_loans",
    "distinct_borrowers", "departed_members_with_open_loans", "loans_open_on_date",
    "late_returns_report", "overdue_loans_report", "never_borrowed_items", "lost_items_report",
    "top_borrowed_items", "repayment_history", "members_with_outstanding_fines",
    "member_loan_summary", "item_loan_summary", "member_fine_summary", "monthly_circulation",
    "overdue_by_item_type", "repayment_daily_totals", "fine_balance_reconciliation",
    "fee_fine_reconciliation", "approx_distinct_borrowers_by_month",
    "approx_loan_duration_quantiles", "approx_top_borrowed_items", "check_not_null",
    "check_primary_key", "check_unique_username", "check_unique_email", "check_unique_isbn",
    "check_foreign_keys", "check_email_format", "check_type_bounds", "status_consistency_audit",
    "credential_audit", "validate_applications", "validate_applications_atomic", "password_hash",
    "member_activity_segments", "overdue_escalation_list",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_the_plan(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for marker in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"]:
        assert marker not in plan


@pytest.mark.parametrize("name, pushed", [
    ("loans_due", "LessThanOrEqual(loan_due_date,2025-01-06)"),
    ("overdue_loans_report", "LessThan(loan_due_date,2025-01-01)"),
    ("members_joined_by", "LessThan(date_joined,2021-01-01)"),
    ("loans_open_on_date", "LessThanOrEqual(loan_date,2024-06-30)"),
    ("total_loans", "EqualTo(loan_date,2024-02-24)"),
])
def test_filters_reach_the_scan(spark, small_dir, name, pushed):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert pushed in plan.replace(" ", ""), plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.distinct_borrowers(spark, small_dir))
    assert "ReadSchema: struct<member_id:bigint>" in plan
    plan = _plan(jobs.overdue_fee(spark, small_dir))
    assert "password_hash" not in plan
    plan = _plan(jobs.title_search(spark, small_dir))
    assert "ReadSchema: struct<item_title:string,year_of_publication:date>" in plan
