"""Operators on hand-built rows, and properties checked against brute-force versions.

Usernames, emails and passwords in the hand-built rows are made up for the tests.
"""

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from circulo.operators import acquisitions, approx, members, quality, reports, returns
from circulo.sources.tables import read_table
from tests.builders import (
    D, application, applications_df, catalogue_df, fines_df, item, loan, loans_df, member,
    members_df, patch, patches_df, scan, scans_df, sha512_utf16,
)


def test_title_search_orders_newest_first(spark):
    cat = catalogue_df(spark, [item(i, title=f"The {i}", year_of_publication=D(1990 + i % 7, 1, 1))
                                for i in range(1, 60)])
    years = [r.year_of_publication for r in reports.title_search(cat, "the").collect()]
    assert years == sorted(years, reverse=True) and len(years) == 59


def test_loans_due_rules(spark):
    as_of = D(2025, 1, 1)
    cat = catalogue_df(spark, [item(1, status="Overdue "), item(2, status="On Loan"), item(3, status="overdue")])
    ls = loans_df(spark, [loan(1, 1, 1, due=D(2025, 1, 6)), loan(2, 1, 1, due=D(2025, 1, 7)),
                          loan(3, 1, 1, due=None), loan(4, 1, 2, due=D(2025, 1, 2)),
                          loan(5, 1, 3, due=D(2020, 1, 1), returned=D(2020, 1, 2)),
                          loan(5, 1, 3, due=D(2020, 1, 1), returned=D(2020, 1, 2))])
    assert sorted(r.loan_id for r in reports.loans_due(ls, cat, as_of).collect()) == [1, 5]


def test_views_fan_out_by_member(spark):
    mem = members_df(spark, [member(1, "a"), member(2, "b")])
    cat = catalogue_df(spark, [item(1, status="Overdue"), item(2, status="Overdue")])
    ls = loans_df(spark, [loan(1, 1, 1), loan(2, 1, 2), loan(3, 2, 1)])
    fines = fines_df(spark, [(f, 1, None, None, None) for f in (1, 2, 3)])
    assert reports.loan_history(mem, cat, ls, fines).count() == 6
    assert reports.items_overdue(mem, cat, ls, fines).count() == 6


def test_uniqueness_checks_fold_case_and_trailing_spaces(spark):
    mem = members_df(spark, [member(1, "ann"), member(2, "ANN"), member(3, "ann "), member(4, " ann"),
                             member(5, "bo", email="X@y.org"), member(6, "cy", email="x@y.org "),
                             member(7, "di"), member(8, "ed")])
    users = {r.row_key for r in quality.check_unique_username(mem).collect()}
    emails = {r.row_key for r in quality.check_unique_email(mem).collect()}
    assert users == {"1", "2", "3"} and emails == {"5", "6"}


def test_returns_by_item_and_by_loan(spark):
    ls = loans_df(spark, [loan(1, 1, 7, returned=D(2024, 2, 1)), loan(2, 2, 7), loan(3, 3, 8)])
    sc = scans_df(spark, [scan(10, 2, 7, D(2025, 1, 2)), scan(11, 2, 7, D(2025, 1, 3)),
                          scan(12, None, 8, None)])
    by_item = {r.loan_id: (r.loan_return_date, r.changed) for r in returns.record_returns(ls, sc).collect()}
    by_loan = {r.loan_id: (r.loan_return_date, r.changed) for r in returns.record_returns_by_loan(ls, sc).collect()}
    assert by_item == {1: (D(2025, 1, 3), True), 2: (D(2025, 1, 3), True), 3: (None, False)}
    assert by_loan == {1: (D(2024, 2, 1), False), 2: (D(2025, 1, 3), True), 3: (None, False)}


def test_release_only_frees_lent_books_once(spark):
    cat = catalogue_df(spark, [item(1, item_type="DVD"), item(2, status="Lost/Removed"), item(3),
                               item(4, item_type="book ", status="overdue")])
    ls = loans_df(spark, [loan(1, 1, 1), loan(2, 1, 2), loan(3, 1, 3), loan(4, 1, 3), loan(5, 1, 4)])
    sc = scans_df(spark, [scan(s, s, None, D(2025, 1, 2)) for s in range(1, 6)])
    changed = returns.record_returns_by_loan(ls, sc)
    out = returns.release_returned_books(cat, changed)
    status = {r.item_id: r.current_status for r in out.collect()}
    assert out.count() == 4
    assert status == {1: "On Loan", 2: "Lost/Removed", 3: "Available", 4: "Available"}
    again = returns.release_returned_books(out, changed)
    assert sorted(again.collect()) == sorted(out.collect())


def test_process_returns_is_idempotent(spark, small_dir):
    ls = read_table(spark, small_dir, "loans")
    sc = read_table(spark, small_dir, "loan_returns")
    cat = read_table(spark, small_dir, "catalogue")
    nl, nc, rep = returns.process_returns(ls, sc, cat)
    nl2, nc2, rep2 = returns.process_returns(nl.cache(), sc, nc.cache())
    assert sorted(nl2.collect()) == sorted(nl.collect())
    assert sorted(nc2.collect()) == sorted(nc.collect())
    assert nl.count() == ls.count()


def test_dedupe_loan_returns_keeps_first_delivery(spark):
    t = dt.datetime(2025, 1, 2, 9)
    sc = scans_df(spark, [scan(1, 5, 6, D(2025, 1, 2), t, t + dt.timedelta(hours=2)),
                          scan(1, 5, 6, D(2025, 1, 2), t, t + dt.timedelta(hours=1)),
                          scan(2, None, 6, None, t, t)])
    got = {r.return_seq: r.received_at for r in returns.dedupe_loan_returns(sc).collect()}
    assert got == {1: t + dt.timedelta(hours=1), 2: t}


def test_applications_reasons(spark):
    mem = members_df(spark, [member(1, "taken", email="held@x.org")])
    apps = applications_df(spark, [
        application(1, "TAKEN "),
        application(2, "new", email="HELD@x.org"),
        application(3, "fresh", email="a@b.c"),
        application(4, "Fresh", email="z@b.c"),
        application(5, "x" * 41, dob="31/02/2001", email="nope"),
        application(6, None, password=None),
        application(7, "solo", dob="1999- 02-03", date_joined="2025"),
    ])
    got = {r.application_id: r.reasons for r in members.validate_applications(mem, apps).collect()}
    assert got == {1: ["username_taken"], 2: ["email_taken"], 3: [], 4: ["duplicate_in_batch"],
                   5: ["bad_date", "bad_email", "too_long"], 6: ["not_null"], 7: []}
    atomic = members.validate_applications_atomic(mem, apps).collect()
    assert {r.batch_failures for r in atomic} == {5} and not any(r.accepted for r in atomic)


def test_register_members_salts_hashes_and_ids(spark):
    mem = members_df(spark, [member(10, "old")])
    apps = applications_df(spark, [application(3, "b", password="pw-b"), application(1, "a", password="pw-a"),
                                   application(2, "old")])
    accepted, rejected = members.register_members(mem, apps)
    rows = {r.application_id: r for r in accepted.collect()}
    assert {a: r.member_id for a, r in rows.items()} == {1: 11, 3: 12}
    for r in rows.values():
        assert re.fullmatch(r"[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}", r.salt)
        assert bytes(r.password_hash) == sha512_utf16("pw-" + r.username, r.salt)
    assert rows[1].salt != rows[3].salt
    rej = rejected.collect()
    assert [r.application_id for r in rej] == [2] and "password" not in rejected.columns


def _simulate_patches(mem: pd.DataFrame, pat: pd.DataFrame):
    """Brute-force, one patch at a time, of the change-request rules."""
    def fold(s):
        return None if s is None else s.lower().rstrip(" ")

    def units(s):
        return len(s.encode("utf-16-le")) // 2
    limits = members.MEMBER_INPUT_LIMITS
    stored = {r.member_id: r for r in mem.itertuples()}
    holders = {"username": {}, "email": {}}
    for r in mem.itertuples():
        for c in holders:
            v = fold(getattr(r, c))
            if v is not None:
                holders[c].setdefault(v, set()).add(r.member_id)
    accepted_keys = {"username": {}, "email": {}}
    accepted, rejected = [], set()
    email_re = re.compile(r"^.+@.+\..+$", re.S)
    for p in pat.sort_values("patch_id").itertuples():
        bad = p.member_id not in stored
        bad |= any(getattr(p, c) is not None and units(getattr(p, c)) > n for c, n in limits.items())
        bad |= p.email is not None and not email_re.match(p.email)
        bad |= (not bad) and p.password is not None and stored[p.member_id].salt is None
        for c in holders:
            v = fold(getattr(p, c))
            if v is not None and (holders[c].get(v, set()) - {p.member_id}):
                bad = True
            if v is not None and (accepted_keys[c].get(v, set()) - {p.member_id}):
                bad = True
        if bad:
            rejected.add(p.patch_id)
            continue
        accepted.append(p)
        for c in holders:
            v = fold(getattr(p, c))
            if v is not None:
                accepted_keys[c].setdefault(v, set()).add(p.member_id)
    nxt = {k: r._asdict() for k, r in stored.items()}
    for p in accepted:
        for c in members.PATCH_FIELDS:
            v = getattr(p, c)
            if v is not None:
                if c == "password":
                    nxt[p.member_id]["password_hash"] = sha512_utf16(v, nxt[p.member_id]["salt"])
                else:
                    nxt[p.member_id][c] = v
    return nxt, rejected


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_update_member_details_matches_one_at_a_time(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    mem, pat = read_table(spark, d, "members"), read_table(spark, d, "member_patches")
    nxt, rej = members.update_member_details(mem, pat)
    want, want_rej = _simulate_patches(mem.toPandas().astype(object).where(lambda x: x.notna(), None),
                                       pat.toPandas().astype(object).where(lambda x: x.notna(), None))
    got = {r.member_id: r.asDict() for r in nxt.collect()}
    assert set(got) == set(want)
    for k, row in got.items():
        for c, v in row.items():
            w = want[k][c]
            if c == "password_hash":
                v, w = bytes(v), bytes(w)
            assert v == w, (k, c, v, w)
    assert {r.patch_id for r in rej.collect()} == want_rej


def test_update_member_details_rules(spark):
    mem = members_df(spark, [member(1, "a"), member(2, "b"), member(3, "c", salt=None)])
    pat = patches_df(spark, [
        patch(1, 1),                                   # all null: no change
        patch(2, 9, city="Nowhere"),                   # unknown member
        patch(3, 3, password="new"),                   # no salt to hash with
        patch(4, 1, username="b"),                     # taken by member 2
        patch(5, 1, city="Leeds", password="pw-new"),
        patch(6, 2, email="e@x.org"),
        patch(7, 1, email="E@x.org "),                 # clashes with accepted patch 6
        patch(8, 1, city="York"),
    ])
    nxt, rej = members.update_member_details(mem, pat)
    got = {r.member_id: r for r in nxt.collect()}
    assert got[1].city == "York" and got[1].username == "a" and got[1].email is None
    assert bytes(got[1].password_hash) == sha512_utf16("pw-new", got[1].salt)
    assert got[2].email == "e@x.org"
    reasons = {r.patch_id: r.reasons for r in rej.collect()}
    assert reasons == {2: ["unknown_member"], 3: ["missing_salt"], 4: ["username_taken"],
                       7: ["duplicate_in_batch"]}


def test_acquisitions_isbn_rules(spark):
    from circulo.sources.schemas import ACQUISITIONS
    cat = catalogue_df(spark, [item(5, isbn="978-1")])
    raw = [(i, dt.datetime(2025, 1, 2), "T", "Book", "Au", y, "2025-01-02", "Available", None, isbn)
           for i, y, isbn in [(1, "2004", "978-1 "), (2, "n.d.", "111"), (3, "2004-06-01", "111"),
                              (4, "2004- 06-01", "111"), (5, "2004", None)]]
    acc, rej = acquisitions.load_acquisitions(cat, spark.createDataFrame(raw, ACQUISITIONS))
    got = {r.intake_id: (r.item_id, r.year_of_publication) for r in acc.collect()}
    assert got == {3: (6, D(2004, 6, 1)), 5: (7, D(2004, 1, 1))}
    assert {r.intake_id: r.reasons for r in rej.collect()} == {
        1: ["isbn_taken"], 2: ["bad_date"], 4: ["duplicate_in_batch"]}


def test_approximations_within_their_bounds(spark, mid_dir):
    ls = read_table(spark, mid_dir, "loans")
    cat = read_table(spark, mid_dir, "catalogue")
    pdf = ls.toPandas().drop_duplicates("loan_id")
    pdf["month"] = pd.to_datetime(pdf.loan_date).dt.to_period("M").dt.to_timestamp().dt.date
    exact = pdf.dropna(subset=["member_id"]).groupby("month").member_id.nunique()
    got = {r.month: r.approx_borrowers for r in approx.approx_distinct_borrowers_by_month(ls).collect()}
    assert set(got) == set(pdf.month)
    for m, v in exact.items():
        assert abs(got[m] - v) <= 0.05 * v
    n = pdf.loan_id.nunique()
    counts = pdf.groupby("item_id").loan_id.nunique()
    top = {r.item_id: r.approx_loans for r in approx.approx_top_borrowed_items(ls).collect()}
    assert set(counts[counts >= n / 1000].index) <= set(top)
    assert not set(counts[counts < n / 2000].index) & set(top)
    assert all(abs(v - counts[k]) <= n / 10000 for k, v in top.items())
    types = cat.select("item_id", F.rtrim(F.lower("item_type")).alias("t")).toPandas()
    closed = pdf[pdf.loan_return_date.notna() & (pdf.loan_return_date >= pdf.loan_date)].merge(
        types, on="item_id", how="left")
    closed["dur"] = (pd.to_datetime(closed.loan_return_date) - pd.to_datetime(closed.loan_date)).dt.days
    for r in approx.approx_loan_duration_quantiles(ls, cat).collect():
        group = closed[closed.t.isna()] if r.item_type is None else closed[closed.t == r.item_type]
        values = sorted(group.dur)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(x < v for x in values) + 1
            hi = sum(x <= v for x in values)
            target = q * len(values)
            assert v in values and lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_register_members_on_real_batches(spark, data_root, dataset):
    from tests.oracle import duckdb_rows, reference_sql
    d = f"{data_root}/{dataset}"
    mem, apps = read_table(spark, d, "members"), read_table(spark, d, "member_applications")
    accepted, rejected = members.register_members(mem, apps)
    rows = accepted.collect()
    cols, verdicts = duckdb_rows(d, reference_sql("validate_applications"))
    ok_ids = sorted(r[cols.index("application_id")] for r in verdicts if r[cols.index("accepted")])
    assert sorted(r.application_id for r in rows) == ok_ids
    start = mem.agg(F.max("member_id")).first()[0]
    by_app = sorted(rows, key=lambda r: r.application_id)
    assert [r.member_id for r in by_app] == list(range(start + 1, start + 1 + len(by_app)))
    passwords = {r.application_id: r.password for r in apps.collect()}
    assert len({r.salt for r in rows}) == len(rows)
    for r in rows:
        assert bytes(r.password_hash) == sha512_utf16(passwords[r.application_id], r.salt)
    assert rejected.count() == apps.count() - len(rows)


def test_password_hash_on_real_patches(spark, mid_dir):
    mem, pat = read_table(spark, mid_dir, "members"), read_table(spark, mid_dir, "member_patches")
    salts = {r.member_id: r.salt for r in mem.collect()}
    want = {r.patch_id: (sha512_utf16(r.password, salts[r.member_id]) if salts[r.member_id] else None)
            for r in pat.collect() if r.password is not None and r.member_id in salts}
    got = {r.patch_id: (bytes(r.password_hash) if r.password_hash is not None else None)
           for r in members.patch_password_hashes(mem, pat).collect()}
    assert got == want


def test_total_loans_on_a_column_of_dates(spark):
    ls = loans_df(spark, [loan(1, 1, 1, D(2024, 2, 24)), loan(1, 1, 1, D(2024, 2, 24)), loan(2, 1, 1, D(2024, 2, 24)),
                          loan(3, 1, 1, D(2024, 2, 25))])
    dates = spark.createDataFrame([(D(2024, 2, 24),), (D(2024, 2, 2),), (None,)], "loan_date date")
    got = sorted(((r.loan_date or D(1, 1, 1)), r.no_of_loans) for r in reports.total_loans_on_dates(ls, dates).collect())
    assert got == [(D(1, 1, 1), 0), (D(2024, 2, 2), 0), (D(2024, 2, 24), 2)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_member_updates_are_idempotent(spark, data_root, dataset):
    from circulo.sources.outputs import materialize
    d = f"{data_root}/{dataset}"
    mem, pat = read_table(spark, d, "members"), read_table(spark, d, "member_patches")
    once = materialize(members.update_member_details(mem, pat)[0])
    twice = members.update_member_details(once, pat)[0]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


@pytest.mark.parametrize("apply", [returns.record_returns, returns.record_returns_by_loan])
def test_returns_are_idempotent(spark, small_dir, apply):
    from circulo.sources.outputs import materialize
    ls, sc = read_table(spark, small_dir, "loans"), read_table(spark, small_dir, "loan_returns")
    once = materialize(apply(ls, sc).drop("changed"))
    twice = apply(once, sc).drop("changed")
    assert sorted(twice.collect()) == sorted(once.collect()) and once.count() == ls.count()


def test_null_member_loan_excludes_nobody_and_is_reported(spark):
    mem = members_df(spark, [member(1, "a"), member(2, "b")])
    ls = loans_df(spark, [loan(1, None, 5), loan(2, 1, 5)])
    assert [r.member_id for r in reports.members_without_loans(mem, ls).collect()] == [2]
    cat = catalogue_df(spark, [item(5)])
    fines = fines_df(spark, [])
    tables = {"members": mem, "catalogue": cat, "loans": ls, "overdue_fines": fines,
              "repayments": spark.createDataFrame([], "repayment_id long, fine_id long, repayment_date timestamp_ntz, "
                                                      "amount_repaid decimal(19,4), repayment_method string")}
    found = {(r.table_name, r.column_name, r.row_key) for r in quality.check_not_null(tables).collect()}
    assert found == {("loans", "member_id", "1")}


def test_money_bounds(spark):
    from decimal import Decimal as Dec
    fines = fines_df(spark, [(1, 1, Dec("214748.3647"), Dec("0"), Dec("214748.3647")),
                             (2, 1, Dec("214748.3648"), Dec("0"), Dec("214748.3648")),
                             (3, 1, Dec("-214748.3649"), Dec("0"), Dec("0"))])
    tables = {"members": members_df(spark, []), "catalogue": catalogue_df(spark, []), "overdue_fines": fines,
              "repayments": spark.createDataFrame([], "repayment_id long, fine_id long, repayment_date timestamp_ntz, "
                                                      "amount_repaid decimal(19,4), repayment_method string")}
    found = {(r.row_key, r.column_name) for r in quality.check_type_bounds(tables).collect()}
    assert found == {("2", "total_overdue_fine"), ("2", "fines_outstanding"), ("3", "total_overdue_fine")}
