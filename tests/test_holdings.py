"""Snapshot changes, titles already held and items lent twice, against plain versions on hand-built rows."""

import datetime as dt
import random

from circulo.operators import holdings, reports
from circulo.plans import jobs
from circulo.sources import snapshot as snap
from circulo.sources.outputs import new_output_dir
from circulo.sources.schemas import ACQUISITIONS, PRIMARY_KEYS
from circulo.sources.tables import Library
from tests.builders import catalogue_df, item, loan, loans_df

D = dt.date


def test_each_title_finds_what_a_search_for_it_finds(spark):
    held = ["The Sea", "the sea", "Sea of 50% Trees", "A [b] c", "Abc", "x", "", "Émile", "a_c", "THE SEASON"]
    terms = ["the sea", "Sea", "%", "s_a", "a", "", "[ab]bc", "[", "é", "zzz", "e%s", "THE SEA", "ea of 5", None]
    catalogue = catalogue_df(spark, [item(i, t, year_of_publication=D(1990 + i, 1, 1)) for i, t in enumerate(held)])
    batch = spark.createDataFrame([tuple({"intake_id": i, "item_title": t}.get(f.name) for f in ACQUISITIONS.fields) for i, t in enumerate(terms)], ACQUISITIONS)
    got = {r.intake_id: (r.item_title, r.held, r.newest_publication) for r in holdings.titles_already_held(batch, catalogue).collect()}
    for i, term in enumerate(terms):
        want = [r.year_of_publication for r in reports.title_search(catalogue, term).collect()]
        assert got[i] == (term, len(want), max(want, default=None)), term


def test_items_lent_twice_equal_a_count_for_each_loan(spark):
    rng = random.Random(4)
    day = lambda: D(2024, 1, 1) + dt.timedelta(rng.randrange(20))
    rows = [loan(i, rng.choice([1, 2, None]), rng.choice([7, 7, 7, 8, None]), day(), None, rng.choice([None, day(), day(), day()])) for i in range(300)]
    want = {}
    for b in rows:
        n = sum(a[2] == b[2] is not None and (a[3], a[0]) < (b[3], b[0]) and (a[5] is None or a[5] > b[3]) for a in rows)
        if n:
            want[b[0]] = (b[2], b[1], b[3], n)
    got = holdings.items_lent_twice(loans_df(spark, rows + rows[:50])).collect()
    assert {r.loan_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert holdings.items_lent_twice(loans_df(spark, [])).count() == 0


def test_changes_between_snapshots_equal_a_plain_comparison(spark, small_dir):
    tables = Library.read(spark, small_dir).tables()
    members = tables["members"]
    changed = (members.where("member_id % 7 <> 3").selectExpr(*[f"if(member_id % 5 = 1, null, {c}) as {c}" if c in ("city", "telephone") else c for c in members.columns])
               .unionByName(members.limit(2).selectExpr(*["member_id + 100000 as member_id" if c == "member_id" else c for c in members.columns])))
    older, newer = new_output_dir(spark, "test"), new_output_dir(spark, "test")
    snap.snapshot_export(spark, tables, older)
    snap.snapshot_export(spark, tables | {"members": changed}, newer)
    old, new = ({r.member_id: r.asDict() for r in df.collect()} for df in (members, changed))
    want = {(str(k), "added", None) for k in new.keys() - old.keys()} | {(str(k), "removed", None) for k in old.keys() - new.keys()}
    for k in old.keys() & new.keys():
        columns = tuple(sorted(c for c in old[k] if old[k][c] != new[k][c]))
        want |= {(str(k), "changed", columns)} if columns else set()

    def rows(a, b):
        found = snap.snapshot_changes(spark, a, b).collect()
        assert {r.table_name for r in found} <= {"members"}
        return {(r.row_key, r.change, r.changed_columns and tuple(r.changed_columns)) for r in found}

    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert rows(older, newer) == want
    assert rows(newer, older) == {(k, swap[c], names) for k, c, names in want}
    assert rows(older, older) == set()


def test_changes_of_a_nightly_run_agree_with_its_report(spark, odd_dir):
    report = {r.table_name: (r.rows_added, r.rows_changed) for r in jobs.nightly_update(spark, odd_dir).collect()}
    found = [(r.table_name, r.change) for r in jobs.snapshot_changes(spark, odd_dir).collect()]
    assert {name: (found.count((name, "added")), found.count((name, "changed"))) for name in PRIMARY_KEYS if name != "repayments"} == report
    assert "removed" not in {change for _, change in found}
