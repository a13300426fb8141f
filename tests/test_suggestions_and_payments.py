"""Reading suggestions, payment of fines and the demand forecast on small made-up tables."""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import pytest

from circulo.operators import allocation, forecast
from circulo.plans import jobs
from circulo.sources.schemas import REPAYMENTS
from circulo.sources.tables import read_table
from tests.builders import catalogue_df, fines_df, item, loan, loans_df


def plain_suggestions(pairs, k, min_shared):
    held = {}
    for m, i in pairs:
        if m is not None:
            held.setdefault(i, set()).add(m)
    found = {i: [] for i in held}
    for a, b in combinations(held, 2):
        both = len(held[a] & held[b])
        if both >= min_shared:
            for x, y in ((a, b), (b, a)):
                found[x].append((-both / len(held[a] | held[b]), y, both))
    return sorted((i, n, y, both, -s) for i, rows in found.items() for n, (s, y, both) in enumerate(sorted(rows)[:k], 1))


def plain_allocation(repayments, fines):
    holder = {f[0]: f[1] for f in fines}
    left = {f[0]: f[2] for f in fines}
    out = []
    for rid, fid, _, amount, _ in sorted(repayments, key=lambda r: (r[2], r[0])):
        member = holder.get(fid)
        if amount > 0 and member is not None:
            for f in sorted(i for i, m in holder.items() if m == member):
                part = min(amount, left[f])
                if part > 0:
                    out.append((rid, f, member, part))
                    left[f] -= part
                    amount -= part
            if amount == 0:
                continue
        out.append((rid, None, member, amount))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_repayments_pay_fines_in_order(spark, seed):
    rng = random.Random(seed)
    # Member 1 holds most fines, so its rows cover several parts.
    fines = [(i, rng.choice([1, 1, 1, 2, 3]), Decimal(rng.randint(-1, 9)), Decimal(0), Decimal(0)) for i in range(1, 90)] + [(200, None, Decimal(5), Decimal(0), Decimal(0))]
    repayments = [(i, rng.choice([rng.randint(1, 89), 200, 999] if i % 9 == 0 else [rng.randint(1, 89)]), dt.datetime(2024, 1, rng.randint(1, 28)),
                   Decimal(rng.randint(-1, 12)), "Card") for i in range(1, 80)]
    fine_rows = fines_df(spark, fines)
    got = allocation.allocate_repayments(spark.createDataFrame(repayments, REPAYMENTS), fine_rows)
    want = plain_allocation(repayments, fines)
    assert sorted(map(str, (tuple(map(str, (*r[:3], r[3].normalize()))) for r in got.collect()))) == sorted(
        map(str, (tuple(map(str, (*r[:3], r[3].normalize()))) for r in want)))
    paid = {f: sum(r[3] for r in want if r[1] == f) for f, *_ in fines}
    after = allocation.fines_after_repayments(fine_rows, got).collect()
    assert {r.fine_id: (r.fines_paid, r.fines_outstanding) for r in after} == {f[0]: (paid[f[0]], f[2] - paid[f[0]]) for f in fines}


@pytest.mark.parametrize("folder, limit", [("sf0.001", 0.8), ("sf0.01", 0.5)])
def test_forecast_beats_repeating_the_year_before(spark, data_root, folder, limit):
    rows = jobs.item_demand_forecast(spark, f"{data_root}/{folder}").collect()
    counts = {(r.month, r.item_type): r.loans for r in jobs.monthly_circulation(spark, f"{data_root}/{folder}").collect()}
    tested = [r for r in rows if r.month.year == 2024]
    assert all(r.actual_loans == counts.get((r.month, r.item_type), 0) for r in tested)
    assert all(r.actual_loans is None and r.expected_loans >= 0 for r in rows if r.month.year == 2025)
    error = sum(abs(r.expected_loans - r.actual_loans) for r in tested)
    repeated = sum(abs(counts.get((r.month.replace(year=2023), r.item_type), 0) - r.actual_loans) for r in tested)
    assert error <= limit * repeated


def test_later_loans_never_alter_a_forecast(spark, small_dir):
    loans, catalogue = (read_table(spark, small_dir, name) for name in ("loans", "catalogue"))

    def expected(rows, year):
        return {(r.month, r.item_type): round(r.expected_loans, 9) for r in forecast.item_demand_forecast(rows, catalogue, year).where(f"year(month) = {year}").collect()}

    assert expected(loans, 2023) == expected(loans.where("loan_date < '2023-01-01'"), 2023)


def test_forecast_of_few_or_no_loans(spark):
    catalogue = catalogue_df(spark, [item(1, item_type="Book "), item(2, item_type="DVD")])
    assert forecast.item_demand_forecast(loans_df(spark, []), catalogue).count() == 0
    old = forecast.item_demand_forecast(loans_df(spark, [loan(1, 1, 1, dt.date(2010, 5, 1)), loan(2, 1, 9, dt.date(2024, 5, 1))]), catalogue).collect()
    assert sorted((r.month.year, r.item_type or "") for r in old) == sorted([(2024, "book"), (2025, "book"), (2025, "")] * 12)
    assert all(r.expected_loans >= 0 for r in old)
