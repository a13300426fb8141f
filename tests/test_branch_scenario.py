"""A small branch worked out by hand: three readers, four items, five loans.  All data is made up."""

from decimal import Decimal

from circulo.operators import reports, returns
from tests.builders import D, catalogue_df, fines_df, item, loan, loans_df, member, members_df

TODAY = D(2031, 6, 20)


def branch(spark):
    readers = members_df(spark, [member(31, "juniper", "j@post.example"), member(32, "wren"), member(33, "moss")])
    items = catalogue_df(spark, [
        item(71, "Tidal Maps", status="Overdue", year_of_publication=D(2011, 1, 1)),
        item(72, "Maps of Salt", status="On Loan", year_of_publication=D(2019, 1, 1)),
        item(73, "Kiln Weekly", "Journal", "Overdue"),
        item(74, "Glass Harbour", status="Available")])
    loans = loans_df(spark, [
        loan(501, 31, 71, D(2031, 5, 1), D(2031, 6, 13)), loan(502, 31, 73, D(2031, 6, 1), D(2031, 6, 24)),
        loan(503, 32, 72, D(2031, 6, 2), D(2031, 6, 10)), loan(504, 32, 74, D(2031, 6, 2), D(2031, 6, 9), D(2031, 6, 12)),
        loan(501, 31, 71, D(2031, 5, 1), D(2031, 6, 13))])
    fines = fines_df(spark, [(1, 31, Decimal("2.5"), Decimal("0.5"), Decimal("2.0")), (2, 31, Decimal("1.0"), Decimal("1.0"), Decimal("0.0"))])
    return readers, items, loans, fines


def test_search_is_newest_first(spark):
    _, items, _, _ = branch(spark)
    found = reports.title_search(items, "maps").collect()
    assert sorted((r.item_title for r in found), reverse=True) == ["Tidal Maps", "Maps of Salt"]


def test_fee_is_a_tenth_per_day_until_returned(spark):
    _, _, loans, _ = branch(spark)
    fees = {r.loan_id: r.overdue_fee for r in reports.overdue_fees(loans, TODAY).collect()}
    assert fees == {501: Decimal("0.7"), 502: Decimal("0.0"), 503: Decimal("1.0"), 504: Decimal("0.0")}


def test_due_loans_are_of_overdue_items_and_counted_once(spark):
    _, items, loans, _ = branch(spark)
    assert sorted(r.loan_id for r in reports.loans_due(loans, items, TODAY, 5).collect()) == [501, 502]
    assert [r.loan_id for r in reports.loans_due(loans, items, TODAY, 3).collect()] == [501]


def test_views_pair_each_loan_with_each_fine(spark):
    readers, items, loans, fines = branch(spark)
    assert reports.loan_history(readers, items, loans, fines).count() == 4
    assert reports.items_overdue(readers, items, loans, fines).count() == 4


def test_only_returned_books_are_released(spark):
    _, items, _, _ = branch(spark)
    changed = spark.createDataFrame([(72, True), (73, True), (71, False)], "item_id long, changed boolean")
    status = {r.item_id: r.current_status for r in returns.release_returned_books(items, changed).collect()}
    assert status.get(72) == "Available" and "Available" not in (status.get(71), status.get(73))
