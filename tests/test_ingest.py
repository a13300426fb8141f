"""Generic conform, validate and append for the stored tables.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from circulo.operators import quality
from circulo.operators.ingest import bulk_append, load_tables, refusals, typed_load, validate_batch
from circulo.plans import jobs
from circulo.sources.outputs import new_output_dir, read_published
from circulo.sources.schemas import REPAYMENTS, SCHEMAS
from circulo.sources.tables import read_path
from tests.builders import catalogue_df, fines_df, item, loan, loans_df, member, members_df


def test_typed_load_rejects_values_that_do_not_convert(spark):
    raw = spark.createDataFrame(
        [("1", "3", "2023-04-13 11:00", "1.3", "Card"),
         ("2", "4", "soon", "2.0", "Cash"),
         ("3", "5", "2023-03-04 13:00", "lots", "Card"),
         ("4", None, "2023-03-04 13:00", "0.2", None)],
        "repayment_id string, fine_id string, repayment_date string, amount_repaid string, repayment_method string")
    typed, rejects = typed_load(raw, REPAYMENTS)
    got = {r.repayment_id: r for r in typed.collect()}
    assert set(got) == {1, 4}
    assert got[1].repayment_date == dt.datetime(2023, 4, 13, 11, 0) and got[1].amount_repaid == Decimal("1.3")
    assert {r.repayment_id: r.reasons for r in rejects.collect()} == {
        "2": ["bad_value:repayment_date"], "3": ["bad_value:amount_repaid"]}


def test_bulk_append_checks_references_and_numbers_rows(spark):
    mem = members_df(spark, [member(1, "a"), member(2, "b")])
    fines = fines_df(spark, [(10, 1, Decimal("0.7"), Decimal("0"), Decimal("0.7"))])
    batch = spark.createDataFrame(
        [(1, 2, Decimal("1.0"), Decimal("0"), Decimal("1.0")),
         (2, 9, Decimal("0.5"), Decimal("0"), Decimal("0.5")),
         (3, 1, Decimal("300000"), Decimal("0"), Decimal("300000")),
         (4, 1, Decimal("0.1"), Decimal("0"), Decimal("0.1"))],
        "seq long, member_id long, total_overdue_fine decimal(10,4), fines_paid decimal(10,4), "
        "fines_outstanding decimal(10,4)")
    nxt, rej = bulk_append("overdue_fines", fines, batch, "seq", parents={"members": mem})
    assert sorted((r.fine_id, r.member_id) for r in nxt.collect()) == [(10, 1), (11, 2), (12, 1)]
    assert {r.seq: r.reasons for r in rej.collect()} == {2: ["foreign_key"], 3: ["out_of_range"]}
    nxt, rej = bulk_append("overdue_fines", fines, batch, "seq", parents={"members": mem}, atomic=True)
    assert nxt.count() == 1 and rej.count() == 4


def test_validate_batch_uniqueness_against_table_and_batch(spark):
    mem = members_df(spark, [member(1, "ann", email="ann@x.org")])
    rows = members_df(spark, [member(5, "ANN "), member(6, "bo", email="ANN@x.org"),
                              member(7, "cy"), member(8, "Cy")]).withColumnRenamed("member_id", "seq")
    got = {r.seq: r.reasons for r in validate_batch("members", mem, rows, "seq").collect()}
    assert got == {5: ["unique"], 6: ["unique"], 7: [], 8: ["unique"]}


def test_a_batch_may_omit_nullable_columns_but_not_required_ones(spark):
    old = catalogue_df(spark, [item(4)])
    columns = "seq long, item_title string, item_type string, author string, year_of_publication date, date_added date"
    row = (1, "T", "Book", "A", dt.date(2000, 1, 1), dt.date(2020, 1, 1))
    nxt, rej = bulk_append("catalogue", old, spark.createDataFrame([(*row, "Available")], columns + ", current_status string"), "seq")
    assert sorted((r.item_id, r.isbn_no) for r in nxt.collect()) == [(4, None), (5, None)] and rej.count() == 0
    nxt, rej = bulk_append("catalogue", old, spark.createDataFrame([row], columns), "seq")
    assert nxt.count() == 1 and [r.reasons for r in rej.collect()] == [["not_null"]]


def test_refusals_cascade_through_references(spark):
    money = Decimal("1.0")
    exports = {
        "members": members_df(spark, [member(1, "a"), member(2, "A "), member(3, None), member(4, "a", email="broken"), member(5, "x" * 41), member(6, "X" * 41)]),
        "catalogue": catalogue_df(spark, [item(1, isbn="9"), item(2, isbn="9 "), item(3, author=None, isbn="7"), item(4, isbn="7")]),
        "loans": loans_df(spark, [loan(1, 1, 1), loan(1, 1, 1), loan(2, 2, 1), loan(3, 1, 2), loan(4, None, 1), loan(5, 77, 77)]),
        "overdue_fines": fines_df(spark, [(1, 1, money, money, money), (2, 2, money, money, money), (3, 1, Decimal("300000"), money, money)]),
        "repayments": spark.createDataFrame([(i, f, dt.datetime(2024, 1, 1), money, "Card") for i, f in enumerate([1, 2, 3, 9], 1)], REPAYMENTS),
    }
    loaded, refused, unreadable = load_tables(exports)
    assert {t: sorted(r[0] for r in df.collect()) for t, df in loaded.items()} == {
        "members": [1], "catalogue": [1, 4], "loans": [1], "overdue_fines": [1], "repayments": [1]}
    assert {(r.table_name, r.row_key): r.rules for r in refusals(refused).collect()} == {
        ("members", "2"): ["unique"], ("members", "3"): ["not_null"], ("members", "4"): ["email_format", "unique"],
        ("members", "5"): ["too_long"], ("members", "6"): ["too_long"],
        ("catalogue", "2"): ["unique"], ("catalogue", "3"): ["not_null"],
        ("loans", "2"): ["foreign_key"], ("loans", "3"): ["foreign_key"], ("loans", "4"): ["not_null"], ("loans", "5"): ["foreign_key"],
        ("overdue_fines", "2"): ["foreign_key"], ("overdue_fines", "3"): ["out_of_range"],
        ("repayments", "2"): ["foreign_key"], ("repayments", "3"): ["foreign_key"], ("repayments", "4"): ["foreign_key"]}
    assert all(df.count() == 0 for df in unreadable.values())


def test_the_audit_finds_nothing_in_a_loaded_library(spark, odd_dir):
    out = new_output_dir(spark, "load_library")
    refused = jobs.load_library(spark, odd_dir, out_dir=out)
    assert refused.count() > 0 and refused.groupBy("table_name", "row_key").count().where("count > 1").count() == 0
    tables = {name: read_path(spark, path, name) for name, path in read_published(spark, out).items()}
    assert quality.integrity_audit(tables).count() == 0
    for name, df in tables.items():
        source = spark.read.schema(SCHEMAS[name]).parquet(f"{odd_dir}/{name}.parquet").distinct()
        whole = spark.read.parquet(f"{out}/refused/{name}").drop("reasons").select(df.columns)
        assert df.unionByName(whole).exceptAll(source).count() == 0 and df.count() + whole.count() == source.count()
