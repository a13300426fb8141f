"""The library's routines callable from Spark SQL.

``register_library(spark, data_dir)`` exposes the stored tables as temporary
views and adds:

* ``total_loans(d DATE) RETURNS INT``: distinct loans made on a date, 0 for
  none or a null date;
* ``title_search(term)``: a table function of matching titles and their
  publication dates (the caller adds ``ORDER BY year_of_publication DESC``);
* ``loans_due(as_of)``: a table function of loans of Overdue items due on or
  before ``as_of`` + 5 days;
* the views ``loan_history`` and ``items_overdue``.

The functions are SQL user-defined functions, so their bodies are planned by
the optimizer like any query; they run inside the JVM with no Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from circulo.functions.text import like_contains_regex_sql
from circulo.operators import reports
from circulo.sources.tables import Library

TOTAL_LOANS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION total_loans(d DATE) RETURNS INT
RETURN (SELECT CAST(count(DISTINCT loan_id) AS INT) FROM loans WHERE loan_date = d)
"""

TITLE_SEARCH_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION title_search(term STRING)
RETURNS TABLE (item_title STRING, year_of_publication DATE)
RETURN SELECT item_title, year_of_publication FROM catalogue
WHERE coalesce(regexp(lower(item_title), {like_contains_regex_sql('lower(term)')}), false)
"""

LOANS_DUE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION loans_due(as_of DATE)
RETURNS TABLE (loan_id BIGINT, item_id BIGINT, item_title STRING, loan_due_date DATE)
RETURN SELECT l.loan_id, l.item_id, c.item_title, l.loan_due_date
FROM (SELECT DISTINCT loan_id, item_id, loan_due_date FROM loans
      WHERE loan_due_date <= date_add(as_of, 5)) l
JOIN catalogue c ON l.item_id = c.item_id
WHERE rtrim(lower(c.current_status)) = 'overdue'
"""


def register_tables(spark: SparkSession, db: Library) -> None:
    for name, df in db.tables().items():
        df.createOrReplaceTempView(name)


def register_views(spark: SparkSession, db: Library) -> None:
    reports.loan_history(db.members, db.catalogue, db.loans, db.overdue_fines) \
        .createOrReplaceTempView("loan_history")
    reports.items_overdue(db.members, db.catalogue, db.loans, db.overdue_fines) \
        .createOrReplaceTempView("items_overdue")


def register_functions(spark: SparkSession) -> None:
    for statement in (TOTAL_LOANS_FUNCTION, TITLE_SEARCH_FUNCTION, LOANS_DUE_FUNCTION):
        spark.sql(statement)


def register_library(spark: SparkSession, data_dir: str) -> Library:
    """Register the tables, views and functions of the library in ``data_dir``."""
    db = Library.read(spark, data_dir)
    register_tables(spark, db)
    register_views(spark, db)
    register_functions(spark)
    return db
