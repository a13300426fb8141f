"""Loan-level building blocks.

The loans export repeats about one row in a hundred: copies are exact, so a
loan is identified by its ``loan_id``.  Jobs that count loans first filter
and project what they need and only then collapse copies, so the dedupe
shuffle carries as little data as possible.  Dedupe is keyed by ``loan_id``,
which is spread evenly, rather than by member or item, which are skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.functions.text import fold

LOAN_COLUMNS = ["loan_id", "member_id", "item_id", "loan_date", "loan_due_date", "loan_return_date"]


def distinct_loans(loans: DataFrame, where: Column | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``loan_id`` among loans passing ``where``, with ``columns``.

    Copies of a loan are equal in every column, so filtering before the
    dedupe gives the same rows as filtering after it, with a smaller shuffle.
    """
    if where is not None:
        loans = loans.where(where)
    cols = columns or LOAN_COLUMNS
    if "loan_id" not in cols:
        cols = ["loan_id", *cols]
    return loans.select(*cols).dropDuplicates(["loan_id"])


def item_types(catalogue: DataFrame) -> DataFrame:
    """``item_id`` and its folded ``item_type`` (lower case, no trailing spaces)."""
    return catalogue.select("item_id", fold("item_type").alias("item_type"))


def with_item_type(loans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Loans with their item's folded type; null when the item is not catalogued."""
    return loans.join(item_types(catalogue), "item_id", "left")


def open_loan(returned: str = "loan_return_date") -> Column:
    return F.col(returned).isNull()
