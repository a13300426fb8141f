"""Conforming raw date text to dates.

Incoming batches carry dates as typed text.  After all spaces are removed,
``yyyy-mm-dd`` gives that date and a bare ``yyyy`` gives 1 January of that
year; anything else (``dd/mm/yyyy``, ``tbc``, an impossible day) is a reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_loose_date(c: Column | str) -> Column:
    """The date of raw text ``c``, or null when it does not conform (or is null)."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(c, " ", "")
    return (F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), s.try_cast("date"))
             .when(s.rlike(r"^[0-9]{4}\z"), F.concat(s, F.lit("-01-01")).try_cast("date")))


def bad_date(c: Column | str) -> Column:
    """True when non-null raw text does not conform to a date."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & parse_loose_date(c).isNull()


def month_start(c: Column | str) -> Column:
    """First day of the month of date ``c``."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")
