"""The overdue fee rule.

A loan accrues ``rate`` (0.1 by default) per day past its due date while it
is unreturned.  Once returned, however late, the fee is 0; a loan due on the
date itself or without a due date accrues nothing.  There is no cap and no
grace period.  The arithmetic is exact decimal: 7 days give 0.7.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RATE = Decimal("0.1")


def as_date(value) -> Column:
    """A date literal from a ``date``, ISO text or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def is_overdue(due: Column, returned: Column, as_of) -> Column:
    """Open and past due on ``as_of``."""
    return returned.isNull() & (due < as_date(as_of))


def days_overdue(due: Column, as_of) -> Column:
    """Whole days from ``due`` to ``as_of``."""
    return F.datediff(as_date(as_of), due)


def overdue_fee(due: Column, returned: Column, as_of, rate: Decimal = DEFAULT_RATE) -> Column:
    """Fee of one loan as of ``as_of``: ``rate`` per day past due while unreturned, else 0.

    With the default rate the type is decimal(12,1), the exact product of an
    int day count and 0.1.
    """
    fee = days_overdue(due, as_of) * F.lit(Decimal(rate))
    return F.when(is_overdue(due, returned, as_of), fee).otherwise(F.lit(0))
