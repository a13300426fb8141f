"""Small hand-built library tables for edge-case tests.

Every name, address, email, password and salt here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from circulo.sources.schemas import (
    CATALOGUE, LOAN_RETURNS, LOANS, MEMBER_APPLICATIONS, MEMBER_PATCHES, MEMBERS, OVERDUE_FINES,
)

D = dt.date


def sha512_utf16(password: str, salt: str) -> bytes:
    return hashlib.sha512((password + salt).encode("utf-16-le")).digest()


def member(member_id, username, email=None, salt="auto", **kw):
    """A member row; ``salt=None`` makes a legacy row without a salt."""
    if salt == "auto":
        salt = f"00000000-0000-4000-8000-{member_id:012d}"
    row = dict(member_id=member_id, username=username,
               password_hash=kw.pop("password_hash", sha512_utf16(f"pw-{member_id}", salt or "")),
               salt=salt, first_name="Ada", middle_name=None, last_name="Lane", address_1="1",
               address_2=None, city=None, postcode="P1", dob=D(1990, 1, 1), email=email,
               telephone=None, date_joined=D(2020, 1, 1), date_left=None)
    row.update(kw)
    return tuple(row[f.name] for f in MEMBERS.fields)


def members_df(spark, rows):
    return spark.createDataFrame(rows, MEMBERS)


def item(item_id, title="A Title", item_type="Book", status="On Loan", isbn=None, **kw):
    row = dict(item_id=item_id, item_title=title, item_type=item_type, author="An Author",
               year_of_publication=D(2000, 1, 1), date_added=D(2010, 1, 1), current_status=status,
               date_lost_or_removed=None, isbn_no=isbn)
    row.update(kw)
    return tuple(row[f.name] for f in CATALOGUE.fields)


def catalogue_df(spark, rows):
    return spark.createDataFrame(rows, CATALOGUE)


def loan(loan_id, member_id, item_id, loan_date=D(2024, 1, 1), due=None, returned=None):
    return (loan_id, member_id, item_id, loan_date, due, returned)


def loans_df(spark, rows):
    return spark.createDataFrame(rows, LOANS)


def fines_df(spark, rows):
    return spark.createDataFrame(rows, OVERDUE_FINES)


def scan(seq, loan_id, item_id, returned, scanned=None, received=None):
    scanned = scanned or dt.datetime(2025, 1, 2, 9, 0)
    received = received or scanned
    return (seq, loan_id, item_id, returned, scanned, received)


def scans_df(spark, rows):
    return spark.createDataFrame(rows, LOAN_RETURNS)


def application(app_id, username, email=None, password="secret", **kw):
    row = dict(application_id=app_id, submitted_at=dt.datetime(2025, 1, 2, 10, app_id % 60),
               username=username, password=password, first_name="Bo", middle_name=None,
               last_name="Reed", address_1="2", address_2=None, city=None, postcode="P2",
               dob="1995-05-05", email=email, telephone=None, date_joined="2025-01-02", date_left=None)
    row.update(kw)
    return tuple(row[f.name] for f in MEMBER_APPLICATIONS.fields)


def applications_df(spark, rows):
    return spark.createDataFrame(rows, MEMBER_APPLICATIONS)


def patch(patch_id, member_id, **fields):
    row = {f.name: None for f in MEMBER_PATCHES.fields}
    row.update(patch_id=patch_id, member_id=member_id,
               submitted_at=dt.datetime(2025, 1, 3, 0, 0) + dt.timedelta(minutes=patch_id))
    row.update(fields)
    return tuple(row[f.name] for f in MEMBER_PATCHES.fields)


def patches_df(spark, rows):
    return spark.createDataFrame(rows, MEMBER_PATCHES)
