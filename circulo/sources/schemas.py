"""Declared schemas of the library tables.

Tables are always read with these schemas, never inferred, so a file with a
drifting type fails loudly instead of silently changing a column's meaning.
Keys are 64-bit.  Money columns keep the exact decimal types of the stored
data: fines use decimal(10,4) and repayments decimal(19,4).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L = StringType(), DateType(), LongType()
TS = TimestampNTZType()
FINE_MONEY = DecimalType(10, 4)
PAYMENT_MONEY = DecimalType(19, 4)

MEMBERS = _schema(
    ("member_id", L), ("username", S), ("password_hash", BinaryType()), ("salt", S),
    ("first_name", S), ("middle_name", S), ("last_name", S),
    ("address_1", S), ("address_2", S), ("city", S), ("postcode", S),
    ("dob", D), ("email", S), ("telephone", S), ("date_joined", D), ("date_left", D),
)

CATALOGUE = _schema(
    ("item_id", L), ("item_title", S), ("item_type", S), ("author", S),
    ("year_of_publication", D), ("date_added", D), ("current_status", S),
    ("date_lost_or_removed", D), ("isbn_no", S),
)

LOANS = _schema(
    ("loan_id", L), ("member_id", L), ("item_id", L),
    ("loan_date", D), ("loan_due_date", D), ("loan_return_date", D),
)

OVERDUE_FINES = _schema(
    ("fine_id", L), ("member_id", L), ("total_overdue_fine", FINE_MONEY),
    ("fines_paid", FINE_MONEY), ("fines_outstanding", FINE_MONEY),
)

REPAYMENTS = _schema(
    ("repayment_id", L), ("fine_id", L), ("repayment_date", TS),
    ("amount_repaid", PAYMENT_MONEY), ("repayment_method", S),
)

MEMBER_APPLICATIONS = _schema(
    ("application_id", L), ("submitted_at", TS), ("username", S), ("password", S),
    ("first_name", S), ("middle_name", S), ("last_name", S),
    ("address_1", S), ("address_2", S), ("city", S), ("postcode", S),
    ("dob", S), ("email", S), ("telephone", S), ("date_joined", S), ("date_left", S),
)

MEMBER_PATCHES = _schema(
    ("patch_id", L), ("member_id", L), ("submitted_at", TS), ("username", S), ("password", S),
    ("first_name", S), ("middle_name", S), ("last_name", S),
    ("address_1", S), ("address_2", S), ("city", S), ("postcode", S),
    ("dob", D), ("email", S), ("telephone", S), ("date_joined", D), ("date_left", D),
)

LOAN_RETURNS = _schema(
    ("return_seq", L), ("loan_id", L), ("item_id", L), ("loan_return_date", D),
    ("scanned_at", TS), ("received_at", TS),
)

ACQUISITIONS = _schema(
    ("intake_id", L), ("received_at", TS), ("item_title", S), ("item_type", S),
    ("author", S), ("year_of_publication", S), ("date_added", S), ("current_status", S),
    ("date_lost_or_removed", S), ("isbn_no", S),
)

STORED_TABLES = {
    "members": MEMBERS,
    "catalogue": CATALOGUE,
    "loans": LOANS,
    "overdue_fines": OVERDUE_FINES,
    "repayments": REPAYMENTS,
}

INCOMING_TABLES = {
    "member_applications": MEMBER_APPLICATIONS,
    "member_patches": MEMBER_PATCHES,
    "loan_returns": LOAN_RETURNS,
    "acquisitions": ACQUISITIONS,
}

SCHEMAS = {**STORED_TABLES, **INCOMING_TABLES}

# Primary key of each stored table: the first column.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in STORED_TABLES.items()}

# Declared text lengths, in UTF-16 code units, of the stored tables.
TEXT_LIMITS = {
    "members": {
        "username": 40, "salt": 36, "first_name": 30, "middle_name": 30, "last_name": 30,
        "address_1": 50, "address_2": 50, "city": 50, "postcode": 10, "email": 100,
        "telephone": 20,
    },
    "catalogue": {
        "item_title": 100, "item_type": 30, "author": 100, "current_status": 30, "isbn_no": 50,
    },
    "repayments": {"repayment_method": 10},
}

# Declared money ranges: smallmoney for fines, money for repayments.
SMALLMONEY_RANGE = ("-214748.3648", "214748.3647")
MONEY_RANGE = ("-922337203685477.5808", "922337203685477.5807")
MONEY_LIMITS = {
    "overdue_fines": {
        "total_overdue_fine": SMALLMONEY_RANGE,
        "fines_paid": SMALLMONEY_RANGE,
        "fines_outstanding": SMALLMONEY_RANGE,
    },
    "repayments": {"amount_repaid": MONEY_RANGE},
}

# Columns the schema declares NOT NULL, other than the keys.
REQUIRED_COLUMNS = {
    "members": ["username", "password_hash", "first_name", "last_name", "address_1",
                "postcode", "dob", "date_joined"],
    "overdue_fines": ["member_id", "total_overdue_fine", "fines_paid", "fines_outstanding"],
    "repayments": ["fine_id", "repayment_date", "amount_repaid", "repayment_method"],
    "catalogue": ["item_title", "item_type", "author", "year_of_publication", "date_added",
                  "current_status"],
    "loans": ["member_id", "item_id", "loan_date"],
}

# Length limits on member fields submitted in applications and change requests.
MEMBER_INPUT_LIMITS = {
    "username": 40, "password": 50, "first_name": 30, "middle_name": 30, "last_name": 30,
    "address_1": 50, "address_2": 50, "city": 50, "postcode": 10, "email": 100,
    "telephone": 20,
}

# Length limits on catalogue fields of incoming acquisitions.
ITEM_INPUT_LIMITS = {
    "item_title": 100, "item_type": 30, "author": 100, "current_status": 30, "isbn_no": 50,
}
