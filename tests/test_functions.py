"""Column rules: folding, lengths, the LIKE dialect, dates, fees, hashes and digests."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from circulo.functions.dates import parse_loose_date
from circulo.functions.fees import overdue_fee
from circulo.functions.hashing import derived_guid, digest_columns, password_hash
from circulo.functions.text import email_ok, fold, too_long, with_title_match
from circulo.operators.quality import GUID_PATTERN

TITLES = ["The Cat", "a_c", "abc", "xbx", "a\\b", "100% sure", "t[e]st", "ÉCOLE", None]


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(t,) for t in TITLES], "t string")


@pytest.mark.parametrize("term, expected", [
    ("the", {"The Cat"}),
    ("", {t for t in TITLES if t is not None}),
    (None, set()),
    ("a_c", {"a_c", "abc"}),
    ("[a-c]x", {"xbx"}),
    ("[^a-c]x", set()),
    ("a\\b", {"a\\b"}),
    ("0% s", {"100% sure"}),
    ("[%]", {"100% sure"}),
    ("[", {"t[e]st"}),
    ("école", {"ÉCOLE"}),
    ("[c-a]", set()),
    ("[[]", {"t[e]st"}),
    ("[a\\]", {"The Cat", "a_c", "abc", "a\\b"}),
    ("[&&]", set()),
    ("[^]", set()),
])
def test_title_search_dialect(titles, term, expected):
    got = {r.t for r in with_title_match(titles, "t", term, "m").where("m").collect()}
    assert got == expected


def test_search_regex_is_a_constant(titles):
    plan = with_title_match(titles, "t", "the", "m")._jdf.queryExecution().optimizedPlan().toString()
    assert "transform" not in plan and "RLIKE" in plan.upper()


def test_fold_clashes(spark):
    rows = spark.createDataFrame([("ann",), ("ANN",), ("ann ",), (" ann",)], "u string")
    folded = [r.f for r in rows.select(fold("u").alias("f")).collect()]
    assert folded == ["ann", "ann", "ann", " ann"]


def test_utf16_lengths(spark):
    df = spark.createDataFrame([("a" * 40,), ("a" * 41,), ("😀" * 21,), ("😀" * 20,), (None,)], "u string")
    assert [r.x for r in df.select(too_long("u", 40).alias("x")).collect()] == [False, True, True, False, False]


def test_email_pattern(spark):
    cases = {"a@b.c": True, "a b@@c..d": True, None: True, "a@.c": False, "@b.c": False,
             "a@b.": False, "": False, "x@y": False}
    df = spark.createDataFrame([(k,) for k in cases], "e string")
    got = {r.e: r.ok for r in df.select("e", email_ok("e").alias("ok")).collect()}
    assert got == cases


def test_loose_dates(spark):
    cases = {"1987": dt.date(1987, 1, 1), "1999- 02-03": dt.date(1999, 2, 3), " 2004-06-01 ": dt.date(2004, 6, 1),
             "soon": None, "31/02/2001": None, "2001-02-31": None, "tbc": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_loose_date("s").alias("d")).collect()}
    assert got == cases


def test_overdue_fee_rule(spark):
    as_of = dt.date(2025, 1, 1)
    rows = [(dt.date(2025, 1, 1), None), (dt.date(2024, 12, 31), None), (None, None),
            (dt.date(2024, 12, 1), dt.date(2024, 12, 30)), (dt.date(2024, 12, 25), None)]
    df = spark.createDataFrame(rows, "due date, ret date")
    out = df.select(overdue_fee(F.col("due"), F.col("ret"), as_of).cast("decimal(12,1)").alias("fee"))
    assert out.schema["fee"].dataType.simpleString() == "decimal(12,1)"
    assert [r.fee for r in out.collect()] == [Decimal("0.0"), Decimal("0.1"), Decimal("0.0"),
                                              Decimal("0.0"), Decimal("0.7")]


def test_password_hash_vector(spark):
    # The password and salt are made up for the test.
    salt = "00000000-0000-4000-8000-00000000ABCD"
    df = spark.createDataFrame([("pw-1", salt), ("pw-1", None)], "p string, s string")
    got = [r.h for r in df.select(password_hash(F.col("p"), F.col("s")).alias("h")).collect()]
    assert bytes(got[0]) == hashlib.sha512(("pw-1" + salt).encode("utf-16-le")).digest()
    assert bytes(got[0]).hex().startswith("6ce3cd07693cc695")
    assert got[1] is None


def test_derived_salts_are_guids_and_distinct(spark):
    df = spark.range(5000).select(derived_guid("nonce-1", F.col("id")).alias("g"))
    salts = [r.g for r in df.collect()]
    assert len(set(salts)) == 5000
    assert df.where(~F.col("g").rlike(GUID_PATTERN)).count() == 0
    again = [r.g for r in spark.range(5000).repartition(7)
             .select("id", derived_guid("nonce-1", F.col("id")).alias("g")).orderBy("id").collect()]
    assert again == salts
    other = spark.range(5).select(derived_guid("nonce-2", F.col("id")).alias("g")).collect()
    assert not {r.g for r in other} & set(salts)


def _digest(df):
    return df.agg(*digest_columns(df)).first()


def test_digest_depends_only_on_the_multiset(spark):
    rows = [(1, "a", None), (2, "", "x"), (3, "b", "c")]
    df = spark.createDataFrame(rows, "k long, a string, b string")
    base = _digest(df)
    assert _digest(df.repartition(5)) == base
    assert _digest(spark.createDataFrame(rows[::-1], df.schema)) == base
    changed = [
        [(1, "a", ""), (2, "", "x"), (3, "b", "c")],        # null versus empty text
        [(1, "a", None), (2, "x", ""), (3, "b", "c")],      # swapped values
        [(1, "a", None), (2, "", "x")],                     # a dropped row
        rows + [(3, "b", "c")],                              # a repeated row
        [(1, "a", None), (2, "", "x"), (3, "b", "d")],      # a changed value
    ]
    for variant in changed:
        assert _digest(spark.createDataFrame(variant, df.schema)).digest != base.digest
