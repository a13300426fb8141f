"""Data-quality audits: the schema's constraints restated as queries.

Parquet tables keep no primary keys, unique indexes, foreign keys or check
constraints, so each rule becomes a query that lists its violations as
``(table_name, rule, column_name, row_key)`` with the row's key as decimal
text.  Each table is scanned once per rule family: not-null and length rules
are evaluated as an array of findings per row and exploded.  Uniqueness is
tested with an aggregation on the folded value and a semi join back, never
with a window over the value, so a value repeated on a third of the rows
does not land in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.functions.text import email_ok, fold, too_long
from circulo.operators.loans import distinct_loans, open_loan
from circulo.sources.schemas import MONEY_LIMITS, PRIMARY_KEYS, REQUIRED_COLUMNS, TEXT_LIMITS

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key"]

KNOWN_STATUSES = ["available", "on loan", "overdue", "lost/removed"]

GUID_PATTERN = r"^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}\z"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _findings(df: DataFrame, table: str, key: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Explode (rule, column) findings whose condition holds, one pass over ``df``."""
    if not rules:
        rules = [("none", "none", F.lit(False))]
    tagged = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
        for rule, col, cond in rules]))
    return (df.select(F.col(key).cast("string").alias("row_key"), F.explode(tagged).alias("f"))
              .select(F.lit(table).alias("table_name"), F.col("f.rule").alias("rule"),
                      F.col("f.column_name").alias("column_name"), "row_key"))


def _not_null_rules(table: str) -> list[tuple[str, str, Column]]:
    return [("not_null", c, F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(table, [])]


def _bounds_rules(table: str) -> list[tuple[str, str, Column]]:
    rules = [("too_long", c, too_long(c, n)) for c, n in TEXT_LIMITS.get(table, {}).items()]
    for c, (lo, hi) in MONEY_LIMITS.get(table, {}).items():
        v = F.col(c)
        out = (v < F.lit(lo).cast("decimal(38,4)")) | (v > F.lit(hi).cast("decimal(38,4)"))
        rules.append(("out_of_range", c, F.coalesce(out, F.lit(False))))
    return rules


def _email_rules(table: str) -> list[tuple[str, str, Column]]:
    return [("email_format", "email", ~email_ok(F.col("email")))] if table == "members" else []


def row_rules(table: str) -> list[tuple[str, str, Column]]:
    """Every rule of a table that one row alone can break, as (rule, column, condition)."""
    return _not_null_rules(table) + _bounds_rules(table) + _email_rules(table)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in the columns the schema declares NOT NULL, one row per (table, column, key)."""
    frames = [_findings(tables[t], t, PRIMARY_KEYS[t], _not_null_rules(t)) for t in REQUIRED_COLUMNS]
    return _union(frames).distinct()


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, and a row per table with null keys."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        counts = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        bad = counts.where((F.col("rows") > 1) | F.col(key).isNull())
        frames.append(bad.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                                 F.lit(key).alias("column_name"),
                                 F.col(key).cast("string").alias("row_key"), "rows"))
    return _union(frames)


def check_unique(df: DataFrame, table: str, column: str, key: str) -> DataFrame:
    """Rows whose folded non-null ``column`` is shared with another row.

    The clashing values are found by an aggregation (combined map-side), then
    the rows holding them are picked with a semi join.
    """
    folded = df.select(key, fold(column).alias("_v")).where(F.col("_v").isNotNull())
    clashing = folded.groupBy("_v").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_v")
    return (folded.join(clashing, "_v", "left_semi")
                  .select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                          F.lit(column).alias("column_name"), F.col(key).cast("string").alias("row_key")))


def check_unique_columns(df: DataFrame, table: str, columns: list[str], key: str) -> DataFrame:
    """``check_unique`` for several columns of one table, from one pass over it.

    Each row contributes one (column, folded value) pair per non-null column;
    clashes are found per pair by one aggregation and picked by a semi join.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), fold(c).alias("_v"))
                                for c in columns]))
    folded = (df.select(F.col(key).cast("string").alias("row_key"), pairs.alias("p"))
                .select("row_key", "p.column_name", "p._v").where(F.col("_v").isNotNull()))
    clashing = (folded.groupBy("column_name", "_v").agg(F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1").select("column_name", "_v"))
    return (folded.join(clashing, ["column_name", "_v"], "left_semi")
                  .select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                          "column_name", "row_key"))


def check_unique_username(members: DataFrame) -> DataFrame:
    return check_unique(members, "members", "username", "member_id")


def check_unique_email(members: DataFrame) -> DataFrame:
    return check_unique(members, "members", "email", "member_id")


def check_unique_isbn(catalogue: DataFrame) -> DataFrame:
    return check_unique(catalogue, "catalogue", "isbn_no", "item_id")


FOREIGN_KEYS = [
    # child table, child column, child key, parent table, parent key
    ("overdue_fines", "member_id", "fine_id", "members", "member_id"),
    ("repayments", "fine_id", "repayment_id", "overdue_fines", "fine_id"),
    ("loans", "member_id", "loan_id", "members", "member_id"),
    ("loans", "item_id", "loan_id", "catalogue", "item_id"),
]


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    frames = []
    for child, col, key, parent, pkey in FOREIGN_KEYS:
        refs = tables[child].select(key, col).where(F.col(col).isNotNull())
        parents = tables[parent].select(F.col(pkey).alias(col))
        orphans = refs.join(parents, col, "left_anti").select(key).distinct()
        frames.append(orphans.select(F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"),
                                     F.lit(col).alias("column_name"),
                                     F.col(key).cast("string").alias("row_key")))
    return _union(frames)


def check_email_format(members: DataFrame) -> DataFrame:
    """Non-null emails that fail the schema's LIKE pattern."""
    return _findings(members, "members", "member_id",
                     [("email_format", "email", ~email_ok(F.col("email")))])


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared length and money outside its declared range."""
    frames = [_findings(tables[t], t, PRIMARY_KEYS[t], _bounds_rules(t))
              for t in ["members", "catalogue", "overdue_fines", "repayments"]]
    return _union(frames).distinct()


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared constraint's violations over the five stored tables, without repeats.

    Row-level rules (not null, lengths, money ranges, the email pattern) are
    evaluated together in one pass over each table; key, uniqueness and
    reference rules add one aggregation or anti join each.
    """
    row_level = [
        _findings(tables[t], t, PRIMARY_KEYS[t], row_rules(t))
        for t in PRIMARY_KEYS]
    parts = row_level + [
        check_primary_key(tables).select(*VIOLATION_COLUMNS),
        check_unique_columns(tables["members"], "members", ["username", "email"], "member_id"),
        check_unique_isbn(tables["catalogue"]),
        check_foreign_keys(tables),
    ]
    return _union([p.select(*VIOLATION_COLUMNS) for p in parts]).distinct()


def violation_counts(violations: DataFrame) -> DataFrame:
    """Number of violations per table and rule."""
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def status_consistency_audit(catalogue: DataFrame, loans: DataFrame) -> DataFrame:
    """Catalogue rows whose status disagrees with the open loans or the known statuses."""
    lent_out = loans.where(open_loan()).select("item_id").distinct()
    marked = lent_out.withColumn("_open", F.lit(True))
    c = (catalogue.select("item_id", "current_status", "date_lost_or_removed")
                  .join(marked, "item_id", "left")
                  .withColumn("_s", fold("current_status"))
                  .withColumn("_open", F.coalesce("_open", F.lit(False))))
    s = F.col("_s")
    rules = [
        ("unknown_status", ~s.isin(*KNOWN_STATUSES) | s.isNull()),
        ("lent_without_open_loan", s.isin("on loan", "overdue") & ~F.col("_open")),
        ("available_with_open_loan", (s == "available") & F.col("_open")),
        ("lost_without_date", (s == "lost/removed") & F.col("date_lost_or_removed").isNull()),
    ]
    tagged = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                       for name, cond in rules]))
    return c.select("item_id", F.explode(tagged).alias("finding"), "current_status")


def credential_audit(members: DataFrame) -> DataFrame:
    """Members whose stored credentials are not a 64-byte hash with a well-formed, unshared salt."""
    salts = members.select("salt").where(F.col("salt").isNotNull())
    shared = (salts.groupBy("salt").agg(F.count(F.lit(1)).alias("_n"))
                   .where("_n > 1").select("salt", F.lit(True).alias("_shared")))
    m = members.select("member_id", "password_hash", "salt").join(shared, "salt", "left")
    h, salt = F.col("password_hash"), F.col("salt")
    rules = [
        ("hash_length", h.isNull() | (F.octet_length(h) != 64)),
        ("missing_salt", salt.isNull()),
        ("bad_salt", salt.isNotNull() & ~salt.rlike(GUID_PATTERN)),
        ("shared_salt", F.coalesce(F.col("_shared"), F.lit(False))),
    ]
    tagged = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return m.select("member_id", F.explode(tagged).alias("finding"))
