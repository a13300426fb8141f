"""Comparing a Spark job with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "circulo" / "plans"
TABLES = ["members", "catalogue", "loans", "overdue_fines", "repayments", "member_applications",
          "member_patches", "loan_returns", "acquisitions"]


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def as_multiset(cols: list[str], rows, order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def compare(df, data_dir: str, sql: str) -> tuple[bool, str]:
    """Equal as multisets of rows over the Spark columns; returns (ok, explanation)."""
    spark_cols = df.columns
    rows = [tuple(r) for r in df.collect()]
    dcols, drows = duckdb_rows(data_dir, sql)
    if sorted(dcols) != sorted(spark_cols):
        return False, f"columns differ: spark={spark_cols} reference={dcols}"
    a = as_multiset(spark_cols, rows, spark_cols)
    b = as_multiset(dcols, drows, spark_cols)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, (f"spark {sum(a.values())} rows, reference {sum(b.values())} rows; "
                   f"only in spark: {only_a}; only in reference: {only_b}")
