"""Loading rows into the stored tables: conform, validate, number, append.

* ``typed_load`` conforms raw (usually text) columns to a table's declared
  schema; a non-null input that does not convert is a reject, never a
  silent null.
* ``validate_batch`` judges incoming rows against the table's declared
  constraints, all of them in the audit's terms.
* ``bulk_append`` adds the accepted rows to a table and returns the rejects.
* ``load_tables`` appends whole exports to empty tables, parents first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from circulo.functions.dates import parse_loose_date
from circulo.functions.text import fold
from circulo.operators.ids import assign_dense_ids
from circulo.operators.quality import FOREIGN_KEYS, row_rules
from circulo.sources.outputs import materialize
from circulo.sources.schemas import PRIMARY_KEYS, STORED_TABLES

UNIQUE_COLUMNS = {"members": ["username", "email"], "catalogue": ["isbn_no"]}


def _conformed(raw: DataFrame, name: str, dtype) -> Column:
    if name not in raw.columns:
        return F.lit(None).cast(dtype)
    src = F.col(name)
    if isinstance(dtype, DateType) and isinstance(raw.schema[name].dataType, StringType):
        return parse_loose_date(src)
    return src.try_cast(dtype)


def typed_load(raw: DataFrame, schema: StructType, keep: list[str] | None = None):
    """Conform ``raw`` to ``schema``.  Returns ``(typed, rejects)``.

    Columns that ``raw`` lacks become null.  ``keep`` names extra columns (an ordering key,
    say) carried through.  ``rejects`` has the raw columns plus ``reasons`` (``bad_value:<column>``).
    """
    keep = keep or []
    conv = {f.name: _conformed(raw, f.name, f.dataType) for f in schema.fields}
    bad = [F.when(F.col(n).isNotNull() & c.isNull(), F.lit(f"bad_value:{n}"))
           for n, c in conv.items() if n in raw.columns]
    judged = raw.withColumn("reasons", F.array_compact(F.array(*bad)) if bad else F.array().cast("array<string>"))
    typed = judged.where(F.size("reasons") == 0).select(*keep, *[c.alias(n) for n, c in conv.items()])
    return typed, judged.where(F.size("reasons") > 0)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def _without_parent(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> tuple[DataFrame, list[Column]]:
    """``rows`` with a flag for each reference whose parent exists, and the conditions for those without."""
    missing = []
    for child, col, _key, parent, pkey in FOREIGN_KEYS:
        if child == table and parent in parents:
            known = parents[parent].select(F.col(pkey).alias(col)).distinct().withColumn(f"_known_{col}", F.lit(True))
            rows = rows.join(known, col, "left")
            missing.append(F.col(col).isNotNull() & F.col(f"_known_{col}").isNull())
    return rows, missing


def _taken(rows: DataFrame, current: DataFrame | None, column: str, order_col: str) -> DataFrame:
    """Folded values with the lowest ``order_col`` of a passing row that holds each; null where ``current`` does."""
    value = fold(column).alias("_value")
    held = rows.where((F.size("_base") == 0) & F.col(column).isNotNull()).select(value, F.col(order_col).alias("_at"), F.lit(False).alias("_stored"))
    if current is not None:
        # Only stored values that occur in the batch matter, so the stored table is not shuffled.
        wanted = rows.where(F.col(column).isNotNull()).select(value).distinct()
        stored = current.select(value).join(wanted, "_value", "left_semi")
        held = held.unionByName(stored.select("_value", F.lit(None).cast(rows.schema[order_col].dataType).alias("_at"), F.lit(True).alias("_stored")))
    return held.groupBy("_value").agg(F.min("_at").alias("_first"), F.max("_stored").alias("_stored"))


def validate_batch(table: str, current: DataFrame | None, rows: DataFrame, order_col: str,
                   parents: dict[str, DataFrame] | None = None, atomic: bool = False) -> DataFrame:
    """``rows`` with ``reasons``: the sorted distinct rules each row breaks.

    ``not_null``, ``too_long``, ``out_of_range`` and ``email_format`` are the audit's rules for
    single rows; a required column that the batch lacks breaks the first.  ``unique`` breaks a
    row whose folded unique value is stored already, or held by a row of the batch that comes
    earlier by ``order_col`` and breaks none of those four.  ``foreign_key`` breaks a row with a
    reference to no row of ``parents``.  With ``atomic`` the batch behaves like one multi-row
    insert: ``batch_failures`` counts the failing rows, and any of them fails the whole batch.
    """
    absent = [f for f in STORED_TABLES[table].fields if f.name not in rows.columns and f.name != PRIMARY_KEYS[table]]
    rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in absent})
    rules = [F.when(cond, F.lit(rule)) for rule, _, cond in row_rules(table)]
    judged = rows.withColumn("_base", F.array_compact(F.array(*rules)) if rules else F.array().cast("array<string>"))
    judged, missing = _without_parent(judged, table, parents or {})
    clashes = []
    for c in UNIQUE_COLUMNS.get(table, []):
        taken = _taken(judged, current, c, order_col).select(
            F.col("_value").alias(f"_f_{c}"), F.col("_first").alias(f"_first_{c}"), F.col("_stored").alias(f"_stored_{c}"))
        judged = judged.withColumn(f"_f_{c}", fold(c)).join(taken, f"_f_{c}", "left")
        clashes.append(F.coalesce(F.col(f"_stored_{c}") | (F.col(f"_first_{c}") < F.col(order_col)), F.lit(False)))
    late = F.array_compact(F.array(F.when(_any(missing), F.lit("foreign_key")), F.when(_any(clashes), F.lit("unique"))))
    judged = judged.withColumn("reasons", F.array_sort(F.array_distinct(F.concat("_base", late)))).select(*rows.columns, "reasons")
    if atomic:
        failures = judged.where(F.size("reasons") > 0).select(F.count(F.lit(1))).scalar()
        judged = judged.withColumn("batch_failures", failures)
    return judged


def bulk_append(table: str, current: DataFrame | None, rows: DataFrame, order_col: str,
                parents: dict[str, DataFrame] | None = None, atomic: bool = False):
    """Validate ``rows`` and append the accepted ones.  Returns ``(next_table, rejects)``.

    Rows get dense new keys after the largest stored one, in the order of ``order_col``.
    Where that is the table's own key, rows keep the keys they have.  With ``atomic`` either
    every row is appended or none is.  ``current`` is None for an empty table.
    """
    key = PRIMARY_KEYS[table]
    judged = materialize(validate_batch(table, current, rows, order_col, parents, atomic))
    ok = F.size("reasons") == 0
    if atomic:
        ok = ok & (F.col("batch_failures") == 0)
    accepted = judged.where(ok)
    if order_col != key:
        start = current.select(F.max(key)).scalar() if current is not None else F.lit(0)
        accepted = assign_dense_ids(accepted.drop(key), order_col, key, start)
    accepted = accepted.select(*STORED_TABLES[table].fieldNames())
    return accepted if current is None else current.select(accepted.columns).unionByName(accepted), judged.where(~ok)


def load_tables(exports: dict[str, DataFrame]):
    """Load exports of all stored tables into empty ones.  Returns ``(loaded, refused, unreadable)`` by table.

    Tables are loaded in the order of their references, and each is checked against what was
    loaded before it.  So refusing a member also refuses that member's fines and loans, and the
    repayments of those fines.  A loan that the export repeats is loaded once.  ``refused`` has
    whole rows with their ``reasons``, ``unreadable`` the raw rows that don't fit their columns' types.
    """
    loaded, refused, unreadable = {}, {}, {}
    for table, schema in STORED_TABLES.items():
        typed, unreadable[table] = typed_load(exports[table], schema)
        # Nearly every loan comes once: collapsing them in the scans, ahead of the shuffle, would only take memory.
        once = typed.repartition("loan_id").dropDuplicates(["loan_id"]) if table == "loans" else typed
        loaded[table], refused[table] = bulk_append(table, None, once, PRIMARY_KEYS[table], parents=dict(loaded))
    return loaded, refused, unreadable


def refusals(refused: dict[str, DataFrame]) -> DataFrame:
    """One row per refused row: its table, its key as text and the rules that it breaks."""
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).cast("string").alias("row_key"), F.col("reasons").alias("rules"))
        for table, rows in refused.items()])
