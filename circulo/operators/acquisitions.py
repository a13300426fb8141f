"""Loading newly received items into the catalogue.

Acquisitions arrive as raw text.  Dates are conformed (spaces removed,
``yyyy-mm-dd`` or a bare year), required fields and declared lengths are
checked, and an ISBN may not repeat one already catalogued or one of an
earlier intake in the same batch that passes the other checks (ISBNs are
compared folded: lower case, trailing spaces removed).  Accepted rows get
item ids that continue after the current largest id in intake order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.functions.dates import bad_date, parse_loose_date
from circulo.functions.text import fold, too_long
from circulo.operators.ids import assign_dense_ids
from circulo.sources.outputs import materialize
from circulo.sources.schemas import ITEM_INPUT_LIMITS

ITEM_REQUIRED = ["item_title", "item_type", "author", "current_status"]
ACCEPTED_COLUMNS = ["intake_id", "item_id", "item_title", "item_type", "author",
                    "year_of_publication", "date_added", "current_status",
                    "date_lost_or_removed", "isbn_no"]


def assign_item_ids(catalogue: DataFrame, batch: DataFrame) -> DataFrame:
    """Every batch row with ``item_id`` = largest catalogue id + rank of its ``intake_id``."""
    start = catalogue.select(F.max("item_id")).scalar()
    return assign_dense_ids(batch.select("intake_id"), "intake_id", "item_id", start) \
        .select("intake_id", "item_id")


def acquisition_reasons(catalogue: DataFrame, batch: DataFrame) -> DataFrame:
    """Every acquisition with the sorted reasons it is rejected for (empty when accepted)."""
    b = batch.withColumn("_isbn", fold("isbn_no"))
    # Only catalogue ISBNs that occur in the batch matter: the semi join lets
    # the (small) batch keys be broadcast instead of shuffling the catalogue.
    wanted = b.select("_isbn").where(F.col("_isbn").isNotNull()).distinct()
    held = (catalogue.select(fold("isbn_no").alias("_isbn")).where(F.col("_isbn").isNotNull())
                     .join(wanted, "_isbn", "left_semi")
                     .distinct().withColumn("_held", F.lit(True)))
    b = b.join(held, "_isbn", "left")
    rules = [
        F.when(F.col("item_title").isNull() | F.col("item_type").isNull() | F.col("author").isNull()
               | F.col("current_status").isNull(), F.lit("not_null")),
        F.when(F.col("year_of_publication").isNull() | bad_date("year_of_publication")
               | F.col("date_added").isNull() | bad_date("date_added")
               | bad_date("date_lost_or_removed"), F.lit("bad_date")),
        F.when(too_long("item_title", ITEM_INPUT_LIMITS["item_title"])
               | too_long("item_type", ITEM_INPUT_LIMITS["item_type"])
               | too_long("author", ITEM_INPUT_LIMITS["author"])
               | too_long("current_status", ITEM_INPUT_LIMITS["current_status"])
               | too_long("isbn_no", ITEM_INPUT_LIMITS["isbn_no"]), F.lit("too_long")),
    ]
    b = materialize(b.withColumn("_base", F.array_compact(F.array(*rules))))
    first = (b.where((F.size("_base") == 0) & F.col("_isbn").isNotNull())
              .groupBy("_isbn").agg(F.min("intake_id").alias("_first")))
    b = b.join(first, "_isbn", "left")
    isbn_rules = F.array_compact(F.array(
        F.when(F.coalesce(F.col("_held"), F.lit(False)), F.lit("isbn_taken")),
        F.when(F.coalesce(F.col("_first") < F.col("intake_id"), F.lit(False)), F.lit("duplicate_in_batch"))))
    return (b.withColumn("reasons", F.array_sort(F.array_distinct(F.concat("_base", isbn_rules))))
             .drop("_isbn", "_held", "_base", "_first"))


def load_acquisitions(catalogue: DataFrame, batch: DataFrame):
    """Returns ``(accepted, rejected)``: accepted rows as catalogue rows with new ids."""
    judged = acquisition_reasons(catalogue, batch)
    accepted = judged.where(F.size("reasons") == 0)
    start = catalogue.select(F.max("item_id")).scalar()
    numbered = assign_dense_ids(accepted, "intake_id", "item_id", start)
    rows = numbered.select(
        "intake_id", "item_id", "item_title", "item_type", "author",
        parse_loose_date("year_of_publication").alias("year_of_publication"),
        parse_loose_date("date_added").alias("date_added"), "current_status",
        parse_loose_date("date_lost_or_removed").alias("date_lost_or_removed"), "isbn_no")
    rejected = judged.where(F.size("reasons") > 0)
    return rows, rejected
