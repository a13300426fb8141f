"""Checks of what the library holds: titles of a new batch, and items that were lent twice at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.functions.text import like_contains_regex_sql
from circulo.operators.loans import distinct_loans
from circulo.operators.ordered import running_total
from circulo.operators.skew import salted_join

#: What a search term may hold besides plain characters: a class in brackets, a wildcard or an open bracket.
_WILD = r"\[[^\]]+\]|[%_\[]"
#: Stands for a text without trigrams.
_ANY = ""


def _trigrams(text: F.Column) -> F.Column:
    starts = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.length(text) - 2)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(3)))


def titles_already_held(batch: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each item of ``batch``, how many catalogue titles contain its title, and the newest publication among them.

    Titles are search terms as in ``title_search``, wildcards included.  A term meets only the
    titles that hold its rarest trigram.  One with fewer than three plain characters in a row
    has none and meets all titles, spread over many tasks.  A null title finds nothing.
    """
    titles = (catalogue.where(F.col("item_title").isNotNull()).groupBy(F.lower("item_title").alias("title"))
              .agg(F.count("*").alias("copies"), F.max("year_of_publication").alias("newest")))
    grams = titles.select("*", F.explode(F.array_distinct(F.concat(_trigrams(F.col("title")), F.array(F.lit(_ANY))))).alias("gram"))
    terms = batch.where(F.col("item_title").isNotNull()).select(F.lower("item_title").alias("term")).distinct()
    runs = F.split("term", _WILD)
    wanted = F.flatten(F.transform(runs, _trigrams))
    asked = terms.select("term", F.explode(F.when(F.size(wanted) > 0, F.array_distinct(wanted)).otherwise(F.array(F.lit(_ANY)))).alias("gram"))
    rarest = (asked.join(grams.groupBy("gram").agg(F.count("*").alias("titles")), "gram", "left")
              .groupBy("term").agg(F.min(F.struct(F.coalesce("titles", F.lit(0)).alias("titles"), "gram")).alias("least"))
              .select("term", F.col("least.gram").alias("gram"), (F.size(F.split("term", _WILD)) == 1).alias("plain"),
                      F.expr(like_contains_regex_sql("term")).alias("pattern")))
    holds = F.when(F.col("plain"), F.contains("title", "term")).otherwise(F.rlike("title", F.col("pattern")))
    found = (salted_join(grams, rarest, "gram").where(holds)
             .groupBy("term").agg(F.sum("copies").alias("held"), F.max("newest").alias("newest_publication")))
    return (batch.select("intake_id", "item_title").join(found, F.lower("item_title") == F.col("term"), "left")
            .select("intake_id", "item_title", F.coalesce("held", F.lit(0)).alias("held"), "newest_publication"))


def items_lent_twice(loans: DataFrame) -> DataFrame:
    """Loans of an item made while earlier loans of it were still out, with the number of those.

    A loan adds one when it is made and takes it away when the item returns, before the loans
    of that day.  One running sum per item then serves all its loans, however many it has.
    """
    made, returned = F.col("loan_date"), F.col("loan_return_date")
    rows = distinct_loans(loans, F.col("item_id").isNotNull() & made.isNotNull(), ["loan_id", "item_id", "member_id", "loan_date", "loan_return_date"])

    def event(at, place, kind: int, change: int) -> F.Column:
        return F.struct(at.alias("at"), place.alias("place"), F.lit(kind).alias("kind"), F.lit(change).alias("change"))

    # An item that returns on the day it was lent, or is said to return before it, is out for no later loan.
    back = F.when(returned > made, event(returned, F.lit(None).cast("long"), 0, -1)).when(returned <= made, event(made, F.col("loan_id"), 1, -1))
    events = rows.select("loan_id", "item_id", "member_id", "loan_date", F.inline(F.array_compact(F.array(event(made, F.col("loan_id"), 0, 1), back))))
    out = running_total(events, ["item_id"], ["at", "place", "kind", "loan_id"], "change", "out")
    return out.where("change = 1 and out > 1").select("loan_id", "item_id", "member_id", "loan_date", (F.col("out") - 1).alias("still_out"))
