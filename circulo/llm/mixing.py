"""Mixing sources to target weights by nested hash thresholds, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.llm.stored import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Bits of the hash that each histogram splits further: 39 in all.
LEVELS = (13, 13, 13)
BITS = sum(LEVELS)


def sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with its words counted (``words``) and a fixed draw from its id and text (``draw``)."""
    return docs.withColumns({
        "words": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long")),
        "draw": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS),
    })


def targets(sources: DataFrame) -> DataFrame:
    """Adds ``target``, the words that each source should give, to a table of source and source_size.

    Sources in order of name, null last, weigh 5, 2, 1 and so on in turn.  They share the
    whole size; none gives over three times its own, and what that leaves goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS)))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), turn + 1).cast("double"))
    most = F.col("source_size") * F.lit(float(MOST_COPIES))
    soonest = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    onward = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # With the first sources at their limits, the rest share what is left; the highest such share is the one that fits.
    share = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (sources.withColumn("share", share).withColumn("share", F.max("share").over(Window.partitionBy()))
            .withColumn("target", F.least(most, F.col("share") * F.col("weight"))).drop("weight", "share"))


def thresholds(measured: DataFrame) -> DataFrame:
    """For each source: source_size, target, ``whole`` copies of everything, and the draw ``below`` which one more is taken.

    ``filler`` is the draw of the document that best fits the words then left, or -1.

    Words are summed by source and leading bits of the draw.  The sums before the bucket in
    which the budget ends are settled; only that bucket is split by further bits.
    """
    sources = measured.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = targets(sources).withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    plan = stored(plan.withColumns({"left": F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")),
                                    "prefix": F.lit(0).cast("long")}), "mix")
    used = 0
    for bits in LEVELS:
        used += bits
        edge = plan.select(F.col("source").alias("of"), "prefix", "left")
        part = F.shiftright("draw", BITS - used)
        inside = measured.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("draw", BITS - used + bits) == F.col("prefix")))
        sums = inside.groupBy("of", "left", part.alias("part")).agg(F.sum("words").alias("words"))
        running = F.sum("words").over(Window.partitionBy("of").orderBy("part"))
        ends = (sums.withColumn("sum", running).where("sum > left").groupBy("of")
                .agg(F.min(F.struct("part", "sum", "words")).alias("end")))
        plan = (plan.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
                # Without an end the budget covers the whole bucket, which stands for the next one's start.
                .withColumn("settled", F.col("end").isNull())
                .withColumn("prefix", F.coalesce("end.part", F.shiftleft(F.col("prefix") + 1, bits)))
                .withColumn("left", F.when(F.col("settled"), 0.0).otherwise(F.col("left") - (F.col("end.sum") - F.col("end.words"))))
                .select("source", "source_size", "target", "whole", "left", "prefix"))
        plan = stored(plan, "mix")
    rest = plan.select(F.col("source").alias("of"), "prefix", "left")
    gap = F.abs(F.col("words") - F.col("left"))
    filler = (measured.join(rest, F.col("source").eqNullSafe(F.col("of")) & (F.col("draw") >= F.col("prefix")))
              .where(gap < F.col("left")).groupBy("of").agg(F.min(F.struct(gap.alias("gap"), "draw")).alias("best")))
    return (plan.join(filler, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "whole", F.col("prefix").alias("below"),
                    F.coalesce("best.draw", F.lit(-1).cast("long")).alias("filler")))


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with words, source_size, target and ``copies``, how often the mix takes each row.

    Null texts have no words.  Which rows get one copy more depends on doc_id and text alone,
    so reruns agree and equal rows are treated alike.  Columns of ``docs`` with these names
    are replaced.
    """
    docs = docs.drop("words", "draw", "source_size", "target", "copies")
    measured = stored(sizes(docs).select("source", "draw", "words"), "sizes")
    # Stored, the table of sources has a known size, and Spark sends it to the documents if it is small.
    plan = stored(thresholds(measured), "mix").withColumnRenamed("source", "mix_source")
    return (sizes(docs).join(plan, F.col("source").eqNullSafe(F.col("mix_source")))
            .withColumn("copies", F.col("whole") + ((F.col("draw") < F.col("below")) | (F.col("draw") == F.col("filler"))).cast("long"))
            .drop("mix_source", "whole", "below", "filler", "draw"))


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and the words that the mix takes of it."""
    return mix(docs.select("doc_id", "text", "source")).select(
        "doc_id", F.col("words").alias("size"), "source_size", "target", (F.col("words") * F.col("copies")).alias("taken"))
