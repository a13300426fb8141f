"""Exact copies of texts: frequent digests are settled by a broadcast, all others by a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulo.llm.stored import possibly_in, stored

#: Counters of a Misra-Gries summary, and so the most digests that are ever broadcast.
COUNTERS = 4095
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: str | Column) -> Column:
    """The text with A-Z, and no other letter, in lower case; null becomes empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def misra_gries(counters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's summary of one column: (digest, low), ``low`` at most the true count.

    Every value that makes up more than 1 in ``counters`` + 1 rows of a task has a counter.
    """
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"digest": pa.array([], pa.binary()), "low": pa.array([], pa.int64())})
        for batch in batches:
            new = pa.table({"digest": batch.column(0).cast(pa.binary()), "low": np.ones(len(batch), np.int64)})
            held = pa.concat_tables([held, new]).group_by("digest").aggregate([("low", "sum")]).rename_columns(["digest", "low"])
            if len(held) > counters:
                # Counters give way together, as many rows of different values cancel each other.
                low = held["low"].to_numpy()
                low = low - np.partition(low, -counters - 1)[-counters - 1]
                held = held.set_column(1, "low", pa.array(low)).filter(pa.array(low > 0))
        yield from held.combine_chunks().to_batches()

    return summary


def frequent(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The digests that more than 1 in ``counters`` + 1 rows share, with keep_id and group_size.

    The summaries of all tasks only propose them; a second pass counts the proposed ones
    exactly.  There are never more than ``counters`` of them, however many rows there are.
    """
    proposed = (digests.select("digest").mapInArrow(misra_gries(counters), "digest binary, low long")
                .groupBy("digest").agg(F.sum("low").alias("low")).orderBy(F.desc("low"), "digest").limit(counters).select("digest"))
    counted = (digests.join(F.broadcast(stored(proposed, "proposed")), "digest")
               .groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return counted.where((F.col("group_size") > 1) & (F.col("group_size") * (counters + 1) > digests.count()))


def exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are the same apart from the case of A-Z; null counts as an
    empty text.  Of equal texts the row with the largest doc_id, ``keep_id``, is kept.  Rows
    without doc_id are kept only where no row of their group has one, and rows that repeat
    the doc_id that is kept are all kept.  An empty table gives an empty result.

    Groups above a share of all rows are settled where their rows are, from a small broadcast
    table.  So no group that is shuffled can fill a task.
    """
    digests = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(folded("text"), 256)).alias("digest")), "digests")
    often = stored(frequent(digests, counters), "frequent")
    settled = digests.join(F.broadcast(often), "digest", "left").select("doc_id", "digest", "keep_id", "group_size")
    equal = Window.partitionBy("digest")
    others = (settled.where("group_size is null")
              .withColumn("keep_id", F.max("doc_id").over(equal)).withColumn("group_size", F.count("*").over(equal)))
    return (settled.where("group_size is not null").unionByName(others)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns; doc_id must be unique.

    Most of them are known to stay from a bitmap of the ids to drop, so their texts are not shuffled.
    """
    gone = stored(exact_copies(docs).where("not kept and doc_id is not null").select("doc_id"), "copies")
    marked = possibly_in(docs, "doc_id", gone, "maybe_copy")
    return (marked.where("not maybe_copy").unionByName(marked.where("maybe_copy").join(gone, "doc_id", "left_anti").select(marked.columns))
            .select(docs.columns))
