"""Joins that stay balanced when a few keys hold a large share of the rows.

One member can hold a third of all loans.  A plain shuffle join sends all of
that member's rows to one task; for a fan-out join (loans x fines of the
member) that task also produces the whole m x n output.  ``salted_join``
finds the hot keys of the large side: keys holding at least ``min_share``
of its rows.  There can be at most 1 / ``min_share`` of them, so the list is
safe to broadcast.  Each hot key gets a number of salts proportional to its
row count, sized so that one salt bucket holds about one average shuffle
partition, capped at the partition count.  The hot key's large-side rows
are spread over its salts by a hash of the row, and the small side's rows of
that key are replicated once per salt; for a fan-out join that replication
is never larger than the join's own output.  Cold keys join as usual.  The
salt is a deterministic hash, so a recomputed task routes every row the same
way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SHARE = 0.001

_SALT = "__circulo_salt"
_SALTS = "__circulo_salts"


def hot_keys(df: DataFrame, key: str, min_share: float = DEFAULT_MIN_SHARE,
             buckets: int | None = None) -> DataFrame:
    """Keys holding at least ``min_share`` of ``df``'s rows, with a salt count for each.

    At most 1 / ``min_share`` keys qualify.  A key with share ``p`` of the
    rows gets about ``p * buckets`` salts (at least 2, at most ``buckets``),
    where ``buckets`` defaults to the session's shuffle partition count.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    share = F.col("_n") / total
    salts = F.least(F.lit(buckets), F.greatest(F.lit(2), F.ceil(share * F.lit(buckets)).cast("int")))
    return counts.where(share >= F.lit(float(min_share))).select(key, salts.cast("int").alias(_SALTS))


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                min_share: float = DEFAULT_MIN_SHARE, hot_from: DataFrame | None = None,
                buckets: int | None = None) -> DataFrame:
    """``big.join(small, key, how)`` for ``how`` in inner and left, balanced for hot keys.

    ``hot_from`` is where hot keys are counted, by default ``big`` itself.
    Passing the stored table that ``big`` derives from (a one-column scan)
    avoids computing ``big`` twice; a key it wrongly marks hot only costs a
    little replication, so an approximate source is safe.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    source = (hot_from if hot_from is not None else big).select(key)
    hot = F.broadcast(hot_keys(source, key, min_share, buckets))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    spread = (big.join(hot, key, "left")
                 .withColumn(_SALT, F.when(F.col(_SALTS).isNotNull(), F.pmod(row_hash, F.col(_SALTS)))
                             .otherwise(F.lit(0)))
                 .drop(_SALTS))
    copies = (small.join(hot, key, "left")
                   .withColumn(_SALT, F.explode(F.when(F.col(_SALTS).isNotNull(),
                                                       F.sequence(F.lit(0), F.col(_SALTS) - 1))
                                                .otherwise(F.array(F.lit(0)))))
                   .drop(_SALTS))
    return spread.join(copies, [key, _SALT], how).drop(_SALT)
