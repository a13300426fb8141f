"""Structured Streaming forms of return processing.

Return scans are read as a stream of Parquet files with the declared schema
and processed in micro-batches, with a checkpoint so that a stopped job
resumes where it left off.

* ``stream_book_releases`` is stateless: each scan that frees a book becomes
  an ``Available`` event, joined against the releasable loans as they stood
  when the stream first started (that table is written once, next to the
  checkpoint, and reused on restart).  Events go to a Parquet folder sink,
  which with its checkpoint writes each micro-batch exactly once.
* ``stream_daily_returns`` keeps two running counts per scan day, of
  distinct scan ids and of distinct items, each a streaming deduplication
  and a count in update mode; each micro-batch's changed counts go to a
  change log, and the report reads the latest count of every day.
* ``stream_loan_returns`` merges each micro-batch's winning scans into a
  change log keyed by ``loan_id``; the current loans table is the stored
  loans merged with the log, where the highest ``return_seq`` per loan wins,
  so arrival order, lateness and a replayed micro-batch make no difference.

Each run ends by compacting its change logs into a new generation, so reads
stay proportional to the keys, not to the history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulo.functions.text import fold
from circulo.operators.loans import LOAN_COLUMNS
from circulo.operators.returns import winning_scans
from circulo.sources.outputs import list_files, path_exists, publish, write_table
from circulo.sources.schemas import LOAN_RETURNS


def read_scan_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Return scans as a stream: Parquet files in ``source_dir`` matching ``file_glob``."""
    reader = spark.readStream.schema(LOAN_RETURNS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def releasable_loans(loans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Loan ids whose item is a book currently On Loan or Overdue, with that item id."""
    books = catalogue.where((fold("item_type") == "book")
                            & fold("current_status").isin("on loan", "overdue")).select("item_id")
    return loans.select("loan_id", "item_id").join(books, "item_id").dropDuplicates(["loan_id"])


def _pinned(spark: SparkSession, folder: str) -> str | None:
    """The finished copy of the releasable loans that the stream started with, if there is one."""
    root = f"{folder}/releasable"
    done = [f for f in list_files(spark, root) if f.endswith("/_SUCCESS")] if path_exists(spark, root) else []
    return min(done).rpartition("/")[0] if done else None


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_book_releases(spark: SparkSession, scans: DataFrame, loans: DataFrame,
                         catalogue: DataFrame, folder: str) -> DataFrame:
    """Run the release stream into ``folder`` until the source is drained; return all events."""
    pinned = _pinned(spark, folder)
    if pinned is None:
        # An attempt that stopped midway leaves a folder without _SUCCESS; the next takes a new one.
        pinned = f"{folder}/releasable/{uuid.uuid4().hex}"
        write_table(releasable_loans(loans, catalogue), pinned)
    releasable = spark.read.parquet(pinned)
    batch = (scans.where(F.col("loan_id").isNotNull() & F.col("loan_return_date").isNotNull())
                  .select("return_seq", "received_at", "loan_id"))
    # Spark broadcasts a micro-batch only if it is small enough.
    events = (batch.join(releasable, "loan_id")
                   .select("return_seq", "received_at", "loan_id", "item_id",
                           F.lit("Available").alias("current_status")))
    _run(events.writeStream.format("parquet").option("path", f"{folder}/events"),
         f"{folder}/_checkpoint")
    return spark.read.schema(events.schema).parquet(f"{folder}/events")


def _append_log(log_dir: str):
    """A foreachBatch writer that appends each micro-batch to its own folder of ``log_dir``.

    A replayed micro-batch writes a second folder with the same rows; readers
    take the latest value per key, so a replay changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
             .write.parquet(f"{log_dir}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}")
    return write


def _folders(spark: SparkSession, log_dir: str) -> tuple[tuple[int, str] | None, list[tuple[int, str]]]:
    """The newest complete compacted generation and the micro-batch folders after it.

    Names are ``batch-<id>-<tag>`` and ``compacted-<last id>-<tag>``; a
    folder counts only once its ``_SUCCESS`` marker exists.
    """
    if not path_exists(spark, log_dir):
        return None, []
    done = {}
    for f in list_files(spark, log_dir):
        if f.endswith("/_SUCCESS"):
            folder = f.rsplit("/", 2)[-2]
            kind, number, _ = folder.split("-", 2)
            done[folder] = (kind, int(number))
    gens = sorted((n, f) for f, (k, n) in done.items() if k == "compacted")
    latest = gens[-1] if gens else None
    after = -1 if latest is None else latest[0]
    batches = sorted((n, f) for f, (k, n) in done.items() if k == "batch" and n > after)
    return latest, batches


def _read_log(spark: SparkSession, log_dir: str, schema) -> DataFrame:
    latest, batches = _folders(spark, log_dir)
    paths = ([f"{log_dir}/{latest[1]}"] if latest else []) + [f"{log_dir}/{f}" for _, f in batches]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact_log(spark: SparkSession, log_dir: str, keys: list[str], order: list[str], schema) -> bool:
    """Write a new generation holding the latest row per ``keys`` (by ``order``) if there are
    micro-batches after the last one.  Returns whether a generation was written.

    Earlier folders are left in place; readers stop reading them once the
    new generation's ``_SUCCESS`` marker exists.
    """
    _, batches = _folders(spark, log_dir)
    if not batches:
        return False
    last = batches[-1][0]
    rows = _read_log(spark, log_dir, schema).where(F.col("batch_id") <= last)
    value_cols = [c for c in rows.columns if c not in keys]
    latest = (rows.groupBy(*keys).agg(F.max(F.struct(*order, *[c for c in value_cols if c not in order]))
                                       .alias("_l"))
                  .select(*keys, *[F.col(f"_l.{c}").alias(c) for c in value_cols]))
    latest.select(*rows.columns).write.parquet(f"{log_dir}/compacted-{last:012d}-{uuid.uuid4().hex[:8]}")
    return True


def _latest(spark: SparkSession, log_dir: str, value: str) -> DataFrame:
    schema = f"scan_day date, {value} bigint, batch_id bigint"
    return (_read_log(spark, log_dir, schema).groupBy("scan_day")
            .agg(F.max(F.struct("batch_id", value))[value].alias(value)))


def stream_daily_returns(spark: SparkSession, scans: DataFrame, folder: str,
                         allowed_lateness: str | None = None) -> DataFrame:
    """Run the daily-count streams into ``folder``; return scans and items per scan day.

    Two running counts share the scan stream: distinct scan ids per day and
    distinct items per day, each a streaming deduplication followed by a
    count in update mode.  Without ``allowed_lateness`` no scan is ever
    dropped and the dedupe state keeps every (day, scan id); with a bound
    such as ``"30 days"`` a watermark on ``scanned_at`` lets that state expire.
    """
    s = scans
    if allowed_lateness:
        # Watermarks need a zone-aware timestamp; scan times are wall-clock
        # times without a zone, read here in the session time zone.
        s = (s.withColumn("_event_time", F.col("scanned_at").cast("timestamp"))
              .withWatermark("_event_time", allowed_lateness))
    days = s.select(F.to_date("scanned_at").alias("scan_day"), "return_seq", "item_id",
                    *(["_event_time"] if allowed_lateness else []))
    counted = {}
    for value, key in [("scans", "return_seq"), ("items", "item_id")]:
        keys = ["scan_day", key]
        distinct = days.dropDuplicatesWithinWatermark(keys) if allowed_lateness else days.dropDuplicates(keys)
        counts = distinct.groupBy("scan_day").agg(F.count(F.lit(1)).alias(value))
        log = f"{folder}/{value}"
        _run(counts.writeStream.outputMode("update").foreachBatch(_append_log(log)),
             f"{folder}/_checkpoint_{value}")
        compact_log(spark, log, ["scan_day"], ["batch_id"], f"scan_day date, {value} bigint, batch_id bigint")
        counted[value] = _latest(spark, log, value)
    return counted["scans"].join(counted["items"], "scan_day", "full").select(
        "scan_day", F.coalesce("scans", F.lit(0)).cast("long").alias("scans"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"))


CHANGE_SCHEMA = "loan_id bigint, _seq bigint, _new_return date, batch_id bigint"


def stream_loan_returns(spark: SparkSession, scans: DataFrame, loans: DataFrame,
                        folder: str) -> DataFrame:
    """Run the loan upsert stream into ``folder``; write, publish and return the merged loans table.

    Every run publishes its table in a new subfolder of ``folder/merged``.
    """
    winners = scans.where(F.col("loan_id").isNotNull() & F.col("loan_return_date").isNotNull()) \
        .select("loan_id", "return_seq", "loan_return_date")

    def merge(batch: DataFrame, batch_id: int) -> None:
        best = winning_scans(batch, "loan_id")
        _append_log(f"{folder}/changes")(best, batch_id)

    _run(winners.writeStream.foreachBatch(merge), f"{folder}/_checkpoint")
    compact_log(spark, f"{folder}/changes", ["loan_id"], ["_seq"], CHANGE_SCHEMA)
    merged = merged_loans(spark, loans, f"{folder}/changes")
    run = f"{folder}/merged/{uuid.uuid4().hex}"
    write_table(merged, f"{run}/loans")
    publish(spark, run, {"loans": f"{run}/loans"})
    return spark.read.schema(merged.schema).parquet(f"{run}/loans")


def merged_loans(spark: SparkSession, loans: DataFrame, log_dir: str) -> DataFrame:
    """Stored loans (one row per loan id) merged with a change log of winning scans."""
    changes = (_read_log(spark, log_dir, CHANGE_SCHEMA).groupBy("loan_id")
               .agg(F.max(F.struct("_seq", "_new_return")).alias("_w"))
               .select("loan_id", F.col("_w._new_return").alias("_new_return")))
    base = loans.select(*LOAN_COLUMNS).dropDuplicates(["loan_id"])
    return base.join(changes, "loan_id", "left").select(
        *[F.coalesce("_new_return", "loan_return_date").alias(c) if c == "loan_return_date"
          else F.col(c) for c in LOAN_COLUMNS])
