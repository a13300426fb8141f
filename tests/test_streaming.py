"""Streaming jobs agree with their batch forms and survive a restart."""

import os
import tempfile

import pyarrow.parquet as pq

from circulo.operators import returns
from circulo.sources.outputs import list_files, new_output_dir, read_published
from circulo.sources.tables import read_table
from circulo.streaming import returns as streams


def _split_source(small_dir, parts):
    """The scans table as ``parts`` files in delivery order, in a new folder."""
    t = pq.read_table(f"{small_dir}/loan_returns.parquet").sort_by("received_at")
    folder = tempfile.mkdtemp(prefix="circulo-scans-")
    step = (t.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        files.append((path, t.slice(i * step, step)))
    return folder, files


def test_loan_upsert_stream_resumes_without_loss(spark, small_dir):
    folder, files = _split_source(small_dir, 4)
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    loans = read_table(spark, small_dir, "loans")
    out = new_output_dir(spark, "test-stream")
    streams.stream_loan_returns(spark, streams.read_scan_stream(spark, folder, max_files_per_trigger=1),
                                loans, out)
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    merged = streams.stream_loan_returns(
        spark, streams.read_scan_stream(spark, folder, max_files_per_trigger=1), loans, out)
    scans = read_table(spark, small_dir, "loan_returns")
    batch = returns.record_returns_by_loan(loans, scans).drop("changed").distinct()
    assert sorted(merged.collect()) == sorted(batch.collect())
    again = streams.stream_loan_returns(
        spark, streams.read_scan_stream(spark, folder, max_files_per_trigger=1), loans, out)
    assert sorted(again.collect()) == sorted(batch.collect())


def test_release_stream_neither_loses_nor_repeats(spark, small_dir):
    folder, files = _split_source(small_dir, 3)
    pq.write_table(files[0][1], files[0][0])
    loans, cat = read_table(spark, small_dir, "loans"), read_table(spark, small_dir, "catalogue")
    out = new_output_dir(spark, "test-releases")
    streams.stream_book_releases(spark, streams.read_scan_stream(spark, folder), loans, cat, out)
    for path, chunk in files[1:]:
        pq.write_table(chunk, path)
    events = streams.stream_book_releases(spark, streams.read_scan_stream(spark, folder), loans, cat, out)
    events = streams.stream_book_releases(spark, streams.read_scan_stream(spark, folder), loans, cat, out)
    scans = read_table(spark, small_dir, "loan_returns").where("loan_id IS NOT NULL AND loan_return_date IS NOT NULL")
    expected = (scans.select("return_seq", "received_at", "loan_id")
                     .join(streams.releasable_loans(loans, cat), "loan_id")
                     .select("return_seq", "received_at", "loan_id", "item_id"))
    assert sorted(events.drop("current_status").collect()) == sorted(expected.collect())
    assert {r.current_status for r in events.collect()} == {"Available"}


def test_daily_counts_resume_without_double_counting(spark, small_dir):
    folder, files = _split_source(small_dir, 3)
    pq.write_table(files[0][1], files[0][0])
    out = new_output_dir(spark, "test-daily")
    streams.stream_daily_returns(spark, streams.read_scan_stream(spark, folder), out)
    for path, chunk in files[1:]:
        pq.write_table(chunk, path)
    got = streams.stream_daily_returns(spark, streams.read_scan_stream(spark, folder), out)
    pdf = pq.read_table(f"{small_dir}/loan_returns.parquet").to_pandas()
    pdf["day"] = pdf.scanned_at.dt.date
    want = {d: (g.return_seq.nunique(), g.item_id.nunique()) for d, g in pdf.groupby("day")}
    assert {r.scan_day: (r.scans, r.items) for r in got.collect()} == want


def test_daily_counts_with_bounded_lateness(spark, small_dir):
    folder, files = _split_source(small_dir, 2)
    for path, chunk in files:
        pq.write_table(chunk, path)
    out = new_output_dir(spark, "test-daily-late")
    got = streams.stream_daily_returns(spark, streams.read_scan_stream(spark, folder, max_files_per_trigger=1),
                                       out, allowed_lateness="60 days")
    pdf = pq.read_table(f"{small_dir}/loan_returns.parquet").to_pandas()
    pdf["day"] = pdf.scanned_at.dt.date
    want = {d: (g.return_seq.nunique(), g.item_id.nunique()) for d, g in pdf.groupby("day")}
    assert {r.scan_day: (r.scans, r.items) for r in got.collect()} == want


def test_compacted_change_log_gives_the_same_loans(spark, small_dir):
    folder, files = _split_source(small_dir, 5)
    for path, chunk in files:
        pq.write_table(chunk, path)
    loans = read_table(spark, small_dir, "loans")
    out = new_output_dir(spark, "test-compact")
    before = streams.stream_loan_returns(
        spark, streams.read_scan_stream(spark, folder, max_files_per_trigger=1), loans, out)
    expected = sorted(before.collect())
    latest, remaining = streams._folders(spark, f"{out}/changes")
    assert latest is not None and remaining == []
    manifest, = (f for f in list_files(spark, f"{out}/merged") if f.endswith("_PUBLISHED.json"))
    published = read_published(spark, manifest.rpartition("/")[0])["loans"]
    assert sorted(spark.read.parquet(published).collect()) == expected
    assert sorted(streams.merged_loans(spark, loans, f"{out}/changes").collect()) == expected
