"""What jobs read and leave in stored folders."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from circulo.functions.dates import parse_loose_date
from circulo.operators import members
from circulo.plans import jobs
from circulo.sources.outputs import ensure_checkpoint_dir, new_output_dir
from tests.builders import application, applications_df, member, members_df, patch, patches_df


def test_streams_read_a_table_of_part_files(spark, small_dir):
    folder = new_output_dir(spark, "parts")
    for name in ("loans", "catalogue"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{small_dir}/loan_returns.parquet").repartition(3).write.parquet(f"{folder}/loan_returns.parquet")
    for job in (jobs.stream_daily_returns, jobs.stream_book_releases, jobs.stream_loan_returns):
        parts, single = job(spark, folder), job(spark, small_dir)
        parts, single = (Counter(map(tuple, df.collect())) for df in (parts, single))
        assert parts and parts == single


def test_no_password_is_stored(spark):
    # Passwords made up for the test.
    secret = "quartz-Lantern-88"
    own, forms = members_df(spark, [member(1, "fern")]), applications_df(spark, [application(5, "ivy", password=secret)])
    root = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    members.validate_applications(own, forms).count()
    members.validate_applications_atomic(own, forms).count()
    assert members.register_members(own, forms)[0].count() == 1
    assert members.update_member_details(own, patches_df(spark, [patch(1, 1, password=secret)]))[0].count() == 1
    kept = [f for f in root.rglob("*") if f.is_file()]
    assert kept and not any(secret.encode() in f.read_bytes() for f in kept)


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=context)
    with pytest.raises(ValueError):
        ensure_checkpoint_dir(session)


def test_a_date_ends_with_its_last_digit(spark):
    rows = spark.createDataFrame([("2004-01-01\n",), ("2004\n",), ("2004-01-01",)], "raw string")
    assert [r[0] is None for r in rows.select(parse_loose_date("raw")).collect()] == [True, True, False]
