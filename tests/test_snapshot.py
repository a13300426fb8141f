"""Snapshots: a clean snapshot verifies and restores; each kind of damage fails its table."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from circulo.sources import snapshot as snap
from circulo.sources.tables import Library


def _parts(folder, table):
    d = os.path.join(folder, table)
    return sorted(os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet"))


def test_snapshot_round_trip_and_damage(spark, small_dir, scratch):
    db = Library.read(spark, small_dir)
    manifest = {r.table_name: r for r in snap.snapshot_export(spark, db.tables(), scratch).collect()}
    assert {k: v.row_count for k, v in manifest.items()} == {k: df.count() for k, df in db.tables().items()}
    assert all(r.ok for r in snap.snapshot_verify(spark, scratch).collect())

    restored_dir = tempfile.mkdtemp(prefix="circulo-restore-") + "/out"
    report = snap.restore_snapshot(spark, scratch, restored_dir).collect()
    assert all(r.restored for r in report)
    for name, df in db.tables().items():
        back = spark.read.parquet(f"{restored_dir}/{name}")
        assert sorted(back.collect()) == sorted(df.collect())

    damaged = tempfile.mkdtemp(prefix="circulo-damaged-") + "/snap"
    shutil.copytree(scratch, damaged)
    loans = _parts(damaged, "loans")[0]
    t = pq.read_table(loans)
    col = t.column("item_id").to_pylist()
    col[0] = col[0] + 1
    pq.write_table(t.set_column(t.schema.get_field_index("item_id"), "item_id", pa.array(col, pa.int64())), loans)
    first_rep = _parts(damaged, "repayments")[0]
    shutil.copy(first_rep, first_rep.replace(".parquet", "-copy.parquet"))
    for f in _parts(damaged, "members"):
        os.remove(f)
    cat = _parts(damaged, "catalogue")[0]
    with open(cat, "r+b") as fh:
        fh.truncate(os.path.getsize(cat) // 2)
    verdicts = {r.table_name: r for r in snap.snapshot_verify(spark, damaged).collect()}
    assert verdicts["overdue_fines"].ok
    for name in ["loans", "repayments", "members", "catalogue"]:
        assert not verdicts[name].ok and verdicts[name].reason
    assert verdicts["catalogue"].rows_found is None
    assert verdicts["repayments"].rows_found == 2 * verdicts["repayments"].rows_expected or \
        verdicts["repayments"].rows_found > verdicts["repayments"].rows_expected

    none_dir = tempfile.mkdtemp(prefix="circulo-restore-") + "/out"
    report = snap.restore_snapshot(spark, damaged, none_dir).collect()
    assert not any(r.restored for r in report) and all(r.rows_restored == 0 for r in report)
    assert not os.path.exists(none_dir)


def test_export_never_overwrites(spark, small_dir, scratch):
    import pytest
    db = Library.read(spark, small_dir)
    snap.snapshot_export(spark, {"loans": db.loans}, scratch)
    with pytest.raises(FileExistsError):
        snap.snapshot_export(spark, {"loans": db.loans}, scratch)


def test_return_run_publishes_both_tables_together(spark, small_dir, scratch):
    import json
    from circulo.plans import jobs
    report = jobs.process_returns(spark, small_dir, out_dir=scratch)
    manifest = json.load(open(os.path.join(scratch, "_PUBLISHED.json")))
    assert set(manifest["tables"]) == {"loans", "catalogue"}
    for path in manifest["tables"].values():
        assert os.path.exists(os.path.join(path, "_SUCCESS"))
        assert os.path.getmtime(os.path.join(path, "_SUCCESS")) <= os.path.getmtime(
            os.path.join(scratch, "_PUBLISHED.json"))
    loans = spark.read.parquet(manifest["tables"]["loans"])
    assert loans.count() == spark.read.parquet(f"{small_dir}/loans.parquet").count()
    assert report.count() > 0
