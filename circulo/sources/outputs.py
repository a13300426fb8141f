"""Where jobs write their results.

Every job writes to a folder of its own that did not exist before the run,
so no job ever overwrites its input or an earlier result.  The folders live
under the session's ``spark.checkpoint.dir``, which on a cluster names shared
storage that every executor and the Spark driver can reach.  Small marker
files (publication manifests) go through the Hadoop file system API, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as _dt
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only when none is set.

    A cluster names shared storage in ``spark.checkpoint.dir``; that setting is
    always used when present.  A local session without it gets a fresh local
    folder so that ``checkpoint()`` and job outputs still work; on a cluster,
    where each machine would write to its own disk, that is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="circulo-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's checkpoint folder and return the stored copy.

    Used for small intermediate results that several branches of a plan
    read, so they are computed once and later branches do not recompute
    them; it also cuts the lineage a lost executor would replay.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, unique by time and a random suffix."""
    root = ensure_checkpoint_dir(spark)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/circulo-output/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fails if it exists, so a marker is never replaced."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    it = fs.listFiles(jpath, True)
    out = []
    while it.hasNext():
        out.append(str(it.next().getPath().toString()))
    return out


def write_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame as Parquet to a new location; an existing path is an error."""
    df.write.mode("errorifexists").parquet(path)


def publish(spark: SparkSession, folder: str, tables: dict[str, str], **extra) -> str:
    """Publish a set of tables written under ``folder`` together.

    The tables are written first; the manifest ``_PUBLISHED.json`` is written
    last.  Readers take a folder's tables only when the manifest exists, so a
    run that fails midway publishes nothing.
    """
    manifest = f"{folder}/_PUBLISHED.json"
    write_text(spark, manifest, json.dumps({"tables": tables, **extra}, sort_keys=True))
    return manifest


def read_published(spark: SparkSession, folder: str) -> dict[str, str]:
    """Paths of the tables published in ``folder``; raises if it was never published."""
    return json.loads(read_text(spark, f"{folder}/_PUBLISHED.json"))["tables"]
