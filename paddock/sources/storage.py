"""Where jobs keep their outputs, and how they publish them safely.

Every job output (a table, a model, a progress record) lives under a work
folder on shared storage: the folder named by the session's
``spark.checkpoint.dir``.  In a local session with no such setting a fresh
temporary folder is taken instead; on a cluster the setting is required.

Outputs are never overwritten in place.  Each write goes to a new version
folder ``v=<stamp>-<id>`` and becomes visible only when a ``_COMMITTED``
marker is written into it after the data is complete.  Readers take the newest
committed version, so a reader never sees a half-written table and a job
stopped part-way leaves the previous version in force.  Nothing is deleted.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"
VERSION_PREFIX = "v="
# Layout of the job outputs; raised whenever what a job writes changes, so
# outputs of an older layout are never mistaken for current ones.
LAYOUT = 4


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS, object store), and the path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: the folder the session checkpoints into.

    Spark checkpoints into a per-application subfolder of the folder it was
    given; job outputs go beside those, directly in the given folder, so later
    sessions find them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set: name a shared folder that all executors reach")
            folder = tempfile.mkdtemp(prefix="paddock-")
        sc.setCheckpointDir(folder)
        current = sc.getCheckpointDir()
    return str(sc._jvm.org.apache.hadoop.fs.Path(current).getParent().toString())


def dataset_dir(spark: SparkSession, source_dir: str) -> str:
    """Output folder for jobs over one source folder."""
    key = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark).rstrip('/')}/paddock/layout{LAYOUT}/{key}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one piece."""
    fs, jpath = filesystem(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = filesystem(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def new_version(table_root: str) -> str:
    stamp = f"{int(time.time() * 1000):015d}"
    return f"{table_root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, version_path: str, info: dict | None = None) -> None:
    """Mark a completed version folder as visible to readers."""
    write_text(spark, f"{version_path}/{COMMIT_MARKER}", json.dumps(info or {}, sort_keys=True))


def committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, jpath = filesystem(spark, table_root)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), COMMIT_MARKER)):
                names.append(name)
    return [f"{table_root.rstrip('/')}/{n}" for n in sorted(names)]


def current_version(spark: SparkSession, table_root: str) -> str | None:
    versions = committed_versions(spark, table_root)
    return versions[-1] if versions else None


def commit_info(spark: SparkSession, version_path: str) -> dict:
    return json.loads(read_text(spark, f"{version_path}/{COMMIT_MARKER}") or "{}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a table into a new folder, packed more tightly than by default."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def publish_parquet(spark: SparkSession, df: DataFrame, table_root: str,
                    info: dict | None = None) -> str:
    """Write ``df`` as a new committed version of a Parquet table."""
    path = new_version(table_root)
    write_parquet(df, path)
    commit(spark, path, info)
    return path


def read_current_parquet(spark: SparkSession, table_root: str, schema) -> DataFrame:
    """Read the newest committed version of a table; fail clearly when there is none."""
    path = current_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no committed table under {table_root}")
    return spark.read.schema(schema).parquet(path)
