"""A versioned Parquet table: each write adds a committed version folder.

A job that "replaces the earlier run" writes a new version and readers take
the newest committed one, so nothing is deleted and a job stopped half way
leaves only an uncommitted folder that readers ignore. Streaming sinks use the
micro-batch id as the version; a replayed batch is a second attempt at it.

Layout: ``<path>/v=<version>-<attempt>/`` with Spark's ``_SUCCESS`` marker as
the commit record. Listing goes through the Hadoop FileSystem API, so the same
code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forumlens.config import checkpoint_root


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    committed: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def put_in_place(spark: SparkSession, fresh: str, path: str) -> None:
    """Move the folder ``fresh`` to ``path``; what was there stays beside it under a name of its own."""
    fs, target, jvm = _fs(spark, path)
    if fs.exists(target) and not fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{path}-replaced-{uuid.uuid4().hex[:12]}")):
        raise OSError(f"cannot move the earlier {path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(fresh), target):
        raise OSError(f"cannot move {fresh} to {path}")


def list_versions(spark: SparkSession, path: str) -> list[Version]:
    """Every version folder of the table at ``path``, committed or not, oldest first."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v=")):
            continue
        number_text = name[2:].split("-", 1)[0]
        if not number_text.isdigit():
            continue
        full = status.getPath().toString()
        committed = fs.exists(jvm.org.apache.hadoop.fs.Path(full + "/_SUCCESS"))
        out.append(Version(int(number_text), full, committed))
    return sorted(out, key=lambda v: (v.number, v.path))


def latest_version(spark: SparkSession, path: str) -> Version | None:
    """The newest committed version, or None."""
    committed = [v for v in list_versions(spark, path) if v.committed]
    if not committed:
        return None
    top = max(v.number for v in committed)
    return min((v for v in committed if v.number == top), key=lambda v: v.path)


def committed_versions(spark: SparkSession, path: str, after: int = -1) -> list[Version]:
    """One committed attempt at each version numbered above ``after``, oldest first."""
    by_number = {}
    for v in list_versions(spark, path):
        if v.committed and v.number > after:
            by_number.setdefault(v.number, v)
    return list(by_number.values())


def committed_version(spark: SparkSession, path: str, number: int) -> Version | None:
    """The committed version numbered ``number``, or None."""
    for v in list_versions(spark, path):
        if v.committed and v.number == number:
            return v
    return None


def write_version(df: DataFrame, path: str, number: int | None = None, fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``path``.

    With ``number`` given (a streaming batch id) the write is another attempt
    at that version. Readers take one attempt per number, so a replayed
    micro-batch counts once. Returns the version folder.
    """
    spark = df.sparkSession
    if number is None:
        existing = list_versions(spark, path)
        number = (max(v.number for v in existing) + 1) if existing else 0
    folder = f"{path.rstrip('/')}/v={number:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(folder)
    return folder


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest committed version read back, or None when there is none."""
    v = latest_version(spark, path)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(v.path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table's newest version and return it read back.

    Reading the written files back cuts the lineage, so later stages of a job
    start from stored data instead of recomputing the plan.
    """
    folder = write_version(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def latest_before(spark: SparkSession, path: str, number: int) -> Version | None:
    """Newest committed version numbered below ``number`` (the state a batch starts from)."""
    committed = [v for v in list_versions(spark, path) if v.committed and v.number < number]
    if not committed:
        return None
    top = max(v.number for v in committed)
    return min((v for v in committed if v.number == top), key=lambda v: v.path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For inputs that several branches of one plan read (current posts feed the
    question, answer and other-post branches): without it each branch would
    repeat the scan, the body regexes and the de-duplicating shuffle. The
    checkpoint is reliable storage, so a lost executor costs a re-read.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
