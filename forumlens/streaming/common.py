"""Stream sources and the versioned upsert sink shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from forumlens.config import output_root
from forumlens.sources import store


def table_stream(spark: SparkSession, folder: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    A folder ``<folder>/<name>.parquet/`` or ``<folder>/<name>/`` is streamed
    whole (files as Spark writes them); otherwise the files ``<folder>/<name>*.parquet`` are. New files
    that arrive are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for own_folder in (f"{folder.rstrip('/')}/{name}.parquet", f"{folder.rstrip('/')}/{name}"):
        if store.is_directory(spark, own_folder):
            return reader.option("recursiveFileLookup", "true").parquet(own_folder)
    return reader.option("pathGlobFilter", f"{name}*.parquet").option("recursiveFileLookup", "true").parquet(folder)


def run_key(job: str, source: str) -> str:
    """A stable folder name for one job reading one source."""
    return f"{job}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"


def job_paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(result root, checkpoint folder) of a streaming job for a given source.

    Progress lies beside the results it stands for, so a new application that
    finds the results goes on where the last one stopped.
    """
    root = f"{output_root(spark)}/{run_key(job, source)}"
    return root, f"{root}-progress"


def previous(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The table as it stood before ``batch_id`` (empty when nothing was committed yet)."""
    v = store.latest_before(spark, path, batch_id)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(v.path)


def commit(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write ``df`` as version ``batch_id``, also when a batch is replayed; return it read back."""
    folder = store.write_version(df, path, number=batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest committed version of a table, or an empty frame of ``schema``."""
    df = store.read_latest(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)
