"""Sums kept as small changes: each micro-batch writes only what it adds, and readers total it.

So the cost of a batch follows the batch and not the table. Changes are
versions numbered by batch, and a replayed batch counts once. When a stream
starts, the changes so far are merged into one table, which keeps their number low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.store import committed_versions, latest_version, write_version


def add_changes(changes: DataFrame, path: str, batch_id: int) -> str:
    """Write the changes of one batch and return their folder."""
    return write_version(changes, f"{path}/changes", batch_id)


def read_sums(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """One row per key with the sum of every other column over all committed batches."""
    merged, folders, _ = _parts(spark, path)
    rows = spark.read.schema(schema).parquet(*merged, *folders) if merged or folders else spark.createDataFrame([], schema)
    kinds = dict(rows.dtypes)
    return rows.groupBy(*keys).agg(*(F.sum(name).cast(kinds[name]).alias(name) for name in rows.columns if name not in keys))


def merge_changes(spark: SparkSession, path: str, schema: str, keys: list[str]) -> None:
    """Merge all changes so far into one table that later readers start from."""
    merged, folders, last = _parts(spark, path)
    if len(merged) + len(folders) > 1:
        write_version(read_sums(spark, path, schema, keys), f"{path}/merged", last)


def _parts(spark: SparkSession, path: str) -> tuple[list[str], list[str], int]:
    merged = latest_version(spark, f"{path}/merged")
    changes = committed_versions(spark, f"{path}/changes", merged.number if merged else -1)
    return [merged.path] if merged else [], [v.path for v in changes], changes[-1].number if changes else -1
