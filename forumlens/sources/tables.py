"""Read the typed forum tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens import schemas

_SCHEMAS = {
    "posts": schemas.POSTS,
    "users": schemas.USERS,
    "votes": schemas.VOTES,
    "badges": schemas.BADGES,
    "post_lines": schemas.DUMP_LINES,
    "user_lines": schemas.DUMP_LINES,
    "vote_lines": schemas.DUMP_LINES,
    "badge_lines": schemas.DUMP_LINES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    Declaring the schema skips footer-based inference on a cluster with many
    files and lets Catalyst prune columns and push filters into the scan.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = _SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
