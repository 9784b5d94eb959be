"""Where jobs keep their outputs and checkpoints.

Both locations come from the session so that a cluster can point them at
shared storage. A session that names no checkpoint folder gets a fresh one
under ``spark.sql.warehouse.dir``, which driver and executors share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Session setting that names the folder for written result tables.
OUTPUT_DIR_KEY = "spark.forumlens.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, for data that lives as long as it does."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex[:12]}"
        context.setCheckpointDir(base)
    return context.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for result tables: ``spark.forumlens.output.dir``, else under the checkpoint folder."""
    path = spark.conf.get(OUTPUT_DIR_KEY, None)
    if path:
        return path.rstrip("/")
    return checkpoint_root(spark) + "/forumlens-tables"


def table_path(spark: SparkSession, name: str) -> str:
    """Folder of the result table ``name`` under the output folder."""
    return f"{output_root(spark)}/{name}"
