"""Per-user answer and question counts kept current while posts stream in.

A post counts once, with the type and owner of its current version. A
stateful operator keyed by blocks of post Ids keeps each post's current version
in the state store and emits count changes when newer versions replace it
(an exact repeat emits nothing). Each micro-batch writes its changes, summed
per owner, and readers total them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from forumlens.operators.snapshot import CURRENT_POSTS_SQL
from forumlens.streaming.sums import add_changes, merge_changes, read_sums
from forumlens.streaming.version_state import MISSING, track_versions

COUNTS_SCHEMA = "OwnerUserId bigint, answers bigint, questions bigint"
_DELTA_SCHEMA = "OwnerUserId long, answers long, questions long"
_STATE_SCHEMA = "posts binary"
#: Neighbouring Ids whose posts are kept together, as a power of two; it bounds what one state row holds.
BLOCK_BITS = 10


def version_columns(posts: DataFrame) -> DataFrame:
    """The post version order as comparable longs (greater is newer)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    order = [F.timestamp_diff("MICROSECOND", epoch, F.col("LastActivityDate")), "Score", "CommentCount", "PostTypeId", "OwnerUserId", "ParentId"]
    filled = lambda value: F.coalesce((F.col(value) if isinstance(value, str) else value).cast("long"), F.lit(MISSING))
    return posts.select("Id", *(filled(value).alias(f"v{i}") for i, value in enumerate(order)))


def count_changes(posts: DataFrame) -> DataFrame:
    """Stream of per-owner count changes caused by arriving post versions."""
    return version_columns(posts).withColumn("block", F.shiftright("Id", BLOCK_BITS)).groupBy("block").applyInPandasWithState(
        track_versions, _DELTA_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def read_activity_counts(spark: SparkSession, table: str) -> DataFrame:
    """Per-owner counts over all posts streamed so far; owners left with nothing drop out."""
    return read_sums(spark, table, COUNTS_SCHEMA, ["OwnerUserId"]).where("answers > 0 OR questions > 0")


def start_activity_counts(posts: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream that adds to the per-owner counts in ``table``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("OwnerUserId").agg(F.sum("answers").alias("answers"), F.sum("questions").alias("questions"))
        add_changes(summed, table, batch_id)

    merge_changes(posts.sparkSession, table, COUNTS_SCHEMA, ["OwnerUserId"])
    writer = count_changes(posts).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


#: DuckDB SQL of the counts once every post has arrived.
ACTIVITY_COUNTS_SQL = f"""
WITH p AS ({CURRENT_POSTS_SQL})
SELECT OwnerUserId, count(*) FILTER (WHERE PostTypeId = 2) AS answers,
       count(*) FILTER (WHERE PostTypeId = 1) AS questions
FROM p WHERE OwnerUserId IS NOT NULL AND PostTypeId IN (1, 2) GROUP BY OwnerUserId
"""
