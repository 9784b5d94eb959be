"""Upvotes per post and day, and the weekly lists of top posts, kept current while votes stream in.

Repeated vote rows are removed by Spark's streaming de-duplication on the
vote Id (its state holds every upvote Id seen, so copies arriving much
later still count once; no watermark, since late votes must count). The
stream adds up votes without looking at posts, so a vote that arrives before
its post counts as soon as the post is there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.operators import votes as v
from forumlens.sources.store import committed_versions, write_version
from forumlens.streaming.sums import add_changes, merge_changes, read_sums

DAILY_SCHEMA = "PostId bigint, VoteDay date, n bigint"
_DAILY_KEYS = ["PostId", "VoteDay"]
_LISTS_SCHEMA = "week date, position int, PostId bigint, upvotes bigint, revision bigint"


def new_upvotes(votes: DataFrame) -> DataFrame:
    """Upvotes whose Id has not been seen before in the stream."""
    up = votes.where(F.col("VoteTypeId") == v.UPVOTE).select("Id", "PostId", "CreationDate")
    return up.dropDuplicates(["Id"])


def read_daily_upvotes(spark: SparkSession, table: str) -> DataFrame:
    """Upvotes per post and day from all votes streamed so far."""
    return read_sums(spark, table, DAILY_SCHEMA, _DAILY_KEYS)


def start_daily_upvotes(votes: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                        after_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the stream that adds new upvotes to the daily counts in ``table``.

    ``after_batch`` is called with the counts that a batch added and its number.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        folder = add_changes(v.daily_upvotes(batch), table, batch_id)
        if after_batch:
            after_batch(batch.sparkSession.read.schema(DAILY_SCHEMA).parquet(folder), batch_id)

    merge_changes(votes.sparkSession, table, DAILY_SCHEMA, _DAILY_KEYS)
    writer = new_upvotes(votes).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_weekly_top_posts(votes: DataFrame, posts: DataFrame, table: str, lists: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the weekly lists in ``lists`` current.

    A start ranks all weeks anew from the daily counts in ``table``, for posts may
    have changed since the last run. After that each batch ranks only the weeks it
    has votes for, over all their votes, and writes those lists.
    """
    spark = votes.sparkSession
    ranked = v.weekly_top_posts(read_daily_upvotes(spark, table), posts)
    write_version(ranked.withColumn("revision", F.lit(-1).cast("long")), f"{lists}/starts")

    def rank(added: DataFrame, batch_id: int) -> None:
        # At most one date per calendar week reaches the driver.
        weeks = [row.week for row in added.select(F.trunc("VoteDay", "week").alias("week")).distinct().collect()]
        touched = read_daily_upvotes(spark, table).where(F.trunc("VoteDay", "week").isin(weeks))
        ranked = v.weekly_top_posts(touched, posts).withColumn("revision", F.lit(batch_id).cast("long"))
        write_version(ranked, _updates(spark, lists), batch_id)

    return start_daily_upvotes(votes, table, checkpoint, available_now, rank)


def read_weekly_top_posts(spark: SparkSession, lists: str) -> DataFrame:
    """The newest list of every week."""
    folders = [committed_versions(spark, f"{lists}/starts")[-1].path, *(u.path for u in committed_versions(spark, _updates(spark, lists)))]
    rows = spark.read.schema(_LISTS_SCHEMA).parquet(*folders)
    newest = F.max("revision").over(Window.partitionBy("week"))
    return rows.withColumn("newest", newest).where("revision = newest").drop("revision", "newest")


def _updates(spark: SparkSession, lists: str) -> str:
    """Folder of the lists written since the last start."""
    return f"{lists}/updates-{committed_versions(spark, f'{lists}/starts')[-1].number}"
