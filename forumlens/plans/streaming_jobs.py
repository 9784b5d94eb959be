"""Streaming jobs over the forum tables, each a function of (spark, data_dir).

Each starts (or resumes, from its checkpoint) a stream over the table files
in ``data_dir``, processes everything available, and returns the table it
keeps. Checkpoints live under ``spark.checkpoint.dir`` and results under the
output folder, both keyed by job and source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens import schemas
from forumlens.operators import features as feat
from forumlens.operators import votes as v
from forumlens.sources.store import materialize, write_table
from forumlens.sources.tables import read_table
from forumlens.streaming import activity, features, post_ingest
from forumlens.streaming import votes as vstream
from forumlens.streaming.common import job_paths, read_current, table_stream


def run_post_dump_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream post dump files into the typed post table until caught up; return that table."""
    root, checkpoint = job_paths(spark, "stream_post_dump_ingest", data_dir)
    lines = table_stream(spark, data_dir, "post_lines", schemas.DUMP_LINES, max_files_per_trigger)
    post_ingest.start_post_dump_ingest(lines, root + "/posts", checkpoint).awaitTermination()
    return spark.read.schema(schemas.INGESTED_POSTS).parquet(root + "/posts")


def stream_post_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed post table kept by streaming the post dump files."""
    return run_post_dump_ingest(spark, data_dir)


def run_user_activity_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream posts into per-owner answer and question counts until caught up; return the counts."""
    # Progress of earlier releases, kept per post under the job's plain name, cannot be read by this stream.
    root, checkpoint = job_paths(spark, "stream_user_activity_counts-blocks", data_dir)
    posts = table_stream(spark, data_dir, "posts", schemas.POSTS, max_files_per_trigger)
    activity.start_activity_counts(posts, root + "/counts", checkpoint).awaitTermination()
    return activity.read_activity_counts(spark, root + "/counts")


def stream_user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-owner answer and question counts kept current by streaming posts."""
    return run_user_activity_counts(spark, data_dir)


def run_user_features(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream posts into the labelled feature table until caught up; return the table."""
    root, checkpoint = job_paths(spark, "stream_user_features", data_dir)
    reputation = write_table(feat.user_reputation(read_table(spark, data_dir, "users")), root + "/reputation")
    posts = table_stream(spark, data_dir, "posts", schemas.POSTS, max_files_per_trigger)
    features.start_user_features(
        posts, reputation, root + "/current_posts", root + "/features", checkpoint
    ).awaitTermination()
    return read_current(spark, root + "/features", schemas.FEATURES)


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table kept current by streaming posts, users read whole."""
    return run_user_features(spark, data_dir)


def run_vote_lag_counts(spark: SparkSession, data_dir: str, job: str = "stream_vote_lag_counts",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream votes into per-answer upvote lag counts until caught up; return the counts."""
    root, checkpoint = job_paths(spark, job, data_dir)
    votes = table_stream(spark, data_dir, "votes", schemas.VOTES, max_files_per_trigger)
    vstream.start_daily_upvotes(votes, root + "/daily_upvotes", checkpoint).awaitTermination()
    daily = vstream.read_daily_upvotes(spark, root + "/daily_upvotes")
    return v.lag_counts_of_days(daily, materialize(v.current_answers(read_table(spark, data_dir, "posts"))))


def stream_vote_lag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-answer upvote lag counts kept current by streaming votes, posts read whole."""
    return run_vote_lag_counts(spark, data_dir)


def run_weekly_top_posts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream votes into the weekly lists of top posts until caught up; return the lists."""
    root, checkpoint = job_paths(spark, "stream_weekly_top_posts", data_dir)
    posts = materialize(read_table(spark, data_dir, "posts").select("Id").distinct())
    votes = table_stream(spark, data_dir, "votes", schemas.VOTES, max_files_per_trigger)
    vstream.start_weekly_top_posts(votes, posts, root + "/daily_upvotes", root + "/lists", checkpoint).awaitTermination()
    return vstream.read_weekly_top_posts(spark, root + "/lists")


def stream_weekly_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most upvoted posts of every week, kept current by streaming votes, posts read whole."""
    return run_weekly_top_posts(spark, data_dir)


def stream_upvote_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upvote decay series over the lag counts kept by streaming votes."""
    counts = run_vote_lag_counts(spark, data_dir, job="stream_upvote_decay")
    return v.upvote_decay(v.mean_upvote_share(counts))
