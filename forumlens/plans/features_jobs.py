"""Jobs of the per-user feature analysis, each a function of (spark, data_dir)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from forumlens.config import table_path
from forumlens.operators import features as feat
from forumlens.operators import snapshot
from forumlens.sources.store import materialize, write_table
from forumlens.sources.tables import read_table


def current_activity(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current posts with body metrics and current reputations, each computed once per job."""
    posts = read_table(spark, data_dir, "posts")
    users = read_table(spark, data_dir, "users")
    with ThreadPoolExecutor(max_workers=2) as pool:
        activity = pool.submit(materialize, feat.post_activity(posts))
        reputation = pool.submit(materialize, feat.user_reputation(users))
        return activity.result(), reputation.result()


def _current_posts(spark: SparkSession, data_dir: str, with_metrics: bool) -> DataFrame:
    """Current posts for jobs that read them only once."""
    return feat.post_activity(read_table(spark, data_dir, "posts"), with_metrics)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts without body metrics, for jobs that need no body; the bodies are not read."""
    return materialize(feat.post_activity(read_table(spark, data_dir, "posts"), with_metrics=False))


def _reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_reputation(read_table(spark, data_dir, "users"))


def posts_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per post Id, written as the current posts table."""
    current = snapshot.latest_posts(read_table(spark, data_dir, "posts"))
    return write_table(current, table_path(spark, "posts_current"))


def users_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per user Id, written as the current users table."""
    current = snapshot.latest_users(read_table(spark, data_dir, "users"))
    return write_table(current, table_path(spark, "users_current"))


def post_body_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count and math density of every current post."""
    return feat.post_metrics(read_table(spark, data_dir, "posts"))


def answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers written per owner, answers to missing questions included."""
    return feat.answer_counts(_current_posts(spark, data_dir, with_metrics=False))


def question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions asked per owner."""
    return feat.question_counts(_current_posts(spark, data_dir, with_metrics=False))


def average_post_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word count of each owner's posts of any type."""
    return feat.average_post_length(_current_posts(spark, data_dir, with_metrics=True))


def average_math_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean math density of each owner's posts of any type."""
    return feat.average_math_ratio(_current_posts(spark, data_dir, with_metrics=True))


def average_op_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each answerer, the mean reputation of the askers answered, once per answer."""
    return feat.average_op_reputation(_posts(spark, data_dir), _reputation(spark, data_dir))


def average_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each answerer, the mean signed delay in seconds from question to their answer."""
    return feat.average_response_time(_posts(spark, data_dir))


def answer_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer beside its question with the signed delay in microseconds."""
    return feat.answer_response_times(_posts(spark, data_dir))


def asker_reputation_per_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer whose question has a known owner, with that owner's reputation."""
    return feat.asker_reputation_per_answer(_posts(spark, data_dir), _reputation(spark, data_dir))


def posting_user_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and reputation of all posting users, for jobs that need no other feature."""
    return materialize(feat.posting_user_reputation(_posts(spark, data_dir), _reputation(spark, data_dir)))


def merged_user_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six per-owner aggregates side by side, NULL where an owner has none."""
    activity, reputation = current_activity(spark, data_dir)
    return feat.merged_user_aggregates(activity, reputation)


def compute_user_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The labelled feature table, not yet written."""
    activity, reputation = current_activity(spark, data_dir)
    return feat.features_from_activity(activity, reputation, **options)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: the labelled per-user table, written as ``user_features``."""
    return write_table(compute_user_features(spark, data_dir), table_path(spark, "user_features"))


def user_features_total_response_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table with the whole mean delay in seconds instead of its time of day."""
    return compute_user_features(spark, data_dir, wrap_days=False)



def response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the per-answer delay from question to answer, in seconds."""
    return feat.response_time_quantiles(_posts(spark, data_dir))
