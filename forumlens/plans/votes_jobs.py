"""Jobs of the upvote-decay analysis, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.config import table_path
from forumlens.operators import votes as v
from forumlens.sources.store import materialize, write_table
from forumlens.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    """Votes, and the current answers computed once into the checkpoint folder.

    Stored answers make the vote-to-answer join a join of two fresh shuffles,
    the shape in which AQE can split the hot answer's partition; joined
    straight after their de-duplicating window they would not be.
    """
    answers = materialize(v.current_answers(read_table(spark, data_dir, "posts")))
    return read_table(spark, data_dir, "votes"), answers


def answer_upvote_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upvote on an answer with its lag in days, written as ``answer_upvote_lags``."""
    votes, answers = _inputs(spark, data_dir)
    return write_table(v.answer_upvote_lags(votes, answers), table_path(spark, "answer_upvote_lags"))


def vote_lag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per answer with an upvote: all its upvotes and those on each of days 0 to 5."""
    votes, answers = _inputs(spark, data_dir)
    return v.vote_lag_counts(votes, answers)


def mean_upvote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the mean over answers of each day's share of their upvotes."""
    return v.mean_upvote_share(vote_lag_counts(spark, data_dir))


def upvote_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean daily shares for days 0 to 5 as a series with percentages."""
    return v.upvote_decay(mean_upvote_share(spark, data_dir))


def upvote_decay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean daily shares for days 0 to 5 per year in which the answers were written."""
    votes, answers = _inputs(spark, data_dir)
    return v.upvote_decay_by_year(v.vote_lag_counts(votes, answers), answers)
