"""Extraction jobs from the raw dump line tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.config import table_path
from forumlens.operators import features as feat
from forumlens.operators import votes as v
from forumlens.plans.model_jobs import run_top_user_model
from forumlens.sources import dumps
from forumlens.sources.store import materialize, write_table
from forumlens.sources.tables import read_table

LINE_TABLES = {"post_lines": "posts", "user_lines": "users", "vote_lines": "votes", "badge_lines": "badges"}


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def dump_row_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the post dump that hold a row element, unchanged."""
    return dumps.row_lines(_lines(spark, data_dir, "post_lines"))


def xml_row_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete row element of the user dump as a map of decoded attributes."""
    return dumps.row_attributes(_lines(spark, data_dir, "user_lines"))


def ingest_posts_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post dump parsed into the typed post table (unsigned integers), written."""
    parsed = dumps.parse_posts(_lines(spark, data_dir, "post_lines"))
    return write_table(parsed, table_path(spark, "ingested_posts"))


def ingest_posts_dump_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post dump parsed with signed integers, so negative scores and the system account survive, written."""
    parsed = dumps.parse_posts(_lines(spark, data_dir, "post_lines"), signed=True)
    return write_table(parsed, table_path(spark, "ingested_posts_signed"))


def ingest_users_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dump parsed into the typed user table with decoded names, written."""
    parsed = dumps.parse_users(_lines(spark, data_dir, "user_lines"))
    return write_table(parsed, table_path(spark, "ingested_users"))


def ingest_badges_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The badge dump parsed into the typed badge table, written."""
    parsed = dumps.parse_badges(_lines(spark, data_dir, "badge_lines"))
    return write_table(parsed, table_path(spark, "ingested_badges"))


def ingest_votes_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote dump parsed into the typed vote table, written."""
    parsed = dumps.parse_votes(_lines(spark, data_dir, "vote_lines"))
    return write_table(parsed, table_path(spark, "ingested_votes"))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the four dumps that is neither framing nor a complete row element."""
    parts = [dumps.quarantine_lines(_lines(spark, data_dir, t), t) for t in LINE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def quarantine_bad_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined dump lines, written to their own table for review."""
    return write_table(quarantine(spark, data_dir), table_path(spark, "quarantine"))


def extract_all_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four typed tables and the quarantine; one row count per written table.

    Every table is written as a new committed version, so a rerun after a
    stop part way leaves complete tables and never doubles rows.
    """
    steps = {
        "posts": ingest_posts_dump,
        "users": ingest_users_dump,
        "badges": ingest_badges_dump,
        "votes": ingest_votes_dump,
        "quarantine": quarantine_bad_dump_lines,
    }
    # The five writes are independent Spark jobs; submitting them together keeps executors busy.
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step, spark, data_dir) for name, step in steps.items()}
        written = {name: f.result() for name, f in futures.items()}
    counts = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


# --------------------------------------------------------------------------- chains from dumps


POST_PICK = ["CreationDate", "PostTypeId", "OwnerUserId", "ParentId", "Score", "CommentCount"]
USER_PICK = ["Reputation", "CreationDate", "Views", "UpVotes", "DownVotes", "AccountId"]


def dump_posts_and_users(spark: SparkSession, data_dir: str):
    """Ingested posts and users (written, then read back), de-duplicated as the analysis expects.

    Starting from the stored typed tables keeps the parsing out of the later
    plans, which read a few stored columns instead of re-running the regexes.
    """
    posts = materialize(dumps.one_row_per_id(ingest_posts_dump(spark, data_dir), POST_PICK))
    users = materialize(dumps.one_row_per_id(ingest_users_dump(spark, data_dir), USER_PICK))
    return posts, users


def features_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table computed from the parsed post and user dumps."""
    posts, users = dump_posts_and_users(spark, data_dir)
    activity = posts.select("Id", "PostTypeId", "OwnerUserId", "ParentId", "CreationDate", "PostLength", "MathRatio")
    reputation = users.select("Id", F.col("Reputation").cast("bigint").alias("Reputation"))
    return feat.features_from_activity(activity, reputation)


def user_features_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from raw post and user dumps to the labelled feature table, written."""
    return write_table(features_from_dumps(spark, data_dir), table_path(spark, "user_features_from_dumps"))


def upvote_decay_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from raw vote and post dumps to the upvote decay series."""
    votes = dumps.one_row_per_id(
        ingest_votes_dump(spark, data_dir).where(F.col("CreationDate").isNotNull()),
        ["CreationDate", "PostId", "VoteTypeId"],
    )
    posts = dumps.one_row_per_id(
        ingest_posts_dump(spark, data_dir).where(F.col("CreationDate").isNotNull()), POST_PICK
    )
    answers = posts.where(F.col("PostTypeId") == v.ANSWER).select(
        F.col("Id").alias("AnswerId"), F.col("CreationDate").alias("AnswerDate")
    )
    return v.upvote_decay(v.mean_upvote_share(v.vote_lag_counts(votes, answers)))


def top_user_model_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from raw dumps to the top-user model metrics, report tables written."""
    return run_top_user_model(spark, user_features_from_dumps(spark, data_dir), prefix="dumps_")


# --------------------------------------------------------------------------- SQL of the expected result
# DuckDB SQL over the line tables: the dump parsers' SQL, the same de-duplication and pick,
# then the feature and decay SQL of the batch jobs.


def _pick_sql(source_sql: str, order: list[str], where: str) -> str:
    ranking = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY {ranking}) AS rn
  FROM (SELECT DISTINCT * FROM ({source_sql}) WHERE {where})) WHERE rn = 1
"""


_POST_ORDER = POST_PICK + ["AnswerCount", "FavoriteCount", "AcceptedAnswerId", "PostLength", "MathRatio"]

_INTEGER_TEXT_SQL = r"'^\s*[+-]?[0-9]+\s*$'"

#: Id and current reputation of every dump user (the pick keeps the greatest reputation).
DUMP_USERS_SQL = rf"""
SELECT Id, max(Reputation) AS Reputation FROM (
  SELECT TRY_CAST(trim(CASE WHEN regexp_matches(i, {_INTEGER_TEXT_SQL}) THEN i END) AS BIGINT) AS Id,
         TRY_CAST(trim(CASE WHEN regexp_matches(r, {_INTEGER_TEXT_SQL}) THEN r END) AS BIGINT) AS Reputation
  FROM (SELECT regexp_extract(value, '(?i)\sid\s*=\s*"([^"]*)"', 1) AS i,
               regexp_extract(value, '(?i)\sreputation\s*=\s*"([^"]*)"', 1) AS r
        FROM user_lines WHERE regexp_matches(value, '(?s)^\s*<row\s.*/>\s*$')))
WHERE Id IS NOT NULL GROUP BY Id
"""

USER_FEATURES_FROM_DUMPS_SQL = feat.labelled_features_sql(
    feat.feature_ctes(_pick_sql(dumps.INGEST_POSTS_SQL, _POST_ORDER, "Id IS NOT NULL"), DUMP_USERS_SQL),
    feat.SECONDS_OF_DAY_SQL,
    "2579",
)

UPVOTE_DECAY_FROM_DUMPS_SQL = v.upvote_lag_ctes(
    _pick_sql(dumps.INGEST_POSTS_SQL, _POST_ORDER, "Id IS NOT NULL AND CreationDate IS NOT NULL"),
    _pick_sql(dumps.INGEST_VOTES_SQL, ["CreationDate", "PostId", "VoteTypeId"],
              "Id IS NOT NULL AND CreationDate IS NOT NULL"),
) + v.DECAY_SERIES_SQL

_COMPLETE_ROW_SQL = r"regexp_matches(value, '(?s)^\s*<row\s.*/>\s*$')"

#: Rows of each table the extraction writes.
EXTRACT_ALL_DUMPS_SQL = f"""
SELECT 'posts' AS table_name, count(*) AS rows FROM ({dumps.INGEST_POSTS_SQL})
UNION ALL SELECT 'users', count(*) FROM user_lines WHERE {_COMPLETE_ROW_SQL}
UNION ALL SELECT 'badges', count(*) FROM badge_lines WHERE {_COMPLETE_ROW_SQL}
UNION ALL SELECT 'votes', count(*) FROM ({dumps.INGEST_VOTES_SQL})
UNION ALL SELECT 'quarantine', count(*) FROM ({dumps.QUARANTINE_SQL})
"""
