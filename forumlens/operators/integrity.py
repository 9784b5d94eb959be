"""Counts of rows breaking each integrity rule of the forum tables.

Every check is an aggregation or an anti/semi join on keys; the vote checks
first reduce votes to counts per (post, day), so the answer holding a tenth
of all votes is one small group rather than a hot join key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.sources.store import materialize
from forumlens.operators.snapshot import (
    CURRENT_POSTS_SQL,
    CURRENT_USERS_SQL,
    distinct_by_id,
    latest_posts,
)

QUESTION, ANSWER = 1, 2


def _check(name: str, counted: DataFrame) -> DataFrame:
    """``counted`` is a one-row frame with column ``n``."""
    return counted.select(F.lit(name).alias("check"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violations"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("n"))


def distinct_rows_per_id(posts: DataFrame) -> DataFrame:
    """(Id, rows, distinct_rows) per post Id, exact, without shuffling every body.

    Rows are first grouped by Id and two independent hashes of all columns;
    only groups holding more than one row (repeats, or a hash collision)
    are compared column by column, so full rows cross the network only for
    the few repeated posts.
    """
    cols = posts.columns
    fp = posts.select(
        "Id", F.xxhash64(*cols).alias("_h1"), F.hash(*[F.col(c) for c in reversed(cols)]).alias("_h2")
    )
    groups = fp.groupBy("Id", "_h1", "_h2").agg(F.count("*").alias("c"))
    single = groups.where("c = 1").groupBy("Id").agg(
        F.count("*").alias("rows"), F.count("*").alias("distinct_rows")
    )
    shared = groups.where("c > 1").select("Id", "_h1", "_h2")
    candidates = posts.select("*", F.xxhash64(*cols).alias("_h1"),
                              F.hash(*[F.col(c) for c in reversed(cols)]).alias("_h2"))
    candidates = candidates.join(shared, ["Id", "_h1", "_h2"], "left_semi").drop("_h1", "_h2")
    exact = candidates.groupBy(*cols).agg(F.count("*").alias("c")).groupBy("Id").agg(
        F.sum("c").alias("rows"), F.count("*").alias("distinct_rows")
    )
    both = single.unionByName(exact)
    return both.groupBy("Id").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows")
    )


def integrity_report(posts: DataFrame, users: DataFrame, votes: DataFrame, badges: DataFrame) -> DataFrame:
    """One row per integrity check with the number of rows breaking it."""
    per_id = materialize(distinct_rows_per_id(posts))
    repeats = per_id.agg(F.sum(F.col("rows") - F.col("distinct_rows")).alias("n"))
    versions = _count(per_id.where("distinct_rows >= 2"))

    current = materialize(latest_posts(
        posts.select("Id", "PostTypeId", "OwnerUserId", "ParentId", "CreationDate",
                     "LastActivityDate", "Score", "CommentCount")
    ))
    user_ids = materialize(users.select("Id").distinct())
    questions = current.where(F.col("PostTypeId") == QUESTION).select(
        F.col("Id").alias("QuestionId"), F.col("CreationDate").alias("AskedAt")
    )
    answers = current.where(F.col("PostTypeId") == ANSWER)
    orphans = answers.join(questions, answers.ParentId == questions.QuestionId, "left_anti")
    early = answers.join(questions, answers.ParentId == questions.QuestionId, "inner").where(
        F.col("CreationDate") < F.col("AskedAt")
    )
    ownerless = current.where(F.col("OwnerUserId").isNull())
    owned = current.where(F.col("OwnerUserId").isNotNull())
    unknown_owner = owned.join(user_ids, owned.OwnerUserId == user_ids.Id, "left_anti")

    # One shuffle of the largest table: the distinct votes serve the repeat count and the post checks.
    distinct_votes = materialize(distinct_by_id(votes.select("Id", "PostId", "CreationDate")))
    per_day = distinct_votes.groupBy("PostId", F.to_date("CreationDate").alias("VoteDay")).agg(
        F.count("*").alias("c")
    )
    signed = votes.select(F.lit(1).alias("x")).unionByName(distinct_votes.select(F.lit(-1).alias("x")))
    vote_repeats = signed.agg(F.sum("x").alias("n"))
    post_days = current.select(F.col("Id").alias("PId"), F.to_date("CreationDate").alias("PostDay"))
    missing = per_day.join(post_days, per_day.PostId == post_days.PId, "left_anti").agg(F.sum("c").alias("n"))
    before = (
        per_day.join(post_days, per_day.PostId == post_days.PId, "inner")
        .where(F.col("VoteDay") < F.col("PostDay"))
        .agg(F.sum("c").alias("n"))
    )
    badge_ids = distinct_by_id(badges.select("Id", "UserId"))
    unknown_badges = badge_ids.join(user_ids, badge_ids.UserId == user_ids.Id, "left_anti")

    checks = [
        _check("post_exact_repeats", repeats),
        _check("post_ids_with_versions", versions),
        _check("answers_without_question", _count(orphans)),
        _check("answers_before_question", _count(early)),
        _check("posts_without_owner", _count(ownerless)),
        _check("posts_unknown_owner", _count(unknown_owner)),
        _check("vote_exact_repeats", vote_repeats),
        _check("votes_missing_post", missing),
        _check("votes_before_post", before),
        _check("badges_unknown_user", _count(unknown_badges)),
    ]
    return reduce(DataFrame.unionByName, checks)


FORUM_INTEGRITY_REPORT_SQL = f"""
WITH p AS ({CURRENT_POSTS_SQL}), u AS ({CURRENT_USERS_SQL}),
q AS (SELECT Id, CreationDate FROM p WHERE PostTypeId = 1),
a AS (SELECT * FROM p WHERE PostTypeId = 2),
v AS (SELECT DISTINCT ON (Id) Id, PostId, CreationDate FROM votes),
b AS (SELECT DISTINCT ON (Id) Id, UserId FROM badges)
SELECT 'post_exact_repeats' AS "check",
       (SELECT count(*) FROM posts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM posts)) AS violations
UNION ALL SELECT 'post_ids_with_versions',
       (SELECT count(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM posts) GROUP BY Id HAVING count(*) >= 2))
UNION ALL SELECT 'answers_without_question',
       (SELECT count(*) FROM a WHERE ParentId IS NULL OR ParentId NOT IN (SELECT Id FROM q))
UNION ALL SELECT 'answers_before_question',
       (SELECT count(*) FROM a JOIN q ON a.ParentId = q.Id WHERE a.CreationDate < q.CreationDate)
UNION ALL SELECT 'posts_without_owner', (SELECT count(*) FROM p WHERE OwnerUserId IS NULL)
UNION ALL SELECT 'posts_unknown_owner',
       (SELECT count(*) FROM p WHERE OwnerUserId IS NOT NULL AND OwnerUserId NOT IN (SELECT Id FROM u))
UNION ALL SELECT 'vote_exact_repeats', (SELECT count(*) - count(DISTINCT Id) FROM votes)
UNION ALL SELECT 'votes_missing_post', (SELECT count(*) FROM v WHERE PostId NOT IN (SELECT Id FROM p))
UNION ALL SELECT 'votes_before_post',
       (SELECT count(*) FROM v JOIN p ON v.PostId = p.Id
        WHERE CAST(v.CreationDate AS DATE) < CAST(p.CreationDate AS DATE))
UNION ALL SELECT 'badges_unknown_user', (SELECT count(*) FROM b WHERE UserId NOT IN (SELECT Id FROM u))
"""
