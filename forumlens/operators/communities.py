"""How a forum does over time: growth, returning posters, waits for an answer, and badges of top users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.dates import micros_between
from forumlens.operators.features import ANSWER, QUESTION, USER_FEATURES_SQL
from forumlens.operators.snapshot import CURRENT_POSTS_SQL, CURRENT_USERS_SQL
from forumlens.operators.votes import UPVOTE

#: Periods of the activity report.
UNITS = ("month", "quarter", "year")


def poster_retention(posts: DataFrame) -> DataFrame:
    """Share of the users who began posting in a month that post again so many months later.

    Takes current posts and returns (cohort, months_after, cohort_users,
    active_users, share); months without a post give no row. An owner's months
    are made distinct before the shuffle, so the busiest owner is a short list.
    """
    months = posts.where(F.col("OwnerUserId").isNotNull()).groupBy("OwnerUserId").agg(
        F.collect_set(F.trunc("CreationDate", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    after = F.months_between("month", "cohort").cast("int")
    counts = active.groupBy("cohort", after.alias("months_after")).agg(F.count("*").alias("active_users"))
    # All of a cohort post in its first month, so that month's count is its size.
    size = F.max("active_users").over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", size).select(
        "cohort", "months_after", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("share"))


def badge_top_user_lift(badges: DataFrame, labelled: DataFrame) -> DataFrame:
    """Share of top users among each badge's holders, and its ratio to the share among all users.

    ``labelled`` has one row (Id, top_user) per user and is read twice. Repeated
    awards count once, awards to other users not at all. ``lift`` is null when
    there are no top users.
    """
    average = labelled.agg(F.avg("top_user")).first()[0]
    held = badges.select("UserId", "Name", "TagBased").distinct().join(labelled, F.col("UserId") == F.col("Id"))
    share = F.col("top_holders") / F.col("holders")
    return held.groupBy("Name", "TagBased").agg(F.count("*").alias("holders"), F.sum("top_user").alias("top_holders")).select(
        "*", share.alias("top_share"), (share / F.lit(average or None).cast("double")).alias("lift"))


def first_answer_survival(posts: DataFrame) -> DataFrame:
    """Share of questions still without an answer after each number of hours (Kaplan-Meier estimate).

    Takes current posts, read twice. Questions without an answer count as
    waiting until the latest post. The running totals go over one row per hour
    of the forum's life, however many questions there are.
    """
    last = posts.agg(F.max("CreationDate")).first()[0]
    first = posts.where(F.col("PostTypeId") == ANSWER).groupBy("ParentId").agg(F.min("CreationDate").alias("AnsweredAt"))
    asked = posts.where(F.col("PostTypeId") == QUESTION).join(first.withColumnRenamed("ParentId", "QuestionId"), F.col("Id") == F.col("QuestionId"), "left")
    until = F.coalesce("AnsweredAt", F.lit(last).cast("timestamp_ntz"))
    hours = F.floor(F.greatest(micros_between(F.col("CreationDate"), until), F.lit(0)) / F.lit(3_600_000_000))
    counts = asked.groupBy(hours.alias("hours")).agg(F.count("*").alias("questions"), F.count("AnsweredAt").alias("answered"))
    waiting = F.sum("questions").over(Window.orderBy(F.desc("hours")))
    return counts.withColumn("waiting", waiting).where("answered > 0").select(
        "hours", "waiting", "answered",
        F.product(1 - F.col("answered") / F.col("waiting")).over(Window.orderBy("hours")).alias("open_share"))


def activity_report(posts: DataFrame, users: DataFrame, votes: DataFrame) -> DataFrame:
    """New users, questions, answers, upvotes and distinct posters per month, quarter and year.

    Takes current posts (read twice), current users and votes without copies.
    Everything is counted per month first, so longer periods add up a few rows;
    a poster's months are made distinct before they meet the longer periods.
    """
    month = F.trunc("CreationDate", "month").alias("month")
    kinds = F.when(F.col("PostTypeId") == QUESTION, "questions").when(F.col("PostTypeId") == ANSWER, "answers")
    events = (posts.select(month, kinds.alias("kind")).where("kind is not null")
              .unionByName(users.select(month, F.lit("new_users").alias("kind")))
              .unionByName(votes.where(F.col("VoteTypeId") == UPVOTE).select(month, F.lit("upvotes").alias("kind"))))
    names = ["new_users", "questions", "answers", "upvotes"]
    counted = events.groupBy("month").agg(*(F.count_if(F.col("kind") == n).alias(n) for n in names))
    periods = F.inline(F.array(*(F.struct(F.lit(u).alias("unit"), F.trunc("month", u).alias("start")) for u in UNITS)))
    sums = counted.select(periods, *names).groupBy("unit", "start").agg(*(F.sum(n).alias(n) for n in names))
    posted = posts.where(F.col("OwnerUserId").isNotNull()).select("OwnerUserId", month).distinct()
    posters = posted.select(periods, "OwnerUserId").groupBy("unit", "start").agg(F.count_distinct("OwnerUserId").alias("posters"))
    return sums.join(posters, ["unit", "start"], "full").fillna(0, [*names, "posters"])


POSTER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT OwnerUserId, CAST(date_trunc('month', CreationDate) AS DATE) AS month
           FROM ({CURRENT_POSTS_SQL}) WHERE OwnerUserId IS NOT NULL),
f AS (SELECT OwnerUserId, min(month) AS cohort FROM m GROUP BY OwnerUserId),
s AS (SELECT cohort, count(*) AS cohort_users FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS share
FROM m JOIN f USING (OwnerUserId) JOIN s USING (cohort) GROUP BY cohort, month, cohort_users
"""

BADGE_TOP_USER_LIFT_SQL = f"""
WITH u AS ({USER_FEATURES_SQL}),
h AS (SELECT DISTINCT Name, TagBased, UserId FROM badges)
SELECT Name, TagBased, count(*) AS holders, CAST(sum(top_user) AS BIGINT) AS top_holders, avg(top_user) AS top_share,
       avg(top_user) / nullif((SELECT avg(top_user) FROM u), 0) AS lift
FROM h JOIN u ON UserId = Id GROUP BY Name, TagBased
"""

FIRST_ANSWER_SURVIVAL_SQL = f"""
WITH p AS ({CURRENT_POSTS_SQL}),
a AS (SELECT ParentId, min(CreationDate) AS AnsweredAt FROM p WHERE PostTypeId = 2 GROUP BY ParentId),
q AS (SELECT AnsweredAt, greatest(0, epoch_us(coalesce(AnsweredAt, (SELECT max(CreationDate) FROM p))) - epoch_us(CreationDate))
             // 3600000000 AS hours
      FROM p LEFT JOIN a ON p.Id = a.ParentId WHERE PostTypeId = 1),
h AS (SELECT hours, count(AnsweredAt) AS answered, CAST(sum(count(*)) OVER (ORDER BY hours DESC) AS BIGINT) AS waiting FROM q GROUP BY hours)
SELECT hours, waiting, answered, product(1 - answered / waiting) OVER (ORDER BY hours) AS open_share FROM h WHERE answered > 0
"""

ACTIVITY_REPORT_SQL = f"""
WITH e AS (
  SELECT CreationDate, CASE PostTypeId WHEN 1 THEN 'q' WHEN 2 THEN 'a' END AS kind, OwnerUserId FROM ({CURRENT_POSTS_SQL})
  UNION ALL SELECT CreationDate, 'u', NULL FROM ({CURRENT_USERS_SQL})
  UNION ALL SELECT CreationDate, 'v', NULL FROM (SELECT DISTINCT ON (Id) * FROM votes) WHERE VoteTypeId = 2),
units AS (SELECT unnest(['month', 'quarter', 'year']) AS unit)
SELECT unit, CAST(date_trunc(unit, CreationDate) AS DATE) AS start, count(*) FILTER (kind = 'u') AS new_users,
       count(*) FILTER (kind = 'q') AS questions, count(*) FILTER (kind = 'a') AS answers,
       count(*) FILTER (kind = 'v') AS upvotes, count(DISTINCT OwnerUserId) AS posters
FROM e, units WHERE kind IS NOT NULL OR OwnerUserId IS NOT NULL GROUP BY 1, 2
"""
