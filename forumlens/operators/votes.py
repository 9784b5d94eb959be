"""How quickly answers collect their upvotes.

For every upvote on an answer, the lag is the number of calendar days from
the answer's date to the vote's date. Per answer we count all upvotes and
those on each of days 0 to 5, then average each day's share over answers.

Votes are the largest table and one answer can hold a tenth of them, so the
counting plan never moves single votes to the answer: after removing copied
vote rows (a shuffle on the vote Id, which has no hot key) it counts votes
per (post, day) map-side, and only those small counts meet the answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.dates import calendar_days_between
from forumlens.operators.snapshot import CURRENT_POSTS_SQL, distinct_by_id, latest_posts

UPVOTE = 2
ANSWER = 2
#: Days after posting whose upvotes are counted separately.
MAX_DAY = 5
#: Posts in a weekly list.
TOP_POSTS = 10


def current_answers(posts: DataFrame) -> DataFrame:
    """Id and date of every current answer."""
    slim = posts.select(
        "Id", "PostTypeId", "OwnerUserId", "ParentId", "CreationDate",
        "LastActivityDate", "Score", "CommentCount",
    )
    current = latest_posts(slim)
    return current.where(F.col("PostTypeId") == ANSWER).select(
        F.col("Id").alias("AnswerId"), F.col("CreationDate").alias("AnswerDate")
    )


def distinct_upvotes(votes: DataFrame) -> DataFrame:
    """Upvotes once per vote Id (copied rows are identical, so filtering first is safe)."""
    up = votes.where(F.col("VoteTypeId") == UPVOTE).select("Id", "PostId", "CreationDate")
    return distinct_by_id(up)


def answer_upvote_lags(votes: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per upvote on an answer with the lag in calendar days.

    This table is one row per vote by definition, so its join does meet the
    hot answer; AQE's skew-join handling splits that partition.
    """
    up = distinct_upvotes(votes)
    joined = up.join(answers, up.PostId == answers.AnswerId, "inner")
    return joined.select(
        F.col("Id").alias("VoteId"),
        "PostId",
        F.col("CreationDate").alias("VoteDate"),
        "AnswerId",
        "AnswerDate",
        calendar_days_between(F.col("AnswerDate"), F.col("CreationDate")).alias("vote_timelapse"),
    )


def _day_count(lag: Column, n: Column, day: int) -> Column:
    return F.sum(F.when(lag == day, n).otherwise(F.lit(0))).cast("bigint").alias(f"num{day}day")


def daily_upvotes(upvotes: DataFrame) -> DataFrame:
    """Number of upvotes per post and day: (PostId, VoteDay, n)."""
    return upvotes.groupBy("PostId", F.to_date("CreationDate").alias("VoteDay")).agg(F.count("*").alias("n"))


def vote_lag_counts(votes: DataFrame, answers: DataFrame, max_day: int = MAX_DAY) -> DataFrame:
    """Per answer with an upvote: all its upvotes and those at lag 0..max_day."""
    return lag_counts_of_days(daily_upvotes(distinct_upvotes(votes)), answers, max_day)


def lag_counts_of_days(daily: DataFrame, answers: DataFrame, max_day: int = MAX_DAY) -> DataFrame:
    """The lag counts of answers from their upvotes per day."""
    joined = daily.join(answers, daily.PostId == answers.AnswerId, "inner")
    lag = F.datediff(F.col("VoteDay"), F.to_date("AnswerDate"))
    return (
        joined.withColumn("lag", lag)
        .groupBy("AnswerId")
        .agg(
            F.sum("n").cast("bigint").alias("len"),
            *[_day_count(F.col("lag"), F.col("n"), d) for d in range(max_day + 1)],
        )
    )


def weekly_top_posts(daily: DataFrame, posts: DataFrame, top: int = TOP_POSTS) -> DataFrame:
    """The most upvoted posts of every week from Monday to Sunday: (week, position, PostId, upvotes).

    Only posts whose Id is in ``posts`` take part. Of equally upvoted posts the
    smaller Id comes first. Spark keeps ``top`` posts per week and task before the
    shuffle, so a busy week does not gather its posts in one task.
    """
    weekly = daily.groupBy(F.trunc("VoteDay", "week").alias("week"), "PostId").agg(F.sum("n").alias("upvotes"))
    known = weekly.join(posts.select(F.col("Id").alias("PostId")), "PostId", "left_semi")
    order = Window.partitionBy("week").orderBy(F.col("upvotes").desc(), "PostId")
    return known.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top).select(
        "week", "position", "PostId", "upvotes")


def mean_upvote_share(lag_counts: DataFrame, max_day: int = MAX_DAY) -> DataFrame:
    """One row: for each day, the mean over answers of that day's upvotes over all upvotes."""
    return lag_counts.agg(
        *[
            F.avg(F.col(f"num{d}day") / F.col("len")).alias(f"num{d}day")
            for d in range(max_day + 1)
        ]
    )


def upvote_decay_by_year(lag_counts: DataFrame, answers: DataFrame, max_day: int = MAX_DAY) -> DataFrame:
    """For each year of the answers' creation and each day, the mean share of an answer's upvotes."""
    shares = F.array(*[F.struct(F.lit(d).alias("day"), (F.col(f"num{d}day") / F.col("len")).alias("share")) for d in range(max_day + 1)])
    return (lag_counts.join(answers, "AnswerId")
            .select(F.year("AnswerDate").alias("year"), F.explode(shares).alias("p"))
            .groupBy("year", F.col("p.day").alias("day"))
            .agg(F.count("*").alias("answers"), F.avg("p.share").alias("share")))


def upvote_decay(shares: DataFrame, max_day: int = MAX_DAY) -> DataFrame:
    """The shares as a series: day, share and percent rounded to two decimals."""
    stacked = shares.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).alias("day"), F.col(f"num{d}day").alias("share"))
                    for d in range(max_day + 1)
                ]
            )
        ).alias("p")
    )
    return stacked.select(
        F.col("p.day").cast("int").alias("day"),
        F.col("p.share").alias("share"),
        F.round(F.col("p.share") * 100, 2).alias("percent"),
    )


# --------------------------------------------------------------------------- SQL of the expected result

def upvote_lag_ctes(posts_sql: str, votes_sql: str) -> str:
    """The lag, count and share CTEs over any current posts and any votes."""
    return f"""
WITH p AS ({posts_sql}),
a AS (SELECT Id AS AnswerId, CreationDate AS AnswerDate FROM p WHERE PostTypeId = 2),
v AS (SELECT DISTINCT ON (Id) Id, PostId, CreationDate FROM ({votes_sql}) WHERE VoteTypeId = 2),
lags AS (
  SELECT v.Id AS VoteId, v.PostId, v.CreationDate AS VoteDate, a.AnswerId, a.AnswerDate,
         CAST(date_diff('day', CAST(a.AnswerDate AS DATE), CAST(v.CreationDate AS DATE)) AS INTEGER)
           AS vote_timelapse
  FROM v JOIN a ON v.PostId = a.AnswerId),
counts AS (
  SELECT AnswerId, count(*) AS len,
         count(*) FILTER (WHERE vote_timelapse = 0) AS num0day,
         count(*) FILTER (WHERE vote_timelapse = 1) AS num1day,
         count(*) FILTER (WHERE vote_timelapse = 2) AS num2day,
         count(*) FILTER (WHERE vote_timelapse = 3) AS num3day,
         count(*) FILTER (WHERE vote_timelapse = 4) AS num4day,
         count(*) FILTER (WHERE vote_timelapse = 5) AS num5day
  FROM lags GROUP BY AnswerId),
shares AS (
  SELECT avg(num0day / len) AS num0day, avg(num1day / len) AS num1day,
         avg(num2day / len) AS num2day, avg(num3day / len) AS num3day,
         avg(num4day / len) AS num4day, avg(num5day / len) AS num5day
  FROM counts)
"""


_UPVOTE_LAGS_CTE = upvote_lag_ctes(CURRENT_POSTS_SQL, "SELECT * FROM votes")

ANSWER_UPVOTE_LAGS_SQL = _UPVOTE_LAGS_CTE + "SELECT * FROM lags"
VOTE_LAG_COUNTS_SQL = _UPVOTE_LAGS_CTE + "SELECT * FROM counts"
MEAN_UPVOTE_SHARE_SQL = _UPVOTE_LAGS_CTE + "SELECT * FROM shares"
DECAY_SERIES_SQL = """
SELECT CAST(d AS INTEGER) AS day, share, round(share * 100, 2) AS percent
FROM (SELECT unnest([0, 1, 2, 3, 4, 5]) AS d,
             unnest([num0day, num1day, num2day, num3day, num4day, num5day]) AS share FROM shares)
"""
UPVOTE_DECAY_SQL = _UPVOTE_LAGS_CTE + DECAY_SERIES_SQL

WEEKLY_TOP_POSTS_SQL = f"""
WITH up AS (SELECT DISTINCT Id, PostId, CreationDate FROM votes WHERE VoteTypeId = 2),
weekly AS (
  SELECT CAST(date_trunc('week', CreationDate) AS DATE) AS week, PostId, count(*) AS upvotes
  FROM up WHERE PostId IN (SELECT Id FROM posts) GROUP BY ALL)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY upvotes DESC, PostId) AS INTEGER) AS position, PostId, upvotes
FROM weekly QUALIFY position <= {TOP_POSTS}
"""
