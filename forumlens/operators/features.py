"""Per-user activity features and the top-user label.

For each user who owns a post: answers and questions written, the mean
reputation of the askers they answered, the mean delay from question to their
answer, and the mean length and math density of their posts. The plan is one
shuffled join of answers to their questions (the questions carrying their
asker's reputation), one aggregation over all posts, and one join to users,
instead of six separate aggregates merged by outer joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.dates import micros_between
from forumlens.functions.text import body_metrics, clean_decoded_body
from forumlens.operators.snapshot import (
    CURRENT_POSTS_SQL,
    CURRENT_USERS_SQL,
    USER_TIE_BREAKERS,
    USER_VERSION_ORDER,
    latest_posts,
    latest_users,
)
from forumlens.operators.running import exact_quantiles
from forumlens.schemas import TOP_USER_THRESHOLD

QUESTION, ANSWER = 1, 2

AGGREGATE_COLUMNS = [
    "Answer_Counts",
    "Question_Counts",
    "Average_OP_Reputation",
    "Average_Response_Time",
    "Average_Post_Length",
    "Average_Math_Ratio",
]

FEATURE_COLUMNS = [
    "Id",
    "Reputation",
    "OwnerUserId",
    *AGGREGATE_COLUMNS,
    "response_time_seconds",
    "top_user",
]


# --------------------------------------------------------------------------- inputs


def post_activity(posts: DataFrame, with_metrics: bool = True) -> DataFrame:
    """Current posts reduced to what the features need.

    The body metrics are computed before the de-duplicating shuffle so that only
    two numbers per post, never the body text, cross the network. Without them
    the bodies are not read at all; dropping the two columns afterwards would not
    spare that, because they take part in the choice of the current version.
    """
    metrics = body_metrics(clean_decoded_body(F.col("Body"))) if with_metrics else []
    slim = posts.select(
        "Id",
        "PostTypeId",
        "OwnerUserId",
        "ParentId",
        "CreationDate",
        "LastActivityDate",
        "Score",
        "CommentCount",
        *metrics,
    )
    return latest_posts(slim).drop("LastActivityDate", "Score", "CommentCount")


def user_reputation(users: DataFrame) -> DataFrame:
    """Current reputation per user Id (only the version-order columns are read)."""
    needed = ["Id", "Reputation", *USER_VERSION_ORDER, *USER_TIE_BREAKERS]
    current = latest_users(users.select(*dict.fromkeys(needed)))
    return current.select("Id", F.col("Reputation").cast("bigint").alias("Reputation"))


def posting_user_reputation(activity: DataFrame, reputation: DataFrame) -> DataFrame:
    """Reputation of every existing user who owns a current post: the population of the feature table."""
    owners = activity.where(F.col("OwnerUserId").isNotNull()).select(F.col("OwnerUserId").alias("Id")).distinct()
    return reputation.join(owners, "Id", "left_semi")


def post_metrics(posts: DataFrame) -> DataFrame:
    """Word count and math density of every current post."""
    return post_activity(posts).select("Id", "PostLength", "MathRatio")


# --------------------------------------------------------------------------- joins


def questions(activity: DataFrame) -> DataFrame:
    """Current questions as (QuestionId, AskedAt, OP)."""
    return activity.where(F.col("PostTypeId") == QUESTION).select(
        F.col("Id").alias("QuestionId"),
        F.col("CreationDate").alias("AskedAt"),
        F.col("OwnerUserId").alias("OP"),
    )


def answers(activity: DataFrame) -> DataFrame:
    """Current answers, all columns."""
    return activity.where(F.col("PostTypeId") == ANSWER)


def answer_response_times(activity: DataFrame) -> DataFrame:
    """Each answer beside its question with the signed delay in microseconds."""
    a = answers(activity).select(
        F.col("Id").alias("AnswerId"),
        "OwnerUserId",
        "ParentId",
        F.col("CreationDate").alias("AnsweredAt"),
    )
    joined = a.join(questions(activity), a.ParentId == F.col("QuestionId"), "inner")
    return joined.select(
        "AnswerId",
        "OwnerUserId",
        "QuestionId",
        "AnsweredAt",
        "AskedAt",
        micros_between(F.col("AskedAt"), F.col("AnsweredAt")).alias("response_time"),
    )


def asker_reputation_per_answer(activity: DataFrame, reputation: DataFrame) -> DataFrame:
    """Each answer with the reputation of its question's owner; self-answers kept."""
    asked = questions(activity).join(
        reputation.withColumnRenamed("Id", "OP"), "OP", "inner"
    )
    a = answers(activity).select(F.col("Id").alias("AnswerId"), "OwnerUserId", "ParentId")
    joined = a.join(asked, a.ParentId == asked.QuestionId, "inner")
    return joined.select("AnswerId", "OwnerUserId", "QuestionId", "OP", "Reputation")


def _answers_with_questions(activity: DataFrame, reputation: DataFrame, asked: DataFrame) -> DataFrame:
    """Owned answers, each with its delay and asker reputation when it has a question.

    Only answers enter the join: every other post has a NULL ParentId, and a
    shuffled outer join would send all of them to one partition. A thread with
    very many answers is a hot key on this join; AQE splits it.
    """
    # The reputation frame joins unrenamed (on its Id) here and in the final join to
    # users, so when it is shuffled both joins share one exchange.
    q = questions(asked)
    asked = q.join(reputation, q.OP == reputation.Id, "left").select(
        "QuestionId", "AskedAt", F.col("Reputation").alias("OPReputation")
    )
    owned = answers(activity).where(F.col("OwnerUserId").isNotNull())
    joined = owned.join(asked, owned.ParentId == asked.QuestionId, "left")
    return joined.select(
        "OwnerUserId",
        "PostTypeId",
        "PostLength",
        "MathRatio",
        "OPReputation",
        micros_between(F.col("AskedAt"), F.col("CreationDate")).alias("response_us"),
    )


# --------------------------------------------------------------------------- aggregates


def _mean_seconds(micros: Column) -> Column:
    """Mean of microsecond delays in seconds, summed exactly as a decimal."""
    total = F.sum(micros.cast("decimal(38,0)")).cast("double")
    return total / F.count(micros) / F.lit(1e6)


def merged_user_aggregates(activity: DataFrame, reputation: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """The six per-user aggregates, NULL where the owner has no such post.

    Answers meet the questions among ``asked``, by default those of ``activity``.

    One aggregation over the union of owned answers (joined to their question)
    and all other owned posts. Every aggregate is algebraic, so Spark combines
    map-side and a user owning a large share of the posts is no hot spot.
    """
    others = activity.where(
        F.col("OwnerUserId").isNotNull()
        & (F.col("PostTypeId").isNull() | (F.col("PostTypeId") != ANSWER))
    ).select(
        "OwnerUserId",
        "PostTypeId",
        "PostLength",
        "MathRatio",
        F.lit(None).cast("bigint").alias("OPReputation"),
        F.lit(None).cast("bigint").alias("response_us"),
    )
    rows = _answers_with_questions(activity, reputation, activity if asked is None else asked).unionByName(others)
    return rows.groupBy("OwnerUserId").agg(
        F.nullif(F.count_if(F.col("PostTypeId") == ANSWER), F.lit(0)).alias("Answer_Counts"),
        F.nullif(F.count_if(F.col("PostTypeId") == QUESTION), F.lit(0)).alias("Question_Counts"),
        F.avg("OPReputation").alias("Average_OP_Reputation"),
        _mean_seconds(F.col("response_us")).alias("Average_Response_Time"),
        F.avg("PostLength").alias("Average_Post_Length"),
        F.avg("MathRatio").alias("Average_Math_Ratio"),
    )


def answer_counts(activity: DataFrame) -> DataFrame:
    """Answers per non-NULL owner, whether or not their question exists."""
    owned = answers(activity).where(F.col("OwnerUserId").isNotNull())
    return owned.groupBy("OwnerUserId").agg(F.count("*").alias("Answer_Counts"))


def question_counts(activity: DataFrame) -> DataFrame:
    """Questions per non-NULL owner."""
    owned = questions(activity).where(F.col("OP").isNotNull())
    return owned.groupBy(F.col("OP").alias("OwnerUserId")).agg(
        F.count("*").alias("Question_Counts")
    )


def average_post_length(activity: DataFrame) -> DataFrame:
    """Mean PostLength of each owner's posts of any type (NULL lengths skipped)."""
    owned = activity.where(F.col("OwnerUserId").isNotNull())
    return owned.groupBy("OwnerUserId").agg(F.avg("PostLength").alias("Average_Post_Length"))


def average_math_ratio(activity: DataFrame) -> DataFrame:
    """Unweighted mean MathRatio of each owner's posts of any type (NULL ratios skipped)."""
    owned = activity.where(F.col("OwnerUserId").isNotNull())
    return owned.groupBy("OwnerUserId").agg(F.avg("MathRatio").alias("Average_Math_Ratio"))


def average_op_reputation(activity: DataFrame, reputation: DataFrame) -> DataFrame:
    """Mean asker reputation per answerer, over answers whose question has a known owner."""
    pairs = asker_reputation_per_answer(activity, reputation).where(
        F.col("OwnerUserId").isNotNull()
    )
    return pairs.groupBy("OwnerUserId").agg(
        F.avg(F.col("Reputation").cast("double")).alias("Average_OP_Reputation")
    )


def average_response_time(activity: DataFrame) -> DataFrame:
    """Mean signed delay in seconds per answerer, over answers whose question exists."""
    pairs = answer_response_times(activity).where(F.col("OwnerUserId").isNotNull())
    return pairs.groupBy("OwnerUserId").agg(
        _mean_seconds(F.col("response_time")).alias("Average_Response_Time")
    )


#: Probabilities reported by :func:`response_time_quantiles`.
DELAY_PROBABILITIES = [0.1, 0.25, 0.5, 0.75, 0.9]


def response_time_quantiles(activity: DataFrame, probs: list[float] = DELAY_PROBABILITIES) -> DataFrame:
    """Exact quantiles (linear interpolation) of the signed delay, in seconds, from a
    question to each of its answers: how skewed the mean-delay feature is."""
    delays = answer_response_times(activity).select(
        (F.col("response_time") / F.lit(1e6)).alias("seconds")
    )
    q = exact_quantiles(delays, "seconds", probs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"q{i}").alias("s")) for i, p in enumerate(probs)])
    )
    return q.select(stacked.alias("x")).select(
        F.col("x.p").alias("probability"), F.col("x.s").alias("delay_seconds")
    )


# --------------------------------------------------------------------------- labelled table


def response_seconds_of_day(mean_seconds: Column) -> Column:
    """Seconds-of-day part of a mean delay, in 0..86399 (-3600 gives 82800)."""
    return F.pmod(F.floor(mean_seconds), F.lit(86400)).cast("bigint")


def response_seconds_total(mean_seconds: Column) -> Column:
    """The whole mean delay in seconds, negative when answers come first on average."""
    return F.floor(mean_seconds).cast("bigint")


def label_top_users(reputation: Column, threshold) -> Column:
    """1 when reputation is at least ``threshold`` (a number or a Column), else 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(reputation >= t, 1).otherwise(0).cast("int")


def feature_rows(aggregates: DataFrame, reputation: DataFrame) -> DataFrame:
    """Posting users who exist, with every missing aggregate set to 0."""
    joined = reputation.join(aggregates, reputation.Id == aggregates.OwnerUserId, "inner")
    filled = [
        F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c)
        for c, t in [
            ("Answer_Counts", "bigint"),
            ("Question_Counts", "bigint"),
            ("Average_OP_Reputation", "double"),
            ("Average_Response_Time", "double"),
            ("Average_Post_Length", "double"),
            ("Average_Math_Ratio", "double"),
        ]
    ]
    return joined.select("Id", "Reputation", "OwnerUserId", *filled)


def user_features(
    posts: DataFrame,
    users: DataFrame,
    threshold=TOP_USER_THRESHOLD,
    wrap_days: bool = True,
) -> DataFrame:
    """The labelled per-user feature table from raw (versioned) posts and users.

    ``threshold`` may be a number or a Column (for a data-derived cut);
    ``wrap_days=False`` keeps the whole mean delay in ``response_time_seconds``.
    """
    activity = post_activity(posts)
    reputation = user_reputation(users)
    return features_from_activity(activity, reputation, threshold, wrap_days)


def features_from_activity(
    activity: DataFrame,
    reputation: DataFrame,
    threshold=TOP_USER_THRESHOLD,
    wrap_days: bool = True,
    asked: DataFrame | None = None,
) -> DataFrame:
    """The labelled table from current posts (with metrics) and current reputations.

    ``asked`` holds the answered questions where they are not all in ``activity``.
    """
    rows = feature_rows(merged_user_aggregates(activity, reputation, asked), reputation)
    seconds = response_seconds_of_day if wrap_days else response_seconds_total
    return rows.select(
        *rows.columns,
        seconds(F.col("Average_Response_Time")).alias("response_time_seconds"),
        label_top_users(F.col("Reputation"), threshold).alias("top_user"),
    )


def relabel(features: DataFrame, threshold) -> DataFrame:
    """Recompute ``top_user`` of a feature table against another threshold."""
    return features.withColumn("top_user", label_top_users(F.col("Reputation"), threshold))



# --------------------------------------------------------------------------- SQL of the expected result
# DuckDB SQL stating the expected result, over views named after the tables; tests compare with it.

_CLEAN_BODY_SQL = (
    "replace(replace(replace(replace(replace(Body, '<', ''), 'p>', ''), '>', ''), chr(10), ''), "
    "'\"', '')"
)

#: Current posts with PostLength and MathRatio.
POST_METRICS_SQL = f"""
SELECT Id, PostTypeId, OwnerUserId, ParentId, CreationDate, PostLength,
       CASE WHEN PostLength > 0
            THEN length(array_to_string(regexp_extract_all(c, '\\$([^$]*)\\$', 1), '')) / PostLength
       END AS MathRatio
FROM (SELECT *, CAST(len(regexp_extract_all(c, '[\\p{{L}}\\p{{N}}_]+')) AS BIGINT) AS PostLength
      FROM (SELECT *, {_CLEAN_BODY_SQL} AS c FROM ({CURRENT_POSTS_SQL})))
"""

def feature_ctes(posts_sql: str, users_sql: str) -> str:
    """The feature CTEs over any current posts (with PostLength and MathRatio) and users."""
    return f"""
WITH m AS ({posts_sql}),
u AS (SELECT Id, CAST(Reputation AS BIGINT) AS Reputation FROM ({users_sql})),
q AS (SELECT Id AS QuestionId, CreationDate AS AskedAt, OwnerUserId AS OP FROM m WHERE PostTypeId = 1),
a AS (SELECT * FROM m WHERE PostTypeId = 2 AND OwnerUserId IS NOT NULL),
ac AS (SELECT OwnerUserId, count(*) AS Answer_Counts FROM a GROUP BY 1),
qc AS (SELECT OP AS OwnerUserId, count(*) AS Question_Counts FROM q WHERE OP IS NOT NULL GROUP BY 1),
opr AS (SELECT a.OwnerUserId, avg(u.Reputation) AS Average_OP_Reputation
        FROM a JOIN q ON a.ParentId = q.QuestionId JOIN u ON q.OP = u.Id GROUP BY 1),
rt AS (SELECT a.OwnerUserId,
              avg(date_diff('microsecond', q.AskedAt, a.CreationDate)) / 1e6 AS Average_Response_Time
       FROM a JOIN q ON a.ParentId = q.QuestionId GROUP BY 1),
pl AS (SELECT OwnerUserId, avg(PostLength) AS Average_Post_Length,
              avg(MathRatio) AS Average_Math_Ratio
       FROM m WHERE OwnerUserId IS NOT NULL GROUP BY 1),
merged AS (
  SELECT pl.OwnerUserId, ac.Answer_Counts, qc.Question_Counts, opr.Average_OP_Reputation,
         rt.Average_Response_Time, pl.Average_Post_Length, pl.Average_Math_Ratio
  FROM pl LEFT JOIN ac USING (OwnerUserId) LEFT JOIN qc USING (OwnerUserId)
  LEFT JOIN opr USING (OwnerUserId) LEFT JOIN rt USING (OwnerUserId)),
filled AS (
  SELECT u.Id, u.Reputation, merged.OwnerUserId,
         coalesce(Answer_Counts, 0) AS Answer_Counts,
         coalesce(Question_Counts, 0) AS Question_Counts,
         coalesce(Average_OP_Reputation, 0) AS Average_OP_Reputation,
         coalesce(Average_Response_Time, 0) AS Average_Response_Time,
         coalesce(Average_Post_Length, 0) AS Average_Post_Length,
         coalesce(Average_Math_Ratio, 0) AS Average_Math_Ratio
  FROM u JOIN merged ON u.Id = merged.OwnerUserId)
"""


_FEATURE_CTES = feature_ctes(POST_METRICS_SQL, CURRENT_USERS_SQL)

#: The six aggregates per posting owner, unfilled.
MERGED_USER_AGGREGATES_SQL = _FEATURE_CTES + "SELECT * FROM merged"


def labelled_features_sql(ctes: str, seconds_sql: str, threshold_sql: str) -> str:
    """The labelled feature SELECT over the feature CTEs, in DuckDB."""
    return (
        ctes
        + f"""SELECT *, CAST({seconds_sql} AS BIGINT) AS response_time_seconds,
       CAST(CASE WHEN Reputation >= {threshold_sql} THEN 1 ELSE 0 END AS INTEGER) AS top_user
FROM filled"""
    )


def _labelled(seconds_sql: str, threshold_sql: str) -> str:
    return labelled_features_sql(_FEATURE_CTES, seconds_sql, threshold_sql)


#: Seconds-of-day part of the mean delay, in DuckDB.
SECONDS_OF_DAY_SQL = "((floor(Average_Response_Time) % 86400) + 86400) % 86400"

#: The labelled per-user feature table.
USER_FEATURES_SQL = _labelled(
    "((floor(Average_Response_Time) % 86400) + 86400) % 86400", str(TOP_USER_THRESHOLD)
)
#: The labelled table with the whole mean delay in seconds.
USER_FEATURES_TOTAL_SECONDS_SQL = _labelled("floor(Average_Response_Time)", str(TOP_USER_THRESHOLD))
#: The labelled table with the threshold at the 99th percentile of posting users' reputation.
USER_FEATURES_DERIVED_THRESHOLD_SQL = _labelled(
    "((floor(Average_Response_Time) % 86400) + 86400) % 86400",
    "(SELECT quantile_cont(Reputation, 0.99) FROM filled)",
)

ANSWER_COUNTS_SQL = _FEATURE_CTES + "SELECT * FROM ac"
QUESTION_COUNTS_SQL = _FEATURE_CTES + "SELECT * FROM qc"
AVERAGE_OP_REPUTATION_SQL = _FEATURE_CTES + "SELECT * FROM opr"
AVERAGE_RESPONSE_TIME_SQL = _FEATURE_CTES + "SELECT * FROM rt"
AVERAGE_POST_LENGTH_SQL = _FEATURE_CTES + "SELECT OwnerUserId, Average_Post_Length FROM pl"
AVERAGE_MATH_RATIO_SQL = _FEATURE_CTES + "SELECT OwnerUserId, Average_Math_Ratio FROM pl"
POST_BODY_METRICS_SQL = f"SELECT Id, PostLength, MathRatio FROM ({POST_METRICS_SQL})"

ANSWER_RESPONSE_TIMES_SQL = f"""
WITH m AS ({POST_METRICS_SQL})
SELECT a.Id AS AnswerId, a.OwnerUserId, q.Id AS QuestionId, a.CreationDate AS AnsweredAt,
       q.CreationDate AS AskedAt, date_diff('microsecond', q.CreationDate, a.CreationDate) AS response_time
FROM m a JOIN m q ON a.ParentId = q.Id
WHERE a.PostTypeId = 2 AND q.PostTypeId = 1
"""

ASKER_REPUTATION_PER_ANSWER_SQL = f"""
WITH m AS ({POST_METRICS_SQL}), u AS ({CURRENT_USERS_SQL})
SELECT a.Id AS AnswerId, a.OwnerUserId, q.Id AS QuestionId, q.OwnerUserId AS OP,
       CAST(u.Reputation AS BIGINT) AS Reputation
FROM m a JOIN m q ON a.ParentId = q.Id JOIN u ON q.OwnerUserId = u.Id
WHERE a.PostTypeId = 2 AND q.PostTypeId = 1
"""

#: 99th percentile of posting users' reputation and how many users reach it.
REPUTATION_PERCENTILE_SQL = _FEATURE_CTES + """
SELECT quantile_cont(Reputation, 0.99) AS threshold,
       count(*) FILTER (WHERE Reputation >= (SELECT quantile_cont(Reputation, 0.99) FROM filled))
         AS users_at_or_above
FROM filled
"""

#: Quantiles of the per-answer delay in seconds.
RESPONSE_TIME_QUANTILES_SQL = f"""
WITH m AS ({POST_METRICS_SQL}),
d AS (SELECT date_diff('microsecond', q.CreationDate, a.CreationDate) / 1e6 AS s
      FROM m a JOIN m q ON a.ParentId = q.Id WHERE a.PostTypeId = 2 AND q.PostTypeId = 1)
SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS probability,
       unnest([quantile_cont(s, 0.1), quantile_cont(s, 0.25), quantile_cont(s, 0.5),
               quantile_cont(s, 0.75), quantile_cont(s, 0.9)]) AS delay_seconds
FROM d
"""
