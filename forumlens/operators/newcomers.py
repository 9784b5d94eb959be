"""What users did in their first days of posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.features import POST_METRICS_SQL, TOP_USER_THRESHOLD, features_from_activity
from forumlens.operators.snapshot import CURRENT_USERS_SQL
from forumlens.sources.store import materialize

#: Days after a user's first post whose posts count.
EARLY_DAYS = 30


def early_features(activity: DataFrame, reputation: DataFrame, days: int = EARLY_DAYS) -> DataFrame:
    """The labelled feature table from each user's own posts of their first ``days`` days, with ``first_post``.

    The questions that these posts answer may be of any age and user.
    """
    # Stored first, so that the posts of a very busy user can be split in the join.
    first = materialize(activity.where(F.col("OwnerUserId").isNotNull()).groupBy("OwnerUserId").agg(F.min("CreationDate").alias("first_post")))
    early = materialize(activity.join(first, "OwnerUserId").where(F.col("CreationDate") < F.col("first_post") + F.expr(f"INTERVAL '{days}' DAY"))
                        .select(activity.columns))
    features = features_from_activity(early, reputation, asked=activity)
    return features.join(first, "OwnerUserId")


#: DuckDB SQL of the early features.
EARLY_FEATURES_SQL = f"""
WITH m AS ({POST_METRICS_SQL}), u AS ({CURRENT_USERS_SQL}),
first AS (SELECT OwnerUserId, min(CreationDate) AS first_post FROM m GROUP BY OwnerUserId),
own AS (SELECT m.*, first_post FROM m JOIN first USING (OwnerUserId) WHERE CreationDate < first_post + INTERVAL {EARLY_DAYS} DAY),
met AS (SELECT own.*, date_diff('microsecond', q.CreationDate, own.CreationDate) AS delay, asker.Reputation AS asker_reputation
        FROM own LEFT JOIN m q ON own.PostTypeId = 2 AND q.PostTypeId = 1 AND own.ParentId = q.Id LEFT JOIN u asker ON q.OwnerUserId = asker.Id)
SELECT u.Id, first_post, count(*) FILTER (WHERE PostTypeId = 2) AS Answer_Counts, count(*) FILTER (WHERE PostTypeId = 1) AS Question_Counts,
       coalesce(avg(asker_reputation), 0) AS Average_OP_Reputation, coalesce(avg(delay) / 1e6, 0) AS Average_Response_Time,
       coalesce(avg(PostLength), 0) AS Average_Post_Length, coalesce(avg(MathRatio), 0) AS Average_Math_Ratio,
       CAST(any_value(u.Reputation) >= {TOP_USER_THRESHOLD} AS INTEGER) AS top_user
FROM met JOIN u ON met.OwnerUserId = u.Id GROUP BY u.Id, first_post
"""
