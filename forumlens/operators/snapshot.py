"""Current versions of re-exported rows.

The site's exports repeat rows exactly and re-export edited rows as later
versions. Every analysis works on one current row per Id. The pick is a
``row_number`` over a window partitioned by Id; Spark plans a partial
per-partition limit before the shuffle, so exact repeats are mostly dropped
map-side. Ids are unique up to a few versions, so the shuffle has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Version order of a post: last activity, then score, then comment count.
POST_VERSION_ORDER = ["LastActivityDate", "Score", "CommentCount"]
#: Version order of a user: last access, then reputation.
USER_VERSION_ORDER = ["LastAccessDate", "Reputation"]

#: Columns that settle versions tying on the version order, so every job and
#: every rerun picks the same row. They exclude long text such as the body, so
#: a job that needs only a few columns never shuffles it.
POST_TIE_BREAKERS = ["PostTypeId", "OwnerUserId", "ParentId", "CreationDate"]
USER_TIE_BREAKERS = ["CreationDate", "Views", "UpVotes", "DownVotes", "AccountId"]


def latest_by_id(
    df: DataFrame, order: list[str], tie_breakers: list[str] = (), key: str = "Id"
) -> DataFrame:
    """Keep the row with the greatest ``order`` values for each ``key``.

    ``tie_breakers`` present in ``df`` and then every other column, in table
    order (greatest first, NULL last), settle ties, so the pick is fixed.
    """
    settle = [c for c in tie_breakers if c in df.columns and c not in order]
    settle += [c for c in df.columns if c != key and c not in order and c not in settle]
    ranking = [F.col(c).desc_nulls_last() for c in list(order) + settle]
    w = Window.partitionBy(key).orderBy(*ranking)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def latest_posts(posts: DataFrame) -> DataFrame:
    """One current row per post Id (last activity, then score, then comment count)."""
    return latest_by_id(posts, POST_VERSION_ORDER, POST_TIE_BREAKERS)


def latest_users(users: DataFrame) -> DataFrame:
    """One current row per user Id (last access, then reputation)."""
    return latest_by_id(users, USER_VERSION_ORDER, USER_TIE_BREAKERS)


def distinct_by_id(df: DataFrame, key: str = "Id") -> DataFrame:
    """One row per ``key`` for tables whose rows equal in ``key`` are exact copies."""
    return df.dropDuplicates([key])


# --------------------------------------------------------------------------- SQL of the expected result
# DuckDB SQL stating the expected result, over views named after the tables; tests compare with it.

CURRENT_POSTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Id
      ORDER BY LastActivityDate DESC, Score DESC, CommentCount DESC, PostTypeId DESC NULLS LAST,
               OwnerUserId DESC NULLS LAST, ParentId DESC NULLS LAST,
               CreationDate DESC NULLS LAST, AcceptedAnswerId DESC NULLS LAST,
               ViewCount DESC NULLS LAST, Body DESC NULLS LAST, Title DESC NULLS LAST,
               Tags DESC NULLS LAST, AnswerCount DESC NULLS LAST,
               FavoriteCount DESC NULLS LAST) AS rn
  FROM posts) WHERE rn = 1
"""

CURRENT_USERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Id
      ORDER BY LastAccessDate DESC, Reputation DESC, CreationDate DESC NULLS LAST,
               Views DESC NULLS LAST, UpVotes DESC NULLS LAST, DownVotes DESC NULLS LAST,
               AccountId DESC NULLS LAST, DisplayName DESC NULLS LAST,
               Location DESC NULLS LAST) AS rn
  FROM users) WHERE rn = 1
"""
