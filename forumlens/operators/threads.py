"""Questions with their answers and authors as nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.features import ANSWER, QUESTION
from forumlens.operators.snapshot import CURRENT_POSTS_SQL, CURRENT_USERS_SQL
from forumlens.operators.tags import tag_names

_ANSWER_TYPE = "array<struct<Id:bigint,accepted:boolean,Score:int,CreationDate:timestamp_ntz,author:string,Body:string>>"


def post_authors(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Display names of the owners of posts: (Id, author), without posts whose owner is unknown.

    Only ids meet the users here, so one account with very many posts moves no texts.
    """
    owned = posts.where(F.col("OwnerUserId").isNotNull()).select("Id", "OwnerUserId")
    names = users.select(F.col("Id").alias("OwnerUserId"), F.col("DisplayName").alias("author"))
    return owned.join(names, "OwnerUserId").select("Id", "author")


def question_threads(posts: DataFrame, users: DataFrame) -> DataFrame:
    """One document per question from current ``posts`` and ``users``.

    The accepted answer comes first, the others by falling score. A question
    without tags or answers has empty lists, an unknown author is null, and
    answers to missing questions are left out. A document is one row, so a
    question's answers must fit into a row together.
    """
    told = posts.where(F.col("PostTypeId").isin(QUESTION, ANSWER))
    told = told.join(post_authors(told, users), "Id", "left")
    answer = F.struct("Id", "Score", "CreationDate", "author", "Body")
    given = told.where((F.col("PostTypeId") == ANSWER) & F.col("ParentId").isNotNull()).groupBy(
        F.col("ParentId").alias("Id")).agg(F.collect_list(answer).alias("given"))
    asked = told.where(F.col("PostTypeId") == QUESTION).join(given, "Id", "left")

    # Structs are ordered by their first fields, and no two answers share the third.
    ranked = F.sort_array(F.transform("given", lambda a: F.struct(
        (~F.coalesce(a["Id"] == F.col("AcceptedAnswerId"), F.lit(False))).alias("other"), (-a["Score"].cast("long")).alias("below"),
        a["Id"].alias("Id"), a.alias("answer"))))
    answers = F.transform(ranked, lambda r: F.struct(
        r["Id"].alias("Id"), (~r["other"]).alias("accepted"), r["answer"]["Score"].alias("Score"),
        r["answer"]["CreationDate"].alias("CreationDate"), r["answer"]["author"].alias("author"), r["answer"]["Body"].alias("Body")))
    return asked.select(
        "Id", "Title", "Body", "CreationDate", "Score", F.coalesce(tag_names(F.col("Tags")), F.array().cast("array<string>")).alias("tags"),
        F.col("author").alias("asker"), F.coalesce(answers, F.array().cast(_ANSWER_TYPE)).alias("answers"))


#: DuckDB SQL of the documents, one row per question and answer with the answer's place in the list.
THREAD_ANSWERS_SQL = f"""
WITH p AS ({CURRENT_POSTS_SQL}), u AS ({CURRENT_USERS_SQL}),
t AS (SELECT p.*, u.DisplayName AS author FROM p LEFT JOIN u ON p.OwnerUserId = u.Id)
SELECT q.Id, q.Title, q.Body, q.CreationDate, q.Score, q.author AS asker,
       CASE WHEN a.Id IS NOT NULL THEN row_number() OVER (
         PARTITION BY q.Id ORDER BY coalesce(a.Id = q.AcceptedAnswerId, false) DESC, a.Score DESC, a.Id) END AS place,
       a.Id AS AnswerId, CASE WHEN a.Id IS NOT NULL THEN coalesce(a.Id = q.AcceptedAnswerId, false) END AS accepted,
       a.Score AS AnswerScore, a.CreationDate AS AnsweredAt, a.author, a.Body AS AnswerBody
FROM t q LEFT JOIN t a ON a.PostTypeId = 2 AND a.ParentId = q.Id WHERE q.PostTypeId = 1
"""
