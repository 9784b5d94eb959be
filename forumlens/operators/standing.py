"""Standing of users in the network of who answers whom.

A link leads from an asker to each user who answered them. A user's score is
what a reader would meet who keeps following links at random and now and then
starts again at any user, so answering people of high standing counts for more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.features import answers, questions
from forumlens.operators.snapshot import CURRENT_POSTS_SQL
from forumlens.sources.store import materialize

#: Share of a score that is passed on along links; the rest is spread evenly.
DAMPING = 0.85
#: Largest error of any score, relative to that score.
TOLERANCE = 5e-5


def answer_links(activity: DataFrame) -> DataFrame:
    """Number of answers from one user to another: (asker, answerer, links).

    Answers without a question, posts without an owner and answers to one's own
    question make no link.
    """
    asked = questions(activity).where(F.col("OP").isNotNull()).select("QuestionId", F.col("OP").alias("asker"))
    given = answers(activity).where(F.col("OwnerUserId").isNotNull()).select("ParentId", F.col("OwnerUserId").alias("answerer"))
    met = given.join(asked, F.col("ParentId") == F.col("QuestionId")).where("asker <> answerer")
    return met.groupBy("asker", "answerer").agg(F.count("*").alias("links"))


def link_rank(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Score of every user with a link in or out: (OwnerUserId, answers, score); scores sum to 1.

    Each round passes scores along the links; users who never ask spread theirs
    over everybody. One round passes on at most ``damping`` of any difference, in
    the same way as it passes on the even share that every score starts from. So
    once no score changes by more than ``tolerance`` times that even share, all
    later changes together stay below ``tolerance`` times each score. That takes
    about log(users) rounds. Each round's scores are checkpointed, and AQE splits
    the links of an asker whom very many users answered.
    """
    links = materialize(links)
    ends = links.select(F.col("asker").alias("user"), F.col("links").alias("asked"), F.lit(0).alias("answers")).unionAll(
        links.select("answerer", F.lit(0), "links"))
    users = ends.groupBy("user").agg(F.sum("asked").alias("asked"), F.sum("answers").alias("answers"))
    users = materialize(users.withColumn("passed", F.lit(None).cast("double")).withColumn("before", F.lit(None).cast("double")))
    count = users.count()
    if not count:
        return _scores(users, F.lit(0.0))
    even = (1 - damping) / count
    score = F.lit(1 / count)
    while True:
        share = users.where("asked > 0").select(F.col("user").alias("asker"), (score / F.col("asked")).alias("share"))
        passed = links.join(share, "asker").select(F.col("answerer").alias("user"), F.lit(None).cast("long").alias("asked"),
                                                   F.lit(None).cast("long").alias("answers"), (F.col("links") * F.col("share")).alias("passed"),
                                                   F.lit(None).cast("double").alias("before"))
        known = users.select("user", "asked", "answers", F.lit(0.0).alias("passed"), score.alias("before"))
        users = materialize(known.unionAll(passed).groupBy("user").agg(
            F.max("asked").alias("asked"), F.max("answers").alias("answers"), F.sum("passed").alias("passed"), F.max("before").alias("before")))
        change = damping * F.col("passed") - F.col("before")
        silent, lowest, highest = users.agg(F.sum(F.when(F.col("asked") == 0, F.col("before")).otherwise(0.0)), F.min(change), F.max(change)).first()
        base = even + damping * silent / count
        score = base + damping * F.col("passed")
        if max(abs(base + lowest), abs(base + highest)) <= tolerance * even:
            return _scores(users, score)


def _scores(users: DataFrame, score) -> DataFrame:
    return users.select(F.col("user").alias("OwnerUserId"), "answers", score.alias("score"))


#: DuckDB SQL of the links between users.
ANSWER_LINKS_SQL = f"""
WITH p AS ({CURRENT_POSTS_SQL})
SELECT q.OwnerUserId AS asker, a.OwnerUserId AS answerer, count(*) AS links
FROM p a JOIN p q ON a.ParentId = q.Id
WHERE a.PostTypeId = 2 AND q.PostTypeId = 1 AND a.OwnerUserId <> q.OwnerUserId
GROUP BY ALL
"""
