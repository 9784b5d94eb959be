"""Questions that nearly repeat another one, found without comparing all pairs.

Two questions are compared by their phrases, runs of three words. Of two sets
that are 80 % alike, the rarest fifth of one's phrases shares a phrase with the
rarest fifth of the other's. So only those rare phrases are joined, and common
phrases cost nothing without any pair being lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.operators.features import QUESTION
from forumlens.operators.snapshot import CURRENT_POSTS_SQL, latest_posts
from forumlens.sources.store import materialize

#: Words in a phrase.
PHRASE_WORDS = 3
#: Least similarity of near duplicates, in percent.
LEAST_PERCENT = 80
_WORD = r"[\p{L}\p{N}_]+"


def phrases(text: Column, words: int = PHRASE_WORDS) -> Column:
    """Distinct runs of ``words`` lower-case words, each as a 64-bit hash; none for shorter texts."""
    # Words are cut before they are lower-cased, since lower case may add characters that are no letters.
    found = F.split(F.lower(F.array_join(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), " ")), " ")

    def runs(array: Column) -> Column:
        starts = F.slice(F.sequence(F.lit(0), F.greatest(F.size(array) - words, F.lit(0))), F.lit(1), F.greatest(F.size(array) - words + 1, F.lit(0)))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*(F.get(array, i + k) for k in range(words)))))

    # Bound to a variable, the words are cut once and not once per phrase.
    return F.get(F.transform(F.array(found), runs), 0)


def question_phrases(posts: DataFrame) -> DataFrame:
    """Current questions with at least one phrase in title and body: (id, members)."""
    part = lambda name: F.coalesce(F.col(name), F.lit(""))
    # Versions are told apart by type before text, so other posts need not carry theirs along.
    asked = {name: F.when(F.col("PostTypeId") == QUESTION, F.col(name)) for name in ("Title", "Body")}
    current = latest_posts(posts.withColumns(asked)).where(F.col("PostTypeId") == QUESTION)
    return current.select(F.col("Id").alias("id"), phrases(F.concat(part("Title"), F.lit(" "), part("Body"))).alias("members")).where(F.size("members") > 0)


def similar_sets(sets: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """All pairs of sets with ``percent`` of their union in common: (first_id, second_id, similarity).

    ``sets`` has ``id`` and ``members``, distinct 64-bit numbers; empty sets are in
    no pair. Equal sets are compared with others once and expanded at the end, so
    a question posted a thousand times adds only its rows to the result.
    """
    marked = materialize(sets.select("id", F.sort_array("members").alias("members")).where(F.size("members") > 0)
                         .withColumn("print", F.md5(F.array_join("members", ",").cast("binary"))))
    classes = materialize(marked.groupBy("print").agg(F.min_by("members", "id").alias("members")).withColumn("set", F.monotonically_increasing_id()))
    copies = materialize(marked.select("id", "print").join(classes.select("print", "set"), "print").select("id", "set"))
    distinct = classes.select("set", "members", F.size("members").alias("size"))

    listed = distinct.select("set", "size", F.explode("members").alias("member"))
    shared = materialize(listed.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1"))
    ranked = listed.join(shared, "member").groupBy("set", "size").agg(F.sort_array(F.collect_list(F.struct("sets", "member"))).alias("ranked"))
    # A member of one set only joins nothing, but takes a place among the rarest.
    alone = F.col("size") - F.size("ranked")
    places = F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1 - alone
    rare = materialize(ranked.select("set", "size", alone.alias("alone"), F.posexplode(F.slice("ranked", F.lit(1), F.greatest(places, F.lit(0)))).alias("nth", "entry"))
                       .select("set", "size", (F.col("alone") + F.col("nth")).alias("place"), F.col("entry.member").alias("member")))

    one, two = rare.alias("one"), rare.alias("two")
    left = F.least(F.col("one.size") - F.col("one.place"), F.col("two.size") - F.col("two.place"))
    enough = left * (100 + percent) >= percent * (F.col("one.size") + F.col("two.size"))
    candidates = one.join(two, (F.col("one.member") == F.col("two.member")) & (F.col("one.set") < F.col("two.set")) & enough).select(
        F.col("one.set").alias("one"), F.col("two.set").alias("two")).distinct()
    members = distinct.select("set", "members")
    both = (candidates.join(members.toDF("one", "first"), "one").join(members.toDF("two", "second"), "two")
            .withColumn("common", F.size(F.array_intersect("first", "second")))
            .withColumn("all", F.size("first") + F.size("second") - F.col("common")).where(f"100 * common >= {percent} * all")
            .select("one", "two", (F.col("common") / F.col("all")).alias("similarity")))

    apart = both.join(copies.toDF("a", "one"), "one").join(copies.toDF("b", "two"), "two").select("a", "b", "similarity")
    equal = copies.toDF("a", "set").join(copies.toDF("b", "set"), "set").where("a < b").select("a", "b", F.lit(1.0))
    return apart.unionAll(equal).select(F.least("a", "b").alias("first_id"), F.greatest("a", "b").alias("second_id"), "similarity")


#: DuckDB SQL of all pairs of questions with a similarity of 0.8 or more.
NEAR_DUPLICATE_QUESTIONS_SQL = rf"""
WITH words AS (
  SELECT Id, list_transform(regexp_extract_all(coalesce(Title, '') || ' ' || coalesce(Body, ''), '[\p{{L}}\p{{N}}_]+'), lambda w: lower(w)) AS w
  FROM ({CURRENT_POSTS_SQL}) WHERE PostTypeId = 1),
phrases AS (SELECT DISTINCT Id, unnest(list_transform(range(1, len(w) - 1), lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS phrase FROM words),
sizes AS (SELECT Id, count(*) AS n FROM phrases GROUP BY Id),
common AS (SELECT a.Id AS first_id, b.Id AS second_id, count(*) AS n FROM phrases a JOIN phrases b USING (phrase) WHERE a.Id < b.Id GROUP BY ALL)
SELECT first_id, second_id, c.n / (a.n + b.n - c.n) AS similarity
FROM common c JOIN sizes a ON a.Id = first_id JOIN sizes b ON b.Id = second_id
WHERE 100 * c.n >= 80 * (a.n + b.n - c.n)
"""
