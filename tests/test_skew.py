"""Hot keys: the per-upvote join splits the partition of an answer holding a third of the votes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forumlens.operators import votes as v
from forumlens.sources.store import materialize

SMALL_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def small_thresholds(spark):
    old = {k: spark.conf.get(k) for k in SMALL_THRESHOLDS}
    for k, val in SMALL_THRESHOLDS.items():
        spark.conf.set(k, val)
    yield
    for k, val in old.items():
        spark.conf.set(k, val)


def test_hot_answer_partition_is_split(spark, small_thresholds):
    day = dt.datetime(2020, 1, 1)
    # Made-up answers and votes: answer 2 receives every third of 300,000 upvotes.
    answers = spark.range(1, 3002).select(
        F.col("id").alias("AnswerId"), F.lit(day).cast("timestamp_ntz").alias("AnswerDate")
    )
    # Hashed vote Ids keep the shuffled bytes realistic (AQE judges skew by compressed size).
    votes = spark.range(300_000).select(
        F.xxhash64("id").alias("Id"),
        F.when(F.col("id") % 3 == 0, F.lit(2)).otherwise(F.col("id") % 2999 + 3).alias("PostId"),
        F.lit(2).alias("VoteTypeId"),
        (F.lit(day).cast("timestamp_ntz") + F.make_dt_interval(F.col("id") % 5)).alias("CreationDate"),
    )
    lags = v.answer_upvote_lags(votes, materialize(answers))
    summary = lags.agg(
        F.count("*").alias("n"),
        F.sum((F.col("PostId") == 2).cast("int")).alias("hot"),
        F.max("vote_timelapse").alias("longest"),
        F.sum(F.col("VoteId") % 7).alias("checksum"),
    )
    row = summary.collect()[0]
    assert (row.n, row.hot) == (300_000, 100_000)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan, plan
