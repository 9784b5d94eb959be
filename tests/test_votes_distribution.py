"""Upvote lags and reputation distribution against DuckDB SQL of the expected result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from forumlens.operators import votes as v
from forumlens.operators.running import exact_quantiles, running_totals
from tests.conftest import  sf_dir


def test_lag_counts_hand_worked(spark):
    # Made-up votes: two on the answer's day (one earlier by the clock), one a day later,
    # one much later, one on another answer two days later, plus noise that must drop out.
    posts = spark.createDataFrame(
        [(20, 2, "2020-01-01 11:00:00"), (21, 2, "2020-01-04 03:00:00"), (10, 1, "2020-01-01 10:00:00")],
        "Id long, PostTypeId int, CreationDate string",
    ).withColumn("CreationDate", F.to_timestamp_ntz("CreationDate"))
    answers = posts.where("PostTypeId = 2").select(
        F.col("Id").alias("AnswerId"), F.col("CreationDate").alias("AnswerDate"))
    votes = spark.createDataFrame(
        [(1, 20, 2, "2020-01-01 00:00:00"), (2, 20, 2, "2020-01-01 00:00:00"),
         (2, 20, 2, "2020-01-01 00:00:00"), (3, 20, 2, "2020-01-02 00:00:00"),
         (4, 20, 2, "2020-01-10 00:00:00"), (5, 21, 2, "2020-01-06 00:00:00"),
         (6, 22, 3, "2020-01-03 00:00:00"), (7, 10, 2, "2020-01-01 00:00:00"),
         (8, 999, 2, "2020-01-01 00:00:00")],
        "Id long, PostId long, VoteTypeId int, CreationDate string",
    ).withColumn("CreationDate", F.to_timestamp_ntz("CreationDate"))
    counts = {r.AnswerId: r for r in v.vote_lag_counts(votes, answers).collect()}
    assert (counts[20].len, counts[20].num0day, counts[20].num1day) == (4, 2, 1)
    assert (counts[21].len, counts[21].num2day) == (1, 1)
    share = v.mean_upvote_share(v.vote_lag_counts(votes, answers)).first()
    assert (share.num0day, share.num1day, share.num2day) == (0.25, 0.125, 0.5)


def test_running_totals_match_brute_force(spark):
    rows = [(g, k, float(k % 7)) for g in range(3) for k in range(0, 500, 3)]
    df = spark.createDataFrame(rows, "g int, k long, w double")
    out = running_totals(df, "k", ["w"], by=["g"], buckets=16).collect()
    for r in out:
        before = sum(w for g, k, w in rows if g == r.g and k < r.k)
        total = sum(w for g, k, w in rows if g == r.g)
        assert r.w_before == before and r.w_through == before + r.w and r.w_total == total


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 1, 2, 5, 9, 9, 9, 40]], "r double")
    q = exact_quantiles(df, "r", [0.0, 0.25, 0.5, 0.99, 1.0]).first()
    import numpy as np

    expect = np.percentile([1, 1, 2, 5, 9, 9, 9, 40], [0, 25, 50, 99, 100])
    assert [q.q0, q.q1, q.q2, q.q3, q.q4] == pytest.approx(list(expect))


def test_yearly_decay_weighs_answers_alike(spark):
    """Two answers of 2020 and one of 2021, worked out by hand."""
    import datetime

    day = datetime.datetime
    counts = spark.createDataFrame([(1, 4, 2, 1, 0, 0, 0, 0), (2, 1, 1, 0, 0, 0, 0, 0), (3, 2, 0, 0, 0, 0, 0, 1)],
                                   "AnswerId long, len long, num0day long, num1day long, num2day long, num3day long, num4day long, num5day long")
    answers = spark.createDataFrame([(1, day(2020, 1, 1)), (2, day(2020, 12, 31, 23)), (3, day(2021, 1, 1))], "AnswerId long, AnswerDate timestamp_ntz")
    got = {(r.year, r.day): (r.answers, r.share) for r in v.upvote_decay_by_year(counts, answers).collect()}
    assert len(got) == 12 and got[2020, 0] == (2, 0.75) and got[2020, 1] == (2, 0.125) and got[2021, 5] == (1, 0.5) and got[2021, 0] == (1, 0.0)


def test_percentile_jobs_read_no_bodies_and_match_the_feature_table(spark):
    from forumlens.operators.features import post_activity, posting_user_reputation, user_reputation
    from forumlens.plans.features_jobs import compute_user_features
    from forumlens.sources.tables import read_table

    folder = sf_dir("sf0.001")
    slim = posting_user_reputation(post_activity(read_table(spark, folder, "posts"), with_metrics=False), user_reputation(read_table(spark, folder, "users")))
    plan = slim._jdf.queryExecution().executedPlan().toString()
    assert "Body" not in plan and "DisplayName" not in plan
    assert sorted(slim.collect()) == sorted(compute_user_features(spark, folder).select("Id", "Reputation").collect())
