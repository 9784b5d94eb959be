"""Per-user features against DuckDB SQL of the expected result, and hand-worked edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forumlens.operators import features as feat
from forumlens.plans import features_jobs as jobs
from tests.conftest import assert_frames_match, duck_query, sf_dir

CASES = [
    ("user_features", jobs.user_features, feat.USER_FEATURES_SQL, ["Id"]),
    ("total_seconds", jobs.user_features_total_response_seconds,
     feat.USER_FEATURES_TOTAL_SECONDS_SQL, ["Id"]),
    ("merged", jobs.merged_user_aggregates, feat.MERGED_USER_AGGREGATES_SQL, ["OwnerUserId"]),
    ("answer_counts", jobs.answer_counts, feat.ANSWER_COUNTS_SQL, ["OwnerUserId"]),
    ("question_counts", jobs.question_counts, feat.QUESTION_COUNTS_SQL, ["OwnerUserId"]),
    ("op_reputation", jobs.average_op_reputation, feat.AVERAGE_OP_REPUTATION_SQL, ["OwnerUserId"]),
    ("response_time", jobs.average_response_time, feat.AVERAGE_RESPONSE_TIME_SQL, ["OwnerUserId"]),
    ("post_length", jobs.average_post_length, feat.AVERAGE_POST_LENGTH_SQL, ["OwnerUserId"]),
    ("math_ratio", jobs.average_math_ratio, feat.AVERAGE_MATH_RATIO_SQL, ["OwnerUserId"]),
    ("body_metrics", jobs.post_body_metrics, feat.POST_BODY_METRICS_SQL, ["Id"]),
    ("response_times", jobs.answer_response_times, feat.ANSWER_RESPONSE_TIMES_SQL, ["AnswerId"]),
    ("asker_reputation", jobs.asker_reputation_per_answer,
     feat.ASKER_REPUTATION_PER_ANSWER_SQL, ["AnswerId"]),
    ("delay_quantiles", jobs.response_time_quantiles, feat.RESPONSE_TIME_QUANTILES_SQL, ["probability"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, scale, name, job, sql, key):
    folder = sf_dir(scale)
    assert_frames_match(job(spark, folder), duck_query(sql, folder), key=key)


def _ts(text):
    return dt.datetime.fromisoformat(text)


def test_hand_worked_forum(spark):
    # A tiny made-up forum covering self-answers, orphans, early answers and ownerless posts.
    posts = spark.createDataFrame(
        [
            (10, 1, None, 3, "2020-01-01 10:00:00", 10, 0.5),
            (11, 1, None, None, "2020-01-02 00:00:00", 20, 0.0),
            (12, 1, None, 1, "2020-01-03 12:00:00", 30, 1.0),
            (20, 2, 10, 1, "2020-01-01 11:00:00", 40, 0.5),
            (21, 2, 11, 1, "2020-01-04 03:00:00", 20, 0.0),
            (22, 2, 12, 2, "2020-01-03 11:00:00", 50, 2.0),
            (23, 2, 999, 2, "2020-01-05 00:00:00", None, None),
            (24, 2, 10, 77, "2020-01-01 12:00:00", 5, 0.0),
            (30, 5, None, 4, "2020-01-06 00:00:00", 8, 0.25),
        ],
        "Id long, PostTypeId int, ParentId long, OwnerUserId long, CreationDate string, "
        "PostLength long, MathRatio double",
    ).withColumn("CreationDate", F.to_timestamp_ntz("CreationDate"))
    users = spark.createDataFrame(
        [(1, 5000), (2, 2579), (3, 101), (4, 1), (5, 50)], "Id long, Reputation long"
    )
    out = {r.Id: r for r in feat.features_from_activity(posts, users).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert (out[1].Answer_Counts, out[1].Question_Counts) == (2, 1)
    assert out[1].Average_OP_Reputation == 101.0
    assert out[1].Average_Response_Time == 93600.0
    assert out[1].response_time_seconds == 7200 and out[1].top_user == 1
    assert out[2].Average_Response_Time == -3600.0 and out[2].response_time_seconds == 82800
    assert out[2].Average_OP_Reputation == 5000.0 and out[2].top_user == 1
    assert out[2].Average_Post_Length == 50.0
    assert (out[3].Answer_Counts, out[3].Average_OP_Reputation, out[3].top_user) == (0, 0.0, 0)
    assert out[4].Average_Math_Ratio == 0.25
    total = feat.features_from_activity(posts, users, wrap_days=False)
    assert {r.Id: r.response_time_seconds for r in total.collect()}[2] == -3600


BODIES = [
    ("<p>Let $x+y$ be even</p>\n", 5, 0.6),
    ("$$x^2$$ holds", 3, 0.0),
    ("cost $5 and $6", 4, 1.5),
    ("$a+++b$", 2, 2.5),
    ("one\ntwo", 1, 0.0),
    ("<em>hi</em>", 2, 0.0),
    ("<sup>2</sup>", 2, 0.0),
    ("a &amp; b", 3, 0.0),
    ("é α x²", 3, 0.0),
    ("<p></p>", 0, None),
    (None, None, None),
]


def test_body_metrics_cases(spark):
    from forumlens.functions.text import body_metrics, clean_decoded_body

    df = spark.createDataFrame([(b,) for b, _, _ in BODIES], "Body string")
    got = df.select(*body_metrics(clean_decoded_body(F.col("Body")))).collect()
    for (body, words, ratio), row in zip(BODIES, got):
        assert row.PostLength == words, body
        if ratio is None:
            assert row.MathRatio is None, body
        else:
            assert row.MathRatio == pytest.approx(ratio), body
