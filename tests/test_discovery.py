"""Question documents, the formula index, question routing and the newcomer forecast."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.operators.formulas import formulas
from forumlens.operators.newcomers import EARLY_FEATURES_SQL, early_features
from forumlens.operators.snapshot import CURRENT_POSTS_SQL
from forumlens.plans import model_jobs
from forumlens.plans.features_jobs import current_activity
from forumlens.schemas import MODEL_FEATURES
from tests.conftest import assert_frames_match, duck_query, sf_dir


def read_formulas(body):
    """The formulas of a text, read sign by sign."""
    found, at = [], 0
    while (at := body.find("$", at)) >= 0:
        sign = "$$" if body.startswith("$$", at) else "$"
        start, end = at + len(sign), body.find(sign, at + len(sign))
        inner = body[start:end]
        if end < 0 or (sign == "$" and (inner[0].isspace() or inner[-1].isspace())):
            at = start
            continue
        found.append("".join(inner.split()))
        at = end + len(sign)
    return [f for f in found if f]


def test_formulas_of_odd_texts(spark):
    chance = random.Random(4)
    texts = ["for $5 or $x$", "$a + b$ and $$a+b$$", "$$ $x $$", "$$$x$$", "$$$$", "$", "$$ open $y$", "$a$$b$", "$ a$ $b $c$", "$x\ny$", "", "$" * 7 + "z",
             "$" + "x " * 50_000 + "$", *("".join(chance.choice("$$$ab \n　") for _ in range(30)) for _ in range(2_000))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", formulas(F.col("text")).alias("found")).collect()
    assert [r.found for r in rows] == [read_formulas(r.text) for r in rows]
    assert rows[0].found == ["x"] and rows[1].found == ["a+b", "a+b"]
    assert spark.sql("SELECT CAST(NULL AS string) AS t").select(formulas(F.col("t"))).first()[0] is None


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_early_features_match_sql(spark, scale):
    want = duck_query(EARLY_FEATURES_SQL, sf_dir(scale))
    assert_frames_match(early_features(*current_activity(spark, sf_dir(scale))).select(*want.columns), want, key=["Id"])


def test_forecast_scales_and_fits_on_earlier_users_only(spark):
    # Made-up features: the later users reach beyond the earlier ones' range and have other labels.
    rng = np.random.default_rng(3)
    values = rng.uniform(0, 10, (900, 6)) * np.where(np.arange(900) < 600, 1, 3)[:, None]
    labels = (rng.uniform(size=900) < 1 / (1 + np.exp(5 - values[:, 0]))).astype(int)
    labels[600:] = 1 - labels[600:]
    rows = [(i, "2019-12-31 23:59:59" if i < 600 else "2020-01-01 00:00:00", *map(float, v), int(y)) for i, (v, y) in enumerate(zip(values, labels))]
    features = spark.createDataFrame(rows, "Id long, at string, " + ", ".join(f"{c} double" for c in MODEL_FEATURES) + ", top_user int")
    features = features.withColumn("first_post", F.col("at").cast("timestamp_ntz"))
    scores, _ = model_jobs.forecast_newcomers(features)
    got = {r.Id: r.score for r in scores.collect()}

    low, high = values[:600].min(0), values[:600].max(0)
    x = np.column_stack([np.ones(900), (values - low) / (high - low)])
    beta = np.zeros(7)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[:600] @ beta))
        beta += np.linalg.solve((x[:600] * (p * (1 - p))[:, None]).T @ x[:600], x[:600].T @ (labels[:600] - p))
    want = 1 / (1 + np.exp(-x[600:] @ beta))
    assert sorted(got) == list(range(600, 900)) and np.allclose([got[i] for i in range(600, 900)], want, atol=1e-6)
    flat = features.withColumn("Question_Counts", F.when(F.col("Id") < 600, 1.0).otherwise(F.col("Question_Counts")))
    with pytest.raises(ValueError, match="Question_Counts"):
        model_jobs.forecast_newcomers(flat)


def test_forecast_job_writes_its_coefficients_and_area(spark):
    from forumlens.config import table_path
    from forumlens.sources.store import read_latest

    scores = model_jobs.newcomer_forecast(spark, sf_dir("sf0.1"))
    assert scores.columns == ["Id", "first_post", "top_user", "score"] and scores.where("first_post < '2020-01-01'").count() == 0
    assert read_latest(spark, table_path(spark, "newcomer_coefficients")).count() == 7
    area = read_latest(spark, table_path(spark, "newcomer_auc")).first()["auc"]
    ranks = scores.toPandas()
    top, rest = (ranks.score[ranks.top_user == label].to_numpy() for label in (1, 0))
    assert area == pytest.approx(((top[:, None] > rest) + 0.5 * (top[:, None] == rest)).mean())
