"""Quality and toxicity models: accuracy on documents whose labels they never saw, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.llm.labelled import held_out
from forumlens.llm.quality import fit_quality, quality_score
from forumlens.llm.storage import read_table
from forumlens.llm.toxicity import FactorizationMachine, fit_toxicity, toxicity_score
from tests.conftest import sf_dir

MODELS = [("quality", fit_quality, quality_score), ("toxic", fit_toxicity, toxicity_score)]


@pytest.mark.parametrize("label, fit, score", MODELS)
def test_held_out_accuracy(spark, label, fit, score):
    docs, labels = (read_table(spark, sf_dir("sf0.1"), name) for name in ("documents", "labels"))
    truth = labels.where(held_out(F.col("doc_id"))).select("doc_id", F.col(label).cast("int").alias("truth")).where("truth is not null")
    scored = docs.select("doc_id", score(F.col("text"), fit(docs, labels)).alias("score")).join(truth, "doc_id").toPandas()
    assert scored.score.between(0, 1).all()
    ranks = scored.score.rank().to_numpy()
    positive = scored.truth.to_numpy() == 1
    area = (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()
    assert area > 0.9


@pytest.mark.parametrize("label, fit, score", MODELS)
def test_odd_rows_and_missing_labels(spark, label, fit, score):
    texts = [None, "", " \n\t ", "one", "word " * 200_000, "é\U0001f600" * 50, "one"]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    for known in ([], [(3, 1), (3, 1), (4, 0), (None, 1), (6, None)]):
        labels = spark.createDataFrame(known, f"doc_id long, {label} int")
        scores = [r.s for r in docs.select("text", score(F.col("text"), fit(docs, labels)).alias("s")).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
        assert scores[3] == scores[6] and scores[0] == scores[1]


def test_pair_weights_match_the_sum_over_all_pairs():
    draw = np.random.default_rng(1)
    model = FactorizationMachine(np.arange(5), 0.1, draw.normal(size=5), draw.normal(size=(5, 3)))
    row = np.array([1, 0, 1, 1, 0])
    total = 0.1 + row @ model.weights + sum(
        row[i] * row[j] * (model.vectors[i] @ model.vectors[j]) for i in range(5) for j in range(i))
    assert np.isclose(model.probabilities(row[None])[0], 1 / (1 + np.exp(-total)))
