"""Raked sampling rates against their target shares."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from forumlens.llm.mixing import sampled, sampling_rates, topic


def made_up_documents(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "", None]), rng.choice(["en", "en", "de"]), rng.choice([1, 2, 2]), rng.randrange(1, 900), 0.5)
            for i in range(5_000)]
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, topic int, tokens long, probability double")


def shares(rated, column):
    kept = rated.groupBy(column).agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()
    total = sum(r.t for r in kept)
    return {r[0]: r.t / total for r in kept}, total


def test_shares_hold_in_every_dimension(spark):
    docs = made_up_documents(spark)
    targets = {"source": spark.createDataFrame([("a", 4.0), ("b", 3.0), ("c", 2.0), ("", 0.5), (None, 0.5), ("unused", 0.0)], "value string, share double"),
               "lang": spark.createDataFrame([("en", 0.5), ("de", 0.5)], "value string, share double")}
    rated = sampling_rates(docs, ["source", "lang", "topic"], F.col("tokens"), targets, kept=0.3, temper=1.0).cache()
    total = docs.agg(F.sum("tokens")).first()[0]
    source, mass = shares(rated, "source")
    assert source == pytest.approx({"a": 0.4, "b": 0.3, "c": 0.2, "": 0.05, None: 0.05}, abs=0.003)
    assert shares(rated, "lang")[0] == pytest.approx({"en": 0.5, "de": 0.5}, abs=0.003)
    natural = {r[0]: r[1] / total for r in docs.groupBy("topic").agg(F.sum("tokens")).collect()}
    assert shares(rated, "topic")[0] == pytest.approx(natural, abs=0.003)
    assert mass == pytest.approx(0.3 * total, rel=0.01)
    assert rated.columns == ["doc_id", "source", "lang", "topic", "tokens", "probability"] and rated.count() == 5_000
    taken = rated.where(sampled(F.col("doc_id"), F.col("probability"))).agg(F.sum("tokens")).first()[0]
    assert taken == pytest.approx(mass, rel=0.1)


def test_rates_never_exceed_one_and_odd_inputs(spark):
    docs = spark.createDataFrame([(1, "a", 10), (2, "b", 1000), (3, None, None)], "doc_id long, source string, tokens long")
    rated = {r.doc_id: r.probability for r in sampling_rates(docs, ["source"], F.col("tokens"), temper=0.0).collect()}
    assert rated[1] == 1.0 and 0 < rated[2] < 1 and 0 <= rated[3] <= 1
    assert sampling_rates(docs.limit(0), ["source"], F.col("tokens")).collect() == []


def test_scarce_values_give_all_and_the_rest_keep_their_proportions(spark):
    # Made-up tokens: "x" has far too few for a third of the sample, and "d1" too few for half of it.
    rows = [(i, "x" if i % 50 == 0 else "yz"[i % 2], "d1" if i % 7 == 0 else "d2", 10 + i % 13, "old") for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, kind string, tokens long, missed string")
    targets = {"source": spark.createDataFrame([("x", 1.0), ("y", 1.0), ("z", 2.0)], "value string, share double"),
               "kind": spark.createDataFrame([("d1", 1.0), ("d2", 1.0)], "value string, share double")}
    rated = sampling_rates(docs, ["source", "kind"], F.col("tokens"), targets, kept=0.5, error_col="missed").cache()
    total = sum(r[3] for r in rows)
    for column, scarce in (("source", "x"), ("kind", "d1")):
        taken, mass = shares(rated, column)
        assert mass == pytest.approx(0.5 * total, rel=0.003)
        own = sum(r[3] for r in rows if scarce in r)
        assert taken[scarce] * mass == pytest.approx(own, rel=1e-6)
    source, _ = shares(rated, "source")
    assert source["z"] / source["y"] == pytest.approx(2, rel=0.01)
    assert rated.columns == ["doc_id", "source", "kind", "tokens", "probability", "missed"]
    assert min(r.missed for r in rated.collect()) < 0.5 < max(r.missed for r in rated.collect())


def test_topics(spark):
    rows = spark.createDataFrame([("plain words",), ("a | b",), ("Licensed under X | y",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(topic(F.col("text"))).collect()] == ["prose", "tables", "licences", None, "prose"]
