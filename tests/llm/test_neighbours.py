"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.llm import neighbours


def exact(rows, k):
    usable = {i: np.array(v, float) for i, v in rows
              if v is not None and len(v) == 12 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    out = {}
    for q in usable:
        if q % 10 == 0:
            far = sorted((float(np.sqrt(((usable[q] - v) ** 2).sum())), i) for i, v in usable.items() if i != q)
            out[q] = far[:k]
    return out


@pytest.mark.parametrize("block", [50_000, 40])
def test_recall_order_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    random = np.random.default_rng(3)
    centres = random.normal(size=(8, 12))
    rows = [(i, (centres[i % 8] + 0.4 * random.normal(size=12)).tolist()) for i in range(600)]
    rows += [(i, [1.0] * 12) for i in range(600, 660)]
    rows += [(700, None), (710, [0.0] * 12), (720, [float("nan")] * 12), (730, [None] + [1.0] * 11), (740, [1.0]), (750, [float("inf")] * 12)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, bucket int")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    want = exact(rows, 10)
    found = {q: [(r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in want}
    assert {r.query_id for r in got} == set(want)
    assert all(len(f) == 10 and f == sorted(f) for f in found.values())
    assert found[600] == [(0.0, i) for i in range(601, 611)]
    hits = sum(len({i for _, i in want[q]} & {i for _, i in found[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)


def test_recall_on_vectors_of_uneven_density(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 32))
    dense = centres[np.arange(3_300) % 20] + 0.3 * random.normal(size=(3_300, 32))
    vectors = np.concatenate([dense, random.normal(size=(2_700, 32))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    recall = []
    for query in range(0, len(vectors), 20):
        nearest = np.argsort(((vectors - vectors[query]) ** 2).sum(1), kind="stable")[1:11]
        recall.append(len(found[query] & set(nearest.tolist())) / 10)
    assert np.mean(recall) >= 0.95
    assert np.mean(sorted(recall)[:len(recall) // 4]) >= 0.8


def test_fewer_candidates_than_asked_for_and_empty_table(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)] + [(None, [1.0, 1.0])], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).collect() == []
