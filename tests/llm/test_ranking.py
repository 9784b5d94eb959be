"""BM25 results against scores of every document."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from forumlens.llm import ranking


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def all_scores(docs, query):
    bags = {i: Counter(words(t)) for i, t in docs if words(t)}
    average = sum(sum(b.values()) for b in bags.values()) / len(bags)
    frequency = Counter(w for b in bags.values() for w in b)
    out = []
    for i, bag in bags.items():
        length = sum(bag.values())
        score = sum(n * math.log(1 + (len(bags) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * bag[w] * 2.2
                    / (bag[w] + 1.2 * (0.25 + 0.75 * length / average)) for w, n in Counter(words(query)).items() if w in bag)
        if score:
            out.append((-score, i))
    return sorted(out)


@pytest.mark.parametrize("shard,block", [(1 << 26, 8_192), (9_000, 3)])
def test_best_documents_of_all_shards(spark, monkeypatch, shard, block):
    monkeypatch.setattr(ranking, "SHARD_BYTES", shard)
    monkeypatch.setattr(ranking, "QUERY_BLOCK", block)
    rng = random.Random(4)
    vocabulary = [f"W{int(rng.paretovariate(0.6)) % 3_000}" for _ in range(4_000)]
    docs = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 5, 40, 200])))) for i in range(600)]
    docs += [(1_000 + i, docs[3][1]) for i in range(5)] + [(2_000, None), (2_001, ""), (2_002, " \n")]
    queries = [(i, t) for i, t in docs if i % 50 == 0] + [(7, "nowhere"), (8, "w1 W1 w2"), (9, None)]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, term int")
    got = ranking.search(table, spark.createDataFrame(queries, "query_id long, text string"), 10).collect()
    for q, text in queries:
        found = [(-r.score, r.doc_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
        want = all_scores(docs, text)
        assert [s for s, _ in found] == pytest.approx([s for s, _ in want[:10]])
        clear = {i for s, i in want if s < want[min(9, len(want) - 1)][0] - 1e-9}
        assert clear <= {i for _, i in found}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "query_id long, text string")
    assert ranking.search(docs.limit(0), queries).collect() == []
    assert ranking.search(docs, queries.limit(0)).collect() == []
    assert [r.doc_id for r in ranking.search(docs, queries).collect()] == [1]
    assert ranking.search(docs.selectExpr("doc_id", "' ' AS text"), queries).collect() == []


def test_a_query_keeps_only_its_best_documents_of_all_runs(monkeypatch):
    monkeypatch.setattr(ranking, "DENSE", 2)
    words_of = next(ranking._counted(pa.array(["a b c d"])))[2].tolist()
    terms = [[{"term": t, "weight": 1.0} for t in words_of], [{"term": words_of[0], "weight": 2.0}]]
    asked = pa.table({"id": [5, 6], "terms": pa.array(terms, pa.list_(pa.struct([("term", pa.int64()), ("weight", pa.float64())])))})
    block = ranking.QueryBlock(asked, 3)
    for run in range(4):
        ids = pa.array([100 - 10 * run - i for i in range(5)]).to_numpy()
        block.meet(ids, pa.array(["a b c d", "d x", "a b c d", "x", "c b"]), 3.0)
    query, document, score = block.best()
    assert document[query == 5].tolist() == [68, 70, 78]
    assert len(set(score[query == 5])) == 1
    assert (query == 6).sum() == 3


def test_memory_of_many_queries_follows_their_words():
    words_of = next(ranking._counted(pa.array([" ".join(f"w{i}" for i in range(1_100))])))[2].tolist()
    terms = [[{"term": words_of[n % 1_100], "weight": 1.0} for n in (i, 7 * i + 1)] for i in range(6_000)]
    asked = pa.table({"id": range(6_000), "terms": pa.array(terms, pa.list_(pa.struct([("term", pa.int64()), ("weight", pa.float64())])))})
    tracemalloc.start()
    try:
        block = ranking.QueryBlock(asked, 3)
        block.meet(pa.array([8, 9]).to_numpy(), pa.array([" ".join(f"w{i}" for i in range(1_100)), "x"]), 1_000.0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    query, document, _ = block.best()
    assert sorted(query.tolist()) == list(range(6_000)) and set(document.tolist()) == {8}
    assert peak < 32 << 20  # a matrix of all queries and 1,024 words has 49 MB
