"""Exact BM25 top-k search for many long queries at once.

A block of queries is held in memory and documents stream past it. Scores of a
run of documents for a group of queries are one matrix: words that many queries
hold are multiplied as dense matrices, and all others are added along the
inverted lists of the queries. Only inverted lists are kept; dense matrices live
as long as one group is scored. Term weights come from statistics of all
documents, so the best of all runs together are the best of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.storage import stored
from forumlens.llm.words import ranges, text_chunks, word_hashes

K1, B = 1.2, 0.75
#: Most bytes of text that one task reads, queries that it holds (some 6 KB each for texts of 300 distinct words),
#: and queries that are scored together.
SHARD_BYTES = 512 << 20
QUERY_BLOCK = 24_576
QUERY_GROUP = 2_048
#: Words scored as dense matrices, scores in one matrix, and the multiple of rows that it has.
DENSE = 1_024
SCORES = 1 << 20
TILE = 64


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id``, ``text``) with the highest BM25 score for each query.

    ``queries`` has ``query_id`` and ``text``. Words are lower-cased (A-Z) and
    separated by white space; a word that a query repeats counts as often.
    Returns ``query_id, rank, doc_id, score``, ties by smaller id. Documents
    that share no word with a query are no results. Null or empty texts and rows
    with a null id take no part.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    queries = queries.select(F.col("query_id").cast("long").alias("query_id"), "text").where("query_id is not null and text is not null")
    terms = stored(docs.mapInArrow(_document_terms, "term long, documents long, words long")
                   .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")), "terms")
    # Term 0 stands for the corpus: how many documents it has and how many words.
    corpus = terms.where("term = 0").first()
    if corpus is None or not corpus["words"]:
        return docs.select(F.col("doc_id").alias("query_id"), F.lit(1).alias("rank"), "doc_id", F.lit(0.0).alias("score")).limit(0)
    count, average = corpus["documents"], corpus["words"] / corpus["documents"]
    weight = F.log(1 + (count - F.col("documents") + 0.5) / (F.col("documents") + 0.5)) * F.col("times")
    asked = stored(queries.mapInArrow(_query_terms, "query_id long, term long, times long").join(terms.where("term <> 0"), "term")
                   .groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms")), "queries")
    sizes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    shards = max(int(sizes // SHARD_BYTES) + 1, 2 * docs.sparkSession.sparkContext.defaultParallelism)
    blocks = asked.count() // QUERY_BLOCK + 1
    part = lambda block, shard: (block * shards + shard).cast("int").alias("part")
    bucket = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = docs.withColumn("block", every(blocks)).select(
        part(F.col("block"), bucket("doc_id", shards)), F.col("doc_id").alias("id"), "text", F.lit(None).cast("array<struct<term:bigint,weight:double>>").alias("terms"))
    right = asked.withColumn("shard", every(shards)).select(
        part(bucket("query_id", blocks), F.col("shard")), F.col("query_id").alias("id"), F.lit(None).cast("string").alias("text"), "terms")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            split = batch.column("text").null_count
            if split:
                asked = pa.Table.from_batches([batch.slice(0, split)])
                if block:
                    block.hold(asked)
                else:
                    block = QueryBlock(asked, k)
            if block and split < len(batch):
                documents = batch.slice(split)
                block.meet(documents.column("id").to_numpy(), documents.column("text"), average)
        if block:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in block.best()], ["query_id", "doc_id", "score"])

    # Queries come first in every part, so that only they are held.
    found = (left.unionAll(right).repartitionById(shards * blocks, "part").sortWithinPartitions(F.col("text").isNotNull())
             .select("id", "text", "terms").mapInArrow(answer, "query_id long, doc_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


class QueryBlock:
    """Weighted queries and the ``k`` best documents that each has met."""

    def __init__(self, asked: pa.Table, k: int):
        self.k, self.groups = k, []
        self.hold(asked)

    def hold(self, asked: pa.Table) -> None:
        """Take in more queries; they meet only documents that come later."""
        self.groups += [QueryGroup(asked.slice(row, QUERY_GROUP), self.k) for row in range(0, len(asked), QUERY_GROUP)]

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, document ids and scores of the best documents."""
        return tuple(map(np.concatenate, zip(*(group.best() for group in self.groups))))

    def meet(self, ids: np.ndarray, texts: pa.Array, average: float) -> None:
        """Score documents for all queries and keep the best."""
        for row, owner, term, times, length in _counted(texts):
            gain = times * (K1 + 1) / (times + K1 * (1 - B + B * length[owner] / average))
            for group in self.groups:
                group.meet(ids[row:row + len(length)], owner, term, gain)


class QueryGroup:
    """Queries of a block that are scored together, as inverted lists."""

    def __init__(self, asked: pa.Table, k: int):
        lists = pa.concat_arrays(asked.column("terms").chunks)
        self.ids, self.k = asked.column("id").to_numpy(), k
        owner = np.repeat(np.arange(len(self.ids), dtype=np.int32), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        term, weight = (c.to_numpy() for c in lists.flatten().flatten())
        self.terms, place, counts = np.unique(term, return_inverse=True, return_counts=True)
        # Terms are numbered from the most to the least frequent; the first ones are dense.
        order = np.argsort(-counts, kind="stable")
        self.number = np.empty(len(order), np.int64)
        self.number[order] = np.arange(len(order))
        postings = np.argsort(self.number[place], kind="stable")
        self.first = np.append(0, np.cumsum(counts[order]))
        self.owner, self.weight = owner[postings], weight[postings]
        self.found = np.zeros((len(self.ids), k), np.int64)
        self.scores = np.zeros((len(self.ids), k))

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, rank = np.nonzero(self.scores)
        return self.ids[query], self.found[query, rank], self.scores[query, rank]

    def meet(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, gain: np.ndarray) -> None:
        """Score documents, given as the gains of their terms, and keep the best."""
        place = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[place] == term
        owner, number, gain = owner[known], self.number[place[known]], gain[known]
        weights = self._dense_weights()
        step = max(1, SCORES // len(self.ids))
        for low in range(0, len(ids), step):
            high = min(low + step, len(ids))
            a, b = np.searchsorted(owner, [low, high])
            self._keep(ids[low:high], self._all_scores(weights, high - low, owner[a:b] - low, number[a:b], gain[a:b]))

    def _dense_weights(self) -> np.ndarray:
        """One row per query and one column per dense term."""
        first = self.first[:DENSE + 1]
        weights = np.zeros((len(self.ids), len(first) - 1))
        weights[self.owner[:first[-1]], np.repeat(np.arange(len(first) - 1), np.diff(first))] = self.weight[:first[-1]]
        return weights

    def _all_scores(self, weights: np.ndarray, count: int, owner: np.ndarray, number: np.ndarray, gain: np.ndarray) -> np.ndarray:
        """One row per document and one column per query; ``weights`` has those of the dense terms."""
        common = number < DENSE
        # Full tiles add up every row in the same order, so that equal texts score the same.
        dense = np.zeros((-(-count // TILE) * TILE, weights.shape[1]))
        dense[owner[common], number[common]] = gain[common]
        scores = dense @ weights.T
        owner, number, gain = owner[~common], number[~common], gain[~common]
        postings, sizes = ranges(self.first[number], self.first[number + 1])
        np.add.at(scores.reshape(-1), np.repeat(owner * len(self.ids), sizes) + self.owner[postings], np.repeat(gain, sizes) * self.weight[postings])
        return scores[:count]

    def _keep(self, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.scores[:, -1].copy()
        new = np.flatnonzero(least == 0)
        if len(new) and len(ids) > self.k:
            least[new] = np.partition(scores[:, new], len(ids) - self.k, axis=0)[len(ids) - self.k]
        document, query = np.divmod(np.flatnonzero(scores >= np.maximum(least, np.finfo(float).tiny)), len(self.ids))
        hit, row = np.unique(query, return_inverse=True)
        row = np.append(np.repeat(np.arange(len(hit)), self.k), row)
        ids = np.append(self.found[hit], ids[document])
        scores = np.append(self.scores[hit], scores[document, query])
        order = np.lexsort((ids, -scores, row))
        best = order[np.searchsorted(row[order], np.arange(len(hit)))[:, None] + np.arange(self.k)]
        self.found[hit], self.scores[hit] = ids[best], scores[best]


def _counted(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of texts: its first row, then (text, term, times) of all distinct words, and the texts' word counts."""
    for row, _, data, offsets in text_chunks(texts):
        words, first = word_hashes(data, offsets)
        words = words.view(np.int64) | 1  # 0 is kept for the corpus
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        order = np.lexsort((words, owner))
        words, owner = words[order], owner[order]
        new = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))[:len(words)])
        yield row, owner[new], words[new], np.diff(np.append(new, len(words))), np.diff(first)


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, term, _, length in _counted(batch.column("text")):
            terms, documents = np.unique(term, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "term": np.append(terms, 0), "documents": np.append(documents, (length > 0).sum()),
                "words": np.append(np.zeros(len(terms), np.int64), length.sum())})


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("query_id").to_numpy()
        for row, owner, term, times, _ in _counted(batch.column("text")):
            yield pa.RecordBatch.from_pydict({"query_id": ids[row + owner], "term": term, "times": times})
