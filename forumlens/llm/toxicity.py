"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its words and word beginnings, hashed to buckets.
Besides a weight per term the model has a short vector per term, and the dot
product of two vectors is the weight of the pair. So an insult can count for
more beside a mention of a group, which no sum of single weights expresses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.labelled import training_sample
from forumlens.llm.storage import stored
from forumlens.llm.words import mixed, powers, prefix_hash, text_chunks, word_bounds, _WORD_CODES

#: Labelled documents used for training, terms kept in the model and length of a term's vector.
TRAINING_ROWS = 12_000
TERMS = 1_500
FACTORS = 6
#: Standard deviations by which a term's share of toxic documents must depart from the overall share.
LEAST_DEPARTURE = 3.5
_BUCKET_BITS = 24
#: Lengths in bytes of the word beginnings that are terms too; they catch inflected forms.
_BEGINNINGS = (4, 6)


@dataclass(frozen=True)
class FactorizationMachine:
    """Terms (sorted buckets), bias, a weight per term and a vector per term."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """Probabilities for rows of 0/1 term indicators."""
        crossed = present @ self.vectors
        pairs = 0.5 * ((crossed ** 2).sum(1) - present @ (self.vectors ** 2).sum(1))
        return 1 / (1 + np.exp(-np.clip(self.bias + present @ self.weights + pairs, -30, 30)))


def toxicity_score(text: Column, model: FactorizationMachine) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic; null and empty texts score the model's bias."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for rows, buckets in _terms(texts):
            place = np.searchsorted(model.terms, buckets)
            place[place == len(model.terms)] = 0
            known = model.terms[place] == buckets if len(model.terms) else np.zeros(len(buckets), bool)
            owner = np.repeat(np.arange(len(rows)), rows)
            present = np.zeros((len(rows), len(model.terms)), np.float32)
            present[owner[known], place[known]] = 1
            scores.append(model.probabilities(present))
        return pa.array(np.concatenate(scores) if scores else np.empty(0), pa.float64())

    return score(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Learn from ``labels.toxic`` of up to ``TRAINING_ROWS`` documents that are not held out.

    Without any usable label the model has no terms and gives every text the
    same low score.
    """
    @F.arrow_udf("array<int>")
    def terms(texts: pa.Array) -> pa.Array:
        found = [part for rows, buckets in _terms(texts) for part in np.split(buckets, np.cumsum(rows)[:-1])]
        return pa.array(found, pa.list_(pa.int32()))

    sample = stored(training_sample(docs, labels, "toxic", TRAINING_ROWS).select(terms("text").alias("terms"), "label"), "terms")
    rows, share = sample.agg(F.count("*"), F.avg("label")).first()
    # Terms whose share of toxic documents departs most from the overall share, in standard deviations.
    share = share or 0.0
    departure = F.abs(F.sum("label") - F.count("*") * share) / (F.sqrt(F.count("*") * share * (1 - share)) + 0.5)
    chosen = [row.term for row in sample.select(F.explode("terms").alias("term"), "label").groupBy("term")
              .agg(F.count("*").alias("documents"), departure.alias("departure"))
              .where((F.col("documents") > 1) & (F.col("departure") >= LEAST_DEPARTURE))
              .orderBy(F.desc("departure"), "term").limit(TERMS).collect()]
    chosen = np.sort(np.array(chosen, np.int64))
    # Of each document only the chosen terms reach the driver.
    known = sample.select(F.array_intersect("terms", F.lit(chosen.tolist()).cast("array<int>")).alias("terms"), "label").toArrow()
    present = np.zeros((rows, len(chosen)), np.float32)
    lists = known.column("terms").combine_chunks()
    if rows:
        owner = np.repeat(np.arange(rows), lists.value_lengths().to_numpy())
        present[owner, np.searchsorted(chosen, lists.flatten().to_numpy(zero_copy_only=False))] = 1
    return _train(chosen, present, known.column("label").to_numpy().astype(np.float64))


def _terms(texts: pa.Array | pa.ChunkedArray):
    """Per run of texts: how many distinct terms each has, and the terms' buckets, text by text."""
    for _, _, data, offsets in text_chunks(texts):
        starts, ends, first = word_bounds(data, offsets)
        sums, inverse = prefix_hash(data, _WORD_CODES), powers(len(data) + 1)[1]
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        found = []
        for length in (len(data), *_BEGINNINGS):
            stops = np.minimum(ends, starts + length)
            whole = mixed((sums[stops] - sums[starts]) * inverse[starts] + np.uint64(min(length, 99)))
            used = slice(None) if length == len(data) else ends - starts > length
            found.append((owner[used] << _BUCKET_BITS) | (whole[used] >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64))
        found = np.unique(np.concatenate(found))
        yield (np.bincount(found >> _BUCKET_BITS, minlength=len(offsets) - 1), found & ((1 << _BUCKET_BITS) - 1))


def _train(terms: np.ndarray, present: np.ndarray, truth: np.ndarray, steps: int = 400) -> FactorizationMachine:
    """Minimise the logistic loss with Adam over the whole sample; weights are shrunk towards 0."""
    share = (truth.sum() + 1) / (len(truth) + 10)
    bias = np.array([np.log(share / (1 - share))])
    weights = np.zeros(len(terms))
    vectors = np.random.default_rng(0).normal(0, 0.02, (len(terms), FACTORS))
    parts = [bias, weights, vectors]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1 if len(truth) and len(terms) else 1):
        model = FactorizationMachine(terms, float(bias[0]), weights.astype(np.float32), vectors.astype(np.float32))
        error = (model.probabilities(present) - truth).astype(np.float32) / len(truth)
        crossed = present @ model.vectors
        pull = present.T @ error
        gradients = [error.sum(keepdims=True), pull + 3e-5 * weights,
                     present.T @ (error[:, None] * crossed) - pull[:, None] * vectors + 3e-4 * vectors]
        for part, gradient, mean, square in zip(parts, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            part -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine(terms, float(bias[0]), weights.astype(np.float32), vectors.astype(np.float32))
