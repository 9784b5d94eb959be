"""Quality scores from histogram gradient-boosted trees over document statistics.

Every text becomes a short vector of statistics (lengths, character classes,
repetition). The trees are stored as flat arrays, so a whole batch of documents
walks down a tree level with a few array look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.labelled import training_sample
from forumlens.llm.words import text_chunks, word_hashes

#: Labelled documents used for training.
TRAINING_ROWS = 20_000
TREES = 80
DEPTH = 4
BINS = 64
_RATE = 0.15

#: Character classes whose share of a text is a statistic.
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t",
    "line": b"\n",
    "stop": b".",
    "comma": b",",
    "emphasis": b"!?",
    "bar": b"|",
    "mark": b"#$%&*@^~_=+<>{}[]\\/",
    "other_ascii": b"\"'`()-:;",
    "non_ascii": bytes(range(128, 256)),
}
_CLASS_OF = np.full(256, len(_CLASSES), np.int64)
for _number, _characters in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_characters)] = _number


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: per tree and inner node a statistic and a cut, per leaf a value."""

    bias: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        total = np.full(len(statistics), self.bias)
        rows = np.arange(len(statistics))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(statistics), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (statistics[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Probability from 0 to 1 that ``text`` is of good quality; null and empty texts have all-zero statistics."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(document_statistics(texts)), pa.float64())

    return score(text)


def fit_quality(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Learn from ``labels.quality`` of up to ``TRAINING_ROWS`` documents that are not held out.

    Without any usable label every text gets the same neutral score.
    """
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(document_statistics(texts)), pa.list_(pa.float64()))

    sample = training_sample(docs, labels, "quality", TRAINING_ROWS).select(statistics("text").alias("statistics"), "label").toArrow()
    values = sample.column("statistics").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return _boost(values.reshape(len(sample), -1) if len(sample) else np.zeros((0, 0)), sample.column("label").to_numpy().astype(np.float64))


def document_statistics(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of statistics per text."""
    kinds = len(_CLASSES) + 1
    parts = [np.zeros((0, kinds + 8))]
    for _, _, data, offsets in text_chunks(texts):
        n = len(offsets) - 1
        length = np.diff(offsets)
        owner = np.repeat(np.arange(n), length)
        characters = np.bincount(owner * kinds + _CLASS_OF[data], minlength=n * kinds).reshape(n, kinds)
        words, first = word_hashes(data, offsets)
        count = np.diff(first)
        word_owner = np.repeat(np.arange(n), count)
        order = np.lexsort((words, word_owner))
        new = np.ones(len(words), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (np.diff(word_owner[order]) > 0)
        run = np.diff(np.append(np.flatnonzero(new), len(words)))
        run_owner = word_owner[order][new]
        distinct = np.bincount(run_owner, minlength=n)
        squares = np.bincount(run_owner, run.astype(np.float64) ** 2, minlength=n)
        once = np.bincount(run_owner, run == 1, minlength=n)
        letters = np.maximum(length, 1)[:, None]
        any_words = np.maximum(count, 1)
        lines = characters[:, list(_CLASSES).index("line")] + 1
        parts.append(np.column_stack([
            characters / letters,
            np.log1p(length), np.log1p(count), length / any_words, count / lines,
            distinct / any_words, squares / any_words ** 2, once / any_words, distinct / np.sqrt(any_words),
        ]))
    return np.concatenate(parts)


def _boost(statistics: np.ndarray, truth: np.ndarray) -> BoostedTrees:
    """Fit trees one after another to the gradient of the logistic loss, splitting at histogram bins."""
    inner = 2 ** DEPTH - 1
    features, cuts = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaves = np.zeros((TREES, inner + 1))
    share = (truth.sum() + 1) / (len(truth) + 2)
    bias = float(np.log(share / (1 - share)))
    if not len(truth):
        return BoostedTrees(bias, features, cuts, leaves)
    width = statistics.shape[1]
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in statistics.T]
    binned = np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, statistics.T)])
    slots = binned + np.arange(width) * BINS
    total = np.full(len(truth), bias)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = truth - p, p * (1 - p)
        node = np.zeros(len(truth), np.int64)
        for level in range(DEPTH):
            base = 2 ** level - 1
            flat = ((node - base)[:, None] * width * BINS + slots).ravel()
            shape = (2 ** level, width, BINS)
            g, h, n = (np.bincount(flat, np.repeat(w, width), minlength=np.prod(shape)).reshape(shape).cumsum(2)
                       for w in (slope, bend, np.ones(len(truth))))
            all_g, all_h, all_n = g[..., -1:], h[..., -1:], n[..., -1:]
            gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
            gain[(n < 5) | (all_n - n < 5)] = 0
            best = gain.reshape(2 ** level, -1).argmax(1)
            for k, split in enumerate(best):
                feature, cut = divmod(int(split), BINS)
                if gain[k, feature, cut] > 1e-6 and cut < len(edges[feature]):
                    features[tree, base + k], cuts[tree, base + k] = feature, edges[feature][cut]
            node = 2 * node + 1 + (statistics[np.arange(len(truth)), features[tree, node]] > cuts[tree, node])
        leaf = node - inner
        leaves[tree] = _RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += leaves[tree, leaf]
    return BoostedTrees(bias, features, cuts, leaves)
