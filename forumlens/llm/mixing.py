"""Sampling rates that mix a corpus to target shares of tokens by source, language and topic.

Iterative proportional fitting rakes the token mass of every combination of
values to one set of shares after another until all hold. The result is a factor
per value; a document is sampled with the product of its factors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.storage import stored

#: Power by which natural shares are flattened where no target is given: 1 keeps them, 0 makes them equal.
TEMPER = 0.8
#: Share of all tokens that the sample has.
KEPT = 0.7
#: Relative error of a share that is good enough. Where the targets of several dimensions exclude each other, no rates
#: reach it; raking ends once a round over all dimensions takes less than this part off the largest error.
TOLERANCE = 0.002
LEAST_PROGRESS = 0.02
#: Factor of values that give all their tokens, whatever the other factors.
_ALL = 1e9

#: Terms that tell a text's topic; the first match counts, and a text without any is prose.
TOPIC_TERMS = {
    "licences": ["icensed under", "opyright", "ll rights reserved"],
    "configuration": ["token =", "password", "secret"],
    "tables": [" | "],
    "contacts": ["@"],
}


def topic(text: Column) -> Column:
    """A coarse topic by the terms a text contains; null for a null text."""
    found = F.when(text.isNull(), F.lit(None).cast("string"))
    for name, terms in TOPIC_TERMS.items():
        found = found.when(reduce(Column.__or__, [text.contains(t) for t in terms]), name)
    return found.otherwise("prose")


def sampling_rates(docs: DataFrame, dimensions: list[str], tokens: Column, targets: dict[str, DataFrame] | None = None,
                   kept: float = KEPT, temper: float = TEMPER, rate_col: str = "probability", error_col: str | None = None) -> DataFrame:
    """``docs`` with the column ``rate_col``, the rate at which to sample each row.

    Sampled rows hold about ``kept`` of all tokens, shared out over the values
    of every dimension as ``targets`` says: per dimension a table ``value, share``
    with one row per value. A dimension without a table gets its natural shares
    to the power ``temper``. Values without a share are never sampled. No rate
    exceeds 1, so a value with too few tokens for its share gives all it has,
    and the others make up for the rest in proportion to their shares.

    With ``error_col`` given, that column tells how far the shares are from
    their targets: the largest relative error, at these rates, of the tokens of
    the row's values. It is near 0 unless targets cannot be met together.

    Null is a value like any other, and null ``tokens`` count 0. An existing
    column of that name is replaced; an empty table stays empty.
    """
    keys = [f"__key{i}" for i in range(len(dimensions))]
    # A prefix tells null from an empty value and makes every key joinable.
    own = {k: F.coalesce(F.concat(F.lit("="), F.col(f"`{d}`").cast("string")), F.lit("")) for k, d in zip(keys, dimensions)}
    docs = docs.drop(rate_col)
    cells = stored(docs.select(*(c.alias(k) for k, c in own.items()), F.coalesce(tokens, F.lit(0)).cast("double").alias("tokens"))
                   .groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "cells")
    wanted = kept * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    factors = {}
    for key, dimension in zip(keys, dimensions):
        shares = cells.groupBy(key).agg(F.sum("tokens").alias("natural"))
        if targets and dimension in targets:
            given = targets[dimension].select(F.coalesce(F.concat(F.lit("="), F.col("value").cast("string")), F.lit("")).alias(key), "share")
            shares = shares.join(given, key, "left").fillna(0.0, ["share"])
        else:
            shares = shares.withColumn("share", F.pow("natural", F.lit(temper)))
        shares = stored(shares, "shares")
        scale = _common_scale(shares, wanted)
        full = F.col("share") * scale >= F.col("natural")
        factors[key] = stored(shares.select(
            key, "natural", (F.col("share") * scale).alias("target"), (full & (F.col("share") > 0)).alias("full"),
            F.when(full & (F.col("share") > 0), _ALL).otherwise(kept).alias(f"{key}_factor"), F.lit(0.0).alias("error")), "factors")
    rate = reduce(Column.__mul__, [F.col(f"{k}_factor") for k in keys])

    def masses(key: str) -> DataFrame:
        """Tokens that the rates so far take of each value."""
        joined = reduce(lambda table, k: table.join(factors[k].select(k, f"{k}_factor"), k), keys, cells)
        return joined.groupBy(key).agg(F.sum(F.col("tokens") * F.least(F.lit(1.0), rate)).alias("mass"))

    before = float("inf")
    while True:
        worst = 0.0
        for key in keys:
            change = F.when(F.col("full") | (F.col("mass") == 0), 1.0).otherwise(F.col("target") / F.col("mass"))
            factors[key] = stored(factors[key].join(masses(key), key).select(
                key, "natural", "target", "full", (F.col(f"{key}_factor") * change).alias(f"{key}_factor"),
                F.when(F.col("target") == 0, 0.0).otherwise(F.abs(change - 1)).alias("error")), "factors")
            worst = max(worst, factors[key].agg(F.max("error")).first()[0] or 0.0)
        if worst < TOLERANCE or worst > (1 - LEAST_PROGRESS) * before:
            break
        before = worst
    rated = docs.withColumns(own)
    errors = []
    for key in keys:
        final = factors[key].select(key, f"{key}_factor")
        if error_col:
            missed = F.when(F.col("target") > 0, F.abs(F.col("mass") / F.col("target") - 1)).otherwise(0.0)
            final = factors[key].join(masses(key), key).select(key, f"{key}_factor", missed.alias(f"{key}_error"))
            errors.append(F.col(f"{key}_error"))
        rated = rated.join(final, key, "left")
    added = [F.least(F.lit(1.0), rate).alias(rate_col)] + ([F.array_max(F.array(*errors)).alias(error_col)] if error_col else [])
    return rated.select(*(F.col(f"`{c}`") for c in docs.columns if c != error_col), *added)


def _common_scale(shares: DataFrame, wanted: float) -> float:
    """The number by which to multiply every ``share`` so that the values, none giving more than ``natural``, give ``wanted``."""
    scale = 0.0
    while True:
        short = F.col("share") * scale > F.col("natural")
        row = shares.agg(F.sum(F.when(short, F.col("natural"))).alias("given"), F.sum(F.when(~short, F.col("share"))).alias("open")).first()
        after = (wanted - (row["given"] or 0.0)) / row["open"] if row["open"] else scale
        # Each step finds further values that give all they have, or is the last.
        if after <= scale * (1 + 1e-9):
            return scale
        scale = after


def sampled(key: Column, probability: Column, seed: int = 0) -> Column:
    """Whether the row with this key is in the sample; the same rows are in every run."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40) < probability
