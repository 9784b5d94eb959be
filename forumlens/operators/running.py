"""Running totals along a sort key without a single-task window.

A window ordered over a whole table runs in one task. Here the key is cut
into buckets at approximate quantiles (so buckets hold about equal numbers of
rows), totals are summed per bucket, the small table of bucket totals gives
each bucket its offset, and a window partitioned by bucket adds the running
part. Only the bucket split points (a few hundred numbers) reach the driver,
and the offsets table has at most ``buckets`` rows per group, small enough
for AQE to broadcast at run time.

Input rows must be unique per (group, key): callers aggregate first.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 200


def default_buckets(df: DataFrame) -> int:
    """At least one bucket per shuffle partition the session is sized for (200 at minimum),
    so each bucket's windowed sort stays a modest task as the cluster grows."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(DEFAULT_BUCKETS, partitions)


def bucket_splits(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS,
                  isolate_heavy: bool = False) -> list[float]:
    """Strictly increasing split points from approximate quantiles of ``key``.

    With ``isolate_heavy`` a value returned for two or more quantiles (one
    value holding a large share of rows) also gets a split just above it, so
    it fills a bucket of its own.
    """
    probs = [i / buckets for i in range(1, buckets)]
    raw = df.select(F.col(key).cast("double").alias("_k")).approxQuantile(
        "_k", probs, 1.0 / (4 * buckets)
    )
    values = [v for v in raw if v is not None and math.isfinite(v)]
    inner = set(values)
    if isolate_heavy:
        inner |= {math.nextafter(v, math.inf) for v in values if values.count(v) > 1}
    return [-math.inf, *sorted(v for v in inner if math.isfinite(v)), math.inf]


def running_totals(
    df: DataFrame,
    key: str,
    weights: list[str],
    by: list[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add ``<w>_before``, ``<w>_through`` and ``<w>_total`` for every weight ``w``.

    ``_before`` sums rows of the same ``by`` group with a smaller key,
    ``_through`` adds the row itself and ``_total`` covers the whole group.
    """
    by = list(by)
    buckets = buckets or default_buckets(df)
    groups = by or ["_group"]
    base = df if by else df.withColumn("_group", F.lit(0))
    bucketizer = Bucketizer(
        splits=bucket_splits(base, key, buckets),
        inputCol="_key_double",
        outputCol="_bucket",
        handleInvalid="keep",
    )
    bucketed = bucketizer.transform(base.withColumn("_key_double", F.col(key).cast("double")))
    bucketed = bucketed.drop("_key_double")

    sums = bucketed.groupBy(*groups, "_bucket").agg(
        *[F.sum(w).alias(f"{w}_bucket") for w in weights]
    )
    upto = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*groups)
    offsets = sums.select(
        *groups,
        "_bucket",
        *[(F.sum(f"{w}_bucket").over(upto) - F.col(f"{w}_bucket")).alias(f"{w}_offset") for w in weights],
        *[F.sum(f"{w}_bucket").over(whole).alias(f"{w}_total") for w in weights],
    )

    inside = Window.partitionBy(*groups, "_bucket").orderBy(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = bucketed.select(
        *bucketed.columns, *[F.sum(w).over(inside).alias(f"{w}_run") for w in weights]
    )
    joined = running.join(offsets, [*groups, "_bucket"], "inner")
    out = joined.select(
        *[c for c in bucketed.columns if c not in ("_bucket", "_group")],
        *[(F.col(f"{w}_offset") + F.col(f"{w}_run") - F.col(w)).alias(f"{w}_before") for w in weights],
        *[(F.col(f"{w}_offset") + F.col(f"{w}_run")).alias(f"{w}_through") for w in weights],
        *[F.col(f"{w}_total") for w in weights],
    )
    return out


def exact_quantiles(df: DataFrame, column: str, probs: list[float], by: list[str] = ()) -> DataFrame:
    """One row per ``by`` group (one in all without any) with column ``q<i>`` holding the ``probs[i]`` quantile of ``column``.

    Linear interpolation between order statistics at rank p·(n-1), as
    NumPy's default. Works on the table of distinct values with their counts,
    so memory follows the number of distinct values, spread over tasks; the
    values of a large group are spread likewise. Groups without a value have no row.
    """
    values = df.where(F.col(column).isNotNull())
    freq = values.groupBy(*by, F.col(column).alias("v")).agg(F.count("*").alias("n"))
    run = running_totals(freq, "v", ["n"], by)
    picks = []
    for i, p in enumerate(probs):
        rank = F.lit(p) * (F.col("n_total") - 1)
        for side, r in (("lo", F.floor(rank)), ("hi", F.ceil(rank))):
            hit = (F.col("n_before") <= r) & (r < F.col("n_through"))
            picks.append(F.max(F.when(hit, F.col("v"))).alias(f"_{side}{i}"))
        picks.append(F.max(rank - F.floor(rank)).alias(f"_frac{i}"))
    row = run.groupBy(*by).agg(*picks)
    return row.select(
        *by,
        *[
            (
                F.col(f"_lo{i}").cast("double")
                + F.col(f"_frac{i}") * (F.col(f"_hi{i}").cast("double") - F.col(f"_lo{i}").cast("double"))
            ).alias(f"q{i}")
            for i in range(len(probs))
        ]
    )
