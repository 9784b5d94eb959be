"""Receiver operating curves, their areas, stratified folds and the cross-validated mean curve.

Curves are exact: one point per distinct score. Positives and negatives are
counted per distinct score (map-side), and the running counts that turn them
into rates come from :func:`running_totals`, so no step orders a whole table
in one task. Each point also carries its predecessor, which makes the area a
plain aggregation and the grid resampling a bounded explode, with no global
``lag`` or ``lead``.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.operators.running import bucket_splits, running_totals

#: Points of the common false-positive-rate grid.
GRID_POINTS = 100


def _rate(count: Column, total: Column) -> Column:
    return F.try_divide(count.cast("double"), total.cast("double"))


def roc_segments(scored: DataFrame, score: str = "score", label: str = "label",
                 by: list[str] = ()) -> DataFrame:
    """One row per distinct score: threshold, fpr, tpr and the previous point's fpr, tpr.

    The previous point is the next higher score's, or the origin for the top
    score, which ``is_top`` marks.
    """
    by = list(by)
    is_pos = (F.col(label) == 1).cast("bigint")
    per = scored.where(F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")
    )
    run = running_totals(per, score, ["pos", "neg"], by=by)
    return run.select(
        *by,
        F.col(score).alias("threshold"),
        _rate(F.col("neg_total") - F.col("neg_before"), F.col("neg_total")).alias("fpr"),
        _rate(F.col("pos_total") - F.col("pos_before"), F.col("pos_total")).alias("tpr"),
        _rate(F.col("neg_total") - F.col("neg_through"), F.col("neg_total")).alias("fpr_prev"),
        _rate(F.col("pos_total") - F.col("pos_through"), F.col("pos_total")).alias("tpr_prev"),
        ((F.col("pos_through") == F.col("pos_total")) & (F.col("neg_through") == F.col("neg_total"))).alias("is_top"),
    )


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label",
              by: list[str] = ()) -> DataFrame:
    """The curve points: the origin (NULL threshold) and one point per distinct score.

    The top score's row also emits the origin, so the curve is one pass.
    """
    return curve_points(roc_segments(scored, score, label, by), by)


def curve_points(seg: DataFrame, by: list[str] = ()) -> DataFrame:
    """Curve points (origin included) from the segments of :func:`roc_segments`."""
    by = list(by)
    point = F.struct(F.col("threshold"), F.col("fpr"), F.col("tpr"))
    origin = F.struct(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    points = F.when(F.col("is_top"), F.array(origin, point)).otherwise(F.array(point))
    return seg.select(*by, F.explode(points).alias("p")).select(*by, "p.threshold", "p.fpr", "p.tpr")


def curve_auc(segments: DataFrame, by: list[str] = ()) -> DataFrame:
    """Trapezoidal area under the curve, from each point and its predecessor."""
    area = (F.col("fpr") - F.col("fpr_prev")) * (F.col("tpr") + F.col("tpr_prev")) / 2
    return segments.groupBy(*by).agg(F.sum(area).alias("auc"))


def stratified_folds(df: DataFrame, label: str, k: int = 10, order_by: str = "Id") -> DataFrame:
    """Fold 0..k-1 for every row: contiguous runs by ``order_by`` within each label.

    Run sizes differ by at most one, larger runs first. A class with fewer
    than ``k`` rows stops the job with an error.
    """
    ones = df.select(order_by, label, F.lit(1).cast("bigint").alias("one"))
    run = running_totals(ones, order_by, ["one"], by=[label])
    n = F.col("one_total")
    rank = F.col("one_before")
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    fold = F.when(rank < big, F.floor(rank / (q + 1))).otherwise(r + F.floor((rank - big) / q))
    checked = F.when(
        n < k,
        F.raise_error(F.concat(F.lit(f"a class of {label} has fewer rows than the {k} folds"))),
    ).otherwise(fold)
    return run.select(order_by, label, checked.cast("int").alias("fold"))


def interpolate_roc(segments: DataFrame, by: list[str] = ("fold",),
                    points: int = GRID_POINTS) -> DataFrame:
    """Each curve resampled at fpr = i/(points-1) by linear interpolation.

    A grid value g takes the segment from the last point with fpr <= g to the
    next point; g = 1 gives 1 and the first grid value is then set to 0.
    """
    by = list(by)
    last = points - 1
    lo = F.greatest(F.floor(F.col("fpr_prev") * last).cast("int"), F.lit(0))
    hi = F.least(F.ceil(F.col("fpr") * last).cast("int"), F.lit(last - 1))
    steps = segments.where(F.col("fpr") > F.col("fpr_prev")).select(
        *by, "fpr_prev", "tpr_prev", "fpr", "tpr", F.explode(F.sequence(lo, hi)).alias("i")
    )
    g = F.col("i") / F.lit(float(last))
    inside = steps.where((g >= F.col("fpr_prev")) & (g < F.col("fpr")))
    slope = (F.col("tpr") - F.col("tpr_prev")) / (F.col("fpr") - F.col("fpr_prev"))
    interior = inside.select(
        *by, F.col("i").cast("int").alias("i"), (F.col("tpr_prev") + (g - F.col("fpr_prev")) * slope).alias("tpr")
    )
    ends = segments.select(*by).distinct().select(*by, F.lit(last).alias("i"), F.lit(1.0).alias("tpr"))
    grid = interior.unionByName(ends)
    return grid.select(
        *by,
        "i",
        (F.col("i") / F.lit(float(last))).alias("fpr"),
        F.when(F.col("i") == 0, F.lit(0.0)).otherwise(F.col("tpr")).alias("tpr"),
    )


def mean_roc(grid: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Pointwise mean over curves; the last grid point is set to 1."""
    last = points - 1
    return grid.groupBy("i").agg(F.avg("tpr").alias("mean_tpr")).select(
        F.col("i").cast("int").alias("i"),
        (F.col("i") / F.lit(float(last))).alias("fpr"),
        F.when(F.col("i") == last, F.lit(1.0)).otherwise(F.col("mean_tpr")).alias("mean_tpr"),
    )


def roc_band(grid: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Mean curve plus and minus one population standard deviation, clipped to [0, 1]."""
    last = points - 1
    stats = grid.groupBy("i").agg(F.avg("tpr").alias("m"), F.stddev_pop("tpr").alias("std_tpr"))
    mean = F.when(F.col("i") == last, F.lit(1.0)).otherwise(F.col("m"))
    return stats.select(
        F.col("i").cast("int").alias("i"),
        (F.col("i") / F.lit(float(last))).alias("fpr"),
        "std_tpr",
        F.greatest(mean - F.col("std_tpr"), F.lit(0.0)).alias("lower"),
        F.least(mean + F.col("std_tpr"), F.lit(1.0)).alias("upper"),
    )


def mean_curve_auc(mean: DataFrame) -> DataFrame:
    """Trapezoidal area under the (grid-sized) mean curve."""
    w = Window.orderBy("i")
    prev = mean.select(
        "fpr", "mean_tpr",
        F.lag("fpr").over(w).alias("fpr_prev"),
        F.lag("mean_tpr").over(w).alias("tpr_prev"),
    )
    area = (F.col("fpr") - F.col("fpr_prev")) * (F.col("mean_tpr") + F.col("tpr_prev")) / 2
    return prev.agg(F.sum(area).alias("mean_auc"))


def fold_auc_spread(fold_aucs: DataFrame) -> DataFrame:
    """Population standard deviation of the fold areas."""
    return fold_aucs.agg(F.stddev_pop("auc").alias("std_auc"))


def approx_auc(scored: DataFrame, score: str = "score", label: str = "label",
               bins: int = 2000) -> DataFrame:
    """Area under the curve from per-bin class counts at approximate score quantiles.

    A positive and a negative in the same bin count one half, so the error is
    at most half the largest share of negatives that one bin holds besides a
    single repeated score (equal scores are ties in the exact area too). Bins
    come from quantiles with rank error 1/(4·bins), and a score that fills
    whole quantile steps gets its own bin, so that share is about 1.5/bins
    and the error stays near 1/bins, well within 0.005 at the default. Runs
    one sketch pass and one small aggregation, whatever the number of
    distinct scores.
    """
    splits = bucket_splits(scored, score, bins, isolate_heavy=True)
    b = Bucketizer(splits=splits, inputCol="_s", outputCol="_bin", handleInvalid="keep").transform(
        scored.select(F.col(score).cast("double").alias("_s"), F.col(label).alias("_y"))
    )
    is_pos = (F.col("_y") == 1).cast("bigint")
    # Each bin acts as one tied score of the exact formula; the table has at most `bins` rows.
    per = b.groupBy("_bin").agg(F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg"))
    run = running_totals(per, "_bin", ["pos", "neg"], buckets=16)
    won = F.col("pos") * (F.col("neg_before") + F.col("neg") / 2)
    return run.agg(
        F.try_divide(F.sum(won).cast("double"),
                     (F.first("pos_total") * F.first("neg_total")).cast("double")).alias("auc")
    )
