"""The top-user model: min-max scaling, logistic regression with Wald inference, cross-validation.

Fits use MLlib's ``GeneralizedLinearRegression`` (binomial family, logit link,
no penalty), which solves by iteratively reweighted least squares with one
distributed aggregation per iteration. One more aggregation evaluates the
information matrix and the log-likelihood exactly at the estimate; only the
7 × 7 matrix and a few sums reach the driver, where NumPy inverts it.
"""

from __future__ import annotations

import math
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.schemas import MODEL_FEATURES

#: Two-sided 95% quantile of the standard normal.
Z_95 = 1.959964
MAX_ITER = 100
TOLERANCE = 1e-10


# --------------------------------------------------------------------------- scaling


def min_max_scale(df: DataFrame, columns: list[str] = MODEL_FEATURES, key: str | Column = "Id",
                  label: str = "top_user", bounds: DataFrame | None = None) -> DataFrame:
    """(x - min) / (max - min) per column over the whole table; a constant column is an error.

    With ``bounds`` given, minimum and maximum are those of its rows, and values
    may leave [0, 1]. They are one aggregation whose 2·k scalars come back to the driver.
    """
    stats = (df if bounds is None else bounds).agg(
        *[F.min(c).cast("double").alias(f"min_{c}") for c in columns],
        *[F.max(c).cast("double").alias(f"max_{c}") for c in columns],
    ).first()
    scaled = []
    for c in columns:
        lo, hi = stats[f"min_{c}"], stats[f"max_{c}"]
        if lo is None or hi is None or hi == lo:
            raise ValueError(f"column {c} is constant over the table and cannot be min-max scaled")
        scaled.append(((F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return df.select(key, *scaled, label)


# --------------------------------------------------------------------------- fitting


@dataclass
class LogitFit:
    terms: list[str]
    coef: list[float]
    std_err: list[float] = field(default_factory=list)
    n: int = 0
    positives: int = 0
    log_likelihood: float = float("nan")
    converged: bool = False
    intercept: bool = True
    iterations: int = 0

    def linear_predictor(self, columns: list[str]) -> Column:
        """intercept + Σ coefficient · column, with the estimates as literals."""
        eta = F.lit(0.0)
        for term, b in zip(self.terms, self.coef):
            eta = eta + (F.lit(b) if term == "Intercept" else F.lit(b) * F.col(term))
        return eta


def probability(eta: Column) -> Column:
    """The logistic function of a linear predictor."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def _glr(columns: list[str], label: str, intercept: bool) -> GeneralizedLinearRegression:
    return GeneralizedLinearRegression(
        family="binomial",
        link="logit",
        fitIntercept=intercept,
        regParam=0.0,
        maxIter=MAX_ITER,
        tol=TOLERANCE,
        labelCol=label,
        featuresCol="_features",
    )


def fit_coefficients(df: DataFrame, columns: list[str], label: str, intercept: bool = True) -> LogitFit:
    """Maximum-likelihood coefficients only (no inference pass); terms put the intercept first."""
    data = VectorAssembler(inputCols=columns, outputCol="_features").transform(
        df.select(*columns, F.col(label).cast("double").alias(label))
    )
    terms = (["Intercept"] if intercept else []) + list(columns)
    try:
        model = _glr(columns, label, intercept).fit(data)
    except Exception as error:
        # Only a singular system means that the classes are separated; anything else is a failure.
        if not re.search("singular|not positive definite", str(error), re.IGNORECASE):
            raise
        return LogitFit(terms, [float("nan")] * len(terms), intercept=intercept)
    coef = ([float(model.intercept)] if intercept else []) + [float(x) for x in model.coefficients]
    iterations = model.summary.numIterations
    ok = iterations < MAX_ITER and all(math.isfinite(x) for x in coef)
    return LogitFit(terms, coef, converged=ok, intercept=intercept, iterations=int(iterations))


def _information(df: DataFrame, fit: LogitFit, columns: list[str], label: str):
    """Sum of p(1-p)·x·x' and the log-likelihood at the estimate, in one aggregation."""
    xs = ([F.lit(1.0)] if fit.intercept else []) + [F.col(c).cast("double") for c in columns]
    eta = fit.linear_predictor(columns)
    frame = df.select(*[x.alias(f"_x{i}") for i, x in enumerate(xs)],
                      eta.alias("_eta"), F.col(label).cast("double").alias("_y"))
    p = probability(F.col("_eta"))
    w = p * (1 - p)
    k = len(xs)
    cells = [(a, b) for a in range(k) for b in range(a, k)]
    softplus = F.greatest(F.col("_eta"), F.lit(0.0)) + F.log1p(F.exp(-F.abs(F.col("_eta"))))
    row = frame.agg(
        *[F.sum(w * F.col(f"_x{a}") * F.col(f"_x{b}")).alias(f"h{a}_{b}") for a, b in cells],
        F.sum(F.col("_y") * F.col("_eta") - softplus).alias("ll"),
        F.count("*").alias("n"),
        F.sum("_y").alias("pos"),
    ).first()
    h = np.zeros((k, k))
    for a, b in cells:
        h[a, b] = h[b, a] = row[f"h{a}_{b}"]
    return h, row["ll"], int(row["n"]), int(row["pos"] or 0)


def fit_logit(df: DataFrame, columns: list[str] = MODEL_FEATURES, label: str = "top_user",
              intercept: bool = True) -> LogitFit:
    """Unpenalised logistic regression with standard errors from the information matrix."""
    fit = fit_coefficients(df, columns, label, intercept)
    if not all(math.isfinite(x) for x in fit.coef):
        counts = df.agg(F.count("*").alias("n"), F.sum(F.col(label)).alias("pos")).first()
        fit.n, fit.positives = int(counts["n"]), int(counts["pos"] or 0)
        fit.std_err = [float("nan")] * len(fit.terms)
        return fit
    h, ll, n, pos = _information(df, fit, columns, label)
    fit.n, fit.positives, fit.log_likelihood = n, pos, ll
    try:
        cov = np.linalg.inv(h)
        fit.std_err = [float(math.sqrt(v)) if v > 0 else float("nan") for v in np.diag(cov)]
    except np.linalg.LinAlgError:
        fit.std_err = [float("nan")] * len(fit.terms)
        fit.converged = False
    return fit


# --------------------------------------------------------------------------- reports


def normal_two_sided_p(z: float) -> float:
    """Two-sided tail probability of a standard normal statistic."""
    return math.erfc(abs(z) / math.sqrt(2.0)) if math.isfinite(z) else float("nan")


def chi2_upper_tail(x: float, df: int) -> float:
    """P(X > x) for a chi-square variable with ``df`` degrees of freedom."""
    if not math.isfinite(x):
        return float("nan")
    if x <= 0:
        return 1.0
    return _gamma_q(df / 2.0, x / 2.0)


def _gamma_q(s: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(s, x) by series or continued fraction."""
    if x < s + 1:
        term = total = 1.0 / s
        a = s
        for _ in range(10_000):
            a += 1
            term *= x / a
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + s * math.log(x) - math.lgamma(s)))
    tiny = 1e-300
    b = x + 1 - s
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - s)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        step = d * c
        h *= step
        if abs(step - 1) < 1e-16:
            break
    return math.exp(-x + s * math.log(x) - math.lgamma(s)) * h


def coefficient_rows(fit: LogitFit) -> list[tuple]:
    """Wald table rows: term, estimate, standard error, z, p-value and 95% interval."""
    rows = []
    for term, b, se in zip(fit.terms, fit.coef, fit.std_err or [float("nan")] * len(fit.terms)):
        z = b / se if se and math.isfinite(se) and se > 0 else float("nan")
        rows.append((term, b, se, z, normal_two_sided_p(z), b - Z_95 * se, b + Z_95 * se))
    return rows


COEFFICIENT_SCHEMA = (
    "term string, coef double, std_err double, z double, p_value double, ci_low double, ci_high double"
)
FIT_STATISTICS_SCHEMA = (
    "n bigint, df_model int, df_resid bigint, log_likelihood double, null_log_likelihood double, "
    "pseudo_r2 double, llr double, llr_p_value double, converged boolean"
)


def fit_statistics_row(fit: LogitFit, predictors: int) -> tuple:
    """n, degrees of freedom, likelihoods, pseudo R-squared and likelihood-ratio test of a fit."""
    n, n1 = fit.n, fit.positives
    n0 = n - n1
    ll0 = (n1 * math.log(n1 / n) if n1 else 0.0) + (n0 * math.log(n0 / n) if n0 else 0.0)
    ll = fit.log_likelihood if fit.converged else float("nan")
    llr = 2 * (ll - ll0)
    r2 = 1 - ll / ll0 if ll0 != 0 else float("nan")
    df_resid = n - predictors - (1 if fit.intercept else 0)
    return (n, predictors, df_resid, ll, ll0, r2, llr, chi2_upper_tail(llr, predictors), fit.converged)


def score(fit: LogitFit, columns: list[str] = MODEL_FEATURES) -> Column:
    """Probability of the positive class under ``fit``, as an expression on the predictor columns."""
    return probability(fit.linear_predictor(columns))


# --------------------------------------------------------------------------- cross-validation


def fold_fits(data: DataFrame, columns: list[str], label: str, k: int, intercept: bool) -> list[LogitFit]:
    """One fit per fold on the other folds' rows; the k fits run as concurrent Spark jobs."""
    # Every iteration of every fit reads the rows again; those that do not fit in memory go to disk.
    rows = data.select("fold", *columns, label).persist()

    def one(f: int) -> LogitFit:
        return fit_coefficients(rows.where(F.col("fold") != f), columns, label, intercept)

    try:
        with ThreadPoolExecutor(max_workers=k) as pool:
            return list(pool.map(one, range(k)))
    finally:
        rows.unpersist()


def coefficient_table(spark, fits: list[LogitFit], columns: list[str]) -> DataFrame:
    """The k fitted coefficient vectors as a k-row table keyed by fold."""
    rows = []
    for f, fit in enumerate(fits):
        values = dict(zip(fit.terms, fit.coef))
        rows.append((f, float(values.get("Intercept", 0.0)), *[float(values[c]) for c in columns]))
    schema = "fold int, b_Intercept double, " + ", ".join(f"b_{c} double" for c in columns)
    return spark.createDataFrame(rows, schema)


def score_held_out(data: DataFrame, coefs: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Scores every row with its own fold's coefficients (a k-row table joined on fold)."""
    joined = data.join(coefs, "fold", "inner")
    eta = F.col("b_Intercept")
    for c in columns:
        eta = eta + F.col(f"b_{c}") * F.col(c)
    return joined.select(
        "Id", "fold", F.col(label).cast("int").alias("label"), probability(eta).alias("score")
    )


FOLD_FIT_STATISTICS_SCHEMA = (
    "fold int, train_rows bigint, train_positives bigint, iterations int, "
    "log_likelihood double, converged boolean"
)


def fold_fit_statistics(data: DataFrame, fits: list[LogitFit], columns: list[str], label: str) -> list[tuple]:
    """Training-set size, positives, iterations, log-likelihood and convergence of each fold fit.

    One aggregation: every row evaluates the log-likelihood under all k
    coefficient vectors (literal expressions), summed per fold; the training
    value of fit f is the sum over the other folds.
    """
    def log_lik(fit: LogitFit) -> Column:
        eta = fit.linear_predictor(columns)
        softplus = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))
        return F.col(label).cast("double") * eta - softplus

    k = len(fits)
    per_fold = data.groupBy("fold").agg(
        F.count("*").alias("n"),
        F.sum(F.col(label).cast("long")).alias("pos"),
        *[F.sum(log_lik(fit)).alias(f"ll{f}") for f, fit in enumerate(fits)],
    ).collect()
    by_fold = {r["fold"]: r for r in per_fold}
    total_n = sum(r["n"] for r in per_fold)
    total_pos = sum(r["pos"] or 0 for r in per_fold)
    rows = []
    for f, fit in enumerate(fits):
        own = by_fold.get(f)
        ll = sum(r[f"ll{f}"] for g, r in by_fold.items() if g != f)
        rows.append((
            f,
            total_n - (own["n"] if own else 0),
            total_pos - ((own["pos"] or 0) if own else 0),
            fit.iterations,
            float(ll) if fit.converged else float("nan"),
            fit.converged,
        ))
    assert len(rows) == k
    return rows
