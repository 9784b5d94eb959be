"""Jobs of the top-user model, each a function of (spark, data_dir).

All start from the labelled feature table written by the feature job and
read back, so the model's many passes (scaling bounds, fit iterations,
folds) read stored columns instead of recomputing joins.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.config import table_path
from forumlens.operators import evaluation as ev
from forumlens.operators import features as feat
from forumlens.operators import model as m
from forumlens.operators.newcomers import early_features
from forumlens.plans.features_jobs import compute_user_features, current_activity, posting_user_reputation
from forumlens.schemas import MODEL_FEATURES
from forumlens.sources.store import materialize, write_table

LABEL = "top_user"
FOLDS = 10
#: Users whose first post is from this day on test the newcomer forecast; earlier ones train it.
FORECAST_SINCE = "2020-01-01"


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table written and read back, the input of every model job."""
    return write_table(compute_user_features(spark, data_dir), table_path(spark, "user_features"))


def scaled_frame(features: DataFrame) -> DataFrame:
    """The six predictors min-max scaled over the given feature table, beside Id and label."""
    return m.min_max_scale(features, MODEL_FEATURES, "Id", LABEL)


def scaled_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six predictors of the model min-max scaled over all posting users."""
    return scaled_frame(stored_features(spark, data_dir))


def _coefficients_frame(spark: SparkSession, fit: m.LogitFit) -> DataFrame:
    return spark.createDataFrame(m.coefficient_rows(fit), m.COEFFICIENT_SCHEMA)


def in_sample_fit(scaled: DataFrame, intercept: bool = True) -> m.LogitFit:
    """The logistic fit on all scaled rows, with standard errors."""
    # Every iteration reads the rows again; those that do not fit in memory go to disk.
    rows = scaled.select(*MODEL_FEATURES, LABEL).persist()
    try:
        return m.fit_logit(rows, MODEL_FEATURES, LABEL, intercept)
    finally:
        rows.unpersist()


def logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wald table of the logistic fit with intercept."""
    return _coefficients_frame(spark, in_sample_fit(scaled_model_frame(spark, data_dir)))


def logit_no_intercept_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wald table of the logistic fit without intercept (the form used in the folds)."""
    scaled = scaled_model_frame(spark, data_dir)
    return _coefficients_frame(spark, in_sample_fit(scaled, intercept=False))


def logit_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihoods, pseudo R-squared and likelihood-ratio test of the fit with intercept."""
    fit = in_sample_fit(scaled_model_frame(spark, data_dir))
    row = m.fit_statistics_row(fit, len(MODEL_FEATURES))
    return spark.createDataFrame([row], m.FIT_STATISTICS_SCHEMA)


def scores_of(scaled: DataFrame, fit: m.LogitFit) -> DataFrame:
    """Id, label and fitted probability of every scaled row under ``fit``."""
    return scaled.select("Id", F.col(LABEL).cast("int").alias(LABEL), m.score(fit).alias("score"))


def top_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample probability of being a top user for every posting user."""
    scaled = scaled_model_frame(spark, data_dir)
    return scores_of(scaled, in_sample_fit(scaled))


def in_sample_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact receiver operating curve of the in-sample scores, origin included."""
    return ev.roc_curve(top_user_scores(spark, data_dir), "score", LABEL)


def in_sample_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoidal area under the in-sample curve."""
    return ev.curve_auc(ev.roc_segments(top_user_scores(spark, data_dir), "score", LABEL))


def approx_in_sample_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the in-sample curve from per-bin counts, within 0.005 of the exact one."""
    return ev.approx_auc(top_user_scores(spark, data_dir), "score", LABEL)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unshuffled folds per class, contiguous by Id, larger folds first."""
    users = posting_user_reputation(spark, data_dir)
    return ev.stratified_folds(users.select("Id", feat.label_top_users(F.col("Reputation"), feat.TOP_USER_THRESHOLD).alias(LABEL)), LABEL, FOLDS, "Id")


def folded_frame(spark: SparkSession, scaled: DataFrame) -> DataFrame:
    """The scaled rows with their stratified fold, written once and read back.

    The k concurrent fits then scan stored columns, and an executor loss
    costs a re-read rather than a recomputation of the folds.
    """
    folds = ev.stratified_folds(scaled.select("Id", LABEL), LABEL, FOLDS, "Id")
    return write_table(
        scaled.join(folds.select("Id", "fold"), "Id", "inner"),
        table_path(spark, "model_frame_with_folds"),
    )


def cross_validate(spark: SparkSession, scaled: DataFrame, intercept: bool = False):
    """Held-out scores of k stratified folds and the k fits."""
    data = folded_frame(spark, scaled)
    fits = m.fold_fits(data, MODEL_FEATURES, LABEL, FOLDS, intercept)
    coefs = m.coefficient_table(spark, fits, MODEL_FEATURES)
    return m.score_held_out(data, coefs, MODEL_FEATURES, LABEL), fits


def cross_val_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probabilities of ten stratified folds, each fold scored by a fit without intercept on the others."""
    return cross_validate(spark, scaled_model_frame(spark, data_dir), intercept=False)[0]


def cross_val_scores_with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probabilities of ten stratified folds from fits with intercept."""
    return cross_validate(spark, scaled_model_frame(spark, data_dir), intercept=True)[0]


def fold_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coefficients of each of the ten fold fits."""
    _, fits = cross_validate(spark, scaled_model_frame(spark, data_dir), intercept=False)
    rows = [(f, t, float(b)) for f, fit in enumerate(fits) for t, b in zip(fit.terms, fit.coef)]
    return spark.createDataFrame(rows, "fold int, term string, coef double")


def fold_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold of the no-intercept cross-validation: training rows, positives,
    IRLS iterations, training log-likelihood and whether a finite maximum was reached."""
    data = folded_frame(spark, scaled_model_frame(spark, data_dir))
    fits = m.fold_fits(data, MODEL_FEATURES, LABEL, FOLDS, intercept=False)
    rows = m.fold_fit_statistics(data, fits, MODEL_FEATURES, LABEL)
    return spark.createDataFrame(rows, m.FOLD_FIT_STATISTICS_SCHEMA)


def _cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_val_scores(spark, data_dir)


def fold_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact receiver operating curve of each fold's held-out scores."""
    return ev.roc_curve(_cv_scores(spark, data_dir), "score", "label", by=["fold"])


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each fold's own held-out curve."""
    return ev.curve_auc(ev.roc_segments(_cv_scores(spark, data_dir), "score", "label", by=["fold"]), by=["fold"])


def interpolated_fold_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's curve resampled at 100 evenly spaced false-positive rates."""
    seg = ev.roc_segments(_cv_scores(spark, data_dir), "score", "label", by=["fold"])
    return ev.interpolate_roc(seg, by=["fold"])


def mean_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pointwise mean of the resampled fold curves, ending at 1."""
    return ev.mean_roc(interpolated_fold_roc(spark, data_dir))


def roc_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-standard-deviation band around the mean curve, clipped to [0, 1]."""
    return ev.roc_band(interpolated_fold_roc(spark, data_dir))


def cv_summary(spark: SparkSession, cv_scores: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, tuple]:
    """Fold curves, fold areas, grid curves, mean curve and (mean_auc, std_auc) of held-out scores.

    The fold curves (a quantile pass and a windowed pass) are computed once
    and read by the area, the grid and the mean curve.
    """
    seg = materialize(ev.roc_segments(cv_scores, "score", "label", by=["fold"]))
    aucs = ev.curve_auc(seg, by=["fold"])
    grid = ev.interpolate_roc(seg, by=["fold"])
    mean = ev.mean_roc(grid)
    mean_auc = ev.mean_curve_auc(mean).first()["mean_auc"]
    std_auc = ev.fold_auc_spread(aucs).first()["std_auc"]
    return ev.curve_points(seg, by=["fold"]), aucs, grid, mean, (mean_auc, std_auc)


def cv_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the mean curve and the spread of the fold areas."""
    *_, (mean_auc, std_auc) = cv_summary(spark, _cv_scores(spark, data_dir))
    return spark.createDataFrame([(mean_auc, std_auc)], "mean_auc double, std_auc double")


def run_top_user_model(spark: SparkSession, features: DataFrame, prefix: str = "") -> DataFrame:
    """Scale, fit with intercept, score in-sample and cross-validate; write every report table.

    The in-sample branch and the cross-validation branch share only the
    stored scaled rows, so they run as concurrent Spark jobs.
    """
    scaled = write_table(scaled_frame(features), table_path(spark, prefix + "scaled_model_frame"))

    def in_sample() -> float:
        fit = in_sample_fit(scaled)
        write_table(_coefficients_frame(spark, fit), table_path(spark, prefix + "logit_coefficients"))
        stats = spark.createDataFrame([m.fit_statistics_row(fit, len(MODEL_FEATURES))], m.FIT_STATISTICS_SCHEMA)
        write_table(stats, table_path(spark, prefix + "logit_fit_statistics"))
        return ev.curve_auc(ev.roc_segments(scores_of(scaled, fit), "score", LABEL)).first()["auc"]

    def validated() -> tuple:
        cv, _ = cross_validate(spark, scaled, intercept=False)
        curves, aucs, grid, mean, summary = cv_summary(spark, cv)
        tables = [("fold_roc_curves", curves), ("fold_auc", aucs),
                  ("interpolated_fold_roc", grid), ("mean_roc", mean)]
        with ThreadPoolExecutor(max_workers=len(tables)) as writers:
            list(writers.map(lambda t: write_table(t[1], table_path(spark, prefix + t[0])), tables))
        return summary

    with ThreadPoolExecutor(max_workers=2) as pool:
        in_future, cv_future = pool.submit(in_sample), pool.submit(validated)
        in_auc, (mean_auc, std_auc) = in_future.result(), cv_future.result()
    rows = [("in_sample_auc", in_auc), ("cv_mean_auc", mean_auc), ("cv_std_auc", std_auc)]
    rows = [(k, float(v) if v is not None else math.nan) for k, v in rows]
    return spark.createDataFrame(rows, "metric string, value double")


def top_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole modelling job from the raw tables; report tables written, metrics returned."""
    return run_top_user_model(spark, stored_features(spark, data_dir))


def forecast_newcomers(features: DataFrame, since: str = FORECAST_SINCE) -> tuple[DataFrame, m.LogitFit]:
    """Scores of the users whose ``first_post`` is from ``since`` on, by a fit on all earlier ones.

    Predictors are scaled by the earlier users' bounds; one that is constant among them is an error.
    """
    start, user = F.lit(since).cast("timestamp_ntz"), F.struct("Id", "first_post").alias("user")
    scaled = materialize(m.min_max_scale(features, MODEL_FEATURES, user, LABEL, bounds=features.where(F.col("first_post") < start)))
    fit = in_sample_fit(scaled.where(F.col("user.first_post") < start))
    return scaled.where(F.col("user.first_post") >= start).select("user.Id", "user.first_post", F.col(LABEL).cast("int").alias(LABEL), m.score(fit).alias("score")), fit


def newcomer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the first 30 days of posting who becomes a top user, for users who came after the training ones.

    The coefficients are written as ``newcomer_coefficients``, the area under the test users' curve as ``newcomer_auc``.
    """
    features = materialize(early_features(*current_activity(spark, data_dir)))
    scores, fit = forecast_newcomers(features)
    scores = write_table(scores, table_path(spark, "newcomer_forecast"))
    write_table(_coefficients_frame(spark, fit), table_path(spark, "newcomer_coefficients"))
    write_table(ev.curve_auc(ev.roc_segments(scores, "score", LABEL)), table_path(spark, "newcomer_auc"))
    return scores


# --------------------------------------------------------------------------- SQL of the expected result

#: Folds: contiguous runs by Id within each class, larger runs first (what ntile gives).
STRATIFIED_FOLDS_SQL = f"""
SELECT Id, top_user, CAST(ntile({FOLDS}) OVER (PARTITION BY top_user ORDER BY Id) - 1 AS INTEGER) AS fold
FROM ({feat.USER_FEATURES_SQL})
"""

#: The six predictors min-max scaled over the whole feature table.
SCALED_MODEL_FRAME_SQL = (
    "SELECT Id, "
    + ", ".join(
        f"(CAST({c} AS DOUBLE) - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) AS {c}"
        for c in MODEL_FEATURES
    )
    + f", top_user FROM ({feat.USER_FEATURES_SQL})"
)
