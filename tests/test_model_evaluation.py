"""Curves, folds and the logistic fit, checked by hand-worked cases and brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.operators import evaluation as ev
from forumlens.operators import model as m
from forumlens.plans import model_jobs
from forumlens.schemas import MODEL_FEATURES
from tests.conftest import sf_dir

PAIRS = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]


def _scored(spark, pairs, fold=None):
    rows = [(i, s, y) if fold is None else (i, s, y, fold) for i, (s, y) in enumerate(pairs)]
    schema = "Id long, score double, label int" + ("" if fold is None else ", fold int")
    return spark.createDataFrame(rows, schema)


def brute_roc(pairs):
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    pts = [(None, 0.0, 0.0)]
    for t in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for s, y in pairs if s >= t and y == 1)
        fp = sum(1 for s, y in pairs if s >= t and y != 1)
        pts.append((t, fp / neg, tp / pos))
    return pts


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y != 1]
    won = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def test_hand_worked_curve(spark):
    df = _scored(spark, PAIRS)
    got = sorted((r.fpr, r.tpr) for r in ev.roc_curve(df).collect())
    third = 1 / 3
    want = [(0, 0), (0, third), (third, 2 * third), (third, 1), (2 * third, 1), (1, 1)]
    assert [v for p in got for v in p] == pytest.approx([v for p in want for v in p])
    assert ev.curve_auc(ev.roc_segments(df)).first()["auc"] == pytest.approx(5 / 6)


def test_hand_worked_interpolation(spark):
    seg = ev.roc_segments(_scored(spark, PAIRS, fold=0), by=["fold"])
    grid = sorted((r.i, r.tpr) for r in ev.interpolate_roc(seg, by=["fold"], points=7).collect())
    assert [t for _, t in grid] == pytest.approx([0, 0.5, 1, 1, 1, 1, 1])


def test_curves_match_brute_force_with_ties(spark):
    rnd = random.Random(7)
    pairs = [(round(rnd.random(), 1), int(rnd.random() < 0.3)) for _ in range(300)]
    df = _scored(spark, pairs)
    got = sorted(((r.threshold is None, r.threshold or 0), r.fpr, r.tpr) for r in ev.roc_curve(df).collect())
    want = sorted(((t is None, t or 0), f, p) for t, f, p in brute_roc(pairs))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[1] == pytest.approx(b[1]) and a[2] == pytest.approx(b[2])
    assert ev.curve_auc(ev.roc_segments(df)).first()["auc"] == pytest.approx(brute_auc(pairs))


def test_interpolation_matches_numpy(spark):
    rnd = random.Random(3)
    rows = []
    for fold in range(3):
        rows += [(fold, round(rnd.random(), 2), int(rnd.random() < 0.4)) for _ in range(80)]
    df = spark.createDataFrame(rows, "fold int, score double, label int")
    seg = ev.roc_segments(df, by=["fold"])
    grid = {(r.fold, r.i): r.tpr for r in ev.interpolate_roc(seg, by=["fold"]).collect()}
    mean_fpr = np.linspace(0, 1, 100)
    for fold in range(3):
        pairs = [(s, y) for f, s, y in rows if f == fold]
        pts = sorted((f, t) for _, f, t in brute_roc(pairs))
        want = np.interp(mean_fpr, [p[0] for p in pts], [p[1] for p in pts])
        want[0] = 0.0
        assert [grid[(fold, i)] for i in range(100)] == pytest.approx(list(want))


def test_folds_sizes_and_small_class(spark):
    df = spark.createDataFrame([(i * 7 + 3, 0) for i in range(23)] + [(1000 + i, 1) for i in range(10)],
                               "Id long, top_user int")
    folds = ev.stratified_folds(df, "top_user", 10)
    sizes = {(r.top_user, r.fold): r["count"] for r in folds.groupBy("top_user", "fold").count().collect()}
    assert [sizes[(0, f)] for f in range(10)] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    order = [r.fold for r in folds.where("top_user = 0").orderBy("Id").collect()]
    assert order == sorted(order)
    small = spark.createDataFrame([(i, 1) for i in range(5)] + [(100 + i, 0) for i in range(30)],
                                  "Id long, top_user int")
    with pytest.raises(Exception, match="fewer rows"):
        ev.stratified_folds(small, "top_user", 10).collect()


def test_approx_auc_within_bound(spark):
    rnd = random.Random(11)
    pairs = [(rnd.random() ** 3, int(rnd.random() < 0.05 + 0.3 * i / 5000)) for i in range(5000)]
    df = _scored(spark, pairs)
    exact = ev.curve_auc(ev.roc_segments(df)).first()["auc"]
    approx = ev.approx_auc(df).first()["auc"]
    assert abs(exact - approx) <= 0.005


def newton_logit(x, y, iters=100):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        h = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(h, x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-13:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    h = x.T @ (x * (p * (1 - p))[:, None])
    return beta, np.sqrt(np.diag(np.linalg.inv(h))), float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))


@pytest.mark.parametrize("intercept", [True, False])
def test_fit_matches_newton_solver(spark, intercept):
    scaled = model_jobs.scaled_model_frame(spark, sf_dir("sf0.01"))
    pdf = scaled.toPandas().sort_values("Id")
    x = pdf[MODEL_FEATURES].to_numpy()
    if intercept:
        x = np.column_stack([np.ones(len(x)), x])
    y = pdf["top_user"].to_numpy().astype(float)
    beta, se, ll = newton_logit(x, y)
    fit = m.fit_logit(scaled, MODEL_FEATURES, "top_user", intercept)
    assert fit.converged
    assert fit.coef == pytest.approx(list(beta), rel=1e-6, abs=1e-6)
    assert fit.std_err == pytest.approx(list(se), rel=1e-6)
    assert fit.log_likelihood == pytest.approx(ll, rel=1e-9)


def test_scaled_frame_bounds_and_constant_column(spark):
    scaled = model_jobs.scaled_model_frame(spark, sf_dir("sf0.01"))
    stats = scaled.agg(*[F.min(c) for c in MODEL_FEATURES], *[F.max(c) for c in MODEL_FEATURES]).first()
    assert list(stats)[:6] == [0.0] * 6 and list(stats)[6:] == [1.0] * 6
    flat = spark.createDataFrame([(1, 1.0, 0), (2, 1.0, 1)], "Id long, Answer_Counts double, top_user int")
    with pytest.raises(ValueError, match="Answer_Counts"):
        m.min_max_scale(flat, ["Answer_Counts"])


def test_chi2_tail_known_values():
    assert m.chi2_upper_tail(12.591587, 6) == pytest.approx(0.05, rel=1e-6)
    assert m.chi2_upper_tail(3.841459, 1) == pytest.approx(0.05, rel=1e-6)
    assert m.normal_two_sided_p(1.959964) == pytest.approx(0.05, rel=1e-5)
    assert math.isnan(m.chi2_upper_tail(float("nan"), 6))


def test_cross_validation_scores_every_row_once(spark):
    folder = sf_dir("sf0.01")
    scaled = model_jobs.scaled_model_frame(spark, folder)
    scores, fits = model_jobs.cross_validate(spark, scaled, intercept=False)
    rows = scores.collect()
    assert len(rows) == scaled.count() == len({r.Id for r in rows})
    assert all(0 <= r.score <= 1 for r in rows)
    assert len(fits) == 10 and all(f.terms == MODEL_FEATURES for f in fits)
    summary = model_jobs.cv_auc_summary(spark, folder).first()
    assert 0 <= summary.mean_auc <= 1 and summary.std_auc >= 0


def test_approx_auc_with_a_heavy_tied_score(spark):
    rnd = random.Random(5)
    # Half the rows share one score; positives are rare, as for top users.
    pairs = [(0.01, int(rnd.random() < 0.01)) for _ in range(3000)]
    pairs += [(rnd.random(), int(rnd.random() < 0.03)) for _ in range(3000)]
    df = _scored(spark, pairs)
    exact = ev.curve_auc(ev.roc_segments(df)).first()["auc"]
    assert exact == pytest.approx(brute_auc(pairs))
    assert abs(ev.approx_auc(df).first()["auc"] - exact) <= 0.005


def test_fold_fit_statistics_match_newton_solver(spark):
    folder = sf_dir("sf0.01")
    stats = {r.fold: r for r in model_jobs.fold_fit_statistics(spark, folder).collect()}
    data = model_jobs.folded_frame(spark, model_jobs.scaled_model_frame(spark, folder)).toPandas()
    assert sorted(stats) == list(range(10))
    for f, row in stats.items():
        train = data[data.fold != f]
        assert row.train_rows == len(train) and row.train_positives == int(train.top_user.sum())
        if row.converged:
            _, _, ll = newton_logit(train[MODEL_FEATURES].to_numpy(), train.top_user.to_numpy().astype(float))
            assert row.log_likelihood == pytest.approx(ll, rel=1e-6)


@pytest.mark.parametrize("intercept", [False, True])
def test_held_out_scores_match_newton_solver(spark, intercept):
    folder = sf_dir("sf0.01")
    scaled = model_jobs.scaled_model_frame(spark, folder)
    scores, fits = model_jobs.cross_validate(spark, scaled, intercept=intercept)
    got = {r.Id: (r.fold, r.score) for r in scores.collect()}
    data = model_jobs.folded_frame(spark, scaled).toPandas()
    checked = 0
    for f, fit in enumerate(fits):
        if not fit.converged:
            continue
        train, test = data[data.fold != f], data[data.fold == f]

        def design(frame):
            x = frame[MODEL_FEATURES].to_numpy()
            return np.column_stack([np.ones(len(x)), x]) if intercept else x

        beta, _, _ = newton_logit(design(train), train.top_user.to_numpy().astype(float))
        want = 1 / (1 + np.exp(-design(test) @ beta))
        for i, p in zip(test.Id, want):
            assert got[i][0] == f
            assert got[i][1] == pytest.approx(p, rel=1e-6, abs=1e-9)
        checked += 1
    assert checked >= 5


def test_cross_validation_summaries_match_numpy(spark):
    folder = sf_dir("sf0.01")
    scaled = model_jobs.scaled_model_frame(spark, folder)
    scores, _ = model_jobs.cross_validate(spark, scaled)
    curves, aucs, grid, mean, (mean_auc, std_auc) = model_jobs.cv_summary(spark, scores)
    rows = scores.collect()
    mean_fpr = np.linspace(0, 1, 100)
    tprs, fold_aucs = [], []
    for f in range(10):
        pairs = [(r.score, r.label) for r in rows if r.fold == f]
        pts = sorted((fp, tp) for _, fp, tp in brute_roc(pairs))
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        tpr = np.interp(mean_fpr, xs, ys)
        tpr[0] = 0.0
        tprs.append(tpr)
        fold_aucs.append(float(np.sum(np.diff(xs) * (np.array(ys[1:]) + np.array(ys[:-1])) / 2)))
    want_mean = np.mean(tprs, axis=0)
    want_mean[-1] = 1.0
    want_std = np.std(tprs, axis=0)
    got_aucs = {r.fold: r.auc for r in aucs.collect()}
    assert [got_aucs[f] for f in range(10)] == pytest.approx(fold_aucs)
    got_mean = {r.i: r.mean_tpr for r in mean.collect()}
    assert [got_mean[i] for i in range(100)] == pytest.approx(list(want_mean))
    band = {r.i: r for r in ev.roc_band(grid).collect()}
    assert [band[i].std_tpr for i in range(100)] == pytest.approx(list(want_std), abs=1e-12)
    assert [band[i].upper for i in range(100)] == pytest.approx(list(np.minimum(want_mean + want_std, 1)))
    assert [band[i].lower for i in range(100)] == pytest.approx(list(np.maximum(want_mean - want_std, 0)))
    assert mean_auc == pytest.approx(float(np.sum(np.diff(mean_fpr) * (want_mean[1:] + want_mean[:-1]) / 2)))
    assert std_auc == pytest.approx(float(np.std(fold_aucs)))
    distinct_scores = sum(len({r.score for r in rows if r.fold == f}) for f in range(10))
    assert curves.count() == distinct_scores + 10


def test_fit_statistics_match_newton_solver(spark):
    folder = sf_dir("sf0.01")
    row = model_jobs.logit_fit_statistics(spark, folder).first()
    pdf = model_jobs.scaled_model_frame(spark, folder).toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[MODEL_FEATURES].to_numpy()])
    y = pdf.top_user.to_numpy().astype(float)
    _, _, ll = newton_logit(x, y)
    n, n1 = len(y), int(y.sum())
    ll0 = n1 * math.log(n1 / n) + (n - n1) * math.log((n - n1) / n)
    assert (row.n, row.df_model, row.df_resid, row.converged) == (n, 6, n - 7, True)
    assert row.log_likelihood == pytest.approx(ll, rel=1e-9)
    assert row.null_log_likelihood == pytest.approx(ll0, rel=1e-12)
    assert row.pseudo_r2 == pytest.approx(1 - ll / ll0, rel=1e-8)
    assert row.llr == pytest.approx(2 * (ll - ll0), rel=1e-8)
    assert row.llr_p_value == pytest.approx(m.chi2_upper_tail(2 * (ll - ll0), 6), rel=1e-6)
    coefs = {r.term: r for r in model_jobs.logit_coefficients(spark, folder).collect()}
    for r in coefs.values():
        assert r.z == pytest.approx(r.coef / r.std_err)
        assert r.ci_low == pytest.approx(r.coef - 1.959964 * r.std_err)
        assert r.p_value == pytest.approx(math.erfc(abs(r.z) / math.sqrt(2)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_folds_and_scaled_frame_match_sql(spark, scale):
    from tests.conftest import assert_frames_match, duck_query

    folder = sf_dir(scale)
    assert_frames_match(model_jobs.stratified_folds(spark, folder),
                        duck_query(model_jobs.STRATIFIED_FOLDS_SQL, folder), key=["Id"])
    assert_frames_match(model_jobs.scaled_model_frame(spark, folder),
                        duck_query(model_jobs.SCALED_MODEL_FRAME_SQL, folder), key=["Id"])
