"""Properties: fused and separate aggregates agree, results survive repartitioning,
curves and folds behave on random input, and batch plans stay in the JVM."""

from __future__ import annotations

import re
from functools import reduce

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forumlens.operators import evaluation as ev
from forumlens.operators import features as feat
from forumlens.plans import features_jobs, votes_jobs
from forumlens.sources.tables import read_table
from tests.conftest import sf_dir

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def test_fused_aggregates_equal_separate_ones(spark):
    folder = sf_dir("odd")
    activity = feat.post_activity(read_table(spark, folder, "posts"))
    reputation = feat.user_reputation(read_table(spark, folder, "users"))
    parts = [
        feat.answer_counts(activity),
        feat.question_counts(activity),
        feat.average_op_reputation(activity, reputation),
        feat.average_response_time(activity),
        feat.average_post_length(activity),
        feat.average_math_ratio(activity),
    ]
    separate = reduce(lambda a, b: a.join(b, "OwnerUserId", "full"), parts)
    fused = feat.merged_user_aggregates(activity, reputation)
    cols = ["OwnerUserId", *feat.AGGREGATE_COLUMNS]
    a = {r.OwnerUserId: r for r in separate.select(*cols).collect()}
    b = {r.OwnerUserId: r for r in fused.select(*cols).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in cols[1:]:
            x, y = a[k][c], b[k][c]
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-12), (k, c, x, y)


def test_results_survive_repartitioning(spark, tmp_path):
    folder = sf_dir("sf0.01")
    for name in ["posts", "users", "votes"]:
        read_table(spark, folder, name).repartition(13).write.parquet(str(tmp_path / f"{name}.parquet"))
    shuffled = str(tmp_path)
    a = features_jobs.compute_user_features(spark, folder)
    b = features_jobs.compute_user_features(spark, shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    x = votes_jobs.vote_lag_counts(spark, folder)
    y = votes_jobs.vote_lag_counts(spark, shuffled)
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


scores = st.lists(
    st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0]), st.integers(0, 1)),
    min_size=4, max_size=60,
).filter(lambda xs: 0 < sum(y for _, y in xs) < len(xs))


@SETTINGS
@given(scores)
def test_area_equals_rank_statistic_and_curve_is_monotone(spark, pairs):
    df = spark.createDataFrame([(i, s, y) for i, (s, y) in enumerate(pairs)], "Id long, score double, label int")
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    rank = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert ev.curve_auc(ev.roc_segments(df)).first()["auc"] == pytest.approx(rank)
    curve = sorted(ev.roc_curve(df).collect(), key=lambda r: (r.threshold is not None, -(r.threshold or 0)))
    assert curve[0].threshold is None and (curve[0].fpr, curve[0].tpr) == (0.0, 0.0)
    for a, b in zip(curve, curve[1:]):
        assert b.fpr >= a.fpr and b.tpr >= a.tpr
    assert (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)


@SETTINGS
@given(st.integers(10, 80), st.integers(10, 40), st.integers(2, 10))
def test_folds_are_balanced_and_contiguous(spark, n0, n1, k):
    rows = [(i * 3 + 1, 0) for i in range(n0)] + [(10_000 + i * 7, 1) for i in range(n1)]
    folds = ev.stratified_folds(spark.createDataFrame(rows, "Id long, top_user int"), "top_user", k).collect()
    for label, n in ((0, n0), (1, n1)):
        mine = sorted((r.Id, r.fold) for r in folds if r.top_user == label)
        sizes = [sum(1 for _, f in mine if f == j) for j in range(k)]
        assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
        assert sizes == sorted(sizes, reverse=True)
        assert [f for _, f in mine] == sorted(f for _, f in mine)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


#: The partition keys of a physical Window node: "Window [exprs], [partition keys], [order]".
WINDOW_KEYS = re.compile(r"Window \[.*\], \[([^\[\]]*)\], \[([^\[\]]*)\]\s*$")


def test_batch_plans_have_no_python_and_no_global_windows(spark):
    folder = sf_dir("sf0.01")
    plans = [
        features_jobs.compute_user_features(spark, folder),
        votes_jobs.vote_lag_counts(spark, folder),
        votes_jobs.answer_upvote_lags(spark, folder),
    ]
    scored = spark.createDataFrame([(i, (i % 17) / 17.0, i % 3 == 0 and 1 or 0) for i in range(200)],
                                   "Id long, score double, label int")
    plans.append(ev.roc_curve(scored))
    for df in plans:
        text = _plan(df)
        assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
        for line in text.splitlines():
            if "Window [" not in line:
                continue
            keys = WINDOW_KEYS.search(line)
            # Without a partition key a window may only run over the per-bucket totals.
            assert (keys is not None and keys.group(1).strip()) or "_bucket#" in line, line


@SETTINGS
@given(st.lists(st.integers(-10**6, 10**6), min_size=1, max_size=80),
       st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_exact_quantiles_equal_numpy(spark, values, probs):
    import numpy as np

    from forumlens.operators.running import exact_quantiles

    df = spark.createDataFrame([(float(v),) for v in values], "r double")
    row = exact_quantiles(df, "r", probs).first()
    want = np.percentile(values, [100 * p for p in probs])
    assert [row[f"q{i}"] for i in range(len(probs))] == pytest.approx(list(want), rel=1e-9, abs=1e-6)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-2**40, 2**40), st.integers(0, 9)),
                min_size=1, max_size=80, unique_by=lambda t: (t[0], t[1])))
def test_running_totals_equal_brute_force(spark, rows):
    from forumlens.operators.running import running_totals

    df = spark.createDataFrame(rows, "g int, k long, w long")
    for r in running_totals(df, "k", ["w"], by=["g"], buckets=8).collect():
        before = sum(w for g, k, w in rows if g == r.g and k < r.k)
        assert (r.w_before, r.w_through) == (before, before + r.w)
        assert r.w_total == sum(w for g, _, w in rows if g == r.g)


def _python_metrics(body: str):
    import regex

    for fragment in ["<", "p>", ">", "\n", '"']:
        body = body.replace(fragment, "")
    words = len(regex.findall(r"[\p{L}\p{N}_]+", body))
    inside, open_at = 0, None
    for i, ch in enumerate(body):
        if ch == "$":
            if open_at is None:
                open_at = i
            else:
                inside += i - open_at - 1
                open_at = None
    return words, (inside / words if words else None)


TRICKY = list("ab Z09_ $<>p/\"\n&;") + ["é", "α", "²", "漢", "́", "ß"]


@SETTINGS
@given(st.lists(st.text(alphabet=TRICKY, max_size=60), min_size=1, max_size=12))
def test_body_metrics_equal_python_reading(spark, bodies):
    from pyspark.sql import functions as F

    from forumlens.functions.text import body_metrics, clean_decoded_body

    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, Body string")
    got = {r.i: (r.PostLength, r.MathRatio)
           for r in df.select("i", *body_metrics(clean_decoded_body(F.col("Body")))).collect()}
    for i, body in enumerate(bodies):
        words, ratio = _python_metrics(body)
        assert got[i][0] == words, body
        assert (got[i][1] is None and ratio is None) or got[i][1] == pytest.approx(ratio), body


ENTITY_PIECES = ["&amp;", "&lt;", "&gt;", "&quot;", "&apos;", "&#65;", "&#x3B1;", "&#x1F600;",
                 "a", " ", "lt;", "#", ";", "x", "é"]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(ENTITY_PIECES), max_size=12).map("".join), min_size=1, max_size=10))
def test_entity_decoding_equals_xml_parser(spark, texts):
    import xml.etree.ElementTree as ET

    from pyspark.sql import functions as F

    from forumlens.functions.xml import decode_entities

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", decode_entities(F.col("t")).alias("d")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == ET.fromstring(f'<r v="{text}"/>').attrib["v"], text


reputations = st.lists(st.one_of(st.just(1), st.integers(1, 50_000)), min_size=1, max_size=120)
