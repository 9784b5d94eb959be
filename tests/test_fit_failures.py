"""What model fits do when the data allow no estimate, and when the input itself is broken."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from forumlens.operators.model import fit_coefficients, fit_logit


@pytest.mark.parametrize("intercept", [True, False])
def test_separated_classes_do_not_converge(spark, intercept):
    # Made-up scores: every positive row lies above every other one, so the best coefficient is infinite.
    rows = spark.createDataFrame([((i - 20) / 10, int(i >= 20)) for i in range(40)], "x double, top_user int")
    fit = fit_logit(rows, ["x"], intercept=intercept)
    assert not fit.converged
    assert (fit.n, fit.positives) == (40, 20)


@pytest.mark.parametrize("fit", [fit_coefficients, fit_logit])
def test_a_broken_input_stops_the_fit(spark, fit):
    rows = spark.range(50).select((F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 2).cast("int").alias("top_user"))
    broken = rows.withColumn("x", F.when(F.col("x") == 3, F.raise_error(F.lit("unreadable row"))).otherwise(F.col("x")).cast("double"))
    with pytest.raises(Exception, match="unreadable row"):
        fit(broken, ["x"], "top_user")
    assert math.isfinite(fit(rows, ["x"], "top_user").coef[0])
