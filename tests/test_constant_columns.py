"""Statistics of several series where columns are constant, absent or have one value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aftershock.functions.text import number
from aftershock.operators import stats

VALUES = {
    "varied": [0.1, 0.4, 0.2, 0.9, 0.5, 0.7],
    "equal": [0.1, 0.1, 0.1, None, None, None],
    "single": [None, 0.7, None, None, None, None],
    "absent": [None] * 6,
}


@pytest.fixture(scope="module")
def series(spark):
    rows = [(key, float(i * i % 7), x, float(i)) for key, xs in VALUES.items() for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "key string, y double, x double, z double")


def test_undefined_correlations_are_null(series):
    got = {(r.key, r.x, r.y): r.corr for r in stats.correlation_matrix(series, ["key"], ["x", "y"]).collect()}
    assert -1 < got["varied", "x", "y"] < 1 and got["varied", "x", "x"] == 1
    for key in ("equal", "single", "absent"):
        assert got[key, "x", "y"] is None and got[key, "y", "x"] is None and got[key, "x", "x"] is None


def test_filled_constant_columns_give_no_model(series):
    filled = stats.mean_fill(series, ["key"], ["x"])
    coefs = stats.multiple_ols(filled, ["key"], ["x", "z"], "y")
    assert {r.key for r in coefs.filter("coef is not null").collect()} == {"varied"}
    inflation = stats.variance_inflation(filled, ["key"], ["x", "z"])
    assert {r.key for r in inflation.filter("vif is not null").collect()} == {"varied"}
    fits = {r.key: r for r in stats.fit_statistics(filled, ["key"], ["x", "z"], "y").collect()}
    assert all(r.n == 6 and r.df_resid == 3 and (r.r2 is None) == (key != "varied") for key, r in fits.items())


def test_only_plain_numbers_count(spark):
    texts = ["12.5", " -3 ", ".5", "1e3", "NaN", "Infinity", "12d", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(number(F.col("t")).alias("v")).collect()
    assert [r.v for r in got] == [12.5, -3.0, 0.5, 1000.0, None, None, None, None, None]
