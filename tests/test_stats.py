"""Statistics against closed forms and NumPy (made-up values)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aftershock.functions.distributions import betainc, f_upper_p, t_quantile, t_two_sided_p
from aftershock.operators import stats


def small(spark, xs, ys, key="a"):
    rows = [(key, i, float(x), None if y is None else float(y)) for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows, "k string, i int, x double, y double")


X, Y = [1, 2, 3, 4, 5], [2, 4, 5, 4, 5]


def test_distributions():
    assert t_two_sided_p(2.121320, 3) == pytest.approx(0.124027, abs=1e-6)
    assert t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-6)
    assert f_upper_p(4.5, 1, 3) == pytest.approx(0.124027, abs=1e-6)
    assert betainc(2, 3, 0.4) == pytest.approx(0.5248)


def test_simple_fit_worked_case(spark):
    fit = stats.simple_fit(stats.simple_moments(small(spark, X, Y), ["k"], "x", ["y"])).collect()[0]
    assert fit.slope == pytest.approx(0.6) and fit.intercept == pytest.approx(2.2)
    assert fit.slope_se == pytest.approx(0.282843, abs=1e-6) and fit.t == pytest.approx(2.121320, abs=1e-6)
    assert fit.p == pytest.approx(0.124027, abs=1e-6) and fit.r == pytest.approx(0.774597, abs=1e-6)
    assert fit.r2 == pytest.approx(0.6)


def test_simple_fit_null_for_constant_predictor_or_too_few_rows(spark):
    const = stats.simple_fit(stats.simple_moments(small(spark, [3, 3, 3, 3], [1, 2, 3, 4]), ["k"], "x", ["y"]))
    assert const.collect()[0].slope is None
    two = stats.simple_fit(stats.simple_moments(small(spark, [1, 2], [1, 2]), ["k"], "x", ["y"]))
    assert two.collect()[0].slope is None


def test_coefficients_band_and_fitted_values(spark):
    df = small(spark, X, Y)
    fit = stats.simple_fit(stats.simple_moments(df, ["k"], "x", ["y"]))
    coefs = {r.term: r for r in stats.simple_coefficients(fit, ["k"], "x").collect()}
    assert coefs["x"].p_value == pytest.approx(0.124027, abs=1e-6)
    assert coefs["x"].ci_low == pytest.approx(0.6 - 3.182446 * 0.282843, abs=1e-5)
    band = stats.regression_band(fit, ["k"]).orderBy("point").collect()
    assert len(band) == 100 and band[0].x == 1 and band[-1].x == 5
    assert band[0].fit == pytest.approx(2.8) and band[0].lower < 2.8 < band[0].upper
    resid = stats.fitted_values(df, fit, ["k"], "x", "y", "i")
    assert sum(r.residual for r in resid.collect()) == pytest.approx(0.0, abs=1e-9)
    diag = stats.residual_diagnostics(resid, df, ["k"], "i", "x").collect()[0]
    assert diag.durbin_watson == pytest.approx(2.016667, abs=1e-6)
    e = np.array([r.residual for r in resid.orderBy("i").collect()])
    c = e - e.mean()
    assert diag.skew == pytest.approx((c ** 3).mean() / (c ** 2).mean() ** 1.5)
    xtx = np.array([[5, 15], [15, 55]], dtype=float)
    assert diag.cond_no == pytest.approx(np.sqrt(np.linalg.cond(xtx)))


def test_fit_statistics_and_vif_worked_case(spark):
    df = small(spark, X, Y)
    fs = stats.fit_statistics(df, ["k"], ["x"], "y").collect()[0]
    assert fs.r2 == pytest.approx(0.6) and fs.adj_r2 == pytest.approx(0.466667, abs=1e-6)
    assert fs.f == pytest.approx(4.5) and fs.df_resid == 3
    vif = {r.column: r.vif for r in stats.variance_inflation(df, ["k"], ["x", "y"]).collect()}
    assert vif["x"] == pytest.approx(2.5) and vif["y"] == pytest.approx(2.5)


def test_multiple_ols_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n, k = 40, 3
    xs = rng.normal(size=(n, k)) * [1.0, 100.0, 0.01]
    y = 2.0 + xs @ np.array([0.5, -0.02, 30.0]) + rng.normal(size=n)
    rows = [("a", *map(float, xs[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, x0 double, x1 double, x2 double, y double")
    got = {r.term: r for r in stats.multiple_ols(df, ["k"], ["x0", "x1", "x2"], "y").collect()}
    design = np.column_stack([np.ones(n), xs])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    s2 = resid @ resid / (n - k - 1)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(design.T @ design)))
    for i, term in enumerate(["const", "x0", "x1", "x2"]):
        assert got[term].coef == pytest.approx(beta[i], rel=1e-7)
        assert got[term].std_err == pytest.approx(se[i], rel=1e-6)
    fs = stats.fit_statistics(df, ["k"], ["x0", "x1", "x2"], "y").collect()[0]
    sst = ((y - y.mean()) ** 2).sum()
    assert fs.r2 == pytest.approx(1 - (resid @ resid) / sst, rel=1e-9)
    ll = -n / 2 * (np.log(2 * np.pi) + np.log(resid @ resid / n) + 1)
    assert fs.log_lik == pytest.approx(ll) and fs.aic == pytest.approx(2 * (k + 1) - 2 * ll)


def test_collinear_design_gives_nulls(spark):
    rows = [("a", float(i), 2.0 * i, float(i % 3)) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, x0 double, x1 double, y double")
    assert all(r.coef is None for r in stats.multiple_ols(df, ["k"], ["x0", "x1"], "y").collect())
    assert all(r.vif is None for r in stats.variance_inflation(df, ["k"], ["x0", "x1", "y"]).collect())


def test_vif_matches_numpy_and_is_at_least_one(spark):
    rng = np.random.default_rng(3)
    m = rng.normal(size=(30, 4))
    m[:, 3] += m[:, 0]
    rows = [("a", *map(float, r)) for r in m]
    df = spark.createDataFrame(rows, "k string, a double, b double, c double, d double")
    got = {r.column: r.vif for r in stats.variance_inflation(df, ["k"], ["a", "b", "c", "d"]).collect()}
    want = np.diag(np.linalg.inv(np.corrcoef(m, rowvar=False)))
    assert [got[c] for c in "abcd"] == pytest.approx(list(want)) and min(got.values()) >= 1


def test_correlation_matrix_pairs(spark):
    df = small(spark, X + [9], Y + [None])
    rows = {(r.x, r.y): r for r in stats.correlation_matrix(df, ["k"], ["x", "y"]).collect()}
    assert len(rows) == 4 and rows[("x", "y")].n == 5 and rows[("x", "y")].corr == pytest.approx(0.774597, abs=1e-6)
    assert rows[("y", "x")].corr == rows[("x", "y")].corr and rows[("x", "x")].corr == 1.0
    assert rows[("x", "x")].n == 6
    rounded = {(r.x, r.y): r.corr for r in stats.correlation_matrix(df, ["k"], ["x", "y"], digits=2).collect()}
    assert rounded[("x", "y")] == 0.77


def test_minmax_scale(spark):
    rows = [("a", 1, 2.0), ("a", 2, 4.0), ("a", 3, 6.0), ("b", 1, 5.0), ("b", 2, 5.0), ("b", 3, 5.0)]
    df = spark.createDataFrame(rows, "k string, i int, v double")
    got = {(r.k, r.i): r.s for r in stats.minmax_scale(df, ["k"], {"v": "s"}).collect()}
    assert [got[("a", i)] for i in (1, 2, 3)] == [0.0, 0.5, 1.0]
    assert all(got[("b", i)] is None for i in (1, 2, 3))


def test_bootstrap_band_brackets_the_line_and_repeats(spark):
    rng = np.random.default_rng(1)
    xs = np.arange(20.0)
    ys = 1 + 0.5 * xs + rng.normal(size=20)
    df = small(spark, xs, ys)
    a = stats.bootstrap_band(df, ["k"], "x", "y", "i", replicates=200).orderBy("point").collect()
    b = stats.bootstrap_band(df, ["k"], "x", "y", "i", replicates=200).orderBy("point").collect()
    assert len(a) == 100 and len(b) == 100
    for ra, rb in zip(a, b):
        assert ra.point == rb.point
        assert (ra.x, ra.fit, ra.lower, ra.upper) == pytest.approx((rb.x, rb.fit, rb.lower, rb.upper), rel=1e-9)
        assert ra.lower <= ra.fit + 1e-9 and ra.fit <= ra.upper + 1e-9


def test_omnibus_matches_published_sample(spark):
    """62 cholesterol readings with skewness 1.02 and kurtosis 4.58, worked through in D'Agostino, Belanger
    and D'Agostino (1990): normal scores 3.14 and 2.21."""
    row = spark.range(1).select(stats.omnibus(F.lit(1.02), F.lit(4.58), F.lit(62)).alias("k2"),
                                stats.omnibus(F.lit(0.0), F.lit(4.58), F.lit(62)).alias("kurtosis"),
                                stats.omnibus(F.lit(1.0), F.lit(3.0), F.lit(7)).alias("few")).first()
    assert row.kurtosis == pytest.approx(2.21 ** 2, abs=0.03)
    assert row.k2 == pytest.approx(3.14 ** 2 + 2.21 ** 2, abs=0.06) and row.few is None


def test_models_with_several_predictors(spark):
    rng = np.random.default_rng(3)
    rows, truth = [], {}
    for key in range(300):
        n = int(rng.integers(5, 40))
        x = rng.normal(size=(n, 3))
        if key % 50 == 0:
            x[:, 2] = x[:, 0] + x[:, 1]
        y = x @ [1.0, -2.0, 0.5] + 3 + rng.normal(size=n)
        truth[key] = x, y
        rows += [(key, i, float(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "k long, date int, y double, a double, b double, c double")
    table = stats.multiple_ols(df, ["k"], ["a", "b", "c"], "y")
    found = {(r.k, r.term): r for r in table.collect()}
    resid = {(r.k, r.date): r for r in stats.model_residuals(df, table, ["k"], ["a", "b", "c"], "y", "date").collect()}
    cond = {r.k: r.cond_no for r in stats.condition_numbers(df, ["k"], ["a", "b", "c"]).collect()}
    for key, (x, y) in truth.items():
        design = np.column_stack([np.ones(len(y)), x])
        if key % 50 == 0:
            assert found[key, "a"].coef is None and resid[key, 0].fitted is None and cond[key] is None
            continue
        coef = np.linalg.solve(design.T @ design, design.T @ y)
        left = y - design @ coef
        s2 = left @ left / (len(y) - 4)
        error = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * s2)
        assert [found[key, t].coef for t in ("const", "a", "b", "c")] == pytest.approx(coef.tolist(), rel=1e-7, abs=1e-9)
        assert [found[key, t].std_err for t in ("const", "a", "b", "c")] == pytest.approx(error.tolist(), rel=1e-7)
        assert [resid[key, i].residual for i in range(len(y))] == pytest.approx(left.tolist(), rel=1e-7, abs=1e-9)
        assert cond[key] == pytest.approx(np.linalg.cond(design), rel=1e-6)
