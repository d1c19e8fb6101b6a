"""Study queries against a brute-force NumPy version over the collected panel."""

import math

import numpy as np
import pandas as pd
import pytest

from aftershock.functions.distributions import t_two_sided_p
from aftershock.plans import studies
from aftershock.plans.panel import kept_panel


@pytest.fixture(scope="module", params=["sf001", "odd"])
def panel(request, spark):
    source = request.getfixturevalue(request.param)
    return source, kept_panel(spark, source).toPandas()


def filled(pdf: pd.DataFrame, cols, zero=("cases",)):
    out = pdf.copy()
    for z in zero:
        out[z] = out[z].astype(float).fillna(0.0)
    for c in cols:
        out[c] = out[c].astype(float).fillna(out.groupby("jurisdiction")[c].transform("mean"))
    return out


def close(a, b, rel=1e-7):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def test_public_safety_study_matches_numpy(spark, panel):
    source, pdf = panel
    got = {(r.jurisdiction, r.response): r for r in studies.run_public_safety_study(spark, source).collect()}
    data = filled(pdf, ["arrest_count", "shooting_count"])
    for (j, resp), row in got.items():
        g = data[data.jurisdiction == j]
        x, y = g["cases"].to_numpy(float), g[resp].to_numpy(float)
        assert row.n == len(g)
        assert row.filled == int(pdf[pdf.jurisdiction == j][resp].isna().sum()) * int(g[resp].notna().all())
        if len(g) <= 2 or np.ptp(x) == 0 or np.isnan(y).all():
            assert row.slope is None
            continue
        b, a = np.polyfit(x, y, 1)
        resid = y - (a + b * x)
        s2 = resid @ resid / (len(x) - 2)
        se = math.sqrt(s2 / ((x - x.mean()) ** 2).sum())
        assert close(row.slope, b, 1e-6) and close(row.intercept, a, 1e-6) and close(row.slope_se, se, 1e-6)
        assert close(row.p, float(t_two_sided_p(b / se, len(x) - 2)), 1e-5)


def test_multiple_ols_and_vif_match_numpy(spark, panel):
    source, pdf = panel
    data = filled(pdf, studies.VIF_COLUMNS, zero=())
    coefs = {(r.jurisdiction, r.term): r.coef for r in studies.run_multiple_ols(spark, source).collect()}
    vifs = {(r.jurisdiction, r.column): r.vif for r in studies.run_variance_inflation(spark, source).collect()}
    for j, g in data.groupby("jurisdiction"):
        xs = g[studies.ANXIETY_PREDICTORS].to_numpy(float)
        y = g[studies.ANXIETY_RESPONSE].to_numpy(float)
        design = np.column_stack([np.ones(len(g)), xs])
        usable = len(g) - 6 > 0 and np.isfinite(design).all() and np.isfinite(y).all() \
            and np.linalg.matrix_rank(design) == design.shape[1]
        if not usable:
            assert all(coefs[(j, t)] is None for t in ["const", *studies.ANXIETY_PREDICTORS])
        else:
            beta, *_ = np.linalg.lstsq(design, y, rcond=None)
            for i, t in enumerate(["const", *studies.ANXIETY_PREDICTORS]):
                assert close(coefs[(j, t)], beta[i], 1e-5)
        m = g[studies.VIF_COLUMNS].to_numpy(float)
        if np.isfinite(m).all() and (np.ptp(m, axis=0) > 0).all():
            corr = np.corrcoef(m, rowvar=False)
            if np.linalg.matrix_rank(corr) == corr.shape[0]:
                want = np.diag(np.linalg.inv(corr))
                for i, c in enumerate(studies.VIF_COLUMNS):
                    assert close(vifs[(j, c)], want[i], 1e-5)


def test_correlation_matrix_matches_pandas(spark, panel):
    source, pdf = panel
    got = {(r.jurisdiction, r.x, r.y): r for r in studies.run_correlation_matrix(spark, source).collect()}
    cols = ["cases", "chip_enrollees", "medicaid_enrollees", "homeless", "employed", "arrest_count",
            "shooting_count"]
    for j, g in pdf.groupby("jurisdiction"):
        for a in cols:
            for b in cols:
                both = pd.DataFrame({"a": g[a].astype(float), "b": g[b].astype(float)}).dropna()
                row = got[(j, a, b)]
                assert row.n == len(both)
                if len(both) >= 2 and both["a"].std() > 0 and both["b"].std() > 0:
                    assert close(row.corr, float(np.corrcoef(both["a"], both["b"])[0, 1]), 1e-9)
                else:
                    assert row.corr is None


def test_fitted_lines_match_polynomial_fits(spark, sf001):
    """The lines of sheltered adults on cumulative cases against NumPy's."""
    lines = studies.run_study_fitted_lines(spark, sf001).toPandas()
    assert (lines.groupby(["jurisdiction", "study", "response"]).size() == 100).all() and lines.study.nunique() == 6
    clean = studies.epidemic_daily_clean(spark.read.parquet(f"{sf001}/epidemic_daily.parquet"), districts=False)
    days = studies.shelter_rows(spark.read.parquet(f"{sf001}/shelter_daily.parquet"), clean).toPandas()
    for key, group in days.dropna(subset=["cum_case_count", "adults"]).groupby("jurisdiction"):
        line = lines[(lines.jurisdiction == key) & (lines.response == "adults")].sort_values("point")
        slope, intercept = np.polyfit(group.cum_case_count.astype(float), group.adults.astype(float), 1)
        assert np.allclose(line.fit, intercept + slope * line.x)
        assert line.x.iloc[0] == group.cum_case_count.min() and line.x.iloc[-1] == group.cum_case_count.max()
