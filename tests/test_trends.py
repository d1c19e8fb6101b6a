"""Forecasts, lagged correlations and the pooled estimate against NumPy over made-up series."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from aftershock.functions.distributions import t_quantile, t_two_sided_p
from aftershock.plans.trends import lead_lag_study, pooled_cases_study, trend_season_excess

SERIES = "jurisdiction string, indicator string, month date, value double"


def month(year, number):
    return dt.date(year, number, 1)


def close(a, b):
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9))


def test_forecast_equals_least_squares(spark):
    rng = random.Random(1)
    series = {}
    for name, years, keep in [("full", range(2010, 2020), 1.0), ("gaps", range(2010, 2020), 0.5), ("two", range(2018, 2020), 0.4),
                              ("one", range(2019, 2020), 1.0), ("new", (), 1.0)]:
        series[name] = {(y, m): 50 + 3 * y % 7 + 5 * m + rng.gauss(0, 4) for y in years for m in range(1, 13) if rng.random() < keep}
        series[name] |= {(2020, m): rng.uniform(20, 90) for m in range(1, 12) if m != 4}
    series["exact"] = {(2018, 1): 1.0, (2019, 1): 2.0, (2020, 1): 5.0}  # a line without any degree of freedom
    rows = [(name, "x", month(*when), value) for name, values in series.items() for when, value in values.items()]
    got = {(r.jurisdiction, r.month.month): r for r in trend_season_excess(spark.createDataFrame(rows, SERIES)).collect()}
    assert len(got) == 11 * len(series)
    for name, values in series.items():
        past = [(y, m, v) for (y, m), v in values.items() if y < 2020]
        slots = sorted({m for _, m, _ in past})
        design = np.array([[*(float(m == s) for s in slots), y - 2020.0] for y, m, _ in past])
        fits = len(past) > len(slots)
        for m in range(1, 12):
            row = got[name, m]
            assert row.value == values.get((2020, m))
            if not fits or m not in slots:
                assert row.expected is row.lower is row.upper is row.pscore is None
                continue
            coef, *_ = np.linalg.lstsq(design, np.array([v for *_, v in past]), rcond=None)
            new = np.array([*(float(m == s) for s in slots), 0.0])
            assert close(row.expected, new @ coef)
            assert close(row.pscore, None if row.value is None else (row.value - new @ coef) / (new @ coef))
            free = len(past) - len(slots) - 1
            if free < 1:
                assert row.lower is row.upper is None
                continue
            s2 = np.sum((np.array([v for *_, v in past]) - design @ coef) ** 2) / free
            half = t_quantile(0.975, free) * np.sqrt(s2 * (1 + new @ np.linalg.inv(design.T @ design) @ new))
            assert close(row.lower, new @ coef - half) and close(row.upper, new @ coef + half)


@pytest.fixture(scope="module")
def study():
    rng = random.Random(2)
    months = [month(2019 + i // 12, i % 12 + 1) for i in range(23)]
    cases = {(j, m): rng.randrange(500) for j in "abcdefg" for m in months[3:] if rng.random() < 0.8}
    values = {(j, m): rng.gauss(0, 1) + cases.get((j, m), 0) / 200 + m.month / 6 for j in "abcdefghi" for m in months if rng.random() < 0.7}
    values |= {("i", m): 4.0 for m in months}
    return months, cases, values


def frames(spark, study):
    _, cases, values = study
    rows = [(j, "arrests", m, v) for (j, m), v in values.items()]
    return (spark.createDataFrame(rows, SERIES),
            spark.createDataFrame([(j, m, c) for (j, m), c in cases.items()], "jurisdiction string, date date, cases long"))


def test_lagged_correlations(spark, study):
    _, cases, values = study
    got = {(r.jurisdiction, r.lag): r for r in lead_lag_study(*frames(spark, study)).collect()}
    assert len(got) == 9 * 7
    for (name, lag), row in got.items():
        pairs = []
        for (j, m), value in values.items():
            before = m.year * 12 + m.month - 1 - lag
            pairs += [(cases.get((j, month(before // 12, before % 12 + 1)), 0), value)] if j == name else []
        x, y = np.array(pairs, float).T
        constant = len(set(x)) == 1 or len(set(y)) == 1
        assert row.n == len(pairs) and close(row["corr"], None if constant else np.corrcoef(x, y)[0, 1])


def test_pooled_estimate_equals_dummy_regression(spark, study):
    months, cases, values = study
    got = {r.indicator: r for r in pooled_cases_study(*frames(spark, study)).collect()}
    assert len(got) == 6 and tuple(got["anxiety"])[1:] == (0, 0, None, None, None)
    rows = []
    for j in "abcdefghi":
        own = [(m, cases.get((j, m), 0), v) for (k, m), v in values.items() if k == j]
        x, y = np.array([r[1:] for r in own], float).T
        if np.ptp(x) and np.ptp(y):
            rows += list(zip([j] * len(own), [r[0] for r in own], (x - x.min()) / np.ptp(x), (y - y.min()) / np.ptp(y)))
    names = sorted({r[0] for r in rows})
    levels = np.array([[*(float(r[0] == j) for j in names), *(float(r[1] == m) for m in months)] for r in rows])
    x, y = np.array([r[2:] for r in rows]).T
    u = x - levels @ np.linalg.lstsq(levels, x, rcond=None)[0]
    left = y - levels @ np.linalg.lstsq(levels, y, rcond=None)[0]
    slope = u @ left / (u @ u)
    by_name = [sum(ui * ei for ui, ei, r in zip(u, left - slope * u, rows) if r[0] == j) for j in names]
    error = math.sqrt(len(names) / (len(names) - 1) * sum(s * s for s in by_name)) / (u @ u)
    row = got["arrests"]
    assert (row.jurisdictions, row.n) == (len(names), len(rows))
    assert close(row.slope, slope) and close(row.std_err, error)
    assert close(row.p_value, float(t_two_sided_p(slope / error, len(names) - 1)))
