"""Student t and F distributions without a statistics library.

Both reduce to the regularised incomplete beta function I_x(a, b), computed
here with its continued fraction on NumPy arrays.
The Pandas UDFs below run only on aggregated rows (one per series and
term), never on fact rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _lgamma(values):
    flat = np.asarray(values, dtype=float).ravel()
    return np.array([math.lgamma(v) for v in flat]).reshape(np.shape(values))


def _beta_fraction(a, b, x):
    """The continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of DLMF 8.17.22,
    from its last term back. The terms needed grow with the root of a and b."""
    tail = np.ones_like(x)
    for m in range(int(40 + 4 * np.sqrt(max(np.max(a), np.max(b)))), -1, -1):
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        tail = 1 + odd / (1 + even / tail)
    return 1 / tail


def betainc(a, b, x):
    """Regularised incomplete beta I_x(a, b), elementwise; NaN where undefined."""
    a, b, x = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, b, x))
    out = np.full(x.shape, np.nan)
    ok = (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        lbeta = _lgamma(am + bm) - _lgamma(am) - _lgamma(bm)
        front = np.exp(lbeta + am * np.log(xm) + bm * np.log1p(-xm))
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty(xm.shape)
        if direct.any():
            res[direct] = front[direct] * _beta_fraction(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _beta_fraction(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = res
    return out


def t_two_sided_p(t, df):
    """P(|T| > |t|) for Student t with ``df`` degrees of freedom."""
    t, df = (np.asarray(v, dtype=float) for v in (t, df))
    with np.errstate(invalid="ignore", divide="ignore"):
        x = df / (df + t * t)
    p = betainc(df / 2.0, 0.5, x)
    return np.where(np.isfinite(t) & (df > 0), p, np.nan)


def t_quantile(prob, df):
    """Inverse of the Student t distribution function (``prob`` in (0, 1)). Each
    distinct pair is solved once, by bisection."""
    prob, df = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(prob, df))
    shape = prob.shape
    pairs, place = np.unique(np.stack([prob.ravel(), df.ravel()]), axis=1, return_inverse=True)
    prob, df = pairs
    tail = np.where(prob > 0.5, 1.0 - prob, prob)
    lo, hi = np.zeros(prob.shape), np.full(prob.shape, 1e7)
    for _ in range(100):
        mid = 0.5 * (lo + hi)
        too_small = 0.5 * t_two_sided_p(mid, df) > tail
        lo, hi = np.where(too_small, mid, lo), np.where(too_small, hi, mid)
    q = np.where(prob > 0.5, 1, -1) * 0.5 * (lo + hi)
    return np.where((df > 0) & (prob > 0) & (prob < 1), q, np.nan)[place.ravel()].reshape(shape)


def f_upper_p(f, d1, d2):
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    f, d1, d2 = (np.asarray(v, dtype=float) for v in (f, d1, d2))
    with np.errstate(invalid="ignore", divide="ignore"):
        x = d2 / (d2 + d1 * f)
    p = betainc(d2 / 2.0, d1 / 2.0, x)
    return np.where(np.isfinite(f) & (f >= 0) & (d1 > 0) & (d2 > 0), p, np.nan)


def _nullable(values) -> pd.Series:
    s = pd.Series(values, dtype="float64")
    return s.where(np.isfinite(s), None)


@F.pandas_udf(DoubleType())
def t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _nullable(t_two_sided_p(t.astype("float64").to_numpy(), df.astype("float64").to_numpy()))


@F.pandas_udf(DoubleType())
def t_quantile_udf(prob: pd.Series, df: pd.Series) -> pd.Series:
    return _nullable(t_quantile(prob.astype("float64").to_numpy(), df.astype("float64").to_numpy()))


@F.pandas_udf(DoubleType())
def f_upper_p_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _nullable(f_upper_p(f.astype("float64").to_numpy(), d1.astype("float64").to_numpy(),
                               d2.astype("float64").to_numpy()))
