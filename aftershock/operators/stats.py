"""Correlation, scaling and least squares per series, as Spark aggregates.

Every pass over the rows is a grouped Spark aggregate: ``regr_*`` moments
for one predictor, centred cross-products for several. Only one row of
moments per series (a k-by-k summary) reaches Python, where
``mapInPandas`` or a Pandas UDF finishes the small matrix algebra and the
t and F tail probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType)

from aftershock.functions.distributions import (f_upper_p, t_quantile, t_quantile_udf,
                                                t_two_sided_p, t_two_sided_p_udf)

# ---------------------------------------------------------------- correlation


def correlation_matrix(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                       digits: int | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` per key.

    Uses the rows where both columns are non-null. Rows
    ``(keys..., x, y, n, corr)`` for both orders and the diagonal; ``corr`` is
    NULL when n < 2 or either column is constant over those rows, and is
    rounded half to even when ``digits`` is given.
    """
    aggs, pairs = [], []
    for i, (a, b) in enumerate(combinations_with_replacement(cols, 2)):
        ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(ya, xb).alias(f"n{i}"), F.regr_sxy(ya, xb).alias(f"sxy{i}"),
                 F.regr_sxx(ya, xb).alias(f"sxx{i}"), F.regr_syy(ya, xb).alias(f"syy{i}")]
        pairs.append((a, b, i))
    moments = df.groupBy(*keys).agg(*aggs)
    cells = []
    for a, b, i in pairs:
        n = F.col(f"n{i}")
        denom = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        r = F.when((n >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0),
                   F.col(f"sxy{i}") / denom)
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        else:
            r = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
        if digits is not None:
            r = F.bround(r, digits)
        cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), n.alias("n"), r.alias("corr")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), n.alias("n"), r.alias("corr")))
    return (moments.select(*keys, F.explode(F.array(*cells)).alias("c"))
            .select(*keys, "c.x", "c.y", F.col("c.n").cast("bigint").alias("n"),
                    F.col("c.corr").cast("double").alias("corr")))


# ---------------------------------------------------------------- scaling, filling


def minmax_scale(df: DataFrame, keys: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """``(x - min) / (max - min)`` per key over the non-null values; NULL where
    x is NULL and for every row when max equals min."""
    w = Window.partitionBy(*keys)
    out = {}
    for src, name in cols.items():
        lo, hi = F.min(src).over(w), F.max(src).over(w)
        out[name] = F.when(hi > lo, (F.col(src) - lo) / (hi - lo)).cast("double")
    return df.withColumns(out)


def mean_fill(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
              zero: Sequence[str] = (), filled_suffix: str | None = None) -> DataFrame:
    """Replace NULLs of ``zero`` columns by 0 and of ``cols`` by the key's mean
    (over ``df``), as doubles. Filled rows then count as observations. Where all
    values are equal the fill is that very value, so the column stays constant.
    ``filled_suffix`` adds a boolean per column marking replaced values."""
    w = Window.partitionBy(*keys)
    out = {z: F.coalesce(F.col(z).cast("double"), F.lit(0.0)) for z in zero}
    for c in cols:
        low = F.min(c).over(w)
        mean = F.when(low == F.max(c).over(w), low.cast("double")).otherwise(F.avg(c).over(w))
        out[c] = F.coalesce(F.col(c).cast("double"), mean)
        if filled_suffix:
            out[c + filled_suffix] = F.col(c).isNull() & F.avg(c).over(w).isNotNull()
    return df.withColumns(out)


# ---------------------------------------------------------------- one predictor


def simple_moments(df: DataFrame, keys: Sequence[str], x: str, ys: Sequence[str],
                   filled_suffix: str | None = None) -> DataFrame:
    """Per key and response: rows, complete pairs and centred moments.

    Columns: keys..., response, rows (all rows of the key), n (rows with both
    values), xbar, ybar, sxx, sxy, syy, xmin, xmax, and filled (count of
    ``<y><filled_suffix>`` flags) when a suffix is given.
    """
    xc = F.col(x).cast("double")
    aggs = [F.count(F.lit(1)).alias("rows")]
    cells = []
    for i, y in enumerate(ys):
        yc = F.col(y).cast("double")
        aggs += [F.regr_count(yc, xc).alias(f"n{i}"), F.regr_avgx(yc, xc).alias(f"xbar{i}"),
                 F.regr_avgy(yc, xc).alias(f"ybar{i}"), F.regr_sxx(yc, xc).alias(f"sxx{i}"),
                 F.regr_sxy(yc, xc).alias(f"sxy{i}"), F.regr_syy(yc, xc).alias(f"syy{i}"),
                 F.min(F.when(yc.isNotNull(), xc)).alias(f"xmin{i}"),
                 F.max(F.when(yc.isNotNull(), xc)).alias(f"xmax{i}")]
        fields = [F.lit(y).alias("response")] + [F.col(f"{m}{i}").alias(m) for m in
                                                 ("n", "xbar", "ybar", "sxx", "sxy", "syy", "xmin", "xmax")]
        if filled_suffix:
            aggs.append(F.count_if(F.col(y + filled_suffix)).alias(f"filled{i}"))
            fields.append(F.col(f"filled{i}").alias("filled"))
        cells.append(F.struct(*fields))
    agg = df.groupBy(*keys).agg(*aggs)
    return agg.select(*keys, "rows", F.explode(F.array(*cells)).alias("m")).select(*keys, "rows", "m.*")


def simple_fit(moments: DataFrame, line_needs_residual_df: bool = True) -> DataFrame:
    """Least-squares line per moments row, with standard errors and tests.

    Adds slope, intercept, sse, df_resid, s2, slope_se, intercept_se, t, p,
    r2, r and tcrit (the 97.5% t quantile). NULL when n - 2 <= 0, the
    predictor is constant or the response is absent. With
    ``line_needs_residual_df=False`` the slope and intercept alone are kept
    whenever the predictor varies (two rows suffice for a line).
    """
    n, sxx, sxy, syy = (F.col(c) for c in ("n", "sxx", "sxy", "syy"))
    ok = (n - 2 > 0) & (sxx > 0)
    line_ok = ok if line_needs_residual_df else (n >= 2) & (sxx > 0)
    slope = F.when(line_ok, sxy / sxx)
    out = moments.withColumns({
        "slope": slope,
        "intercept": F.when(line_ok, F.col("ybar") - slope * F.col("xbar")),
        "df_resid": F.when(ok, n - 2),
    })
    out = out.withColumn("sse", F.when(ok, F.greatest(syy - F.col("slope") * sxy, F.lit(0.0))))
    out = out.withColumn("r_ok", ok)
    out = out.withColumn("s2", F.col("sse") / F.col("df_resid"))
    out = out.withColumns({
        "slope_se": F.sqrt(F.col("s2") / sxx),
        "intercept_se": F.sqrt(F.col("s2") * (F.lit(1.0) / n + F.col("xbar") * F.col("xbar") / sxx)),
        "r": F.when(F.col("r_ok") & (syy > 0), F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0))),
    })
    out = out.withColumns({
        "t": F.try_divide(F.col("slope"), F.col("slope_se")),
        "r2": F.col("r") * F.col("r"),
    })
    return out.withColumns({
        "p": t_two_sided_p_udf(F.col("t"), F.col("df_resid").cast("double")),
        "tcrit": t_quantile_udf(F.lit(0.975), F.col("df_resid").cast("double")),
    }).drop("r_ok")


def simple_coefficients(fit: DataFrame, keys: Sequence[str], predictor: str) -> DataFrame:
    """Coefficient table ('const' and the predictor) from ``simple_fit``."""
    def term(name: str, coef: str, se: str) -> Column:
        c, s = F.col(coef), F.col(se)
        t = F.try_divide(c, s)
        return F.struct(F.lit(name).alias("term"), c.alias("coef"), s.alias("std_err"), t.alias("t"),
                        (c - F.col("tcrit") * s).alias("ci_low"), (c + F.col("tcrit") * s).alias("ci_high"))
    rows = fit.select(*keys, "df_resid", F.explode(F.array(term("const", "intercept", "intercept_se"),
                                                           term(predictor, "slope", "slope_se"))).alias("c"))
    rows = rows.select(*keys, "df_resid", "c.*")
    rows = rows.withColumn("p_value", t_two_sided_p_udf(F.col("t"), F.col("df_resid").cast("double")))
    return rows.select(*keys, "term", "coef", "std_err", "t", "p_value", "ci_low", "ci_high")


def fitted_values(df: DataFrame, fit: DataFrame, keys: Sequence[str], x: str, y: str,
                  date: str) -> DataFrame:
    """In-sample fitted values and residuals; the per-key coefficients are
    joined to the rows (one coefficient row per key)."""
    coefs = fit.select(*keys, "slope", "intercept")
    out = df.select(*keys, date, x, y).join(coefs, list(keys), "left")
    fitted = F.col("intercept") + F.col("slope") * F.col(x).cast("double")
    return out.select(*keys, date, fitted.alias("fitted"),
                      (F.col(y).cast("double") - fitted).alias("residual"))


def residual_shape(resid: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Per key, from its residuals in date order: n, Durbin-Watson, skew, kurtosis
    (3 for a normal sample), Jarque-Bera and its p."""
    w = Window.partitionBy(*keys).orderBy(date)
    e = F.col("residual")
    mean_e = F.avg(e).over(Window.partitionBy(*keys))
    centred = resid.withColumns({"step": e - F.lag(e).over(w), "c": e - mean_e})
    stats = centred.groupBy(*keys).agg(
        F.count(e).alias("n"),
        F.sum(F.col("step") * F.col("step")).alias("ss_step"),
        F.sum(e * e).alias("ss"),
        F.avg(F.pow("c", 2)).alias("m2"), F.avg(F.pow("c", 3)).alias("m3"), F.avg(F.pow("c", 4)).alias("m4"))
    m2 = F.col("m2")
    stats = stats.withColumns({
        "durbin_watson": F.try_divide(F.col("ss_step"), F.col("ss")),
        "skew": F.when(m2 > 0, F.col("m3") / F.pow(m2, 1.5)),
        "kurtosis": F.when(m2 > 0, F.col("m4") / (m2 * m2)),
    })
    stats = stats.withColumn("jarque_bera", F.col("n") / 6.0 * (F.col("skew") ** 2 + (F.col("kurtosis") - 3) ** 2 / 4))
    return stats.select(*keys, "n", "durbin_watson", "skew", "kurtosis", "jarque_bera", F.exp(-F.col("jarque_bera") / 2).alias("jb_p"))


def residual_diagnostics(resid: DataFrame, design: DataFrame, keys: Sequence[str], date: str,
                         x: str) -> DataFrame:
    """`residual_shape`, and the condition number of X'X with X = [1, x], per key."""
    stats = residual_shape(resid, keys, date)
    xc = F.col(x).cast("double")
    xtx = design.groupBy(*keys).agg(F.count(xc).alias("nx"), F.sum(xc).alias("sx"), F.sum(xc * xc).alias("sxx_raw"))
    tr = F.col("nx") + F.col("sxx_raw")
    det = F.col("nx") * F.col("sxx_raw") - F.col("sx") * F.col("sx")
    lam_max = (tr + F.sqrt(F.greatest(tr * tr - 4 * det, F.lit(0.0)))) / 2
    xtx = xtx.select(*keys, F.when(det > 0, F.sqrt(lam_max * lam_max / det)).alias("cond_no"))
    out = stats.join(xtx, list(keys), "left")
    out = out.withColumn("cond_no", F.when(F.col("n") > 0, F.col("cond_no")))
    return out.select(*keys, "durbin_watson", "skew", "kurtosis", "jarque_bera", "jb_p", "cond_no")


def regression_band(fit: DataFrame, keys: Sequence[str], points: int = 100) -> DataFrame:
    """Fitted line and 95% confidence band on an evenly spaced grid of
    ``points`` x values from the minimum to the maximum of the predictor; all
    NULL where no line could be fitted."""
    grid = fit.select(*keys, "slope", "intercept", "s2", "n", "xbar", "sxx", "tcrit", "xmin", "xmax",
                      F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    step = (F.col("xmax") - F.col("xmin")) / F.lit(points - 1)
    x = F.when(F.col("point") == points - 1, F.col("xmax")).otherwise(F.col("xmin") + step * F.col("point"))
    grid = grid.withColumn("x", F.when(F.col("slope").isNotNull(), x.cast("double")))
    fitv = F.col("intercept") + F.col("slope") * F.col("x")
    half = F.col("tcrit") * F.sqrt(F.col("s2") * (F.lit(1.0) / F.col("n") +
                                                  (F.col("x") - F.col("xbar")) ** 2 / F.col("sxx")))
    return grid.select(*keys, F.col("point").cast("int"), "x", fitv.alias("fit"),
                       (fitv - half).alias("lower"), (fitv + half).alias("upper"))


def bootstrap_band(df: DataFrame, keys: Sequence[str], x: str, y: str, order: str,
                   replicates: int = 1000, points: int = 100, seed: int = 0,
                   level: float = 0.95) -> DataFrame:
    """Resampled band around the fitted line, the way regression plots draw it.

    Each replicate draws n rows with replacement from the key's rows, fits the line,
    and evaluates it on the grid. The band is the (1-level)/2 and (1+level)/2
    percentiles of those fits per grid point. Draws depend on the key and ``seed``
    alone, so they repeat exactly. A key's rows travel as one array, and all its
    replicates are fitted in one step.
    """
    complete = df.select(*keys, order, F.col(x).cast("double").alias("bx"), F.col(y).cast("double").alias("by")).dropna(subset=["bx", "by"])
    series = complete.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(order, "bx", "by"))).alias("rows"))
    series = series.select(*keys, F.crc32(F.to_json(F.struct(*keys))).alias("draw"),
                           F.transform("rows", lambda r: r["bx"]).alias("bx"), F.transform("rows", lambda r: r["by"]).alias("by"))
    schema = StructType([df.schema[c] for c in keys] + [StructField("point", IntegerType())] +
                        [StructField(c, DoubleType()) for c in ("x", "fit", "lower", "upper")])

    def lines(bx: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope and intercept of each row of values; NaN where x is constant."""
        from_mean = bx - bx.mean(axis=-1, keepdims=True)
        varied = np.ptp(bx, axis=-1) > 0
        slope = np.where(varied, (from_mean * by).sum(axis=-1), np.nan) / np.where(varied, (from_mean ** 2).sum(axis=-1), 1.0)
        return slope, by.mean(axis=-1) - slope * bx.mean(axis=-1)

    def resample(batches):
        for frame in batches:
            for i, (draw, bx, by) in enumerate(zip(frame["draw"], frame["bx"], frame["by"])):
                grid = np.linspace(bx.min(), bx.max(), points)
                picked = np.random.default_rng([seed, draw]).integers(len(bx), size=(replicates, len(bx)))
                slope, intercept = lines(bx[picked], by[picked])
                curves = (intercept[:, None] + slope[:, None] * grid)[np.isfinite(slope)]
                band = np.quantile(curves, [(1 - level) / 2, (1 + level) / 2], axis=0) if len(curves) else np.full((2, points), np.nan)
                slope, intercept = lines(bx, by)
                yield _columns(frame.iloc[i:i + 1], keys, points, {
                    "point": np.arange(points), "x": grid, "fit": intercept + slope * grid, "lower": band[0], "upper": band[1]})

    return series.mapInPandas(resample, schema)


# ---------------------------------------------------------------- several predictors


def centred_moments(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key: all ``rows``, n complete rows, the means and every centred
    cross-product sum of ``cols`` (two passes, so large counts keep their
    precision). Sums with a column that is constant over those rows are exactly 0."""
    complete = df.where(_all_not_null(cols))
    w = Window.partitionBy(*keys)
    centred = complete.select(*keys, *[(F.col(c).cast("double") - F.avg(c).over(w)).alias(f"c{i}")
                                       for i, c in enumerate(cols)],
                              *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(f"v{i}").alias(f"mean{i}") for i in range(len(cols))]
    constant = [F.min(f"v{i}") == F.max(f"v{i}") for i in range(len(cols))]
    aggs += [F.when(constant[i] | constant[j], 0.0).otherwise(F.sum(F.col(f"c{i}") * F.col(f"c{j}"))).alias(f"s{i}_{j}")
             for i, j in combinations_with_replacement(range(len(cols)), 2)]
    moments = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).join(centred.groupBy(*keys).agg(*aggs), list(keys), "left")
    return moments.withColumn("n", F.coalesce(F.col("n"), F.lit(0)))


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


_COEF_SCHEMA = [("term", StringType()), ("coef", DoubleType()), ("std_err", DoubleType()),
                ("t", DoubleType()), ("p_value", DoubleType()), ("ci_low", DoubleType()),
                ("ci_high", DoubleType())]
_FIT_SCHEMA = [("n", LongType()), ("df_resid", LongType()), ("r2", DoubleType()), ("adj_r2", DoubleType()),
               ("f", DoubleType()), ("f_p", DoubleType()), ("log_lik", DoubleType()), ("aic", DoubleType()),
               ("bic", DoubleType())]


def series_moments(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """`centred_moments` with the sums as one array (row by row of their matrix) and the means as another."""
    k = range(len(cols))
    sums = F.array(*[F.col(f"s{min(i, j)}_{max(i, j)}") for i in k for j in k])
    return centred_moments(df, keys, cols).select(*keys, "rows", "n", sums.alias("sums"), F.array(*[F.col(f"mean{i}") for i in k]).alias("means"))


def _stack(column: pd.Series, *shape: int) -> np.ndarray:
    """A column of arrays as one array; NaN for missing ones."""
    width = math.prod(shape)
    values = [np.full(width, np.nan) if v is None or v[0] is None else v for v in column]
    return np.array(values, float).reshape(len(column), *shape)


def _inverses(matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inverses of stacked covariance matrices, and which of them exist: all values
    known, no column constant, none a combination of others."""
    diagonal = np.diagonal(matrices, axis1=1, axis2=2)
    good = np.isfinite(matrices).all(axis=(1, 2)) & (diagonal > 0).all(axis=1)
    scale = np.sqrt(np.where(good[:, None], diagonal, 1.0))
    scale = scale[:, :, None] * scale[:, None, :]
    unit = np.eye(matrices.shape[1])
    corr = np.where(good[:, None, None], matrices / scale, unit)
    good &= np.linalg.matrix_rank(corr) == matrices.shape[1]
    return np.linalg.inv(np.where(good[:, None, None], corr, unit)) / scale, good


class _Fits(NamedTuple):
    """Least squares of many series at once; ``good`` marks those that have a fit."""

    good: np.ndarray
    freedom: np.ndarray
    coef: np.ndarray
    error: np.ndarray
    sse: np.ndarray
    total: np.ndarray


def _solve(frame: pd.DataFrame, k: int) -> _Fits:
    """Least squares of the first column on the ``k`` others, with an intercept, for each row of moments."""
    sums, means = _stack(frame["sums"], k + 1, k + 1), _stack(frame["means"], k + 1)
    n = frame["n"].to_numpy(float)
    inverse, good = _inverses(sums[:, 1:, 1:])
    good &= (n - k - 1 > 0) & np.isfinite(sums).all(axis=(1, 2))
    freedom = np.where(good, n - k - 1, np.nan)
    slopes = np.einsum("rij,rj->ri", inverse, sums[:, 1:, 0])
    sse = np.maximum(sums[:, 0, 0] - (slopes * sums[:, 1:, 0]).sum(axis=1), 0.0)
    around = 1 / np.maximum(n, 1) + np.einsum("ri,rij,rj->r", means[:, 1:], inverse, means[:, 1:])
    spread = np.column_stack([around, np.diagonal(inverse, axis1=1, axis2=2)])
    coef = np.column_stack([means[:, 0] - (slopes * means[:, 1:]).sum(axis=1), slopes])
    error = np.sqrt(np.maximum(spread * (sse / freedom)[:, None], 0.0))
    return _Fits(good, freedom, np.where(good[:, None], coef, np.nan), error, sse, sums[:, 0, 0])


def _columns(frame: pd.DataFrame, keys: Sequence[str], repeat: int, values: dict[str, np.ndarray]) -> pd.DataFrame:
    """The keys, each ``repeat`` times, beside flat columns in which NaN and infinity become missing."""
    out = {key: np.repeat(frame[key].to_numpy(), repeat) for key in keys}
    for name, column in values.items():
        flat = np.asarray(column).ravel()
        out[name] = pd.Series(flat).where(np.isfinite(flat), None) if flat.dtype.kind == "f" else flat
    return pd.DataFrame(out)


def multiple_ols(df: DataFrame, keys: Sequence[str], xs: Sequence[str], y: str) -> DataFrame:
    """Coefficient table of ``y`` on ``xs`` with an intercept, per key.

    Rows (keys..., term, coef, std_err, t, p_value, ci_low, ci_high), terms
    'const' then the predictors. All NULL when n - k - 1 <= 0, a column has
    no complete row, or the predictors are collinear.
    """
    return coefficient_table(series_moments(df, keys, [y, *xs]), keys, xs)


def coefficient_table(moments: DataFrame, keys: Sequence[str], xs: Sequence[str]) -> DataFrame:
    """`multiple_ols` from the `series_moments` of the response and ``xs``, in that order."""
    k = len(xs)
    schema = StructType([moments.schema[c] for c in keys] + [StructField(n, t) for n, t in _COEF_SCHEMA])

    def solve(batches):
        for frame in batches:
            fits = _solve(frame, k)
            with np.errstate(divide="ignore", invalid="ignore"):
                t = np.where(fits.error > 0, fits.coef / fits.error, np.nan)
            freedom = np.repeat(fits.freedom[:, None], k + 1, axis=1)
            reach = t_quantile(0.975, fits.freedom)[:, None] * fits.error
            yield _columns(frame, keys, k + 1, {
                "term": np.tile(np.array(["const", *xs], object), len(frame)), "coef": fits.coef, "std_err": fits.error, "t": t,
                "p_value": t_two_sided_p(t, freedom), "ci_low": fits.coef - reach, "ci_high": fits.coef + reach})

    return moments.mapInPandas(solve, schema)


def fit_statistics(df: DataFrame, keys: Sequence[str], xs: Sequence[str], y: str) -> DataFrame:
    """Goodness of fit of ``y`` on ``xs`` per key: n, residual degrees of
    freedom, R², adjusted R², F and its upper-tail p, log-likelihood, AIC, BIC."""
    return fit_summary(series_moments(df, keys, [y, *xs]), keys, xs)


def fit_summary(moments: DataFrame, keys: Sequence[str], xs: Sequence[str]) -> DataFrame:
    """`fit_statistics` from the `series_moments` of the response and ``xs``, in that order."""
    k = len(xs)
    schema = StructType([moments.schema[c] for c in keys] + [StructField(n, t) for n, t in _FIT_SCHEMA])

    def summarise(batches):
        for frame in batches:
            fits = _solve(frame, k)
            rows, n = frame["rows"].to_numpy(), frame["n"].to_numpy(float)
            with np.errstate(divide="ignore", invalid="ignore"):
                sse, total = np.where(fits.good, fits.sse, np.nan), np.where(fits.total > 0, fits.total, np.nan)
                r2 = 1 - sse / total
                f = (fits.total - sse) / k / (sse / fits.freedom)
                likelihood = -n / 2 * (np.log(2 * math.pi) + np.log(sse / n) + 1)
                yield _columns(frame, keys, 1, {
                    "n": rows, "df_resid": rows - k - 1, "r2": r2, "adj_r2": 1 - (1 - r2) * (n - 1) / fits.freedom, "f": f,
                    "f_p": f_upper_p(f, k, fits.freedom), "log_lik": likelihood, "aic": 2 * (k + 1) - 2 * likelihood,
                    "bic": (k + 1) * np.log(n) - 2 * likelihood})

    return moments.mapInPandas(summarise, schema)


def variance_inflation(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Diagonal of the inverse Pearson correlation matrix of ``cols`` per key.

    Rows (keys..., column, vif); all NULL for a key when a column is constant
    or the matrix is singular.
    """
    k = len(cols)
    schema = StructType([df.schema[c] for c in keys] + [StructField("column", StringType()),
                                                         StructField("vif", DoubleType())])

    def invert(batches):
        for frame in batches:
            sums = _stack(frame["sums"], k, k)
            inverse, good = _inverses(sums)
            good &= frame["n"].to_numpy() >= 2
            vif = np.diagonal(inverse, axis1=1, axis2=2) * np.diagonal(sums, axis1=1, axis2=2)
            yield _columns(frame, keys, k, {"column": np.tile(np.array(cols, object), len(frame)),
                                            "vif": np.where(good[:, None], vif, np.nan)})

    return series_moments(df, keys, list(cols)).mapInPandas(invert, schema)


def model_residuals(df: DataFrame, coefficients: DataFrame, keys: Sequence[str], xs: Sequence[str], y: str,
                    date: str) -> DataFrame:
    """(keys..., date, fitted, residual) of a model with several predictors, from
    its table of coefficients. NULL where the key has no fit."""
    terms = coefficients.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("term", "coef"))).alias("_coef"))
    fitted = F.col("_coef")["const"]
    for x in xs:
        fitted = fitted + F.col("_coef")[x] * F.col(x).cast("double")
    return df.join(terms, list(keys), "left").select(*keys, date, fitted.alias("fitted"),
                                                     (F.col(y).cast("double") - fitted).alias("residual"))


def condition_numbers(df: DataFrame, keys: Sequence[str], xs: Sequence[str]) -> DataFrame:
    """(keys..., cond_no): the root of the largest over the smallest eigenvalue of
    X'X, where X holds a column of ones and ``xs``. NULL if X has dependent columns."""
    cols = [F.lit(1.0), *[F.col(x).cast("double") for x in xs]]
    k = len(cols)
    sums = df.groupBy(*keys).agg(F.array(*[F.sum(a * b) for a in cols for b in cols]).alias("sums"))
    schema = StructType([df.schema[c] for c in keys] + [StructField("cond_no", DoubleType())])

    def solve(batches):
        for frame in batches:
            products = _stack(frame["sums"], k, k)
            good = np.isfinite(products).all(axis=(1, 2))
            roots = np.linalg.eigvalsh(np.where(good[:, None, None], products, np.eye(k)))
            good &= roots[:, 0] > roots[:, -1] * 1e-15
            yield _columns(frame, keys, 1, {"cond_no": np.where(good, np.sqrt(roots[:, -1] / np.where(good, roots[:, 0], 1.0)), np.nan)})

    return sums.mapInPandas(solve, schema)


def omnibus(skew: Column, kurtosis: Column, n: Column) -> Column:
    """D'Agostino and Pearson's K² for normality: the squared normal scores of the
    skewness (D'Agostino 1970) and of the kurtosis (Anscombe and Glynn 1983), added.
    ``kurtosis`` is 3 for a normal sample. NULL for fewer than 8 values."""
    n = n.cast("double")
    root = skew * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (beta - 1)) - 1
    z_skew = F.asinh(root / F.sqrt(2 / (w2 - 1))) / F.sqrt(F.log(w2) / 2)
    centred = (kurtosis - 3 * (n - 1) / (n + 1)) / F.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5)))
    third = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / third * (2 / third + F.sqrt(1 + 4 / (third * third)))
    ratio = (1 - 2 / a) / (1 + centred * F.sqrt(2 / (a - 4)))
    z_kurtosis = (1 - 2 / (9 * a) - F.signum(ratio) * F.pow(F.abs(ratio), 1 / 3)) / F.sqrt(2 / (9 * a))
    return F.when(n >= 8, z_skew * z_skew + z_kurtosis * z_kurtosis)
