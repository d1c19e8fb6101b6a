"""Monthly indicators against what earlier years, or the cases of earlier months, would suggest.

Three studies over long tables of (jurisdiction, indicator, month, value): a forecast
from trend and season with its expected range, correlations with the cases of the
months before, and one estimate over all jurisdictions together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.functions.arithmetic import pscore
from aftershock.functions.distributions import t_quantile_udf, t_two_sided_p_udf
from aftershock.operators.periods import filter_month_start, filter_period
from aftershock.plans.epidemic import epidemic_daily_clean
from aftershock.plans.health import medicaid_monthly, monthly_cases
from aftershock.plans.panel import anxiety_series, hardship_series, nonfarm_employment
from aftershock.plans.public_safety import monthly_arrests, monthly_shootings
from aftershock.session import persist_table
from aftershock.sources.extracts import Extracts

START, END = "2019-01-01", "2020-11-01"


def long_series(frames: dict[str, DataFrame]) -> DataFrame:
    """(jurisdiction, indicator, month, value) without missing values, from frames
    of (jurisdiction, month, value) in that order, named for their indicator."""
    rows = [frame.toDF("jurisdiction", "month", "value").select(
        "jurisdiction", F.lit(name).alias("indicator"), "month", F.col("value").cast("double").alias("value"))
        for name, frame in frames.items()]
    return reduce(DataFrame.unionByName, rows).where(F.col("value").isNotNull())


# ---------------------------------------------------------------- trend and season


def trend_season_excess(series: DataFrame, first_year: int = 2010, year: int = 2020, months: int = 11) -> DataFrame:
    """Forecast the first ``months`` months of ``year`` from the years before, and
    score each value's excess over it.

    Least squares fits a level for each calendar month and one yearly slope to the
    months from ``first_year`` on. Within a calendar month only the slope is left to
    fit, so the moments of each month's years add up to it and no matrix is needed.
    ``lower`` and ``upper`` bound the 95% prediction interval for one new value.

    One row per series with any value, and month. ``expected`` is NULL for a calendar
    month without history or when no month occurs in two years; the bounds also when
    no degree of freedom is left, and ``pscore`` where expected is below 0.01.
    """
    keys = ["jurisdiction", "indicator"]
    rows = series.where(F.year("month").between(first_year, year))
    past = F.year("month") < year
    ago = F.when(past, (F.year("month") - year).cast("double"))  # years before the forecast
    value = F.col("value")
    by_month = rows.groupBy(*keys, F.month("month").alias("slot")).agg(
        F.regr_count(value, ago).alias("n"), F.regr_avgx(value, ago).alias("ago"), F.regr_avgy(value, ago).alias("level"),
        F.regr_sxx(value, ago).alias("sxx"), F.regr_sxy(value, ago).alias("sxy"), F.regr_syy(value, ago).alias("syy"),
        F.max(F.when(~past, value)).alias("value"))
    fits = by_month.groupBy(*keys).agg(
        F.sum("sxx").alias("sxx"), F.sum("sxy").alias("sxy"), F.sum("syy").alias("syy"),
        (F.sum("n") - F.count_if(F.col("n") > 0) - 1).cast("double").alias("freedom"),
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("n", "ago", "level", "value")))).alias("slots"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    fits = fits.withColumns({"slope": slope, "reach": t_quantile_udf(F.lit(0.975), "freedom") * F.sqrt(
        F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0)) / F.when(F.col("freedom") >= 1, F.col("freedom")))})
    out = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("slot"))
    out = out.withColumn("own", F.try_element_at("slots", "slot"))
    expected = F.when(F.col("own.n") > 0, F.col("own.level") - F.col("slope") * F.col("own.ago"))
    half = F.col("reach") * F.sqrt(1 + F.try_divide(F.lit(1.0), "own.n") + F.col("own.ago") * F.col("own.ago") / F.when(F.col("sxx") > 0, F.col("sxx")))
    return out.select(*keys, F.make_date(F.lit(year), "slot", F.lit(1)).alias("month"), F.col("own.value").alias("value"),
                      expected.alias("expected"), (expected - half).alias("lower"), (expected + half).alias("upper")) \
        .withColumn("pscore", F.when(F.col("expected") >= 0.01, pscore("value", "expected")))


# ---------------------------------------------------------------- cases of earlier months


def study_indicators(ex: Extracts) -> DataFrame:
    """The six monthly indicators of the study months, in long form."""
    hardship = hardship_series(ex.table("shelter_daily"), ex.table("employment_monthly"), START, END)
    series = long_series({
        "homeless": hardship.select("jurisdiction", "date", "homeless"),
        "employed": hardship.select("jurisdiction", "date", "employed"),
        "arrests": monthly_arrests(ex.table("arrests")),
        "shootings": monthly_shootings(ex.table("shootings")),
        "medicaid": medicaid_monthly(ex.table("medicaid_enrollment")),
        "anxiety": filter_month_start(anxiety_series(ex.table("anxiety_survey")), "date"),
    })
    return filter_period(series, "month", START, END)


def with_earlier_cases(series: DataFrame, cases: DataFrame, lags: int) -> DataFrame:
    """Each row of ``series`` once for each lag of 0 to ``lags`` months, with the
    ``cases`` of that many months before. Months without a row had no cases.

    A jurisdiction's monthly cases travel as one map, so one join serves all lags.
    """
    known = cases.where("date is not null").groupBy("jurisdiction").agg(F.map_from_entries(F.collect_list(F.struct("date", "cases"))).alias("_known"))
    rows = series.join(known, "jurisdiction", "left").withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lags))))
    before = F.add_months("month", -F.col("lag"))
    return rows.withColumn("cases", F.coalesce(F.try_element_at("_known", before), F.lit(0)).cast("double")).drop("_known")


def lead_lag_study(series: DataFrame, cases: DataFrame, lags: int = 6) -> DataFrame:
    """Pearson correlation of each indicator with the cases of 0 to ``lags`` months
    before, and the number of months behind it. NULL for fewer than two months or
    when either side is constant."""
    x, y = F.col("cases"), F.col("value")
    sums = with_earlier_cases(series, cases, lags).groupBy("jurisdiction", "indicator", "lag").agg(
        F.count("*").alias("n"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))
    corr = F.col("sxy") / (F.sqrt("sxx") * F.sqrt("syy"))
    varied = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return sums.select("jurisdiction", "indicator", "lag", "n",
                       F.when(varied, F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))).alias("corr"))


# ---------------------------------------------------------------- all jurisdictions together


def _scaled(column: str) -> Column:
    """Values of an array column of rows, from 0 at its smallest to 1 at its largest."""
    values = F.transform("rows", lambda r: r[column])
    low, high = F.array_min(values), F.array_max(values)
    return F.transform(values, lambda v: (v - low) / F.when(high > low, high - low))


def pooled_cases_study(series: DataFrame, cases: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """How each indicator moves with the month's cases, over all jurisdictions together.

    Both are rescaled to 0..1 within a jurisdiction. Least squares then fits one slope
    beside a level for each jurisdiction and each month, with standard errors that allow
    for any correlation within a jurisdiction. Jurisdictions where either is constant
    are left out. One row per indicator: ``jurisdictions, n, slope, std_err, p_value``.

    Levels of jurisdictions vanish by centring each one's rows. What is left of the
    month levels is a system as wide as there are months: tasks add up its parts,
    and only those sums reach the driver, which solves it.
    """
    months = [d.date() for d in pd.date_range(start, end, freq="MS")]
    number = F.create_map(*[F.lit(x) for i, month in enumerate(months) for x in (month, i)])
    rows = with_earlier_cases(series, cases, 0).select("jurisdiction", "indicator", number[F.col("month")].alias("t"), "cases", "value")
    groups = rows.groupBy("indicator", "jurisdiction").agg(F.collect_list(F.struct("t", "cases", "value")).alias("rows"))
    groups = groups.select("indicator", "jurisdiction", F.transform("rows", lambda r: r["t"]).alias("t"),
                           _scaled("cases").alias("x"), _scaled("value").alias("y"))
    groups = persist_table(groups.where("x[0] is not null and y[0] is not null"), "scaled-series")
    width = len(months)

    def centred(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which months each row of the frame has, and its centred x and y there."""
        has, values = np.zeros((len(frame), width)), np.zeros((2, len(frame), width))
        for i, (t, x, y) in enumerate(zip(frame["t"], frame["x"], frame["y"])):
            has[i, t], values[0, i, t], values[1, i, t] = 1, x - np.mean(x), y - np.mean(y)
        return has, *values

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for indicator, frame in batch.groupby("indicator"):
                has, x, y = centred(frame)
                left = np.diag(has.sum(axis=0)) - (has / has.sum(axis=1, keepdims=True)).T @ has
                sums = np.concatenate([left.ravel(), x.sum(axis=0), y.sum(axis=0)])
                yield pd.DataFrame({"indicator": indicator, "place": np.arange(len(sums)), "total": sums})

    totals = (groups.mapInPandas(add_up, "indicator string, place long, total double")
              .groupBy("indicator", "place").agg(F.sum("total").alias("total")).toPandas().sort_values("place"))
    levels = {}
    for indicator, frame in totals.groupby("indicator"):
        sums = frame["total"].to_numpy()
        levels[indicator] = np.linalg.pinv(sums[:width * width].reshape(width, width), hermitian=True, rcond=1e-10) \
            @ sums[width * width:].reshape(2, width).T

    def unexplained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for indicator, frame in batch.groupby("indicator"):
                has, x, y = centred(frame)
                u, v = (part - has * (level - (has @ level / has.sum(axis=1))[:, None])
                        for part, level in zip((x, y), levels[indicator].T))
                yield pd.DataFrame({"indicator": indicator, "n": has.sum(axis=1).astype(int), "uu": (u * u).sum(axis=1), "uv": (u * v).sum(axis=1)})

    parts = persist_table(groups.mapInPandas(unexplained, "indicator string, n long, uu double, uv double"), "unexplained")
    sums = parts.groupBy("indicator").agg(F.count("*").alias("jurisdictions"), F.sum("n").alias("n"), F.sum("uu").alias("all_uu"),
                                          F.sum("uv").alias("all_uv"))
    sums = sums.withColumn("slope", F.when(F.col("all_uu") >= 1e-9, F.col("all_uv") / F.col("all_uu")))
    spread = parts.join(F.broadcast(sums.select("indicator", "slope")), "indicator").groupBy("indicator").agg(
        F.sum(F.pow(F.col("uv") - F.col("slope") * F.col("uu"), 2)).alias("spread"))
    names = series.sparkSession.createDataFrame([(name,) for name in INDICATORS], "indicator string")
    out = names.join(sums, "indicator", "left").join(spread, "indicator", "left")
    count = F.coalesce("jurisdictions", F.lit(0))
    error = F.when((count >= 3) & F.col("slope").isNotNull(), F.sqrt(count / (count - 1) * F.col("spread")) / F.col("all_uu"))
    return out.select("indicator", count.alias("jurisdictions"), F.coalesce("n", F.lit(0)).alias("n"), "slope", error.alias("std_err"),
                      t_two_sided_p_udf(F.try_divide("slope", error), (count - 1).cast("double")).alias("p_value"))


INDICATORS = ("homeless", "employed", "arrests", "shootings", "medicaid", "anxiety")


# ---------------------------------------------------------------- jobs


def run_trend_season_excess(spark: SparkSession, source: str) -> DataFrame:
    ex = Extracts(spark, source)
    return trend_season_excess(long_series({
        "arrests": monthly_arrests(ex.table("arrests")), "shootings": monthly_shootings(ex.table("shootings")),
        "employed": nonfarm_employment(ex.table("employment_monthly"))}))


def _study(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    ex = Extracts(spark, source)
    return study_indicators(ex), monthly_cases(epidemic_daily_clean(ex.table("epidemic_daily"), districts=False))


def run_lead_lag_study(spark: SparkSession, source: str) -> DataFrame:
    return lead_lag_study(*_study(spark, source))


def run_pooled_cases_study(spark: SparkSession, source: str) -> DataFrame:
    return pooled_cases_study(*_study(spark, source))
