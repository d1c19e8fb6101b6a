"""Excess scores: trailing, same-day and same-month baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftershock.functions.arithmetic import pscore
from aftershock.operators.periods import filter_years
from aftershock.operators.windows import series_window


def trailing_pscore(df: DataFrame, keys: Sequence[str], date: str, cols: dict[str, str],
                    preceding: int = 48, scale: float = 100.0) -> DataFrame:
    """Excess of each value over the mean of itself and up to ``preceding``
    rows before: ``scale * (x - m) / m``; NULL if x or m is NULL or m is 0.

    Scores the whole history handed in; cut the report range afterwards.
    """
    w = series_window(keys, date).rowsBetween(-preceding, 0)
    return df.withColumns({out: pscore(F.col(src), F.avg(src).over(w), scale) for src, out in cols.items()})


def seasonal_baseline(df: DataFrame, keys: Sequence[str], date: str, cols: dict[str, str],
                      first_year: int, stop_year: int, slot: str = "day") -> DataFrame:
    """Mean of the non-null values per key and calendar slot over the years
    ``first_year`` to ``stop_year`` (exclusive).

    ``slot='day'`` groups by (month, day); ``slot='month'`` by month. The
    history is aggregated before it is joined to anything, so the baseline
    has one row per key and slot.
    """
    hist = filter_years(df, date, first_year, stop_year)
    slots = [F.month(date).alias("month")] + ([F.dayofmonth(date).alias("day")] if slot == "day" else [])
    return hist.groupBy(*keys, *slots).agg(*[F.avg(src).cast("double").alias(out) for src, out in cols.items()])


def same_slot_mean(value: str, keys: Sequence[str], date: str, first_year: int, stop_year: int,
                   slot: str = "day") -> Column:
    """The same mean as `seasonal_baseline`, as a column of the series itself:
    no second read and no join. NULL without history."""
    slots = [F.month(date)] + ([F.dayofmonth(date)] if slot == "day" else [])
    past = F.when((F.year(date) >= first_year) & (F.year(date) < stop_year), F.col(value))
    return F.avg(past).over(Window.partitionBy(*keys, *slots)).cast("double")


def attach_seasonal_baseline(df: DataFrame, baseline: DataFrame, keys: Sequence[str], date: str,
                             slot: str = "day", how: str = "left") -> DataFrame:
    """Join a seasonal baseline onto rows by key and calendar slot.

    ``how='left'`` keeps rows without history (NULL baseline); ``'inner'``
    drops them.
    """
    slot_cols = ["month"] + (["day"] if slot == "day" else [])
    tmp = {c: f"__slot_{c}" for c in slot_cols}
    parts = {"month": F.month(date), "day": F.dayofmonth(date)}
    keyed = df.withColumns({tmp[c]: parts[c] for c in slot_cols})
    base = baseline.withColumnsRenamed(tmp)
    return keyed.join(base, [*keys, *tmp.values()], how).drop(*tmp.values())


def same_slot_pscore(df: DataFrame, keys: Sequence[str], date: str, value: str, history: str,
                     first_year: int, stop_year: int, slot: str = "day", how: str = "left",
                     baseline_col: str = "baseline", pscore_col: str = "pscore",
                     scale: float = 1.0) -> DataFrame:
    """Scores ``value`` against the seasonal mean of ``history`` (usually the
    unfilled series) for the same calendar day or month in the base years."""
    base = seasonal_baseline(df, keys, date, {history: baseline_col}, first_year, stop_year, slot)
    out = attach_seasonal_baseline(df, base, keys, date, slot, how)
    return out.withColumn(pscore_col, pscore(value, baseline_col, scale))
