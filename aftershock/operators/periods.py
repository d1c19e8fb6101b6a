"""Period aggregates, filters, pivots, unions and previews."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftershock.functions.dates import month_start


def monthly_sum(df: DataFrame, keys: Sequence[str], date: str,
                cols: dict[str, str], month_col: str = "month") -> DataFrame:
    """Sum of each column per key and month (day 1); ``cols`` maps source
    column to output name. Map-side partial sums keep the shuffle small."""
    return df.groupBy(*keys, month_start(date).alias(month_col)).agg(
        *[F.sum(src).alias(out) for src, out in cols.items()])


def monthly_mean(df: DataFrame, keys: Sequence[str], date: str,
                 cols: dict[str, str], month_col: str = "month") -> DataFrame:
    """Mean of the non-null values of each column per key and month."""
    return df.groupBy(*keys, month_start(date).alias(month_col)).agg(
        *[F.avg(src).cast("double").alias(out) for src, out in cols.items()])


def monthly_distinct(df: DataFrame, keys: Sequence[str], date: str, id_col: str,
                     out: str = "count", month_col: str = "month") -> DataFrame:
    """Exact number of distinct ``id_col`` per key and month.

    Spark plans this as a partial aggregate on (keys, month, id) and then a
    count, so a hot key is spread over its ids in the first shuffle. Rows
    without a date are dropped after the aggregate, so the date expression is
    evaluated once per row.
    """
    counts = df.groupBy(*keys, month_start(date).alias(month_col)).agg(F.count_distinct(id_col).alias(out))
    return counts.where(F.col(month_col).isNotNull())


def approx_monthly_distinct(df: DataFrame, keys: Sequence[str], date: str, id_col: str,
                            out: str = "approx_count", rsd: float = 0.01,
                            month_col: str = "month") -> DataFrame:
    """HyperLogLog estimate of distinct ``id_col`` per key and month.

    Each group keeps a sketch (at most about 16 KB at ``rsd=0.01``, less for few
    ids), merged map-side, so no id ever travels through the shuffle. With many
    groups a task sorts its rows and holds one sketch at a time.
    """
    registers = ceil(2 * log2(1.04 / rsd))
    counts = df.groupBy(*keys, month_start(date).alias(month_col)).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(id_col, registers)).alias(out))
    return counts.where(F.col(month_col).isNotNull())


def sum_by_date(df: DataFrame, keys: Sequence[str], date: str, cols: dict[str, Column | str]) -> DataFrame:
    """Sum of a column or expression per key and exact date."""
    return df.groupBy(*keys, date).agg(*[F.sum(c).alias(out) for out, c in cols.items()])


def mean_by_date(df: DataFrame, keys: Sequence[str], date: str, cols: dict[str, Column | str]) -> DataFrame:
    """Unweighted mean of the non-null values per key and exact date."""
    return df.groupBy(*keys, date).agg(*[F.avg(c).cast("double").alias(out) for out, c in cols.items()])


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def filter_period(df: DataFrame, date: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Inclusive date range. Apply it after any window that needs history."""
    return df.where(F.col(date).between(F.lit(_d(start)), F.lit(_d(end))))


def filter_cutoff(df: DataFrame, date: str, after: str | None = None, before: str | None = None) -> DataFrame:
    """Strict lower and/or upper date bound."""
    if after is not None:
        df = df.where(F.col(date) > F.lit(_d(after)))
    if before is not None:
        df = df.where(F.col(date) < F.lit(_d(before)))
    return df


def filter_years(df: DataFrame, date: str, first: int, stop: int) -> DataFrame:
    """Dates in years ``first`` (inclusive) to ``stop`` (exclusive), as a plain
    date range so it can reach the scan."""
    return df.where((F.col(date) >= F.lit(dt.date(first, 1, 1))) & (F.col(date) < F.lit(dt.date(stop, 1, 1))))


def filter_study_months(df: DataFrame, date: str, year: int = 2020, month: int = 2) -> DataFrame:
    """Keeps rows whose year is at least ``year`` and, separately, whose month
    number is at least ``month``: January is dropped in every year."""
    return df.where((F.year(date) >= year) & (F.month(date) >= month))


def filter_month_start(df: DataFrame, date: str) -> DataFrame:
    return df.where(F.dayofmonth(date) == 1)


def filter_month_end(df: DataFrame, date: str) -> DataFrame:
    return df.where(F.col(date) == F.last_day(date))


def pivot_wide(df: DataFrame, index: Sequence[str], category: str, values: Sequence[str],
               aggs: dict[str, Column], rename=None) -> DataFrame:
    """One row per ``index``, one column per category value and aggregate.

    Category values are given, so no job runs to discover them. Spark names
    the columns ``<value>_<aggregate>``; ``rename`` maps (value, aggregate) to
    a final name. A category absent for an index row gives NULL.
    """
    wide = df.groupBy(*index).pivot(category, list(values)).agg(
        *[a.alias(name) for name, a in aggs.items()])
    if len(aggs) == 1:
        (only,) = aggs
        wide = wide.withColumnsRenamed({v: f"{v}_{only}" for v in values})
    if rename is not None:
        wide = wide.withColumnsRenamed({f"{v}_{a}": rename(v, a) for v in values for a in aggs})
    return wide


def union_extracts(current: DataFrame, historic: DataFrame) -> DataFrame:
    """Distinct union of two extracts, matched by column position."""
    return distinct_rows(current.union(historic))


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def sort_by_date(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*cols)


def preview(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def _d(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
