"""Running totals, trailing and expanding means, and the fills built on them.

All frames count rows. Run them on a series with one row per key and period
(a calendar spine for daily series), so that rows are periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], date: str):
    return Window.partitionBy(*keys).orderBy(date) if keys else Window.orderBy(date)


def running_total(df: DataFrame, keys: Sequence[str], date: str, cols: dict[str, Column | str]) -> DataFrame:
    """Adds running sums up to and including the row; ``cols`` maps output
    name to a column or expression (e.g. confirmed plus probable deaths)."""
    w = series_window(keys, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({out: F.sum(c).over(w) for out, c in cols.items()})


def trailing_mean(df: DataFrame, keys: Sequence[str], date: str, cols: dict[str, str],
                  preceding: int = 48) -> DataFrame:
    """Mean of the non-null values over the row and up to ``preceding`` rows
    before it; no minimum length, so a first row is its own mean."""
    w = series_window(keys, date).rowsBetween(-preceding, Window.currentRow)
    return df.withColumns({out: F.avg(src).over(w).cast("double") for src, out in cols.items()})


def lagged_mean(df: DataFrame, keys: Sequence[str], date: str, cols: dict[str, str], n: int = 8) -> DataFrame:
    """Mean of the non-null values of the ``n`` rows before, excluding the row."""
    w = series_window(keys, date).rowsBetween(-n, -1)
    return df.withColumns({out: F.avg(src).over(w).cast("double") for src, out in cols.items()})


def expanding_mean(df: DataFrame, keys: Sequence[str], date: str, cols: dict[str, str]) -> DataFrame:
    """Mean of the non-null values of all earlier rows, excluding the row."""
    w = series_window(keys, date).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns({out: F.avg(src).over(w).cast("double") for src, out in cols.items()})


def fill_lagged_mean(df: DataFrame, keys: Sequence[str], date: str, cols: dict[str, str], n: int = 8) -> DataFrame:
    """Value when present, else the mean of the observed values of the ``n``
    rows before. Filled values never feed later fills, so the (n+1)-th missing
    row of a run stays NULL."""
    w = series_window(keys, date).rowsBetween(-n, -1)
    return df.withColumns({out: F.coalesce(F.col(src).cast("double"), F.avg(src).over(w))
                           for src, out in cols.items()})


def fill_expanding_mean(df: DataFrame, keys: Sequence[str], date: str, cols: dict[str, str]) -> DataFrame:
    """Value when present, else the mean of all earlier observed values."""
    w = series_window(keys, date).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns({out: F.coalesce(F.col(src).cast("double"), F.avg(src).over(w))
                           for src, out in cols.items()})


def fill_mean(df: DataFrame, keys: Sequence[str], cols: dict[str, str],
              flags: dict[str, str] | None = None) -> DataFrame:
    """Value when present, else the key's mean of that column over ``df``
    (as a double, never truncated). ``flags`` maps a source column to a
    boolean output that is true where a NULL was replaced."""
    w = Window.partitionBy(*keys)
    out = df.withColumns({o: F.coalesce(F.col(s).cast("double"), F.avg(s).over(w)) for s, o in cols.items()})
    if flags:
        out = out.withColumns({f: F.col(s).isNull() & F.col(cols[s]).isNotNull() for s, f in flags.items()})
    return out
