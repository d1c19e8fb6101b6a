"""Joins that put series side by side on a calendar."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_to_calendar(spine: DataFrame, series: DataFrame, on: Sequence[str],
                      present_col: str | None = None) -> DataFrame:
    """Left join from the spine, so a missing period becomes a row of NULLs.

    ``series`` must have one row per ``on`` key. ``present_col`` adds a
    boolean that is true where ``series`` had a row.
    """
    if present_col:
        series = series.withColumn(present_col, F.lit(True))
    out = spine.join(series, list(on), "left")
    if present_col:
        out = out.withColumn(present_col, F.coalesce(F.col(present_col), F.lit(False)))
    return out


def join_on_period(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left equi-join of aggregates; the left side decides which periods exist."""
    return left.join(right, list(on), "left")


def join_month_end(monthly: DataFrame, daily: DataFrame, keys: Sequence[str],
                   month_col: str, date_col: str, cols: Sequence[str]) -> DataFrame:
    """Attach the daily row dated exactly on the month's last calendar day,
    else NULLs (no carrying back from earlier days)."""
    right = daily.select(*keys, F.col(date_col).alias("__month_end"), *cols)
    left = monthly.withColumn("__month_end", F.last_day(month_col))
    return left.join(right, [*keys, "__month_end"], "left").drop("__month_end")


def assemble_panel(base: DataFrame, frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Fold left joins onto ``base``; each frame has one row per ``on`` key."""
    return reduce(lambda rows, frame: join_on_period(rows, frame, on), frames, base)


def complete_series(rows: DataFrame, keys: Sequence[str], date: str, start: str, end: str,
                    step: str = "day") -> DataFrame:
    """The distinct rows of every series, and a row of NULLs for each day (or
    month) from ``start`` to ``end`` on which a series has none.

    Rows without a date only name a series. Each series is gathered once, so
    the input is read and shuffled once, and windows over ``keys`` need no
    further shuffle. Use it on series whose length the calendar bounds.
    """
    values = [f for f in rows.schema.fields if f.name not in (*keys, date)]
    found = rows.groupBy(*keys).agg(F.collect_set(F.struct(date, *[f.name for f in values])).alias("_rows"))
    dated = F.filter("_rows", lambda row: row[date].isNotNull())
    calendar = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr(f"interval 1 {step}"))
    missing = F.array_except(calendar, F.transform(dated, lambda row: row[date]))
    blank = F.transform(missing, lambda day: F.struct(
        day.alias(date), *[F.lit(None).cast(f.dataType).alias(f.name) for f in values]))
    return found.select(*keys, F.inline(F.concat(dated, blank)))
