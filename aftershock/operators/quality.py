"""Data-quality operators: gaps, unparsed values and exact repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHORT_MARKS = 1 << 23


def missing_runs(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Maximal runs of days with no row between each key's first and last
    date: (keys..., gap_start, gap_end, days). Works on the distinct dates,
    so a series' cost is its own calendar, not its row count."""
    days = df.where(F.col(date).isNotNull()).select(*keys, date).distinct()
    prev = F.lag(date).over(Window.partitionBy(*keys).orderBy(date))
    stepped = days.withColumn("prev", prev)
    gaps = stepped.where(F.datediff(date, "prev") > 1)
    return gaps.select(*keys, F.date_add("prev", 1).alias("gap_start"), F.date_sub(date, 1).alias("gap_end"),
                       (F.datediff(date, "prev") - 1).cast("int").alias("days"))


def flagged_rows(df: DataFrame, table: str, issue: str, condition: Column) -> DataFrame:
    """Rows meeting ``condition``, grouped into (table, issue, record,
    occurrences), ``record`` being the row as JSON."""
    rec = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return (df.where(condition).groupBy(rec.alias("record")).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table"), F.lit(issue).alias("issue"), "record", "occurrences"))


def repeated_rows(df: DataFrame, table: str, issue: str = "exact_repeat") -> DataFrame:
    """Rows occurring more than once, as (table, issue, record, occurrences),
    occurrences counting the copies beyond the first.

    Only hashes of all rows are counted and moved. What repeats among them is sent to
    all tasks, shortened to one of ``SHORT_MARKS`` numbers, which bounds its size. Rows
    with such a number are then compared column by column, again with partial counts, so
    a group of copies holding a large share of the table is no burden to any task."""
    mark = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    short = F.pmod("__mark", F.lit(SHORT_MARKS)).cast("int").alias("__short")
    again = (df.groupBy(mark.alias("__mark")).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
             .select(short).distinct())
    rows = df.withColumn("__mark", mark).select(*df.columns, short).join(F.broadcast(again), "__short", "left_semi")
    counted = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    rec = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return counted.select(F.lit(table).alias("table"), F.lit(issue).alias("issue"), rec.alias("record"),
                          (F.col("__n") - 1).alias("occurrences"))
