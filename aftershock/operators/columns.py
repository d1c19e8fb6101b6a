"""Whole-frame column operations: projection, casts, fills and derived parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep ``cols`` in that order (the scan then reads only those)."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove ``cols``; names absent from ``df`` are ignored."""
    return df.drop(*cols)


def cast_columns(df: DataFrame, cols: Sequence[str], type_name: str) -> DataFrame:
    """Cast many columns in one projection; text that does not convert gives
    NULL in any ANSI mode. Fractional text for integer types is truncated
    toward zero ('12.7' is 12)."""
    integral = type_name in ("tinyint", "smallint", "int", "integer", "bigint", "long")
    def cast(c):
        text = F.col(c).cast("string")
        if integral:
            return text.try_cast("decimal(38,10)").try_cast(type_name)
        return text.try_cast(type_name)
    return df.withColumns({c: cast(c) for c in cols})


def fill_blank(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL becomes '' in text columns (all of them by default)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.na.fill("", [c for c in text if cols is None or c in cols])


def fill_zero(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL becomes 0 in numeric columns (all of them by default); text
    columns are left alone."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.na.fill(0, [c for c in numeric if cols is None or c in cols])


def clean_labels(df: DataFrame, col: str, rules: Sequence[tuple[str, str]], out: str | None = None) -> DataFrame:
    """Apply ordered regular-expression rewrites ``(pattern, replacement)`` to
    a label column, e.g. ``[(" ", "_"), (",", "")]``."""
    expr = F.col(col)
    for pattern, replacement in rules:
        expr = F.regexp_replace(expr, pattern, replacement)
    return df.withColumn(out or col, expr)


def format_dates(df: DataFrame, cols: Sequence[str], pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Dates to text, for output files that want ISO dates as text."""
    return df.withColumns({c: F.date_format(c, pattern) for c in cols})


def calendar_parts(df: DataFrame, date: str, prefix: str = "") -> DataFrame:
    """Adds year, month, day of month and the month's last day."""
    return df.withColumns({f"{prefix}year": F.year(date), f"{prefix}month": F.month(date),
                           f"{prefix}day": F.dayofmonth(date), f"{prefix}month_end": F.last_day(date)})


def first_present(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """The first non-null of ``cols`` (of one type), left to right."""
    return df.withColumn(out, F.coalesce(*[F.col(c) for c in cols]))
