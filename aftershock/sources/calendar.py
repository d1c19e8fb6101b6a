"""Calendar spines generated from parameters, never read from a file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_spine(keys: DataFrame, start: str | dt.date, end: str | dt.date,
                   step: str = "day", date_col: str = "date") -> DataFrame:
    """Every distinct key row of ``keys`` crossed with every period from
    ``start`` to ``end`` inclusive.

    ``step`` is 'day' or 'month' (month starts). The dates come from
    ``explode(sequence(...))`` on each key row, so the spine is generated in
    parallel per key and needs no join; its size is keys times periods.
    """
    interval = {"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH"}[step]
    seq = F.sequence(F.lit(_date(start)), F.lit(_date(end)), F.expr(interval))
    return keys.distinct().withColumn(date_col, F.explode(seq))


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
