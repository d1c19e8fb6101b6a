"""Arithmetic on measures: excess scores, exposures and row totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def pscore(observed: Column | str, baseline: Column | str, scale: float = 1.0) -> Column:
    """Relative excess ``scale * (observed - baseline) / baseline``.

    NULL when either side is NULL or the baseline is 0. With ``scale=100`` it
    is a percentage. This is a relative excess, not a p-value.
    """
    x, b = _col(observed), _col(baseline)
    diff = x - b if scale == 1 else F.lit(float(scale)) * (x - b)
    return F.try_divide(diff, b).cast("double")


def per_exposure(value: Column | str, exposure: Column | str) -> Column:
    """``value / exposure`` where a missing exposure counts as 1 and an exposure
    of 0 gives NULL."""
    return F.try_divide(_col(value), F.coalesce(_col(exposure), F.lit(1))).cast("double")


def row_total(cols: list[Column | str]) -> Column:
    """Sum across a row; one NULL part makes the total NULL."""
    return reduce(lambda a, b: a + b, [_col(c) for c in cols])


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
