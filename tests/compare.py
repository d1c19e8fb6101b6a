"""Order-free comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0) and False:
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """None when both row lists hold the same rows in any order, else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return f"width {len(ra)} != {len(re_)}"
        for va, ve in zip(ra, re_):
            if va is None or ve is None:
                if va is not ve:
                    return f"null mismatch: {ra} vs {re_}"
            elif isinstance(va, float) or isinstance(ve, float):
                if not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_):
                    return f"value mismatch: {ra} vs {re_}"
            elif str(va) != str(ve):
                return f"value mismatch: {ra} vs {re_}"
    return None
