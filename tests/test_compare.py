"""The comparison helper itself notices differences."""

import datetime as dt

from tests.compare import same_rows


def test_equal_rows_in_any_order():
    a = [(1, "x", 0.5), (2, None, dt.date(2020, 1, 1))]
    assert same_rows(a, list(reversed(a))) is None


def test_value_null_and_count_differences_are_reported():
    assert same_rows([(1, 0.5)], [(1, 0.5000001)]) is not None
    assert same_rows([(1, None)], [(1, 0.0)]) is not None
    assert same_rows([(1,)], [(1,), (1,)]) is not None
    assert same_rows([("a",)], [("b",)]) is not None
