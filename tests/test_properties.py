"""Properties of the series operators over generated series (made-up values)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aftershock.operators.excess import trailing_pscore
from aftershock.operators.windows import fill_expanding_mean, fill_lagged_mean

D0 = dt.date(2020, 1, 1)
values = st.lists(st.one_of(st.none(), st.integers(min_value=1, max_value=10_000)), min_size=1, max_size=40)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, series_by_key):
    rows = [(k, D0 + dt.timedelta(days=i), v) for k, vs in series_by_key.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "k string, d date, v long")


@FAST
@given(a=values, b=values)
def test_fills_keep_observed_values_and_keys_do_not_mix(spark, a, b):
    both = frame(spark, {"a": a, "b": b}).repartition(3)
    for fill in (lambda df: fill_lagged_mean(df, ["k"], "d", {"v": "f"}, n=8),
                 lambda df: fill_expanding_mean(df, ["k"], "d", {"v": "f"})):
        rows = fill(both).orderBy("k", "d").collect()
        assert all(r.f == r.v for r in rows if r.v is not None)
        alone = fill(frame(spark, {"a": a})).orderBy("d").collect()
        assert [r.f for r in rows if r.k == "a"] == [r.f for r in alone]


@FAST
@given(a=values, factor=st.integers(min_value=2, max_value=50))
def test_pscores_are_scale_free(spark, a, factor):
    base = trailing_pscore(frame(spark, {"a": a}), ["k"], "d", {"v": "p"}).orderBy("d").collect()
    scaled = trailing_pscore(frame(spark, {"a": [None if v is None else v * factor for v in a]}),
                             ["k"], "d", {"v": "p"}).orderBy("d").collect()
    for x, y in zip(base, scaled):
        assert (x.p is None) == (y.p is None)
        if x.p is not None:
            assert abs(x.p - y.p) <= 1e-9 * max(1.0, abs(x.p))
