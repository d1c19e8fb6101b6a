"""Series operators on small worked cases (made-up values)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aftershock.operators.align import join_month_end
from aftershock.operators.excess import same_slot_pscore, trailing_pscore
from aftershock.operators.periods import filter_study_months, monthly_distinct, union_extracts
from aftershock.operators.quality import missing_runs
from aftershock.operators.windows import (fill_expanding_mean, fill_lagged_mean, fill_mean, running_total,
                                          trailing_mean)
from aftershock.sources.calendar import calendar_spine

D0 = dt.date(2020, 1, 1)


def series(spark, values, keys=("a",)):
    rows = [(k, D0 + dt.timedelta(days=i), v) for k in keys for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, d date, v long")


def ordered(df, col):
    return [r[col] for r in df.orderBy("k", "d").collect()]


def test_running_total_of_confirmed_plus_probable(spark):
    df = spark.createDataFrame([("a", D0, 1, 0), ("a", D0 + dt.timedelta(1), 2, 1), ("a", D0 + dt.timedelta(2), 0, 3)],
                               "k string, d date, c long, p long")
    out = running_total(df, ["k"], "d", {"cum": F.col("c") + F.col("p")})
    assert ordered(out, "cum") == [1, 4, 7]


def test_trailing_mean_counts_49_rows(spark):
    out = trailing_mean(series(spark, list(range(1, 51))), ["k"], "d", {"v": "m"})
    got = ordered(out, "m")
    assert got[0] == 1 and got[48] == 25 and got[49] == 26


def test_trailing_pscore_skips_nulls_and_starts_at_zero(spark):
    out = trailing_pscore(series(spark, [10, 20, None, 30]), ["k"], "d", {"v": "p"}, preceding=2)
    got = ordered(out, "p")
    assert got[0] == 0 and got[1] == pytest.approx(33.333333, abs=1e-6) and got[2] is None
    assert got[3] == pytest.approx(20.0)


def test_trailing_pscore_is_scale_free_and_keyed(spark):
    vals = [3, 5, 8, 2, 9, 4]
    one = ordered(trailing_pscore(series(spark, vals), ["k"], "d", {"v": "p"}, preceding=3), "p")
    scaled = ordered(trailing_pscore(series(spark, [7 * v for v in vals]), ["k"], "d", {"v": "p"}, preceding=3), "p")
    assert one == pytest.approx(scaled)
    both = trailing_pscore(series(spark, vals, keys=("a", "b")).repartition(5), ["k"], "d", {"v": "p"}, preceding=3)
    got = both.orderBy("k", "d").collect()
    assert [r.p for r in got[:6]] == pytest.approx(one) and [r.p for r in got[6:]] == pytest.approx(one)


def test_fill_lagged_mean_does_not_feed_on_fills(spark):
    out = fill_lagged_mean(series(spark, [10, 20] + [None] * 9), ["k"], "d", {"v": "f"}, n=8)
    assert ordered(out, "f") == [10, 20] + [15] * 7 + [20, None]


def test_fill_expanding_mean(spark):
    out = fill_expanding_mean(series(spark, [10, 20] + [None] * 9), ["k"], "d", {"v": "f"})
    assert ordered(out, "f") == [10, 20] + [15] * 9


def test_fill_mean_keeps_observed_values(spark):
    out = fill_mean(series(spark, [1, None, 2]), ["k"], {"v": "f"}, flags={"v": "was"})
    assert ordered(out, "f") == [1, 1.5, 2] and ordered(out, "was") == [False, True, False]


def test_same_day_baseline_and_leap_day(spark):
    rows = [("a", dt.date(2018, 3, 1), 100), ("a", dt.date(2019, 3, 1), 200), ("a", dt.date(2020, 2, 29), 50),
            ("a", dt.date(2020, 3, 1), 180)]
    df = spark.createDataFrame(rows, "k string, d date, v long")
    left = same_slot_pscore(df, ["k"], "d", "v", "v", 2018, 2020, how="left").where(F.year("d") == 2020)
    got = {r.d: r.pscore for r in left.collect()}
    assert got[dt.date(2020, 3, 1)] == pytest.approx(0.2) and got[dt.date(2020, 2, 29)] is None
    inner = same_slot_pscore(df, ["k"], "d", "v", "v", 2018, 2020, how="inner").where(F.year("d") == 2020)
    assert [r.d for r in inner.collect()] == [dt.date(2020, 3, 1)]


def test_month_end_join_does_not_carry_back(spark):
    months = spark.createDataFrame([("a", dt.date(2020, 2, 1)), ("a", dt.date(2020, 3, 1))], "k string, m date")
    days = spark.createDataFrame([("a", dt.date(2020, 2, 29), 5), ("a", dt.date(2020, 3, 30), 9)],
                                 "k string, d date, v long")
    out = join_month_end(months, days, ["k"], "m", "d", ["v"]).orderBy("m")
    assert [r.v for r in out.collect()] == [5, None]


def test_union_and_distinct_count(spark):
    cur = spark.createDataFrame([("a", D0), ("b", D0), ("b", D0)], "id string, d date")
    hist = spark.createDataFrame([("b", D0), ("c", D0)], "id string, d date")
    assert union_extracts(cur, hist).count() == 3
    both = cur.unionByName(hist).withColumn("k", F.lit("x"))
    assert monthly_distinct(both, ["k"], "d", "id").collect()[0]["count"] == 3


def test_calendar_spine_has_leap_days_and_no_gaps(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    spine = calendar_spine(keys, "2020-02-27", "2020-03-01")
    assert spine.count() == 8
    assert spine.where(F.col("date") == dt.date(2020, 2, 29)).count() == 2


def test_study_month_filter_drops_every_january(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 5),), (dt.date(2020, 2, 1),), (dt.date(2021, 1, 3),),
                                (dt.date(2019, 5, 1),)], "d date")
    assert [r.d for r in filter_study_months(df, "d").collect()] == [dt.date(2020, 2, 1)]


def test_missing_runs(spark):
    days = [dt.date(2020, 1, d) for d in (1, 2, 5, 6, 10)]
    df = spark.createDataFrame([("a", d) for d in days] + [("a", None)], "k string, d date")
    got = [(r.gap_start.day, r.gap_end.day, r.days) for r in missing_runs(df, ["k"], "d").orderBy("gap_start").collect()]
    assert got == [(3, 4, 2), (7, 9, 3)]
