"""Whole-frame column operations on made-up rows."""

import datetime as dt

from aftershock.operators import columns


def test_casts_fills_and_parts(spark):
    df = spark.createDataFrame([("1,5", "12.7", None, dt.date(2020, 2, 10)), ("x", None, 3, None)],
                               "a string, b string, c long, d date")
    cast = columns.cast_columns(df, ["b"], "bigint").collect()
    assert [r.b for r in cast] == [12, None]
    assert [r.b for r in columns.fill_blank(df).collect()] == ["12.7", ""]
    assert [r.c for r in columns.fill_zero(df).collect()] == [0, 3]
    assert columns.fill_zero(df).collect()[1].b is None
    parts = columns.calendar_parts(df, "d").collect()[0]
    assert (parts.year, parts.month, parts.day, parts.month_end) == (2020, 2, 10, dt.date(2020, 2, 29))
    assert columns.format_dates(df, ["d"]).collect()[0].d == "2020-02-10"
    assert [r.f for r in columns.first_present(df, ["b", "a"], "f").collect()] == ["12.7", "x"]
    assert columns.select_columns(df, ["d", "a"]).columns == ["d", "a"]
    assert columns.drop_columns(df, ["a", "zz"]).columns == ["b", "c", "d"]


def test_clean_labels_applies_rules_in_order(spark):
    df = spark.createDataFrame([("Trade, Transportation, and Utilities",)], "s string")
    out = columns.clean_labels(df, "s", [(" ", "_"), (",", "")], out="label").collect()[0]
    assert out.label == "Trade_Transportation_and_Utilities"
