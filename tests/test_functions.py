"""Column expressions on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aftershock.functions.arithmetic import per_exposure, pscore, row_total
from aftershock.functions.dates import date_from_parts, parse_date, pattern_regex
from aftershock.functions.text import (canonical_label, identifier_label, normalized_name, null_sentinel,
                                       whole_number)
from aftershock.sources.extracts import header_mapping


def col_values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_whole_number_from_count_text(spark):
    rows = [("1,234",), ("",), ("12.7",), ("n/a",), (" 7 ",), ("-3.9",), (None,), ("null",), ("N/A",)]
    assert col_values(spark, rows, "s string", whole_number("s")) == [1234, None, 12, None, 7, -3, None, None, None]


def test_null_sentinel_only_matches_the_exact_token(spark):
    assert col_values(spark, [("null",), ("NULL",), ("7",), (" null",)], "s string",
                      null_sentinel("s")) == [None, "NULL", "7", " null"]


def test_per_exposure_counts_missing_as_one_and_zero_as_null(spark):
    rows = [(12.0, None), (12.0, 0), (12.0, 4)]
    assert col_values(spark, rows, "v double, e long", per_exposure("v", "e")) == [12.0, None, 3.0]


def test_pscore_nulls_and_scale(spark):
    rows = [(12.0, 10.0), (None, 10.0), (5.0, 0.0), (5.0, None)]
    got = col_values(spark, rows, "x double, b double", pscore("x", "b", 100))
    assert got[0] == pytest.approx(20.0) and got[1:] == [None, None, None]


def test_row_total_null_when_any_part_is_null(spark):
    assert col_values(spark, [(1, 2), (1, None)], "a long, b long", row_total(["a", "b"])) == [3, None]


@pytest.mark.parametrize("pattern,text,expected", [
    ("MM/dd/yyyy", "03/01/2020", dt.date(2020, 3, 1)),
    ("MM/dd/yyyy", "3/1/2020", None),
    ("MM/dd/yyyy", "02/30/2020", None),
    ("MM/dd/yyyy", "02/29/2020", dt.date(2020, 2, 29)),
    ("MM/dd/yyyy", "2020-03-01", None),
    ("MM/dd/yyyy", "", None),
    ("MM/dd/yyyy", "13/01/2020", None),
    ("M/d/yyyy", "4/1/2020", dt.date(2020, 4, 1)),
    ("M/d/yyyy", "04/01/2020", dt.date(2020, 4, 1)),
    ("yyyy/M/d", "2014/1/15", dt.date(2014, 1, 15)),
    ("M/d/yy", "2/1/20", dt.date(2020, 2, 1)),
])
def test_parse_date_is_strict(spark, pattern, text, expected):
    assert col_values(spark, [(text,)], "s string", parse_date("s", pattern)) == [expected]


def test_parse_date_ignores_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert col_values(spark, [("02/30/2020",), ("x",)], "s string",
                              parse_date("s", "MM/dd/yyyy")) == [None, None]
            assert col_values(spark, [("1,5x",)], "s string", whole_number("s")) == [None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_pattern_regex_needs_all_fields():
    assert pattern_regex("MM/dd/yyyy")[0] == r"^(\d{2})/(\d{2})/(\d{4})$"
    with pytest.raises(ValueError):
        pattern_regex("MM/yyyy")


def test_date_from_parts_rejects_annual_rows(spark):
    rows = [(2020, 2), (2020, 13), (2020, 0), (None, 3)]
    assert col_values(spark, rows, "y int, m int", date_from_parts("y", "m")) == [dt.date(2020, 2, 1), None, None, None]


def test_labels(spark):
    rows = [("Trade, Transportation, and Utilities",), ("Securities, Commodity Contracts, Investments ",)]
    assert col_values(spark, rows, "s string", identifier_label("s")) == [
        "Trade_Transportation_and_Utilities", "Securities_Commodity_Contracts_Investments_"]
    names = ["Northbank", "Old Harbor"]
    rows = [("Old Harbor ",), ("OLD HARBOR",), ("northbank",), ("Elsewhere",), (None,)]
    assert col_values(spark, rows, "s string", canonical_label("s", names)) == [
        "Old Harbor", "Old Harbor", "Northbank", None, None]


def test_header_names_and_collisions(spark):
    assert normalized_name(" Adult Day-Health ") == "Adult_Day_Health"
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError):
        header_mapping(df)
    ok = spark.createDataFrame([(1,)], "`Adult Day Health` int")
    assert header_mapping(ok) == [(1, "Adult Day Health", "Adult_Day_Health")]
    assert F is not None
