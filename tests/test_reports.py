"""Delivered text against Parquet, and the archive, scorecard and chart series against the reports' rows."""

from __future__ import annotations

import csv
import glob
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from aftershock.plans.delivery import TEXT_COUNTS, TEXT_FRACTIONS, csv_extract_run
from aftershock.plans.panel import indicator_panel
from aftershock.plans.reports import (CHARTS, SCORES, excess_reports, report_archive, shock_chart_series, shock_scorecard)
from aftershock.sources.extracts import EXTRACTS, Extracts, normalize_headers
from aftershock.sources.sinks import MARKER, publish_csv_report, read_csv, write_csv
from tests.compare import same_rows

# Made-up names that text formats tend to change.
NAMES = [None, "", " J 1 ", 'say "J2"', "J,3", "J\n4", "J\r\n5", "\\", "null", "é"]


@pytest.fixture(scope="module")
def reports(spark, odd):
    return {name: report.persist() for name, report in excess_reports(Extracts(spark, odd)).items()}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_text_extracts_give_the_same_reports(spark, odd, reports):
    folder, raw = tempfile.mkdtemp(prefix="text-"), Extracts(spark, odd)
    for name in EXTRACTS:
        table = raw.table(name)
        write_csv(table.select(*[F.col(f"`{c}`").cast("string").alias(f"{c}\t") for c in table.columns]), f"{folder}/{name}.csv")
    counts = {(r.table, r.column): r for r in csv_extract_run(Extracts(spark, folder, fmt="csv"), f"{folder}/run").collect()}
    for name, report in {**reports, "indicator_panel": indicator_panel(raw)}.items():
        assert same_rows(rows(spark.read.parquet(f"{folder}/run/reports/{name}.parquet").select(*report.columns)), rows(report)) is None, name
    assert len(counts) == 18
    for name, columns in {**TEXT_COUNTS, **TEXT_FRACTIONS}.items():
        table = normalize_headers(raw.table(name)).toPandas()
        for column in columns:
            values = [v or "" for v in table[column]]
            blank = sum(not v.strip() for v in values)
            read = sum(bool(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v.replace(",", "").strip())) for v in values)
            assert tuple(counts[name, column])[2:] == (read, blank, len(values) - read - blank)


def test_text_reads_back_unchanged_and_in_date_order(spark):
    days = [f"2020-0{1 + i % 7}-11" for i in range(400)]
    made = spark.createDataFrame([(NAMES[i % len(NAMES)], day, i) for i, day in enumerate(days)], "jurisdiction string, date string, n int")
    made = made.withColumn("date", F.to_date("date")).repartition(5)
    folder = tempfile.mkdtemp(prefix="report-")
    done = publish_csv_report(made, folder, "made")
    assert publish_csv_report(made, folder, "made") == done  # complete already, so nothing is written again
    assert same_rows(rows(read_csv(spark, done, made.schema)), rows(made)) is None
    seen = []
    for path in sorted(glob.glob(f"{done}/part-*")):
        with open(path, newline="") as file:
            seen += [line["date"] for line in csv.DictReader(file)]
    assert seen == sorted(days) and len(glob.glob(f"{folder}/made/{MARKER}")) == 1


def test_table_of_contents(reports):
    got = rows(report_archive(reports, tempfile.mkdtemp(prefix="archive-")))
    expected = []
    for name, report in reports.items():
        months = sorted(r.date.replace(day=1) for r in report.select("date").collect())
        for month in sorted(set(months)):
            first = months.index(month) + 1
            expected.append((name, month, months.count(month), first, first + months.count(month) - 1))
    assert same_rows(got, expected) is None


def test_scorecard(spark, reports):
    expected = {}
    for indicator, (report, column, percent, condition) in SCORES.items():
        table = reports[report].where(condition or "true")
        for r in sorted(table.select("jurisdiction", "date", column).collect(), key=lambda r: r.date):
            if r[2] is not None and str(r.date) >= "2020-03-01":
                expected.setdefault((r.jurisdiction, indicator), []).append((r[2] * percent, r.date))
    flat = []
    for key, scores in expected.items():
        peak, last = max(scores, key=lambda s: abs(s[0])), scores[-1]
        flat.append((*key, len(scores), *peak, *last, last[0] / peak[0] if peak[0] else None))
    assert same_rows(rows(shock_scorecard(reports)), flat) is None


def test_scorecard_takes_the_earliest_of_equal_peaks(spark, reports):
    made = {name: report.limit(0) for name, report in reports.items()}
    rows = [("a", "2020-02-01", 9.0), ("a", "2020-03-01", 0.5), ("a", "2020-04-01", -0.5), ("a", "2020-05-01", None), ("b", "2020-06-01", 0.0)]
    made["shelter_excess_daily"] = spark.createDataFrame(rows, "jurisdiction string, d string, total_pscore double").withColumn("date", F.to_date("d"))
    got = {r.jurisdiction: r for r in shock_scorecard(made).collect()}
    assert (got["a"].scores, got["a"].peak, str(got["a"].peak_date), got["a"].last, got["a"].remaining) == (2, 50.0, "2020-03-01", -50.0, -1.0)
    assert got["b"].peak == 0 and got["b"].remaining is None


def test_chart_series(reports):
    got = {(r.chart, r.jurisdiction, r.date, r.series): (r.value, r.filled) for r in shock_chart_series(reports).collect()}
    count = 0
    for chart, (report, scores, fills) in CHARTS.items():
        table = reports[report].toPandas()
        for series in [*scores, "cases"]:
            means = table.groupby("jurisdiction")[series].mean()
            for name, date, value in zip(table["jurisdiction"], table["date"], table[series]):
                count += 1
                missing, mean = value != value or value is None, means.get(name)
                filled = missing and fills and series != "cases" and mean == mean
                shown, flag = got[chart, name, date, series]
                assert flag == filled
                assert shown is None if missing and not filled else shown == pytest.approx(mean if filled else value)
    assert count == len(got)
