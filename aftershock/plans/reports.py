"""The six excess reports together: building them from one set of extracts, their
text archive, the scorecard over all of them and the series behind their charts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aftershock.functions.dates import month_start
from aftershock.operators.windows import fill_mean
from aftershock.plans.employment import employment_excess
from aftershock.plans.epidemic import epidemic_daily_clean
from aftershock.plans.health import bed_availability_excess, enrollment_excess
from aftershock.plans.public_safety import public_safety_excess
from aftershock.plans.shelter import shelter_excess_by_area, shelter_excess_daily
from aftershock.session import persist_table, work_dir
from aftershock.sources.extracts import Extracts
from aftershock.sources.sinks import publish_csv_report

# Scores of the scorecard: indicator -> report, column, what turns it into percent, and which rows.
SCORES = {
    "chip": ("enrollment_excess", "chip_pscore", 1, None),
    "medicaid": ("enrollment_excess", "medicaid_pscore", 1, None),
    "nursing_beds": ("bed_availability_excess", "nursing_pscore", 1, None),
    "shootings": ("public_safety_excess", "shooting_pscore", 1, None),
    "arrests": ("public_safety_excess", "arrest_pscore", 1, None),
    "employed": ("employment_excess", "pscore", 100, "industry = 'Total_Nonfarm'"),
    "sheltered": ("shelter_excess_daily", "total_pscore", 100, None),
}
# Charts of scores beside cases: the report, its drawn scores, and whether gaps are filled.
CHARTS = {
    "enrollment": ("enrollment_excess", ["medicaid_pscore", "chip_pscore"], True),
    "beds": ("bed_availability_excess", ["nursing_pscore", "ventilator_hosp_pscore", "nursing_hosp_pscore"], True),
    "safety": ("public_safety_excess", ["shooting_pscore", "arrest_pscore"], False),
}


def excess_reports(ex: Extracts, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The excess reports over the extracts of ``ex``, all six or those named. The
    epidemic feed is cleaned once for all of them."""
    clean = persist_table(epidemic_daily_clean(ex.table("epidemic_daily")), "clean-feed")
    build = {
        "shelter_excess_daily": lambda: shelter_excess_daily(ex.table("shelter_daily"), clean),
        "shelter_excess_by_area": lambda: shelter_excess_by_area(ex.table("shelter_by_area"), clean),
        "employment_excess": lambda: employment_excess(ex.table("employment_monthly"), clean),
        "enrollment_excess": lambda: enrollment_excess(ex.table("child_plan_enrollment"), ex.table("medicaid_enrollment"), clean),
        "bed_availability_excess": lambda: bed_availability_excess(ex.table("bed_census"), clean),
        "public_safety_excess": lambda: public_safety_excess(ex.table("shootings"), ex.table("arrests"), clean),
    }
    return {name: build[name]() for name in names or build}


def report_archive(reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Publish each report as text in date order under ``out_dir`` and return the
    table of contents: per report and month the number of ``rows`` and the
    positions of its first and last row, counted from 1 without headers."""
    months = []
    for name, report in reports.items():
        table = persist_table(report, name)
        publish_csv_report(table, out_dir, name)
        months.append(table.groupBy(month_start("date").alias("month")).agg(F.count("*").alias("rows"))
                      .select(F.lit(name).alias("report"), "month", "rows"))
    last = F.sum("rows").over(Window.partitionBy("report").orderBy("month"))
    return reduce(DataFrame.unionByName, months).withColumn("last_row", last).select(
        "report", "month", "rows", (F.col("last_row") - F.col("rows") + 1).alias("first_row"), "last_row")


def shock_scorecard(reports: dict[str, DataFrame], since: str = "2020-03-01") -> DataFrame:
    """When and how hard the shock hit each indicator, and how much of it remains.

    Per jurisdiction and indicator, over the non-null percent scores from ``since``
    on: their number, the ``peak`` (furthest from 0 either way, the earliest of
    equals), the ``last`` one, their dates, and ``remaining``, the last as a share
    of the peak. Ordered aggregates pick the rows, so nothing is sorted.
    """
    rows = []
    for indicator, (report, column, percent, condition) in SCORES.items():
        table = reports[report] if condition is None else reports[report].where(condition)
        rows.append(table.select("jurisdiction", F.lit(indicator).alias("indicator"), "date", (F.col(column) * percent).alias("score")))
    scores = reduce(DataFrame.unionByName, rows).where(F.col("score").isNotNull() & (F.col("date") >= F.lit(since).cast("date")))
    picked = F.struct("score", "date")
    found = scores.groupBy("jurisdiction", "indicator").agg(
        F.count("*").alias("scores"), F.max_by(picked, F.struct(F.abs("score"), -F.unix_date("date"))).alias("peak"),
        F.max_by(picked, "date").alias("last"))
    return found.select("jurisdiction", "indicator", "scores", F.col("peak.score").alias("peak"), F.col("peak.date").alias("peak_date"),
                        F.col("last.score").alias("last"), F.col("last.date").alias("last_date"),
                        F.try_divide("last.score", "peak.score").alias("remaining"))


def shock_chart_series(reports: dict[str, DataFrame]) -> DataFrame:
    """The charts' lines in long form: ``chart, jurisdiction, date, series, value,
    filled``. Charts that fill gaps draw a missing score as the jurisdiction's mean
    of that series; cases are never filled."""
    charts = []
    for chart, (report, scores, fills) in CHARTS.items():
        rows = reports[report].select("jurisdiction", "date", "cases", *scores)
        lines = [(score, score, F.lit(False)) for score in [*scores, "cases"]]
        if fills:
            rows = fill_mean(rows, ["jurisdiction"], {s: f"{s}_shown" for s in scores}, flags={s: f"{s}_filled" for s in scores})
            lines = [(s, f"{s}_shown", F.col(f"{s}_filled")) for s in scores] + lines[-1:]
        lines = [F.struct(F.lit(series).alias("series"), F.col(shown).cast("double").alias("value"), filled.alias("filled"))
                 for series, shown, filled in lines]
        charts.append(rows.select(F.lit(chart).alias("chart"), "jurisdiction", "date", F.inline(F.array(*lines))))
    return reduce(DataFrame.unionByName, charts)


# ---------------------------------------------------------------- jobs


def run_report_archive(spark: SparkSession, source: str) -> DataFrame:
    return report_archive(excess_reports(Extracts(spark, source)), work_dir(spark, "report-archive"))


def run_shock_scorecard(spark: SparkSession, source: str) -> DataFrame:
    return shock_scorecard(excess_reports(Extracts(spark, source), tuple({report for report, *_ in SCORES.values()})))


def run_shock_chart_series(spark: SparkSession, source: str) -> DataFrame:
    return shock_chart_series(excess_reports(Extracts(spark, source), tuple(report for report, *_ in CHARTS.values())))
