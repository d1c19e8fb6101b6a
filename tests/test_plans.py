"""Physical-plan checks: no Python on fact rows, no unkeyed window or
single-partition exchange, and scans that read only the needed columns."""

import re

import pytest

from aftershock.plans import employment, health, public_safety, shelter
from aftershock.plans.epidemic import epidemic_daily_clean


def report(build, table, districts=False):
    """A report before it is written."""
    def run(spark, source):
        raw, feed = (spark.read.parquet(f"{source}/{name}.parquet") for name in (table, "epidemic_daily"))
        return build(raw, epidemic_daily_clean(feed, districts=districts))
    return run


SHELTER_DAILY = report(shelter.shelter_excess_daily, "shelter_daily")
SHELTER_BY_AREA = report(shelter.shelter_excess_by_area, "shelter_by_area", districts=True)
EMPLOYMENT = report(employment.employment_excess, "employment_monthly")

REPORTS = {
    "public_safety_excess": public_safety.run_public_safety_excess,
    "shelter_excess_daily": SHELTER_DAILY,
    "shelter_excess_by_area": SHELTER_BY_AREA,
    "employment_excess": EMPLOYMENT,
    "enrollment_excess": health.run_enrollment_excess,
    "bed_availability_excess": health.run_bed_availability_excess,
    "offense_excess_monthly": public_safety.run_offense_excess_monthly,
    "same_month_pscore": public_safety.run_same_month_pscore,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_plans_stay_on_the_jvm_and_keyed(spark, sf0001, name):
    plan = plan_text(REPORTS[name](spark, sf0001))
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "SinglePartition" not in plan


def test_arrest_scan_reads_three_columns(spark, sf0001):
    plan = plan_text(public_safety.run_monthly_distinct(spark, sf0001))
    (cols,) = scans(plan)
    assert sorted(cols) == ["ARREST_DATE", "ARREST_KEY", "jurisdiction"]


def test_citywide_reports_do_not_read_district_counts(spark, sf0001):
    plan = plan_text(public_safety.run_public_safety_excess(spark, sf0001))
    feed = [cols for cols in scans(plan) if "DATE_OF_INTEREST" in cols]
    assert feed and all("NK_CASE_COUNT" not in cols for cols in feed)


def scans(plan: str) -> list[list[str]]:
    """Column names read by each Parquet scan of a plan."""
    return [[c.split("#")[0] for c in cols.split(",")] for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


@pytest.mark.parametrize("run, column", [
    (SHELTER_DAILY, "Date_of_Census"), (shelter.run_same_day_pscore, "Date_of_Census"),
    (shelter.run_fill_report, "Date_of_Census"), (SHELTER_BY_AREA, "Report_Date"), (EMPLOYMENT, "REFERENCE_MONTH"),
    (public_safety.run_same_month_pscore, "ARREST_DATE")])
def test_reports_read_their_extract_once(spark, sf0001, run, column):
    assert len([cols for cols in scans(plan_text(run(spark, sf0001))) if column in cols]) == 1
