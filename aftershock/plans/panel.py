"""The monthly indicator panel that the regression studies read.

Rows are the child-plan dates of each jurisdiction in range; every other
indicator is aggregated to one row per jurisdiction and date first and then
left-joined on that exact date. P-scores are fractions computed over the
full history before the range cut; nothing is filled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.functions.dates import date_from_parts, month_start, parse_date
from aftershock.functions.text import number
from aftershock.operators.align import assemble_panel
from aftershock.operators.periods import filter_equals, filter_period, mean_by_date
from aftershock.plans.epidemic import epidemic_daily_clean
from aftershock.plans.health import bed_scores, chip_totals, medicaid_monthly, monthly_cases
from aftershock.plans.public_safety import public_safety_scores
from aftershock.plans.shelter import shelter_census
from aftershock.session import persist_table
from aftershock.sources import files
from aftershock.sources.calendar import calendar_spine
from aftershock.sources.extracts import Extracts

PANEL_COLUMNS = ["jurisdiction", "date", "chip_enrollees", "medicaid_enrollees", "homeless", "employed",
                 "anxiety_score", "shooting_count", "arrest_count", "shooting_pscore", "arrest_pscore", "cases",
                 "nursing_pscore", "adult_day_pscore", "nursing_hosp_pscore", "adult_day_hosp_pscore",
                 "pediatric_hosp_pscore", "tbi_hosp_pscore", "ventilator_hosp_pscore", "pediatric_per_hosp",
                 "tbi_per_hosp", "nursing_per_hosp", "ventilator_per_hosp"]


def hardship_series(shelter: DataFrame, employment: DataFrame, start: str = "2019-01-01",
                    end: str = "2020-11-01") -> DataFrame:
    """Per jurisdiction (of either table) and month in range: mean people in
    shelters over the month's census days (a day needs both adults and
    children) and mean non-farm employment over the month's rows."""
    census = shelter_census(shelter)
    homeless = census.groupBy("jurisdiction", month_start("date").alias("date")).agg(
        F.avg(F.col("adults") + F.col("children")).cast("double").alias("homeless"))
    employed = nonfarm_employment(employment)
    keys = shelter.select("jurisdiction").union(employment.select("jurisdiction"))
    months = calendar_spine(keys, start, end, step="month")
    return assemble_panel(months, [homeless, employed], ["jurisdiction", "date"]).select(
        "jurisdiction", "date", "homeless", "employed")


def nonfarm_employment(employment: DataFrame) -> DataFrame:
    """Mean non-farm employment per jurisdiction and month over the month's rows (revisions)."""
    rows = filter_equals(employment, "INDUSTRY", "Total Nonfarm").select(
        "jurisdiction", date_from_parts("REFERENCE_YEAR", "REFERENCE_MONTH").alias("date"), F.col("EMPLOYMENT").alias("e"))
    return mean_by_date(rows.where(F.col("date").isNotNull()), ["jurisdiction"], "date", {"employed": "e"})


def anxiety_series(survey: DataFrame) -> DataFrame:
    """Unweighted mean survey value per jurisdiction and exact survey date."""
    rows = survey.select("jurisdiction", parse_date("DATE", "M/d/yyyy").alias("date"), number("value").alias("v"))
    return mean_by_date(rows.where(F.col("date").isNotNull()), ["jurisdiction"], "date", {"anxiety_score": "v"})


def indicator_panel(ex: Extracts, start: str = "2019-01-01", end: str = "2020-11-30") -> DataFrame:
    """The panel over the extracts of ``ex`` (see the module docstring)."""
    clean = epidemic_daily_clean(ex.table("epidemic_daily"), districts=False)
    base = filter_period(chip_totals(ex.table("child_plan_enrollment")), "date", start, end)
    safety = public_safety_scores(ex.table("shootings"), ex.table("arrests"), clean, scale=1.0).select(
        "jurisdiction", "date", "shooting_count", "arrest_count", "shooting_pscore", "arrest_pscore")
    beds = bed_scores(ex.table("bed_census"), clean, scale=1.0).select(
        "jurisdiction", "date", "nursing_pscore", "adult_day_pscore", "nursing_hosp_pscore", "adult_day_hosp_pscore",
        "pediatric_hosp_pscore", "tbi_hosp_pscore", "ventilator_hosp_pscore", "pediatric_per_hosp", "tbi_per_hosp",
        "nursing_per_hosp", "ventilator_per_hosp")
    frames = [medicaid_monthly(ex.table("medicaid_enrollment")),
              hardship_series(ex.table("shelter_daily"), ex.table("employment_monthly")),
              anxiety_series(ex.table("anxiety_survey")), safety, monthly_cases(clean), beds]
    return assemble_panel(base, frames, ["jurisdiction", "date"]).select(*PANEL_COLUMNS)


# Extracts that the panel reads.
PANEL_EXTRACTS = ("epidemic_daily", "child_plan_enrollment", "medicaid_enrollment", "shelter_daily", "employment_monthly",
                  "anxiety_survey", "shootings", "arrests", "bed_census")
_KEPT: dict[tuple[str, str], tuple[list, DataFrame]] = {}


def kept_panel(spark: SparkSession, source: str) -> DataFrame:
    """The panel table that the studies of a session share. It is built anew once an
    extract has changed, as its size and time of change tell."""
    stamps, panel = _KEPT.get((spark.sparkContext.applicationId, source), (None, None))
    return panel if stamps == _stamps(spark, source) else run_indicator_panel(spark, source)


def _stamps(spark: SparkSession, source: str) -> list[tuple[int, int, int]]:
    ex = Extracts(spark, source)
    return [files.stamp(spark, ex.path(name)) for name in PANEL_EXTRACTS]


def run_indicator_panel(spark: SparkSession, source: str) -> DataFrame:
    """Build the panel from the extracts and keep it as the studies' table."""
    stamps = _stamps(spark, source)
    panel = persist_table(indicator_panel(Extracts(spark, source)), "indicator_panel")
    _KEPT[(spark.sparkContext.applicationId, source)] = stamps, panel
    return panel


def run_hardship_series(spark: SparkSession, source: str) -> DataFrame:
    ex = Extracts(spark, source)
    return hardship_series(ex.table("shelter_daily"), ex.table("employment_monthly"))


def run_anxiety_series(spark: SparkSession, source: str) -> DataFrame:
    return anxiety_series(Extracts(spark, source).table("anxiety_survey"))
