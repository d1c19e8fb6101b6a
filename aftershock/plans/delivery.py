"""From extracts as they are delivered, as delimited text, to typed tables and all reports.

One pass over the text of an extract parses every column, writes the typed table and
counts what could not be read. The typed tables have the extracts' names, so every
report reads them as it reads the raw ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aftershock.functions.dates import parse_date
from aftershock.functions.text import number, strip_space, whole_number
from aftershock.plans.ingest import DATE_COLUMNS
from aftershock.plans.panel import indicator_panel
from aftershock.plans.reports import excess_reports
from aftershock.sources.extracts import EXTRACTS, Extracts, normalize_headers

# Counts delivered as text that may hold anything; what is unreadable in them is reported.
TEXT_COUNTS = {
    "epidemic_daily": ["CASE_COUNT", "HOSPITALIZED_COUNT", "DEATH_COUNT"],
    "shelter_daily": ["Total_Adults_in_Shelter", "Total_Children_in_Shelter", "Total_Individuals_in_Shelter"],
    "child_plan_enrollment": ["Number_of_Enrollees"],
    "medicaid_enrollment": ["Total_HRA_Enrolled_Medical_Assistance_Individuals", "Medical_Assistance_Only", "SSI_Recipients"],
    "bed_census": ["Nursing_Home_Beds_Available", "Pediatric_Beds_Available", "Ventilator_Beds_Available",
                   "Traumatic_Brain_Injury_Beds_Available", "Adult_Day_Health_Care_Slots_Available"],
}
TEXT_FRACTIONS = {"anxiety_survey": ["value", "Low_CI", "High_CI"]}
# Names of text columns; every other column of an extract that is no date holds whole numbers.
LABELS = {
    "epidemic_daily": ["jurisdiction"],
    "shelter_daily": ["jurisdiction"],
    "shelter_by_area": ["jurisdiction", "Borough"],
    "employment_monthly": ["jurisdiction", "INDUSTRY", "PUBLICATION_DATE", "METHOD", "REVISION_REASON"],
    "child_plan_enrollment": ["County", "Economic_Region", "Enrollee_Age_Group", "Plan_Name"],
    "medicaid_enrollment": ["jurisdiction"],
    "bed_census": ["Facility_Name", "jurisdiction"],
    "shootings": ["OCCUR_TIME", "jurisdiction", "BORO", "STATISTICAL_MURDER_FLAG", "VIC_AGE_GROUP", "VIC_SEX", "extract"],
    "arrests": ["jurisdiction", "ARREST_BORO", "OFNS_DESC", "LAW_CAT_CD", "AGE_GROUP", "PERP_SEX", "extract"],
    "anxiety_survey": ["jurisdiction", "Indicator", "Group", "Subgroup"],
}
OTHER_TYPES = {("epidemic_daily", "published_at"): "timestamp", ("employment_monthly", "EMPLOYMENT"): "double"}


def typed_column(table: str, name: str) -> Column:
    """A delivered column as the type it holds; text that does not fit gives NULL."""
    if name in LABELS[table]:
        return F.col(name)
    if name == DATE_COLUMNS.get(table, (None,))[0]:
        return parse_date(name, DATE_COLUMNS[table][1])
    if name in TEXT_FRACTIONS.get(table, ()):
        return number(name)
    kind = OTHER_TYPES.get((table, name))
    return F.col(name).try_cast(kind) if kind else whole_number(name)


def load_extract(delivered: Extracts, table: str, folder: str) -> list[tuple[str, str, int, int, int]]:
    """Write one delivered extract as the typed table ``<folder>/<table>.parquet``.

    Returns (table, column, read, blank, rejected) for each column of counts. They
    are counted while the table is written. That write has no shuffle before it, so
    a task that runs again counts once.
    """
    text = normalize_headers(delivered.table(table))
    counted = [*TEXT_COUNTS.get(table, ()), *TEXT_FRACTIONS.get(table, ())]
    typed = text.select(*[typed_column(table, c).alias(c) for c in text.columns],
                        *[(F.coalesce(strip_space(c), F.lit("")) == "").alias(f"{c} blank") for c in counted])
    seen = Observation(f"read {table}")
    counts = [F.count_if(F.col(c).isNotNull()).alias(f"{c} read") for c in counted]
    counts += [F.count_if(F.col(f"`{c} blank`")).alias(f"{c} blank") for c in counted]
    typed.observe(seen, F.count("*").alias("rows"), *counts).drop(*[f"{c} blank" for c in counted]) \
        .write.parquet(f"{folder}/{table}.parquet")
    found = seen.get
    return [(table, c, found[f"{c} read"], found[f"{c} blank"], found["rows"] - found[f"{c} read"] - found[f"{c} blank"])
            for c in counted]


def csv_extract_run(delivered: Extracts, out_dir: str) -> DataFrame:
    """Load the ten delivered extracts, then build the six excess reports and the
    indicator panel from their typed tables, all under ``out_dir``. Returns how many
    values of each column of counts were read, blank or rejected."""
    spark = delivered.spark
    counts = [row for table in EXTRACTS for row in load_extract(delivered, table, f"{out_dir}/tables")]
    typed = Extracts(spark, f"{out_dir}/tables")
    for name, report in {**excess_reports(typed), "indicator_panel": indicator_panel(typed)}.items():
        report.write.parquet(f"{out_dir}/reports/{name}.parquet")
    return spark.createDataFrame(counts, "table string, column string, read bigint, blank bigint, rejected bigint")
