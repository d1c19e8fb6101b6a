"""Payroll employment: monthly values per industry, scored against the same
month of the base years, beside month-end epidemic running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aftershock.functions.arithmetic import pscore
from aftershock.functions.dates import date_from_parts, parse_date
from aftershock.functions.text import identifier_label
from aftershock.operators.align import complete_series, join_month_end
from aftershock.operators.excess import same_slot_mean
from aftershock.operators.periods import filter_period, pivot_wide
from aftershock.plans.epidemic import epidemic_daily_clean
from aftershock.sources.extracts import Extracts
from aftershock.sources.sinks import written_report

# The twelve scored industries, as published.
SCORED_INDUSTRIES = [
    "Total Nonfarm",
    "Total Private",
    "Educational and Health Services",
    "Professional and Business Services",
    "Trade, Transportation, and Utilities",
    "Public Administration",
    "Financial Activities",
    "Leisure and Hospitality",
    "Retail Trade",
    "Wholesale Trade",
    "Manufacturing",
    "Information",
]
# Short column prefixes of the wide report, by published industry name.
SHORT_NAMES = {
    "Total Nonfarm": "non_farm",
    "Total Private": "private",
    "Educational and Health Services": "ed_health",
    "Professional and Business Services": "prof_bus",
    "Trade, Transportation, and Utilities": "ttu",
    "Public Administration": "pub_admin",
    "Financial Activities": "fin",
    "Leisure and Hospitality": "hosp",
    "Retail Trade": "retail",
    "Wholesale Trade": "wholesale",
    "Manufacturing": "mfg",
    "Information": "info",
}


def label(name: str) -> str:
    """Identifier-safe industry label (the same rule as ``identifier_label``)."""
    return name.replace(" ", "_").replace(",", "")


def employment_values(raw: DataFrame, undated: bool = False) -> DataFrame:
    """(jurisdiction, industry label, month, value): the mean of EMPLOYMENT over
    every row (revision) of the month, a NULL employment counting as 0.
    Months outside 1-12 (annual averages) are dropped, or with ``undated`` kept
    as a NULL month, so that every jurisdiction has a row."""
    rows = raw.select("jurisdiction", identifier_label("INDUSTRY").alias("industry"),
                      date_from_parts("REFERENCE_YEAR", "REFERENCE_MONTH").alias("month"),
                      F.coalesce(F.col("EMPLOYMENT").cast("double"), F.lit(0.0)).alias("employment"))
    if not undated:
        rows = rows.where(F.col("month").isNotNull())
    return rows.groupBy("jurisdiction", "industry", "month").agg(F.avg("employment").alias("value"))


def employment_excess(raw: DataFrame, clean: DataFrame, start: str = "2020-02-01", end: str = "2020-10-01",
                      base_years=(2010, 2020), industries=SCORED_INDUSTRIES) -> DataFrame:
    """Per jurisdiction, scored industry and month in range: month-end running
    totals, the same-month baseline of the base years, the value and its
    p-score. Every (jurisdiction, industry, month) gets a row."""
    labels = [label(i) for i in industries]
    keys = ["jurisdiction", "industry"]
    # A jurisdiction's months (at most its industries times its calendar) are dealt to the scored industries.
    months = employment_values(raw, undated=True).groupBy("jurisdiction").agg(
        F.collect_list(F.struct("industry", F.col("month").alias("date"), "value")).alias("_months"))
    named = months.select("jurisdiction", "_months", F.explode(F.array(*map(F.lit, labels))).alias("industry"))
    own = F.filter("_months", lambda row: row["industry"] == F.col("industry"))
    values = named.select(*keys, F.explode_outer(own).alias("_row")).select(*keys, "_row.date", "_row.value")
    series = complete_series(values, keys, "date", start, end, step="month")
    series = series.withColumn("baseline", same_slot_mean("value", keys, "date", *base_years, slot="month"))
    rows = filter_period(series, "date", start, end)
    rows = join_month_end(rows, clean, ["jurisdiction"], "date", "date",
                          ["cum_case_count", "cum_hosp_count", "cum_death_count"])
    return rows.select("jurisdiction", "industry", "date", "cum_case_count", "cum_hosp_count", "cum_death_count",
                       "baseline", "value", pscore("value", "baseline").alias("pscore"))


def employment_score_vintages(raw: DataFrame, first: str = "2020-03-31", start: str = "2020-02-01", end: str = "2020-10-01",
                              base_years=(2010, 2020), industries=SCORED_INDUSTRIES) -> DataFrame:
    """Each scored month's value, baseline and p-score as `employment_excess` would
    have given them at every month end (``as_of``) from ``first`` to the latest
    publication, to show how far revisions move early findings.

    Rows are summed by the month end from which they were known. Running totals over
    those give a value that holds until the next publication. Rows without a readable publication date are dropped.
    """
    rows = raw.select("jurisdiction", identifier_label("INDUSTRY").alias("industry"),
                      date_from_parts("REFERENCE_YEAR", "REFERENCE_MONTH").alias("month"),
                      F.last_day(parse_date("PUBLICATION_DATE", "yyyy-MM-dd")).alias("known"),
                      F.coalesce(F.col("EMPLOYMENT").cast("double"), F.lit(0.0)).alias("employment"))
    last = rows.agg(F.max("known")).scalar()
    scored = F.col("month").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    past = (F.year("month") >= base_years[0]) & (F.year("month") < base_years[1])
    rows = rows.where(F.col("industry").isin([label(i) for i in industries]) & (scored | past) & F.col("known").isNotNull())
    keys = ["jurisdiction", "industry"]
    known = rows.groupBy(*keys, "month", F.greatest("known", F.lit(first).cast("date")).alias("known")).agg(
        F.sum("employment").alias("total"), F.count("*").alias("n"))
    sofar = Window.partitionBy(*keys, "month").orderBy("known")
    until = F.coalesce(F.add_months(F.trunc(F.lead("known").over(sofar), "month"), -1), F.trunc(last, "month"))
    spans = known.select(*keys, "month", F.trunc("known", "month").alias("known"), until.alias("until"),
                         (F.sum("total").over(sofar) / F.sum("n").over(sofar)).alias("value"))
    ends = F.sequence("known", "until", F.expr("interval 1 month"))
    values = spans.where("known <= until").select(*keys, "month", "value", F.explode(ends).alias("as_of"))
    # Scored months of several years would share a slot, so each value is kept with its month.
    slots = values.groupBy(*keys, F.month("month").alias("slot"), "as_of").agg(
        F.avg(F.when(past, F.col("value"))).alias("baseline"),
        F.collect_list(F.when(scored, F.struct("month", "value"))).alias("found"))
    out = slots.select(*keys, "as_of", "baseline", F.inline("found"))
    return out.select(*keys, "month", F.last_day("as_of").alias("as_of"), "baseline", "value", pscore("value", "baseline").alias("pscore"))


def employment_excess_wide(excess: DataFrame) -> DataFrame:
    """The excess report pivoted to one row per jurisdiction and month with
    ``<short>_avg``, ``<short>_cvd`` and ``<short>_pscore`` per industry."""
    shorts = {label(k): v for k, v in SHORT_NAMES.items()}
    wide = pivot_wide(excess, ["jurisdiction", "date", "cum_case_count", "cum_hosp_count", "cum_death_count"],
                      "industry", list(shorts),
                      {"avg": F.max("baseline"), "cvd": F.max("value"), "pscore": F.max("pscore")},
                      rename=lambda v, a: f"{shorts[v]}_{a}")
    return wide.select("jurisdiction", "date", "cum_case_count", "cum_hosp_count", "cum_death_count",
                       *[f"{s}_{a}" for s in shorts.values() for a in ("avg", "cvd", "pscore")])


def _load(spark, source):
    ex = Extracts(spark, source)
    return ex.table("employment_monthly"), epidemic_daily_clean(ex.table("epidemic_daily"), districts=False)


def run_employment_excess(spark: SparkSession, source: str) -> DataFrame:
    return written_report(employment_excess(*_load(spark, source)), "employment_excess")


def run_employment_excess_wide(spark: SparkSession, source: str) -> DataFrame:
    return written_report(employment_excess_wide(employment_excess(*_load(spark, source))), "employment_excess_wide")


def run_employment_score_vintages(spark: SparkSession, source: str) -> DataFrame:
    return employment_score_vintages(Extracts(spark, source).table("employment_monthly"))


def run_pivot_mean(spark: SparkSession, source: str) -> DataFrame:
    raw = Extracts(spark, source).table("employment_monthly")
    shown = ["Total Nonfarm", "Total Private", "Leisure and Hospitality", "Retail Trade", "Information"]
    rows = raw.select(
        "jurisdiction", date_from_parts("REFERENCE_YEAR", "REFERENCE_MONTH").alias("month"),
        identifier_label("INDUSTRY").alias("industry"),
        F.coalesce(F.col("EMPLOYMENT").cast("double"), F.lit(0.0)).alias("employment")).where(F.col("month").isNotNull())
    values = [label(s) for s in shown]
    wide = pivot_wide(rows, ["jurisdiction", "month"], "industry", values, {"mean": F.avg("employment")},
                      rename=lambda v, a: v)
    return wide.select("jurisdiction", "month", *values)


def run_clean_labels(spark: SparkSession, source: str) -> DataFrame:
    raw = Extracts(spark, source).table("employment_monthly")
    return raw.groupBy(F.col("INDUSTRY").alias("raw")).agg(F.count(F.lit(1)).alias("rows")) \
        .select("raw", identifier_label("raw").alias("label"), "rows")


def run_date_from_parts(spark: SparkSession, source: str) -> DataFrame:
    raw = Extracts(spark, source).table("employment_monthly")
    return raw.groupBy(F.col("REFERENCE_YEAR").cast("int").alias("REFERENCE_YEAR"),
                       F.col("REFERENCE_MONTH").cast("int").alias("REFERENCE_MONTH")) \
        .agg(F.count(F.lit(1)).alias("rows")) \
        .select("REFERENCE_YEAR", "REFERENCE_MONTH",
                date_from_parts("REFERENCE_YEAR", "REFERENCE_MONTH").alias("month_start"), "rows")
