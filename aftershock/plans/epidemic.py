"""The daily epidemic feed: cleaning, monthly sums and month-end totals.

The feed holds one version per publication. Cleaning keeps the latest
published version of each jurisdiction and day with a grouped ``max`` over
(published_at, counts...), which Spark combines map-side, so a very large
jurisdiction never lands in one task before the reduction to one row per
day. Running totals then run per jurisdiction over at most one row per day.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from aftershock.functions.dates import month_start, parse_date
from aftershock.functions.text import whole_number
from aftershock.operators.align import join_month_end
from aftershock.operators.periods import preview
from aftershock.operators.windows import running_total
from aftershock.session import persist_table
from aftershock.sources.calendar import calendar_spine
from aftershock.sources.extracts import Extracts, sql_over_frames

DATE_PATTERN = "MM/dd/yyyy"
log = logging.getLogger(__name__)

# Citywide counts: output name -> source column.
CITYWIDE = {
    "case_count": "CASE_COUNT",
    "hosp_count": "HOSPITALIZED_COUNT",
    "death_count": "DEATH_COUNT",
    "death_count_prob": "DEATH_COUNT_PROBABLE",
}
# District names and the column prefixes of their counts in the feed.
DISTRICT_PREFIXES = {
    "Northbank": "NK",
    "Eastfield": "EF",
    "Old Harbor": "OH",
    "Westmoor": "WM",
    "South Isle": "SL",
}
DISTRICTS = list(DISTRICT_PREFIXES)
DISTRICT_MEASURES = ("CASE_COUNT", "HOSPITALIZED_COUNT", "DEATH_COUNT")
DISTRICT_COLUMNS = [f"{p.lower()}_{m.lower()}" for p in DISTRICT_PREFIXES.values() for m in DISTRICT_MEASURES]
CITYWIDE_COLUMNS = ["jurisdiction", "date", "case_count", "hosp_count", "death_count", "death_count_prob",
                    "cum_case_count", "cum_hosp_count", "cum_death_count", "cum_death_count_prob"]
CLEAN_COLUMNS = [*CITYWIDE_COLUMNS, *DISTRICT_COLUMNS]


def epidemic_versions(raw: DataFrame, pattern: str = DATE_PATTERN, districts: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed feed rows: jurisdiction, date (NULL when unparsed), published_at
    and every count as a whole number (blank or junk text gives NULL).
    ``districts=False`` keeps only the citywide counts, so the scan reads
    only their columns; ``keep`` names further columns to keep as they are."""
    cols = [F.col("jurisdiction"), parse_date("DATE_OF_INTEREST", pattern).alias("date"), F.col("published_at")]
    cols += [whole_number(src).alias(out) for out, src in CITYWIDE.items()]
    if districts:
        cols += [whole_number(f"{p}_{m}").alias(f"{p.lower()}_{m.lower()}")
                 for p in DISTRICT_PREFIXES.values() for m in DISTRICT_MEASURES]
    return raw.select(*cols, *keep)


def latest_versions(versions: DataFrame, keys=("jurisdiction", "date")) -> DataFrame:
    """One row per key: the version with the latest ``published_at``.

    ``max`` over a struct led by published_at; equal timestamps are copies,
    and the remaining fields break any tie deterministically.
    """
    values = [c for c in versions.columns if c not in keys and c != "published_at"]
    return (versions.groupBy(*keys).agg(F.max(F.struct("published_at", *values)).alias("v"))
            .select(*keys, "v.*"))


def epidemic_daily_clean(raw: DataFrame, pattern: str = DATE_PATTERN, districts: bool = True,
                         observed: Observation | None = None) -> DataFrame:
    """One row per jurisdiction and day: latest version, citywide counts with
    NULL as 0, running totals (deaths include probable deaths), and the 15
    district counts as published (left out with ``districts=False``).

    ``observed`` gets ``dropped``, the number of rows without a readable date."""
    versions = epidemic_versions(raw, pattern, districts)
    if observed is not None:
        versions = versions.observe(observed, F.count_if(F.col("date").isNull()).alias("dropped"))
    return with_running_totals(latest_versions(versions.where(F.col("date").isNotNull())))


def with_running_totals(latest: DataFrame) -> DataFrame:
    """Zero-fill the citywide counts of a latest-version table and add the
    running totals per jurisdiction."""
    filled = latest.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in CITYWIDE})
    totals = running_total(filled, ["jurisdiction"], "date", {
        "cum_case_count": F.col("case_count"),
        "cum_hosp_count": F.col("hosp_count"),
        "cum_death_count": F.col("death_count") + F.col("death_count_prob"),
        "cum_death_count_prob": F.col("death_count_prob"),
    })
    return totals.select(*[c for c in CLEAN_COLUMNS if c in totals.columns])


MONTHLY_COUNTS = """
SELECT jurisdiction, CAST(trunc(date, 'MM') AS DATE) AS month,
       sum(case_count) AS cases, sum(hosp_count) AS hospitalizations, sum(death_count) AS deaths
FROM {clean}
GROUP BY 1, 2
"""


def monthly_counts(clean: DataFrame) -> DataFrame:
    """Monthly sums of cases, hospitalisations and deaths (probable deaths
    excluded) per jurisdiction."""
    return sql_over_frames(clean.sparkSession, MONTHLY_COUNTS, clean=clean)


def district_daily(clean: DataFrame) -> DataFrame:
    """The district counts in long form: (jurisdiction, district, date,
    case_count, hosp_count, death_count), NULLs kept."""
    cells = [F.struct(F.lit(name).alias("district"),
                      F.col(f"{p.lower()}_case_count").alias("case_count"),
                      F.col(f"{p.lower()}_hospitalized_count").alias("hosp_count"),
                      F.col(f"{p.lower()}_death_count").alias("death_count"))
             for name, p in DISTRICT_PREFIXES.items()]
    return (clean.select("jurisdiction", "date", F.explode(F.array(*cells)).alias("d"))
            .select("jurisdiction", "d.district", "date", "d.case_count", "d.hosp_count", "d.death_count"))


def month_end_rows(clean: DataFrame, start: str = "2020-02-01", end: str = "2020-11-01") -> DataFrame:
    """Running totals on each month's last calendar day (NULL when that day
    has no row), for every jurisdiction of the feed and month in range."""
    months = calendar_spine(clean.select("jurisdiction"), start, end, step="month", date_col="month")
    return join_month_end(months, clean, ["jurisdiction"], "month", "date",
                          ["cum_case_count", "cum_hosp_count", "cum_death_count"])


def reporting_triangle(raw: DataFrame) -> DataFrame:
    """Each month's days and counts as they were known at every later month end
    (``as_of``), up to the last publication of the feed.

    Each version adds its difference from the version before it, in the month it
    was published. Those differences are summed by month and publication month, and
    their running totals are what was known.
    """
    counts = {"case_count": "cases", "hosp_count": "hospitalizations", "death_count": "deaths"}
    versions = epidemic_versions(raw, districts=False).where("date is not null and published_at is not null")
    versions = latest_versions(versions.withColumn("as_of", F.last_day("published_at")), ("jurisdiction", "date", "as_of"))
    earlier = Window.partitionBy("jurisdiction", "date").orderBy("as_of")
    changes = versions.select("jurisdiction", month_start("date").alias("month"), "as_of",
                              F.when(F.row_number().over(earlier) == 1, 1).otherwise(0).alias("days"),
                              *[(F.coalesce(c, F.lit(0)) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(out)
                                for c, out in counts.items()])
    totals = ["days", *counts.values()]
    changes = persist_table(changes.groupBy("jurisdiction", "month", "as_of").agg(*[F.sum(c).alias(c) for c in totals]),
                            "reporting-changes")
    last = changes.agg(F.max("as_of")).scalar()
    known = Window.partitionBy("jurisdiction", "month").orderBy("as_of")
    until = F.coalesce(F.lead("as_of").over(known), F.add_months(last, 1))
    spans = changes.select("jurisdiction", "month", "as_of", until.alias("_until"), *[F.sum(c).over(known).alias(c) for c in totals])
    months = F.sequence(F.trunc("as_of", "month"), F.add_months(F.trunc("_until", "month"), -1), F.expr("interval 1 month"))
    return spans.withColumn("as_of", F.explode(months)).select("jurisdiction", "month", F.last_day("as_of").alias("as_of"), *totals)


def clean_epidemic_feed(raw: DataFrame, purpose: str = "epidemic_daily_clean") -> tuple[DataFrame, int]:
    """Write the cleaned daily series as a table in the shared folder and
    return it (read back) with the number of feed rows dropped because their
    date did not parse. One pass does both; should an executor be lost in it,
    rows read again may count twice in that number, never in the table."""
    observed = Observation("epidemic feed")
    table = persist_table(epidemic_daily_clean(raw, observed=observed), purpose)
    dropped = observed.get["dropped"]
    log.info("epidemic feed: %d rows dropped for unparsed dates", dropped)
    return table, dropped


def run_epidemic_daily_clean(spark: SparkSession, source: str) -> DataFrame:
    """Clean the feed and keep it as a written table (the returned frame
    reads that table); the dropped-row count is logged."""
    table, _ = clean_epidemic_feed(Extracts(spark, source).table("epidemic_daily"))
    return table


def run_monthly_sum(spark: SparkSession, source: str) -> DataFrame:
    clean = epidemic_daily_clean(Extracts(spark, source).table("epidemic_daily"), districts=False)
    return monthly_counts(clean)


def run_month_end_rows(spark: SparkSession, source: str) -> DataFrame:
    return month_end_rows(epidemic_daily_clean(Extracts(spark, source).table("epidemic_daily"), districts=False))


def run_epidemic_reporting_triangle(spark: SparkSession, source: str) -> DataFrame:
    return reporting_triangle(Extracts(spark, source).table("epidemic_daily"))


def run_preview_rows(spark: SparkSession, source: str) -> DataFrame:
    clean = epidemic_daily_clean(Extracts(spark, source).table("epidemic_daily"), districts=False)
    return preview(clean.select("date", "jurisdiction", "case_count", "cum_case_count"), 10,
                   ["date", "jurisdiction"])
