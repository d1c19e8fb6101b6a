"""Shelter census: calendar alignment, gap filling and excess over the
same day of earlier years, citywide and by district.

Daily series are put on a generated calendar (one row per series and day),
so row-counting windows are calendar windows. Windows are partitioned by
series and hold one series' days at most; the seasonal baselines are
aggregated to one row per series and (month, day) before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.functions.arithmetic import pscore, row_total
from aftershock.functions.dates import month_start, parse_date
from aftershock.functions.text import canonical_label, null_sentinel, whole_number
from aftershock.operators.align import align_to_calendar, complete_series
from aftershock.operators.excess import same_slot_mean, seasonal_baseline
from aftershock.operators.periods import distinct_rows, filter_month_end, filter_period, filter_study_months
from aftershock.operators.windows import (expanding_mean, fill_expanding_mean, fill_lagged_mean,
                                          lagged_mean, running_total)
from aftershock.plans.epidemic import DISTRICTS, district_daily, epidemic_daily_clean
from aftershock.sources.calendar import calendar_spine
from aftershock.sources.extracts import Extracts
from aftershock.sources.sinks import written_report

DATE_PATTERN = "MM/dd/yyyy"
CALENDAR_START, CALENDAR_END = "2013-08-21", "2020-11-23"
AREA_START, AREA_END = "2018-01-01", "2020-11-23"
# The census measures: output name -> source column.
CENSUS = {
    "adults": "Total_Adults_in_Shelter",
    "children": "Total_Children_in_Shelter",
    "total": "Total_Individuals_in_Shelter",
}
# Household types of the daily census.
HOUSEHOLDS = [
    "Single_Adult_Men_in_Shelter",
    "Single_Adult_Women_in_Shelter",
    "Families_with_Children_in_Shelter",
    "Adult_Families_in_Shelter",
]
# The seven shelter types of the by-district census.
SHELTER_TYPES = [
    "Adult_Family_Commercial_Hotel",
    "Adult_Family_Shelter",
    "Adult_Shelter",
    "Adult_Shelter_Commercial_Hotel",
    "Family_Cluster",
    "Family_with_Children_Commercial_Hotel",
    "Family_with_Children_Shelter",
]


def shelter_census(raw: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """(jurisdiction, date, adults, children, total): distinct census rows with
    whole-number counts ('null', blank or junk give NULL); unparsed dates dropped."""
    return distinct_rows(census_rows(raw, pattern).where(F.col("date").isNotNull()))


def census_rows(raw: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """The typed census as stored: repeats kept, an unparsed date NULL."""
    return raw.select("jurisdiction", parse_date("Date_of_Census", pattern).alias("date"),
                      *[whole_number(src).alias(out) for out, src in CENSUS.items()])


def census_calendar(raw: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Every jurisdiction of the census on every day from start to end, with
    the day's counts (NULL when absent) and ``present``."""
    spine = calendar_spine(raw.select("jurisdiction"), start, end)
    return align_to_calendar(spine, shelter_census(raw), ["jurisdiction", "date"], present_col="present")


def _minus_days(day: str, n: int) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=n)).isoformat()


def shelter_excess_daily(shelter: DataFrame, clean: DataFrame, start: str = "2020-02-01",
                         end: str = "2020-11-22", base_years=(2014, 2020), lag: int = 8) -> DataFrame:
    """Per jurisdiction and day in [start, end]: epidemic figures, then for
    adults, children and total the same-day baseline (``*_avg``), the value
    filled from the ``lag`` days before (``*_cvd``) and their p-score.

    Only the days the fill can reach are completed; the baseline comes from
    the unfilled census rows of the base years.
    """
    series = complete_series(census_rows(shelter), ["jurisdiction"], "date", _minus_days(start, lag), end)
    filled = fill_lagged_mean(series, ["jurisdiction"], "date", {m: f"{m}_cvd" for m in CENSUS}, n=lag)
    based = filled.withColumns({f"{m}_avg": same_slot_mean(m, ["jurisdiction"], "date", *base_years) for m in CENSUS})
    scored = filter_period(based, "date", start, end)
    scored = scored.withColumns({f"{m}_pscore": pscore(f"{m}_cvd", f"{m}_avg") for m in CENSUS})
    epi = clean.select("jurisdiction", "date", "case_count", "cum_case_count", "hosp_count", "cum_hosp_count",
                       "death_count", "death_count_prob", "cum_death_count")
    out = scored.join(epi, ["jurisdiction", "date"], "left")
    return out.select("jurisdiction", "date", "case_count", "cum_case_count", "hosp_count", "cum_hosp_count",
                      "death_count", "death_count_prob", "cum_death_count",
                      *[f"{m}_avg" for m in CENSUS], *[f"{m}_cvd" for m in CENSUS],
                      *[f"{m}_pscore" for m in CENSUS])


def fill_report(shelter: DataFrame, start: str = "2020-02-01", end: str = "2020-11-22", lag: int = 8) -> DataFrame:
    """Per jurisdiction and measure: days observed, filled and still missing
    in [start, end] under the ``lag``-day fill."""
    series = complete_series(census_rows(shelter), ["jurisdiction"], "date", _minus_days(start, lag), end)
    filled = filter_period(fill_lagged_mean(series, ["jurisdiction"], "date", {m: f"{m}_cvd" for m in CENSUS},
                                            n=lag), "date", start, end)
    cells = [F.struct(F.lit(m).alias("measure"), F.col(m).isNotNull().alias("obs"),
                      F.col(f"{m}_cvd").isNotNull().alias("fil")) for m in CENSUS]
    long = filled.select("jurisdiction", F.explode(F.array(*cells)).alias("c")).select("jurisdiction", "c.*")
    return long.groupBy("jurisdiction", "measure").agg(
        F.count_if("obs").alias("observed"),
        F.count_if(~F.col("obs") & F.col("fil")).alias("filled"),
        F.count_if(~F.col("fil")).alias("missing"))


def same_day_pscore(shelter: DataFrame, start: str = "2020-01-01", end: str = "2020-11-23",
                    base_years=(2014, 2020), lag: int = 8, measure: str = "total") -> DataFrame:
    """Each day's filled value against the mean of the same calendar day in the
    base years; days without history keep a NULL baseline."""
    series = complete_series(census_rows(shelter), ["jurisdiction"], "date", _minus_days(start, lag), end)
    filled = fill_lagged_mean(series, ["jurisdiction"], "date", {measure: "filled"}, n=lag)
    based = filled.withColumn("baseline", same_slot_mean(measure, ["jurisdiction"], "date", *base_years))
    out = filter_period(based, "date", start, end)
    return out.select("jurisdiction", "date", "filled", "baseline", pscore("filled", "baseline").alias("pscore"))


def district_population(area: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """(jurisdiction, district, date, population): the seven shelter types
    summed over every row of the day, a NULL count taken as 0; district labels
    matched ignoring case and surrounding space, others dropped."""
    seven = row_total([F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in SHELTER_TYPES])
    rows = area.select("jurisdiction", canonical_label("Borough", DISTRICTS).alias("district"),
                       parse_date("Report_Date", pattern).alias("date"), seven.alias("pop"))
    rows = rows.where(F.col("district").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("jurisdiction", "district", "date").agg(F.sum("pop").alias("population"))


def district_calendar(area: DataFrame, start: str = AREA_START, end: str = AREA_END) -> DataFrame:
    """Every (jurisdiction, district) series on every day from start to end."""
    pops = district_population(area)
    spine = calendar_spine(pops.select("jurisdiction", "district"), start, end)
    return align_to_calendar(spine, pops, ["jurisdiction", "district", "date"])


def shelter_excess_by_area(area: DataFrame, clean: DataFrame, start: str = "2020-02-29",
                           end: str = "2020-10-31", base_years=(2018, 2020)) -> DataFrame:
    """Per jurisdiction, district and month-end day in range: district epidemic
    counts with running totals, the same-day baseline of the base years, the
    population filled with the mean of all earlier days, and its p-score."""
    keys = ["jurisdiction", "district"]
    series = complete_series(district_population(area), keys, "date", AREA_START, AREA_END)
    series = series.withColumn("baseline", same_slot_mean("population", keys, "date", *base_years))
    epi = district_daily(clean)
    series = series.join(epi, [*keys, "date"], "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("case_count", "hosp_count", "death_count")})
    series = running_total(series, keys, "date", {"cum_case_count": "case_count", "cum_hosp_count": "hosp_count",
                                                 "cum_death_count": "death_count"})
    series = fill_expanding_mean(series, keys, "date", {"population": "value"})
    out = filter_period(filter_month_end(series, "date"), "date", start, end)
    return out.select(*keys, "date", "case_count", "cum_case_count", "hosp_count", "cum_hosp_count",
                      "death_count", "cum_death_count", "baseline", "value", pscore("value", "baseline").alias("pscore"))


def shelter_family_mix(shelter: DataFrame) -> DataFrame:
    """Per jurisdiction and month: the mean number of families with children and
    of all sheltered households over the ``days`` that report every household
    type, and the families' share. A single adult is a household. Months whose
    days all lack a type keep their row, with 0 days."""
    types = {c: whole_number(c).alias(c) for c in HOUSEHOLDS}
    days = shelter.select("jurisdiction", parse_date("Date_of_Census", DATE_PATTERN).alias("date"), *types.values())
    days = days.where(F.col("date").isNotNull()).distinct().withColumn("households", row_total(HOUSEHOLDS))
    families = F.when(F.col("households").isNotNull(), F.col("Families_with_Children_in_Shelter"))
    monthly = days.groupBy("jurisdiction", month_start("date").alias("month")).agg(
        F.count("households").alias("days"), F.avg(families).alias("families"), F.avg("households").alias("households"))
    return monthly.withColumn("share", F.try_divide("families", "households"))


def gap_report(shelter: DataFrame, area: DataFrame) -> DataFrame:
    """Runs of missing days inside each series' own span: one row per run
    with first and last missing day and its length."""
    from aftershock.operators.quality import missing_runs
    daily = shelter.select("jurisdiction", parse_date("Date_of_Census", DATE_PATTERN).alias("date"))
    by_area = area.select("jurisdiction", parse_date("Report_Date", DATE_PATTERN).alias("date"))
    parts = [missing_runs(daily, ["jurisdiction"], "date").withColumn("source", F.lit("shelter_daily")),
             missing_runs(by_area, ["jurisdiction"], "date").withColumn("source", F.lit("shelter_by_area"))]
    return parts[0].unionByName(parts[1]).select("source", "jurisdiction", "gap_start", "gap_end", "days")


# ---------------------------------------------------------------- jobs


def _tables(spark: SparkSession, source: str, *names: str):
    ex = Extracts(spark, source)
    return [ex.table(n) for n in names]


def run_shelter_excess_daily(spark: SparkSession, source: str) -> DataFrame:
    shelter, epi = _tables(spark, source, "shelter_daily", "epidemic_daily")
    return written_report(shelter_excess_daily(shelter, epidemic_daily_clean(epi, districts=False)), "shelter_excess_daily")


def run_shelter_excess_by_area(spark: SparkSession, source: str) -> DataFrame:
    area, epi = _tables(spark, source, "shelter_by_area", "epidemic_daily")
    return written_report(shelter_excess_by_area(area, epidemic_daily_clean(epi)), "shelter_excess_by_area")


def run_align_to_calendar(spark: SparkSession, source: str) -> DataFrame:
    (shelter,) = _tables(spark, source, "shelter_daily")
    return census_calendar(shelter).select("jurisdiction", "date", "adults", "children", "total", "present")


def run_calendar_spine(spark: SparkSession, source: str) -> DataFrame:
    (shelter,) = _tables(spark, source, "shelter_daily")
    return calendar_spine(shelter.select("jurisdiction"), CALENDAR_START, CALENDAR_END)


def run_study_month_filter(spark: SparkSession, source: str) -> DataFrame:
    return filter_study_months(run_align_to_calendar(spark, source), "date", 2020, 2)


def run_seasonal_baseline(spark: SparkSession, source: str) -> DataFrame:
    (shelter,) = _tables(spark, source, "shelter_daily")
    base = seasonal_baseline(shelter_census(shelter), ["jurisdiction"], "date",
                             {"adults": "adults_avg", "children": "children_avg"}, 2014, 2020)
    return base.select("jurisdiction", F.col("month").cast("int"), F.col("day").cast("int"),
                       "adults_avg", "children_avg")


def run_null_sentinels(spark: SparkSession, source: str) -> DataFrame:
    (shelter,) = _tables(spark, source, "shelter_daily")
    return shelter.select("jurisdiction", "Date_of_Census",
                          *[null_sentinel(src).alias(out) for out, src in CENSUS.items()]).distinct()


def run_row_total(spark: SparkSession, source: str) -> DataFrame:
    (shelter,) = _tables(spark, source, "shelter_daily")
    census = shelter_census(shelter)
    return census.select("jurisdiction", "date", "adults", "children",
                         row_total(["adults", "children"]).alias("people"))


def run_lagged_mean(spark: SparkSession, source: str) -> DataFrame:
    (shelter,) = _tables(spark, source, "shelter_daily")
    return lagged_mean(census_calendar(shelter), ["jurisdiction"], "date", {"adults": "lagged_mean"}, n=8) \
        .select("jurisdiction", "date", "adults", "lagged_mean")


def run_fill_lagged_mean(spark: SparkSession, source: str) -> DataFrame:
    (shelter,) = _tables(spark, source, "shelter_daily")
    return fill_lagged_mean(census_calendar(shelter), ["jurisdiction"], "date", {"adults": "filled"}, n=8) \
        .select("jurisdiction", "date", "adults", "filled")


def run_shelter_family_mix(spark: SparkSession, source: str) -> DataFrame:
    (shelter,) = _tables(spark, source, "shelter_daily")
    return shelter_family_mix(shelter)


def run_fill_report(spark: SparkSession, source: str) -> DataFrame:
    (shelter,) = _tables(spark, source, "shelter_daily")
    return fill_report(shelter)


def run_same_day_pscore(spark: SparkSession, source: str) -> DataFrame:
    (shelter,) = _tables(spark, source, "shelter_daily")
    return same_day_pscore(shelter)


def run_expanding_mean(spark: SparkSession, source: str) -> DataFrame:
    (area,) = _tables(spark, source, "shelter_by_area")
    return expanding_mean(district_calendar(area), ["jurisdiction", "district"], "date",
                          {"population": "expanding_mean"}) \
        .select("jurisdiction", "district", "date", "population", "expanding_mean")


def run_fill_expanding_mean(spark: SparkSession, source: str) -> DataFrame:
    (area,) = _tables(spark, source, "shelter_by_area")
    return fill_expanding_mean(district_calendar(area), ["jurisdiction", "district"], "date",
                               {"population": "filled"}) \
        .select("jurisdiction", "district", "date", "population", "filled")


def run_fill_zero_counts(spark: SparkSession, source: str) -> DataFrame:
    (area,) = _tables(spark, source, "shelter_by_area")
    counts = {c: F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in SHELTER_TYPES}
    rows = area.select("jurisdiction", "Report_Date", "Borough", F.col("Community_District").cast("int"),
                       *counts.values()).distinct()
    return rows.withColumn("population", row_total(SHELTER_TYPES))


def run_pivot_sum(spark: SparkSession, source: str) -> DataFrame:
    from aftershock.operators.periods import pivot_wide
    (area,) = _tables(spark, source, "shelter_by_area")
    types = ["Adult_Shelter", "Family_Cluster", "Family_with_Children_Shelter"]
    rows = area.select("jurisdiction", parse_date("Report_Date", DATE_PATTERN).alias("date"),
                       F.regexp_replace(canonical_label("Borough", DISTRICTS), " ", "_").alias("district"),
                       *[F.coalesce(F.col(t).cast("bigint"), F.lit(0)).alias(t) for t in types])
    rows = rows.where(F.col("district").isNotNull() & F.col("date").isNotNull())
    values = [d.replace(" ", "_") for d in DISTRICTS]
    wide = pivot_wide(rows, ["jurisdiction", "date"], "district", values, {t: F.sum(t) for t in types})
    return wide.select("jurisdiction", "date", *[f"{v}_{t}" for v in values for t in types])


def run_gap_report(spark: SparkSession, source: str) -> DataFrame:
    shelter, area = _tables(spark, source, "shelter_daily", "shelter_by_area")
    return gap_report(shelter, area)
