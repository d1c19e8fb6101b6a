"""Enrolment and bed availability: monthly totals and means, scored against
their own trailing means, beside monthly epidemic counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.functions.arithmetic import per_exposure
from aftershock.functions.dates import month_start, parse_date
from aftershock.functions.text import whole_number
from aftershock.operators.excess import trailing_pscore
from aftershock.operators.periods import filter_period, monthly_sum
from aftershock.plans.epidemic import epidemic_daily_clean
from aftershock.session import persist_table
from aftershock.sources.extracts import Extracts, normalize_headers, rename_columns

CHILD_PLAN_PATTERN = "yyyy/M/d"
MONTH_PATTERN = "MM/dd/yyyy"
# Bed types: short name -> source column (after header normalisation).
BEDS = {
    "nursing": "Nursing_Home_Beds_Available",
    "pediatric": "Pediatric_Beds_Available",
    "ventilator": "Ventilator_Beds_Available",
    "tbi": "Traumatic_Brain_Injury_Beds_Available",
    "adult_day": "Adult_Day_Health_Care_Slots_Available",
}


def chip_totals(raw: DataFrame, region: str | None = "Metro Core", by_region: bool = False) -> DataFrame:
    """Child-plan enrolment summed per County (as jurisdiction) and exact date
    (a mid-month date stays its own row); blanks skipped, NULL if all blank.
    ``region`` keeps one economic region; ``by_region`` sums per region instead."""
    if region is not None:
        raw = raw.where(F.col("Economic_Region") == F.lit(region))
    key = F.col("Economic_Region").alias("region") if by_region else F.col("County").alias("jurisdiction")
    rows = raw.select(key, parse_date("Enrollment_Date", CHILD_PLAN_PATTERN).alias("date"),
                      whole_number("Number_of_Enrollees").alias("n")).where(F.col("date").isNotNull())
    name = "enrollees" if by_region else "chip_enrollees"
    return rows.groupBy("region" if by_region else "jurisdiction", "date").agg(F.sum("n").alias(name))


def medicaid_monthly(raw: DataFrame) -> DataFrame:
    """Medical-assistance enrolment summed per jurisdiction and month over every
    row of the month (a mid-month row counts with the day-1 row)."""
    rows = raw.select("jurisdiction", month_start(parse_date("month", MONTH_PATTERN)).alias("date"),
                      whole_number("Total_HRA_Enrolled_Medical_Assistance_Individuals").alias("n"))
    return rows.where(F.col("date").isNotNull()).groupBy("jurisdiction", "date").agg(
        F.sum("n").alias("medicaid_enrollees"))


def monthly_cases(clean: DataFrame, name: str = "cases") -> DataFrame:
    return monthly_sum(clean, ["jurisdiction"], "date", {"case_count": name}, month_col="date")


def monthly_hosp(clean: DataFrame) -> DataFrame:
    return monthly_sum(clean, ["jurisdiction"], "date", {"hosp_count": "hosp"}, month_col="date")


def enrollment_excess(chip_raw: DataFrame, medicaid_raw: DataFrame, clean: DataFrame,
                      start: str = "2019-09-01", end: str = "2020-10-01", scale: float = 100.0) -> DataFrame:
    """Child-plan rows per County and date in range with their trailing
    p-score, joined on the exact date to medical-assistance totals (scored on
    their own monthly series) and monthly cases."""
    chip = trailing_pscore(chip_totals(chip_raw), ["jurisdiction"], "date", {"chip_enrollees": "chip_pscore"},
                           scale=scale)
    med = trailing_pscore(medicaid_monthly(medicaid_raw), ["jurisdiction"], "date",
                          {"medicaid_enrollees": "medicaid_pscore"}, scale=scale)
    rows = filter_period(chip, "date", start, end)
    out = rows.join(med, ["jurisdiction", "date"], "left").join(monthly_cases(clean), ["jurisdiction", "date"], "left")
    return out.select("jurisdiction", "date", "chip_enrollees", "chip_pscore", "medicaid_enrollees",
                      "medicaid_pscore", "cases")


def enrollment_excess_by_region(chip_raw: DataFrame, start: str = "2019-09-01", end: str = "2020-10-01",
                                scale: float = 100.0) -> DataFrame:
    """Child-plan enrolment per economic region and date, every region at once,
    with its trailing p-score."""
    totals = chip_totals(chip_raw, region=None, by_region=True)
    scored = trailing_pscore(totals, ["region"], "date", {"enrollees": "pscore"}, scale=scale)
    return filter_period(scored, "date", start, end).select("region", "date", "enrollees", "pscore")


def bed_monthly(raw: DataFrame, pattern: str = MONTH_PATTERN) -> DataFrame:
    """Per jurisdiction and month: the mean of each bed count over every census
    row of the month (commas removed, fraction dropped, junk skipped)."""
    beds = normalize_headers(raw)
    rows = beds.select("jurisdiction", month_start(parse_date("CENSUS_DATE", pattern)).alias("month"),
                       *[whole_number(src).alias(name) for name, src in BEDS.items()])
    rows = rows.where(F.col("month").isNotNull())
    return rows.groupBy("jurisdiction", "month").agg(
        *[F.avg(name).cast("double").alias(f"{name}_mean") for name in BEDS])


def bed_scores(raw: DataFrame, clean: DataFrame, scale: float = 100.0) -> DataFrame:
    """Monthly bed means per hospitalisation and their trailing p-scores over
    all months with census rows (no range cut)."""
    beds = rename_columns(bed_monthly(raw), {"month": "date"}).join(monthly_hosp(clean), ["jurisdiction", "date"], "left")
    beds = beds.withColumns({f"{b}_per_hosp": per_exposure(f"{b}_mean", "hosp") for b in BEDS})
    return trailing_pscore(beds, ["jurisdiction"], "date", {
        "nursing_mean": "nursing_pscore",
        "adult_day_mean": "adult_day_pscore",
        "nursing_per_hosp": "nursing_hosp_pscore",
        "adult_day_per_hosp": "adult_day_hosp_pscore",
        "pediatric_per_hosp": "pediatric_hosp_pscore",
        "tbi_per_hosp": "tbi_hosp_pscore",
        "ventilator_per_hosp": "ventilator_hosp_pscore",
    }, scale=scale)


def bed_facility_gaps(raw: DataFrame) -> DataFrame:
    """Per facility and month: weekly reports ``expected``, ``reported`` and
    ``missing``, from the facility's first report to the last week in which any
    facility reported. A week counts for the month of its Friday; blank counts
    are a report, and resubmissions count once."""
    rows = normalize_headers(raw).select("jurisdiction", F.col("Facility_ID").cast("bigint").alias("facility_id"),
                                         parse_date("CENSUS_DATE", MONTH_PATTERN).alias("date"))
    friday = F.date_add(F.trunc("date", "week"), 4)
    found = persist_table(rows.where(F.col("date").isNotNull()).groupBy("jurisdiction", "facility_id")
                          .agg(F.collect_set(friday).alias("weeks")), "facility-weeks")
    last = found.agg(F.max(F.array_max("weeks"))).scalar()
    weeks = found.select("jurisdiction", "facility_id", "weeks", F.explode(
        F.sequence(F.array_min("weeks"), last, F.expr("interval 7 days"))).alias("week"))
    return weeks.groupBy("jurisdiction", "facility_id", month_start("week").alias("month")).agg(
        F.count("*").alias("expected"), F.count_if(F.array_contains("weeks", F.col("week"))).alias("reported")).withColumn(
        "missing", F.col("expected") - F.col("reported"))


BED_REPORT_COLUMNS = ["nursing_pscore", "adult_day_pscore", "nursing_hosp_pscore", "adult_day_hosp_pscore",
                      "pediatric_hosp_pscore", "tbi_hosp_pscore", "ventilator_hosp_pscore",
                      "pediatric_per_hosp", "tbi_per_hosp", "nursing_per_hosp"]


def bed_availability_excess(raw: DataFrame, clean: DataFrame, start: str = "2019-09-01",
                            end: str = "2020-11-01", scale: float = 100.0) -> DataFrame:
    """Monthly bed p-scores (raw and per hospitalisation), three ratios and
    monthly cases per jurisdiction, for months in range."""
    scored = filter_period(bed_scores(raw, clean, scale), "date", start, end)
    out = scored.join(monthly_cases(clean), ["jurisdiction", "date"], "left")
    return out.select("jurisdiction", "date", *BED_REPORT_COLUMNS, "cases")


def _ex(spark, source):
    return Extracts(spark, source)


def run_enrollment_excess(spark: SparkSession, source: str) -> DataFrame:
    ex = _ex(spark, source)
    return enrollment_excess(ex.table("child_plan_enrollment"), ex.table("medicaid_enrollment"),
                             epidemic_daily_clean(ex.table("epidemic_daily"), districts=False))


def run_enrollment_excess_by_region(spark: SparkSession, source: str) -> DataFrame:
    return enrollment_excess_by_region(_ex(spark, source).table("child_plan_enrollment"))


def run_sum_by_date(spark: SparkSession, source: str) -> DataFrame:
    totals = chip_totals(_ex(spark, source).table("child_plan_enrollment"), region="Metro Core")
    return totals.select(F.col("jurisdiction").alias("County"), "date", F.col("chip_enrollees").alias("enrollees"))


def run_clean_counts(spark: SparkSession, source: str) -> DataFrame:
    raw = _ex(spark, source).table("medicaid_enrollment")
    return raw.select("jurisdiction", "month",
                      whole_number("Total_HRA_Enrolled_Medical_Assistance_Individuals").alias("total"),
                      whole_number("Medical_Assistance_Only").alias("ma_only"),
                      whole_number("SSI_Recipients").alias("ssi")).distinct()


def run_bed_availability_excess(spark: SparkSession, source: str) -> DataFrame:
    ex = _ex(spark, source)
    return bed_availability_excess(ex.table("bed_census"), epidemic_daily_clean(ex.table("epidemic_daily"), districts=False))


def run_bed_facility_gaps(spark: SparkSession, source: str) -> DataFrame:
    return bed_facility_gaps(_ex(spark, source).table("bed_census"))


def run_monthly_mean(spark: SparkSession, source: str) -> DataFrame:
    return bed_monthly(_ex(spark, source).table("bed_census"))


def run_per_exposure(spark: SparkSession, source: str) -> DataFrame:
    ex = _ex(spark, source)
    beds = bed_monthly(ex.table("bed_census")).select("jurisdiction", "month", "nursing_mean")
    hosp = rename_columns(monthly_hosp(epidemic_daily_clean(ex.table("epidemic_daily"), districts=False)), {"date": "month"})
    out = beds.join(hosp, ["jurisdiction", "month"], "left")
    return out.select("jurisdiction", "month", "nursing_mean", "hosp",
                      per_exposure("nursing_mean", "hosp").alias("nursing_per_hosp"))
