"""Shootings and arrests: monthly distinct incidents, their trailing excess,
district and offence breakdowns, and the extract merge.

Distinct counts are exact ``count_distinct`` aggregates: Spark first groups
by (keys, month, id) with map-side combining, so the very large
jurisdiction is spread over its ids before anything is counted.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aftershock.functions.arithmetic import pscore
from aftershock.functions.dates import month_start, parse_date
from aftershock.functions.text import strip_space
from aftershock.operators.align import complete_series
from aftershock.operators.excess import same_slot_mean, trailing_pscore
from aftershock.operators.periods import (approx_monthly_distinct, filter_cutoff, filter_period,
                                          monthly_distinct)
from aftershock.operators.windows import running_total, trailing_mean
from aftershock.plans.epidemic import epidemic_daily_clean
from aftershock.plans.health import monthly_cases
from aftershock.session import persist_table
from aftershock.sources.extracts import Extracts

DATE_PATTERN = "MM/dd/yyyy"
log = logging.getLogger(__name__)
AGE_GROUPS = ["<18", "18-24", "25-44", "45-64", "65+"]
ARREST_COLUMNS = ["ARREST_KEY", "jurisdiction", "ARREST_BORO", "ARREST_PRECINCT", "OFNS_DESC", "LAW_CAT_CD",
                  "AGE_GROUP", "PERP_SEX", "X_COORD_CD", "Y_COORD_CD"]


def arrest_rows(raw: DataFrame) -> DataFrame:
    """Arrests with the parsed ``date`` (NULL when unparsed)."""
    return raw.withColumn("date", parse_date("ARREST_DATE", DATE_PATTERN))


def shooting_rows(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date", parse_date("OCCUR_DATE", DATE_PATTERN))


def monthly_arrests(raw: DataFrame, keys=("jurisdiction",), out: str = "arrests", month_col: str = "month",
                    after: str | None = None) -> DataFrame:
    """Exact distinct ARREST_KEY per key and month over both extracts;
    unparsed dates dropped; ``after`` keeps arrests strictly after a date."""
    rows = arrest_rows(raw)
    if after is not None:
        rows = filter_cutoff(rows, "date", after=after)
    return monthly_distinct(rows, list(keys), "date", "ARREST_KEY", out=out, month_col=month_col)


def monthly_shootings(raw: DataFrame, out: str = "shooting_count", month_col: str = "date") -> DataFrame:
    """Exact distinct INCIDENT_KEY per jurisdiction and month: victims and
    repeats of one incident count once."""
    return monthly_distinct(shooting_rows(raw), ["jurisdiction"], "date", "INCIDENT_KEY", out=out,
                            month_col=month_col)


def public_safety_scores(shootings: DataFrame, arrests: DataFrame, clean: DataFrame, scale: float = 100.0,
                         arrests_after: str = "2019-06-01") -> DataFrame:
    """Each jurisdiction's shooting months over all history, with arrests
    (strictly after ``arrests_after``) and cases joined on the month, then
    trailing p-scores over those rows."""
    rows = monthly_shootings(shootings)
    rows = rows.join(monthly_arrests(arrests, out="arrest_count", month_col="date", after=arrests_after),
                     ["jurisdiction", "date"], "left")
    rows = rows.join(monthly_cases(clean), ["jurisdiction", "date"], "left")
    return trailing_pscore(rows, ["jurisdiction"], "date",
                           {"shooting_count": "shooting_pscore", "arrest_count": "arrest_pscore"}, scale=scale)


def public_safety_excess(shootings: DataFrame, arrests: DataFrame, clean: DataFrame,
                         start: str = "2019-09-01", end: str = "2020-11-01", scale: float = 100.0) -> DataFrame:
    scored = filter_period(public_safety_scores(shootings, arrests, clean, scale), "date", start, end)
    return scored.select("jurisdiction", "date", "shooting_count", "arrest_count", "shooting_pscore",
                         "arrest_pscore", "cases")


def keyed_arrest_excess(raw: DataFrame, key: str, key_expr, start: str = "2019-09-01",
                        end: str = "2020-11-01") -> DataFrame:
    """Monthly distinct arrests per jurisdiction and ``key`` with the percent
    excess over the trailing 49-month mean of that breakdown."""
    rows = raw.withColumn(key, key_expr).where(F.col(key).isNotNull())
    monthly = monthly_arrests(rows, keys=("jurisdiction", key))
    scored = trailing_pscore(monthly, ["jurisdiction", key], "month", {"arrests": "pscore"})
    return filter_period(scored, "month", start, end).select("jurisdiction", key, "month", "arrests", "pscore")


def arrest_age_mix_excess(raw: DataFrame, start: str = "2019-09-01", end: str = "2020-11-01") -> DataFrame:
    """Monthly distinct arrests per jurisdiction and age group, their share of
    the jurisdiction's arrests and the percent excess over the group's trailing
    49-month mean. Ages other than `AGE_GROUPS` count as UNKNOWN."""
    age = strip_space("AGE_GROUP")
    rows = raw.withColumn("age_group", F.when(age.isin(AGE_GROUPS), age).otherwise("UNKNOWN"))
    scored = trailing_pscore(monthly_arrests(rows, keys=("jurisdiction", "age_group")), ["jurisdiction", "age_group"],
                             "month", {"arrests": "pscore"})
    everyone = F.sum("arrests").over(Window.partitionBy("jurisdiction", "month"))
    return filter_period(scored, "month", start, end).select(
        "jurisdiction", "age_group", "month", "arrests", (F.col("arrests") / everyone).alias("share"), "pscore")


def arrest_trailing_pscore(raw: DataFrame) -> DataFrame:
    """Monthly distinct arrests per jurisdiction with the percent excess over
    the trailing 49-row mean, whole history."""
    return trailing_pscore(monthly_arrests(raw), ["jurisdiction"], "month", {"arrests": "pscore"})


def pscore_quantiles(scores: DataFrame, start: str = "2020-01-01", end: str = "2020-11-01",
                     accuracy: int = 10000) -> DataFrame:
    """Per month: the number of non-null p-scores across jurisdictions and
    their approximate quartiles (Greenwald-Khanna sketches merged map-side;
    rank error at most 1/accuracy of the count)."""
    rows = filter_period(scores, "month", start, end).where(F.col("pscore").isNotNull())
    q = F.percentile_approx("pscore", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("jurisdictions"), q.alias("q")).select(
        "month", "jurisdictions", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def same_month_arrest_pscore(raw: DataFrame, start: str = "2020-01-01", end: str = "2020-11-01",
                             base_years=(2010, 2020)) -> DataFrame:
    """Each month's distinct arrests against the mean count of the same
    calendar month in the base years (months without arrests absent)."""
    counts = arrest_rows(raw).groupBy("jurisdiction", month_start("date").alias("month")).agg(
        F.count_distinct("ARREST_KEY").alias("value"))
    rows = complete_series(counts, ["jurisdiction"], "month", start, end, step="month")
    rows = rows.withColumn("baseline", same_slot_mean("value", ["jurisdiction"], "month", *base_years, slot="month"))
    return filter_period(rows, "month", start, end).select("jurisdiction", "month", "value", "baseline", pscore("value", "baseline").alias("pscore"))


def merged_arrests(raw: DataFrame, current: str = "year_to_date") -> DataFrame:
    """One row per ARREST_KEY with the ``extract`` it came from: the copy from
    the ``current`` extract replaces any other (the historic one).

    A grouped ``max`` over (extract rank, row) picks the winner per key with
    map-side combining; applying the same extract again picks the same rows.
    """
    rank = F.when(F.col("extract") == F.lit(current), F.lit(1)).otherwise(F.lit(0))
    rows = raw.select(rank.alias("rank"), *ARREST_COLUMNS, "ARREST_DATE", "extract")
    cols = [c for c in ARREST_COLUMNS if c != "ARREST_KEY"] + ["ARREST_DATE", "extract"]
    best = rows.groupBy("ARREST_KEY").agg(F.max(F.struct("rank", *cols)).alias("v"))
    out = best.select("ARREST_KEY", "v.*")
    return out.select("ARREST_KEY", parse_date("ARREST_DATE", DATE_PATTERN).alias("arrest_date"),
                      "jurisdiction", "ARREST_BORO", F.col("ARREST_PRECINCT").cast("int"), "OFNS_DESC", "LAW_CAT_CD",
                      "AGE_GROUP", "PERP_SEX", F.col("X_COORD_CD").cast("bigint"), F.col("Y_COORD_CD").cast("bigint"), "extract")


# ---------------------------------------------------------------- jobs


def _ex(spark, source):
    return Extracts(spark, source)


def run_public_safety_excess(spark: SparkSession, source: str) -> DataFrame:
    ex = _ex(spark, source)
    return public_safety_excess(ex.table("shootings"), ex.table("arrests"),
                                epidemic_daily_clean(ex.table("epidemic_daily"), districts=False))


def run_monthly_distinct(spark: SparkSession, source: str) -> DataFrame:
    return monthly_arrests(_ex(spark, source).table("arrests"))


def run_approx_monthly_distinct(spark: SparkSession, source: str) -> DataFrame:
    rows = arrest_rows(_ex(spark, source).table("arrests"))
    return approx_monthly_distinct(rows, ["jurisdiction"], "date", "ARREST_KEY", out="approx_arrests")


def run_running_total(spark: SparkSession, source: str) -> DataFrame:
    monthly = monthly_arrests(_ex(spark, source).table("arrests"))
    return running_total(monthly, ["jurisdiction"], "month", {"cum_arrests": "arrests"})


def run_trailing_mean(spark: SparkSession, source: str) -> DataFrame:
    monthly = monthly_arrests(_ex(spark, source).table("arrests"))
    return trailing_mean(monthly, ["jurisdiction"], "month", {"arrests": "trailing_mean"})


def run_trailing_pscore(spark: SparkSession, source: str) -> DataFrame:
    return arrest_trailing_pscore(_ex(spark, source).table("arrests"))


def run_approx_pscore_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return pscore_quantiles(arrest_trailing_pscore(_ex(spark, source).table("arrests")))


def run_same_month_pscore(spark: SparkSession, source: str) -> DataFrame:
    return same_month_arrest_pscore(_ex(spark, source).table("arrests"))


def run_incident_excess_by_district(spark: SparkSession, source: str) -> DataFrame:
    return keyed_arrest_excess(_ex(spark, source).table("arrests"), "district", F.col("ARREST_BORO"))


def run_offense_excess_monthly(spark: SparkSession, source: str) -> DataFrame:
    return keyed_arrest_excess(_ex(spark, source).table("arrests"), "offense",
                               F.upper(strip_space("OFNS_DESC")))


def run_arrest_age_mix_excess(spark: SparkSession, source: str) -> DataFrame:
    return arrest_age_mix_excess(_ex(spark, source).table("arrests"))


def run_arrest_excess_by_law_category(spark: SparkSession, source: str) -> DataFrame:
    """Monthly distinct arrests per jurisdiction and law category (felony,
    misdemeanour, violation, infraction) with the percent excess over the
    category's trailing 49-month mean."""
    return keyed_arrest_excess(_ex(spark, source).table("arrests"), "law_category", F.col("LAW_CAT_CD"))


def run_shooting_excess_by_district(spark: SparkSession, source: str) -> DataFrame:
    """Monthly distinct shooting incidents per jurisdiction and district with
    the percent excess over the district's trailing 49-month mean."""
    raw = shooting_rows(_ex(spark, source).table("shootings")).withColumn("district", F.upper(strip_space("BORO")))
    monthly = monthly_distinct(raw.where(F.col("district").isNotNull()), ["jurisdiction", "district"], "date",
                               "INCIDENT_KEY", out="incidents")
    scored = trailing_pscore(monthly, ["jurisdiction", "district"], "month", {"incidents": "pscore"})
    return filter_period(scored, "month", "2019-09-01", "2020-11-01").select(
        "jurisdiction", "district", "month", "incidents", "pscore")


def run_distinct_union_extracts(spark: SparkSession, source: str) -> DataFrame:
    from aftershock.operators.periods import union_extracts
    raw = _ex(spark, source).table("shootings")
    pick = ["INCIDENT_KEY", "OCCUR_DATE"]
    current = raw.where(F.col("extract") == "year_to_date").select(*pick)
    historic = raw.where(F.col("extract") == "historic").select(*pick)
    return union_extracts(current, historic)


def run_normalize_dates(spark: SparkSession, source: str) -> DataFrame:
    """Each spelling of an arrest date with its date and rows; logs how many rows do not parse."""
    raw = _ex(spark, source).table("arrests")
    spellings = persist_table(raw.groupBy(F.col("ARREST_DATE").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
                              .select("raw", parse_date("raw", DATE_PATTERN).alias("date"), "rows"), "arrest-dates")
    log.info("arrests: %d rows with unparsed dates", spellings.where("date is null").agg(F.sum("rows")).first()[0] or 0)
    return spellings
