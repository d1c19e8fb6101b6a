"""Arrests near shootings: whether police respond to a shooting in its neighbourhood.

Shootings meet only arrests of neighbouring map squares and weeks, so no pair of
distant incidents is ever formed. Incidents at one spot and day are counted before
they meet, which keeps busy places small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.functions.dates import month_start
from aftershock.plans.public_safety import arrest_rows, shooting_rows
from aftershock.session import persist_table
from aftershock.sources.extracts import Extracts


def _spots(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Distinct incidents per jurisdiction, date and place; those without a date or place are dropped."""
    at = [F.col("X_COORD_CD").cast("bigint").alias("x"), F.col("Y_COORD_CD").cast("bigint").alias("y")]
    known = rows.select(key, "jurisdiction", "date", *at).where("date is not null and x is not null and y is not null")
    return known.distinct().groupBy("jurisdiction", "date", "x", "y").agg(F.count("*").alias(out))


def _day(date: str):
    return F.unix_date(date)


def arrests_near_shootings(shootings: DataFrame, arrests: DataFrame, distance: int = 5000, days: int = 7) -> DataFrame:
    """Per jurisdiction and month: shootings, and the arrests within ``distance`` of
    them in the ``days`` before and after, with the percent excess of the latter.

    A shooting counts if both its weeks lie within the dates of all arrests. An
    arrest near several shootings counts for each.
    """
    made = persist_table(_spots(arrest_rows(arrests), "ARREST_KEY", "arrests"), "arrest-spots")
    span = made.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    shot = _spots(shooting_rows(shootings), "INCIDENT_KEY", "shootings")
    covered = (F.date_sub("date", days) >= span.select("first").scalar()) & (F.date_add("date", days) <= span.select("last").scalar())
    shot = persist_table(shot.where(covered), "shooting-spots")

    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    square = [F.floor(F.col(axis) / distance).alias(f"{axis}_square") for axis in ("x", "y")]
    around = shot.select("*", *square, F.floor(_day("date") / days).alias("week"))
    for part in ("x_square", "y_square", "week"):
        around = around.withColumn("_step", F.explode(near)).withColumn(part, F.col(part) + F.col("_step")).drop("_step")
    other = made.select("jurisdiction", *square, F.floor(_day("date") / days).alias("week"), F.col("date").alias("arrest_date"),
                        F.col("x").alias("arrest_x"), F.col("y").alias("arrest_y"), "arrests")
    apart_x, apart_y = F.col("x") - F.col("arrest_x"), F.col("y") - F.col("arrest_y")
    later = F.date_diff("arrest_date", "date")
    pairs = around.join(other, ["jurisdiction", "x_square", "y_square", "week"]).where(
        (apart_x * apart_x + apart_y * apart_y <= distance * distance) & (F.abs(later) <= days) & (later != 0))
    number = F.col("shootings") * F.col("arrests")
    found = pairs.groupBy("jurisdiction", month_start("date").alias("month")).agg(
        F.sum(F.when(later < 0, number).otherwise(0)).alias("before"), F.sum(F.when(later > 0, number).otherwise(0)).alias("after"))
    months = shot.groupBy("jurisdiction", month_start("date").alias("month")).agg(F.sum("shootings").alias("shootings"))
    out = months.join(found, ["jurisdiction", "month"], "left").select(
        "jurisdiction", "month", "shootings", F.coalesce("before", F.lit(0)).alias("arrests_before"), F.coalesce("after", F.lit(0)).alias("arrests_after"))
    excess = F.try_divide(100.0 * (F.col("arrests_after") - F.col("arrests_before")), F.col("arrests_before"))
    return out.withColumn("pscore", excess)


def run_arrests_near_shootings(spark: SparkSession, source: str) -> DataFrame:
    ex = Extracts(spark, source)
    return arrests_near_shootings(ex.table("shootings"), ex.table("arrests"))
