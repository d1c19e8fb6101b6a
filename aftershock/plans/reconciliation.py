"""Published totals against the sum of their parts, before scores built from either are compared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.functions.arithmetic import row_total
from aftershock.functions.dates import parse_date
from aftershock.functions.text import whole_number
from aftershock.plans.epidemic import DISTRICT_MEASURES, DISTRICT_PREFIXES, epidemic_versions, latest_versions
from aftershock.plans.shelter import shelter_census
from aftershock.plans.survey import SPLITS
from aftershock.session import persist_table
from aftershock.sources.extracts import Extracts, sql_over_frames

# Epidemic measures: name -> the citywide count and the ending of the district counts.
EPIDEMIC = {"cases": ("case_count", "case_count"), "hospitalizations": ("hosp_count", "hospitalized_count"),
            "deaths": ("death_count", "death_count")}


def _compared(rows: DataFrame, period: Column, sums: dict[str, tuple[Column, Column]]) -> DataFrame:
    """(measure, jurisdiction, period, parts, total) for every row and measure in which all counts are known."""
    cells = F.array(*[F.struct(F.lit(name).alias("measure"), parts.cast("bigint").alias("parts"), total.cast("bigint").alias("total"))
                      for name, (parts, total) in sums.items()])
    cells = rows.select("jurisdiction", period.cast("string").alias("period"), F.inline(cells))
    return cells.where("parts is not null and total is not null").select("measure", "jurisdiction", "period", "parts", "total")


def compared_totals(epidemic: DataFrame, shelter: DataFrame, survey: DataFrame) -> DataFrame:
    """Sums of parts beside published totals: districts against the city, adults and
    children against everyone in shelters, and the survey's groups by origin and by sex
    against those by age. Exact repeats count once; NULL counts compare nothing."""
    feed = latest_versions(epidemic_versions(epidemic).where("date is not null and published_at is not null"))
    districts = {name: (row_total([f"{p.lower()}_{ending}" for p in DISTRICT_PREFIXES.values()]), F.col(total))
                 for name, (total, ending) in EPIDEMIC.items()}
    people = {split: row_total([whole_number(f"{group}_tot") for group in groups]) for split, groups in SPLITS.items()}
    weeks = survey.where("Week is not null").distinct()
    return reduce(DataFrame.unionByName, [
        _compared(feed, F.col("date"), districts),
        _compared(shelter_census(shelter), F.col("date"), {"sheltered": (row_total(["adults", "children"]), F.col("total"))}),
        _compared(weeks, F.col("Week"), {f"surveyed_{split}": (people[split], people["age"]) for split in ("origin", "sex")})])


RECONCILED = """
SELECT measure, jurisdiction, count(*) AS compared,
       count_if(abs(parts - total) > :tolerance) AS unequal, max(abs(parts - total)) AS largest
FROM {compared}
GROUP BY measure, jurisdiction
"""


def reconcile(compared: DataFrame, tolerance: int = 0) -> DataFrame:
    """Per measure and jurisdiction: how many totals were ``compared``, how many are
    ``unequal`` to their parts by more than ``tolerance``, and the ``largest`` difference."""
    return sql_over_frames(compared.sparkSession, RECONCILED, {"tolerance": tolerance}, compared=compared)


def run_totals_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the totals; each comparison that differs is kept in a table with both sums."""
    ex = Extracts(spark, source)
    compared = persist_table(compared_totals(ex.table("epidemic_daily"), ex.table("shelter_daily"), ex.table("household_survey")),
                             "compared-totals")
    persist_table(compared.where("parts <> total"), "unequal-totals")
    return reconcile(compared)
