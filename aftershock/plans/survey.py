"""Household survey: which groups report hardship more often than others."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.functions.text import whole_number
from aftershock.sources.extracts import Extracts

# The groups of each way of splitting the people surveyed.
SPLITS = {
    "age": ["age_18_24", "age_25_39", "age_40_54", "age_55_64", "age_65_above"],
    "origin": ["hispanic_latino", "white", "black", "asian", "other"],
    "sex": ["male", "female"],
}


def survey_shares(raw: DataFrame) -> DataFrame:
    """Per jurisdiction, week and group: the ``share`` of people reporting
    hardship, the share over all groups of its split, and the ``gap`` between
    them. Groups without both counts stay out of the split's share.

    A week's groups lie in one row, so nothing is shuffled but to drop repeats.
    """
    groups = [g for names in SPLITS.values() for g in names]
    weeks = raw.select("jurisdiction", F.col("Week").cast("bigint").alias("week"),
                       *[whole_number(f"{g}_{part}").alias(f"{g}_{part}") for g in groups for part in ("tot", "yes")])
    cells = []
    for split, names in SPLITS.items():
        known = {g: F.col(f"{g}_tot").isNotNull() & F.col(f"{g}_yes").isNotNull() for g in names}
        people, yes = (reduce(add, [F.when(known[g], F.col(f"{g}_{part}")).otherwise(0) for g in names]) for part in ("tot", "yes"))
        cells += [F.struct(F.lit(split).alias("split"), F.lit(g).alias("group"), F.col(f"{g}_tot").alias("people"),
                           F.col(f"{g}_yes").alias("yes"), F.try_divide(yes, people).alias("split_share")) for g in names]
    share = F.try_divide("yes", "people")
    return (weeks.where(F.col("week").isNotNull()).distinct().select("jurisdiction", "week", F.inline(F.array(*cells)))
            .select("jurisdiction", "week", "split", "group", "people", "yes", share.alias("share"), "split_share",
                    (share - F.col("split_share")).alias("gap")))


def run_survey_share_study(spark: SparkSession, source: str) -> DataFrame:
    return survey_shares(Extracts(spark, source).table("household_survey"))
