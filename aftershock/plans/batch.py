"""One rerunnable launch that writes the three excess reports.

Each report is written as delimited text with a header row and completed by a
marker (see ``sources.sinks``). Reports belong to a run id that the caller
chooses: launching the same id again after a stop keeps the complete reports and
writes only the missing ones. New inputs get a new id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.plans.employment import employment_excess
from aftershock.plans.epidemic import epidemic_daily_clean
from aftershock.plans.shelter import shelter_excess_by_area, shelter_excess_daily
from aftershock.sources.sinks import publish_csv_report, read_csv
from aftershock.session import persist_table, work_dir

INPUTS = ("epidemic_daily", "shelter_daily", "shelter_by_area", "employment_monthly")


def excess_batch_run(spark: SparkSession, inputs: dict[str, str], out_dir: str, run_id: str) -> DataFrame:
    """Build and publish ``shelter_excess_daily``, ``shelter_excess_by_area``
    and ``employment_excess`` under ``<out_dir>/<run_id>``; ``inputs`` maps each input
    name to a Parquet location. Returns (report, rows) read back from the
    published folders."""
    tables = {name: spark.read.parquet(path) for name, path in inputs.items()}
    clean = persist_table(epidemic_daily_clean(tables["epidemic_daily"]), "clean_feed")
    reports = {
        "shelter_excess_daily": shelter_excess_daily(tables["shelter_daily"], clean),
        "shelter_excess_by_area": shelter_excess_by_area(tables["shelter_by_area"], clean),
        "employment_excess": employment_excess(tables["employment_monthly"], clean),
    }
    counts = []
    for name, df in reports.items():
        folder = publish_csv_report(df, f"{out_dir.rstrip('/')}/{run_id}", name)
        back = read_csv(spark, folder, df.schema)
        counts.append(back.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def run_excess_batch_run(spark: SparkSession, source: str) -> DataFrame:
    inputs = {name: f"{source.rstrip('/')}/{name}.parquet" for name in INPUTS}
    return excess_batch_run(spark, inputs, work_dir(spark, "excess_reports"), "first")
