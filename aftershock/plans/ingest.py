"""Loading the raw extracts: header normalisation, registration, sizes and
validation with a quarantine table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.functions.dates import date_from_parts, parse_date
from aftershock.operators.quality import flagged_rows, repeated_rows
from aftershock.session import work_dir
from aftershock.sources.extracts import EXTRACTS, Extracts, header_mapping, register_views, table_shapes

# The date column and pattern of each extract that has one. Employment months
# come from year and month numbers and are checked as months instead.
DATE_COLUMNS = {
    "epidemic_daily": ("DATE_OF_INTEREST", "MM/dd/yyyy"),
    "shelter_daily": ("Date_of_Census", "MM/dd/yyyy"),
    "shelter_by_area": ("Report_Date", "MM/dd/yyyy"),
    "child_plan_enrollment": ("Enrollment_Date", "yyyy/M/d"),
    "medicaid_enrollment": ("month", "MM/dd/yyyy"),
    "bed_census": ("CENSUS_DATE", "MM/dd/yyyy"),
    "shootings": ("OCCUR_DATE", "MM/dd/yyyy"),
    "arrests": ("ARREST_DATE", "MM/dd/yyyy"),
    "anxiety_survey": ("DATE", "M/d/yyyy"),
}


def ingest_extracts(ex: Extracts, names=EXTRACTS) -> DataFrame:
    """Register each extract as a view under normalised column names (failing
    on colliding names) and report rows, columns and renamed names."""
    frames, renamed = {}, {}
    for name in names:
        raw = ex.table(name)
        mapping = header_mapping(raw)
        frames[name] = raw.toDF(*[n for _, _, n in mapping])
        renamed[name] = sum(1 for _, src, n in mapping if src != n)
    register_views(frames)
    shapes = table_shapes(frames)
    codes = F.create_map(*[x for name in names for x in (F.lit(name), F.lit(renamed[name]))])
    return shapes.withColumn("renamed", codes[F.col("table")].cast("int"))


def header_table(ex: Extracts, names) -> DataFrame:
    """(table, position, source, name) for every column of the extracts."""
    spark = ex.spark
    rows = [(name, pos, src, norm) for name in names for pos, src, norm in header_mapping(ex.table(name))]
    return spark.createDataFrame(rows, "table string, position int, source string, name string")


def validation_issues(ex: Extracts, names=EXTRACTS) -> DataFrame:
    """Flagged raw rows as (table, issue, record, occurrences): unparsed dates,
    employment months outside 1-12, and copies of a row beyond its first."""
    parts = []
    for name in names:
        raw = ex.table(name)
        if name in DATE_COLUMNS:
            col, pattern = DATE_COLUMNS[name]
            parts.append(flagged_rows(raw, name, "unparsed_date", parse_date(col, pattern).isNull()))
        if name == "employment_monthly":
            bad = date_from_parts(F.lit(2000), "REFERENCE_MONTH").isNull()
            parts.append(flagged_rows(raw, name, "bad_month", bad))
        parts.append(repeated_rows(raw, name))
    return reduce(DataFrame.unionByName, parts)


def validate_extracts(ex: Extracts, quarantine: str, names=EXTRACTS) -> DataFrame:
    """Write the flagged rows to the ``quarantine`` table and return the number
    of rows per table and issue."""
    validation_issues(ex, names).write.mode("errorifexists").parquet(quarantine)
    stored = ex.spark.read.parquet(quarantine)
    return stored.groupBy("table", "issue").agg(F.sum("occurrences").cast("bigint").alias("rows"))


def run_extract_ingest(spark: SparkSession, source: str) -> DataFrame:
    return ingest_extracts(Extracts(spark, source))


def run_extract_validation(spark: SparkSession, source: str) -> DataFrame:
    return validate_extracts(Extracts(spark, source), work_dir(spark, "quarantine"))


def run_table_shapes(spark: SparkSession, source: str) -> DataFrame:
    ex = Extracts(spark, source)
    return table_shapes({name: ex.table(name) for name in EXTRACTS})


def run_normalize_headers(spark: SparkSession, source: str) -> DataFrame:
    names = ["epidemic_daily", "bed_census", "medicaid_enrollment", "child_plan_enrollment", "anxiety_survey"]
    return header_table(Extracts(spark, source), names)
