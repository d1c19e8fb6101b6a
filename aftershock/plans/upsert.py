"""Keyed tables that hold the latest version of each key, batch by batch.

A batch adds its rows to a partitioned table, and reading picks one row per key by an
ordered aggregate. Nothing stored is ever rewritten, so the cost of a batch depends on
the batch alone, and a rerun after a stop neither loses nor doubles anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from aftershock.plans.epidemic import CITYWIDE, DATE_PATTERN, epidemic_versions, latest_versions
from aftershock.plans.public_safety import merged_arrests
from aftershock.session import work_dir
from aftershock.sources.batches import append_batch, read_batches
from aftershock.sources.extracts import Extracts

EPIDEMIC_KEYED = StructType([
    StructField("jurisdiction", StringType()), StructField("date", DateType()),
    StructField("published_at", TimestampType()),
    *[StructField(c, LongType()) for c in CITYWIDE],
])
QUARANTINE = StructType([StructField("record", StringType()), StructField("copies", LongType())])


def upsert_epidemic_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Add one batch of raw feed rows to the table under ``root``. Rows without a
    readable date or a publication time go to quarantine as JSON, with their number of copies."""
    typed = epidemic_versions(batch, DATE_PATTERN, districts=False)
    usable = F.col("date").isNotNull() & F.col("published_at").isNotNull()
    append_batch(latest_versions(typed.where(usable)).select(*EPIDEMIC_KEYED.fieldNames()), f"{root}/versions", batch_id)
    dated = epidemic_versions(batch.withColumn("record", F.to_json(F.struct(*batch.columns))), DATE_PATTERN, districts=False, keep=("record",))
    append_batch(dated.where(~usable).groupBy("record").agg(F.count("*").alias("copies")), f"{root}/quarantine", batch_id)


def epidemic_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest published version of each jurisdiction and day. Equal or earlier versions change nothing."""
    stored = read_batches(spark, f"{root}/versions", EPIDEMIC_KEYED).drop("batch")
    return latest_versions(stored).select(*EPIDEMIC_KEYED.fieldNames())


def epidemic_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """(batch, record, copies) of every row that could not be used."""
    return read_batches(spark, f"{root}/quarantine", QUARANTINE).distinct().select("batch", "record", "copies")


def publication_batches(raw: DataFrame) -> list[tuple[int, DataFrame]]:
    """Split the feed into arrival batches by publication month, in order, each
    read by a plain time range. Rows without a publication time are batch 0."""
    months = [r[0] for r in raw.select(F.trunc("published_at", "month")).distinct().collect()]
    time, kind = F.col("published_at"), raw.schema["published_at"].dataType
    batches = [(0, raw.where(time.isNull()))] if None in months else []
    for first in sorted(m for m in months if m):
        after = (first + dt.timedelta(days=31)).replace(day=1)
        within = (time >= F.lit(str(first)).cast(kind)) & (time < F.lit(str(after)).cast(kind))
        batches.append((first.year * 100 + first.month, raw.where(within)))
    return batches


def run_epidemic_upsert(spark: SparkSession, source: str) -> DataFrame:
    raw = Extracts(spark, source).table("epidemic_daily")
    root = work_dir(spark, "epidemic_upsert")
    for batch_id, batch in publication_batches(raw):
        upsert_epidemic_batch(batch, root, batch_id)
    return epidemic_table(spark, root)


ARREST_ROWS = StructType([
    StructField("ARREST_KEY", LongType()), StructField("ARREST_DATE", StringType()),
    StructField("jurisdiction", StringType()), StructField("ARREST_BORO", StringType()),
    StructField("ARREST_PRECINCT", IntegerType()),
    StructField("OFNS_DESC", StringType()), StructField("LAW_CAT_CD", StringType()),
    StructField("AGE_GROUP", StringType()), StructField("PERP_SEX", StringType()),
    StructField("X_COORD_CD", LongType()), StructField("Y_COORD_CD", LongType()),
    StructField("extract", StringType()),
])


def merge_extract(extract_rows: DataFrame, root: str, batch_id: int) -> None:
    """Add the rows of an extract of arrests to the table under ``root``. Repeated rows are
    stored as they come: `arrest_table` reduces them with the rest, so nothing is shuffled here."""
    append_batch(extract_rows.select(*[F.col(f.name).cast(f.dataType) for f in ARREST_ROWS]), root, batch_id)


def arrest_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per ARREST_KEY. A year-to-date row replaces a historic one, never the
    other way, so extracts can come in any order and again."""
    return merged_arrests(read_batches(spark, root, ARREST_ROWS)).drop("extract")


def run_incident_extract_merge(spark: SparkSession, source: str) -> DataFrame:
    raw = Extracts(spark, source).table("arrests")
    root = work_dir(spark, "arrest_merge")
    for batch_id, extract in enumerate(("historic", "year_to_date"), 1):
        merge_extract(raw.where(F.col("extract") == extract), root, batch_id)
    return arrest_table(spark, root)
