"""The streaming jobs: monthly distinct arrests, the epidemic upsert and the
shooting-victim deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from aftershock.functions.dates import month_start, parse_date
from aftershock.operators.windows import running_total
from aftershock.plans.upsert import epidemic_table, upsert_epidemic_batch
from aftershock.session import work_dir
from aftershock.sources.batches import append_batch, read_batches
from aftershock.streaming.sources import extract_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _run(spark: SparkSession, writer, state_store: str | None):
    """Start a stream and wait until it has drained its input.

    ``state_store`` (default RocksDB) keeps deduplication and aggregation
    state on local disk of the executors, spilling instead of holding every
    key in memory; the session's own setting is restored afterwards.
    """
    before = spark.conf.get(_PROVIDER, None)
    if state_store:
        spark.conf.set(_PROVIDER, state_store)
    try:
        query = writer.start()
    finally:
        if state_store:
            if before is None:
                spark.conf.unset(_PROVIDER)
            else:
                spark.conf.set(_PROVIDER, before)
    query.awaitTermination()


MONTHLY = StructType([StructField("jurisdiction", StringType()), StructField("month", DateType()),
                      StructField("arrests", LongType())])
EPIDEMIC_CLEAN = ["jurisdiction", "date", "case_count", "hosp_count", "death_count", "death_count_prob", "cum_case_count",
                  "cum_hosp_count", "cum_death_count"]
VICTIM_COLUMNS = ["INCIDENT_KEY", "occur_date", "OCCUR_TIME", "jurisdiction", "BORO", "PRECINCT",
                  "STATISTICAL_MURDER_FLAG", "VIC_AGE_GROUP", "VIC_SEX", "X_COORD_CD", "Y_COORD_CD"]


def monthly_arrest_updates(stream: DataFrame) -> DataFrame:
    """Streaming plan: distinct (jurisdiction, month, ARREST_KEY) kept in the
    state store, then the count per jurisdiction and month. No watermark, so
    no arrival is too late; a repeated key never counts twice."""
    rows = stream.select("jurisdiction", month_start(parse_date("ARREST_DATE", "MM/dd/yyyy")).alias("month"),
                         "ARREST_KEY").where(F.col("month").isNotNull())
    return rows.dropDuplicates(["jurisdiction", "month", "ARREST_KEY"]).groupBy("jurisdiction", "month") \
        .agg(F.count(F.lit(1)).alias("arrests"))


def arrest_stream_monthly(spark: SparkSession, source: str, state_root: str,
                          max_files_per_trigger: int | None = None, state_store: str | None = ROCKSDB) -> DataFrame:
    """Run the monthly arrest stream over ``<source>/arrests.parquet`` until
    caught up; state and results live under ``state_root``.

    A micro-batch adds the new counts of the months it touches. Distinct counts only
    grow, so the largest one of a month is its latest, however often a batch is written."""
    results = f"{state_root}/results"
    updates = monthly_arrest_updates(extract_stream(spark, source, "arrests", max_files_per_trigger))
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: append_batch(df, results, batch_id))
              .option("checkpointLocation", f"{state_root}/checkpoint")
              .trigger(availableNow=True))
    _run(spark, writer, state_store)
    return read_batches(spark, results, MONTHLY).groupBy("jurisdiction", "month").agg(F.max("arrests").alias("arrests"))


def clean_from_latest(latest: DataFrame) -> DataFrame:
    """Zero-filled citywide counts and running totals from a latest-version table."""
    filled = latest.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                                 for c in ("case_count", "hosp_count", "death_count", "death_count_prob")})
    out = running_total(filled, ["jurisdiction"], "date", {
        "cum_case_count": F.col("case_count"), "cum_hosp_count": F.col("hosp_count"),
        "cum_death_count": F.col("death_count") + F.col("death_count_prob")})
    return out.select(*EPIDEMIC_CLEAN)


def epidemic_stream_upsert(spark: SparkSession, source: str, state_root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into the keyed latest-version table and return the cleaned
    series over it, in which a correction moves every later running total."""
    keyed = f"{state_root}/keyed"
    writer = (extract_stream(spark, source, "epidemic_daily", max_files_per_trigger).writeStream
              .foreachBatch(lambda df, batch_id: upsert_epidemic_batch(df, keyed, batch_id))
              .option("checkpointLocation", f"{state_root}/checkpoint")
              .trigger(availableNow=True))
    _run(spark, writer, None)
    return clean_from_latest(epidemic_table(spark, keyed))


def victim_rows(stream: DataFrame) -> DataFrame:
    """Victim rows without the extract label, date parsed, each kept once."""
    rows = stream.select("INCIDENT_KEY", parse_date("OCCUR_DATE", "MM/dd/yyyy").alias("occur_date"), "OCCUR_TIME",
                         "jurisdiction", "BORO", F.col("PRECINCT").cast("int"), "STATISTICAL_MURDER_FLAG",
                         "VIC_AGE_GROUP", "VIC_SEX", F.col("X_COORD_CD").cast("bigint"),
                         F.col("Y_COORD_CD").cast("bigint"))
    return rows.dropDuplicates(VICTIM_COLUMNS)


def incident_stream_dedup(spark: SparkSession, source: str, state_root: str,
                          max_files_per_trigger: int | None = None, state_store: str | None = ROCKSDB) -> DataFrame:
    """Append distinct victim rows to a Parquet table. The file sink's commit
    log and the deduplication state make restarts exactly-once."""
    table = f"{state_root}/victims"
    writer = (victim_rows(extract_stream(spark, source, "shootings", max_files_per_trigger)).writeStream
              .format("parquet").outputMode("append").option("path", table)
              .option("checkpointLocation", f"{state_root}/checkpoint")
              .trigger(availableNow=True))
    _run(spark, writer, state_store)
    return spark.read.parquet(table)


def run_arrest_stream_monthly(spark: SparkSession, source: str) -> DataFrame:
    return arrest_stream_monthly(spark, source, work_dir(spark, "arrest_stream"))


def run_epidemic_stream_upsert(spark: SparkSession, source: str) -> DataFrame:
    return epidemic_stream_upsert(spark, source, work_dir(spark, "epidemic_stream"))


def run_incident_stream_dedup(spark: SparkSession, source: str) -> DataFrame:
    return incident_stream_dedup(spark, source, work_dir(spark, "victim_stream"))
