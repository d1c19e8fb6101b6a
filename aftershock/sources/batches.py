"""Tables that grow by batches: plain Parquet with one partition per batch.

A batch only ever adds its own rows. Readers reduce what is stored to the latest row
per key, so a batch that is written twice, or again after a stop half-way, changes no
result, and batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from aftershock.sources import files


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add ``rows`` to the table as part of a batch."""
    rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy("batch").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All stored rows with their ``batch``; none before the first batch."""
    schema = StructType([*schema.fields]).add("batch", LongType())
    return spark.read.schema(schema).parquet(path) if files.exists(spark, path) else spark.createDataFrame([], schema)
