"""File-stream readers for extracts stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftershock.sources import files


def extract_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<source>/<name>.parquet`` as a stream: a folder of part files is read
    as it is; a single file is read from its folder with a file-name filter.
    The schema is taken from the stored files (no inference on the stream)."""
    path = f"{source.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(spark, path) and bool(fs.getFileStatus(jpath).isDirectory())
