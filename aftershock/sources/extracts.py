"""Raw extracts: loading, header normalisation, registration and sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.functions.text import normalized_name
from aftershock.sources.sinks import read_csv

# The ten raw extracts the analysis jobs read.
EXTRACTS = (
    "epidemic_daily",
    "shelter_daily",
    "shelter_by_area",
    "employment_monthly",
    "child_plan_enrollment",
    "medicaid_enrollment",
    "bed_census",
    "shootings",
    "arrests",
    "anxiety_survey",
)


class Extracts:
    """Loads named extracts from one location.

    ``fmt='parquet'`` reads ``<location>/<name>.parquet``; ``fmt='csv'`` reads
    ``<location>/<name>.csv`` (a file or a folder of part files) with a header
    row and every column as text, the way the raw extracts are published.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if self.fmt == "csv":
            return read_csv(self.spark, self.path(name))
        return self.spark.read.format(self.fmt).load(self.path(name))


def header_mapping(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, raw name, normalised name) for each column; raises when two
    columns would get the same normalised name."""
    rows, seen = [], {}
    for pos, raw in enumerate(df.columns, start=1):
        name = normalized_name(raw)
        if name in seen:
            raise ValueError(
                f"columns {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
        rows.append((pos, raw, name))
    return rows


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name (see ``normalized_name``)."""
    return df.toDF(*[name for _, _, name in header_mapping(df)])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Bulk rename; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def register_views(frames: dict[str, DataFrame]) -> None:
    """Expose each frame as a temporary view under its key."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def sql_over_frames(spark: SparkSession, query: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL over frames named in braces, with values bound to ``:name``
    markers, as in ``SELECT * FROM {rows} WHERE day > :start``.

    No view outlives the call, so jobs of one session cannot see each other's names."""
    return spark.sql(query, args=args, **frames)


def table_shapes(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per frame: stored row count (repeats included) and column count.

    The counts run as one job: a global count per frame, unioned.
    """
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"))
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)
