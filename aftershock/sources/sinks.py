"""Report sinks: typed tables beside delimited text in date order.

Every attempt writes its text into a folder of its own. A marker that names the
finished attempt is written last and makes the report complete. Nothing is
renamed, so this holds on object stores too. A stop at any point leaves a report
without a marker; the next run writes another attempt and ignores the unfinished one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aftershock.operators.periods import sort_by_date
from aftershock.session import persist_table, work_dir
from aftershock.sources import files

MARKER = "_COMPLETE"
# Quotes inside text are doubled, and outer spaces belong to the text. Files stay small,
# since one task reads a whole file.
WRITTEN = {"maxRecordsPerFile": 250_000, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Records may span lines. Nothing between two commas is null, and a quoted nothing is
# empty text; Spark keeps them apart only if null has a token, so this is one no text holds.
READ = {"escape": '"', "multiLine": True, "nullValue": "\x00null\x00"}


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write a folder of delimited part files, with a header row by default.
    `read_csv` gives every text back unchanged."""
    df.write.mode(mode).options(header=header, **WRITTEN).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None, infer: bool = False) -> DataFrame:
    """Read delimited text with a header row, as text columns unless a schema is
    given or types are to be inferred, which reads everything twice.

    Commas, quotes and line breaks inside quoted text are part of it. Since a
    record may span lines, each file is read by one task: deliver large tables as
    folders of files.
    """
    reader = spark.read.options(header=True, inferSchema=infer, **READ)
    return (reader.schema(schema) if schema is not None else reader).csv(path)


def publish_csv_report(df: DataFrame, out_dir: str, name: str, order: tuple[str, ...] = ("date", "jurisdiction")) -> str:
    """Write ``df`` as the report ``name`` under ``out_dir`` (CSV with header)
    unless it is complete there already. Returns the folder with its rows.

    Read in the order of their names, the files hold the rows by ``order``. The
    rows are dealt to tasks by ranges of it, so no task sorts all of them.
    """
    spark = df.sparkSession
    report = f"{out_dir.rstrip('/')}/{name}"
    marker = f"{report}/{MARKER}"
    done = files.read_text(spark, marker)
    if done is None:
        done = f"attempt-{uuid.uuid4().hex[:12]}"
        write_csv(sort_by_date(df, *order), f"{report}/{done}")
        files.write_text(spark, marker, done)
    return f"{report}/{done}"


def written_report(df: DataFrame, name: str) -> DataFrame:
    """Keep ``df`` as a table, publish its text in a new work folder, and return the table."""
    table = persist_table(df, name)
    publish_csv_report(table, work_dir(df.sparkSession, "reports"), name)
    return table
