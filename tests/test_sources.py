"""CSV sources and sinks: raw text extracts give the same reports as Parquet."""

import os
import tempfile

from pyspark.sql import functions as F

from aftershock.plans.epidemic import epidemic_daily_clean
from aftershock.plans.public_safety import monthly_arrests
from aftershock.sources.extracts import Extracts, sql_over_frames
from aftershock.sources.sinks import read_csv, write_csv
from tests.compare import same_rows


def as_text_csv(spark, source, name, folder):
    """Write an extract as the raw CSV text it arrives in (header row)."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    write_csv(df.select([F.col(c).cast("string") for c in df.columns]), f"{folder}/{name}.csv")
    return df


def test_csv_extracts_give_the_same_reports(spark, odd):
    folder = tempfile.mkdtemp(prefix="csv-")
    for mode in ("true", "false"):
        before = spark.conf.get("spark.sql.ansi.enabled")
        spark.conf.set("spark.sql.ansi.enabled", mode)
        try:
            raw = as_text_csv(spark, odd, "arrests", f"{folder}/{mode}")
            feed = as_text_csv(spark, odd, "epidemic_daily", f"{folder}/{mode}")
            csv = Extracts(spark, f"{folder}/{mode}", fmt="csv")
            got = [tuple(r) for r in monthly_arrests(csv.table("arrests")).collect()]
            want = [tuple(r) for r in monthly_arrests(raw).collect()]
            assert same_rows(got, want) is None
            text_feed = csv.table("epidemic_daily").withColumn("published_at", F.col("published_at").cast("timestamp"))
            got = [tuple(r) for r in epidemic_daily_clean(text_feed).collect()]
            want = [tuple(r) for r in epidemic_daily_clean(feed).collect()]
            assert same_rows(got, want) is None
        finally:
            spark.conf.set("spark.sql.ansi.enabled", before)


def test_large_tables_become_several_text_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-large-")
    write_csv(spark.range(600_000).coalesce(1), f"{folder}/t")
    assert len([name for name in os.listdir(f"{folder}/t") if name.endswith(".csv")]) == 3
    assert read_csv(spark, f"{folder}/t").distinct().count() == 600_000


def test_typed_csv_and_sql_over_frames(spark):
    spark = spark.newSession()  # without the views that other tests left
    folder = tempfile.mkdtemp(prefix="csv-typed-")
    rows = [("J1", "1,234", 3), ("J1", "", 4), ("J2", "12.7", None)]
    write_csv(spark.createDataFrame(rows, "j string, n string, k int"), f"{folder}/t")
    typed = read_csv(spark, f"{folder}/t", "j string, n string, k int")
    out = sql_over_frames(spark, "SELECT j, count(*) AS c, sum(k) AS s FROM {t} WHERE j >= :first GROUP BY j", {"first": "J1"}, t=typed)
    other = sql_over_frames(spark, "SELECT 'x' || j AS j FROM {t}", t=typed.limit(1))  # the same name, before the first one runs
    assert sorted(tuple(r) for r in out.collect()) == [("J1", 2, 7), ("J2", 1, None)]
    assert [r.j for r in other.collect()] == ["xJ1"]
    assert not spark.catalog.listTables()
