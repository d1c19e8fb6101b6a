"""Upserts, merges, streams and the batch launch: any batching, reruns and
restarts give the same result as one pass over the whole table."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from aftershock.plans.batch import excess_batch_run
from aftershock.plans.epidemic import epidemic_daily_clean
from aftershock.plans.public_safety import monthly_arrests
from aftershock.plans.upsert import (arrest_table, epidemic_quarantine, epidemic_table, merge_extract,
                                     publication_batches, upsert_epidemic_batch)
from aftershock.streaming.jobs import (arrest_stream_monthly, epidemic_stream_upsert, incident_stream_dedup)
from tests.compare import same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def split_into_files(spark, source, name, parts, order, folder):
    """Copy one extract into ``folder/<name>.parquet/`` as ``parts`` files in
    ``order``, so a stream reads it in several batches."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    bucket = F.ntile(parts).over(Window.orderBy(*order))
    tagged = df.withColumn("__part", bucket)
    for i in range(1, parts + 1):
        tagged.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(
            f"{folder}/{name}.parquet/part={i:03d}")
    return df


def test_epidemic_upsert_any_batching_and_reapplied_batches(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/epidemic_daily.parquet")
    expected = epidemic_daily_clean(raw).select("jurisdiction", "date")
    one, many, by_month = (tempfile.mkdtemp(prefix="upsert-") for _ in range(3))
    assert epidemic_table(spark, one).count() == epidemic_quarantine(spark, one).count() == 0
    upsert_epidemic_batch(raw, one, 1)
    shuffled = raw.withColumn("__b", F.pmod(F.xxhash64("jurisdiction", "DATE_OF_INTEREST", "published_at"), F.lit(4)))
    for b in (3, 0, 2, 1, 0):  # one batch comes again
        upsert_epidemic_batch(shuffled.where(F.col("__b") == b).drop("__b"), many, b + 10)
    assert same_rows(rows(epidemic_table(spark, one)), rows(epidemic_table(spark, many))) is None
    assert epidemic_table(spark, one).count() == expected.count()
    undated = raw.count() - raw.where(F.col("DATE_OF_INTEREST").rlike(r"^\d{2}/\d{2}/\d{4}$")).count()
    for root in (one, many):
        assert epidemic_quarantine(spark, root).agg(F.sum("copies")).first()[0] == undated > 0
    for batch_id, batch in publication_batches(raw):
        upsert_epidemic_batch(batch, by_month, batch_id)
    assert same_rows(rows(epidemic_table(spark, one)), rows(epidemic_table(spark, by_month))) is None


def test_extract_merge_is_idempotent(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/arrests.parquet")
    root = f"{tempfile.mkdtemp(prefix='merge-')}/arrests"
    historic, current = (raw.where(F.col("extract") == name) for name in ("historic", "year_to_date"))
    merge_extract(historic, root, 1)
    merge_extract(current, root, 2)
    first = rows(arrest_table(spark, root))
    for extract, batch_id in ((current, 2), (current, 3), (historic, 4)):
        merge_extract(extract, root, batch_id)
    assert same_rows(first, rows(arrest_table(spark, root))) is None
    assert len(first) == raw.select("ARREST_KEY").distinct().count()


def test_extract_merge_writes_without_a_shuffle(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/arrests.parquet")
    context = spark.sparkContext
    context.setJobGroup("merge", "one extract")
    merge_extract(raw, f"{tempfile.mkdtemp(prefix='merge-')}/arrests", 1)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    assert sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("merge")) == 1


def test_arrest_stream_resumes_without_double_counting(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    raw = split_into_files(spark, sf001, "arrests", 5, ["ARREST_KEY", "extract"], folder)
    state = tempfile.mkdtemp(prefix="stream-state-")
    staged = f"{tempfile.mkdtemp(prefix='stream-staged-')}/extracts"
    os.makedirs(f"{staged}/arrests.parquet")
    parts = sorted(os.listdir(f"{folder}/arrests.parquet"))
    for p in parts[:2]:
        os.symlink(f"{folder}/arrests.parquet/{p}", f"{staged}/arrests.parquet/{p}")
    arrest_stream_monthly(spark, staged, state, max_files_per_trigger=1)
    for p in parts[2:]:
        os.symlink(f"{folder}/arrests.parquet/{p}", f"{staged}/arrests.parquet/{p}")
    got = arrest_stream_monthly(spark, staged, state, max_files_per_trigger=1)
    assert same_rows(rows(got), rows(monthly_arrests(raw))) is None


def test_epidemic_stream_equals_clean_series(spark, sf001):
    folder = tempfile.mkdtemp(prefix="epi-src-")
    raw = split_into_files(spark, sf001, "epidemic_daily", 4, ["published_at"], folder)
    got = epidemic_stream_upsert(spark, folder, tempfile.mkdtemp(prefix="epi-state-"), max_files_per_trigger=1)
    want = epidemic_daily_clean(raw).select(*got.columns)
    assert same_rows(rows(got), rows(want)) is None


def test_victim_stream_keeps_each_row_once(spark, sf001):
    folder = tempfile.mkdtemp(prefix="victim-src-")
    raw = split_into_files(spark, sf001, "shootings", 3, ["INCIDENT_KEY"], folder)
    got = incident_stream_dedup(spark, folder, tempfile.mkdtemp(prefix="victim-state-"), max_files_per_trigger=1)
    assert got.count() == raw.drop("extract").distinct().count()
    assert got.count() == got.distinct().count()


def test_batch_run_completes_a_stopped_run_once(spark, sf0001):
    inputs = {n: f"{sf0001}/{n}.parquet" for n in
              ("epidemic_daily", "shelter_daily", "shelter_by_area", "employment_monthly")}
    out = tempfile.mkdtemp(prefix="reports-")
    # Made up for the test: what an attempt leaves that was stopped before its marker.
    os.makedirs(f"{out}/june/employment_excess/attempt-stopped")
    with open(f"{out}/june/employment_excess/attempt-stopped/part-00000.csv", "w") as part:
        part.write("jurisdiction\nJ1\n")
    first = {r.report: r.rows for r in excess_batch_run(spark, inputs, out, "june").collect()}
    listing = {n: sorted(os.listdir(f"{out}/june/{n}")) for n in first}
    assert set(first) == {"shelter_excess_daily", "shelter_excess_by_area", "employment_excess"}
    assert first["employment_excess"] > 1
    assert first == {r.report: r.rows for r in excess_batch_run(spark, inputs, out, "june").collect()}
    assert listing == {n: sorted(os.listdir(f"{out}/june/{n}")) for n in first}
    done = f"{out}/june/employment_excess/" + open(f"{out}/june/employment_excess/_COMPLETE").read()
    header = open(f"{done}/" + next(f for f in sorted(os.listdir(done)) if f.startswith("part-"))).readline()
    assert header.startswith("jurisdiction,industry,date")


def test_clean_feed_is_written_and_counts_dropped_rows(spark, sf001):
    from aftershock.plans.epidemic import clean_epidemic_feed
    raw = spark.read.parquet(f"{sf001}/epidemic_daily.parquet")
    table, dropped = clean_epidemic_feed(raw)
    assert dropped == raw.where(~F.col("DATE_OF_INTEREST").rlike(r"^\d{2}/\d{2}/\d{4}$")
                                | F.col("DATE_OF_INTEREST").isNull()).count()
    assert dropped > 0 and table.count() == epidemic_daily_clean(raw).count()
    assert "InMemoryFileIndex" in table._jdf.queryExecution().executedPlan().toString()
