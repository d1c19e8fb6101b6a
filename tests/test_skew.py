"""A hot jurisdiction and a hot group of copies, each a third of the rows:
results stay exact and every shuffle follows a map-side partial aggregate."""

import datetime as dt

from pyspark.sql import functions as F

from aftershock.operators.quality import repeated_rows
from aftershock.plans.public_safety import merged_arrests, monthly_arrests


def skewed_arrests(spark, n=30000):
    """Made-up arrest rows: J0 holds a third of them, and one arrest row is
    copied n/3 times."""
    base = spark.range(n).select(
        F.col("id").alias("ARREST_KEY"),
        F.when(F.col("id") % 3 == 0, F.lit("J0")).otherwise(F.concat(F.lit("J"), (F.col("id") % 97 + 1).cast("string")))
        .alias("jurisdiction"),
        F.date_format(F.date_add(F.lit(dt.date(2019, 1, 1)), (F.col("id") % 700).cast("int")), "MM/dd/yyyy")
        .alias("ARREST_DATE"),
        F.lit("historic").alias("extract"))
    copies = spark.range(n // 3).select(F.lit(-1).cast("bigint").alias("ARREST_KEY"), F.lit("J0").alias("jurisdiction"),
                                        F.lit("03/15/2020").alias("ARREST_DATE"), F.lit("historic").alias("extract"))
    rows = base.unionByName(copies)
    for c in ["ARREST_BORO", "OFNS_DESC", "LAW_CAT_CD", "AGE_GROUP", "PERP_SEX"]:
        rows = rows.withColumn(c, F.lit("x"))
    return rows.withColumns({"ARREST_PRECINCT": F.lit(1), "X_COORD_CD": F.lit(1).cast("bigint"),
                             "Y_COORD_CD": F.lit(1).cast("bigint")})


def partial_before_every_exchange(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = [line.strip(" :+-") for line in plan.splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("Exchange hashpartitioning"):
            if not lines[i + 1].startswith("HashAggregate") or "partial_" not in lines[i + 1] and \
                    "Functions: []" not in lines[i + 1] and "functions=[]" not in lines[i + 1]:
                return False
    return True


def test_hot_key_and_hot_copies_stay_exact(spark):
    rows = skewed_arrests(spark)
    got = {(r.jurisdiction, r.month): r.arrests for r in monthly_arrests(rows).collect()}
    pdf = rows.select("jurisdiction", "ARREST_DATE", "ARREST_KEY").toPandas()
    pdf["month"] = [dt.date(int(d[6:]), int(d[:2]), 1) for d in pdf.ARREST_DATE]
    want = pdf.groupby(["jurisdiction", "month"]).ARREST_KEY.nunique().to_dict()
    assert got == want
    assert partial_before_every_exchange(monthly_arrests(rows))
    merged = merged_arrests(rows)
    assert merged.count() == rows.select("ARREST_KEY").distinct().count()
    reps = repeated_rows(rows, "arrests").collect()
    assert len(reps) == 1 and reps[0].occurrences == 30000 // 3 - 1


def test_rows_without_repeats_are_not_moved(spark):
    """Only hashes and rows that may repeat are shuffled, however many repeats there are."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_rows(skewed_arrests(spark), "arrests")
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert partial_before_every_exchange(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
