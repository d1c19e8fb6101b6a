"""Score vintages, reconciled totals and arrests near shootings against plain loops over small or whole tables."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import random

from pyspark.sql import functions as F

from aftershock.functions.dates import parse_date
from aftershock.plans.employment import employment_excess, employment_score_vintages
from aftershock.plans.epidemic import epidemic_daily_clean
from aftershock.plans.proximity import arrests_near_shootings
from aftershock.plans.reconciliation import compared_totals, reconcile
from aftershock.plans.survey import SPLITS
from tests.compare import same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_each_vintage_is_the_report_of_its_day(spark, odd):
    raw = spark.read.parquet(f"{odd}/employment_monthly.parquet")
    clean = epidemic_daily_clean(spark.read.parquet(f"{odd}/epidemic_daily.parquet"), districts=False)
    got = employment_score_vintages(raw).persist()
    published = parse_date("PUBLICATION_DATE", "yyyy-MM-dd")
    latest = raw.agg(F.max(published)).first()[0]
    ends = [dt.date(y, m, calendar.monthrange(y, m)[1]) for y in (2020, 2021) for m in range(1, 13)]
    ends = [end for end in ends if dt.date(2020, 3, 31) <= end and (end.year, end.month) <= (latest.year, latest.month)]
    assert sorted({r.as_of for r in got.select("as_of").distinct().collect()}) == ends
    for end in (ends[0], ends[len(ends) // 2], ends[-1]):
        then = employment_excess(raw.where(published <= F.lit(end)), clean).where("value is not null")
        assert same_rows(rows(got.where(F.col("as_of") == F.lit(end)).select("jurisdiction", "industry", "month", "baseline", "value", "pscore")),
                         rows(then.select("jurisdiction", "industry", "date", "baseline", "value", "pscore"))) is None


def test_totals_against_their_parts(spark, odd):
    epidemic, shelter, survey = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("epidemic_daily", "shelter_daily", "household_survey"))
    got = {(r.measure, r.jurisdiction): tuple(r)[2:] for r in reconcile(compared_totals(epidemic, shelter, survey)).collect()}

    def count(text):
        text = str(text or "").replace(",", "").strip()
        try:
            return int(float(text)) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    expected = {}

    def compare(measure, name, parts, total):
        if None not in (*parts, total):
            expected.setdefault((measure, name), []).append(abs(sum(parts) - total))

    latest = {}
    for r in epidemic.where(parse_date("DATE_OF_INTEREST", "MM/dd/yyyy").isNotNull()).collect():
        key = r.jurisdiction, r.DATE_OF_INTEREST
        if r.published_at and (key not in latest or r.published_at > latest[key].published_at):
            latest[key] = r
    for (name, _), r in latest.items():
        for measure, column in (("cases", "CASE_COUNT"), ("hospitalizations", "HOSPITALIZED_COUNT"), ("deaths", "DEATH_COUNT")):
            compare(measure, name, [r[f"{p}_{column}"] for p in ("NK", "EF", "OH", "WM", "SL")], count(r[column]))
    for r in set(shelter.where(parse_date("Date_of_Census", "MM/dd/yyyy").isNotNull()).select(
            "jurisdiction", "Date_of_Census", "Total_Adults_in_Shelter", "Total_Children_in_Shelter", "Total_Individuals_in_Shelter").collect()):
        compare("sheltered", r[0], [count(r[2]), count(r[3])], count(r[4]))
    for r in set(survey.where("Week is not null").collect()):
        people = {split: [count(r[f"{g}_tot"]) for g in groups] for split, groups in SPLITS.items()}
        for split in ("origin", "sex"):
            compare(f"surveyed_{split}", r.jurisdiction, people[split], None if None in people["age"] else sum(people["age"]))
    assert got == {key: (len(d), sum(x > 0 for x in d), max(d)) for key, d in expected.items()}


def test_arrests_near_shootings(spark):
    rng = random.Random(6)

    def incidents(count, first):
        made = [(first + i, rng.choice("ab"), dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(90)), rng.randrange(-9000, 20000),
                 rng.randrange(12000)) for i in range(count)]
        return made + made[:count // 5] + [(1, "a", None, 5, 5), (2, "a", dt.date(2020, 2, 2), None, 5)]

    shot, made = incidents(150, 0), incidents(1500, 500) + [(9000, "a", dt.date(2020, 2, 9), 0, 0), (9001, "a", dt.date(2020, 2, 9), 5000, 0)]
    shot += [(8000, "a", dt.date(2020, 2, 2), 0, 0), (8001, "a", dt.date(2020, 2, 2), -1, 0)]

    def table(found, key, date):
        text = [(i, j, d and d.strftime("%m/%d/%Y"), x, y) for i, j, d, x, y in found]
        return spark.createDataFrame(text, f"{key} long, jurisdiction string, {date} string, X_COORD_CD long, Y_COORD_CD long")

    got = arrests_near_shootings(table(shot, "INCIDENT_KEY", "OCCUR_DATE"), table(made, "ARREST_KEY", "ARREST_DATE"))
    shot, made = ({r for r in found if None not in r} for found in (shot, made))
    week = dt.timedelta(7)
    first, last = min(r[2] for r in made), max(r[2] for r in made)
    expected = {}
    for _, j, day, x, y in shot:
        if day - week >= first and day + week <= last:
            near = [(d - day).days for _, k, d, u, v in made if k == j and (x - u) ** 2 + (y - v) ** 2 <= 5000 ** 2]
            sums = expected.setdefault((j, day.replace(day=1)), [0, 0, 0])
            sums[0] += 1
            sums[1] += sum(-7 <= d < 0 for d in near)
            sums[2] += sum(0 < d <= 7 for d in near)
    assert same_rows(rows(got), [(*key, n, b, a, 100 * (a - b) / b if b else None) for key, (n, b, a) in expected.items()]) is None
