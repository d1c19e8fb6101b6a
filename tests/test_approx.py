"""Approximate queries stay within their stated error of the exact answer."""

import math

import numpy as np
from pyspark.sql import functions as F

from aftershock.plans import public_safety


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = public_safety.run_approx_monthly_distinct(spark, sf001)
    exact = public_safety.run_monthly_distinct(spark, sf001)
    both = exact.join(approx, ["jurisdiction", "month"], "full").collect()
    assert len(both) == exact.count()
    worst = max(abs(r.approx_arrests - r.arrests) / r.arrests for r in both)
    assert worst <= 0.05


def test_sketches_of_many_groups_are_not_held_at_once(spark, sf001):
    plan = public_safety.run_approx_monthly_distinct(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan  # sorts its rows once there are many groups


def test_quartiles_are_actual_scores_within_rank_error(spark, sf001):
    quart = {r.month: r for r in public_safety.run_approx_pscore_quantiles(spark, sf001).collect()}
    scores = public_safety.run_trailing_pscore(spark, sf001).where(
        (F.col("month") >= "2020-01-01") & (F.col("month") <= "2020-11-01") & F.col("pscore").isNotNull())
    by_month = {}
    for r in scores.collect():
        by_month.setdefault(r.month, []).append(r.pscore)
    assert set(quart) == set(by_month)
    for month, values in by_month.items():
        values = np.sort(values)
        n = len(values)
        row = quart[month]
        assert row.jurisdictions == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert np.any(np.isclose(values, got))
            target = max(math.ceil(q * n), 1)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got)]
            assert min(abs(k - target) for k in ranks) <= slack + 1
