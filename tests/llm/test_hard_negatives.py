"""Hard negatives against scoring every pair, and the intervals against true products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aftershock.llm import hard_negatives
from aftershock.llm.hard_negatives import bit_planes, mine_hard_negatives, score_bounds, sign_codes


def all_pairs(rows, anchors, scale=256):
    """(anchor, positive, rank, negative, scores) from every inner product of ``rows`` (id, vector, label)."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    width = max(len(r[1]) for r in rows)
    whole = np.array([np.floor(scale * np.pad(np.array(r[1], float), (0, width - len(r[1])))) for r in rows]).astype(np.int64)
    out = []
    for a in anchors:
        at = int(np.flatnonzero(ids == a)[0])
        score = whole @ whole[at]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[at] and ids[j] != a][:5]:
            near = [j for j in order if labels[j] != labels[at] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]][:5]
            out += [(a, int(ids[p]), r, int(ids[j]), int(score[p]), int(score[j])) for r, j in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few centres, with ties, a lone label, zero and short vectors."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 70))
    found = [(i, (centres[i % 6] + rng.normal(size=70) * 0.8).astype(np.float32).tolist(), int(i // 2 % 4)) for i in range(900)]
    found += [(900 + i, found[i][1], i % 3) for i in range(60)]
    return found + [(1000, [0.0] * 70, 1), (1001, [1.0, 2.0], 2), (1002, found[3][1], 99)]


@pytest.mark.parametrize("components", [4_000_000, 700])
def test_same_as_all_pairs(spark, rows, monkeypatch, components):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", components)
    monkeypatch.setattr(hard_negatives, "ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    odd = [(2000, None, 1), (2001, rows[0][1], None), (2002, [float("nan")] * 70, 1), (2003, [None] * 70, 1),
           (2004, [float("inf")] * 70, 1)]
    table = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "vec_id long, embedding array<float>, label int, score double")
    anchors = [i for i, _, _ in rows if i % 50 == 0] + [1001, 1002]
    got = mine_hard_negatives(table, F.col("vec_id").isin(anchors + [2002]))
    assert sorted(map(tuple, got.collect())) == all_pairs(rows, anchors)
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("width", [1, 64, 100, 384])
def test_intervals_hold_and_are_narrow(width):
    rng = np.random.default_rng(width)
    vectors, anchors = rng.normal(size=(500, width)) * 50, rng.normal(size=(40, width)) * 50
    vectors[0] = anchors[0] = 0
    middle, half = score_bounds(bit_planes(anchors), sign_codes(vectors))
    assert (np.abs(anchors @ vectors.T - middle) <= half).all()
    lengths = np.outer(np.linalg.norm(anchors[1:], axis=1), np.linalg.norm(vectors[1:], axis=1))
    assert np.median(half[1:, 1:] / lengths) < 0.35
