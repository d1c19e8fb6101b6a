"""Near-duplicate vectors by collision-counting projections.

Vectors are compared only where coarse random projections put them in the same
cell. There, many one-dimensional projections are sorted, and a pair collides
on one of them when it lies within a window around the query's value. Pairs
with enough collisions are confirmed by their exact cosine. How many cells,
tables and collisions are needed is calibrated on simulated pairs at the
threshold, so that the wanted share of true pairs is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftershock.llm.components import connected_components
from aftershock.llm.words import mix
from aftershock.session import persist_table

COSINE = 0.9
RECALL = 0.99
AXES = 16
PROJECTIONS = 32
CELL_ROWS = 256
BLOCK_ROWS = 2048
BATCH_ROWS = 4096


@lru_cache(maxsize=32)
def _directions(seed: int, *shape: int) -> np.ndarray:
    """Random directions, the same in every task; made once per process, since there are many small cells."""
    return np.random.default_rng(seed).normal(size=shape)


def _cells(vectors: np.ndarray, tables: int, depth: int, first: int | None = None) -> np.ndarray:
    """The cell of each vector in each table, or in the ``first`` tables only: in
    ``depth`` sets of random axes, which axis it leans to most, and to which side."""
    axes = _directions(11, tables, depth, vectors.shape[1], AXES)
    out = np.zeros((len(vectors), tables if first is None else first), np.uint64)
    for t in range(out.shape[1]):
        key = np.full(len(vectors), t + 1, np.uint64)
        for j in range(depth):
            lean = vectors @ axes[t, j]
            axis = np.abs(lean).argmax(1)
            side = lean[np.arange(len(lean)), axis] > 0
            key = mix(key * np.uint64(2 * AXES + 1) + (2 * axis + side).astype(np.uint64))
        out[:, t] = key
    return out


def calibrate(rows: int, width: int, cosine: float, recall: float) -> tuple[int, int, float, int]:
    """Tables, depth of cells, half width of windows and least collisions.

    Cells get deeper as the logarithm of ``rows``, so they stay small. Pairs at
    exactly ``cosine`` are simulated: the window is their typical distance on a
    projection, and the least number of collisions is one that 99.9% of them reach.
    """
    rng = np.random.default_rng(17)
    a, b = rng.normal(size=(2, 4000, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    if width > 1:
        b -= (a * b).sum(1, keepdims=True) * a
        b = cosine * a + (1 - cosine ** 2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    else:
        b = a
    depth = max(1, round(log(max(1, rows / CELL_ROWS), 2 * AXES)))
    same = max(0.01, float((_cells(a, 4, 1) == _cells(b, 4, 1)).mean())) ** depth
    tables = 1 if same >= 1 else max(1, ceil(log(1 - recall) / log(1 - same)))
    apart = np.abs((a - b) @ _directions(13, width, PROJECTIONS))
    window = float(np.quantile(apart, 0.8)) + 1e-9
    return tables, depth, window, int(np.quantile((apart <= window).sum(1), 0.001))


def colliding_pairs(a: np.ndarray, b: np.ndarray, window: float, least: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of pairs of unit vectors with enough collisions and at least
    this cosine."""
    directions = _directions(13, a.shape[1], PROJECTIONS)
    counts = np.zeros((len(a), len(b)), np.int8)
    for queries, values in zip((a @ directions).T, (b @ directions).T):
        order = np.argsort(values)
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        low = np.searchsorted(values, queries - window, "left", order).astype(np.int32)
        high = np.searchsorted(values, queries + window, "right", order).astype(np.int32)
        counts += (rank >= low[:, None]) & (rank < high[:, None])
    i, j = np.nonzero(counts >= least)
    close = np.concatenate([np.zeros(0, bool), *[(a[i[k:k + 50_000]] * b[j[k:k + 50_000]]).sum(1) >= cosine
                                                for k in range(0, len(i), 50_000)]])
    return i[close], j[close]


def _joined(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``count`` rows is connected to."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): ``vec_id, n_links,
    component_id, kept``.

    ``n_links`` counts the other vectors found with at least this cosine,
    ``component_id`` is the smallest vec_id that can be reached over such links,
    and ``kept`` marks it. Vectors that are null, zero, or hold null or
    non-finite components link with nothing, nor do vectors of different
    lengths. Equal vectors are merged before the search and counted after it.

    A cell with many vectors is cut into blocks that are compared two by two in
    separate groups of two blocks at most; smaller cells are handled many at a time. A pair that meets in
    several tables counts in the first of them only; pairs never leave a task.
    """
    valid = ("embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x)"
             " and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)")
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = (vectors.filter(valid).withColumn("_largest", F.expr("array_max(transform(embedding, x -> abs(x)))"))
              .select("vec_id", F.expr("transform(embedding, x -> x / _largest + 0.0D)").alias("embedding"))
              .withColumn("key", F.unhex(F.sha2(F.to_json(F.struct("embedding")), 256))))
    keyed = persist_table(usable, "vectors")
    groups = keyed.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = persist_table(keyed.join(groups.select("key", "copies", F.col("id").alias("vec_id")), ["key", "vec_id"])
                             .select("vec_id", "copies", "embedding").dropDuplicates(["vec_id"]), "distinct-vectors")
    sizes = [r[0] for r in distinct.select(F.size("embedding")).distinct().limit(1000).collect()]
    rows = distinct.count()
    settings = {n: calibrate(rows, n, cosine, recall) for n in sizes}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for width, part in frame.groupby(frame.embedding.map(len)):
                tables, depth, *_ = settings[width]
                x = np.stack(part.embedding.to_list())
                cells = mix(_cells(x, tables, depth) + np.uint64(width)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.vec_id.to_numpy(), tables)), pa.array(np.tile(np.arange(tables), len(part))),
                     pa.array(cells.ravel())], names=["vec_id", "t", "cell"])

    placed = persist_table(distinct.select("vec_id", "embedding").mapInArrow(place, "vec_id long, t long, cell long"), "cells")
    blocks = (placed.groupBy("cell").agg(F.count("*").alias("_n")).filter("_n > 1")
              .select("cell", F.ceil(F.col("_n") / BLOCK_ROWS).cast("int").alias("_blocks")))
    mine = F.pmod(F.xxhash64("vec_id", "cell"), F.col("_blocks")).cast("int")
    dealt = (placed.join(blocks, "cell").withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select("vec_id", "t", "cell", "_blocks", "mine", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
             .join(distinct, "vec_id"))

    # About as many rows in each batch of small cells, however many cells there are.
    batches = max(1, ceil(rows * max((s[0] for s in settings.values()), default=1) / BATCH_ROWS))
    dealt = dealt.withColumn("batch", F.when(F.col("_blocks") > 1, F.col("cell")).otherwise(F.pmod("cell", F.lit(batches))))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["cell", "vec_id"], ignore_index=True)
        cell = frame.cell.to_numpy()
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]
        columns = [frame[name].to_numpy() for name in ("vec_id", "copies", "embedding", "t", "mine", "low", "high")]
        found = [compare_cell(*(c[low:high] for c in columns)) for low, high in zip(edges, edges[1:])]
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in zip(("vec_id", "links", "to"), zip(*found))})

    def compare_cell(ids: np.ndarray, copies: np.ndarray, embedding: np.ndarray, t: np.ndarray, mine: np.ndarray,
                     low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.stack(embedding)
        tables, depth, window, least = settings[x.shape[1]]
        table = int(t[0])
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        first, second = (np.flatnonzero(mine == side) for side in (low[0], high[0]))
        links = np.zeros(len(x), np.int64)
        label = np.arange(len(x))
        for start in range(0, len(first), 512):
            rows = first[start:start + 512]
            i, j = colliding_pairs(unit[rows], unit[second], window, least, cosine)
            i, j = rows[i], second[j]
            new = (i < j) if low[0] == high[0] else np.ones(len(i), bool)
            i, j = i[new], j[new]
            # Only vectors of found pairs need their cells in earlier tables.
            paired, place = np.unique(np.concatenate([i, j]), return_inverse=True)
            earlier = _cells(x[paired], tables, depth, table)[place]
            new = (earlier[:len(i)] != earlier[len(i):]).all(1)
            i, j = i[new], j[new]
            links += np.bincount(i, copies[j], len(x)).astype(np.int64) + np.bincount(j, copies[i], len(x)).astype(np.int64)
            label = _joined(len(x), np.concatenate([np.arange(len(x)), i]), np.concatenate([label, j]))
        return ids[links > 0], links[links > 0], ids[label][links > 0]

    found = persist_table(dealt.groupBy("batch", "low", "high").applyInPandas(compare, "vec_id long, links long, to long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "id")
    classes = connected_components(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b"))).withColumnRenamed("node", "id")
    groups = groups.join(counts, "id", "left").join(classes, "id", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = keyed.select("vec_id", "key").join(groups, "key").select("vec_id", "n_links", "component_id")
    alone = vectors.filter(~F.coalesce(F.expr(valid), F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
