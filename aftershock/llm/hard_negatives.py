"""Hard negatives for contrastive training: vectors of another label that lie nearly
as close to an anchor as one of its own label.

Scores are exact integer inner products, but most pairs are never multiplied out.
Each vector is rotated at random and coded by the signs of its components, one
bit each; the signs of what this leaves over give further codes. A vector stores
how well each code aligns with it and how long the final rest is. An anchor is
rotated alike and cut into bit planes, so counting common bits gives its product
with every code. By the Cauchy-Schwarz inequality the true score differs from that
estimate by at most the product of what both sides left out, so it lies in a known
interval. Only pairs whose interval could still matter are scored.

Anchors are searched in blocks of bounded size against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftershock.session import persist_table

CODES = 3          # sign codes of each vector
PLANES = 6         # bit planes of each anchor
BLOCK_COMPONENTS = 4_000_000  # of all anchors searched at once
ROWS, ANCHORS = 4096, 512     # compared at once within a task
LARGEST = np.iinfo(np.int64).max
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@lru_cache(maxsize=2)
def rotation(width: int) -> np.ndarray:
    """The same random rotation in every process."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(width, width)))[0]


class Coded(NamedTuple):
    """Sign codes of vectors as 64-bit words (vector, code, word), how far the
    vector reaches along each code, the length of the rest, and of the coded part."""

    bits: np.ndarray
    along: np.ndarray
    rest: np.ndarray
    length: np.ndarray


def sign_codes(vectors: np.ndarray, codes: int = CODES) -> Coded:
    """Code each vector by signs, then what is left of it, and so on."""
    count, width = vectors.shape
    padded = -(-width // 64) * 64
    left = vectors @ rotation(width)
    start = left.copy()
    bits, along = np.zeros((count, codes, padded // 64), np.uint64), np.empty((count, codes))
    for code in range(codes):
        up = left > 0
        packed = np.zeros((count, padded), bool)
        packed[:, :width] = up
        bits[:, code] = np.packbits(packed, axis=1, bitorder="little").view(np.uint64)
        along[:, code] = np.abs(left).sum(axis=1) / width
        left = left - along[:, code, None] * np.where(up, 1.0, -1.0)
    return Coded(bits, along, np.linalg.norm(left, axis=1), np.linalg.norm(start - left, axis=1))


class Anchors(NamedTuple):
    """Rotated anchors in bit planes: anchor = low + step * sum of 2^i * plane i, up to an error of length ``error``."""

    planes: np.ndarray
    low: np.ndarray
    step: np.ndarray
    total: np.ndarray
    length: np.ndarray
    error: np.ndarray


def bit_planes(vectors: np.ndarray, planes: int = PLANES) -> Anchors:
    count, width = vectors.shape
    padded = -(-width // 64) * 64
    turned = vectors @ rotation(width)
    low = turned.min(axis=1, initial=0)
    step = np.maximum((turned.max(axis=1, initial=0) - low) / ((1 << planes) - 1), 1e-300)
    level = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
    near = low[:, None] + step[:, None] * level
    bits = np.zeros((planes, count, padded), bool)
    for plane in range(planes):
        bits[plane, :, :width] = level >> plane & 1
    packed = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
    return Anchors(packed, low, step, near.sum(axis=1), np.linalg.norm(turned, axis=1), np.linalg.norm(turned - near, axis=1))


def score_bounds(anchors: Anchors, coded: Coded) -> tuple[np.ndarray, np.ndarray]:
    """The middle and half the width of an interval that holds each anchor's inner
    product with each vector."""
    middle = np.zeros((len(anchors.low), len(coded.rest)))
    for code in range(coded.bits.shape[1]):
        ones = np.zeros(middle.shape, np.int64)
        for word in range(coded.bits.shape[2]):
            column = coded.bits[None, :, code, word]
            for plane, bits in enumerate(anchors.planes):
                ones += np.bitwise_count(bits[:, word, None] & column).astype(np.int64) << plane
        count = np.bitwise_count(coded.bits[:, code]).sum(axis=1, dtype=np.int64)
        over_ones = anchors.low[:, None] * count + anchors.step[:, None] * ones
        middle += (2 * over_ones - anchors.total[:, None]) * coded.along[:, code]
    half = np.outer(anchors.length, coded.rest) + np.outer(anchors.error, coded.length)
    # Room for rounding in the sums above.
    return middle, half + 1e-9 * np.outer(anchors.length, coded.length + coded.rest) + 1e-6


def best(group: np.ndarray, score: np.ndarray, name: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` highest scores of each group, smaller names first among equals."""
    order = np.lexsort((name, -score, group))
    sorted_group = group[order]
    begins = np.flatnonzero(np.concatenate([[True], sorted_group[1:] != sorted_group[:-1]])) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[rank < keep]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers from a list column, shorter ones followed by zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _coded(batch: pa.RecordBatch) -> Coded:
    """The stored sign codes of a batch of ``coded_vectors``."""
    fit = np.frombuffer(b"".join(batch.column("fit").to_pylist())).reshape(len(batch), -1)
    bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint64)
    return Coded(bits.reshape(len(batch), fit.shape[1] - 2, -1), fit[:, :-2], fit[:, -2], fit[:, -1])


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def coded_vectors(vectors: DataFrame, scale: int = 256, codes: int = CODES) -> tuple[DataFrame, int]:
    """A table of ``vec_id, label, vector`` (whole numbers), with sign codes, and the longest vector's length."""
    rows = vectors.where(F.col("label").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            whole = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False)).astype(np.int64)
            column = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(column.value_lengths())]).astype(np.int32), pa.array(whole))
            coded = sign_codes(_matrix(column, width).astype(float), codes)
            floats = np.column_stack([coded.along, coded.rest, coded.length])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), column,
                 pa.array([b.tobytes() for b in coded.bits], pa.binary()), pa.array([f.tobytes() for f in floats], pa.binary())],
                names=["vec_id", "label", "vector", "bits", "fit"])

    return persist_table(rows.mapInArrow(code, "vec_id long, label long, vector array<long>, bits binary, fit binary"),
                         "coded-vectors"), width


class Wanted(NamedTuple):
    """Anchors of one block. Row ``a`` of ``floor`` and ``roof`` holds the score
    ranges to fill for anchor ``a``, each called a slot."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray
    roof: np.ndarray


def best_matches(table: DataFrame, wanted: Wanted, same_label: bool, keep: int) -> DataFrame:
    """The ``keep`` highest scores of each slot among the rows of ``table`` with the
    anchor's label, or without it: ``anchor_id, slot, vec_id, score, rank``.

    A task keeps the best it has seen of each slot, and later vectors must reach
    those. What the tasks found is then ranked together.
    """
    slots, width = wanted.floor.shape[1], wanted.vectors.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = bit_planes(wanted.vectors.astype(float))
        held = np.zeros((0, 3), np.int64)  # slot of an anchor, vec_id, score
        bar = wanted.floor.copy()
        for batch in batches:
            for low in range(0, len(batch), ROWS):
                part = batch.slice(low, ROWS)
                names, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                vectors, coded = _matrix(part.column("vector"), width), _coded(part)
                for begin in range(0, len(wanted.ids), ANCHORS):
                    some = slice(begin, begin + ANCHORS)
                    middle, half = score_bounds(Anchors(anchors.planes[:, some], *(a[some] for a in anchors[1:])), coded)
                    fits = ((wanted.labels[some, None] == labels) == same_label) & (wanted.ids[some, None] != names)
                    fits &= middle + half >= bar[some].min(axis=1)[:, None]
                    fits &= middle - half <= wanted.roof[some].max(axis=1)[:, None]
                    anchor, row = np.nonzero(fits)
                    anchor += begin
                    score = np.zeros(len(anchor), np.int64)
                    for i in range(0, len(anchor), 1 << 16):
                        pairs = slice(i, i + (1 << 16))
                        score[pairs] = np.einsum("ij,ij->i", wanted.vectors[anchor[pairs]], vectors[row[pairs]])
                    pair, slot = np.nonzero((score[:, None] >= bar[anchor]) & (score[:, None] <= wanted.roof[anchor]))
                    held = np.concatenate([held, np.column_stack([anchor[pair] * slots + slot, names[row[pair]], score[pair]])])
                held = held[best(held[:, 0], held[:, 2], held[:, 1], keep)]
                full, last = np.unique(held[:, 0][::-1], return_index=True)
                count = np.bincount(held[:, 0], minlength=bar.size)[full]
                bar.ravel()[full[count == keep]] = held[::-1, 2][last[count == keep]]
        yield pa.RecordBatch.from_arrays([pa.array(wanted.ids[held[:, 0] // slots]), pa.array(held[:, 0] % slots),
                                          pa.array(held[:, 1]), pa.array(held[:, 2])], names=["anchor_id", "slot", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    found = table.mapInArrow(run, "anchor_id long, slot long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                        low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) that
    the condition ``anchor`` selects: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    A component ``x`` counts as ``floor(scale * x)``, and a score is the inner
    product of two such vectors (a 64-bit integer). An anchor's positives are its
    best other rows of the same label. For each, the best rows of other labels
    follow whose score is ``low`` to ``high`` percent of the positive's. Smaller
    ids go first among equal scores; where there are fewer rows, all come.

    Rows with a null label, or a null, NaN or infinite component take no part.
    Shorter vectors count as followed by zeros. Rows that repeat an id are ranked
    each, but searched for once. Without anchors the result is empty.
    """
    table, width = coded_vectors(vectors, scale)
    asked = table.where(anchor).select("vec_id", "label", "vector", "bits")
    blocks = -(-asked.count() * width // BLOCK_COMPONENTS)
    none = table.sparkSession.createDataFrame([], MINED)
    mined = [none]
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        frame = rows.select(["vec_id", "label", "bits"]).to_pandas().sort_values(["vec_id", "label", "bits"]).drop_duplicates("vec_id")
        whole = _matrix(rows.column("vector").combine_chunks(), width)[frame.index]
        ids, labels = frame["vec_id"].to_numpy(), frame["label"].to_numpy()
        every = np.full((len(ids), 1), LARGEST)
        near = persist_table(best_matches(table, Wanted(ids, labels, whole, -every, every), True, positives), "positives")
        found = near.toPandas()
        roof = np.full((len(ids), positives), -LARGEST)
        floor = -roof  # slots without a positive take nothing
        place = np.searchsorted(ids, found["anchor_id"]), found["rank"] - 1
        score = found["score"].to_numpy()
        floor[place], roof[place] = -(-low * score // 100), high * score // 100
        close = best_matches(table, Wanted(ids, labels, whole, floor, roof), False, negatives)
        pairs = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
        mined.append(persist_table(close.join(pairs, ["anchor_id", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    return reduce(DataFrame.unionByName, mined[1:] or mined)
