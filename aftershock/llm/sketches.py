"""Classes of similar rows from buckets of a MinHash signature.

A sketch holds one byte of each coordinate of a row's signature. Two rows agree
on about as many of them as they are similar, so most pairs of a bucket are ruled
out by their sketches and only the others are compared as whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftershock.llm.components import connected_components
from aftershock.session import persist_table

TREE_ROWS = 512
CELL_ROWS = 8192
PAIRS = 4096


def set_similarity(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Jaccard similarity of each row's two sets of integers."""
    (a, ends_a), (b, ends_b) = ((x.values.to_numpy(), x.offsets.to_numpy()) for x in (left, right))
    out = np.zeros(len(left))
    for i in range(len(out)):
        both = np.concatenate([a[ends_a[i]:ends_a[i + 1]], b[ends_b[i]:ends_b[i + 1]]])
        both.sort()
        shared = np.count_nonzero(both[1:] == both[:-1])
        out[i] = shared / max(1, len(both) - shared)
    return out


def least_agreement(similarity: float, size: int) -> int:
    """Coordinates of ``size`` on which all but about one in a thousand pairs of this similarity agree."""
    return max(1, int(size * similarity - 3.1 * (size * similarity * (1 - similarity)) ** 0.5))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Whole groups of rows with equal ``bucket`` and ``cell``, which follow each other: a
    table, where each group begins in it, one entry more than groups, and its sketches."""
    def cut(table: pa.Table) -> np.ndarray:
        keys = [table.column(c).to_numpy() for c in ("bucket", "cell")]
        new = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        return np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])

    def sketches(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(table), -1)

    rest = []
    for batch in batches:
        if not len(batch):
            continue
        rest.append(batch)
        if all(batch.column(c)[-1] == rest[0].column(c)[0] for c in ("bucket", "cell")):
            continue
        table = pa.Table.from_batches(rest)
        first = cut(table)
        rest = table.slice(first[-2]).combine_chunks().to_batches()
        whole = table.slice(0, first[-2])
        yield whole, first[:-1], sketches(whole)
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, cut(table), sketches(table)


def _tree(sketches: np.ndarray, least: int) -> list[tuple[int, int]]:
    """The pairs of a spanning tree of greatest agreement, without those under ``least``."""
    nearest, best = np.zeros(len(sketches), int), np.full(len(sketches), -1)
    outside, last, pairs = np.ones(len(sketches), bool), 0, []
    outside[0] = False
    for _ in range(len(sketches) - 1):
        found = np.count_nonzero(sketches == sketches[last], axis=1)
        closer = found > best
        nearest[closer], best[closer] = last, found[closer]
        last = int(np.argmax(np.where(outside, best, -1)))
        outside[last] = False
        if best[last] >= least:
            pairs.append((nearest[last], last))
    return pairs


def _meetings(table: pa.Table, first: np.ndarray, sketches: np.ndarray, rows: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within each group of an outside row and a row of another class that agree on
    at least ``least`` coordinates. Rows that share several bands meet in the first of them."""
    kind, outside, band = (table.column(c).to_numpy() for c in ("class", "outside", "band"))
    for low, high in zip(first[:-1], first[1:]):
        here, before = sketches[low:high], band[low] * rows
        for i in np.flatnonzero(outside[low:high]):
            others = np.flatnonzero((kind[low:high] != kind[low + i]) & (~outside[low:high] | (np.arange(high - low) > i)))
            same = here[others] == here[i]
            near = np.count_nonzero(same, axis=1) >= least
            if before and near.any():
                near[near] = ~same[near, :before].reshape(np.count_nonzero(near), -1, rows).all(2).any(1)
            if near.any():
                found = others[near] + low
                yield np.full(len(found), low + i), found


def link_sketches(members: DataFrame, sketches: DataFrame, sets: DataFrame, similarity: float, rows: int) -> DataFrame:
    """The classes of rows connected by pairs of at least ``similarity`` that share a
    bucket: ``node, component``, as `connected_components` returns them.

    ``members`` has distinct rows (bucket, id, band, size), ``size`` being the rows of the
    bucket; ``sketches`` (id, sketch) with ``rows`` bytes for each band in turn; ``sets`` (id, set).

    First each bucket proposes a tree of its most similar pairs, large buckets one for each
    ``TREE_ROWS`` rows. That connects nearly all of a class with one comparison a row. Then
    rows outside a bucket's largest class are compared with all rows of other classes there, by
    sketches first. Sets travel to a bucket once, not once for each pair. Buckets of over
    ``CELL_ROWS`` rows are dealt over cells, each holding two parts of the bucket, so no task
    needs a whole bucket; their comparisons grow with the rows outside times all rows.
    """
    id_type = members.schema["id"].dataType.simpleString()
    known = persist_table(members.join(sketches, "id"), "sketches")

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first, codes in _groups(batches):
            least, two = least_agreement(similarity, codes.shape[1]), first[:-1][np.diff(first) == 2]
            two = two[np.count_nonzero(codes[two] == codes[two + 1], axis=1) >= least]
            pairs = [np.stack([two, two + 1], 1)]
            for low, high in zip(first[:-1], first[1:]):
                if high - low > 2:
                    pairs.append(np.array(_tree(codes[low:high], least), int).reshape(-1, 2) + low)
            ids, pairs = table.column("id").combine_chunks(), np.concatenate(pairs)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(pairs[:, i])) for i in (0, 1)], names=["a", "b"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set_similarity(batch.column("_left"), batch.column("_right")) >= similarity
            yield batch.select(["a", "b"]).filter(pa.array(found))

    part = F.pmod(F.xxhash64("id", "bucket"), F.ceil(F.col("size") / TREE_ROWS)).cast("int")
    trees = (known.select("bucket", part.alias("cell"), "id", "sketch").repartition("bucket", "cell")
             .sortWithinPartitions("bucket", "cell", "id").mapInArrow(propose, f"a {id_type}, b {id_type}"))
    pairs = persist_table(trees.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    links = (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("_left")), "a")
             .join(sets.select(F.col("id").alias("b"), F.col("set").alias("_right")), "b")
             .select("a", "b", "_left", "_right").mapInArrow(verify, f"a {id_type}, b {id_type}"))
    classes = persist_table(connected_components(links), "classes")

    # The largest class of a bucket is the one with most rows anywhere.
    totals = classes.groupBy("component").agg(F.count("*").alias("_rows"))
    placed = (known.join(classes.join(totals, "component").withColumnRenamed("node", "id"), "id", "left")
              .withColumn("class", F.xxhash64(F.coalesce("component", "id"))).withColumn("_rows", F.coalesce("_rows", F.lit(1))))
    placed = persist_table(placed.select("bucket", "id", "band", "size", "sketch", "class", "_rows"), "placed")
    mixed = (placed.groupBy("bucket").agg(F.max(F.struct("_rows", "class")).alias("_main"), F.min("class").alias("_low"), F.max("class").alias("_high"))
             .filter("_low <> _high").select("bucket", F.col("_main.class").alias("_main")))
    parts = F.ceil(F.col("size") / CELL_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id", "bucket"), parts).cast("int")
    cells = (placed.join(mixed, "bucket").withColumn("outside", F.col("class") != F.col("_main")).withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("bucket", (F.least("_own", "_other") * parts.cast("long") + F.greatest("_own", "_other")).alias("cell"),
                     "id", "band", "class", "outside", "sketch"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first, codes in _groups(batches):
            found = [i for pair in _meetings(table, first, codes, rows, least_agreement(similarity, codes.shape[1])) for i in (pair[0][:1], pair[1])]
            if found:
                yield from table.take(pa.array(np.unique(np.concatenate(found)))).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first, codes in _groups(batches):
            ids, whole = table.column("id").combine_chunks(), table.column("set").combine_chunks()
            for a, b in _meetings(table, first, codes, rows, least_agreement(similarity, codes.shape[1])):
                for low in range(0, len(a), PAIRS):
                    left, right = pa.array(a[low:low + PAIRS]), pa.array(b[low:low + PAIRS])
                    near = pa.array(set_similarity(whole.take(left), whole.take(right)) >= similarity)
                    yield pa.RecordBatch.from_arrays([ids.take(left).filter(near), ids.take(right).filter(near)], names=["a", "b"])

    def grouped(table: DataFrame) -> DataFrame:
        return table.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell", "id")

    met = persist_table(grouped(cells).mapInArrow(meet, cells.schema), "met")
    more = persist_table(grouped(met.join(sets, "id").select(*cells.columns, "set")).mapInArrow(compare, f"a {id_type}, b {id_type}").distinct(), "links")
    if more.isEmpty():
        return classes
    return connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
