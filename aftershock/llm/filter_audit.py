"""How quality filters interact: what each removes, for every order of applying them.

A document's failures are one bit per filter, so all that matters of a corpus is
how many documents have each combination of bits. Spark counts those cells. The
survivors of each set of filters then come from one walk over all sets in
Gray-code order: each step switches one filter on or off and changes only the
cells that fail it. Every order of filters is a path through the stored sets, and
what a step removes is the difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftershock.llm.exact_dedup import single_spaced

FILTERS = "ABCDE"
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """Bits of the filters that look at one text: fewer than 200 words (1), less
    than half of the words distinct (2), over 3% capital letters A-Z (4), any of
    the characters ``#$%&*|`` (8). Words are what white space separates."""
    joined = F.trim(single_spaced(text))
    words = F.split(joined, " ")
    count = F.when(joined == "", 0).otherwise(F.size(words))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    few = count < 200
    repetitive = 100 * F.size(F.array_distinct(words)) < 50 * count
    loud = 100 * capitals > 3 * F.length(text)
    return sum(F.when(fails, bit).otherwise(0)
               for fails, bit in ((few, 1), (repetitive, 2), (loud, 4), (text.rlike("[#$%&*|]"), 8)))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and combination of failed filters: ``part, mask,
    documents, good, toxic``.

    Bit 16 marks texts that an earlier document has too. Equal texts fail the same
    other filters, so no copy needs to learn which document is the first: every
    row is counted as a copy, and each distinct text's first row is then moved
    to the cell without that bit. Both counts combine within tasks, so a text
    that a third of all documents share is no burden.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit((1 << 63) - 1)).alias("doc_id")
    rows = (docs.select(doc_id, F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("same"),
                        text_failures(text).alias("mask"))
            .join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]))
    texts = (rows.groupBy("same", "mask", "part", "good", "toxic").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
             .groupBy("same", "mask").agg(F.collect_list(F.struct("first", "part", "good", "toxic", "n")).alias("rows")))

    def cell(row: Column, mask: Column, documents: Column) -> Column:
        return F.struct(row["part"].alias("part"), mask.alias("mask"), documents.alias("documents"),
                        (row["good"] * documents).alias("good"), (row["toxic"] * documents).alias("toxic"))

    one, copied = F.lit(1).cast("long"), F.col("mask") + 16
    first = F.array_min("rows")
    changes = F.concat(F.transform("rows", lambda row: cell(row, copied, row["n"])),
                       F.array(cell(first, copied, -one), cell(first, F.col("mask"), one)))
    return (texts.select(F.explode(changes).alias("c")).select("c.*").groupBy("part", "mask")
            .agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic"))).where("documents > 0"))


def survivors(cells: np.ndarray, filters: int) -> np.ndarray:
    """What is left of ``cells`` (one row of counts per combination of failed
    filters) after each set of filters, by the set's bits.

    Sets are visited so that each differs from the last by one filter. A cell
    counts how many active filters it fails. It leaves when that count rises from
    0 and returns when it falls back to 0.
    """
    masks = np.arange(1 << filters)
    failing = np.zeros(1 << filters, np.int64)
    left = np.empty_like(cells)
    running, active = cells.sum(axis=0), 0
    left[0] = running
    for visit in range(1, 1 << filters):
        bit = (visit & -visit).bit_length() - 1  # the bit in which the next Gray code differs
        active ^= 1 << bit
        hit = (masks >> bit & 1).astype(bool)
        if active >> bit & 1:
            running = running - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + cells[hit & (failing == 0)].sum(axis=0)
        left[active] = running
    return left


def order_steps(cells: np.ndarray, names: str = FILTERS) -> pd.DataFrame:
    """One row per order of the filters and step in it, from a part's cells with
    columns documents, good and toxic."""
    left = survivors(cells, len(names))
    failing = {name: cells[(np.arange(len(cells)) >> bit & 1) == 1, 0].sum() for bit, name in enumerate(names)}
    rows = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | 1 << names.index(name)
            gone = left[before] - left[after]
            rows.append(("".join(order), step, name, left[after][0], gone[0], failing[name] - gone[0],
                         cells[1 << names.index(name), 0], gone[1], gone[2]))
            before = after
    frame = pd.DataFrame(rows, columns=["filter_order", "step", "name", "kept", "removed", "redundant", "unique_fails",
                                        "good_lost", "toxic_lost"])
    frame["shapley"] = frame.groupby("name")["removed"].transform("sum")
    return frame.drop(columns="name")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes in every order, per value of ``lang``.

    Filters A to D are those of ``text_failures``; E drops texts that a document
    with a smaller id has word for word, whether that one is removed or not. Per
    part (null language: empty text), order and step: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (they fail its filter, but were gone),
    ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost``
    (removed here, though labelled good, or labelled toxic), and ``shapley``, what
    the filter removes summed over all orders.

    Null texts count as empty and equal each other. Of rows that share id and text
    one is the first and the others are copies; a null id comes last. Labels that
    repeat an id count as 1 if any is. Other columns are not read. An empty table
    gives no rows.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["cells"]):
                cells = np.zeros((1 << len(FILTERS), 3), np.int64)
                for cell in found:
                    cells[cell["mask"]] = cell["documents"], cell["good"], cell["toxic"]
                frame = order_steps(cells)
                frame.insert(0, "part", part)
                yield frame

    parts = failure_cells(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("cells"))
    return parts.mapInPandas(walk, STEPS)
