"""Near-duplicate documents by DartMinHash.

A document is a weighted set: its runs of five words, each weighing as often as
it occurs. Hashed darts fall on every unit of weight in unit cells of time, and
each hits one coordinate of the signature. The earliest dart per coordinate is
kept, so two documents agree on a coordinate with probability equal to their
weighted Jaccard similarity. A document of n runs and a signature of k
coordinates need about n + k log k darts, not n * k hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftershock.llm.candidates import shared_buckets
from aftershock.llm.exact_dedup import single_spaced
from aftershock.llm.sketches import link_sketches
from aftershock.llm.words import hash_runs, hash_words, mix, split_words, text_blocks
from aftershock.session import persist_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 5
# Chance of each number of darts in a cell: a Poisson distribution with mean 1.
DARTS = np.cumsum(np.exp(-1) / np.cumprod(np.concatenate([[1.0], np.arange(1, 18)])))


def weighted_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's runs of ``size`` words, sorted within a text, and
    where each text's begin. The j-th occurrence of a run has a hash of its own,
    so plain set operations give weighted similarities. A shorter text with
    words has one run: all of them."""
    words = split_words(texts)
    hashes, counts = hash_words(words), np.diff(words.first)
    number = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
    first = np.concatenate([[0], np.cumsum(number)])
    doc = np.repeat(np.arange(len(number)), number)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    runs = hash_runs(padded, size)[words.first[:-1][doc] + np.arange(len(doc)) - first[doc]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        whole = np.concatenate([hashes[words.first[i]:words.first[i + 1]], np.zeros(size, np.uint64)])[:size]
        runs[first[i]] = hash_runs(whole, size)[0]
    order = np.lexsort((runs, doc))
    runs = runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(new)
    repeat = np.arange(len(runs)) - np.repeat(starts, np.diff(np.append(starts, len(runs))))
    return mix(runs + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first


def dart_signatures(elements: np.ndarray, first: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Time of the earliest dart on each of ``size`` coordinates for each set.

    ``elements`` are hashes of unit weights, ``first`` where each set begins.
    Time runs as far as it takes to hit nearly all coordinates: sets of few
    elements need more cells per element. A coordinate without a dart is
    infinite. Sets without elements are infinite everywhere.
    """
    number = np.diff(first)
    cells = np.ceil(size * (np.log(size) + 4) / np.maximum(1, number)).astype(np.int64)
    doc = np.repeat(np.arange(len(number)), number)
    each = cells[doc]
    total = np.cumsum(each)
    element = np.repeat(np.arange(len(doc)), each)
    cell = np.arange(len(element)) - (total - each)[element]
    seeds = mix(elements[element] + (cell.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    thrown = np.searchsorted(DARTS, (seeds >> np.uint64(11)) * 2.0 ** -53)
    dart = np.repeat(np.arange(len(seeds)), thrown)
    index = np.arange(len(dart)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
    darts = mix(seeds[dart] ^ mix(index.astype(np.uint64) + np.uint64(7)))
    times = cell[dart] + (darts >> np.uint64(11)) * 2.0 ** -53
    slots = doc[element[dart]] * size + (mix(darts) % np.uint64(size)).astype(np.int64)
    earliest = np.full(len(number) * size, np.inf)
    np.minimum.at(earliest, slots, times)
    return earliest.reshape(len(number), size)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash per band of ``rows`` coordinates, and a byte of each coordinate."""
    parts = mix(signatures.view(np.uint64)).reshape(len(signatures), bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F) + np.zeros((len(parts), 1), np.uint64)
    for i in range(rows):
        keys = mix(keys + parts[:, :, i])
    return keys.view(np.int64), (parts >> np.uint64(56)).astype(np.uint8).reshape(len(parts), -1)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id, class_id, kept,
    copies``.

    ``class_id`` is the smallest doc_id that can be reached over links between
    texts of at least ``similarity``; ``copies`` counts the rows with the same
    words. Texts with equal words are merged first and count as one in the
    search. Candidates share a band of the signature and are confirmed by their
    similarity over whole texts, counted on 32-bit hashes of their runs. Texts without words (null, empty, white
    space) are copies of each other. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in text_blocks(batch.column("text")):
                keys, codes = band_keys(dart_signatures(*weighted_shingles(texts), bands * rows), bands, rows)
                lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * bands, pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*(c.slice(low, high - low) for c in batch.columns[:2]), lists, pa.array([c.tobytes() for c in codes], pa.binary())],
                                                 names=["doc_id", "words", "bands", "sketch"])

    words = F.unhex(F.md5(F.trim(single_spaced(F.col("text")))))
    signed = persist_table(docs.select("doc_id", words.alias("words"), "text")
                           .mapInArrow(sign, "doc_id long, words binary, bands array<long>, sketch binary"), "signatures")
    texts = signed.groupBy("words").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    firsts = persist_table(signed.join(texts.select("words", F.col("id").alias("doc_id")), ["words", "doc_id"])
                           .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "bands", "sketch"), "different-texts")
    members = persist_table(shared_buckets(firsts.select("id", F.posexplode("bands").alias("band", "bucket"))), "buckets")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in text_blocks(batch.column("text")):
                runs, first = weighted_shingles(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low),
                     pa.ListArray.from_arrays(first.astype(np.int32), pa.array((runs >> np.uint64(32)).astype(np.uint32).view(np.int32)))], names=["id", "set"])

    known = persist_table(docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                          .mapInArrow(gather, "id long, set array<int>").dropDuplicates(["id"]), "candidate-shingles")

    classes = link_sketches(members, firsts.select("id", "sketch"), known, similarity, rows)
    texts = texts.join(classes, F.col("id") == F.col("node"), "left").select(
        "words", "copies", F.coalesce("component", "id").alias("class_id"))
    return signed.select("doc_id", "words").join(texts, "words").select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"), "copies")
