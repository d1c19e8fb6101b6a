"""Fuzzy line deduplication across documents, with DataFrame operations only.

Lines that are nearly the same (a menu, a footer, a licence notice with another
year) are found by MinHash over character shingles, confirmed by their exact
Jaccard similarity, and joined into components. Of each component only the
first line stays, in the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftershock.llm.candidates import shared_buckets
from aftershock.llm.near_dedup import band_keys, dart_signatures
from aftershock.llm.sketches import link_sketches
from aftershock.llm.words import hash_runs, mix, text_blocks
from aftershock.session import persist_table

SHINGLE_CHARS = 12
SIMILARITY = 0.8
BANDS = 16
ROWS = 5
LEAST_CHARS = 20
MISSED = 0.001
BLOCK_BYTES = 1 << 19
# White space within a line, unless it is a single space.
SPACES = r"[\t\x0B\f\r][ \t\x0B\f\r]*| [ \t\x0B\f\r]+"
# Letters or digits on both sides of a space, or five characters of a script without spaces.
SEVERAL_WORDS = r"[\p{L}\p{N}].*\s.*[\p{L}\p{N}]|([\p{IsHan}\p{IsHiragana}]\P{L}*){5}"


def paired_lines(lines: DataFrame, similarity: float = SIMILARITY, chars: int = SHINGLE_CHARS, missed: float = MISSED) -> DataFrame:
    """Which lines (key, text) may be similar to another one: ``key_hash``, the hash of their keys.

    Most lines of a corpus resemble no other and need no signature. Changes that leave two
    lines similar are so few that about 70% of their long shingles stay the same. Each line
    takes a sample of them, of about equal size for all lines. A shingle's hash decides whether it
    is taken, so similar lines take the same ones; they share none in about ``missed`` of all
    cases. Lines too short for long shingles take short ones, those in between take both.
    Shingles are of bytes here, one from every byte on.
    """
    changes = (1 - similarity) / (1 + similarity) / chars  # for each character, in the least similar pairs
    wide = max(chars, int(0.3 / changes)) if changes else 3 * chars
    taken = -log(missed) / (1 - changes * wide)
    least = chars - 1 + ceil((wide - chars + 5) / similarity) if wide > chars else 0
    both = chars + ceil((least - chars + 1) / similarity) if wide > chars else 0
    size = F.octet_length("bytes")
    widths = F.when(size < least, F.array(F.lit(chars))).when(size < both, F.array(F.lit(chars), F.lit(wide))).otherwise(F.array(F.lit(wide)))
    # Outer, since an inner explode first filters by its array and so makes it more than once.
    shingles = (lines.select(F.xxhash64("key").alias("key_hash"), F.lower("text").cast("binary").alias("bytes"))
                .select("key_hash", "bytes", F.explode_outer(widths).alias("width"))
                .withColumn("n", F.greatest(F.lit(1), size - F.col("width") + 1))
                .withColumn("limit", (F.least(F.lit(1.0), taken / F.col("n")) * (1 << 62)).cast("long"))
                .select("key_hash", "bytes", "width", "limit", F.explode_outer(F.sequence(F.lit(1), "n")).alias("i"))
                .select("key_hash", "limit", F.xxhash64(F.substring("bytes", F.col("i"), F.col("width"))).alias("shingle"))
                .filter(F.shiftrightunsigned("shingle", 2) <= F.col("limit")).select("key_hash", "shingle"))
    same = Window.partitionBy("shingle")
    met = (shingles.withColumn("_low", F.min("key_hash").over(same)).withColumn("_high", F.max("key_hash").over(same))
           .filter("_low <> _high").select("key_hash"))
    # A line that repeats itself has few different shingles, so its sample may be empty.
    starts = [F.floor(F.length("text") * part / 4).cast("int") + 1 for part in range(4)]
    again = reduce(Column.__or__, [F.contains(F.substring("text", at + 1, F.length("text")), F.substring("text", at, F.lit(wide))) for at in starts])
    itself = lines.filter(F.length("text") > both).filter(again).select(F.xxhash64("key").alias("key_hash"))
    return met.unionByName(itself).distinct()


def line_shingles(texts: pa.Array, chars: int = SHINGLE_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different runs of ``chars`` characters in each line, in lower
    case, and where each line's begin. A shorter line is one run."""
    lower = [t.lower().ljust(chars, "\0") for t in texts.to_pylist()]
    number = np.fromiter((len(t) - chars + 1 for t in lower), np.int64, len(lower))
    letters = np.frombuffer("".join(lower).encode("utf-32-le"), np.uint32)
    line = np.repeat(np.arange(len(lower)), number)
    runs = hash_runs(mix(letters), chars)[np.arange(len(line)) + line * (chars - 1)]
    # Sorted by line and hash in one number: the line's place in its block replaces the lowest bits.
    bits = np.uint64(max(1, len(lower)).bit_length())
    order = np.argsort((line.astype(np.uint64) << (np.uint64(64) - bits)) | (runs >> bits))
    runs, line = runs[order], line[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (line[1:] != line[:-1])
    return runs[new], np.concatenate([[0], np.cumsum(np.bincount(line[new], minlength=len(lower)))])


def sign_lines(lines: DataFrame, bands: int = BANDS, rows: int = ROWS, chars: int = SHINGLE_CHARS) -> DataFrame:
    """The MinHash signature of lines (key, text): ``id, bands, sketch``, a hash for
    each band of ``rows`` minima and a byte of each minimum."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in text_blocks(batch.column("text"), BLOCK_BYTES):
                keys, codes = band_keys(dart_signatures(*line_shingles(texts, chars), bands * rows), bands, rows)
                lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * bands, pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(low, high - low), lists, pa.array([c.tobytes() for c in codes], pa.binary())],
                                                 names=["id", "bands", "sketch"])

    return lines.select("key", "text").mapInArrow(sign, "id binary, bands array<long>, sketch binary")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS,
                   chars: int = SHINGLE_CHARS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Lines that repeat an earlier one: ``doc_id, line`` (numbered from 0) and
    ``first_doc_id, first_line``, the line that stays.

    Lines are parts between newlines. Those under ``least_chars`` characters
    without outer white space are reported only if they have several words:
    blank lines, brackets and single words carry a text's layout. Equal lines are merged before shingles
    are made, so a line in a third of all documents costs no more than another.
    """
    # Spaces are joined before the text is split, once for all its lines.
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode_outer(F.split(F.regexp_replace("text", SPACES, " "), "\n")).alias("line", "text"))
    lines = (lines.withColumn("text", F.trim("text"))
             .filter((F.length("text") >= least_chars) | F.col("text").rlike(SEVERAL_WORDS)).withColumn("key", F.unhex(F.md5("text"))))
    place = F.struct("doc_id", "line")
    lines = persist_table(lines.select("key", "doc_id", "line", "text"), "lines", "zstd")
    places = lines.select("key", "doc_id", "line")

    # Texts move between machines once, and only those of lines that may have a similar one are kept.
    paired = persist_table(paired_lines(lines.select("key", "text"), similarity, chars), "paired-lines")
    texts = persist_table(lines.select("key", "text", F.xxhash64("key").alias("key_hash")).join(paired, "key_hash", "left_semi")
                          .dropDuplicates(["key_hash", "key"]).select("key", "text"), "paired-texts", "zstd")
    signed = persist_table(sign_lines(texts, bands, rows, chars), "line-signatures")
    members = persist_table(shared_buckets(signed.select("id", F.posexplode("bands").alias("band", "bucket"))), "line-buckets")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, part in text_blocks(batch.column("text"), BLOCK_BYTES):
                runs, first = line_shingles(part, chars)
                sets = pa.ListArray.from_arrays(first.astype(np.int32), pa.array((runs >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(low, high - low), sets], names=["id", "set"])

    sets = persist_table(texts.join(members.select(F.col("id").alias("key")).distinct(), "key", "left_semi")
                         .mapInArrow(gather, "id binary, set array<int>"), "line-sets")
    classes = (link_sketches(members, signed.select("id", "sketch"), sets, similarity, rows)
               .select(F.col("node").alias("key"), F.col("component").alias("class")))
    merged = (places.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
              .join(classes, "key", "left").withColumn("class", F.coalesce("class", "key")))
    stays = (merged.groupBy("class").agg(F.min("first").alias("stay"), F.sum("copies").alias("all")).filter("all > 1"))
    repeats = merged.select("key", "class").join(stays, "class").select("key", "stay")
    return (places.join(repeats, "key").filter(place != F.col("stay"))
            .select("doc_id", "line", F.col("stay.doc_id").alias("first_doc_id"), F.col("stay.line").alias("first_line")))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the lines that `repeated_lines` reports, and with
    ``lines_removed``. Other text stays as it is; a text of repeated lines only
    becomes empty. Null texts stay null. Rows with the same doc_id lose the same
    line numbers."""
    removed = (repeated_lines(docs, **options).groupBy("doc_id").agg(F.collect_set("line").alias("_removed")))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
    joined = docs.drop("lines_removed").join(removed, "doc_id", "left")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n"))
    return (joined.withColumn("_lines", F.when(F.col("_removed").isNotNull(), lines))
            .withColumn("text", text).withColumn("lines_removed", F.coalesce(F.size("_removed"), F.lit(0)))
            .drop("_removed", "_lines"))
