"""Removing passages that repeat across a corpus, word for word.

A window is a run of consecutive words. Equal windows have the same smallest
hash among their short word runs, their anchor, so only places whose anchor
occurs again can repeat. Later copies of an equal passage are found by its hash.
Different passages with a common anchor, and those that may repeat within
themselves, are sent to shards by anchor. Each shard holds a compressed FM-index
of its passages, and backward search tells which windows occur earlier.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftershock.llm.exact_dedup import single_spaced
from aftershock.llm.fm_index import FMIndex
from aftershock.llm.words import hash_runs, hash_words, split_words, text_blocks
from aftershock.session import persist_table

WINDOW = 20
ANCHOR_WORDS = 4
SHARD_WORDS = 400_000
HOT_PASSAGES = 2000
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def window_anchors(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: the text's number, the first
    window's word number, how many windows, and the anchor; and each text's
    number of words."""
    words = split_words(texts)
    counts, places = np.diff(words.first), window - ANCHOR_WORDS + 1
    number = np.maximum(0, counts - window + 1)
    doc = np.repeat(np.arange(len(number)), number)
    if not len(doc):
        return doc, doc, doc, doc, doc, counts
    start = np.arange(len(doc)) - (np.cumsum(number) - number)[doc]
    runs = hash_runs(hash_words(words), ANCHOR_WORDS)
    least, width = runs, 1
    while width < places:
        step = min(width, places - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = least[words.first[:-1][doc] + start]
    heads = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]))
    windows = np.diff(np.append(heads, len(doc)))
    # A run with two equal windows has equal short runs at most ``places`` words apart.
    close = np.zeros(len(runs), bool)
    for apart in range(1, min(places + 1, len(runs))):
        close[apart:] |= runs[apart:] == runs[:-apart]
    before = np.concatenate([[0], np.cumsum(close)])
    low = (words.first[:-1][doc] + start)[heads]
    inner = (before[low + windows + places - 1] > before[low]).astype(np.int64)
    return doc[heads], start[heads], windows, anchor[heads].view(np.int64), inner, counts


def repeated_windows(passages: list[list[str]], window: int = WINDOW) -> list[np.ndarray]:
    """For each passage, which of its windows also start earlier, in an earlier
    passage or in the same one.

    All windows are searched at once, from their last word backwards. A window
    leaves the search once its words occur only in one place.
    """
    lengths = np.array([len(p) for p in passages])
    codes = pd.factorize(np.array([w for p in passages for w in (*p, "")], object))[0]
    index = FMIndex(codes.astype(np.int64))
    begins = np.cumsum(lengths + 1) - lengths - 1
    windows = np.maximum(0, lengths - window + 1)
    owner = np.repeat(np.arange(len(passages)), windows)
    start = begins[owner] + np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]
    active, low, high = np.arange(len(start)), np.zeros(len(start), np.int64), np.full(len(start), len(codes))
    for back in range(window - 1, -1, -1):
        low, high = index.extend(codes[start[active] + back], low, high)
        several = high - low > 1
        active, low, high = active[several], low[several], high[several]
    repeated = np.zeros(len(start), bool)
    _, first = np.unique(low, return_index=True)  # equal windows end in the same range; the first is the earliest
    repeated[active] = True
    repeated[active[first]] = False
    offsets = np.flatnonzero(repeated)
    return np.split(start[offsets] - begins[owner[offsets]], np.searchsorted(owner[offsets], np.arange(1, len(passages))))


def numbered_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``copy``: 0, and from 1 on for the different texts of ids that have several."""
    several = persist_table(docs.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.xxhash64("text"))).alias("texts"))
                            .where("size(texts) > 1"), "shared-ids")
    if several.isEmpty():
        return docs.withColumn("copy", F.lit(0).cast("long"))
    place = F.array_position("texts", F.xxhash64("text"))
    return docs.join(several, "doc_id", "left").select("doc_id", "text", F.coalesce(place, F.lit(0)).cast("long").alias("copy"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id, n_words, n_removed,
    kept_sha256``, and ``removed``, the (start, end) word ranges that go.

    A word goes if a window of ``window`` words around it has the same words as
    one that starts earlier: in a document with a smaller id, or before it in
    the same document. Windows are judged on the input. Words are what white
    space separates; null and empty texts have none. The hash covers the kept
    words joined by single spaces. Different texts under one id count as documents
    that follow one another in a fixed order; equal rows are treated alike.

    Equal passages are merged before they reach a shard. An anchor with over
    ``HOT_PASSAGES`` different passages (a text quoted everywhere, between ever
    other words) is cut into single windows that are spread by their own words.
    """
    docs = numbered_texts(docs.select(F.col("doc_id").cast("long"), "text"))
    plain = F.trim(single_spaced(F.col("text")))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in text_blocks(batch.column("text")):
                doc, start, number, anchor, inner, counts = window_anchors(texts, window)
                ends = np.searchsorted(doc, np.arange(len(counts) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int64))) for x in (start, number, anchor, inner)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(low, high - low) for c in ("doc_id", "copy", "sha")), pa.array(counts), *lists],
                    names=["doc_id", "copy", "sha", "n_words", "start", "windows", "anchor", "inner"])

    name = ["doc_id", "copy"]
    scanned = persist_table(docs.select(*name, F.unhex(F.sha2(plain, 256)).alias("sha"), "text").mapInArrow(
        anchors, "doc_id long, copy long, sha binary, n_words long, start array<long>, windows array<long>, anchor array<long>, "
                 "inner array<long>"), "anchors")
    run = ["start", "windows", "anchor", "inner"]
    places = scanned.select(*name, F.explode(F.arrays_zip(*run)).alias("p")).select(*name, "p.*")
    again = places.groupBy("anchor").agg(F.count("*").alias("_n"), F.max("inner").alias("_inner")).filter("_n > 1 or _inner = 1")
    hits = places.join(again.select("anchor"), "anchor").groupBy(*name).agg(F.collect_list(F.struct(*run)).alias("hits"))
    affected = persist_table(docs.select(*name, plain.alias("text")).join(hits, name), "texts-with-repeats", "zstd")

    def passage(hit: Column) -> Column:
        words = F.slice(F.col("words"), (hit["start"] + 1).cast("int"), (hit["windows"] + window - 1).cast("int"))
        return F.struct(*[hit[part].alias(part) for part in run], F.array_join(words, " ").alias("passage"))

    found = (affected.withColumn("words", F.split("text", " ")).select(*name, F.inline(F.transform("hits", passage)))
             .withColumn("key", F.unhex(F.md5("passage"))))
    place = F.struct(*name, "start")
    distinct = persist_table(found.groupBy("key").agg(F.min(F.struct(*name, "start", "windows", "anchor", "inner", "passage")).alias("first"))
                             .select("key", "first.*", F.length("first.passage").alias("size")), "passages", "zstd")
    rivals = distinct.groupBy("anchor").agg(F.count("*").alias("_n"), F.max("inner").alias("_inner"), F.sum("size").alias("_size"),
                                            F.sum("windows").alias("_windows")).filter("_n > 1 or _inner = 1")
    hot = F.col("_n") > HOT_PASSAGES
    total = rivals.agg(F.sum(F.when(hot, F.col("_windows") * 6 * window).otherwise(F.col("_size")))).first()[0] or 0
    shards = max(1, total // (6 * SHARD_WORDS) + 1)
    search = distinct.join(rivals.select("anchor", "_n"), "anchor")
    calm = search.filter(~hot).select("key", *name, "start", F.lit(0).alias("skip"), F.xxhash64("anchor").alias("route"), "passage")
    single = F.transform(F.sequence(F.lit(1), F.col("windows").cast("int")),
                         lambda i: F.array_join(F.slice(F.split("passage", " "), i, F.lit(window)), " "))
    cut_up = (search.filter(hot).select("key", *name, "start", F.posexplode(single).alias("skip", "passage"))
              .select("key", *name, "start", "skip", F.xxhash64("passage").alias("route"), "passage"))
    rows = persist_table(calm.unionByName(cut_up), "searched-passages", "zstd")

    def search_shard(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([*name, "start", "skip"], ignore_index=True)
        repeated = repeated_windows([p.split(" ") for p in frame.passage], window)
        some = [len(r) > 0 for r in repeated]
        offsets = [(r + s).tolist() for r, s, k in zip(repeated, frame.skip, some) if k]
        return pd.DataFrame({"key": frame.key[some].to_numpy(), "offsets": pd.Series(offsets, dtype=object)})

    matched = (rows.withColumn("_shard", F.pmod("route", F.lit(shards))).groupBy("_shard")
               .applyInPandas(search_shard, "key binary, offsets array<long>")
               .groupBy("key").agg(F.flatten(F.collect_list("offsets")).alias("offsets")))
    verdicts = distinct.select("key", place.alias("first")).join(matched, "key", "left")
    every = F.sequence(F.lit(0).cast("long"), F.col("windows") - 1)
    gone = (found.select(*name, "start", "windows", "key").join(verdicts, "key")
            .select(*name, "start", F.when(place == F.col("first"), F.col("offsets")).otherwise(every).alias("offsets"))
            .filter("offsets is not null")
            .groupBy(*name).agg(F.flatten(F.collect_list(F.transform("offsets", lambda o: o + F.col("start")))).alias("gone")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, copy, text, starts in zip(*(batch.column(c).to_pylist() for c in (*name, "text", "gone"))):
                words = np.array(text.split(" "), object)
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, np.array(starts) + window, -1)
                out = np.cumsum(edge)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], out, [False]]).astype(np.int8)))
                sha = hashlib.sha256(" ".join(words[~out]).encode()).hexdigest()
                rows.append((doc_id, copy, len(words), int(out.sum()), sha, turns.reshape(-1, 2).tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))))] if rows else [[]] * 6,
                names=["doc_id", "copy", "n_words", "n_removed", "kept_sha256", "removed"])

    schema = "doc_id long, copy long, n_words long, n_removed long, kept_sha256 string, removed array<array<long>>"
    changed = persist_table(affected.select(*name, "text").join(gone, name).mapInArrow(cut, schema), "cut-texts")
    whole = scanned.join(changed.select(*name), name, "left_anti").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.lower(F.hex("sha")).alias("kept_sha256"),
        F.array().cast("array<array<long>>").alias("removed"))
    return changed.drop("copy").unionByName(whole)
