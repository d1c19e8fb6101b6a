"""Language of web pages by Bayesian evidence fusion.

Four kinds of evidence are added up as log-probabilities for each language:
the words of the visible text, the language the markup declares, the suffix of
the address, and what language other pages of the same host and domain have.
The last three are learned from the pages themselves, by grouped counts of the
languages that the text alone suggests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftershock.llm.labelled import SAMPLE_PER_CLASS
from aftershock.llm.toxicity import NOT_LETTERS
from aftershock.llm.words import hash_words, split_words, text_blocks
from aftershock.session import persist_table

BUCKETS = 1 << 20
# Words of a text are not independent: their evidence counts as that of so many words at most.
EVIDENCE_WORDS = 30
SMOOTHING = 5.0


def _counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, NOT_LETTERS)
    return (hash_words(words, fold_case=True) % np.uint64(BUCKETS)).astype(np.int64), words.first


def fit_text_model(examples: DataFrame, per_language: int = SAMPLE_PER_CLASS // 2) -> tuple[list[str], np.ndarray]:
    """Log-likelihood of each hashed word in each language, from (doc_id, text,
    lang) rows: at most ``per_language`` texts of each language, first by a hash
    of their id. Returns the languages in order and a (buckets, languages) table."""
    known = examples.filter("lang is not null and text is not null and doc_id is not null")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    chosen = None
    for language in languages:
        part = (known.filter(F.col("lang") == language).select("doc_id", "lang")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_language))
        chosen = part if chosen is None else chosen.unionByName(part)
    counts = np.full((BUCKETS, max(1, len(languages))), 0.05, np.float32)
    if chosen is not None:
        sample = known.join(F.broadcast(chosen), ["doc_id", "lang"]).select("text", "lang").toArrow().combine_chunks()
        for low, high, texts in text_blocks(sample.column("text").combine_chunks()):
            buckets, first = _counts(texts)
            column = np.array([languages.index(x) for x in sample.column("lang").slice(low, high - low).to_pylist()], np.int64)
            np.add.at(counts, (buckets, np.repeat(column, np.diff(first))), 1)
    return languages, np.log(counts / counts.sum(0))


def visible_text(html: Column) -> Column:
    """The text between tags, without scripts, styles and comments."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def _log_share(count: Column, total: Column, size: int) -> Column:
    """Log of a smoothed share; unseen combinations get a small one."""
    return F.log((F.coalesce(count, F.lit(0.0)) + 1) / (F.coalesce(total, F.lit(0.0)) + size))


def page_languages(pages: DataFrame, examples: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """One row per page: ``page_id, language, probability, text_language,
    declared, suffix, host``.

    ``pages`` has page_id, url and html; ``examples`` has doc_id, text and lang
    to learn words from. A host's prior is its pages' counts smoothed towards
    its domain's, and those towards all pages'. The page itself is one of the
    counted. Missing evidence (null html, no declaration, no address) adds
    nothing; a page without any gets the most frequent language. Repeated rows
    count each. Without examples ``language`` is null.
    """
    languages, table = fit_text_model(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, _, texts in text_blocks(batch.column("_text")):
                buckets, first = _counts(texts)
                total = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(table[buckets], axis=0, dtype=np.float64)])
                number = np.diff(first)[:, None]
                rows.append((total[first[1:]] - total[first[:-1]]) * np.minimum(1, EVIDENCE_WORDS / np.maximum(1, number)))
            scores = np.concatenate(rows) if rows else np.zeros((0, table.shape[1]))
            lists = pa.ListArray.from_arrays(np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1], pa.array(scores.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*batch.schema.names[:-1], "evidence"])

    if not languages:
        return pages.select("page_id", *[F.lit(None).cast("string").alias(c) for c in ("language",)],
                            F.lit(None).cast("double").alias("probability"),
                            *[F.lit(None).cast("string").alias(c) for c in ("text_language", "declared", "suffix", "host")])
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\slang\s*=\s*[\"']?([A-Za-z]+)", 1))
    read = pages.select(F.col("page_id").cast("long"), F.nullif(host, F.lit("")).alias("host"),
                        F.nullif(declared, F.lit("")).alias("declared"), visible_text(F.col("html")).alias("_text"))
    read = persist_table(
        read.mapInArrow(run, "page_id long, host string, declared string, evidence array<double>")
        .withColumn("_guess", (F.array_position("evidence", F.array_max("evidence")) - 1).cast("int"))
        .withColumn("_guess", F.when(F.array_max("evidence") != 0, F.col("_guess")))
        .withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1))
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)), "page-evidence")

    numbers = range(len(languages))

    def tallies(key: str, name: str) -> DataFrame:
        """Pages of each value of ``key`` by the language of their text."""
        return (read.filter(F.col(key).isNotNull() & F.col("_guess").isNotNull()).groupBy(key)
                .agg(F.array(*[F.sum((F.col("_guess") == i).cast("double")) for i in numbers]).alias(name)))

    overall = read.agg(*[F.sum((F.col("_guess") == i).cast("double")) for i in numbers]).first()
    overall = np.array([x or 0.0 for x in overall]) + 1.0
    base = (overall / overall.sum()).tolist()

    def at(name: str, i: int) -> Column:
        return F.coalesce(F.col(name)[i], F.lit(0.0))

    def total(name: str) -> Column:
        return sum((at(name, i) for i in numbers), F.lit(0.0))

    joined = read
    for key, name in (("host", "_host"), ("domain", "_domain"), ("declared", "_declared"), ("suffix", "_suffix")):
        joined = joined.join(tallies(key, name), key, "left")
    fused = []
    for i in numbers:
        domain = (at("_domain", i) + smoothing * base[i]) / (total("_domain") + smoothing)
        prior = (at("_host", i) + smoothing * domain) / (total("_host") + smoothing)
        score = F.log(prior) + F.col("evidence")[i]
        for name in ("_declared", "_suffix"):
            score = score + F.when(F.col(name).isNotNull(), _log_share(at(name, i), F.lit(float(overall[i])), len(languages))).otherwise(0.0)
        fused.append(score)
    names = F.array(*map(F.lit, languages))
    best = F.array_max("_fused")
    return (joined.withColumn("_fused", F.array(*fused))
            .select("page_id", F.get(names, (F.array_position("_fused", best) - 1).cast("int")).alias("language"),
                    (1 / sum((F.exp(F.col("_fused")[i] - best) for i in numbers), F.lit(0.0))).alias("probability"),
                    F.get(names, F.col("_guess")).alias("text_language"), "declared", "suffix", "host"))
