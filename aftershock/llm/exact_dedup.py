"""Exact deduplication by progressive refinement.

Texts are compared after each run of white space has become one space. Rows
that could be equal are narrowed down in three steps: same length, then same
hash of the first characters, then same SHA-256 of everything. Only narrow
keys are moved between tasks, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftershock.session import persist_table

PREFIX_CHARS = 256


def single_spaced(text: Column) -> Column:
    """The text with every run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that more than one row has."""
    return rows.groupBy(key).agg(F.count("*").alias("_n")).filter("_n > 1").select(key)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per input row: its id, the smallest id among equal texts
    (``keep_id``), how many rows are equal (``group_size``), whether the row
    stays (``kept``) and the SHA-256 of the normalised text (``text_sha256``).

    Null texts count as empty ones and equal each other. When several rows
    share the smallest id, all of them are marked as kept, since nothing tells
    them apart. An empty table gives an empty result. Other columns of
    ``docs`` are not read.
    """
    text = single_spaced(F.col(text_col))
    keys = persist_table(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"))
        .select("doc_id", F.length("_text").alias("_size"),
                F.xxhash64(F.length("_text"), F.substring("_text", 1, prefix_chars)).alias("_head"),
                F.unhex(F.sha2("_text", 256)).alias("_digest")), "exact-keys")
    sized = keys.join(_shared(keys, "_size"), "_size", "left_semi")
    headed = keys.join(_shared(sized, "_head"), "_head", "left_semi")
    groups = (headed.groupBy("_digest").agg(F.min("doc_id").alias("_keep"), F.count("*").alias("_n"))
              .filter("_n > 1"))
    return (keys.join(groups, "_digest", "left")
            .select("doc_id", F.coalesce("_keep", "doc_id").alias("keep_id"),
                    F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("doc_id") == F.coalesce("_keep", "doc_id")).alias("kept"),
                    F.lower(F.hex("_digest")).alias("text_sha256")))
