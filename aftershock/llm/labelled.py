"""Labelled documents to fit a classifier on: all of them, or a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_CLASS = 4000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back for testing: one in five by its id's CRC-32."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_ids(labels: DataFrame, label: str) -> DataFrame:
    """The labelled documents that are not held out: ``doc_id, label``. Ids that
    are null or carry both labels are left out."""
    return (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
            .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_max"))
            .filter("label = _max").select("doc_id", "label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Whole texts of up to ``per_class`` documents of each class, never held-out
    ones: ``doc_id, text, lang, label``.

    Rows are taken in the order of a hash of their id, so reruns pick the same.
    The chosen ids are at most ``2 * per_class`` rows, which bounds what is
    broadcast. Ids that are null or carry both labels are left out; copies of a
    document in ``docs`` count once.
    """
    known = labelled_ids(labels, label)
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    language = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), language.alias("lang"))
            .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]))
