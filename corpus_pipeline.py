"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of input tables. Its result is written as Parquet and read again, so
a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.llm.line_dedup import drop_repeated_lines
from aftershock.llm.mixing import mixed_documents
from aftershock.llm.near_dedup import near_duplicates
from aftershock.llm.packing import pack_documents, read_tokenizer
from aftershock.llm.toxicity import toxicity_scores
from aftershock.session import persist_table


def _same_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with text lengths as they are now."""
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score is above their language's threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity_scores(docs, labels).filter("not rejected").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out lines that nearly repeat an earlier one, and documents that had no others."""
    left = drop_repeated_lines(docs).filter("lines_removed = 0 or trim(text) <> ''")
    return _same_columns(left, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(near_duplicates(docs).filter("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target weight."""
    return _same_columns(mixed_documents(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces placed in windows of 2048 tokens."""
    return pack_documents(docs, read_tokenizer(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = persist_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
