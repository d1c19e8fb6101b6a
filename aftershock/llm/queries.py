"""The operators applied to the tables of a folder, with the settings used in
production. Each function takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.llm.embedding_dedup import near_vectors
from aftershock.llm.exact_dedup import exact_duplicates
from aftershock.llm.filter_audit import audit_filters
from aftershock.llm.labelled import held_out
from aftershock.llm.language import page_languages
from aftershock.llm.line_dedup import drop_repeated_lines
from aftershock.llm.mixing import mix_sources
from aftershock.llm.near_dedup import near_duplicates
from aftershock.llm.packing import pack_documents, read_tokenizer
from aftershock.llm.quality import quality_scores
from aftershock.llm.sentence_pieces import decode_texts, encode_texts, read_model
from aftershock.llm.substring_dedup import remove_repeats
from aftershock.llm.toxicity import toxicity_scores


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(_table(spark, folder, "documents"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    return mix_sources(_table(spark, folder, "documents"))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in windows of 2048 tokens."""
    pieces = pack_documents(_table(spark, folder, "documents"), read_tokenizer(spark))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, with the test fold marked."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    scored = toxicity_scores(docs, _table(spark, folder, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "rejected")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, with the test fold marked."""
    scored = quality_scores(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def run_page_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, words learned from the documents."""
    return page_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def run_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that are nearly the same."""
    return near_duplicates(_table(spark, folder, "documents"))


def run_embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of vectors that point nearly the same way."""
    return near_vectors(_table(spark, folder, "embeddings"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier line."""
    return drop_repeated_lines(_table(spark, folder, "documents"))


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return remove_repeats(_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def run_sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they give back."""
    model = read_model()
    coded = decode_texts(encode_texts(_table(spark, folder, "documents"), model), model)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of applying them."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
