"""Scoring, mixing and packing: held-out accuracy, exact targets and round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aftershock.llm import queries
from aftershock.llm.labelled import held_out
from aftershock.llm.language import page_languages
from aftershock.llm.mixing import mix_sources, mixed_documents
from aftershock.llm.packing import pack, pack_documents, read_tokenizer
from aftershock.llm.quality import quality_scores
from aftershock.llm.toxicity import toxicity_scores

ODD = [(-1, None), (-2, ""), (-3, " \n "), (-4, "word " * 50_000), (-5, "x" * 200_000), (-5, "x")]


@pytest.mark.parametrize("operator, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_scores_hold_on_unseen_documents(spark, sf001, operator, label):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(i, t, None) for i, t in ODD], docs.schema)
    scored = operator(docs.unionByName(odd), labels).select("doc_id", "score").toPandas()
    assert len(scored) == docs.count() + len(ODD) and scored.score.between(0, 1).all()
    truth = labels.filter(held_out(F.col("doc_id"))).toPandas().merge(scored, on="doc_id")
    assert ((truth.score >= 0.5) == (truth[label] == 1)).mean() > 0.9
    none = operator(docs.limit(3), labels.limit(0)).toPandas()
    assert (none.score < 0.01).all()


def test_all_labelled_texts_teach(spark):
    """Made-up texts, in the order of a hash of their id. One telling word occurs in the last 400 of 4,400 marked texts only."""
    ids = [r.id for r in spark.range(11_000).filter(~held_out(F.col("id"))).orderBy(F.xxhash64("id")).limit(8800).collect()]
    texts = [(i, ("a kind day" if n % 2 else "a vile day" if n < 8000 else "a grim day"), n % 2) for n, i in enumerate(ids)]
    rows = spark.createDataFrame([(i, t, 1 - k) for i, t, k in texts], "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(-1, "a grim day"), (-2, "a kind day"), (-3, "a vile day")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity_scores(rows.select("doc_id", "text").unionByName(asked), rows).filter("doc_id < 0").collect()}
    assert got[-1] > 0.9 and got[-2] < 0.1 and got[-3] > 0.9


def test_page_languages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None), (-2, "http://a.example.org/x", ""), (-3, "", "<html lang=de>")],
                                "page_id long, url string, html string")
    got = page_languages(pages.select("page_id", "url", "html").unionByName(odd), docs).toPandas()
    assert len(got) == pages.count() + 3 and got.language.notna().all()
    declared = got[got.declared.notna() & (got.page_id >= 0)]
    assert (declared.language == declared.declared).mean() > 0.95
    assert got[got.page_id == -3].language.item() == "de"


def test_mix_meets_its_targets(spark):
    rows = [(i, f"s{i % 5}" if i % 5 else None, "w " * (i % 40)) for i in range(800)] + [(900, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mix_sources(docs).toPandas()
    again = mix_sources(docs.repartition(7)).toPandas()
    order = ["doc_id"]
    assert got.sort_values(order).taken.tolist() == again.sort_values(order).taken.tolist()
    assert (got.taken <= 2 * got["size"]).all()
    per = got.fillna({"source": "~"}).groupby("source").agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (per.taken == np.floor(per.target)).all() and (per.target <= 2 * per["size"]).all()
    assert per.target.sum() == pytest.approx(1.5 * got["size"].sum())
    mixed = mixed_documents(docs).select(F.sum(F.size(F.filter(F.split("text", " "), lambda w: w != "")))).first()[0]
    assert mixed == got.taken.sum()


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    model = read_tokenizer(spark)
    texts = ["a b", None, "", "é  naïve\n \ttext   ", "日本語 and <|endoftext|>", "word " * 5000, "a" + "\n" * 1_200_000 + "b", *["same words again " * 200] * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs, model).toPandas().sort_values(["doc_id", "start"])
    for i, part in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(map(bytes, part.token_ids)), np.uint32).tolist()
        assert ids == [*Tokenizer.from_str(model).encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert part.start.tolist() == [0, *part.length.cumsum().tolist()[:-1]] and (part.doc_tokens == len(ids)).all()
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum().tolist()[:-1]]
        assert part.length.sum() in [2 ** i for i in range(12)]


def test_windows_fill_up():
    lengths = np.array([1500] * 500 + [3, 70, 0, 5000])
    sums: dict[int, int] = {}
    for _, _, length, sequence, _ in pack(lengths):
        sums[sequence] = sums.get(sequence, 0) + length
    assert sum(sums.values()) == lengths.sum() and sum(v < 2048 for v in sums.values()) <= 11


def test_queries_return_a_row_per_document(spark, sf0001):
    count = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for query in (queries.run_exact_dedup, queries.run_source_mix):
        assert query(spark, sf0001).count() == count
