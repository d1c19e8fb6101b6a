"""Deduplication operators against brute force over small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aftershock.llm.candidates import link_buckets
from aftershock.llm.components import connected_components
from aftershock.llm.embedding_dedup import near_vectors
from aftershock.llm.exact_dedup import exact_duplicates
from aftershock.llm.line_dedup import drop_repeated_lines, paired_lines, repeated_lines
from aftershock.llm.near_dedup import near_duplicates
from aftershock.llm.sketches import link_sketches
from aftershock.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, source string, bucket string, score string"


def table(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None, "b", "s") for i, t in enumerate(texts)], SCHEMA)


def words(seed, count, pool=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(pool)}" for _ in range(count)]


def test_exact_groups(spark):
    texts = ["a  b", "a\tb", None, "", "b a", "a b ", "x" * 300_000, "x" * 300_000, "A b"]
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    got = {r.doc_id: r for r in exact_duplicates(table(spark, texts)).collect()}
    for i, text in enumerate(plain):
        assert got[i].keep_id == plain.index(text) and got[i].group_size == plain.count(text)
        assert got[i].kept == (plain.index(text) == i)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_components_match_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if any(n in e and e[0] != e[1] for e in edges)}


def test_bucket_classes_match_all_pairs(spark, monkeypatch):
    """Intervals of 100 points, each similar to those at most 11 away: chains in which most rows meet no common centre."""
    monkeypatch.setattr("aftershock.llm.candidates.CENTRES", 4)
    rng = random.Random(9)
    at = [rng.randrange(700) for _ in range(60)]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(at)], "id long, at long")

    def compare(pairs):
        both = F.greatest(F.lit(0), 100 - F.abs(F.col("p") - F.col("q")))
        return (pairs.join(rows.toDF("id", "p"), "id").join(rows.toDF("centre", "q"), "centre")
                .select("id", "centre", (both / (200 - both)).alias("similarity")))

    found = link_buckets(rows.select(F.lit(1).cast("long").alias("bucket"), "id", F.lit(0).cast("long").alias("spare")), compare, 0.8)
    got = {r.node: r.component for r in found.collect()}
    label = list(range(60))
    for _ in at:
        label = [min(label[j] for j in range(60) if abs(at[i] - at[j]) <= 11) for i in range(60)]
    assert [got.get(i, i) for i in range(60)] == label and len(set(label)) > 2


def test_split_row_without_link(spark):
    """Row 2 is similar to row 1 only, and split from it after both were compared with row 0."""
    rows = spark.createDataFrame([(1, 0, 0), (1, 1, 0), (1, 2, 1)], "bucket long, id long, spare long")

    def compare(pairs):
        return pairs.withColumn("similarity", F.when(F.abs(F.col("id") - F.col("centre")) == 1, 0.8).otherwise(0.65))

    assert {r.node: r.component for r in link_buckets(rows, compare, 0.8).collect()} == {0: 0, 1: 0, 2: 0}


def test_sketched_classes_match_all_pairs(spark, monkeypatch):
    """One bucket of 150 rows, each its own interval of 100 numbers, dealt over several trees and cells."""
    monkeypatch.setattr("aftershock.llm.sketches.TREE_ROWS", 16)
    monkeypatch.setattr("aftershock.llm.sketches.CELL_ROWS", 40)
    rng = random.Random(12)
    at = [rng.randrange(2400) for _ in range(150)]
    minima = np.random.default_rng(3).permuted(np.tile(np.arange(2500), (400, 1)), axis=1)
    minima[:5] = 0  # the band that all rows share
    rows = [(i, bytes((minima[:, p:p + 100].min(1) % 251).astype(np.uint8)), list(range(p, p + 100))) for i, p in enumerate(at)]
    table = spark.createDataFrame(rows, "id long, sketch binary, set array<int>")
    members = table.select(F.lit(1).cast("long").alias("bucket"), "id", F.lit(0).alias("band"), F.lit(150).cast("long").alias("size"))
    got = {r.node: r.component for r in link_sketches(members, table.select("id", "sketch"), table.select("id", "set"), 0.8, 5).collect()}
    label = list(range(150))
    for _ in at:
        label = [min(label[j] for j in range(150) if abs(at[i] - at[j]) <= 11) for i in range(150)]
    assert [got.get(i, i) for i in range(150)] == label and 2 < len(set(label)) < 140


def test_near_copies(spark):
    base, other = words(1, 300), words(2, 300)
    edited = base[:100] + ["new"] + base[101:]
    half = base[:150] + other[:150]
    texts = [" ".join(t) for t in (base, edited, other, half, base)] + [None, "", "a b", "a b", "a c"]
    got = {r.doc_id: r for r in near_duplicates(table(spark, texts)).collect()}
    assert [got[i].class_id for i in range(10)] == [0, 0, 2, 3, 0, 5, 5, 7, 7, 9]
    assert [got[i].copies for i in (0, 1, 5)] == [2, 1, 2] and got[1].kept is False


def test_fuzzy_lines(spark):
    notice = "This notice was printed in the year {} by the friends of the old harbour and its seven lighthouse keepers of the north"
    texts = ["first\n" + notice.format(1990), notice.format(1991) + "\n\nsecond", None, "", "first", notice.format(1990)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(table(spark, texts), similarity=0.7).collect()}
    assert got == {0: (texts[0], 0), 1: ("\nsecond", 1), 2: (None, 0), 3: ("", 0), 4: ("first", 0), 5: ("", 1)}


def test_line_classes_match_all_pairs(spark):
    """Lines of 3 to 120 words with a few words changed, so that many pairs are near the least similarity."""
    rng = random.Random(21)
    texts = []
    for i in range(120):
        line = words(100 + i, rng.choice([3, 12, 25, 60, 120]))
        for _ in range(4):
            texts.append(" ".join(line))
            line = [*line]
            for _ in range(rng.randrange(1, 2 + len(line) // 12)):
                line[rng.randrange(len(line))] = f"w{rng.randrange(5000)}"
    rng.shuffle(texts)
    sets = [{t[i:i + 12] for i in range(max(1, len(t) - 11))} for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    label = list(range(len(texts)))
    for _ in range(8):
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: r.first_doc_id for r in repeated_lines(table(spark, texts), least_chars=1).collect()}
    want = {i: first for i, first in enumerate(label) if first != i}
    assert len(want) > 50 and not set(got) - set(want)
    assert sum(got.get(i) == first for i, first in want.items()) >= 0.98 * len(want)


def test_only_lines_with_a_similar_one_are_signed(spark):
    """Of 300 lines, 40 have a near copy, and two that repeat themselves differ in length only."""
    lines = [" ".join(words(300 + i, 8 + i % 90)) for i in range(300)]
    similar = [f"{line} x" for line in lines[:40]]
    dashes = ["-" * 400, "-" * 450]
    table = spark.createDataFrame([(t.encode(), t) for t in lines + similar + dashes], "key binary, text string").withColumn("hash", F.xxhash64("key"))
    found = {r.text for r in table.join(paired_lines(table), F.col("hash") == F.col("key_hash"), "left_semi").collect()}
    assert found == {*lines[:40], *similar, *dashes}


def test_lines_without_spaces(spark):
    """Made-up addresses and Chinese lines that differ after the same start, and near copies of two of them."""
    address = "https://example.com/harbour/lighthouses/{}"
    texts = [address.format("opening-hours-of-the-museum-in-winter"), address.format("names-of-all-keepers-since-1820"),
             "港口的七座灯塔由北方的老朋友们看守，他们每年冬天都会在码头旁边修理渔船和旧网，并给孩子们讲海上的故事，直到春天来临为止",
             "港口的七座灯塔由北方的老朋友们看守，今年夏天博物馆将展出三百张航海地图，门票可以在火车站或者市政厅购买"]
    texts += [texts[0] + "s", texts[2] + "。"]
    got = {r.doc_id: r.lines_removed for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 1}


def test_short_lines(spark):
    text = "Read more\n}\nMenu\n- -\n版权所有翻印必究\n\n目录"
    got = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(table(spark, [text, text])).collect()}
    assert got == {0: (text, 0), 1: ("}\nMenu\n- -\n\n目录", 2)}


def expected_repeats(texts, window=20):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        cut = [False] * len(found)
        for s in range(len(found) - window + 1):
            run = tuple(found[s:s + window])
            if run in seen:
                cut[s:s + window] = [True] * window
            seen.add(run)
        kept = " ".join(w for w, c in zip(found, cut) if not c)
        out[i] = (len(found), sum(cut), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("hot", [2000, 3])
def test_repeated_passages(spark, monkeypatch, hot):
    monkeypatch.setattr("aftershock.llm.substring_dedup.HOT_PASSAGES", hot)
    shared, few = words(3, 30), words(5, 3000, 4)
    texts = [" ".join(words(10 + i, 30) + shared + words(50 + i, 25)) for i in range(8)]
    texts += [texts[0], None, "", " \n", "one two", " ".join(few), " ".join(["la"] * 90), " ".join(words(7, 5) * 9), " ".join(shared[:19])]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(table(spark, texts)).collect()}
    assert got == expected_repeats(texts)


def test_shared_words_without_a_repeated_window(spark):
    shared = words(5, 18)
    texts = [" ".join([*words(6, 30), *shared, *words(7, 30)]), " ".join([*words(8, 30), *shared, *words(9, 30)])]
    assert [r.n_removed for r in remove_repeats(table(spark, texts)).collect()] == [0, 0]


def test_several_texts_under_one_id(spark):
    passage = words(10, 40)
    texts = [(1, " ".join(passage)), (1, " ".join([*words(11, 50), *passage])), (1, " ".join(words(12, 90))), (2, " ".join(passage)), (None, "a")]
    got = remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in got) == [(0, 1), (1, 40), (1, 90), (1, 90), (2, 40)]
    assert sum(r.n_removed for r in got if r.doc_id == 1) == 40 and [r.n_removed for r in got if r.doc_id == 2] == [40]


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 16))
    x[20:40] = x[:20] + rng.normal(size=(20, 16)) * 0.1
    x[40:45] = x[0] * 3
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, None), (61, [0.0] * 16), (62, [float("nan")] * 16), (63, [None, 1.0]), (64, [])]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [got[i].n_links for i in range(65)] == [*links, 0, 0, 0, 0, 0]
    assert got[20].component_id == 0 and got[44].component_id == 0 and got[60].kept


def test_near_vectors_in_many_small_cells(spark, monkeypatch):
    """Cells of about 8 vectors, several of them in each batch, against all pairs."""
    monkeypatch.setattr("aftershock.llm.embedding_dedup.CELL_ROWS", 8)
    monkeypatch.setattr("aftershock.llm.embedding_dedup.BATCH_ROWS", 64)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16))
    x[300:] = x[:300] + rng.normal(size=(300, 16)) * 0.3
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors(table).collect()}
    assert all(got[i] <= n for i, n in enumerate(links)) and sum(got.values()) >= 0.97 * links.sum() > 100


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, drop_repeated_lines, remove_repeats])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
