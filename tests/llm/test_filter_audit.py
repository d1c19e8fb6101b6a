"""The filter audit against applying the filters one after another to lists of documents."""

from __future__ import annotations

import re
from itertools import permutations

from aftershock.llm.filter_audit import audit_filters

# Made up for the test: texts that fail no filter, each single one, and several.
CLEAN = " ".join(f"word{i}" for i in range(220))
TEXTS = [CLEAN, CLEAN, CLEAN + " more", "few words", "few words", None, "", "AB " * 250, "a b " * 200, CLEAN + " #",
         "X" * 300_000, CLEAN.replace("word", "W"), "few\x0b$ words", CLEAN, " "]


def failures(docs):
    seen, rows = set(), []
    for doc_id, text, lang in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        rows.append((doc_id, lang or "", {name for name, failed in fails.items() if failed}))
    return rows


def test_every_order(spark):
    docs = [(i, text, [None, "", "en", "de"][i % 4]) for i, text in enumerate(TEXTS * 3)]
    labels = [(i, [1, 0, None][i % 3], [0, 1][i % 2]) for i in range(0, 40, 2)] + [(0, 0, 1), (None, 1, 1), (999, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    rows, expected = failures(docs), {}
    for part in {lang for _, lang, _ in rows}:
        mine = [(i, fails) for i, lang, fails in rows if lang == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                total[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails for _, fails in mine) - len(gone),
                    sum(fails == {name} for _, fails in mine), len(good & set(gone)), len(toxic & set(gone))]
        for (lang, order, step), counts in expected.items():
            if lang == part:
                counts.append(total[order[step - 1]])
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, mask string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(table, marks).collect()}
    assert got == expected
    assert audit_filters(table.limit(0), marks).count() == 0


def test_repeated_ids_count_once_as_first(spark):
    table = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "x")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = audit_filters(table, none).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed) == (1, 2)
