"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from how its text is
written (letter case, digits, kinds of punctuation, word lengths, repetition).
Gated attention learns from document labels alone which passages matter, and
the weighted sum of passage encodings gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aftershock.llm.labelled import SAMPLE_PER_CLASS, labelled_sample
from aftershock.llm.words import hash_words, split_words, text_blocks

PASSAGE_WORDS = 64
HIDDEN = 16
EPOCHS = 30
REPEAT_CELLS = 1024
# Byte classes whose share in a passage is a feature; bytes above 127 are letters beyond ASCII.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!", b"?;:", b"|", b"#$%&*@^~=+<>_\\/",
           b"'\"()[]{}-`", bytes(range(128, 256)))
FEATURES = len(CLASSES) + 5


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of each text, and how many passages each has.
    A text without words has one passage of zeros."""
    words = split_words(texts)
    counts = np.diff(words.first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    ends = np.cumsum(passages)
    features = np.zeros((int(passages.sum()), FEATURES), np.float32)
    if not len(words.starts):
        return features, passages
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - words.first[text]
    passage = (ends - passages)[text] + place // PASSAGE_WORDS
    heads = np.flatnonzero(place % PASSAGE_WORDS == 0)
    rows = passage[heads]
    lengths = (words.ends - words.starts).astype(np.float64)
    size = np.maximum(1, np.add.reduceat(lengths, heads))
    number = np.diff(np.append(heads, len(text)))
    for low in range(0, len(CLASSES), 3):  # three 21-bit counters in one sum
        table = np.zeros(256, np.int64)
        for i, members in enumerate(CLASSES[low:low + 3]):
            table[list(members)] = 1 << (21 * i)
        total = np.add.reduceat(table[words.data], words.starts[heads])
        for i in range(len(CLASSES[low:low + 3])):
            features[rows, low + i] = np.minimum(1, (total >> (21 * i) & (1 << 21) - 1) / size)
    hashes = hash_words(words)
    cells = np.zeros((len(features), REPEAT_CELLS), bool)
    cells[passage, (hashes % np.uint64(REPEAT_CELLS)).astype(np.int64)] = True
    mean = size / number
    features[rows, -5] = 1 - cells[rows].sum(1) / number
    features[rows, -4] = np.log1p(mean) / 3
    features[rows, -3] = np.sqrt(np.maximum(0, np.add.reduceat(lengths ** 2, heads) / number - mean ** 2)) / 10
    features[rows, -2] = np.log1p(number) / 4
    features[rows, -1] = np.log1p(np.maximum.reduceat(lengths, heads)) / 5
    return features, passages


def _forward(p: dict[str, np.ndarray], x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of documents and the steps before, for ``x`` as from `encode_passages`."""
    starts = np.cumsum(passages) - passages
    doc = np.repeat(np.arange(len(passages)), passages)
    h = np.tanh((x - p["mean"]) / p["scale"] @ p["encode"] + p["shift"])
    t, g = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-(h @ p["gate"])))
    e = (t * g) @ p["attend"]
    e = np.exp(e - np.maximum.reduceat(e, starts)[doc])
    a = e / np.add.reduceat(e, starts)[doc]
    z = np.add.reduceat(a[:, None] * h, starts)
    s = 1 / (1 + np.exp(-np.clip(z @ p["score"] + p["bias"], -30, 30)))
    return {"doc": doc, "h": h, "t": t, "g": g, "a": a, "z": z, "s": s}


def fit(x: np.ndarray, passages: np.ndarray, truth: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Train with Adam on document labels. Both classes weigh the same. With no
    rows or one class, all scores are that class's share."""
    rng = np.random.default_rng(seed)
    n = x.shape[1]
    p = {"mean": x.mean(0) if len(x) else np.zeros(n), "scale": (x.std(0) if len(x) else np.ones(n)) + 1e-3,
         "encode": rng.normal(0, n ** -0.5, (n, HIDDEN)), "shift": np.zeros(HIDDEN),
         "look": rng.normal(0, 0.25, (HIDDEN, HIDDEN)), "gate": rng.normal(0, 0.25, (HIDDEN, HIDDEN)),
         "attend": rng.normal(0, 0.25, HIDDEN), "score": np.zeros(HIDDEN), "bias": np.zeros(1)}
    share = float(truth.mean()) if len(truth) else 0.0
    if share in (0.0, 1.0):
        return p | {"bias": np.array([30.0 if share else -30.0])}
    learned = [k for k in p if k not in ("mean", "scale")]
    moments = {k: (np.zeros_like(p[k]), np.zeros_like(p[k])) for k in learned}
    starts, step = np.cumsum(passages) - passages, 0
    balance = np.where(truth > 0, 0.5 / share, 0.5 / (1 - share))
    for epoch in range(EPOCHS):
        order = rng.permutation(len(passages))
        for low in range(0, len(order), 128):
            rows = order[low:low + 128]
            take = np.concatenate([np.arange(starts[r], starts[r] + passages[r]) for r in rows])
            f = _forward(p, x[take], passages[rows])
            doc, h, t, g, a = (f[k] for k in ("doc", "h", "t", "g", "a"))
            error = (f["s"] - truth[rows]) * balance[rows] / len(rows)
            dz = error[:, None] * p["score"]
            da = (dz[doc] * h).sum(1)
            mean = np.bincount(doc, a * da, minlength=len(rows))
            de = a * (da - mean[doc])
            dt, dg = de[:, None] * p["attend"] * g * (1 - t * t), de[:, None] * p["attend"] * t * g * (1 - g)
            dh = (a[:, None] * dz[doc] + dt @ p["look"].T + dg @ p["gate"].T) * (1 - h * h)
            grads = {"encode": ((x[take] - p["mean"]) / p["scale"]).T @ dh, "shift": dh.sum(0), "look": h.T @ dt,
                     "gate": h.T @ dg, "attend": (t * g).T @ de, "score": f["z"].T @ error, "bias": error.sum(keepdims=True)}
            step += 1
            rate = 0.01 * (1 - epoch / EPOCHS)
            for k in learned:
                m, v = moments[k]
                m += 0.1 * (grads[k] - m)
                v += 0.001 * (grads[k] ** 2 - v)
                p[k] = p[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return p


def quality_scores(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely of good quality) and
    ``passages`` to ``docs``.

    The model is fitted on at most ``per_class`` labelled texts of each class
    and sees only the text. Whole texts are scored. Null and empty texts count
    as one empty passage. Without labels all scores are near 0.
    """
    sample = labelled_sample(docs, labels, "quality", per_class).select("doc_id", "text", "label").toArrow()
    sample = sample.combine_chunks().sort_by("doc_id")
    parts = [encode_passages(part) for _, _, part in text_blocks(sample.column("text").combine_chunks())]
    x = np.concatenate([np.zeros((0, FEATURES), np.float32), *[f for f, _ in parts]])
    model = fit(x, np.concatenate([np.zeros(0, np.int64), *[n for _, n in parts]]),
                np.array(sample.column("label").to_pylist(), np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, numbers = [np.zeros(0)], [np.zeros(0, np.int64)]
            for _, _, texts in text_blocks(batch.column("text")):
                x, passages = encode_passages(texts)
                scores.append(_forward(model, x, passages)["s"])
                numbers.append(passages)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores)), pa.array(np.concatenate(numbers))],
                names=[*batch.schema.names, "score", "passages"])

    rows = docs.drop("score", "passages")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{schema}, score double, passages long")
