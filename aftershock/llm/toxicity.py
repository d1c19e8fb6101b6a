"""Toxicity scores from a small convolutional text classifier.

Words are hashed into buckets with learned embeddings. Filters of several
widths slide over the whole text, the strongest response of each filter is
kept, and a logistic layer turns those into a score. The network learns from
all labelled documents: they are dealt into shards, each shard trains a copy of
the network in its own task, and the copies are averaged after every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftershock.llm.labelled import held_out, labelled_ids
from aftershock.llm.words import hash_words, split_words, text_blocks
from aftershock.session import persist_table

BUCKETS = 1 << 19
WIDTHS = (1, 2, 3)
FILTERS = 6
SIZE = 8
ROUNDS = 4
EPOCHS = 3
SHARD_DOCS = 2048
MARKS = 1 << 24
LEAST_DOCS = 3
# Words are letters and digits: everything else in ASCII separates them.
NOT_LETTERS = tuple(b for b in range(128) if not chr(b).isalnum())


class ConvModel(NamedTuple):
    """``embeddings`` has a row for each hash bucket, after a row of zeros that
    stands for the end of a text; rare buckets are zeros too. ``filters`` has a
    (width, size, filters) array for each width."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    shifts: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row of each word's embedding, and where each text's words begin."""
    words = split_words(texts, NOT_LETTERS)
    return (hash_words(words, fold_case=True) & np.uint64(BUCKETS - 1)).astype(np.int32) + 1, words.first


def _padded(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's codes followed by as many zeros as the widest filter has
    words, so that no filter reaches from one text into the next."""
    pad = max(WIDTHS)
    counts = np.diff(first)
    starts = first[:-1] + np.arange(len(counts)) * pad
    out = np.zeros(len(codes) + pad * len(counts), np.int32)
    out[np.arange(len(codes)) + np.repeat(np.arange(len(counts)) * pad, counts)] = codes
    return out, starts


def _responses(model: ConvModel, codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each width, the filters' responses at every word but the last two."""
    length = len(codes) - max(WIDTHS) + 1
    words = model.embeddings[codes]
    for kernel, shift in zip(model.filters, model.shifts):
        total = words[:length] @ kernel[0]
        for j in range(1, len(kernel)):
            total += words[j:j + length] @ kernel[j]
        yield np.maximum(total + shift, 0)


def score_words(model: ConvModel, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text, given as `_codes` returns them."""
    if len(first) < 2:
        return np.zeros(0)
    codes, starts = _padded(codes, first)
    pooled = np.concatenate([np.maximum.reduceat(r, starts, axis=0) for r in _responses(model, codes)], axis=1)
    return 1 / (1 + np.exp(-np.clip(pooled @ model.weights.astype(float) + model.bias[0], -30, 30)))


def _best_threshold(scores: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The score that separates the classes with the fewest errors, midway
    between neighbours; 0.5 if one class is missing. ``clean`` and ``toxic``
    count the texts with each score."""
    if not clean.sum() or not toxic.sum():
        return 0.5
    order = np.argsort(scores)
    ranked, clean, toxic = scores[order], clean[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + clean.sum() - np.concatenate([[0], np.cumsum(clean)])
    edges = np.concatenate([[0.0], (ranked[1:] + ranked[:-1]) / 2, [1.0]])
    best = np.flatnonzero(wrong == wrong.min())
    return float(np.clip(edges[best[np.argmin(abs(edges[best] - 0.5))]], 0.05, 0.95))


def first_model(rows: np.ndarray, seen: np.ndarray, toxic: np.ndarray, share: float, seed: int = 5) -> ConvModel:
    """The network before training. ``rows`` are the embeddings of words that
    ``seen`` labelled texts hold, ``toxic`` of them with label 1; ``share`` is
    that label's share of all texts.

    Embeddings start from each word's log-odds, in their first component, so
    filters soon respond to telling words. With no rows or one class the model
    gives that class's share everywhere.
    """
    rng = np.random.default_rng(seed)
    model = ConvModel(
        np.zeros((BUCKETS + 1, SIZE), np.float32),
        [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        np.full(FILTERS * len(WIDTHS), 0.3, np.float32), np.array([-1.0], np.float32))
    if share in (0.0, 1.0):
        return model._replace(weights=model.weights * 0, bias=np.array([30.0 if share else -30.0], np.float32))
    model.embeddings[rows] = rng.normal(0, 0.05, (BUCKETS + 1, SIZE))[rows]
    odds = np.log((toxic + share) / (seen - toxic + 1 - share) * (1 - share) / share)
    model.embeddings[rows, 0] = odds * np.sqrt(seen / (seen + 5))
    for kernel in model.filters:
        kernel[:, 0] = np.abs(kernel[:, 0])
    return model


def train(model: ConvModel, codes: np.ndarray, counts: np.ndarray, truth: np.ndarray, seed: int) -> ConvModel:
    """Train a copy of the network with Adam on whole texts, given as the
    embeddings' rows of all their words, one text after another, and the number
    of words of each. Gradients flow only through the words under each filter's
    strongest response."""
    rng = np.random.default_rng(seed)
    ends = np.cumsum(counts)
    values = [model.embeddings.copy(), *(k.copy() for k in model.filters), *(s.copy() for s in model.shifts), model.weights.copy(), model.bias.copy()]
    now = ConvModel(values[0], values[1:1 + len(WIDTHS)], values[1 + len(WIDTHS):-2], *values[-2:])
    known = now.embeddings.any(1)
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(counts))
        for low in range(0, len(order), 64):
            rows = order[low:low + 64]
            text, starts = _padded(np.concatenate([codes[ends[r] - counts[r]:ends[r]] for r in rows]),
                                   np.concatenate([[0], np.cumsum(counts[rows])]))
            stops = np.append(starts[1:], len(text) - max(WIDTHS) + 1)
            pooled, places = [], []
            for response in _responses(now, text):
                place = np.stack([a + response[a:b].argmax(0) if b > a else np.full(FILTERS, a) for a, b in zip(starts, stops)])
                places.append(place)
                pooled.append(np.take_along_axis(response, np.minimum(place, len(response) - 1), 0))
            pooled = np.concatenate(pooled, 1)
            error = (1 / (1 + np.exp(-np.clip(pooled @ now.weights + now.bias[0], -30, 30))) - truth[rows]) / len(rows)
            grads = [np.zeros(0), *(np.zeros_like(v) for v in values[1:])]
            grads[-2][:], grads[-1][:] = pooled.T @ error + 1e-4 * now.weights, error.sum()
            under, pushes = [], []
            back = error[:, None] * now.weights * (pooled > 0)
            for i, (width, place) in enumerate(zip(WIDTHS, places)):
                g = back[:, i * FILTERS:(i + 1) * FILTERS]
                grads[1 + len(WIDTHS) + i][:] = g.sum(0)
                for j in range(width):
                    under.append(text[place + j].ravel())
                    grads[1 + i][j] = np.einsum("rf,rfd->df", g, now.embeddings[text[place + j]])
                    pushes.append((g[..., None] * now.filters[i][j].T).reshape(-1, SIZE))
            # Only the embeddings under a filter's strongest response change in a step.
            words, group = np.unique(np.concatenate(under), return_inverse=True)
            grads[0] = np.stack([np.bincount(group, push) for push in np.concatenate(pushes).T], 1) * known[words, None]
            step += 1
            for value, grad, (mean, square), part in zip(values, grads, moments, [words] + [...] * len(values)):
                mean[part] += 0.1 * (grad - mean[part])
                square[part] += 0.001 * (grad * grad - square[part])
                value[part] -= 0.01 * (mean[part] / (1 - 0.9 ** step)) / (np.sqrt(square[part] / (1 - 0.999 ** step)) + 1e-8)
    return now


def _dense(rows: np.ndarray, model: ConvModel) -> ConvModel:
    """The network from what `_known` returns."""
    embeddings = np.zeros((BUCKETS + 1, SIZE), np.float32)
    embeddings[rows] = model.embeddings
    return model._replace(embeddings=embeddings)


def _known(model: ConvModel) -> tuple[np.ndarray, ConvModel]:
    """The rows with an embedding and the network with those only, which is what tasks are sent."""
    rows = np.flatnonzero(model.embeddings.any(1))
    return rows, model._replace(embeddings=model.embeddings[rows])


def _network(model: ConvModel) -> np.ndarray:
    """All weights but the embeddings, in rows as wide as an embedding."""
    flat = np.concatenate([x.ravel() for x in (*model.filters, *model.shifts, model.weights, model.bias)])
    return np.append(flat, np.zeros(-len(flat) % SIZE, np.float32)).reshape(-1, SIZE)


def _moved(model: ConvModel, rows: np.ndarray, change: np.ndarray) -> ConvModel:
    """``model`` after changes to rows of its embeddings and, numbered on from those, of `_network`."""
    embeddings, network = model.embeddings.copy(), _network(model)
    inner = rows <= BUCKETS
    embeddings[rows[inner]] += change[inner]
    network[rows[~inner] - BUCKETS - 1] += change[~inner]
    parts, flat = [], network.ravel()
    for like in (*model.filters, *model.shifts, model.weights, model.bias):
        parts.append(flat[:like.size].reshape(like.shape))
        flat = flat[like.size:]
    return ConvModel(embeddings, parts[:len(WIDTHS)], parts[len(WIDTHS):-2], *parts[-2:])


def _labelled_shards(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All labelled texts that are not held out, as the embeddings' rows of their
    words. One row holds about ``SHARD_DOCS`` texts (`_shards` reads it).

    Texts become numbers before they are shuffled. A bit for each hash of a
    labelled id tells which texts may be labelled; ids decide after the shuffle.
    """
    known = persist_table(labelled_ids(labels, "toxic").select(F.col("doc_id").cast("long"), F.col("label").cast("int")), "labelled")
    mark = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKS)).cast("int")
    marked = np.zeros(MARKS, np.uint8)
    marked[known.select(mark.alias("mark")).distinct().toArrow().column("mark").to_numpy()] = 1
    bits = np.packbits(marked, bitorder="little")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("mark").to_numpy()
            batch = batch.filter(pa.array((bits[marks >> 3] >> (marks & 7) & 1).astype(bool)))
            for low, high, texts in text_blocks(batch.column("text")):
                codes, first = _codes(texts)
                rest = batch.select(["shard", "doc_id", "lang"]).slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.ListArray.from_arrays(first.astype(np.int32), pa.array(codes))],
                                                 names=["shard", "doc_id", "lang", "words"])

    def pack(texts: pa.Table, ids: pa.Table) -> pa.Table:
        ids = ids.sort_by("doc_id")
        wanted, found = ids.column("doc_id").to_numpy(), texts.column("doc_id").to_numpy()
        _, rows, labelled = np.intersect1d(found, wanted, return_indices=True)
        texts = texts.take(rows)
        words = texts.column("words").combine_chunks()
        lists = [ids.column("label").take(labelled).combine_chunks(), texts.column("lang").combine_chunks(), words.value_lengths(), words.flatten()]
        number = texts.column("shard")[:1]
        return pa.table([number, *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)[:len(number)] for x in lists)],
                        names=["shard", "label", "lang", "length", "words"])

    shard = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, round(known.count() / SHARD_DOCS)))).cast("int").alias("shard")
    language = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    words = (docs.filter(~held_out(F.col("doc_id"))).select(F.col("doc_id").cast("long"), "text", language.alias("lang"), mark.alias("mark"))
             .select(shard, "*").mapInArrow(number, "shard int, doc_id long, lang string, words array<int>"))
    return persist_table(words.groupBy("shard").cogroup(known.select(shard, "*").groupBy("shard")).applyInArrow(
        pack, "shard int, label array<int>, lang array<string>, length array<int>, words array<int>"), "labelled-words")


class Shard(NamedTuple):
    number: int
    label: np.ndarray
    lang: pa.Array
    length: np.ndarray
    words: np.ndarray


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for i in range(len(batch)):
            number, label, lang, length, words = (batch.column(c)[i] for c in ("shard", "label", "lang", "length", "words"))
            yield Shard(number.as_py(), label.values.to_numpy(), lang.values, length.values.to_numpy(), words.values.to_numpy())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label every word occurs. Row 0 counts the texts."""
    for shard in _shards(batches):
        texts = np.repeat(np.arange(len(shard.length)), shard.length)
        pairs = np.unique(np.append(shard.words.astype(np.int64) * len(shard.length) + texts, np.arange(len(shard.length))))
        rows, group = np.unique(pairs // len(shard.length), return_inverse=True)
        toxic = np.bincount(group, shard.label[pairs % len(shard.length)]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), pa.array(np.bincount(group)), pa.array(toxic)], names=["row", "seen", "toxic"])


def _training_round(model: ConvModel, shards: DataFrame) -> ConvModel:
    """Train a copy of the network on each shard and average them."""
    sent = _known(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _dense(*sent)
        for shard in _shards(batches):
            known, codes = np.unique(np.append(shard.words, 0), return_inverse=True)
            before = model._replace(embeddings=model.embeddings[known])
            after = train(before, codes[:-1].astype(np.int32), shard.length, shard.label.astype(np.float32), shard.number)
            change = after.embeddings - before.embeddings
            touched = np.flatnonzero(change.any(1))
            network = _network(after) - _network(before)
            change = np.concatenate([change[touched], network]).astype(np.float32)
            places = np.concatenate([known[touched], BUCKETS + 1 + np.arange(len(network))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.full(len(places), len(shard.length), np.int64)), *map(pa.array, change.T.copy())],
                                             names=["place", "docs", *columns])

    columns = [f"c{i}" for i in range(SIZE)]
    changes = shards.mapInArrow(learn, "place int, docs long, " + ", ".join(f"{c} float" for c in columns))
    mean = changes.groupBy("place").agg(*[(F.sum(F.col(c) * F.col("docs")) / F.sum("docs")).cast("float").alias(c) for c in columns]).toArrow()
    return _moved(model, mean.column("place").to_numpy(), np.stack([mean.column(c).to_numpy() for c in columns], 1))


def _thresholds(model: ConvModel, shards: DataFrame) -> dict[str, float]:
    """From which score on a language's documents are rejected, for languages with 20 labelled texts or more."""
    sent = _known(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _dense(*sent)
        for shard in _shards(batches):
            first = np.concatenate([[0], np.cumsum(shard.length)])
            scores = [score_words(model, shard.words[first[i]:first[min(i + 256, len(first) - 1)]], first[i:i + 257] - first[i])
                      for i in range(0, len(shard.length), 256)]
            yield pa.RecordBatch.from_arrays([shard.lang, pa.array(shard.label), pa.array(np.round(np.concatenate(scores), 3))], names=["lang", "label", "score"])

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": rows.lang[:1], "threshold": _best_threshold(*(rows[c].to_numpy() for c in ("score", "clean", "toxic")))})

    counts = persist_table(shards.mapInArrow(score, "lang string, label int, score double")
                           .groupBy("lang", "score").agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")), "toxicity-scores")
    common = counts.groupBy("lang").agg(F.sum(F.col("clean") + F.col("toxic")).alias("_n")).filter("_n >= 20").select("lang")
    return dict(counts.join(common, "lang").groupBy("lang").applyInPandas(best, "lang string, threshold double").toPandas().itertuples(index=False))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[ConvModel, dict[str, float]]:
    """The network and each language's threshold, from all labelled texts that are not held out."""
    shards = _labelled_shards(docs, labels)
    counts = (shards.mapInArrow(_count_words, "row int, seen long, toxic long").groupBy("row").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
              .filter((F.col("seen") >= LEAST_DOCS) | (F.col("row") == 0)).toArrow().sort_by("row"))
    rows, seen, toxic = (counts.column(c).to_numpy() for c in ("row", "seen", "toxic"))
    share = float(toxic[0] / seen[0]) if len(rows) else 0.0
    model = first_model(rows[1:], seen[1:], toxic[1:], share)
    if share in (0.0, 1.0):
        return model, {}
    for _ in range(ROUNDS):
        model = _training_round(model, shards)
    return model, _thresholds(model, shards)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``rejected`` to ``docs``.

    The model is fitted on all labelled texts and sees nothing but words.
    ``rejected`` compares the score with a threshold chosen for the row's
    language, 0.5 where under 20 texts of it are labelled. Null and empty texts
    get the score of a text without known words. Without labels all scores are
    near 0.
    """
    model, thresholds = fit(docs, labels)
    sent = _known(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _dense(*sent)
        for batch in batches:
            scores = [score_words(model, *_codes(texts)) for _, _, texts in text_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores or [np.zeros(0)]).astype(np.float64))],
                names=[*batch.schema.names, "score"])

    rows = docs.drop("score", "rejected")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    limit = F.lit(0.5)
    for language, threshold in sorted(thresholds.items()):
        limit = F.when(F.coalesce("lang", F.lit("")) == language, threshold).otherwise(limit)
    return (rows.mapInArrow(run, f"{schema}, score double")
            .withColumn("rejected", F.col("score") >= (limit if "lang" in docs.columns else F.lit(0.5))))
