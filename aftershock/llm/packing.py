"""Packing tokenised documents into fixed windows by minimum bin slack.

Documents longer than a window fill whole windows first. What is left of each
document is a piece shorter than a window, and those pieces are combined so
that every window is as full as possible: a subset-sum over a bitset finds the
combination closest to capacity, and walking the bitsets back gives the pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from aftershock.llm.words import text_blocks

WINDOW = 2048
GROUP_TOKENS = 4_000_000
LONG_RUN = 100_000  # characters of white space in a row
# How byte-level BPE splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class TextTokenizer:
    """Token ids of whole texts from a byte-level BPE tokenizer.

    Most texts go through a faster encoder over the same vocabulary. Texts with
    letters beyond Latin-1, where the two libraries' Unicode tables could
    differ, texts that spell out a special token, and texts with very long runs of
    white space, on which the faster encoder gives up, go to the tokenizer itself.
    """

    def __init__(self, model: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        others = [b for b in range(256) if b not in printable]
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"] for t in json.loads(model)["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, token)): rank
                 for token, rank in self.tokenizer.get_vocab(with_added_tokens=True).items() if token not in special}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> np.ndarray:
        try:
            text.encode("latin-1")
            plain = not self.special(text) and (
                len(text) < LONG_RUN or max(map(len, re.findall(r"\s+", text)), default=0) < LONG_RUN)
        except UnicodeEncodeError:
            plain = False
        ids = self.fast(text) if plain else self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32)


def fill_window(counts: dict[int, int], present: int, capacity: int) -> list[int]:
    """Lengths from the multiset ``counts`` whose sum comes closest to
    ``capacity`` without passing it, the longest that fits always among them.

    Bit ``s`` of a bitset says that sum ``s`` can be reached. Each length is
    added in powers of two of its count, and the bitset before each addition
    is kept, so the counts used are found by walking back. ``present`` has bit
    ``x`` set for each length ``x`` in ``counts``.
    """
    first = _longest(present, capacity)
    if not first:
        return []
    goal, reach, steps = capacity - first, 1, []
    limit = (1 << (goal + 1)) - 1
    length = goal
    while (length := _longest(present, length)) and not reach >> goal & 1:
        left = min(counts[length] - (length == first), goal // length)
        part = 1
        while left > 0 and not reach >> goal & 1:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= reach << (length * part) & limit
            left -= part
            part *= 2
        length -= 1
    best, used = reach.bit_length() - 1, [first]
    for length, part, before in reversed(steps):
        if not before >> best & 1:
            used += [length] * part
            best -= length * part
    return used


def _longest(present: int, limit: int) -> int:
    """The largest length in the bitset that is not above ``limit``, or 0."""
    return max(0, (present & (1 << (limit + 1)) - 1).bit_length() - 1)


def pack(lengths: np.ndarray, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of these token counts: yields (document, start, length,
    sequence, offset) for each piece.

    When no combination fills a window, the next piece is cut to fill it and
    its rest goes back among the others. So only the very last tokens can leave
    a window part empty; they become sequences of power-of-two lengths, which
    need no padding.
    """
    sequence = 0
    pool: dict[int, list[tuple[int, int]]] = {}
    for doc, total in enumerate(lengths.tolist()):
        for start in range(0, total - window + 1, window):
            yield doc, start, window, sequence, 0
            sequence += 1
        if total % window:
            pool.setdefault(total % window, []).append((doc, total - total % window))
    counts = {length: len(items) for length, items in pool.items()}
    present = sum(1 << length for length in counts)

    def take(length: int) -> tuple[int, int]:
        nonlocal present
        item = pool[length].pop()
        counts[length] -= 1
        if not counts[length]:
            del counts[length], pool[length]
            present ^= 1 << length
        return item

    while counts:
        chosen = fill_window(counts, present, window)
        pieces = [(*take(length), length) for length in chosen]
        slack = window - sum(chosen)
        if slack and counts:
            length = _longest(present, window)  # longer than the slack, or it would have been chosen
            doc, start = take(length)
            pieces.append((doc, start, slack))
            pool.setdefault(length - slack, []).append((doc, start + slack))
            counts[length - slack] = counts.get(length - slack, 0) + 1
            present |= 1 << (length - slack)
            slack = 0
        if not slack:
            offset = 0
            for doc, start, length in pieces:
                yield doc, start, length, sequence, offset
                offset += length
            sequence += 1
            continue
        size, offset = 1 << ((window - slack).bit_length() - 1), 0
        left = window - slack
        for doc, start, length in pieces:
            while length:
                part = min(length, size - offset)
                yield doc, start, part, sequence, offset
                start, length, offset, left = start + part, length - part, offset + part, left - part
                if offset == size:
                    sequence, offset = sequence + 1, 0
                    size = 1 << (left.bit_length() - 1) if left else 0


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The tokenizer's JSON text, by default byte_bpe_50k.json of the folder
    that the environment variable TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 1,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into windows.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. Each document
    gets ``end_id`` after its last token. Returns one row per piece:
    ``doc_id, start, length, token_ids`` (little-endian unsigned 32-bit),
    ``doc_tokens, sequence_id, offset``.

    A task packs its rows in groups of about ``group_tokens`` tokens, so it
    holds a bounded number of tokens, moves no text and needs no shuffle; a
    longer single document is a group of its own. A null or empty text is just
    ``end_id``. Repeated rows are packed each. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextTokenizer(tokenizer).encode
        context = TaskContext.get()
        base = (context.partitionId() if context else 0) << 40
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal base, held
            lengths = np.array([len(x) for x in ids], np.int64)
            rows = list(pack(lengths, window))
            if rows:
                doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*rows))
                for low in range(0, len(rows), 10_000):
                    part = slice(low, low + 10_000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([names[d] for d in doc[part].tolist()], pa.int64()), pa.array(start[part]), pa.array(length[part]),
                        pa.array([ids[d][s:s + n].tobytes() for d, s, n, *_ in rows[part]], pa.binary()),
                        pa.array(lengths[doc[part]]), pa.array(sequence[part] + base), pa.array(offset[part])],
                        names=["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
                base += int(sequence.max()) + 1
            ids.clear(), names.clear()
            held = 0

        end = np.array([end_id], np.uint32)
        for batch in batches:
            for low, high, texts in text_blocks(batch.column("text")):
                for name, text in zip(batch.column("doc_id").slice(low, high - low).to_pylist(), texts.to_pylist()):
                    names.append(name)
                    ids.append(np.append(encode(text), end))
                    held += len(ids[-1])
                    if held >= group_tokens:
                        yield from packed()
        yield from packed()

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, PIECES)
