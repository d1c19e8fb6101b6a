"""SentencePiece token ids of whole texts, and texts back from ids.

SentencePiece writes each space as a marker and then segments the text. Where no
piece of the vocabulary holds a marker behind another character, no piece can
reach from one marked word into the next, so a text's ids are the ids of its
marked words in a row. Each distinct marked word is segmented once and kept in a
table; every occurrence takes its ids from there by position. Ids become text in
the same way, by distinct runs of ids.

Each task has its own table. Sharing one between tasks would mean moving every
occurrence of every word, which costs far more than segmenting a word again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aftershock.llm.words import text_blocks

MARKER = "▁"  # stands for a space in pieces
TABLE_BYTES = 64 << 20


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default piece_bpe_32k.model of the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def load_processor(model: bytes):
    """The model's processor. Raises ValueError when words cannot be segmented
    apart: pieces reach over markers, or texts are normalised beyond writing
    spaces as markers."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or MARKER not in pieces:
        raise ValueError("this model has pieces that reach from one word into the next")
    sample = "  Aﬁ \t　é "
    if processor.normalize(sample) != MARKER + sample.replace(" ", MARKER):
        raise ValueError("this model changes texts before it segments them")
    return processor


class ValueTable:
    """Results of a function of byte strings, each computed once and joined to
    their occurrences by position. It starts anew when its keys and results fill
    ``limit`` bytes, which changes no result.

    ``compute`` takes distinct strings and returns their results one after
    another in an array, and the length of each.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = TABLE_BYTES):
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self.place: dict[bytes, int] = {}
        self.flat, self.begins, self.held = None, np.zeros(1, np.int64), 0

    def join(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The results for the strings between consecutive ``edges`` of ``data``,
        one after another, and where each begins (with the end as last entry)."""
        column = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
        coded = column.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.held > self.limit:
            self._clear()
        missing = [key for key in distinct if key not in self.place]
        if missing:
            values, sizes = self.compute(missing)
            self.place.update(zip(missing, range(len(self.place), len(self.place) + len(missing))))
            self.flat = values if self.flat is None else np.concatenate([self.flat, values])
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes)])
            self.held += sum(map(len, missing)) + 100 * len(missing) + values.nbytes
        places = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        counts = self.begins[places + 1] - self.begins[places]
        begins = np.concatenate([[0], np.cumsum(counts)])
        return self.flat[np.repeat(self.begins[places] - begins[:-1], counts) + np.arange(begins[-1])], begins


def _raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large string or binary column and where each value begins in them."""
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[edges[0]:edges[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, edges - edges[0]


def _values(flat: np.ndarray, edges: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A column of the slices of ``flat`` between consecutive ``edges``."""
    return pa.Array.from_buffers(kind, len(edges) - 1, [
        None, pa.py_buffer((edges * flat.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(flat))])


class TextEncoder:
    """Ids of the texts of an Arrow column through a table of marked words."""

    def __init__(self, model: bytes):
        self.processor = load_processor(model)
        self.lone = [self.processor.piece_to_id(MARKER)]
        self.table = ValueTable(self._segment)

    def _segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that begin with a space. The processor puts that first
        space before a text itself, but not before an empty one."""
        ids = self.processor.encode([word[1:].decode() for word in words], num_threads=1)
        ids = [found if len(word) > 1 else self.lone for word, found in zip(words, ids)]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids))

    def encode(self, texts: pa.Array, ends: bool = True) -> pa.Array:
        """Little-endian unsigned 32-bit ids of each text, between the begin and end ids if asked."""
        texts = pc.replace_substring(texts, MARKER, " ")
        none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, space))
        data, edges = _raw(texts)
        space = data == 32
        opens = space.copy()  # a marked word begins at the first space of a run, or with its text
        opens[1:] &= ~space[:-1]
        opens[edges[:-1][np.diff(edges) > 0]] = True
        starts = np.append(np.flatnonzero(opens), len(data))
        flat, begins = self.table.join(data, starts) if len(data) else (np.zeros(0, "<u4"), np.zeros(1, np.int64))
        bounds = begins[np.searchsorted(starts, edges)]
        if ends:
            places = np.column_stack([bounds[:-1], bounds[1:]]).ravel()
            flat = np.insert(flat, places, np.tile(np.array([self.processor.bos_id(), self.processor.eos_id()], "<u4"), len(texts)))
            bounds = bounds + 2 * np.arange(len(bounds))
        return _values(flat, bounds, pa.large_binary())


class TextDecoder:
    """Texts of id sequences through a table of runs that begin with a marker."""

    def __init__(self, model: bytes):
        self.processor = load_processor(model)
        pieces = range(self.processor.get_piece_size())
        self.marked = np.array([self.processor.id_to_piece(i).startswith(MARKER) for i in pieces])
        self.silent = np.array([self.processor.is_control(i) for i in pieces])
        self.table = ValueTable(self._join)

    def _join(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Text of each run of ids. The processor drops the first space of a text;
        within a text it stays."""
        ids = np.frombuffer(b"".join(runs), "<u4").tolist()
        ends = np.cumsum([len(run) // 4 for run in runs]).tolist()
        ids = [ids[low:high] for low, high in zip([0, *ends], ends)]
        texts = [" " + text if self.marked[run[0]] else text for run, text in zip(ids, self.processor.decode(ids))]
        data, edges = _raw(pa.array(texts, pa.large_string()))
        return data, np.diff(edges)

    def decode(self, sequences: pa.Array) -> pa.Array:
        """The text of each sequence of little-endian unsigned 32-bit ids."""
        data, edges = _raw(sequences)
        ids, edges = data.view("<u4"), edges // 4
        spoken = ~self.silent[ids]
        edges = np.concatenate([[0], np.cumsum(spoken)])[edges]
        ids = ids[spoken]
        opens = self.marked[ids]
        firsts = edges[:-1][np.diff(edges) > 0]
        leading = opens[firsts]
        opens[firsts] = True
        starts = np.append(np.flatnonzero(opens), len(ids))
        if not len(ids):
            return pa.array([""] * len(sequences), pa.large_string())
        flat, begins = self.table.join(np.ascontiguousarray(ids).view(np.uint8), starts * 4)
        bounds = begins[np.searchsorted(starts, edges)]
        gone = bounds[np.flatnonzero(np.diff(edges) > 0)][leading]  # each text's first space
        keep = np.ones(len(flat), bool)
        keep[gone] = False
        return _values(flat[keep], np.concatenate([[0], np.cumsum(keep)])[bounds], pa.large_string())


def encode_texts(docs: DataFrame, model: bytes, ends: bool = True) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text): ``doc_id,
    token_ids`` (little-endian unsigned 32-bit), one row per row.

    ``model`` is the content of a SentencePiece model file. Ids equal those of
    its own ``encode`` without sampling. Null texts count as empty; an empty text
    is just the begin and end ids, or nothing with ``ends=False``. Repeated rows
    are encoded each, and an empty table gives no rows. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(model)
        for batch in batches:
            for low, high, texts in text_blocks(batch.column("text")):
                ids = encoder.encode(texts, ends).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), ids], names=["doc_id", "token_ids"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, token_ids binary")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``encoded`` (doc_id, token_ids) with their ``text``, as the
    model's own ``decode`` gives it. Null ids count as none and give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(model)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                ids = part.column("token_ids").cast(pa.large_binary()).fill_null(b"")
                yield pa.RecordBatch.from_arrays([*part.columns, decoder.decode(ids).cast(pa.string())],
                                                 names=["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids binary, text string")
