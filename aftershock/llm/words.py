"""Words of whole Arrow text columns and their 64-bit hashes, without a Python
loop over words.

A word is a run of bytes that are not separators. Texts are UTF-8, so a
separator set of ASCII bytes never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)
BLOCK_BYTES = 4 << 20


class Words(NamedTuple):
    """Words of several texts: byte spans in ``data``, and where each text's
    words begin in those arrays (one entry more than there are texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, pa.Array]]:
    """Consecutive slices of a text column of about ``limit`` bytes each, with
    their row range. A longer single text comes alone. Null becomes empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, column.slice(low, high - low)
        low = high


def split_words(column: pa.Array, separators: tuple[int, ...] = SPACES) -> Words:
    """Find the words of every text of a large-string column without nulls."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so close inputs get unrelated outputs."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_words(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, ASCII letters in lower case if asked."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    lengths = words.ends - words.starts
    powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    letters = words.data[np.repeat(words.starts, lengths) + place]
    return mix(np.add.reduceat(values[letters] * powers[place], begins) + lengths.astype(np.uint64))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, by its first word.
    Runs may reach over the end of a text; callers leave those out."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total, covered, power = np.zeros(len(hashes) - size + 1, np.uint64), 0, hashes
    width = 1
    while covered < size:
        if size & width:
            total = total * np.uint64(0xD6E8FEB86659FD93) + power[covered:covered + len(total)]
            covered += width
        if covered < size:
            power = mix(power[:-width] * np.uint64(0xA0761D6478BD642F) + power[width:])
            width *= 2
    return mix(total)
