"""Words of a whole Arrow column of texts as numpy arrays.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Work is done on the column's UTF-8 buffer, so there
is no Python object per text or word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: An odd number and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed at a time.
CHUNK = 1 << 20
#: Bytes of text turned into arrays at a time; the arrays take many times as much memory.
PIECE = 4 << 20


class Texts(NamedTuple):
    raw: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # text i is raw[offsets[i] : offsets[i + 1]]


class Words(NamedTuple):
    text: np.ndarray  # which text each word is in
    start: np.ndarray  # byte offsets into Texts.raw
    end: np.ndarray


def texts(column: pa.Array) -> Texts:
    """The buffer of a string column; null texts are empty."""
    column = pa.array(column.to_pylist(), pa.large_string()) if column.type == pa.string_view() else column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(raw, bounds - bounds[0])


def pieces(batches: Iterable[pa.RecordBatch], size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``; a longer text is a batch of its own."""
    for batch in batches:
        piece = texts(batch.column("text")).offsets[1:] // size
        bounds = [0, *(np.flatnonzero(piece[1:] != piece[:-1]) + 1).tolist(), len(batch)]
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch.slice(begin, end - begin)


def words(t: Texts) -> Words:
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    inside = ~space[t.raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = t.offsets[:-1][t.offsets[:-1] < len(t.raw)]
    first[begins] = inside[begins]
    ends = t.offsets[1:][t.offsets[1:] > 0] - 1
    last[ends] = inside[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(np.searchsorted(t.offsets[1:], start, side="right"), start, end)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(t: Texts, w: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``fold_case`` reads A to Z as a to z."""
    letters = mixed(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        letters[65:91] = letters[97:123]
    hashes = np.empty(len(w.start), np.uint64)
    longest = int((w.end - w.start).max(initial=0))
    up = np.full(CHUNK + longest + 1, BASE, np.uint64)
    down = np.full(CHUNK + longest + 1, INVERSE, np.uint64)
    up[0] = down[0] = 1
    up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
    i = 0
    while i < len(hashes):
        at = w.start[i]
        j = max(i + 1, int(np.searchsorted(w.end, at + CHUNK, side="right")))
        piece = letters[t.raw[at : w.end[j - 1]]]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[: len(piece)], out=total[1:])
        start, end = w.start[i:j] - at, w.end[i:j] - at
        hashes[i:j] = (total[end] - total[start]) * down[start]
        i = j
    return mixed(hashes + (w.end - w.start).astype(np.uint64))


def sequence_hashes(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` consecutive words of one text, and the index of each run's first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = np.zeros(count, np.uint64)
    for i in range(n):
        runs = runs * np.uint64(BASE) + hashes[i : count + i]
    whole = np.flatnonzero(text[:count] == text[n - 1 :])
    return mixed(runs[whole]), whole


def joined(t: Texts, w: Words, stays: np.ndarray) -> pa.Array:
    """Every text with only the words marked in ``stays``, joined by single spaces."""
    text, start, end = w.text[stays], w.start[stays], w.end[stays]
    more = np.zeros(len(text), bool)
    more[:-1] = text[1:] == text[:-1]
    edges = np.zeros(len(t.raw) + 1, np.int8)
    edges[start] += 1
    edges[end] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    inside[end[more]] = True
    raw = t.raw.copy()
    raw[end[more]] = ord(" ")
    n = len(t.offsets) - 1
    offsets = np.zeros(n + 1, np.int64)
    offsets[1:] = np.cumsum(np.bincount(text, end - start + more, n))
    return pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])])
