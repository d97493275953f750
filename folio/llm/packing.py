"""Packing of documents into training sequences of several permitted lengths.

Every partition of the documents is packed by itself, so packing is as
parallel as the input and no task holds more than one partition.  Within it,
pieces are placed from the longest to the shortest into the open sequence that
they fill best.  When none has room, a sequence opens with the length that
costs least per word it can expect to hold, and in the end every sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm import wordarrays
from folio.llm.text import byte_count

#: Permitted sequence lengths in words.
LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Text bytes packed together; larger groups fill sequences better and need more memory.
GROUP_BYTES = 16 << 20

SCHEMA = (
    "sequence_id long, length int, n_words int, "
    "pieces array<struct<doc_id: long, piece: int, n_words: int, text: string>>"
)


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, its words, and attention, which grows with the square."""
    return 32 + length + length * length / 32768


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Sequences as (length, indices into ``sizes``); no size may exceed the largest length."""
    lengths = sorted(lengths)
    left = int(sum(sizes))
    rooms: list[int] = []  # distinct amounts of room among open sequences, in order
    having: dict[int, list[int]] = {}  # room -> sequences with that much
    sequences: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            sequence = having[room].pop()
            if not having[room]:
                del having[room], rooms[at]
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: sequence_cost(n) / max(1, min(n, left)))
            sequence = len(sequences)
            sequences.append([])
        sequences[sequence].append(i)
        left -= size
        room -= size
        if room not in having:
            having[room] = []
            insort(rooms, room)
        having[room].append(sequence)
    filled = (sum(sizes[i] for i in s) for s in sequences)
    return [(next(n for n in lengths if n >= words), s) for words, s in zip(filled, sequences, strict=True)]


def cut(column: pa.Array, most: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Texts cut before every ``most``-th word: per piece its text's index, its words and its bytes.

    The pieces of a text joined in order are the text.  A text without words is one piece.
    """
    t = wordarrays.texts(column)
    w = wordarrays.words(t)
    counts = np.bincount(w.text, minlength=len(column))
    pieces = np.maximum(1, -(-counts // most))
    text = np.repeat(np.arange(len(column)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    before = (np.cumsum(counts) - counts)[text] + number * most
    begin = np.where(number == 0, t.offsets[:-1][text], w.start[np.minimum(before, len(w.start) - 1)] if len(w.start) else 0)
    end = np.where(number == pieces[text] - 1, t.offsets[1:][text], np.append(begin[1:], len(t.raw)))
    raw = t.raw.tobytes()
    return text, np.minimum(most, counts[text] - number * most), [raw[b:e] for b, e in zip(begin, end, strict=True)]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per training sequence with the document pieces that fill it.

    ``docs`` has ``doc_id`` and ``text``; other columns are not used.
    Documents longer than the largest length are cut into pieces of that many
    words; joined by ``piece`` they are the text again.  Every row is packed
    once, repeated rows too.  Null and blank texts are pieces without words.
    """
    longest = max(lengths)
    groups = max(1, -(-(docs.agg(F.sum(byte_count("text"))).first()[0] or 0) // group_bytes))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, numbers, sizes, texts = [], [], [], []
        for batch in batches:
            text, n, pieces = cut(batch.column("text"), longest)
            doc = batch.column("doc_id").to_pylist()
            ids += [doc[i] for i in text]
            first = np.searchsorted(text, text)
            numbers += (np.arange(len(text)) - first).tolist()
            sizes += n.tolist()
            texts += pieces
        base = TaskContext.get().partitionId() << 32
        rows = []
        for k, (length, members) in enumerate(pack(sizes, lengths)):
            pieces = [{"doc_id": ids[i], "piece": numbers[i], "n_words": sizes[i], "text": texts[i].decode()} for i in members]
            rows.append({"sequence_id": base + k, "length": length, "n_words": sum(sizes[i] for i in members), "pieces": pieces})
            if len(rows) == 500:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    piece = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("n_words", pa.int32()), ("text", pa.string())])
    schema = pa.schema(
        [("sequence_id", pa.int64()), ("length", pa.int32()), ("n_words", pa.int32()), ("pieces", pa.list_(piece))]
    )
    return docs.select(F.col("doc_id").cast("long"), "text").repartition(groups).mapInArrow(fill, SCHEMA)
