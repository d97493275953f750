"""Passages that repeat the same words over and over, found in every text and cut to one round.

Every stretch of 1, 2, 4, ... words gets a name, so that equal stretches of a
text share one; the names of one length are pairs of names of half the length.
Where a stretch occurs again so soon that both occurrences lie within twice its
length, the distance is a candidate period.  Consecutive words with the same
distance form one progression, which extends to the whole run.  Stretches that
occur once in their text are dropped, so ordinary prose ends after a few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm import wordarrays

#: A run repeats its period at least so often, and has at least so many words.
ROUNDS = 3
LEAST = 24
SCHEMA = "doc_id long, text string, n_words long, runs array<struct<start: long, length: long, period: long>>"


def named(keys: np.ndarray) -> np.ndarray:
    """A small number for every distinct key."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def progressions(at: np.ndarray, period: np.ndarray, length: int) -> np.ndarray:
    """Start, length and period of the runs whose words ``at`` see their next ``length`` words again after ``period``."""
    order = np.argsort(at)
    at, period = at[order], period[order]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (at[1:] != at[:-1] + 1) | (period[1:] != period[:-1])
    first, last = np.flatnonzero(new)[:-1], np.flatnonzero(new)[1:] - 1
    return np.stack([at[first], at[last] - at[first] + period[first] + length, period[first]])


def periodic_runs(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of all maximal runs, ordered by start and period.

    ``hashes`` stand for the words of several texts in a row, ``text`` says
    which text each is in.  Words count as equal when their 64-bit hashes are.
    """
    n = len(hashes)
    at, names = np.arange(n), named(hashes ^ wordarrays.mixed(text.astype(np.uint64) + np.uint64(1)))
    found, length = [np.zeros((3, 0), np.int64)], 1
    while len(at):
        order = np.argsort(names[at], kind="stable")
        place = at[order]
        again = names[place[1:]] == names[place[:-1]]
        gap = place[1:] - place[:-1]
        # Each period belongs to one length: the smallest power of two that is not below it.
        near = again & (gap <= length) & (2 * gap > length)
        found.append(progressions(place[:-1][near], gap[near], length))
        repeated = np.zeros(n + length, bool)
        repeated[place[1:][again]] = repeated[place[:-1][again]] = True
        at = np.flatnonzero(repeated[:n] & repeated[length:])
        pairs = names[at] * (n + 1) + names[at + length]
        names = np.full(n, -1)
        names[at] = named(pairs)
        length *= 2
    start, size, period = np.concatenate(found, axis=1)
    whole = (size >= LEAST) & (size >= ROUNDS * period)
    order = np.lexsort((period[whole], start[whole]))
    return np.stack([start, size, period])[:, whole][:, order]


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in wordarrays.pieces(batches):
        t = wordarrays.texts(batch.column("text"))
        w = wordarrays.words(t)
        start, length, period = periodic_runs(wordarrays.word_hashes(t, w), w.text)
        covered = np.zeros(len(w.text) + 1, np.int64)
        np.add.at(covered, start + period, 1)
        np.add.at(covered, start + length, -1)
        first = np.searchsorted(w.text, np.arange(len(batch) + 1))
        owner = w.text[start]
        runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - first[owner], length, period)], ["start", "length", "period"])
        columns = {
            "doc_id": batch.column("doc_id"),
            "text": wordarrays.joined(t, w, np.cumsum(covered)[:-1] == 0).cast(pa.string()),
            "n_words": np.diff(first),
            "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32()), runs),
        }
        yield pa.RecordBatch.from_pydict(columns)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``runs`` for every row of ``docs`` (``doc_id``, ``text``).

    A run is a stretch of at least 24 words in which words ``period`` apart
    are equal, at least three periods long, that no neighbouring word extends.
    It is given by its first word, counted from 0, its length in words and its
    smallest period.  ``text`` keeps the first period of every run and all
    words outside of runs, joined by single spaces.  Null, empty and blank
    texts have no words and become empty.  Rows are handled one by one, so
    repeated rows and keys, null keys and extra columns make no difference.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, SCHEMA)
