"""Document quality from statistics of the text.

A boosted-tree model learns from labelled documents which statistics (letter
case, symbols, repetition, word lengths) mark text worth keeping, and scores
whole texts inside the tasks that read them.  Language, source and keys are
never inputs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm import boosting, wordarrays

#: At most this many labelled documents are used for training, picked by hash.
TRAINING_ROWS = 20_000


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text; texts without words have zeros, apart from their length."""
    t = wordarrays.texts(column)
    w = wordarrays.words(t)
    n = len(column)
    size = np.diff(t.offsets)
    filled = np.flatnonzero(size)

    def share(flags: np.ndarray) -> np.ndarray:
        out = np.zeros(n)
        if len(filled):
            out[filled] = np.add.reduceat(flags, t.offsets[filled], dtype=np.int64) / size[filled]
        return out

    def kind(*codes: int) -> np.ndarray:
        member = np.zeros(256, np.uint8)
        member[list(codes)] = 1
        return member[t.raw]

    symbols = [c for c in range(33, 127) if not chr(c).isalnum()]
    doubled = kind(*symbols)
    doubled[1:] &= t.raw[1:] == t.raw[:-1]
    count = np.bincount(w.text, minlength=n)
    per_word = np.maximum(1, count)
    length = w.end - w.start
    mean = np.bincount(w.text, length, n) / per_word
    spread = np.sqrt(np.maximum(0, np.bincount(w.text, length.astype(float) ** 2, n) / per_word - mean**2))
    hashes = wordarrays.word_hashes(t, w, fold_case=True)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (w.text[1:] == w.text[:-1])
    keys = np.sort(wordarrays.mixed(hashes ^ wordarrays.mixed(w.text.astype(np.uint64))) >> np.uint64(24) | (w.text.astype(np.uint64) << np.uint64(40)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n)
    symbol_end = np.isin(t.raw[w.end - 1], [c for c in symbols if chr(c) not in ".,;:?'\")"]) if len(w.end) else np.zeros(0, bool)
    return np.stack(
        [
            np.log1p(size),
            np.log1p(count),
            share(kind(*range(65, 91))),
            share(kind(*range(48, 58))),
            share(kind(*symbols)),
            share(doubled),
            share(kind(10)),
            share((t.raw >= 128).astype(np.uint8)),
            mean,
            spread,
            np.bincount(w.text, again, n) / per_word,
            distinct / per_word,
            np.bincount(w.text, symbol_end, n) / per_word,
            np.bincount(w.text, length == 1, n) / per_word,
        ],
        axis=1,
    )


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> boosting.Trees:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``rows`` labelled documents take part; the driver receives their
    statistics, not their texts.  Other label values are ignored.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(rows)
    )

    def measure(batches):
        for batch in wordarrays.pieces(batches):
            x = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(list(x), pa.list_(pa.float64()))], names=["quality", "x"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
    found = labelled.mapInArrow(measure, "quality int, x array<double>").toArrow()
    x = np.array(found.column("x").to_pylist(), float)
    x = x.reshape(len(x), -1) if len(x) else np.zeros((0, text_statistics(pa.array([""])).shape[1]))
    y = found.column("quality").to_numpy().astype(float)
    order = np.lexsort((y, *x.T)) if len(x) else np.zeros(0, int)  # the same model whatever order the rows arrive in
    return boosting.fit(x[order], y[order])


def quality_score(model: boosting.Trees, text: Column | str) -> Column:
    """Probability that the text is of good quality; null and empty texts are scored like any other."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([column], names=["text"])
        read = [text_statistics(piece.column("text")) for piece in wordarrays.pieces([whole])]
        return pa.array(boosting.probability(model, np.concatenate(read)))

    return score(text)
