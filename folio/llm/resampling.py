"""Draws the documents that look most like a target collection.

Words are hashed to buckets.  A bucket's gain says how much more common it is in
the target than in the corpus, and a document weighs the sum over its words.
Adding noise of a fixed kind to the weights turns the highest scores into a
random draw in proportion to likeness.

The lowest score drawn is found without sorting the corpus: every partition
names its median, the median of these medians splits the rest, and the part that
cannot hold the cut-off goes.  Only the documents drawn are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm import wordarrays
from folio.llm.storage import stored

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
FEWEST_WORDS = 20
#: Words longer than this are hashed one by one.
LONG_WORD = 64
#: Sorts after every other key.
LAST = (1 << 63) - 1


def letter_bytes() -> np.ndarray:
    """What every byte reads as: digits, letters and all bytes beyond ASCII as they are, A to Z as a to z, the rest as spaces."""
    table = np.full(256, ord(" "), np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low : high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = table[0x61:0x7B]
    return table


def checksum_steps() -> np.ndarray:
    """CRC-32 of every byte, by the usual polynomial in reversed bit order."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (table & np.uint32(1)) * np.uint32(0xEDB88320)
    return table


def checksums(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of every ``raw[start:end]``."""
    steps = checksum_steps()
    order = np.argsort(start - end, kind="stable")  # longest first, so that those still open lead
    at, size = start[order], (end - start)[order]
    code = np.full(len(at), 0xFFFFFFFF, np.uint32)
    for i in range(min(int(size.max(initial=0)), LONG_WORD)):
        left = np.searchsorted(-size, -i)
        part = code[:left]
        code[:left] = steps[(part ^ raw[at[:left] + i]) & np.uint32(0xFF)] ^ (part >> np.uint32(8))
    code = ~code
    for i in np.flatnonzero(size > LONG_WORD):
        code[i] = zlib.crc32(raw[at[i] : at[i] + size[i]])
    out = np.empty_like(code)
    out[order] = code
    return out


def features(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of all runs of 1 to ``longest`` words, and the number of words of every text."""
    t = wordarrays.texts(column)
    t = wordarrays.Texts(letter_bytes()[t.raw], t.offsets)
    w = wordarrays.words(t)
    n_words = np.bincount(w.text, minlength=len(column))
    if longest > 1:
        # With single spaces between words, a run of words is one stretch of bytes.
        t = wordarrays.texts(wordarrays.joined(t, w, np.ones(len(w.text), bool)))
        w = wordarrays.words(t)
    found, texts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for n in range(longest):
        whole = np.flatnonzero(w.text[: len(w.text) - n] == w.text[n:])
        found.append(checksums(t.raw, w.start[whole], w.end[whole + n]) % np.uint32(buckets))
        texts.append(w.text[whole])
    return np.concatenate(found), np.concatenate(texts), n_words


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in wordarrays.pieces(batches):
            total += np.bincount(features(batch.column("text"), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in ``target`` and in ``corpus``, one added to every count."""
    s, t, buckets = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on ``seed`` and ``key`` alone."""
    digits = F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), F.lit(8))
    h = F.conv(digits, 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def scored(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id``, ``n_features``, ``n_words``, ``weight`` and ``score`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wordarrays.pieces(batches):
            bucket, text, n_words = features(batch.column("text"), longest, len(gains))
            weight = np.bincount(text, gains[bucket], len(batch)).astype(np.int64)
            columns = {"doc_id": batch.column("doc_id"), "n_features": np.bincount(text, minlength=len(batch)), "n_words": n_words, "weight": weight}
            yield pa.RecordBatch.from_pydict(columns)

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_features long, n_words long, weight long")
    return weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def middle(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> tuple[int, int]:
    """The pair (a, b) with half of all weight on either side."""
    order = np.lexsort((b, a))
    at = order[np.searchsorted(np.cumsum(weight[order]), weight.sum() / 2)]
    return int(a[at]), int(b[at])


def nth_key(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """The ``wanted``-th smallest pair (``a``, ``b``) of whole numbers, counted from 1.

    One pass a round: every partition counts its pairs on either side of the
    pivot and names the median of each side.  The driver gets two rows a
    partition, and at least a quarter of the pairs leaves with every pivot.
    What is left is written anew when it has shrunk to a quarter.
    """

    def split(pivot: tuple[int, int] | None):
        def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = list(batches)
            a, b = (np.concatenate([np.zeros(0, np.int64), *(batch.column(c).to_numpy() for batch in held)]) for c in ("a", "b"))
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            low = high = len(a)
            if pivot:
                begin, end = np.searchsorted(a, pivot[0]), np.searchsorted(a, pivot[0], side="right")
                low, high = (begin + np.searchsorted(b[begin:end], pivot[1], side=s) for s in ("left", "right"))
            rows = [
                {"side": side, "n": j - i, "same": high - low, "a": int(a[(i + j - 1) // 2]), "b": int(b[(i + j - 1) // 2])}
                for side, i, j in ((0, 0, low), (1, high, len(a)))
                if j > i
            ]
            if not rows and high > low:
                rows = [{"side": 0, "n": 0, "same": high - low, "a": pivot[0], "b": pivot[1]}]
            for row in rows[1:]:
                row["same"] = 0
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("side", pa.int32()), *((c, pa.int64()) for c in ("n", "same", "a", "b"))]))

        return sides

    rest, held, pivot = keys, 0, None
    while True:
        told = rest.mapInArrow(split(pivot), "side int, n long, same long, a long, b long").toArrow()
        side, n, same, a, b = (told.column(c).to_numpy() for c in ("side", "n", "same", "a", "b"))
        below = int(n[side == 0].sum())
        held = held or below
        if pivot and below < wanted <= below + int(same.sum()):
            return pivot
        upper = pivot is not None and wanted > below
        if pivot:
            beyond = (F.col("a") > pivot[0]) | ((F.col("a") == pivot[0]) & (F.col("b") > pivot[1]))
            under = (F.col("a") < pivot[0]) | ((F.col("a") == pivot[0]) & (F.col("b") < pivot[1]))
            rest = rest.where(beyond if upper else under)
        if upper:
            wanted -= below + int(same.sum())
        chosen = (side == int(upper)) & (n > 0)
        if n[chosen].sum() * 4 < held:
            rest, held = stored(rest), int(n[chosen].sum())
        pivot = middle(a[chosen], b[chosen], n[chosen])


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in a global ``order``; no task sees more than its own range."""
    placed = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return placed.withColumn("place", place).join(starts, "part").withColumn("rank", F.col("first") + F.col("place")).drop("part", "place", "first")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs`` (``doc_id``, ``text``).

    ``target`` has the ``text`` to resemble.  Features are all runs of 1 to
    ``longest`` words.  ``percent`` of the documents with at least 20 words are
    drawn and ranked by score, then by ``doc_id``; the others have no rank.
    Null and empty texts have no features, weigh 0 and are never drawn.  An
    empty ``target`` makes rare words count.  Rows without a ``doc_id`` come
    last among equal scores.  Rows that share one are drawn like any other.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    rows = stored(scored(docs, gains, longest, seed))
    long_enough = F.col("n_words") >= FEWEST_WORDS
    drawn = rows.where(long_enough).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    a, b = -F.col("score"), F.coalesce("doc_id", F.lit(LAST))
    last = nth_key(rows.where(long_enough).select(a.alias("a"), b.alias("b")), drawn)
    wins = long_enough & ((a < last[0]) | ((a == last[0]) & (b <= last[1])))
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("weight"), F.asc("n_features")]
    winners = ranked(rows.where(wins).select(*columns), order)
    # Rows that equal the last one drawn in score and key are drawn only as far as there is room.
    winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return rows.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank")).union(winners.select(*columns, "rank"))
