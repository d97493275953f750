"""Which of very many keys occur more than once, and where.

Documents are turned into arrays of 64-bit keys inside the tasks that read them
and travel as packed arrays, one per batch and hash part, instead of one row per
key.  Keys that recur within a batch are settled there, so a key that occurs
everywhere reaches its part once per batch.  The number of parts follows the
size of the texts, so a part is one task's work at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm import wordarrays

UNSETTLED, FOUND = 0, 1
#: Bytes of text whose keys make up one part.
PART = 16 << 20


class Entries(NamedTuple):
    keys: np.ndarray  # uint64
    docs: np.ndarray  # int64
    values: np.ndarray | None  # int64: what to report, such as a position; the key itself if None
    homes: np.ndarray | None = None  # uint64: equal keys have equal homes, and homes go to parts; the key itself if None

    def taken(self, at: np.ndarray) -> Entries:
        return Entries(*(None if c is None else c[at] for c in self))

    def told(self) -> np.ndarray:
        return self.keys.view(np.int64) if self.values is None else self.values


#: Notes about documents that a reader passes on: (kind above FOUND, document keys, values).
Notes = list[tuple[int, np.ndarray, np.ndarray]]
#: For entries sorted by key, document and value: those to report, those that stand for their key from now on, and a
#: flag for each of these.  Called once for every batch and, with the flags and True, once for all that is left.
Rule = Callable[[Entries, np.ndarray, bool], tuple[np.ndarray, np.ndarray, np.ndarray]]
SCHEMA = pa.schema([("part", pa.int32()), ("kind", pa.int32()), *((c, pa.binary()) for c in ("keys", "docs", "values", "settled"))])
BLOCKS = "part int, kind int, keys binary, docs binary, values binary, settled binary"


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination starts in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the sorted keys occur at least twice."""
    count = np.diff(np.append(np.flatnonzero(runs(keys)), len(keys)))
    return np.repeat(count > 1, count)


def shared(e: Entries, settled: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reports every entry whose key occurs at least twice."""
    new, several = runs(e.keys), repeated(e.keys)
    return several & ~settled, new, several[new] | settled[new]


def later(e: Entries, settled: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reports every entry except a key's first by document and value."""
    new = runs(e.keys)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (e.docs != e.docs[first]) | (e.values != e.values[first]), new, np.zeros(int(new.sum()), bool)


def packed(part: int, kind: int, docs: np.ndarray, values: np.ndarray | None, keys: np.ndarray | None = None, settled: np.ndarray | None = None) -> dict:
    data = {"docs": docs, "values": values, "keys": keys, "settled": settled}
    return {"part": part, "kind": kind} | {k: None if v is None else v.tobytes() for k, v in data.items()}


def ordered(e: Entries) -> np.ndarray:
    return np.lexsort((e.docs, e.keys) if e.values is None else (e.values, e.docs, e.keys))


def part_count(docs: DataFrame) -> int:
    """How many parts the keys of all texts make up."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-size // PART))


def dealt(e: Entries, notes: Notes, rule: Rule, parts: int) -> pa.RecordBatch:
    """One batch's entries as blocks for their parts, with what is already known to be reported."""
    e = e.taken(ordered(e))
    told, stays, settled = rule(e, np.zeros(len(e.keys), bool), False)
    home = int(e.keys[0] % np.uint64(parts)) if len(e.keys) else 0
    known = [(FOUND, e.docs[told], e.told()[told]), *notes]
    rows = [packed((home + i) % parts, kind, d.astype(np.int64), v.astype(np.int64)) for i, (kind, d, v) in enumerate(known) if len(d)]
    e = e.taken(stays)
    to = ((e.keys if e.homes is None else e.homes) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(to, kind="stable")
    bounds = np.searchsorted(to[order], np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(bounds)):
        at = order[bounds[part] : bounds[part + 1]]
        rows.append(packed(int(part), UNSETTLED, e.docs[at].astype(np.int64), None if e.values is None else e.values[at].astype(np.int64), e.keys[at], settled[at]))
    return pa.RecordBatch.from_pylist(rows, SCHEMA)


def settled(blocks: DataFrame, rule: Rule, stretches: bool = False) -> DataFrame:
    """``doc_id``, ``kind``, ``found`` and ``n``: what ``rule`` reports (kind 1) and the reader's notes, one row each.

    With ``stretches``, consecutive values of one document that a part reports
    become one row: ``n`` values from ``found`` on.  Otherwise ``n`` is 1.
    """

    def settle(group: pa.Table) -> pa.Table:
        kinds = group.column("kind").to_numpy()

        def column(name: str, kind: int, dtype: type) -> np.ndarray:
            held = [np.frombuffer(x, dtype) for x, k in zip(group.column(name).to_pylist(), kinds, strict=True) if k == kind and x is not None]
            return np.concatenate(held) if held else np.zeros(0, dtype)

        keys, values = column("keys", UNSETTLED, np.uint64), column("values", UNSETTLED, np.int64)
        e = Entries(keys, column("docs", UNSETTLED, np.int64), values if len(values) == len(keys) else None)
        order = ordered(e)
        e = e.taken(order)
        told = rule(e, column("settled", UNSETTLED, bool)[order], True)[0]
        out = []
        for kind in sorted({FOUND, *kinds.tolist()} - {UNSETTLED}):
            ids, found = column("docs", kind, np.int64), column("values", kind, np.int64)
            if kind == FOUND:
                ids, found = np.concatenate((ids, e.docs[told])), np.concatenate((found, e.told()[told]))
            n = np.ones(len(ids), np.int64)
            if stretches and len(ids):
                order = np.lexsort((found, ids))
                ids, found = ids[order], found[order]
                new = np.flatnonzero(runs(ids, found - np.cumsum(runs(ids, found))))
                n = found[np.append(new[1:], len(ids)) - 1] - found[new] + 1
                ids, found = ids[new], found[new]
            out.append(pa.table({"doc_id": ids, "kind": np.full(len(ids), kind, np.int32), "found": found, "n": n}))
        return pa.concat_tables(out)

    return blocks.groupBy("part").applyInArrow(settle, "doc_id long, kind int, found long, n long")


def recurring(docs: DataFrame, read: Callable[[pa.RecordBatch], tuple[Entries, Notes]], rule: Rule, piece: int = wordarrays.PIECE) -> DataFrame:
    """What ``settled`` reports on the entries that ``read`` finds in ``docs`` (with a ``text``), given ``piece`` bytes of text at a time."""
    parts = part_count(docs)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wordarrays.pieces(batches, piece):
            yield dealt(*read(batch), rule, parts)

    return settled(docs.mapInArrow(spread, BLOCKS), rule)
