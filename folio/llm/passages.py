"""Removal of repeated passages, located by automata of recurring phrases.

A passage is any run of 20 words.  Every run contains a short phrase that is
chosen by its own words alone, so equal runs choose equal phrases, and only
about one phrase in seven has to be counted.  The documents are dealt to groups
of bounded size.  A phrase that recurs anywhere is confirmed and named once to
each group that holds it.  Each group compiles its phrases into an Aho-Corasick
automaton and streams all its documents through it, which finds every place.
The runs around these places are then compared by 64-bit hashes of their words,
and all words of later ones go.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm import recurrence, wordarrays

RUN = 20
PHRASE = 8
#: Bytes of text that share an automaton.
GROUP = 8 << 20


def read_words(batch: pa.RecordBatch) -> tuple[wordarrays.Words, np.ndarray]:
    t = wordarrays.texts(batch.column("text"))
    w = wordarrays.words(t)
    return w, wordarrays.word_hashes(t, w)


def chosen_phrases(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every run, and hash and first word of the phrase that stands for it: the one with the smallest hash."""
    count = len(hashes) - RUN + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    phrases = np.zeros(len(hashes) - PHRASE + 1, np.uint64)
    for i in range(PHRASE):
        phrases = phrases * np.uint64(wordarrays.BASE) + hashes[i : len(phrases) + i]
    phrases = wordarrays.mixed(phrases)
    least, at = phrases[:count].copy(), np.arange(count)
    for i in range(1, RUN - PHRASE + 1):
        lower = phrases[i : count + i] < least
        least[lower] = phrases[i : count + i][lower]
        at[lower] = np.flatnonzero(lower) + i
    whole = np.flatnonzero(text[:count] == text[RUN - 1 :])
    return whole, least[whole], at[whole]


def phrase_entries(batch: pa.RecordBatch) -> tuple[recurrence.Entries, recurrence.Notes]:
    w, hashes = read_words(batch)
    _, keys, at = chosen_phrases(hashes, w.text)
    new = recurrence.runs(at)
    keys, at = keys[new], at[new]
    first = np.searchsorted(w.text, w.text[at])
    return recurrence.Entries(keys, batch.column("doc_id").to_numpy()[w.text[at]], at - first), []


def once_per_group(groups: int) -> recurrence.Rule:
    """Reports one place per group of documents for every phrase that recurs anywhere."""

    def rule(e: recurrence.Entries, known: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        recurs = recurrence.repeated(e.keys)
        # A phrase is known to recur if one of its entries says so.
        new = recurrence.runs(e.keys)
        if len(new):
            recurs |= np.logical_or.reduceat(known, np.flatnonzero(new))[np.cumsum(new) - 1]
        group = e.docs % groups
        order = np.lexsort((group, e.keys))
        stays = np.zeros(len(new), bool)
        stays[order[recurrence.runs(e.keys[order], group[order])]] = True
        return stays & recurs & last, stays, recurs[stays]

    return rule


def occurrences(hashes: np.ndarray, text: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """First words of all places where a phrase that starts at one of ``phrases`` occurs in these texts.

    The automaton reads every word as three letters out of 64, taken from its
    hash: it looks for the next letter among all that can follow, so a small
    alphabet keeps it fast.  Different words may read alike; the runs around
    the places found are compared in full.
    """
    if not len(phrases):
        return phrases
    letters = np.stack([(hashes >> np.uint64(shift)) & np.uint64(63) for shift in (58, 52, 46)], axis=1).astype(np.uint8) + 48
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    spelt = letters[phrases[:, None] + np.arange(PHRASE)].reshape(len(phrases), -1)
    for phrase in np.unique(np.ascontiguousarray(spelt).view(f"S{spelt.shape[1]}")).tolist():
        automaton.add_word(phrase.decode("ascii"))
    automaton.make_automaton()
    whole = letters.tobytes().decode("ascii")
    bounds = (np.flatnonzero(np.append(recurrence.runs(text), True)) * 3).tolist()
    ends = [begin + last + 1 for begin, end in zip(bounds[:-1], bounds[1:], strict=True) for last, _ in automaton.iter(whole[begin:end])]
    ends = np.array(ends, np.int64)
    return ends[ends % 3 == 0] // 3 - PHRASE


def run_entries(docs: pa.Table, named: pa.Table) -> recurrence.Entries:
    """All runs of a group of documents that contain one of its phrases, each ``named`` by a document and a first word."""
    text, hashes, before = [], [], 0
    for piece in wordarrays.pieces(docs.to_batches()):
        w, h = read_words(piece)
        text.append(w.text + before), hashes.append(h)
        before += len(piece)
    text, hashes = np.concatenate(text), np.concatenate(hashes)
    ids = docs.column("doc_id").to_numpy()
    # Rows may share a doc_id; a place named for it is then looked up in each of them.
    order = np.argsort(named.column("doc_id").to_numpy(), kind="stable")
    owner, place = named.column("doc_id").to_numpy()[order], named.column("found").to_numpy()[order]
    low, high = np.searchsorted(owner, ids), np.searchsorted(owner, ids, side="right")
    row = np.repeat(np.arange(len(ids)), high - low)
    place = place[np.arange(len(row)) - np.repeat(np.cumsum(high - low) - high, high - low)]
    start = np.searchsorted(text, np.arange(len(ids) + 1))
    phrases = start[row] + place
    phrases = phrases[phrases + PHRASE <= start[row + 1]]
    at = occurrences(hashes, text, phrases)
    near = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(near, np.maximum(at - (RUN - PHRASE), 0), 1)
    np.add.at(near, at + 1, -1)
    keys, _ = wordarrays.sequence_hashes(hashes, text, RUN)
    first, homes, _ = chosen_phrases(hashes, text)
    wanted = np.cumsum(near)[first] > 0
    keys, first, homes = keys[wanted], first[wanted], homes[wanted]
    return recurrence.Entries(keys, ids[text[first]], first - start[text[first]], homes)


def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words covered by the runs in ``later``."""
    for batch in wordarrays.pieces(batches):
        t = wordarrays.texts(batch.column("text"))
        w = wordarrays.words(t)
        first = np.searchsorted(w.text, np.arange(len(batch) + 1))
        later = batch.column("later")
        row = np.repeat(np.arange(len(batch)), later.value_lengths().fill_null(0).to_numpy())
        start, n = (later.flatten().field(i).to_numpy() for i in (0, 1))
        covered = np.zeros(len(w.text) + 1, np.int64)
        np.add.at(covered, np.minimum(first[row] + start, first[row + 1]), 1)
        np.add.at(covered, np.minimum(first[row] + start + n - 1 + RUN, first[row + 1]), -1)
        stays = np.cumsum(covered)[:-1] == 0
        kept = np.bincount(w.text[stays], minlength=len(batch))
        columns = [batch.column("doc_id"), wordarrays.joined(t, w, stays).cast(pa.string()), pa.array(np.diff(first)), pa.array(np.diff(first) - kept)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_words", "n_removed"])


def dedup_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` for every row of ``docs`` (``doc_id``, ``text``).

    Goes: each word in a run of 20 whose words also start earlier, in a
    document with a smaller ``doc_id`` or further up in the same one.  What
    stays is joined by single spaces.  Null texts have no words.  Rows that
    share a ``doc_id`` count as one document, and rows without one are kept
    whole.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    keyed = docs.where("doc_id is not null")
    parts = recurrence.part_count(keyed)
    groups = parts * (recurrence.PART // GROUP) + 1
    named = recurrence.recurring(keyed, phrase_entries, once_per_group(groups))

    def locate(own: pa.Table, phrases: pa.Table) -> pa.Table:
        if not len(own) or not len(phrases):
            return recurrence.SCHEMA.empty_table()
        return pa.Table.from_batches([recurrence.dealt(run_entries(own, phrases), [], recurrence.later, parts)])

    group = F.pmod("doc_id", F.lit(groups)).alias("group")
    blocks = keyed.groupBy(group).cogroup(named.select("doc_id", "found").groupBy(group)).applyInArrow(locate, recurrence.BLOCKS)
    later = recurrence.settled(blocks, recurrence.later, stretches=True)
    later = later.groupBy("doc_id").agg(F.collect_list(F.struct("found", "n")).alias("later"))
    return docs.join(later, "doc_id", "left").mapInArrow(cut_runs, CUT_SCHEMA)


CUT_SCHEMA = "doc_id long, text string, n_words long, n_removed long"
