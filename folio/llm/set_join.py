"""Documents whose sets of word shingles have a Jaccard similarity of 0.8 or more, exactly.

Sets of size r and s that are this similar differ in at most (r + s) / 9
shingles.  Shingles are dealt to segments by hash, so a few differences leave
some segment untouched, or all but one of its shingles: if the segments of a
document can absorb more differences than that, two similar documents share a
segment.  How many segments there are, and whether segments also count with one
shingle left out, is decided per band of set sizes by what it costs.

Similar documents share more segments than one, so each document can leave out
its most common ones: as many as it has beyond what the differences can spoil.
The segments still shared name candidates.  The candidates of one leading document are compared with each other exactly, large groups in blocks,
and only a spanning forest of the links found leaves the task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm import recurrence, wordarrays
from folio.llm.components import components, spanning_links
from folio.llm.storage import stored

SHINGLE = 5
#: Kinds of notes about documents: their set size, an equal set read with them, a band with too few segments, and
#: how many segments they can leave out in bands of even and of odd number.
SIZE, EQUAL, SHORT, ROOM = 2, 3, 4, (5, 6)
#: Bytes of text dealt to segments at a time: a set has several keys per shingle, each with its document.
PIECE = 2 << 20
#: Documents compared at once, and documents sent to one comparing task.
BLOCK = 512
TASK = 1500


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ordered by text, and the size of each set.

    A text with one to four words has one shingle, all its words.
    """
    t = wordarrays.texts(column)
    w = wordarrays.words(t)
    hashes = wordarrays.word_hashes(t, w, fold_case=True)
    shingles, first = wordarrays.sequence_hashes(hashes, w.text, SHINGLE)
    text = w.text[first]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(np.bincount(w.text, minlength=len(column)) == n)
        whole, at = wordarrays.sequence_hashes(hashes, w.text, n)
        only = np.isin(w.text[at], short)
        shingles = np.append(shingles, wordarrays.mixed(whole[only] + np.uint64(n)))
        text = np.append(text, w.text[at][only])
    order = np.argsort(text, kind="stable")
    shingles, text = shingles[order], text[order]
    bounds = np.searchsorted(text, np.arange(len(column) + 1)).tolist()
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        shingles[begin:end].sort()
    new = recurrence.runs(text, shingles)
    return shingles[new], np.bincount(text[new], minlength=len(column))


def next_edge(edge: int) -> int:
    return edge * 5 // 4 + 1


def band_edges(largest: int) -> np.ndarray:
    """Smallest set size of every band; a set's larger partners are in its own band or the next."""
    edges = [1]
    while edges[-1] <= largest * 2:
        edges.append(next_edge(edges[-1]))
    return np.array(edges, np.int64)


def allocation(top: int, slack: int) -> tuple[int, bool]:
    """Segments for sets of up to ``top`` shingles, and whether one shingle may be left out of a segment.

    Whole segments must outnumber the differences, so they are many and small;
    segments with a shingle to spare can be half as many but add an entry per
    shingle.  Both are a third more than needed, to leave room for dropping
    common ones.  The cost counts entries and the chance meetings of small segments.
    """
    options = []
    for spare, differences in ((False, top * 0.36), (True, top * 0.2)):
        segments = int(np.ceil(differences)) + slack
        entries = segments + top * spare
        options.append((entries * (1 + 60 * 0.2 ** (top / segments)), segments, spare))
    return min(options)[1:]


def segment_keys(shingles: np.ndarray, sizes: np.ndarray, band: np.ndarray, edges: np.ndarray, slack: dict[int, int]):
    """Keys of the segments of every set when dealt for the given band: (key, set index), and every set's room.

    The room is how many keys can go while any similar set still shares one; a
    segment with a shingle to spare counts as two differences, so its keys take
    twice the room.  It is negative for sets with too few segments.  The top bit of a key
    tells odd bands from even ones.
    """
    keys, owners, room = [], [], np.zeros(len(sizes), np.int64)
    start = np.cumsum(sizes) - sizes
    for b in np.unique(band[sizes > 0]):
        sets = np.flatnonzero((band == b) & (sizes > 0))
        size, top = sizes[sets], int(edges[b + 1] - 1)
        segments, spare = allocation(top, slack.get(int(b), 6))
        own = np.repeat(np.arange(len(sets)), size)
        token = shingles[np.repeat(start[sets] - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        cell = own * segments + (wordarrays.mixed(token + np.uint64(7)) % np.uint64(segments)).astype(np.int64)
        value = wordarrays.mixed(token ^ np.uint64(wordarrays.BASE))
        sums = np.zeros(len(sets) * segments, np.uint64)
        np.add.at(sums, cell, value)
        filled = np.bincount(cell, minlength=len(sums))
        absorbs = np.minimum(filled, 1 + spare).reshape(len(sets), segments).sum(axis=1)
        differences = (size + np.minimum(size * 5 // 4, top)) // 9
        left_over = absorbs - differences - 1
        room[sets] = left_over // (1 + spare)
        name = wordarrays.mixed(np.arange(segments, dtype=np.uint64) + (np.uint64(b) << np.uint64(32)))
        odd = np.uint64(b & 1) << np.uint64(63)
        used = np.flatnonzero(filled)
        keys.append(wordarrays.mixed(sums[used] + name[used % segments]) >> np.uint64(1) | odd)
        owners.append(sets[used // segments])
        if spare:
            left = filled[cell] > 1
            keys.append(wordarrays.mixed(sums[cell[left]] - value[left] + name[cell[left] % segments]) >> np.uint64(1) | odd)
            owners.append(sets[own[left]])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), room
    return np.concatenate(keys), np.concatenate(owners), room


def segment_entries(slack: dict[int, int]):
    """Reads a batch into its segment keys; with ``slack``, only for the bands it names."""

    def read(batch: pa.RecordBatch) -> tuple[recurrence.Entries, recurrence.Notes]:
        ids = batch.column("doc_id").to_numpy()
        shingles, sizes = shingle_sets(batch.column("text"))
        edges = band_edges(int(sizes.max(initial=1)))
        # Equal sets in a batch are settled here; the smallest document stands for them.
        sums = np.zeros(len(sizes), np.uint64)
        np.add.at(sums, np.repeat(np.arange(len(sizes)), sizes), wordarrays.mixed(shingles))
        order = np.lexsort((ids, sums, sizes))
        new = recurrence.runs(sizes[order], sums[order]) if len(order) else np.zeros(0, bool)
        stands = np.empty(len(order), np.int64)
        stands[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
        copies = np.flatnonzero((stands != np.arange(len(ids))) & (sizes > 0))
        lone = (stands == np.arange(len(ids))) & (sizes > 0)
        shingles = shingles[np.repeat(lone, sizes)]
        own, sizes_own = np.flatnonzero(lone), sizes[lone]
        band = np.searchsorted(edges, sizes_own, side="right") - 1
        found, dealt = [], []
        for up in (0, 1):
            reaches = (sizes_own * 5 // 4 >= edges[band + 1]) if up else np.ones(len(own), bool)
            if slack:
                reaches &= np.isin(band + up, list(slack))
            keys, owners, room = segment_keys(shingles[np.repeat(reaches, sizes_own)], sizes_own[reaches], band[reaches] + up, edges, slack)
            found.append((keys, own[reaches][owners]))
            dealt.append((ids[own[reaches]], band[reaches] + up, room))
        keys = np.concatenate([k for k, _ in found])
        docs = ids[np.concatenate([o for _, o in found])]
        dealt_to, bands, room = (np.concatenate(c) for c in zip(*dealt, strict=True))
        notes = [
            (SIZE, ids, sizes),
            (EQUAL, ids[copies], ids[stands[copies]]),
            (SHORT, dealt_to[room < 0], bands[room < 0]),
            *((kind, dealt_to[at], np.maximum(room[at], 0)) for odd, kind in enumerate(ROOM) for at in [bands % 2 == odd]),
        ]
        return recurrence.Entries(keys, docs, None), notes

    return read


def similar(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of these sets are similar, as a symmetric matrix without its diagonal."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    values, owner = shingles[order], owner[order]
    new = recurrence.runs(values)
    count = np.diff(np.append(np.flatnonzero(new), len(new)))
    common = np.repeat(count > 1, count)
    column = (np.cumsum(new & common) - 1)[common]
    owner = owner[common]
    both = np.zeros((n, n), np.float32)
    step = 1 << 12
    bounds = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + step + 1, step))
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if b > a:
            part = np.zeros((n, int(column[b - 1]) - k * step + 1), np.float32)
            part[owner[a:b], column[a:b] - k * step] = 1
            both += part @ part.T
    inner = both.astype(np.int64)
    linked = 100 * inner >= 80 * (sizes[:, None] + sizes - inner)
    np.fill_diagonal(linked, False)
    return linked & (sizes > 0) & (sizes > 0)[:, None]


def compare(group: pa.Table) -> pa.Table:
    """Links within every (lead, low, high) of this task's rows: each document and the smallest one it reaches."""
    group = group.sort_by([("lead", "ascending"), ("low", "ascending"), ("high", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    read = [shingle_sets(piece.column("text")) for piece in wordarrays.pieces(group.to_batches())]
    shingles, sizes = (np.concatenate(c) for c in zip(*read, strict=True))
    ids = group.column("doc_id").to_numpy()
    new = recurrence.runs(*(group.column(c).to_numpy() for c in ("lead", "low", "high")))
    bounds, ends = np.append(np.flatnonzero(new), len(ids)), np.append(0, np.cumsum(sizes))
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, j in zip(bounds[:-1], bounds[1:], strict=True):
        if j - i > 1:
            reach = spanning_links(similar(shingles[ends[i] : ends[j]], sizes[i:j]))
            moved = np.flatnonzero(reach != np.arange(j - i))
            a.append(ids[i:j][moved]), b.append(ids[i:j][reach[moved]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that share a segment, as ``segment``, ``doc_id`` and ``kept`` (see ``without_common``), and the notes on all documents.

    Should the segments of some document be too few for the guarantee, the
    documents of its band are dealt again with more segments.
    """
    latest = notes = stored(recurrence.recurring(docs, segment_entries({}), recurrence.shared, PIECE))
    slack = {}
    while short := {
        r.found for r in latest.where(F.col("kind") == SHORT).select("found").distinct().collect()
    }:
        slack = {band: 4 * slack.get(band, 6) for band in short}
        latest = stored(recurrence.recurring(docs.join(in_bands(notes, short), "doc_id", "left_semi"), segment_entries(slack), recurrence.shared, PIECE))
        notes = notes.union(latest)
    members = notes.where(F.col("kind") == recurrence.FOUND).select(F.col("found").alias("segment"), "doc_id")
    return without_common(stored(members), notes), notes


def in_bands(notes: DataFrame, bands: set[int]) -> DataFrame:
    """``doc_id`` of the sets that are dealt for any of ``bands``: those of the band and of the one below."""
    edges = [1]
    while len(edges) < max(bands) + 2:
        edges.append(next_edge(edges[-1]))
    sizes = notes.where(F.col("kind") == SIZE).select("doc_id", F.col("found").alias("size"))
    dealt = [F.col("size").between(edges[max(b - 1, 0)], edges[b + 1] - 1) for b in sorted(bands)]
    return stored(sizes.where(reduce(or_, dealt)).select("doc_id").distinct())


def without_common(members: DataFrame, notes: DataFrame) -> DataFrame:
    """``members`` without the most common segments of each document, as many as it has room for.

    Of the segments that two similar documents share, the least common one
    stays in both: each has more shared segments than it leaves out.  ``kept``
    is how many segments the document is left with.
    """
    odd = F.col("segment") < 0
    room = notes.where(F.col("kind").isin(*ROOM)).groupBy("doc_id")
    room = room.agg(*(F.min(F.when(F.col("kind") == kind, F.col("found"))).alias(c) for kind, c in zip(ROOM, ("even_room", "odd_room"), strict=True)))
    common = members.groupBy("segment").agg(F.count("*").alias("n"))
    by_use = Window.partitionBy("doc_id", "odd").orderBy(F.desc("n"), "segment")
    # Dealt by document once: the join with its room and both windows need no other shuffle.
    used = members.join(common, "segment").repartition("doc_id").join(room, "doc_id").withColumn("odd", odd)
    rare = used.withColumn("rank", F.row_number().over(by_use)).where(F.col("rank") > F.when(F.col("odd"), F.col("odd_room")).otherwise(F.col("even_room")))
    return rare.select("segment", "doc_id", F.count("*").over(Window.partitionBy("doc_id")).alias("kept"))


def meetings(members: DataFrame) -> DataFrame:
    """Which documents are compared: those of one ``lead``, ``low`` and ``high`` with each other."""
    # The document with the most shared segments leads, so that copies of one text meet in few groups.
    leads = members.groupBy("segment").agg(F.min(F.struct(-F.col("kept"), "doc_id"))["doc_id"].alias("lead"))
    pairs = stored(members.join(stored(leads), "segment").select("lead", "doc_id").distinct())
    # A large group is cut into blocks; every block meets itself and every other block once.
    groups = stored(pairs.groupBy("lead").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        pairs.join(groups, "lead")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("lead", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def mostly_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose ``doc_id`` is in ``wanted``, and about one in eight of the others.

    One byte per wanted document is enough to tell, so most texts that nothing
    is joined to need not be sent to the join.
    """
    size = 8 * max(1, wanted.select("doc_id").distinct().count())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = wanted.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(maps), bucket == F.col("bucket")).where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*docs.columns)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document of ``docs`` (``doc_id``, ``text``).

    Shingles are five consecutive words, A to Z read as a to z.  The component
    is the smallest ``doc_id`` reachable by links.  Null and blank texts have
    no shingles and link with nothing.  Rows that share a ``doc_id`` give one
    row with the largest of their sizes; rows without one are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    members, notes = candidates(docs)
    compared = stored(meetings(stored(members)))
    tasks = max(1, -(-compared.count() // TASK))
    links = (
        compared.join(mostly_in(docs, compared), "doc_id")
        .withColumn("task", F.pmod(F.xxhash64("lead", "low", "high"), F.lit(tasks)))
        .groupBy("task")
        .applyInArrow(compare, "a long, b long")
    )
    equal = notes.where(F.col("kind") == EQUAL).select(F.col("doc_id").alias("a"), F.col("found").alias("b"))
    joined = components(links.union(equal)).withColumnRenamed("node", "doc_id")
    sizes = notes.where(F.col("kind") == SIZE).groupBy("doc_id").agg(F.max("found").alias("n_shingles"))
    return sizes.join(joined, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
