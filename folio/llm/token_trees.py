"""Token counts that follow edits without encoding whole texts again.

A text is cut where white space follows something else.  A byte-level tokenizer
never joins characters across such a place, so the counts of the parts add up.
Long stretches without white space, such as Chinese prose, are also cut between
two characters whose adjoining bytes stand next to each other in no token.
The parts are the leaves of a tree of sums per document.  An edit touches the
leaves it overlaps and those whose border it might remove; only these are
encoded again, and the sums above them follow.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How the tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A safe place to cut: before a space or line feed that follows something other than white space.
CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: Parts in a leaf, characters from which a part is cut further and the least that is cut off it, and remembered counts.
LEAF = 64
LONG = 256
SHORT = 32
REMEMBERED = 500_000

TREE = "struct<lengths: array<int>, sums: array<int>>"


def rank_file(path: str | None) -> bytes:
    """Vocabulary of a byte-level tokenizer; by default ``byte_bpe_50k.tiktoken`` in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class Vocabulary:
    """Counts the tokens of a text's parts, remembering frequent ones."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.known: dict[str, int] = {}
        #: Neighbouring bytes within some token, both beyond ASCII.
        self.joined = {pair for token in table for pair in zip(token, token[1:]) if min(pair) > 127}

    def count(self, part: str) -> int:
        n = self.known.get(part)
        if n is None:
            n = len(self.encoding.encode_ordinary(part))
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(part) < 50:
                self.known[part] = n
        return n

    def parts(self, text: str) -> list[str]:
        """``text`` in parts whose tokens add up to those of the text."""
        parts = CUT.split(text)
        if all(len(part) <= LONG for part in parts):
            return parts
        return [piece for part in parts for piece in (self.pieces(part) if len(part) > LONG else [part])]

    def pieces(self, part: str) -> list[str]:
        """A long part, cut between letters or signs beyond ASCII that no token can join."""
        places, last = [0], 0
        for i in range(SHORT, len(part)):
            if i - last >= SHORT and self.apart(part[i - 1], part[i]):
                places.append(i)
                last = i
        return [part[a:b] for a, b in zip(places, [*places[1:], len(part)], strict=True)]

    def apart(self, left: str, right: str) -> bool:
        if left < "\x80" or right < "\x80" or left.isspace() or right.isspace():
            return False
        return (left.encode()[-1], right.encode()[0]) not in self.joined


def leaves(text: str, vocabulary: Vocabulary) -> tuple[list[int], list[int]]:
    """Characters and tokens of every leaf of ``text``."""
    parts = vocabulary.parts(text)
    groups = [parts[i : i + LEAF] for i in range(0, len(parts), LEAF)]
    return [sum(map(len, g)) for g in groups], [sum(map(vocabulary.count, g)) for g in groups]


def tree(lengths: list[int], counts: list[int]) -> dict[str, list[int]]:
    """Sums in heap order: node i holds nodes 2i and 2i + 1, the last half are the leaves, node 1 is the whole text."""
    sums = [0] * len(counts) + counts
    for i in range(len(counts) - 1, 0, -1):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return {"lengths": lengths, "sums": sums}


def total(node: dict[str, list[int]]) -> int:
    return node["sums"][1]


def edit(text: str, node: dict[str, list[int]], start: int, end: int, new: str, vocabulary: Vocabulary):
    """The text with characters ``start`` to ``end`` replaced by ``new``, its tree, and how many characters were encoded.

    Positions beyond the text mean its end.
    """
    start = max(0, min(start, len(text)))
    end = max(start, min(end, len(text)))
    lengths, sums = list(node["lengths"]), list(node["sums"])
    # Leaves that hold a character from the one before the edit to the one after it.
    first = last = at = 0
    begin = stop = 0
    for i, length in enumerate(lengths):
        if at <= max(0, start - 1):
            first, begin = i, at
        if at <= end:
            last, stop = i, at + length
        at += length
    edited = text[:start] + new + text[end:]
    region = text[begin:start] + new + text[end:stop]
    n = len(lengths)
    parts = vocabulary.parts(region)
    if len(parts) > 2 * LEAF * (last - first + 1):  # Too much for these leaves: more are put in, the others keep their counts.
        new_lengths, new_counts = leaves(region, vocabulary)
        lengths[first : last + 1] = new_lengths
        return edited, tree(lengths, sums[n : n + first] + new_counts + sums[n + last + 1 :]), len(region)
    emptied = [0] * (last - first)
    lengths[first : last + 1] = [len(region), *emptied]
    sums[n + first : n + last + 1] = [sum(map(vocabulary.count, parts)), *emptied]
    for i in range(first, last + 1):
        up = (n + i) // 2
        while up:
            sums[up] = sums[2 * up] + sums[2 * up + 1]
            up //= 2
    return edited, {"lengths": lengths, "sums": sums}, len(region)


def count_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_tree`` for the column ``text``.

    Null and empty texts have 0 tokens.  A pass over the text without any
    shuffle; ``ranks`` is the path of a rank file.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(rank_file(ranks))
    docs = docs.drop("n_tokens", "token_tree")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(vocabulary.value)
        for batch in batches:
            trees = [tree(*leaves(t or "", words)) for t in batch.column("text").to_pylist()]
            yield with_columns(batch, n_tokens=pa.array(map(total, trees), pa.int64()), token_tree=pa.array(trees, TREE_ARROW))

    return docs.mapInArrow(build, extended(docs, f"n_tokens long, token_tree {TREE}"))


def apply_edits(counted: DataFrame, ranks: str | None = None) -> DataFrame:
    """Applies ``edits`` to the texts and trees that ``count_tokens`` gave.

    ``edits`` is an array of (``start``, ``end``, ``text``), applied in order,
    each to the text that the one before it left; null means none.  The result
    has the edited ``text``, ``n_tokens`` and ``token_tree``, and ``encoded``,
    the characters that were encoded again.
    """
    vocabulary = counted.sparkSession.sparkContext.broadcast(rank_file(ranks))
    counted = counted.drop("encoded")

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(vocabulary.value)
        for batch in batches:
            texts, trees, encoded = batch.column("text").to_pylist(), batch.column("token_tree").to_pylist(), []
            for i, edits in enumerate(batch.column("edits").to_pylist()):
                work = 0
                for e in edits or []:
                    texts[i], trees[i], n = edit(texts[i] or "", trees[i], e["start"], e["end"], e["text"] or "", words)
                    work += n
                encoded.append(work)
            changed = {"text": pa.array(texts, pa.string()), "token_tree": pa.array(trees, TREE_ARROW)}
            yield with_columns(batch, **changed, n_tokens=pa.array(map(total, trees), pa.int64()), encoded=pa.array(encoded, pa.int64()))

    return counted.mapInArrow(update, extended(counted, "encoded long"))


TREE_ARROW = pa.struct([("lengths", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])


def extended(df: DataFrame, more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), more])


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with columns replaced or added."""
    held = dict(zip(batch.schema.names, batch.columns, strict=True)) | columns
    return pa.RecordBatch.from_arrays(list(held.values()), names=list(held))
