"""Shards of equal bytes from a k-d tree over document metadata.

The tree splits the documents again and again at the byte-weighted median of
the dimension in which a part is widest, until every leaf is one shard.
Shards therefore hold documents that are alike in their metadata.  Medians are
found for all parts of a level at once from histograms of the dimension's
codes; no rows are sorted or gathered, and the driver sees one row per part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.text import columns_except

#: A dimension is coded in 62 bits: 30 of the value, then 32 that order equal values.
VALUE_BITS = 30
TIE_BITS = 32
#: Bits of the code that one histogram pass looks at.
PASS_BITS = 10


@dataclass(frozen=True)
class Split:
    """Rows of part ``node`` whose code in ``dimension`` is below ``cut`` go to the first child."""

    node: int
    dimension: str
    cut: int
    left: int
    right: int


def coded(rows: DataFrame, dimensions: Mapping[str, Column], tie: Column) -> DataFrame:
    """``row`` (all columns of ``rows``), its ``size`` and an array ``code`` with one whole number for each dimension.

    Values are spread over the range found in ``rows``; null counts as the
    smallest.  ``tie`` (32 bits) orders rows that are equal in a dimension, so
    a part can be halved even if all its values are the same.
    """
    values = F.array(*(c.cast("double") for c in dimensions.values()))
    rows = rows.select(F.struct("*").alias("row"), "size", values.alias("values"), tie.alias("tie"))
    value = [F.get("values", F.lit(i)) for i in range(len(dimensions))]
    ends = rows.agg(F.array(*map(F.min, value)).alias("low"), F.array(*map(F.max, value)).alias("high")).first()
    codes = []
    for v, low, high in zip(value, ends.low, ends.high, strict=True):
        scale = ((1 << VALUE_BITS) - 1) / (high - low) if high is not None and high > low else 0.0
        scaled = F.coalesce(((v - (low or 0.0)) * scale).cast("long"), F.lit(0).cast("long"))
        codes.append(F.shiftleft(scaled, TIE_BITS) + F.col("tie"))
    return rows.select("row", "size", F.array(*codes).alias("code"))


def grow(rows: DataFrame, dimensions: list[str], room: Sequence[float]) -> list[list[Split]]:
    """The splits of every level of the tree over ``rows`` (``code`` and ``size``).

    ``room`` has the share of the bytes that every shard takes.  A part that
    stands for n shards is split so that the bytes of its first n // 2 go
    left.  The number of parts never exceeds that of the shards.
    """
    spark = rows.sparkSession
    levels: list[list[Split]] = []
    parts, following = {0: tuple(room)}, 1
    placed = rows.withColumn("node", F.lit(0))
    while any(len(shares) > 1 for shares in parts.values()):
        spans = [F.max(F.col("code")[i]) - F.min(F.col("code")[i]) for i in range(len(dimensions))]
        found = placed.groupBy("node").agg(F.sum("size").alias("bytes"), F.array(*spans).alias("spans")).collect()
        wide = {r.node: r.spans.index(max(r.spans)) for r in found}
        size = {r.node: r.bytes for r in found}
        wanted = {n: size.get(n, 0) * sum(k[: len(k) // 2]) / (sum(k) or 1) for n, k in parts.items() if len(k) > 1}
        cuts = dict.fromkeys(wanted, 0)
        open_parts = {n for n in wanted if wanted[n] > 0}
        for left in range(VALUE_BITS + TIE_BITS, 0, -PASS_BITS):
            if not open_parts:
                break
            finer = max(0, left - PASS_BITS)
            state = spark.createDataFrame(
                [(n, wide[n], cuts[n], float(wanted[n])) for n in sorted(open_parts)],
                "node int, wide int, cut long, wanted double",
            )
            code = F.get(F.col("code"), F.col("wide"))
            before = Window.partitionBy("node").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
            ends = (
                placed.join(F.broadcast(state), "node")
                .where(F.shiftright(code, left) == F.shiftright("cut", left))
                .groupBy("node", "wanted", F.shiftright(code, finer).alias("bucket"))
                .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
                .withColumn("before", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
                .where("before <= wanted")
                .groupBy("node")
                .agg(F.max(F.struct("bucket", "before", "bytes", "rows")).alias("end"))
                .collect()
            )
            for node, end in ends:
                wanted[node] -= end.before
                cuts[node] = end.bucket << finer
                # A single row, or a bucket within a ten-thousandth of a shard, goes to the nearer side as a whole.
                if finer == 0 or end.rows == 1 or end.bytes * len(parts[node]) <= size[node] / 10_000:
                    open_parts.discard(node)
                    if wanted[node] * 2 >= end.bytes:
                        cuts[node] += 1 << finer
        level = []
        for node in sorted(wanted):
            level.append(Split(node, dimensions[wide.get(node, 0)], cuts[node], following, following + 1))
            k = parts.pop(node)
            parts |= {following: k[: len(k) // 2], following + 1: k[len(k) // 2 :]}
            following += 2
        levels.append(level)
        placed = descend(placed, [level], dimensions)
    return levels


def descend(rows: DataFrame, levels: list[list[Split]], dimensions: list[str]) -> DataFrame:
    """Moves every row's ``node`` down the given levels; each level has at most as many splits as there are shards."""
    for level in levels:
        splits = rows.sparkSession.createDataFrame(
            [(s.node, dimensions.index(s.dimension), s.cut, s.left, s.right) for s in level],
            "node int, wide int, cut long, left int, right int",
        )
        below = F.when(F.get(F.col("code"), F.col("wide")) < F.col("cut"), F.col("left")).otherwise(F.col("right"))
        rows = rows.join(F.broadcast(splits), "node", "left").withColumn(
            "node", F.coalesce(below, F.col("node"))
        ).drop("wide", "cut", "left", "right")
    return rows


def shard(rows: DataFrame, dimensions: Mapping[str, Column], tie: Column, room: int | Sequence[float]) -> DataFrame:
    """``rows`` (with a ``size``) with their ``shard``, numbered from 0 in the order of the tree's leaves.

    ``room`` is the number of equal shards, or the share of the bytes for each.
    Empty input gives no rows.  With fewer rows than shards some shards stay
    empty.  A column named ``shard`` is replaced; other columns may have any name.
    """
    names = list(dimensions)
    placed = coded(rows, dimensions, tie)
    levels = grow(placed, names, [1.0] * room if isinstance(room, int) else room)
    splits = {s.node: s for level in levels for s in level}

    def leaves(node: int) -> list[int]:
        return leaves(splits[node].left) + leaves(splits[node].right) if node in splits else [node]

    numbers = rows.sparkSession.createDataFrame([(n, i) for i, n in enumerate(leaves(0))], "node int, shard int")
    placed = descend(placed.withColumn("node", F.lit(0)), levels, names)
    return placed.join(F.broadcast(numbers), "node").select(*columns_except(rows, "shard", of="row"), "shard")


def place_groups(rows: DataFrame, key: str, shards: int, share: float = 0.05) -> tuple[dict[int, int | None], list[float]]:
    """Shards for the large groups of equal ``key``, and the bytes that they leave in every shard.

    A group is large when it holds more than ``share`` of a shard's bytes, so
    at most ``shards / share`` groups are looked at.  From the largest on,
    each goes to the emptiest shard, or to none if it doesn't fit there.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    groups = rows.groupBy(key).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    large = groups.where((F.col("bytes") > total / shards * share) & (F.col("n") > 1)).collect()
    room, placed = [total / shards] * shards, {}
    for group in sorted(large, key=lambda g: (-g.bytes, g[key])):
        emptiest = max(range(shards), key=lambda i: room[i])
        fits = group.bytes <= room[emptiest]
        placed[group[key]] = emptiest if fits else None
        room[emptiest] -= group.bytes if fits else 0
    return placed, room


def shard_groups(rows: DataFrame, key: str, dimensions: Sequence[str], tie: Column, shards: int) -> DataFrame:
    """As ``shard`` over the columns ``dimensions``, but rows with an equal ``key`` share a shard wherever they fit into one.

    ``key`` is a 64-bit hash; rows that are equal in it must be equal in all
    dimensions.  Large groups are placed first, and the tree fills the room
    that they leave.  Only groups for which no shard has room are split, in
    the order of ``tie``.
    """
    placed, room = place_groups(rows, key, shards)
    large = rows.sparkSession.createDataFrame([(k, n, True) for k, n in placed.items()], "of long, own int, large boolean")
    marked = rows.select(F.struct("*").alias("row"), "size", F.col(key).alias("of"), tie.alias("tie")).join(
        F.broadcast(large), "of", "left"
    )
    order = F.when(F.col("large"), F.col("tie")).otherwise(F.shiftrightunsigned("of", 64 - TIE_BITS))
    inner = {name: F.col(f"row.`{name}`") for name in dimensions}
    whole = marked.where("own IS NOT NULL").select("row", F.col("own").alias("shard"))
    spread = shard(marked.where("own IS NULL"), inner, order, room).select("row", "shard")
    return spread.union(whole).select(*columns_except(rows, "shard", of="row"), "shard")


def with_slots(rows: DataFrame, order: str, blocks: int, *ties: str) -> DataFrame:
    """Numbers the rows of every ``shard`` from 0 without gaps in a column ``slot``.

    A shard is numbered in ``blocks`` parts by hash of ``order``; each part
    starts where the parts before it end, so no task numbers a whole shard.
    ``ties`` order the rows that are equal in ``order``.
    """
    block = F.pmod(F.xxhash64(order), F.lit(blocks)).cast("int")
    packed = rows.select(F.struct("*").alias("row"), "shard", block.alias("block"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        packed.groupBy("shard", "block")
        .agg(F.count("*").alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "block").orderBy(*(f"row.`{c}`" for c in (order, *ties)))
    return (
        packed.withColumn("place", F.row_number().over(within).cast("long") - 1)
        .join(starts, ["shard", "block"])
        .select(*columns_except(rows, "slot", of="row"), (F.col("start") + F.col("place")).alias("slot"))
    )
