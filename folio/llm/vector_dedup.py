"""Near-duplicate vectors by random projections.

Unit vectors that point the same way lie close together.  Each table projects
them on several random directions and cuts every projection into steps of equal
width; vectors in the same cell of any table are compared exactly.  Large cells
are compared in blocks, and a block reports link counts and a spanning forest,
never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.components import components, spanning_links
from folio.llm.storage import stored

#: Two vectors at the least cosine share a cell in some table with a chance of 95%, closer ones almost surely.
TABLES = 24
DIRECTIONS = 16
STEP = 2.0
#: Vectors compared at once.
BLOCK = 1024


def cells(vectors: np.ndarray, tables: int = TABLES, directions: int = DIRECTIONS, step: float = STEP) -> np.ndarray:
    """One whole number per unit vector and table that names its cell."""
    random = np.random.default_rng(20_231)
    normal = random.normal(size=(vectors.shape[1], tables * directions))
    steps = np.floor((vectors @ normal + random.uniform(0, step, tables * directions)) / step).astype(np.int64)
    factors = random.integers(1, 1 << 62, directions) * 2 + 1
    return (steps.reshape(-1, tables, directions) * factors).sum(axis=2)


def unit(rows: list[list[float]]) -> np.ndarray:
    x = np.array(rows, np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def vector_classes(vectors: DataFrame) -> DataFrame:
    """Usable vectors, equal ones once: ``class_id`` (the smallest ``vec_id``), ``n`` and ``embedding``."""
    usable = (
        F.col("vec_id").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("n"))


def compare(group: pa.Table, least: float) -> pa.Table:
    """Links of one block, or between two blocks, of a cell, as link counts and reachable classes.

    A pair counts only in the first table in which it shares a cell.
    """
    # The smallest index that a row reaches is then also its smallest class.
    group = group.sort_by("class_id")
    table = group.column("table")[0].as_py()
    ids, n = group.column("class_id").to_numpy(), group.column("n").to_numpy()
    codes = np.array(group.column("codes").to_pylist(), np.int64)
    side = group.column("side").to_numpy()
    x = unit(group.column("embedding").to_pylist())
    linked = x @ x.T >= least
    linked &= linked.T
    for earlier in range(table):
        linked &= codes[:, earlier][:, None] != codes[:, earlier]
    np.fill_diagonal(linked, False)
    if side.any():
        linked &= side[:, None] != side
    return pa.table({"class_id": ids, "links": linked @ n, "reach": ids[spanning_links(linked)]})


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links and component of every vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors link when their
    cosine is at least ``least``.  Null, empty and zero vectors and those with
    null or non-finite numbers link with nothing.  Vectors of different length
    never link.  Every row is returned, repeated rows too.
    """
    classes = vector_classes(vectors)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("embedding").to_pylist()
            codes = np.zeros((len(rows), TABLES), np.int64)
            width = np.array([len(r) for r in rows])
            for w in np.unique(width):
                codes[width == w] = cells(unit([r for r in rows if len(r) == w])) + w
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes), pa.list_(pa.int64()))], names=[*batch.schema.names, "codes"])

    placed = stored(classes.mapInArrow(place, "embedding array<float>, class_id long, n long, codes array<long>"))
    members = placed.select("class_id", F.posexplode("codes").alias("table", "cell"))
    crowded = members.groupBy("table", "cell").agg(F.count("*").alias("size")).where("size > 1")
    # A cell of many vectors becomes blocks; every block meets itself and every other block once.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    meetings = (
        members.join(stored(crowded), ["table", "cell"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "table",
            "cell",
            "class_id",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"),
        )
    )
    found = stored(
        meetings.join(placed, "class_id")
        .groupBy("table", "cell", "low", "high")
        .applyInArrow(lambda group: compare(group, least), "class_id long, links long, reach long")
    )
    linked = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    joined = components(found.where("reach <> class_id").select(F.col("class_id").alias("a"), F.col("reach").alias("b")))
    classes = stored(
        placed.select("embedding", "class_id", "n")
        .join(linked, "class_id", "left")
        .join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id", "embedding").join(classes, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
