"""Connected components of a graph given as pairs of whole numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (``a``, ``b``).

    Each step first connects the larger neighbours of every node to the
    smallest one, then the smaller ones, until only stars around the smallest
    nodes are left.  That takes few steps even for long chains.  A node with
    very many links is no single task's work: the smallest neighbour is
    combined before the shuffle and joined back from a stored table, which lets
    Spark split a large key.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = found
        both = edges.union(edges.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        larger = stored(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = stored(larger.groupBy("a").agg(F.min("b").alias("low")))
        moved = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(moved.union(lowest).distinct())


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest index each row can reach."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label, len(label)).min(axis=1, initial=len(label))
        lower = np.minimum(label, near)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
