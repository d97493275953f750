"""Groups of keys that are linked directly or through others."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def saved(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the session's shared folder (``spark.checkpoint.dir``).

    Only a session with a local master may lack that folder; it gets a temporary one.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if context.master != "local" and not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="folio-checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def linked_groups(links: DataFrame) -> DataFrame:
    """``key`` and ``group``, the smallest key it is linked to over any chain, for all keys in ``links``.

    ``links`` has two columns of one type; a key linked only with itself and
    null keys are left out.  Every round hangs the larger neighbours of each
    key, then the smaller ones, on its smallest neighbour, so long chains shrink
    in few rounds.  The smallest neighbours are saved before they are joined
    back, which lets Spark split a key with very many links.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("key"), F.least(a, b).alias("group")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("key", "group").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = edges.select(F.col("group").alias("key"), "group").distinct()
            return edges.unionByName(roots)
        seen = state
        mutual = edges.union(edges.select("group", "key"))
        nearest = saved(mutual.groupBy("key").agg(F.least("key", F.min("group")).alias("lowest")))
        upper = mutual.join(nearest, "key").where("group > key")
        edges = saved(upper.select(F.col("group").alias("key"), F.col("lowest").alias("group")).distinct())
        nearest = saved(edges.groupBy("key").agg(F.min("group").alias("lowest")))
        lower = edges.join(nearest, "key").where("group <> lowest")
        edges = saved(lower.select(F.col("group").alias("key"), F.col("lowest").alias("group")).union(nearest).distinct())
