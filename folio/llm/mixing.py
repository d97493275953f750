"""Mix documents of several sources to target shares of a word budget.

Every document draws a number in [0, 1) from its key.  A source takes the
documents below a threshold, so a larger budget always contains the smaller
one.  Thresholds come from histograms: words are summed by source and bucket
of the draw, the bucket in which the budget runs out is split again, and
nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.storage import stored
from folio.llm.text import columns_except

#: A draw has DRAW_BITS bits; every histogram pass looks at the next PASS_BITS of them.
DRAW_BITS = 30
PASS_BITS = 10


def capped_shares(sources: DataFrame, total: int, most: float = 3.0) -> DataFrame:
    """Share ``total`` by ``weight``, no source above ``most`` times its ``source_size``.

    ``sources`` has one row per source.  What a capped source cannot use is
    shared again by weight among the rest, until none is above its cap: every
    target is then ``min(cap, level * weight)`` for one common level, which is
    raised step by step from aggregates over the sources.  Adds ``target``.
    """
    cap = F.col("source_size") * F.lit(float(most))
    level = 0.0
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("capped"),
            F.coalesce(F.sum(F.when(~full, F.col("weight").cast("double"))), F.lit(0.0)).alias("free"),
        ).first()
        raised = (total - row.capped) / row.free if row.free > 0 else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def draw(*keys: Column | str, seed: int = 0) -> Column:
    """A whole number of DRAW_BITS bits that depends on the keys and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - DRAW_BITS)


def same_source(left: str, right: str) -> Column:
    """Null is a source of its own."""
    return F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole copies and draw threshold of every source.

    ``sized`` has ``source``, ``size`` and ``draw`` per document; ``targets``
    has ``source``, ``source_size`` and ``target``.  A target of 2.3 times the
    source takes every document twice (``whole``) and those whose draw is
    below ``cut`` once more.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("whole", whole.cast("int")).select(
        *targets.columns,
        "whole",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("missing"),
        F.lit(0).cast("long").alias("cut"),
        F.lit(0).cast("long").alias("words"),
    )
    last_bucket = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    for left in range(DRAW_BITS, 0, -PASS_BITS):
        finer = left - PASS_BITS
        state = stored(state)
        in_open_bucket = F.shiftright("d.draw", left) == F.shiftright("s.cut", left)
        histogram = (
            sized.alias("d")
            .join(state.where("missing > 0").alias("s"), same_source("d", "s") & in_open_bucket)
            .groupBy("d.source", F.shiftright("d.draw", finer).alias("bucket"))
            .agg(F.sum("d.size").alias("words"), F.first("s.missing").alias("missing"))
        )
        refined = (
            histogram.withColumn("before", F.coalesce(F.sum("words").over(last_bucket), F.lit(0)))
            .where("before <= missing")
            .groupBy("source")
            .agg(F.max(F.struct("bucket", "before", "words")).alias("end"))
        )
        state = (
            state.drop("words")
            .alias("s")
            .join(refined.alias("r"), same_source("s", "r"), "left")
            .select(
                *(F.col(f"s.{c}") for c in [*targets.columns, "whole"]),
                (F.col("s.missing") - F.coalesce("r.end.before", F.lit(0))).alias("missing"),
                F.coalesce(F.shiftleft("r.end.bucket", finer), F.col("s.cut")).alias("cut"),
                F.coalesce("r.end.words", F.lit(0)).alias("words"),
            )
        )
    # The last bucket goes in as a whole when that comes nearer to the target.
    nearer = (F.col("missing") > 0) & (F.col("missing") * 2 >= F.col("words"))
    return stored(state.select(*targets.columns, "whole", (F.col("cut") + nearer.cast("long")).alias("cut")))


def with_copies(docs: DataFrame, plan: DataFrame, drawn: Column) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each document, and its source's ``source_size`` and ``target``.

    Columns of ``docs`` with these names are replaced.  Documents of a source without a plan have 0 copies.
    """
    copies = F.col("p.whole") + (F.col("drawn") < F.col("p.cut")).cast("int")
    kept = columns_except(docs, "copies", "source_size", "target", of="d")
    # The draw is computed before the join, where only the documents' own columns can be meant.
    drawn_docs = docs.select(F.struct("*").alias("d"), drawn.alias("drawn"))
    return (
        drawn_docs
        .join(plan.alias("p"), same_source("d", "p"), "left")
        .select(*kept, F.coalesce(copies, F.lit(0)).alias("copies"), "p.source_size", "p.target")
    )


def plan_mix(sized: DataFrame, weights: DataFrame, budget: int | None = None, most: float = 3.0) -> DataFrame:
    """Thresholds that share ``budget`` words (default: all there are) by weight.

    ``sized`` has ``source``, ``size`` and ``draw``; ``weights`` has one row
    per ``source`` with a positive ``weight``.  Sources without a weight are
    not taken.  The result has one row per weighted source.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(
        weights.alias("w")
        .join(sizes.alias("z"), same_source("w", "z"))
        .select("w.source", "w.weight", "z.source_size")
    )
    if budget is None:
        budget = sizes.agg(F.sum("source_size")).first()[0] or 0
    return thresholds(sized, capped_shares(sources, budget, most).drop("weight"))


def cycled_weights(docs: DataFrame, cycle: Sequence[int]) -> DataFrame:
    """Weights for the distinct sources in code point order, null last, repeating ``cycle``.

    Only the names of the sources, one row each, are put in order.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    return docs.select("source").distinct().select("source", F.get(weights, place % len(cycle)).alias("weight"))
