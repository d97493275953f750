"""Removal of repeated runs of lines, in built-in column functions only.

Three consecutive lines of a document are a window.  Where the same three
lines also start earlier (in a document with a smaller key, or further up in
the same one), all lines of the later window go.  Single lines that recur, such
as closing brackets or greetings, stay unless their neighbours recur with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
#: A window that occurs everywhere is spread over this many groups.
SALTS = 64


def lines(text: Column | str) -> Column:
    return F.split(text, "\n", -1)


def line_windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per window: ``of`` (the document's key), ``at`` (its first line, from 0), ``window`` and ``salt``.

    Texts with fewer than three lines have none.
    """
    hashed = docs.select(F.col(key).alias("of"), F.transform(lines(text), lambda line: F.xxhash64(line)).alias("h"))
    starts = F.sequence(F.lit(1), F.size("h") - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.element_at("h", i + k) for k in range(WINDOW))))
    return (
        hashed.where(F.size("h") >= WINDOW)
        .select("of", F.posexplode(windows).alias("at", "window"))
        .withColumn("salt", F.pmod(F.xxhash64("of"), F.lit(SALTS)).cast("short"))
    )


def later_windows(windows: DataFrame) -> DataFrame:
    """The windows that also start earlier, as ``of`` and ``at``.

    First occurrences are found per window and salt, then per window, and are
    sent back only to the salts in which the window occurs, so that no task
    receives all occurrences of one window.
    """
    place = F.struct("of", "at")
    partial = windows.groupBy("window", "salt").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    repeated = (
        partial.groupBy("window")
        .agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_set("salt").alias("salts"))
        .where("n > 1")
        .select("window", "first", F.explode("salts").alias("salt"))
    )
    return windows.join(repeated, ["window", "salt"]).where(place != F.col("first")).select("of", "at")


def without_windows(line: Column, starts: Column) -> Column:
    """The lines outside the windows that start at the sorted positions ``starts``.

    Overlapping windows merge: what stays is each gap between the end of one
    window and the start of the next.
    """
    edges = F.concat(F.array(F.lit(-WINDOW)), starts, F.array(F.size(line)))
    gaps = F.transform(
        F.sequence(F.lit(1), F.size(edges) - 1),
        lambda i: F.slice(
            line,
            F.element_at(edges, i) + WINDOW + 1,
            F.greatest(F.element_at(edges, i + 1) - F.element_at(edges, i) - WINDOW, F.lit(0)),
        ),
    )
    return F.flatten(gaps)


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and ``n_lines`` and ``n_removed``.

    Null text stays null with 0 lines; an empty text is one empty line.  Rows
    that share a key are treated as one document: lines found repeated in one
    of them go from all.  A row without a key comes before all others, so its
    lines stay and their repeats elsewhere go.  All rows and other columns are
    kept; columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    removed = (
        later_windows(line_windows(docs, key, text))
        .groupBy("of")
        .agg(F.array_sort(F.collect_set("at")).alias("starts"))
    )
    joined = docs.alias("d").join(removed.alias("r"), F.col(f"d.{key}") == F.col("r.of"), "left")
    all_lines = lines(f"d.{text}")
    kept = without_windows(all_lines, F.col("r.starts"))
    cleaned = F.when(F.col("r.starts").isNull(), F.col(f"d.{text}")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.coalesce(F.size(all_lines), F.lit(0))
    n_kept = F.when(F.col("r.starts").isNull(), n_lines).otherwise(F.size(kept))
    own = docs.drop("n_lines", "n_removed")
    return joined.select(
        *(cleaned.alias(c) if c == text else F.col(f"d.`{c}`") for c in own.columns),
        F.greatest(n_lines, F.lit(0)).cast("long").alias("n_lines"),
        F.greatest(n_lines - n_kept, F.lit(0)).cast("long").alias("n_removed"),
    )
