"""Operators over a history of daily full snapshots of a keyed table.

A snapshot history holds one row per key per snapshot day in column
``ingest_date``.  The number of distinct snapshot days is small (one per
day), so the day calendar derived from it is broadcast; the rows themselves
are only ever shuffled by key.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.shaping import first_per_key


def snapshot_calendar(history: DataFrame, date_column: str = "ingest_date") -> DataFrame:
    """Distinct snapshot days with their position and the next day.

    Columns: ``day``, ``day_index`` (1-based), ``next_day`` (null for the
    newest).  One row per snapshot day, so the single-partition window that
    numbers them sees only that many rows.
    """
    days = history.select(F.col(date_column).alias("day")).distinct()
    w = Window.orderBy("day")
    return days.select(
        "day",
        F.row_number().over(w).alias("day_index"),
        F.lead("day").over(w).alias("next_day"),
    )


def latest_state(history: DataFrame, key: str, date_column: str = "ingest_date") -> DataFrame:
    """Current state of a keyed table rebuilt from its snapshots.

    One row per key ever seen, holding its row from the newest snapshot it
    appears in (``last_seen_date``) and ``is_deleted`` when that day is older
    than the newest snapshot day of the table.  Equal to applying the
    snapshots in date order as upserts; repeating a day changes nothing.
    """
    newest = history.select(F.max(date_column)).scalar()
    best = first_per_key(history, [key], [(date_column, True)])
    return best.withColumnRenamed(date_column, "last_seen_date").withColumn(
        "is_deleted", F.col("last_seen_date") < newest
    )


def _indexed_versions(
    history: DataFrame, key: str, date_column: str, collapse_copies: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Rows with their snapshot day's position, one row per key and day, and
    the calendar.

    Rows are hash-partitioned by key once; that partitioning also clusters
    every (key, day), so the row number that drops exact copies of a (key,
    day) row and the later windows per key need no further shuffle.

    With ``collapse_copies``, exact copies are first removed by a distinct
    that combines map-side, so heavily repeated rows never reach one task;
    this costs one more shuffle and is only needed for histories that are
    not free of repeated rows.
    """
    if collapse_copies:
        history = history.distinct()
    cal = F.broadcast(snapshot_calendar(history, date_column))
    indexed = history.join(
        cal.select(F.col("day").alias(date_column), "day_index", "next_day"), on=date_column
    ).repartition(key)
    copies = Window.partitionBy(key, "day_index").orderBy(*[F.col(c) for c in history.columns])
    unique = indexed.withColumn("__copy", F.row_number().over(copies)).filter(F.col("__copy") == 1).drop("__copy")
    return unique, cal


def change_log(
    history: DataFrame, key: str, date_column: str = "ingest_date", collapse_copies: bool = False
) -> DataFrame:
    """Inserted, updated and deleted keys between consecutive snapshot days.

    For each day ``d`` after the first, compared with the previous snapshot
    day ``p``: ``insert`` for keys in ``d`` only, ``delete`` for keys in ``p``
    only, ``update`` when any other column differs (null equals null), with
    the differing column names in table order.

    One shuffle by key: a window ordered by snapshot day pairs each row with
    the same key's previous and next versions; the broadcast calendar tells
    whether those are on the neighbouring snapshot days.  A window holds one
    key's versions, at most one per snapshot day.
    """
    values = [c for c in history.columns if c not in (key, date_column)]
    rows, _ = _indexed_versions(history, key, date_column, collapse_copies)
    w = Window.partitionBy(key).orderBy("day_index")
    paired = rows.select(
        key,
        date_column,
        "day_index",
        "next_day",
        F.lag("day_index").over(w).alias("__prev_idx"),
        F.lead("day_index").over(w).alias("__next_idx"),
        F.filter(
            F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in values]),
            lambda x: x.isNotNull(),
        ).alias("__diffs"),
    )
    idx, prev_idx, next_idx, diffs = F.col("day_index"), F.col("__prev_idx"), F.col("__next_idx"), F.col("__diffs")
    no_columns = F.array().cast("array<string>")
    own_day = (
        F.when(idx == 1, F.lit(None))
        .when(prev_idx.isNull() | (prev_idx != idx - 1), F.struct(F.lit("insert").alias("change"), no_columns.alias("cols")))
        .when(F.size(diffs) > 0, F.struct(F.lit("update").alias("change"), diffs.alias("cols")))
    )
    gone_next_day = F.when(
        F.col("next_day").isNotNull() & (next_idx.isNull() | (next_idx != idx + 1)),
        F.struct(F.lit("delete").alias("change"), no_columns.alias("cols")),
    )
    events = paired.select(
        key,
        F.explode(
            F.array(
                F.struct(F.col(date_column).alias("day"), own_day.alias("event")),
                F.struct(F.col("next_day").alias("day"), gone_next_day.alias("event")),
            )
        ).alias("e"),
    )
    return events.filter(F.col("e.event").isNotNull()).select(
        F.col("e.day").alias(date_column),
        F.col(key),
        F.col("e.event.change").alias("change"),
        F.col("e.event.cols").alias("changed_columns"),
    )


def value_periods(
    history: DataFrame,
    key: str,
    value: str,
    date_column: str = "ingest_date",
    collapse_copies: bool = False,
) -> DataFrame:
    """Validity periods of ``value`` per key: maximal runs of consecutive
    snapshot days on which the key appears with the same value (null equals
    null).

    ``valid_from`` is the run's first day; ``valid_to`` the first snapshot day
    after it, null when the run reaches the newest day.  Runs are numbered
    with a window per key (one shuffle; a window holds at most one row per
    snapshot day) and folded by an aggregate on (key, run), which the key
    partitioning already satisfies.
    """
    rows, _ = _indexed_versions(history.select(key, value, date_column), key, date_column, collapse_copies)
    w = Window.partitionBy(key).orderBy("day_index")
    idx = F.col("day_index")
    continues = (F.lag("day_index").over(w) == idx - 1) & F.lag(value).over(w).eqNullSafe(F.col(value))
    runs = rows.withColumn("__start", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1)).withColumn(
        "__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    periods = runs.groupBy(key, "__run").agg(
        F.min(date_column).alias("valid_from"),
        F.max_by("next_day", "day_index").alias("valid_to"),
        F.first(value).alias(value),
    )
    return periods.select(key, "valid_from", "valid_to", value)


def restrict_days(history: DataFrame, start=None, end=None, date_column: str = "ingest_date") -> DataFrame:
    """Snapshot rows with ``start <= date_column <= end``; a missing bound is open.

    On a dataset partitioned by the date column this prunes whole partitions.
    """
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_column) <= F.lit(end).cast("date"))
    return history.filter(cond) if (start is not None or end is not None) else history
