"""Casting, renaming, projecting, deduplicating and previewing tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place, keeping column order.

    ``try_cast`` is used so that out-of-range or unreadable values become
    null instead of failing the job under ANSI mode (and never wrap).
    """
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def project(df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order, renaming those listed in ``rename``."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in columns])


def rename_if_absent(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new`` only when no column is named exactly ``new``.

    Names are compared case-sensitively.  The rename is positional so that it
    also works when the session resolves names case-insensitively.
    """
    names = df.columns
    if old not in names or new in names:
        return df
    return df.toDF(*[new if n == old else n for n in names])


def select_exact(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by exact, case-sensitive name, even when the session
    resolves names case-insensitively and another column differs only in
    case."""
    current = df.columns
    positions = [current.index(n) for n in names]
    numbered = df.toDF(*[f"__c{i}" for i in range(len(current))])
    return numbered.select(*[F.col(f"__c{p}").alias(n) for p, n in zip(positions, names)])


def when_present(df: DataFrame, column: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` only when ``column`` exists; otherwise pass ``df`` through.

    The check runs while the plan is built, so absent columns cost nothing.
    """
    return step(df) if column in df.columns else df


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, bool]],
) -> DataFrame:
    """One row per key: the first row by ``order``, ties broken by the
    remaining columns in table order, ascending with nulls first.

    ``order`` lists ``(column, descending)`` pairs; descending columns put
    nulls last.  Null keys form one group.  The survivor does not depend on
    how the input is split or ordered.

    This is ``row_number() == 1`` over a window per key.  Spark limits every
    key to its first row inside each map task before the shuffle (a partial
    window group limit), so a key holding a large share of the rows sends one
    row per map task, not all of its rows, to a single reducer.
    """
    keys = list(keys)
    ordered = [name for name, _ in order]
    rest = [c for c in df.columns if c not in keys and c not in ordered]
    sort = [F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first() for name, descending in order]
    w = Window.partitionBy(*keys).orderBy(*sort, *[F.col(c).asc_nulls_first() for c in rest])
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def newest_per_key(df: DataFrame, keys: Sequence[str], date_column: str = "ingest_date") -> DataFrame:
    """Keep each key's row from its newest ``date_column``."""
    return first_per_key(df, keys, [(date_column, True)])


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n sort, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
