"""Dimension lookups for fact tables, and checks of their keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows of a frequent key are spread over this many sub-keys.
SALTS = 16
#: A key is frequent when more than one row in this many has it; at most TRACKED keys are treated so.
RARE = 200
TRACKED = 256


def frequent_keys(rows: DataFrame, key: str, code: Column) -> Column:
    """Codes of the keys that hold a large share of ``rows``: an array of bounded size, computed inside the query.

    The keys are counted in one sketch per task, so nothing is shuffled by key.
    """
    counts = rows.where(F.col(key).isNotNull()).select(code.alias("code"))
    top = counts.agg(F.expr(f"approx_top_k(code, {TRACKED})").alias("top"), F.count("*").alias("n"))
    # Without any rows the sketch gives null.
    return top.selectExpr(f"coalesce(transform(filter(top, k -> k.count * {RARE} > n), k -> k.item), array()) AS codes").scalar()


def spread_keys(fact: DataFrame, dim: DataFrame, key: str, counted: DataFrame, salts: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with a column ``__salt`` to join on beside ``key``.

    Rows of ``fact`` whose key is frequent in ``counted`` are dealt over the
    salts by a hash of the row, and only those keys' rows of ``dim`` are
    copied to each salt.  Null keys match nothing, so they are dealt out too.
    """
    # Equal keys need equal codes on both sides, also where one holds int and the other bigint.
    code = F.xxhash64(F.col(key).try_cast(fact.schema[key].dataType))
    frequent = F.array_contains(frequent_keys(counted, key, code), code)
    dealt = F.pmod(F.xxhash64(*fact.columns), F.lit(salts)).cast("int")
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))
    return (
        fact.withColumn("__salt", F.when(F.col(key).isNull() | frequent, dealt).otherwise(0)),
        dim.withColumn("__salt", F.explode(F.when(frequent, every_salt).otherwise(F.array(F.lit(0))))),
    )


def left_lookup(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    columns: Mapping[str, str],
    salts: int = SALTS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``fact`` to ``dim`` on ``key``, adding ``dim``'s ``columns``
    renamed as given (``{dim_column: output_name}``).

    ``dim`` must hold at most one row per key, so fact rows never multiply;
    null or unmatched keys keep the fact row with nulls.

    Rows of frequent keys are spread over ``salts`` sub-keys, so a key that
    many rows share is never one task's work.  Which keys are frequent is
    measured on ``counted``, by default ``fact`` itself; where ``fact`` is
    costly to compute, pass the rows that it is made from.  No join strategy
    is forced: Spark measures the dimension at runtime and broadcasts it when
    it is small.
    """
    picked = dim.select(F.col(key), *[F.col(c).alias(o) for c, o in columns.items()])
    salted_fact, salted_dim = spread_keys(fact, picked, key, fact if counted is None else counted, salts)
    return salted_fact.join(salted_dim, on=[key, "__salt"], how="left").select(*fact.columns, *columns.values())


def star_lookup(
    fact: DataFrame, dims: Sequence[tuple[DataFrame, str, Mapping[str, str]]], counted: DataFrame | None = None
) -> DataFrame:
    """Chain ``left_lookup`` over several dimensions, in the given order."""
    out = fact
    for dim, key, columns in dims:
        out = left_lookup(out, dim, key, columns, counted=fact if counted is None else counted)
    return out


def completeness(required: Sequence[str], complete: str = "COMPLETE", incomplete: str = "INCOMPLETE") -> Column:
    """``complete`` when every required column is non-null (empty strings count
    as present), else ``incomplete``."""
    present = F.lit(True)
    for c in required:
        present = present & F.col(c).isNotNull()
    return F.when(present, F.lit(complete)).otherwise(F.lit(incomplete))


def orphan_keys(
    fact: DataFrame,
    fact_id: str,
    refs: Sequence[tuple[str, str, DataFrame, str]],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Rows ``(fact_id, dimension, missing_key)`` for each non-null key
    that matches no dimension row.

    ``refs`` lists ``(dimension_name, fact_column, dim, dim_key)``.  Each
    check is a left anti join, so fact rows are streamed once per dimension
    and never multiplied.  Frequent keys are spread as in ``left_lookup``.
    """
    parts = []
    for name, column, dim, dim_key in refs:
        keys = dim.select(F.col(dim_key).alias(column))
        held = fact.filter(F.col(column).isNotNull()).select(fact_id, column)
        rows, keys = spread_keys(held, keys, column, held if counted is None else counted, SALTS)
        missing = rows.join(keys, on=[column, "__salt"], how="left_anti")
        parts.append(missing.select(F.col(fact_id), F.lit(name).alias("dimension"), F.col(column).alias("missing_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
