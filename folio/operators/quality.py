"""Named quality rules and the valid/invalid split they define.

A rule is a boolean ``Column``.  A rule that evaluates to null (for example
``price > 0`` on a null price) counts as failed, so every rule is wrapped in
``coalesce(rule, false)`` before use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decided(rule: Column) -> Column:
    """``rule`` with unknown treated as failed."""
    return F.coalesce(rule, F.lit(False))


def passes_all(rules: Mapping[str, Column]) -> Column:
    """True when every rule holds; unknown fails."""
    return reduce(lambda a, b: a & b, [decided(r) for r in rules.values()])


def valid_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows passing every rule, repeats kept."""
    return df.filter(passes_all(rules))


def invalid_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Distinct rows failing at least one rule.

    This is ``df EXCEPT DISTINCT valid_rows(df)``: equal rows are equally
    valid, so negating the predicate and de-duplicating gives the same rows
    without a self-join.  The de-duplication aggregates partially, so heavily
    repeated rows collapse before the shuffle.
    """
    return df.filter(~passes_all(rules)).distinct()


def grouped_rows(df: DataFrame, rules: Mapping[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """Distinct failing rows and one group of all passing rows, with their
    number of occurrences (``__n``) and whether they pass every rule
    (``__ok``).

    Columns are null in the group of passing rows, apart from ``keep``, which
    stays apart.  Passing rows therefore collapse to one row per task before
    the shuffle; only failing rows move.
    """
    flagged = df.withColumn("__ok", passes_all(rules))
    shown = [F.col(c) if c in keep else F.when(~F.col("__ok"), F.col(c)).alias(c) for c in df.columns]
    return flagged.select("__ok", *shown).groupBy("__ok", *df.columns).agg(F.count(F.lit(1)).alias("__n"))


def counts_from_groups(groups: DataFrame) -> DataFrame:
    """Raw, valid and distinct invalid counts from ``grouped_rows`` output."""
    totals = groups.agg(
        F.sum("__n").cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("__ok"), F.col("__n"))), F.lit(0)).cast("bigint").alias("valid_rows"),
        F.count_if(~F.col("__ok")).cast("bigint").alias("invalid_rows"),
    )
    return totals.select(
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        "valid_rows",
        "invalid_rows",
        (F.col("invalid_rows") > 0).alias("has_invalid"),
    )


def invalid_from_groups(groups: DataFrame) -> DataFrame:
    """Distinct invalid rows from ``grouped_rows`` output."""
    return groups.filter(~F.col("__ok")).drop("__n", "__ok")


def quality_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row: raw rows, valid rows (repeats counted), distinct invalid rows
    and whether any invalid row exists.

    Rows are first grouped by their full value (one shuffle, combined
    map-side), then the groups are summed, so the three counts come from a
    single pass over the input.
    """
    return counts_from_groups(grouped_rows(df, rules))


def quality_by_group(df: DataFrame, rules: Mapping[str, Column], by: Sequence[str]) -> DataFrame:
    """Per group of ``by``: raw rows, valid rows and distinct invalid rows.

    Distinct rows are counted within their group (the ``by`` columns take part
    in the comparison).
    """
    groups = grouped_rows(df, rules, keep=by)
    return groups.groupBy(*by).agg(
        F.sum("__n").cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("__ok"), F.col("__n"))), F.lit(0)).cast("bigint").alias("valid_rows"),
        F.count_if(~F.col("__ok")).cast("bigint").alias("invalid_rows"),
    )


def rule_failures(df: DataFrame, rules: Mapping[str, Column], by: Sequence[str]) -> DataFrame:
    """Per group and rule: rows failing that rule and rows in the group.

    Rules with no failures still get a row.  One aggregation computes every
    rule's count; the per-rule rows are unpivoted from the small result.
    """
    by = list(by)
    names = list(rules)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(~decided(rules[n])).alias(f"__fail_{i}") for i, n in enumerate(names)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"__fail_{i}").alias("failed_rows")) for i, n in enumerate(names)])
    ).alias("__r")
    return agg.select(*by, stacked, "total_rows").select(
        *by,
        F.col("__r.rule").alias("rule"),
        F.col("__r.failed_rows").cast("bigint").alias("failed_rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )
