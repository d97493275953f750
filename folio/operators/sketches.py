"""Approximate aggregates that merge map-side: quantiles and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy for quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01


def group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_name: str = "rows",
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group.

    ``percentile_approx`` keeps a mergeable sketch per group, so a group with
    a large share of the rows is summarised map-side and never gathered in
    one task.  Each result is a value present in the group whose rank is
    within ``n / accuracy`` of the exact rank.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name),
        *[F.percentile_approx(value, q, accuracy).alias(name) for name, q in quantiles.items()],
    )


def group_distinct_estimates(
    df: DataFrame,
    by: Sequence[str],
    columns: dict[str, str],
    count_name: str = "rows",
    rsd: float = DISTINCT_RSD,
) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct non-null values
    per group (``{output_name: column}``)."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name),
        *[F.approx_count_distinct(c, rsd).cast("bigint").alias(name) for name, c in columns.items()],
    )
