"""Figures for any span of crawl days, from one small stored summary per day.

A summary has the day's record counts, a distinct sketch of its products and a
quantile sketch of its prices.  Sketches merge, so a span never reads records,
and a summary's size doesn't grow with its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.operators.quality import passes_all
from folio.plans.web import type_web_records, web_rules
from folio.sinks.snapshots import write_partitions

# Size of the distinct sketches as a power of two (standard error below 1%)
# and of the quantile sketches (rank error below 0.5%).
PRODUCT_BITS = 14
PRICE_SIZE = 1000


def summarise_days(records: DataFrame) -> DataFrame:
    """One summary per ``ingest_date`` of raw web records."""
    typed = type_web_records(records, keep=["ingest_date"])
    valid = passes_all(web_rules())
    # Sketches leave out empty texts, so every address gets a character in front.
    product = F.when(valid, F.concat(F.lit("="), "product_page_url"))
    return typed.groupBy("ingest_date").agg(
        F.count("*").alias("records"),
        F.count_if(valid).alias("valid_records"),
        F.hll_sketch_agg(product, PRODUCT_BITS).alias("products"),
        F.kll_sketch_agg_double(F.when(valid, F.col("price")), PRICE_SIZE).alias("prices"),
    )


def store_day_summaries(records: DataFrame, path: str) -> None:
    """Summarise the days in ``records`` and store them under ``path``.

    ``records`` holds whole days: a day that is stored already is replaced.
    """
    write_partitions(summarise_days(records).repartition("ingest_date"), path, "parquet", ["ingest_date"])


def span_figures(spark: SparkSession, path: str) -> DataFrame:
    """Figures for every span between two stored days, both included.

    Filter on ``first_day`` and ``last_day`` to get single spans.  Summaries are
    merged day by day from each first day on, so a longer span costs one merge more.
    """
    days = spark.read.parquet(path)
    starts = F.collect_list("ingest_date").over(Window.orderBy("ingest_date"))
    spans = days.withColumn("starts", starts).withColumn("first_day", F.explode("starts"))
    so_far = Window.partitionBy("first_day").orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.select(
        "first_day",
        F.col("ingest_date").alias("last_day"),
        F.sum("records").over(so_far).alias("records"),
        F.sum("valid_records").over(so_far).alias("valid_records"),
        F.hll_union_agg("products").over(so_far).alias("products"),
        F.kll_merge_agg_double("prices", PRICE_SIZE).over(so_far).alias("prices"),
    )
    median = F.when(F.col("valid_records") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5)))
    return merged.select(
        "first_day", "last_day", "records", "valid_records", F.hll_sketch_estimate("products").alias("products_approx"), median.alias("median_price_approx")
    )
