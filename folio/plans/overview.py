"""Jobs that look at several source tables together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions import strip_whitespace
from folio.plans.relational import CLEAN_BOOKS_SQL, cleaned_books
from folio.plans.web import WEB_LATEST_PER_PRODUCT_SQL, web_latest_per_product
from folio.sources.tables import read_table

# Tables landed day by day.
LANDED_TABLES = ("author_snaps", "category_snaps", "book_snaps", "web_records", "catalog_rows")

# Size of the distinct sketches as a power of two; the standard error is below 1%.
SKETCH_BITS = 14


def profile_columns(rows: DataFrame, table_name: str, day: str = "ingest_date") -> DataFrame:
    """Per day and column: rows, nulls, blank texts (null for other types) and
    an estimate of the distinct non-null values, in one pass over the table."""
    fields = [f for f in rows.schema.fields if f.name != day]
    profiles = []
    for f in fields:
        value = F.col(f"`{f.name}`")
        text = isinstance(f.dataType, T.StringType)
        # Sketches leave out empty texts, so every value gets a character in front.
        sketched = F.concat(F.lit("="), value.cast("string"))
        profiles.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count_if(value.isNull()).alias("null_count"),
                (F.count_if(strip_whitespace(value) == "") if text else F.lit(None).cast("bigint")).alias("blank_count"),
                F.hll_sketch_estimate(F.hll_sketch_agg(sketched, SKETCH_BITS)).alias("distinct_approx"),
            )
        )
    days = rows.groupBy(day).agg(F.count(F.lit(1)).alias("row_count"), F.array(*profiles).alias("profiles"))
    return days.select(F.lit(table_name).alias("table_name"), day, "row_count", F.inline("profiles")).select(
        "table_name", day, "column_name", "row_count", "null_count", "blank_count", "distinct_approx"
    )


def bronze_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, blank texts and estimated distinct values of every landed column per day."""
    return reduce(DataFrame.unionByName, [profile_columns(read_table(spark, root, t), t) for t in LANDED_TABLES])


def titles_across_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per title, clean books, shop products and catalogue book numbers with
    that title, and the lowest own and shop price.

    Titles are compared without outer white space and case.  The sources are
    stacked and grouped once, so a title's rows are combined before the shuffle.
    """
    title = F.lower(strip_whitespace("title")).alias("title")
    own = cleaned_books(spark, root).select(title, F.lit(1).alias("book"), F.col("price").cast("double").alias("own_price"))
    shop = web_latest_per_product(spark, root).select(title, F.lit(1).alias("product"), F.col("price").alias("shop_price"))
    listed = read_table(spark, root, "catalog_rows").withColumnRenamed("book_title", "title")
    listed = listed.select(title, "isbn").distinct().select("title", F.when(F.col("isbn").isNotNull(), 1).otherwise(0).alias("listed"))
    entries = own.unionByName(shop, allowMissingColumns=True).unionByName(listed, allowMissingColumns=True)
    return (
        entries.where("title <> ''")
        .groupBy("title")
        .agg(
            F.count("book").alias("books"),
            F.min("own_price").alias("own_price_min"),
            F.count("product").alias("products"),
            F.min("shop_price").alias("shop_price_min"),
            F.coalesce(F.sum("listed"), F.lit(0)).cast("bigint").alias("catalog_isbns"),
        )
    )


# DuckDB statement stating what ``titles_across_sources`` returns.
_WS = "[\\s\\x{0b}\\p{Z}\\x{1c}-\\x{1f}\\x{85}]"

TITLES_ACROSS_SOURCES_SQL = f"""
SELECT key AS title, count(book) AS books, min(own) AS own_price_min, count(product) AS products,
       min(shop) AS shop_price_min, count(DISTINCT isbn) AS catalog_isbns
FROM (SELECT lower(regexp_replace(title, '^{_WS}+|{_WS}+$', '', 'g')) AS key, * EXCLUDE (title) FROM (
  SELECT title, 1 AS book, CAST(price AS DOUBLE) AS own, NULL AS product, NULL::DOUBLE AS shop, NULL::VARCHAR AS isbn
  FROM ({CLEAN_BOOKS_SQL})
  UNION ALL SELECT title, NULL, NULL, 1, price, NULL FROM ({WEB_LATEST_PER_PRODUCT_SQL})
  UNION ALL SELECT book_title, NULL, NULL, NULL, NULL, isbn FROM catalog_rows))
WHERE key <> '' GROUP BY key
"""
