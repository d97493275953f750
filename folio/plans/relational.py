"""Relational flow: author, category and book snapshot histories to the
enriched book table.

The database is landed daily as full snapshots (one row per key per
``ingest_date``).  Cleaning casts and trims each history, keeps each key's
newest version and drops unusable rows; enrichment left-joins books to both
dimensions and flags incomplete books.  Step order matters: authors and
categories are de-duplicated *before* the null check (a null-named newest
version removes the key), books are filtered *before* de-duplication (an
older valid version survives an invalid newest one).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import normalize_code, run_timestamp, trim_spaces
from folio.operators.lookup import completeness, orphan_keys, star_lookup
from folio.operators.sketches import group_quantiles
from folio.operators.shaping import cast_columns, newest_per_key
from folio.sources.tables import read_table

AUTHOR_TYPES = {"author_id": "int"}
CATEGORY_TYPES = {"category_id": "int"}
BOOK_TYPES = {
    "book_id": "int",
    "author_id": "int",
    "category_id": "int",
    "rating": "int",
    "stock": "int",
    "price": "double",
}

BOOK_COLUMNS = ["book_id", "title", "price", "rating", "stock", "author_id", "category_id", "created_at"]

# Inclusive range of acceptable book ratings.
RATING_RANGE = (1, 5)

ENRICHED_COLUMNS = [
    "book_id",
    "title",
    "price",
    "rating",
    "stock",
    "author_name",
    "author_country",
    "category_name",
    "created_at",
    "data_quality",
    "transform_timestamp",
]


def clean_authors(author_snaps: DataFrame) -> DataFrame:
    """Cast, trim, upper-case country, keep the newest version per author,
    then drop null names."""
    return named_authors(newest_per_key(typed_authors(author_snaps), ["author_id"]))


def typed_authors(author_snaps: DataFrame) -> DataFrame:
    """Author versions cast, trimmed and with the country in upper case."""
    return cast_columns(author_snaps, AUTHOR_TYPES).withColumns(
        {"name": trim_spaces("name"), "country": normalize_code("country")}
    )


def named_authors(newest: DataFrame) -> DataFrame:
    """The attributes of those newest author versions that have a name."""
    return newest.filter(F.col("name").isNotNull()).select("author_id", "name", "country")


def clean_categories(category_snaps: DataFrame) -> DataFrame:
    """Cast, trim, keep the newest version per category, then drop null names."""
    return named_categories(newest_per_key(typed_categories(category_snaps), ["category_id"]))


def typed_categories(category_snaps: DataFrame) -> DataFrame:
    """Category versions cast and trimmed."""
    return cast_columns(category_snaps, CATEGORY_TYPES).withColumn("category_name", trim_spaces("category_name"))


def named_categories(newest: DataFrame) -> DataFrame:
    """The attributes of those newest category versions that have a name."""
    return newest.filter(F.col("category_name").isNotNull()).select("category_id", "category_name")


def usable_books(book_snaps: DataFrame) -> DataFrame:
    """Typed book versions with a title, a positive price and a rating in range."""
    lo, hi = RATING_RANGE
    typed = cast_columns(book_snaps, BOOK_TYPES).withColumn("title", trim_spaces("title"))
    return typed.filter(F.col("title").isNotNull() & (F.col("price") > 0) & F.col("rating").between(lo, hi))


def clean_books(book_snaps: DataFrame) -> DataFrame:
    """Keep each book's newest usable version (stock is not checked)."""
    return newest_per_key(usable_books(book_snaps), ["book_id"]).select(*BOOK_COLUMNS)


def star_join(
    books: DataFrame, authors: DataFrame, categories: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Clean books left-joined to clean authors, then to clean categories.

    Frequent keys are measured on ``counted``, for instance the uncleaned
    books, which are cheaper to read (default: ``books``)."""
    return star_lookup(
        books,
        [
            (authors, "author_id", {"name": "author_name", "country": "author_country"}),
            (categories, "category_id", {"category_name": "category_name"}),
        ],
        counted,
    )


def enrich_books(
    books: DataFrame,
    authors: DataFrame,
    categories: DataFrame,
    run_ts: dt.datetime | Column,
    counted: DataFrame | None = None,
) -> DataFrame:
    """One row per clean book with author and category attributes, a
    completeness flag and the run's audit time (a fixed instant, or a column
    that is constant over the run).  ``counted`` is as in ``star_join``."""
    joined = star_join(books, authors, categories, counted)
    stamp = run_ts if isinstance(run_ts, Column) else run_timestamp(run_ts)
    return joined.withColumns(
        {
            "data_quality": completeness(["author_name", "category_name"]),
            "transform_timestamp": stamp,
        }
    ).select(*ENRICHED_COLUMNS)


def default_run_time(*histories: DataFrame) -> Column:
    """Logical run time of a batch over snapshot histories: midnight UTC
    after the newest snapshot day.

    It is computed inside the query, as scalar subqueries over the day
    column, so no separate job runs; being derived from the data, it is the
    same for every action and destination of the run.
    """
    days = [h.select(F.max("ingest_date")).scalar() for h in histories]
    newest = days[0] if len(days) == 1 else F.greatest(*days)
    return F.timestamp_seconds((F.unix_date(newest) + 1) * F.lit(86_400))


def enrich_histories(
    author_snaps: DataFrame,
    category_snaps: DataFrame,
    book_snaps: DataFrame,
    run_ts: dt.datetime | Column | None = None,
) -> DataFrame:
    """Clean the three histories and enrich the books."""
    if run_ts is None:
        run_ts = default_run_time(author_snaps, category_snaps, book_snaps)
    return enrich_books(
        clean_books(book_snaps), clean_authors(author_snaps), clean_categories(category_snaps), run_ts, book_snaps
    )


def _histories(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "author_snaps"),
        read_table(spark, root, "category_snaps"),
        read_table(spark, root, "book_snaps"),
    )


def cleaned_authors(spark: SparkSession, root: str) -> DataFrame:
    """Clean author table from the author snapshot history under ``root``."""
    return clean_authors(read_table(spark, root, "author_snaps"))


def cleaned_categories(spark: SparkSession, root: str) -> DataFrame:
    """Clean category table from the category snapshot history under ``root``."""
    return clean_categories(read_table(spark, root, "category_snaps"))


def cleaned_books(spark: SparkSession, root: str) -> DataFrame:
    """Clean book table from the book snapshot history under ``root``."""
    return clean_books(read_table(spark, root, "book_snaps"))


def books_with_authors(spark: SparkSession, root: str) -> DataFrame:
    """Clean books left-joined to clean authors: one row per clean book."""
    authors, _, books = _histories(spark, root)
    author_columns = {"name": "author_name", "country": "author_country"}
    return star_lookup(clean_books(books), [(clean_authors(authors), "author_id", author_columns)], books).select(
        "book_id", "author_id", "author_name", "author_country"
    )


def books_with_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Clean books left-joined to clean authors and clean categories."""
    authors, categories, books = _histories(spark, root)
    joined = star_join(clean_books(books), clean_authors(authors), clean_categories(categories), books)
    return joined.select("book_id", "author_id", "category_id", "author_name", "author_country", "category_name")


def book_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Completeness label of each clean book (author and category name present)."""
    joined = books_with_dimensions(spark, root)
    return joined.select(
        "book_id", "author_name", "category_name", completeness(["author_name", "category_name"]).alias("data_quality")
    )


def enriched_books(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Enriched book table from the three snapshot histories under ``root``."""
    return enrich_histories(*_histories(spark, root), run_ts=run_ts)


def enriched_books_as_of(
    spark: SparkSession,
    root: str,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Enriched book table as it was on ``as_of``, using only snapshots up to
    that day.  By default ``as_of`` is the day before the newest book
    snapshot, computed inside the query.  The default run time is midnight
    UTC after ``as_of``."""
    authors, categories, books = _histories(spark, root)
    if as_of is None:
        day = F.date_sub(books.select(F.max("ingest_date")).scalar(), 1)
    else:
        day = F.lit(as_of).cast("date")
    stamp = F.timestamp_seconds((F.unix_date(day) + 1) * F.lit(86_400)) if run_ts is None else run_timestamp(run_ts)
    keep = F.col("ingest_date") <= day
    return enrich_histories(authors.filter(keep), categories.filter(keep), books.filter(keep), stamp)


def author_book_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean books per author key (null keys as one group) with the author's
    clean name and country, how many of the books are incomplete and that
    share.  A grouped aggregate, combined map-side, so a prolific author is
    summed in pieces."""
    joined = books_with_dimensions(spark, root)
    incomplete = completeness(["author_name", "category_name"]) == "INCOMPLETE"
    counts = joined.groupBy("author_id", "author_name", "author_country").agg(
        F.count(F.lit(1)).cast("bigint").alias("books"),
        F.count_if(incomplete).cast("bigint").alias("incomplete"),
    )
    return counts.withColumn("incomplete_share", F.col("incomplete") / F.col("books"))


def enriched_quality_summary(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Complete and incomplete enriched books per category name."""
    enriched = enriched_books(spark, root, run_ts)
    return enriched.groupBy("category_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("books"),
        F.count_if(F.col("data_quality") == "COMPLETE").cast("bigint").alias("complete"),
        F.count_if(F.col("data_quality") == "INCOMPLETE").cast("bigint").alias("incomplete"),
    )


def orphan_book_keys(spark: SparkSession, root: str) -> DataFrame:
    """Clean books whose non-null author or category key matches no clean
    dimension row, one row per book and missing dimension."""
    authors, categories, books = _histories(spark, root)
    return orphan_keys(
        clean_books(books),
        "book_id",
        [
            ("author", "author_id", clean_authors(authors), "author_id"),
            ("category", "category_id", clean_categories(categories), "category_id"),
        ],
        books,
    )


def category_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of clean book prices per category."""
    books = cleaned_books(spark, root)
    return group_quantiles(books, ["category_id"], "price", {"p50": 0.5, "p90": 0.9}, count_name="books")


# DuckDB statements over the snapshot tables (registered as views under their
# table names) stating what the queries above return.  Tests compare each
# query with its statement.

CLEAN_AUTHORS_SQL = """
SELECT author_id, name, country FROM (
  SELECT TRY_CAST(author_id AS INTEGER) AS author_id, trim(name, ' ') AS name,
         upper(trim(country, ' ')) AS country,
         row_number() OVER (PARTITION BY TRY_CAST(author_id AS INTEGER)
           ORDER BY ingest_date DESC, trim(name, ' ') ASC NULLS FIRST,
                    upper(trim(country, ' ')) ASC NULLS FIRST) AS rn
  FROM author_snaps)
WHERE rn = 1 AND name IS NOT NULL
"""

CLEAN_CATEGORIES_SQL = """
SELECT category_id, category_name FROM (
  SELECT TRY_CAST(category_id AS INTEGER) AS category_id, trim(category_name, ' ') AS category_name,
         row_number() OVER (PARTITION BY TRY_CAST(category_id AS INTEGER)
           ORDER BY ingest_date DESC, trim(category_name, ' ') ASC NULLS FIRST) AS rn
  FROM category_snaps)
WHERE rn = 1 AND category_name IS NOT NULL
"""

CLEAN_BOOKS_SQL = """
SELECT book_id, title, price, rating, stock, author_id, category_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id
           ORDER BY ingest_date DESC, title ASC NULLS FIRST, price ASC NULLS FIRST, rating ASC NULLS FIRST,
                    stock ASC NULLS FIRST, author_id ASC NULLS FIRST, category_id ASC NULLS FIRST,
                    created_at ASC NULLS FIRST) AS rn
  FROM (
    SELECT TRY_CAST(book_id AS INTEGER) AS book_id, trim(title, ' ') AS title, CAST(price AS DOUBLE) AS price,
           TRY_CAST(rating AS INTEGER) AS rating, TRY_CAST(stock AS INTEGER) AS stock,
           TRY_CAST(author_id AS INTEGER) AS author_id, TRY_CAST(category_id AS INTEGER) AS category_id,
           created_at, ingest_date
    FROM book_snaps)
  WHERE title IS NOT NULL AND price > 0 AND rating BETWEEN 1 AND 5)
WHERE rn = 1
"""

STAR_JOIN_SQL = f"""
SELECT b.book_id, b.author_id, b.category_id, a.name AS author_name, a.country AS author_country,
       c.category_name
FROM ({CLEAN_BOOKS_SQL}) b
LEFT JOIN ({CLEAN_AUTHORS_SQL}) a ON b.author_id = a.author_id
LEFT JOIN ({CLEAN_CATEGORIES_SQL}) c ON b.category_id = c.category_id
"""

LOOKUP_JOIN_SQL = f"""
SELECT b.book_id, b.author_id, a.name AS author_name, a.country AS author_country
FROM ({CLEAN_BOOKS_SQL}) b LEFT JOIN ({CLEAN_AUTHORS_SQL}) a ON b.author_id = a.author_id
"""

COMPLETENESS_SQL = f"""
SELECT book_id, author_name, category_name,
       CASE WHEN author_name IS NOT NULL AND category_name IS NOT NULL THEN 'COMPLETE' ELSE 'INCOMPLETE' END
         AS data_quality
FROM ({STAR_JOIN_SQL})
"""

# Logical run time: midnight UTC after the newest snapshot day.
_RUN_TS_SQL = """
CAST((SELECT max(d) FROM (SELECT max(ingest_date) AS d FROM author_snaps
      UNION ALL SELECT max(ingest_date) FROM category_snaps
      UNION ALL SELECT max(ingest_date) FROM book_snaps)) + INTERVAL 1 DAY AS TIMESTAMP)
"""


def _enriched_sql(books: str, authors: str, categories: str, run_ts: str) -> str:
    return f"""
SELECT b.book_id, b.title, b.price, b.rating, b.stock, a.name AS author_name, a.country AS author_country,
       c.category_name, b.created_at,
       CASE WHEN a.name IS NOT NULL AND c.category_name IS NOT NULL THEN 'COMPLETE' ELSE 'INCOMPLETE' END
         AS data_quality,
       {run_ts} AS transform_timestamp
FROM ({books}) b
LEFT JOIN ({authors}) a ON b.author_id = a.author_id
LEFT JOIN ({categories}) c ON b.category_id = c.category_id
"""


ENRICHED_BOOKS_SQL = _enriched_sql(CLEAN_BOOKS_SQL, CLEAN_AUTHORS_SQL, CLEAN_CATEGORIES_SQL, _RUN_TS_SQL)

ENRICHED_QUALITY_SUMMARY_SQL = f"""
SELECT category_name, CAST(count(*) AS BIGINT) AS books,
       CAST(count(*) FILTER (WHERE data_quality = 'COMPLETE') AS BIGINT) AS complete,
       CAST(count(*) FILTER (WHERE data_quality = 'INCOMPLETE') AS BIGINT) AS incomplete
FROM ({ENRICHED_BOOKS_SQL}) GROUP BY category_name
"""

AUTHOR_BOOK_COUNTS_SQL = f"""
SELECT author_id, author_name, author_country, CAST(count(*) AS BIGINT) AS books,
       CAST(count(*) FILTER (WHERE author_name IS NULL OR category_name IS NULL) AS BIGINT) AS incomplete,
       count(*) FILTER (WHERE author_name IS NULL OR category_name IS NULL) / count(*) AS incomplete_share
FROM ({STAR_JOIN_SQL}) GROUP BY author_id, author_name, author_country
"""

ORPHAN_BOOK_KEYS_SQL = f"""
WITH b AS ({CLEAN_BOOKS_SQL}), a AS ({CLEAN_AUTHORS_SQL}), c AS ({CLEAN_CATEGORIES_SQL})
SELECT book_id, 'author' AS dimension, author_id AS missing_key FROM b
WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM a WHERE author_id IS NOT NULL)
UNION ALL
SELECT book_id, 'category', category_id FROM b
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM c WHERE category_id IS NOT NULL)
"""

# Newest snapshot day before the newest one: the default as-of day.
_AS_OF_SQL = "(SELECT max(ingest_date) - INTERVAL 1 DAY FROM book_snaps)"


def _as_of(sql: str, table: str) -> str:
    return sql.replace(f"FROM {table})", f"FROM {table} WHERE ingest_date <= {_AS_OF_SQL})")


ENRICHED_BOOKS_AS_OF_SQL = _enriched_sql(
    _as_of(CLEAN_BOOKS_SQL, "book_snaps"),
    _as_of(CLEAN_AUTHORS_SQL, "author_snaps"),
    _as_of(CLEAN_CATEGORIES_SQL, "category_snaps"),
    f"CAST({_AS_OF_SQL} + INTERVAL 1 DAY AS TIMESTAMP)",
)
