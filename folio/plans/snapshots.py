"""Jobs over the daily snapshot histories of the source tables: shaping,
filters, de-duplication, history queries and ingest totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import normalize_code, run_timestamp, trim_spaces
from folio.operators.history import change_log, latest_state, restrict_days, value_periods
from folio.operators.shaping import cast_columns, newest_per_key, preview, project
from folio.plans.relational import BOOK_TYPES, default_run_time
from folio.sources.tables import read_table

# Source tables of the relational flow: the snapshot table and its name in
# reports.
SOURCE_TABLES = {"authors": "author_snaps", "categories": "category_snaps", "books": "book_snaps"}

# Inclusive rating bounds of the range filter.
RATING_BOUNDS = (1, 5)


def _books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_snaps")


def _authors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "author_snaps")


def name_trimming(spark: SparkSession, root: str) -> DataFrame:
    """Author names with U+0020 trimmed at both ends."""
    return _authors(spark, root).select("author_id", "ingest_date", "name", trim_spaces("name").alias("name_trimmed"))


def country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Author countries trimmed of spaces and upper-cased."""
    return _authors(spark, root).select(
        "author_id", "ingest_date", "country", normalize_code("country").alias("country_code")
    )


def author_projection(spark: SparkSession, root: str) -> DataFrame:
    """Authors with name and country renamed with an ``author_`` prefix and
    the snapshot day dropped."""
    return project(
        _authors(spark, root),
        ["author_id", "name", "country"],
        {"name": "author_name", "country": "author_country"},
    )


def typed_books(spark: SparkSession, root: str) -> DataFrame:
    """Book snapshots with ids, rating and stock as int and price as double."""
    return cast_columns(_books(spark, root), BOOK_TYPES)


def positively_priced_books(spark: SparkSession, root: str) -> DataFrame:
    """Book snapshot rows with a price above zero."""
    return _books(spark, root).filter(F.col("price") > 0)


def books_rated_in_range(spark: SparkSession, root: str, bounds: tuple[int, int] = RATING_BOUNDS) -> DataFrame:
    """Book snapshot rows with a rating within the inclusive bounds."""
    lo, hi = bounds
    return _books(spark, root).filter(F.col("rating").between(lo, hi))


def newest_book_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per book: its row from the newest snapshot."""
    return newest_per_key(_books(spark, root), ["book_id"])


def first_books(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` book snapshot rows by book id, then snapshot day."""
    return preview(_books(spark, root), n, ["book_id", "ingest_date"])


def author_history(
    spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Author snapshot rows within an optional inclusive range of days."""
    return restrict_days(_authors(spark, root), start, end)


def audit_stamps(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every book snapshot row stamped with the run's transform time."""
    books = _books(spark, root)
    stamp = default_run_time(books) if run_ts is None else run_timestamp(run_ts)
    return books.select("book_id", "ingest_date", stamp.alias("transform_timestamp"))


def latest_book_state(spark: SparkSession, root: str) -> DataFrame:
    """Current book table merged from the snapshots, with deletions marked."""
    return latest_state(_books(spark, root), "book_id")


def book_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, updated and deleted books between consecutive snapshots."""
    return change_log(_books(spark, root), "book_id")


def author_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, renamed or re-located and deleted authors between
    consecutive snapshots (raw values, compared exactly)."""
    return change_log(_authors(spark, root), "author_id")


def category_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Created, renamed and deleted categories between consecutive snapshots."""
    return change_log(read_table(spark, root, "category_snaps"), "category_id")


def book_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price validity periods of each book."""
    return value_periods(_books(spark, root), "book_id", "price")


def ingest_totals(frames: dict[str, DataFrame], date_column: str = "ingest_date") -> DataFrame:
    """Rows and columns per table and day, plus one row per day with
    ``table_name`` null holding the rows over all tables.

    Each table is counted by its own aggregate; the per-day totals come from
    ``rollup`` over the small union of counts.
    """
    parts = []
    for name, df in frames.items():
        width = len([c for c in df.columns if c != date_column])
        parts.append(
            df.groupBy(date_column).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), date_column, "row_count", F.lit(width).alias("__width")
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rolled = union.rollup(date_column, "table_name").agg(
        F.sum("row_count").cast("bigint").alias("row_count"), F.max("__width").alias("__width")
    )
    rolled = rolled.filter(F.col(date_column).isNotNull())
    return rolled.select(
        "table_name",
        date_column,
        "row_count",
        F.when(F.col("table_name").isNotNull(), F.col("__width")).cast("int").alias("column_count"),
    )


def snapshot_ingest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Ingest totals of the three source snapshot histories."""
    return ingest_totals({name: read_table(spark, root, t) for name, t in SOURCE_TABLES.items()})


# DuckDB statements stating what the queries above return.

BOOK_COLUMNS = "book_id, title, price, rating, stock, author_id, category_id, created_at, ingest_date"

NAME_TRIMMING_SQL = "SELECT author_id, ingest_date, name, trim(name, ' ') AS name_trimmed FROM author_snaps"

COUNTRY_CODES_SQL = (
    "SELECT author_id, ingest_date, country, upper(trim(country, ' ')) AS country_code FROM author_snaps"
)

AUTHOR_PROJECTION_SQL = "SELECT author_id, name AS author_name, country AS author_country FROM author_snaps"

TYPED_BOOKS_SQL = """
SELECT TRY_CAST(book_id AS INTEGER) AS book_id, title, CAST(price AS DOUBLE) AS price,
       TRY_CAST(rating AS INTEGER) AS rating, TRY_CAST(stock AS INTEGER) AS stock,
       TRY_CAST(author_id AS INTEGER) AS author_id, TRY_CAST(category_id AS INTEGER) AS category_id,
       created_at, ingest_date
FROM book_snaps
"""

POSITIVELY_PRICED_BOOKS_SQL = f"SELECT {BOOK_COLUMNS} FROM book_snaps WHERE price > 0"

BOOKS_RATED_IN_RANGE_SQL = f"SELECT {BOOK_COLUMNS} FROM book_snaps WHERE rating BETWEEN 1 AND 5"

NEWEST_BOOK_VERSIONS_SQL = f"""
SELECT {BOOK_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY ingest_date DESC, title ASC NULLS FIRST,
    price ASC NULLS FIRST, rating ASC NULLS FIRST, stock ASC NULLS FIRST, author_id ASC NULLS FIRST,
    category_id ASC NULLS FIRST, created_at ASC NULLS FIRST) AS rn
  FROM book_snaps)
WHERE rn = 1
"""

FIRST_BOOKS_SQL = f"SELECT {BOOK_COLUMNS} FROM book_snaps ORDER BY book_id, ingest_date LIMIT 5"

AUTHOR_HISTORY_SQL = "SELECT author_id, name, country, ingest_date FROM author_snaps"

AUDIT_STAMPS_SQL = """
SELECT book_id, ingest_date,
       CAST((SELECT max(ingest_date) FROM book_snaps) + INTERVAL 1 DAY AS TIMESTAMP) AS transform_timestamp
FROM book_snaps
"""

LATEST_BOOK_STATE_SQL = f"""
SELECT book_id, title, price, rating, stock, author_id, category_id, created_at,
       ingest_date AS last_seen_date, ingest_date < (SELECT max(ingest_date) FROM book_snaps) AS is_deleted
FROM ({NEWEST_BOOK_VERSIONS_SQL})
"""

def change_log_sql(table: str, key: str, columns: list[str]) -> str:
    """DuckDB statement of ``change_log`` over snapshot table ``table``."""
    diffs = ", ".join(f"CASE WHEN c.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in columns)
    changed = f"list_filter([{diffs}], lambda x: x IS NOT NULL)"
    return f"""
WITH days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day
              FROM (SELECT DISTINCT ingest_date AS day FROM {table})),
b AS (SELECT DISTINCT * FROM {table}),
cur AS (SELECT b.* FROM b JOIN days d ON b.ingest_date = d.day WHERE d.prev_day IS NOT NULL),
prv AS (SELECT b.*, d.day AS next_day FROM b JOIN days d ON b.ingest_date = d.prev_day)
SELECT coalesce(c.ingest_date, p.next_day) AS ingest_date, coalesce(c.{key}, p.{key}) AS {key},
  CASE WHEN p.{key} IS NULL THEN 'insert' WHEN c.{key} IS NULL THEN 'delete' ELSE 'update' END AS change,
  CASE WHEN p.{key} IS NULL OR c.{key} IS NULL THEN CAST([] AS VARCHAR[]) ELSE {changed} END AS changed_columns
FROM cur c FULL OUTER JOIN prv p ON c.{key} = p.{key} AND c.ingest_date = p.next_day
WHERE p.{key} IS NULL OR c.{key} IS NULL OR len({changed}) > 0
"""


BOOK_CHANGE_LOG_SQL = change_log_sql(
    "book_snaps", "book_id", ["title", "price", "rating", "stock", "author_id", "category_id", "created_at"]
)

AUTHOR_CHANGE_LOG_SQL = change_log_sql("author_snaps", "author_id", ["name", "country"])

CATEGORY_CHANGE_LOG_SQL = change_log_sql("category_snaps", "category_id", ["category_name"])

BOOK_PRICE_HISTORY_SQL = """
WITH days AS (SELECT day, row_number() OVER (ORDER BY day) AS idx
              FROM (SELECT DISTINCT ingest_date AS day FROM book_snaps)),
r AS (SELECT DISTINCT b.book_id, b.price, d.idx, d.day FROM book_snaps b JOIN days d ON b.ingest_date = d.day),
s AS (SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                       OR lag(price) OVER w IS DISTINCT FROM price THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY book_id ORDER BY idx)),
g AS (SELECT *, sum(st) OVER (PARTITION BY book_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM s),
p AS (SELECT book_id, run, min(day) AS valid_from, max(idx) AS last_idx, min(price) AS price
      FROM g GROUP BY book_id, run)
SELECT p.book_id, p.valid_from, d.day AS valid_to, p.price
FROM p LEFT JOIN days d ON d.idx = p.last_idx + 1
"""

SNAPSHOT_INGEST_TOTALS_SQL = """
WITH c AS (
  SELECT 'authors' AS table_name, ingest_date, count(*) AS n, 3 AS w FROM author_snaps GROUP BY ingest_date
  UNION ALL SELECT 'categories', ingest_date, count(*), 2 FROM category_snaps GROUP BY ingest_date
  UNION ALL SELECT 'books', ingest_date, count(*), 8 FROM book_snaps GROUP BY ingest_date)
SELECT table_name, ingest_date, CAST(n AS BIGINT) AS row_count, CAST(w AS INTEGER) AS column_count FROM c
UNION ALL
SELECT NULL, ingest_date, CAST(sum(n) AS BIGINT), CAST(NULL AS INTEGER) FROM c GROUP BY ingest_date
"""
