"""CSV catalogue: cleaning and profiling of the landed catalogue export.

Catalogue rows are all text.  Cleaning bounds the publication year, derives
its decade and the author's initial and lets every other column through; no
row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import bounded_year, decade_of, first_character
from folio.functions.numeric import YEAR_TEXT
from folio.operators.sketches import group_distinct_estimates
from folio.sources.tables import read_table

# Latest plausible publication year used by the catalogue jobs.
MAX_YEAR = 2026


def clean_catalog(rows: DataFrame, max_year: int = MAX_YEAR) -> DataFrame:
    """Bound the year, add ``Decade`` and ``Author_Initial``; other columns
    pass through and no row is dropped."""
    year = bounded_year("year_of_publication", max_year)
    return rows.withColumn("year_of_publication", year).withColumns(
        {"Decade": decade_of("year_of_publication"), "Author_Initial": first_character("book_author")}
    )


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_rows")


def cleaned_catalog(spark: SparkSession, root: str, max_year: int = MAX_YEAR) -> DataFrame:
    """The cleaned catalogue history (ingest_date dropped)."""
    return clean_catalog(_rows(spark, root).drop("ingest_date"), max_year)


def year_bounding(spark: SparkSession, root: str, max_year: int = MAX_YEAR) -> DataFrame:
    """Each row's year text and the bounded year read from it."""
    return _rows(spark, root).select(
        F.col("year_of_publication").alias("year_text"), bounded_year("year_of_publication", max_year).alias("year")
    )


def decade_bucketing(spark: SparkSession, root: str, max_year: int = MAX_YEAR) -> DataFrame:
    """Each row's bounded year and its decade."""
    years = _rows(spark, root).select(bounded_year("year_of_publication", max_year).alias("year"))
    return years.select("year", decade_of("year").alias("Decade"))


def author_initials(spark: SparkSession, root: str) -> DataFrame:
    """Each row's author and the first character of the name as written."""
    return _rows(spark, root).select("book_author", first_character("book_author").alias("Author_Initial"))


def catalog_year_rejections(spark: SparkSession, root: str, max_year: int = MAX_YEAR) -> DataFrame:
    """Rows per landing day whose publication year was nulled, by reason:
    ``unreadable`` (text that is not a plain number) or ``out_of_range``
    (a number outside 1000..max_year).  Missing years are not counted."""
    rows = _rows(spark, root)
    text = F.col("year_of_publication")
    readable = text.rlike(YEAR_TEXT)
    reason = (
        F.when(text.isNull(), F.lit(None))
        .when(~readable, F.lit("unreadable"))
        .when(bounded_year(text, max_year).isNull(), F.lit("out_of_range"))
    )
    tagged = rows.select("ingest_date", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return tagged.groupBy("ingest_date", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def catalog_publisher_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day and publisher (null as one group): rows, distinct
    non-null book numbers, and the share of rows whose year text is present
    but not a plain number."""
    rows = _rows(spark, root)
    text = F.col("year_of_publication")
    unreadable = text.isNotNull() & ~text.rlike(YEAR_TEXT)
    profile = rows.groupBy("ingest_date", "publisher").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("isbn").cast("bigint").alias("distinct_isbn"),
        F.count_if(unreadable).alias("__unreadable"),
    )
    return profile.withColumn("unreadable_year_share", F.col("__unreadable") / F.col("rows")).drop("__unreadable")


def catalog_decade_counts(spark: SparkSession, root: str, max_year: int = MAX_YEAR) -> DataFrame:
    """Rows and distinct book numbers per decade of the cleaned history."""
    clean = cleaned_catalog(spark, root, max_year)
    return clean.groupBy("Decade").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("isbn").cast("bigint").alias("distinct_isbn"),
    )


def catalog_isbn_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Book numbers listed with two or more (title, author) pairs within one
    landing day.

    Two aggregations: rows are first counted per (day, isbn, title, author),
    combining repeats map-side, then the pairs are counted per (day, isbn).
    A heavily repeated book number therefore never reaches one task whole.
    """
    rows = _rows(spark, root).filter(F.col("isbn").isNotNull())
    pairs = rows.groupBy("ingest_date", "isbn", "book_title", "book_author").agg(F.count(F.lit(1)).alias("n"))
    per_isbn = pairs.groupBy("ingest_date", "isbn").agg(
        F.count(F.lit(1)).cast("bigint").alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
    return per_isbn.filter(F.col("variants") >= 2)


def catalog_distinct_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct book numbers and authors per landing day."""
    return group_distinct_estimates(
        _rows(spark, root), ["ingest_date"], {"isbn_approx": "isbn", "authors_approx": "book_author"}
    )


# DuckDB statements over ``catalog_rows`` stating what the queries above return.

YEAR_SQL = """CASE WHEN regexp_full_match(year_of_publication, ' *([+-]?[0-9]+)(\\.[0-9]+)? *')
  AND TRY_CAST(regexp_extract(year_of_publication, '^ *([+-]?[0-9]+)', 1) AS INTEGER) BETWEEN 1000 AND 2026
  THEN TRY_CAST(regexp_extract(year_of_publication, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END"""

CLEANED_CATALOG_SQL = f"""
SELECT isbn, book_title, book_author, {YEAR_SQL} AS year_of_publication, publisher,
       CAST({YEAR_SQL} - ({YEAR_SQL}) % 10 AS INTEGER) AS Decade,
       substring(book_author, 1, 1) AS Author_Initial
FROM catalog_rows
"""

YEAR_BOUNDING_SQL = f"SELECT year_of_publication AS year_text, {YEAR_SQL} AS year FROM catalog_rows"

DECADE_BUCKETING_SQL = f"""
SELECT {YEAR_SQL} AS year, CAST({YEAR_SQL} - ({YEAR_SQL}) % 10 AS INTEGER) AS Decade FROM catalog_rows
"""

AUTHOR_INITIALS_SQL = "SELECT book_author, substring(book_author, 1, 1) AS Author_Initial FROM catalog_rows"

CATALOG_DECADE_COUNTS_SQL = f"""
SELECT Decade, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT isbn) AS BIGINT) AS distinct_isbn
FROM ({CLEANED_CATALOG_SQL}) GROUP BY Decade
"""

CATALOG_YEAR_REJECTIONS_SQL = f"""
SELECT ingest_date, reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT ingest_date,
         CASE WHEN NOT regexp_full_match(year_of_publication, ' *([+-]?[0-9]+)(\\.[0-9]+)? *') THEN 'unreadable'
              WHEN ({YEAR_SQL}) IS NULL THEN 'out_of_range' END AS reason
  FROM catalog_rows WHERE year_of_publication IS NOT NULL)
WHERE reason IS NOT NULL GROUP BY ingest_date, reason
"""

CATALOG_PUBLISHER_PROFILE_SQL = """
SELECT ingest_date, publisher, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT isbn) AS BIGINT) AS distinct_isbn,
       count(*) FILTER (WHERE year_of_publication IS NOT NULL
                        AND NOT regexp_full_match(year_of_publication, ' *([+-]?[0-9]+)(\\.[0-9]+)? *')) / count(*)
         AS unreadable_year_share
FROM catalog_rows GROUP BY ingest_date, publisher
"""

CATALOG_ISBN_CONFLICTS_SQL = """
SELECT ingest_date, isbn, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT ingest_date, isbn, book_title, book_author, count(*) AS n
      FROM catalog_rows WHERE isbn IS NOT NULL GROUP BY ALL)
GROUP BY ingest_date, isbn HAVING count(*) >= 2
"""
