"""Jobs that match books, shop products and catalogue entries by title or author."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import strip_whitespace
from folio.operators.linking import linked_groups
from folio.operators.lookup import left_lookup
from folio.operators.typos import typo_pairs
from folio.plans.relational import ENRICHED_BOOKS_SQL, clean_books, enriched_books
from folio.sources.tables import read_table


def match_key(c: str | Column) -> Column:
    """A title or name as it is compared: without outer white space, in lower case, null when empty."""
    return F.nullif(F.lower(strip_whitespace(c)), F.lit(""))


def missing_author_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Books without an author name, with the one author that the catalogue lists for their title.

    ``candidates`` counts the different authors listed with the title over all
    landings; only a single one is suggested, in its smallest spelling.
    """
    listed = read_table(spark, root, "catalog_rows").select(
        match_key("book_title").alias("__title"),
        match_key("book_author").alias("author"),
        strip_whitespace("book_author").alias("spelling"),
    )
    authors = listed.dropna(subset=["__title", "author"]).groupBy("__title", "author").agg(F.min("spelling").alias("spelling"))
    titles = authors.groupBy("__title").agg(F.count("*").alias("found"), F.min("spelling").alias("spelling"))
    gaps = enriched_books(spark, root).where("author_name IS NULL").select("book_id", "title", match_key("title").alias("__title"))
    return left_lookup(gaps, titles, "__title", {"found": "found", "spelling": "spelling"}).select(
        "book_id",
        "title",
        F.coalesce("found", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("found") == 1, F.col("spelling")).alias("suggested_author"),
    )


def group_works(catalog: DataFrame) -> DataFrame:
    """One row per book number with the smallest number of its work and the work's size.

    Numbers listed with the same title and author are one work, and so are
    those joined by a chain of such entries.  Entries without a title or an
    author link nothing; entries without a number are left out.
    """
    entries = catalog.where("isbn <> ''").select("isbn", F.struct(match_key("book_title").alias("title"), match_key("book_author").alias("author")).alias("entry"))
    named = entries.where("entry.title IS NOT NULL AND entry.author IS NOT NULL").distinct()
    first = named.groupBy("entry").agg(F.min("isbn").alias("first"))
    links = left_lookup(named, first, "entry", {"first": "first"}).select("isbn", "first")
    groups = linked_groups(links)
    numbers = entries.select("isbn").distinct().join(groups.withColumnRenamed("key", "isbn"), "isbn", "left")
    works = numbers.select("isbn", F.coalesce("group", "isbn").alias("work_isbn"))
    sizes = works.groupBy("work_isbn").agg(F.count("*").alias("isbn_count"))
    return left_lookup(works, sizes, "work_isbn", {"isbn_count": "isbn_count"})


def catalog_works(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue's book numbers over all landings, grouped into works."""
    return group_works(read_table(spark, root, "catalog_rows"))


def misspelt_titles(shop_titles: DataFrame, book_snaps: DataFrame) -> DataFrame:
    """Shop titles one typing error away from the title of a clean book (``shop_title``, ``own_title``).

    ``shop_titles`` has one column.  Titles are compared without outer white space and in lower case.
    """
    shop = shop_titles.select(match_key(F.col(f"`{shop_titles.columns[0]}`")))
    return typo_pairs(shop, clean_books(book_snaps).select(match_key("title")), "shop_title", "own_title")


# White space as Python's str.strip() sees it.
_WS = "[\\s\\x{0b}\\p{Z}\\x{1c}-\\x{1f}\\x{85}]"


def stripped_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g')"


# DuckDB statement stating what ``missing_author_suggestions`` returns.
MISSING_AUTHOR_SUGGESTIONS_SQL = f"""
SELECT book_id, any_value(b.title) AS title, count(DISTINCT lower(c.author)) AS candidates,
       CASE WHEN count(DISTINCT lower(c.author)) = 1 THEN min(c.author) END AS suggested_author
FROM (SELECT * FROM ({ENRICHED_BOOKS_SQL}) WHERE author_name IS NULL) b
LEFT JOIN (SELECT DISTINCT lower({stripped_sql("book_title")}) AS title, {stripped_sql("book_author")} AS author
           FROM catalog_rows) c
  ON c.title = lower({stripped_sql("b.title")}) AND c.title <> '' AND c.author <> ''
GROUP BY book_id
"""
