"""Tables kept up to date from run to run: enriched books and the current catalogue.

Both live in versioned folders (``folio.sinks.versions``).  A run reads the
version before it and one day's new rows, never the whole history, and publishes
the next version in one step.  A stopped run leaves nothing that readers see and
can be repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions import run_timestamp
from folio.operators.shaping import newest_per_key
from folio.plans import relational
from folio.plans.catalog import CLEANED_CATALOG_SQL, MAX_YEAR, clean_catalog
from folio.sinks.publish import publish_overwrite, publish_version
from folio.sinks.versions import begin_version, commit_version, newest_version, read_version

# Parts of a version of the enriched table: the table itself and the newest
# versions of the rows it is made from.
ENRICHED = "enriched"
STATE_KEYS = {"authors": "author_id", "categories": "category_id", "books": "book_id"}


def midnight(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day``."""
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def restamped(fresh: DataFrame, held: DataFrame | None, key: str, stamp: str) -> DataFrame:
    """``fresh`` in which rows that ``held`` has unchanged keep the ``stamp`` they had.

    A row is unchanged when every other column is equal; nulls equal nulls.
    ``held`` has one row per ``key``.
    """
    if held is None:
        return fresh
    values = [c for c in fresh.columns if c != stamp]
    before = held.select(F.col(key).alias("__key"), F.struct(*values).alias("__before"), F.col(stamp).alias("__stamp"))
    joined = fresh.join(before, F.col(key) == F.col("__key"), "left")
    same = F.struct(*values).eqNullSafe(F.col("__before"))
    return joined.select(*values, F.when(same, F.col("__stamp")).otherwise(F.col(stamp)).alias(stamp)).select(*fresh.columns)


def apply_snapshot_day(
    spark: SparkSession,
    authors: DataFrame,
    categories: DataFrame,
    books: DataFrame,
    target: str,
    day: dt.date,
) -> bool:
    """Bring the enriched book table under ``target`` up to ``day``.

    The three frames hold snapshots with an ``ingest_date``; only the rows of
    ``day`` are read.  Books whose enriched row is new or differs get ``day`` as
    ``transform_timestamp``, the others keep theirs.  Days come in ascending
    order.  A day up to the newest one applied changes nothing; the result
    says whether the table changed.
    """
    last = newest_version(spark, target)
    if last and last.label >= day.isoformat():
        return False
    landed = {
        "authors": relational.typed_authors(authors.filter(F.col("ingest_date") == F.lit(day))),
        "categories": relational.typed_categories(categories.filter(F.col("ingest_date") == F.lit(day))),
        "books": relational.usable_books(books.filter(F.col("ingest_date") == F.lit(day))),
    }
    version = begin_version(spark, target, day.isoformat())
    state = {}
    for name, rows in landed.items():
        known = rows.unionByName(spark.read.parquet(f"{last.folder}/{name}")) if last else rows
        publish_overwrite(newest_per_key(known, [STATE_KEYS[name]]), f"{version.folder}/{name}")
        state[name] = spark.read.parquet(f"{version.folder}/{name}")
    fresh = relational.enrich_books(
        state["books"].select(*relational.BOOK_COLUMNS),
        relational.named_authors(state["authors"]),
        relational.named_categories(state["categories"]),
        midnight(day),
    )
    held = read_version(spark, target, ENRICHED)
    publish_overwrite(restamped(fresh, held, "book_id", "transform_timestamp"), f"{version.folder}/{ENRICHED}")
    commit_version(spark, version)
    return True


def maintained_books(spark: SparkSession, target: str) -> DataFrame | None:
    """The enriched book table under ``target`` as last published; None before the first run."""
    return read_version(spark, target, ENRICHED)


def apply_new_snapshots(
    spark: SparkSession, authors: DataFrame, categories: DataFrame, books: DataFrame, target: str
) -> list[dt.date]:
    """Apply every snapshot day that the table under ``target`` does not cover yet, in order; returns those days."""
    last = newest_version(spark, target)
    days = authors.select("ingest_date").union(categories.select("ingest_date")).union(books.select("ingest_date")).distinct()
    if last:
        days = days.filter(F.col("ingest_date") > F.lit(dt.date.fromisoformat(last.label)))
    todo = sorted(r.ingest_date for r in days.toLocalIterator())
    for day in todo:
        apply_snapshot_day(spark, authors, categories, books, target, day)
    return todo


def refresh_enriched_books(
    spark: SparkSession, histories: Mapping[str, DataFrame], target: str, as_of: dt.date
) -> DataFrame:
    """Replace the silver table under ``target`` by the enriched books as of a day; returns the new version.

    ``histories`` has ``authors``, ``categories`` and ``books``.
    """
    publish_version(enriched_as_of(histories, as_of), target, label=as_of.isoformat())
    return read_version(spark, target)


def enriched_as_of(histories: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """The enriched books from snapshots up to ``as_of``, stamped with that day's midnight UTC."""
    known = {name: rows.filter(F.col("ingest_date") <= F.lit(as_of)) for name, rows in histories.items()}
    return relational.enrich_histories(known["authors"], known["categories"], known["books"], run_timestamp(midnight(as_of)))


# Current catalogue ------------------------------------------------------------


def merged_catalog(held: DataFrame | None, landing: DataFrame) -> DataFrame:
    """The catalogue ``held`` after ``landing``, which replaces all entries of the book numbers it lists.

    Both have ``isbn`` and ``ingest_date``.  A landing older than what is held
    of a book number leaves it alone, so late and repeated landings do no harm.
    Rows without a book number are left out, equal rows appear once.
    """
    rows = landing.filter(F.col("isbn").isNotNull()).distinct().withColumn("__new", F.lit(1))
    if held is not None:
        rows = rows.unionByName(held.withColumn("__new", F.lit(0)))
    source = F.struct("ingest_date", "__new")
    newest = F.max(source).over(Window.partitionBy("isbn"))
    return rows.withColumn("__newest", newest).filter(source == F.col("__newest")).drop("__new", "__newest")


def apply_catalog_landing(spark: SparkSession, rows: DataFrame, target: str, max_year: int = MAX_YEAR) -> None:
    """Merge one landing (raw rows with their ``ingest_date``) into the catalogue kept under ``target``."""
    publish_version(merged_catalog(read_version(spark, target), clean_catalog(rows, max_year)), target)


def current_catalog(spark: SparkSession, target: str) -> DataFrame | None:
    """The current catalogue under ``target``; None before the first landing."""
    rows = read_version(spark, target)
    return None if rows is None else rows.select(*[c for c in rows.columns if c != "ingest_date"], "ingest_date")


# DuckDB statement over ``catalog_rows`` stating the current catalogue after all landings.
CURRENT_CATALOG_SQL = f"""
SELECT DISTINCT * FROM ({CLEANED_CATALOG_SQL.replace("FROM catalog_rows", ", ingest_date FROM catalog_rows")}) entry
WHERE ingest_date = (SELECT max(ingest_date) FROM catalog_rows r WHERE r.isbn = entry.isbn)
"""
