"""Crawl jobs: listing pages to product records.

Cards are parsed from fetched listing pages, the per-crawl cut-off is
applied, and records are stamped with the capture time.  From there the web
flow's typing and quality rules apply.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from folio.functions import capture_date, capture_text, rating_from_class
from folio.functions.temporal import logical_run_time
from folio.sources.pages import (
    CARD_FIELDS,
    card_classes,
    cards_of_crawls,
    crawl_report,
    listing_cards,
    product_cards,
    report_of_crawls,
)
from folio.sources.tables import newest_date, read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_pages")


def default_capture_time(pages: DataFrame) -> dt.datetime:
    """Logical capture time: midnight UTC after the newest crawl day."""
    return logical_run_time(newest_date([pages], "crawl_date") or dt.date(1970, 1, 1))


def stamp_records(cards: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Card records with ``scraped_at`` set to the capture time as ISO text."""
    return cards.withColumn("scraped_at", capture_text(run_ts))


def page_product_cards(spark: SparkSession, root: str) -> DataFrame:
    """Complete product cards of every fetched page under ``root``."""
    return product_cards(_pages(spark, root))


def page_cutoff_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards of loaded pages before each crawl's cut-off."""
    return listing_cards(_pages(spark, root))


def crawl_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl page and card counts, the cut-off page and failure flag."""
    return crawl_report(_pages(spark, root))


def failed_crawls(parsed: DataFrame) -> DataFrame:
    """Crawls that produced no record, from parsed crawl pages."""
    return report_of_crawls(parsed).filter("failed").select("crawl_id", "crawl_date")


def card_rating_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each card's first-paragraph class text and the rating word taken from it."""
    classes = card_classes(_pages(spark, root))
    return classes.select("page_id", "class_text", rating_from_class("class_text").alias("rating"))


def capture_stamps(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Each fetched page stamped with the capture time as ISO text and the
    capture day."""
    pages = _pages(spark, root)
    if run_ts is None:
        run_ts = default_capture_time(pages)
    return pages.select("page_id", capture_text(run_ts).alias("scraped_at"), capture_date(run_ts).alias("ingest_date"))


def captured_records(parsed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Cut-off cards of parsed crawl pages as bronze records: the six text
    fields plus crawl_id and page_no."""
    cards = cards_of_crawls(parsed)
    return stamp_records(cards, run_ts).select("crawl_id", "page_no", *CARD_FIELDS, "scraped_at")


# DuckDB statement for the capture stamps (midnight after the newest crawl day).
CAPTURE_STAMPS_SQL = """
SELECT page_id,
       strftime((SELECT max(crawl_date) FROM listing_pages) + INTERVAL 1 DAY, '%Y-%m-%dT%H:%M:%S') AS scraped_at,
       CAST((SELECT max(crawl_date) FROM listing_pages) + INTERVAL 1 DAY AS DATE) AS ingest_date
FROM listing_pages
"""

