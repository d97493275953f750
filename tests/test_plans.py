"""Catalogue jobs compared with the DuckDB statements beside them, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_root, duck

from folio.plans import catalog, crawl, overview, relational, scans, snapshots, web

PAIRS = {
    "titles_across_sources": (overview.titles_across_sources, overview.TITLES_ACROSS_SOURCES_SQL),
    "clean_authors": (relational.cleaned_authors, relational.CLEAN_AUTHORS_SQL),
    "clean_categories": (relational.cleaned_categories, relational.CLEAN_CATEGORIES_SQL),
    "clean_books": (relational.cleaned_books, relational.CLEAN_BOOKS_SQL),
    "enriched_books": (relational.enriched_books, relational.ENRICHED_BOOKS_SQL),
    "books_with_authors": (relational.books_with_authors, relational.LOOKUP_JOIN_SQL),
    "books_with_dimensions": (relational.books_with_dimensions, relational.STAR_JOIN_SQL),
    "book_completeness": (relational.book_completeness, relational.COMPLETENESS_SQL),
    "orphan_book_keys": (relational.orphan_book_keys, relational.ORPHAN_BOOK_KEYS_SQL),
    "author_book_counts": (relational.author_book_counts, relational.AUTHOR_BOOK_COUNTS_SQL),
    "enriched_quality_summary": (relational.enriched_quality_summary, relational.ENRICHED_QUALITY_SUMMARY_SQL),
    "enriched_books_as_of": (relational.enriched_books_as_of, relational.ENRICHED_BOOKS_AS_OF_SQL),
    "typed_web_records": (web.typed_web_records, web.TYPED_WEB_SQL),
    "valid_web_records": (web.valid_web_records, web.VALID_WEB_SQL),
    "invalid_web_records": (web.invalid_web_records, web.INVALID_WEB_SQL),
    "web_quality_counts": (web.web_quality_counts, web.WEB_QUALITY_COUNTS_SQL),
    "web_quality_by_day": (web.web_quality_by_day, web.WEB_QUALITY_BY_DAY_SQL),
    "web_rejection_reasons": (web.web_rejection_reasons, web.WEB_REJECTION_REASONS_SQL),
    "web_latest_per_product": (web.web_latest_per_product, web.WEB_LATEST_PER_PRODUCT_SQL),
    "web_duplicate_records": (web.web_duplicate_records, web.WEB_DUPLICATE_RECORDS_SQL),
    "web_price_changes": (web.web_price_changes, web.WEB_PRICE_CHANGES_SQL),
    "lenient_web_records": (web.lenient_web_records, web.LENIENT_WEB_SQL),
    "required_web_fields": (web.required_web_fields, web.REQUIRED_WEB_FIELDS_SQL),
    "price_parsing": (web.price_parsing, web.PRICE_PARSING_SQL),
    "availability_stripping": (web.availability_stripping, web.AVAILABILITY_STRIPPING_SQL),
    "rating_mapping": (web.rating_mapping, web.RATING_MAPPING_SQL),
    "capture_time_parsing": (web.capture_time_parsing, web.CAPTURE_TIME_PARSING_SQL),
    "cleaned_catalog": (catalog.cleaned_catalog, catalog.CLEANED_CATALOG_SQL),
    "year_bounding": (catalog.year_bounding, catalog.YEAR_BOUNDING_SQL),
    "decade_bucketing": (catalog.decade_bucketing, catalog.DECADE_BUCKETING_SQL),
    "author_initials": (catalog.author_initials, catalog.AUTHOR_INITIALS_SQL),
    "catalog_decade_counts": (catalog.catalog_decade_counts, catalog.CATALOG_DECADE_COUNTS_SQL),
    "catalog_isbn_conflicts": (catalog.catalog_isbn_conflicts, catalog.CATALOG_ISBN_CONFLICTS_SQL),
    "name_trimming": (snapshots.name_trimming, snapshots.NAME_TRIMMING_SQL),
    "country_codes": (snapshots.country_codes, snapshots.COUNTRY_CODES_SQL),
    "author_projection": (snapshots.author_projection, snapshots.AUTHOR_PROJECTION_SQL),
    "typed_books": (snapshots.typed_books, snapshots.TYPED_BOOKS_SQL),
    "positively_priced_books": (snapshots.positively_priced_books, snapshots.POSITIVELY_PRICED_BOOKS_SQL),
    "books_rated_in_range": (snapshots.books_rated_in_range, snapshots.BOOKS_RATED_IN_RANGE_SQL),
    "newest_book_versions": (snapshots.newest_book_versions, snapshots.NEWEST_BOOK_VERSIONS_SQL),
    "first_books": (snapshots.first_books, snapshots.FIRST_BOOKS_SQL),
    "author_history": (snapshots.author_history, snapshots.AUTHOR_HISTORY_SQL),
    "audit_stamps": (snapshots.audit_stamps, snapshots.AUDIT_STAMPS_SQL),
    "latest_book_state": (snapshots.latest_book_state, snapshots.LATEST_BOOK_STATE_SQL),
    "book_change_log": (snapshots.book_change_log, snapshots.BOOK_CHANGE_LOG_SQL),
    "book_price_history": (snapshots.book_price_history, snapshots.BOOK_PRICE_HISTORY_SQL),
    "author_change_log": (snapshots.author_change_log, snapshots.AUTHOR_CHANGE_LOG_SQL),
    "category_change_log": (snapshots.category_change_log, snapshots.CATEGORY_CHANGE_LOG_SQL),
    "catalog_year_rejections": (catalog.catalog_year_rejections, catalog.CATALOG_YEAR_REJECTIONS_SQL),
    "catalog_publisher_profile": (catalog.catalog_publisher_profile, catalog.CATALOG_PUBLISHER_PROFILE_SQL),
    "snapshot_ingest_totals": (snapshots.snapshot_ingest_totals, snapshots.SNAPSHOT_INGEST_TOTALS_SQL),
    "book_snapshot_scan": (scans.book_snapshot_scan, scans.BOOK_SNAPSHOT_SCAN_SQL),
    "capture_stamps": (crawl.capture_stamps, crawl.CAPTURE_STAMPS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_statement(spark, name, scale):
    job, sql = PAIRS[name]
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_enrichment_keeps_one_row_per_clean_book(spark):
    root = data_root("odd")
    books = relational.cleaned_books(spark, root)
    enriched = relational.enriched_books(spark, root)
    assert enriched.count() == books.count() == enriched.select("book_id").distinct().count()


def test_as_of_newest_day_equals_enrichment(spark):
    import datetime as dt

    root = data_root("sf0.001")
    newest = spark.read.parquet(f"{root}/book_snaps.parquet").agg({"ingest_date": "max"}).first()[0]
    run_ts = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    a = relational.enriched_books_as_of(spark, root, newest, run_ts)
    b = relational.enriched_books(spark, root, run_ts)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


ANSI_SENSITIVE = [
    "clean_books",
    "enriched_books",
    "typed_web_records",
    "invalid_web_records",
    "cleaned_catalog",
    "year_bounding",
    "typed_books",
    "web_latest_per_product",
]


@pytest.mark.parametrize("name", ANSI_SENSITIVE)
def test_job_same_without_ansi(spark, name):
    job, sql = PAIRS[name]
    root = data_root("odd")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(job(spark, root), root, sql)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_column_profile_counts_nulls_blanks_and_values(spark):
    rows = spark.createDataFrame(
        [(1, "a", "d1"), (2, " \t", "d1"), (2, "", "d1"), (None, None, "d1"), (None, "A", "d2")],
        "n int, t string, ingest_date string",
    )
    found = {tuple(r) for r in overview.profile_columns(rows, "x").collect()}
    assert found == {
        ("x", "d1", "n", 4, 1, None, 2),
        ("x", "d1", "t", 4, 1, 2, 3),
        ("x", "d2", "n", 1, 1, None, 0),
        ("x", "d2", "t", 1, 0, 0, 1),
    }


def test_column_profile_estimates_within_five_percent(spark):
    root = data_root("sf0.1")
    rows = spark.read.parquet(f"{root}/web_records.parquet")
    found = {(str(r.ingest_date), r.column_name): r.distinct_approx for r in overview.profile_columns(rows, "web_records").collect()}
    for name in ("availability", "rating"):
        exact = duck(root).execute(f"SELECT ingest_date, count(DISTINCT {name}) FROM web_records GROUP BY 1").fetchall()
        assert all(abs(found[str(day), name] - n) <= 0.05 * n for day, n in exact)
