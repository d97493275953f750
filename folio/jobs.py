"""Named catalogue jobs: each reads the source tables under a folder and
returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from folio.plans import catalog, crawl, matching, overview, prices, relational, scans, snapshots, web

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Relational snapshots: cleaning and enrichment.
    "clean_authors": relational.cleaned_authors,
    "clean_categories": relational.cleaned_categories,
    "clean_books": relational.cleaned_books,
    "enrich_books": relational.enriched_books,
    "enrich_as_of_date": relational.enriched_books_as_of,
    "books_with_authors": relational.books_with_authors,
    "books_with_dimensions": relational.books_with_dimensions,
    "book_completeness": relational.book_completeness,
    "orphan_book_keys": relational.orphan_book_keys,
    "author_book_counts": relational.author_book_counts,
    "enriched_quality_summary": relational.enriched_quality_summary,
    "category_price_quantiles": relational.category_price_quantiles,
    # Snapshot histories.
    "latest_book_state": snapshots.latest_book_state,
    "book_change_log": snapshots.book_change_log,
    "author_change_log": snapshots.author_change_log,
    "category_change_log": snapshots.category_change_log,
    "book_price_history": snapshots.book_price_history,
    "newest_book_versions": snapshots.newest_book_versions,
    "ingest_totals": snapshots.snapshot_ingest_totals,
    "book_snapshot_scan": scans.book_snapshot_scan,
    # Web records.
    "clean_web_records": web.typed_web_records,
    "valid_web_records": web.valid_web_records,
    "invalid_web_records": web.invalid_web_records,
    "web_quality_counts": web.web_quality_counts,
    "web_quality_by_day": web.web_quality_by_day,
    "web_rejection_reasons": web.web_rejection_reasons,
    "web_latest_per_product": web.web_latest_per_product,
    "web_price_changes": web.web_price_changes,
    "web_distinct_products": web.web_distinct_products,
    "web_duplicate_records": web.web_duplicate_records,
    "clean_web_lenient": web.lenient_web_records,
    # CSV catalogue.
    "clean_catalog": catalog.cleaned_catalog,
    "catalog_decade_counts": catalog.catalog_decade_counts,
    "catalog_isbn_conflicts": catalog.catalog_isbn_conflicts,
    "catalog_distinct_estimates": catalog.catalog_distinct_estimates,
    "catalog_year_rejections": catalog.catalog_year_rejections,
    "catalog_publisher_profile": catalog.catalog_publisher_profile,
    # Crawled listing pages.
    "product_cards": crawl.page_product_cards,
    "listing_cards": crawl.page_cutoff_cards,
    "crawl_page_report": crawl.crawl_page_report,
    # Several sources together.
    "bronze_column_profile": overview.bronze_column_profile,
    "titles_across_sources": overview.titles_across_sources,
    "missing_author_suggestions": matching.missing_author_suggestions,
    "catalog_works": matching.catalog_works,
    "shop_price_vs_own": prices.shop_price_vs_own,
    "web_price_outliers": prices.web_price_outliers,
}
