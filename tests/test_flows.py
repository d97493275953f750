"""End-to-end flows on the smallest tables: bronze landed in a test folder,
silver read back and compared with the DuckDB statements of the jobs."""

from __future__ import annotations

import datetime as dt
import os

from conftest import assert_same_rows, data_root
from pyspark.sql import functions as F

from folio.plans import flows
from folio.plans.relational import ENRICHED_BOOKS_SQL
from folio.plans.web import TYPED_WEB_BY_DAY_SQL, VALID_WEB_RULE_SQL, VALID_WEB_SQL, type_web_records
from folio.sinks.publish import Destination
from folio.sinks.snapshots import write_partitions

TABLES = {"authors": "author_snaps", "categories": "category_snaps", "books": "book_snaps"}


def _table(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def test_relational_flow_and_rerun(spark, scratch):
    root = data_root("sf0.001")
    bronze = os.path.join(scratch, "bronze")
    for prefix, name in TABLES.items():
        write_partitions(_table(spark, root, name), os.path.join(bronze, prefix), "parquet", ["ingest_date"])
    dests = [Destination(os.path.join(scratch, d), "overwrite", files=1) for d in ("silver", "copy")]
    flows.relational_flow(spark, bronze, dests)
    for d in ("silver", "copy"):
        folder = os.path.join(scratch, d)
        assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1
        assert_same_rows(spark.read.parquet(folder), root, ENRICHED_BOOKS_SQL)
    # Rerunning the same day (after replacing it) gives the same silver.
    books = _table(spark, root, "book_snaps")
    newest = books.agg(F.max("ingest_date")).first()[0]
    write_partitions(books.filter(F.col("ingest_date") == newest), os.path.join(bronze, "books"), "parquet",
                     ["ingest_date"])
    flows.relational_flow(spark, bronze, dests[:1])
    assert_same_rows(spark.read.parquet(os.path.join(scratch, "silver")), root, ENRICHED_BOOKS_SQL)


def test_extract_relational_snapshot(spark, scratch):
    root = data_root("sf0.001")
    frames = {p: _table(spark, root, n).drop("ingest_date") for p, n in TABLES.items()}
    day = dt.date(2030, 1, 1)
    report = flows.extract_relational_snapshot(spark, frames, os.path.join(scratch, "bronze"), day)
    got = {r.table_name: (r.row_count, r.column_count) for r in report.collect()}
    sizes = {p: _table(spark, root, n).count() for p, n in TABLES.items()}
    assert got == {"authors": (sizes["authors"], 3), "categories": (sizes["categories"], 2),
                   "books": (sizes["books"], 8), None: (sum(sizes.values()), None)}
    flows.extract_relational_snapshot(spark, frames, os.path.join(scratch, "bronze"), day)
    assert spark.read.parquet(os.path.join(scratch, "bronze", "books")).count() == sizes["books"]


def test_web_flow_write_once(spark, scratch):
    root = data_root("sf0.001")
    bronze = os.path.join(scratch, "bronze")
    write_partitions(_table(spark, root, "web_records"), bronze, "json", ["ingest_date"],
                     {"ignoreNullFields": "false"})
    silver = os.path.join(scratch, "silver")
    run = flows.web_flow(spark, bronze, [Destination(silver, "once")], os.path.join(scratch, "invalid"))
    assert run.written == [True]
    assert_same_rows(spark.read.parquet(silver), root, VALID_WEB_SQL)
    counts = run.counts.first()
    assert counts.raw_rows == _table(spark, root, "web_records").count()
    assert counts.invalid_rows == spark.read.parquet(os.path.join(scratch, "invalid")).count()
    again = flows.web_flow(spark, bronze, [Destination(silver, "once")])
    assert again.written == [False]


def test_incremental_web_flow(spark, scratch):
    root = data_root("sf0.001")
    bronze = _table(spark, root, "web_records")
    days = sorted(r[0] for r in bronze.select("ingest_date").distinct().collect())
    silver, ledger = os.path.join(scratch, "silver"), os.path.join(scratch, "ledger")
    assert flows.incremental_web_flow(spark, bronze.filter(F.col("ingest_date") <= days[2]), silver, ledger) == days[:3]
    # A stopped run left part of day 4 behind without recording it.
    partial = type_web_records(bronze.filter(F.col("ingest_date") == days[3]).limit(3), keep=["ingest_date"])
    write_partitions(partial, silver, "parquet", ["ingest_date"])
    assert flows.incremental_web_flow(spark, bronze, silver, ledger) == days[3:]
    assert flows.incremental_web_flow(spark, bronze, silver, ledger) == []
    expected = f"SELECT * FROM ({TYPED_WEB_BY_DAY_SQL}) WHERE {VALID_WEB_RULE_SQL}"
    assert_same_rows(spark.read.parquet(silver), root, expected)


def test_crawl_to_silver(spark, scratch):
    root = data_root("sf0.001")
    pages = _table(spark, root, "listing_pages")
    run_ts = dt.datetime(2025, 7, 1, 12, 30, tzinfo=dt.timezone.utc)
    silver = os.path.join(scratch, "silver")
    run = flows.crawl_to_silver(spark, pages, os.path.join(scratch, "bronze"), [Destination(silver, "once")], run_ts)
    bronze = spark.read.json(os.path.join(scratch, "bronze"))
    assert {r.ingest_date for r in bronze.select("ingest_date").distinct().collect()} == {dt.date(2025, 7, 1)}
    assert {r.scraped_at for r in bronze.select("scraped_at").distinct().collect()} == {"2025-07-01T12:30:00"}
    counts = run.counts.first()
    assert counts.raw_rows == bronze.count()
    assert spark.read.parquet(silver).count() == counts.valid_rows


def test_lenient_web_flow_counts(spark, scratch):
    import json

    folder = os.path.join(scratch, "arrays")
    os.makedirs(folder)
    # Records made up for the test: kept, no title, zero price, no availability.
    records = [
        {"Title": "A", "price": "£1.50", "availability": "x", "rating": "One", "product_page_url": "a",
         "scraped_at": "2025-06-01T23:30:00-02:00"},
        {"Title": None, "price": "£2", "availability": "x", "rating": "One", "product_page_url": "b",
         "scraped_at": "2025-06-01"},
        {"Title": "C", "price": "£0.00", "availability": "x", "rating": "One", "product_page_url": "c",
         "scraped_at": "2025-06-01"},
        {"Title": "D", "price": "£3", "availability": None, "rating": "One", "product_page_url": "d",
         "scraped_at": "2025-06-01"},
    ]
    with open(os.path.join(folder, "books.json"), "w", encoding="utf-8") as f:
        json.dump(records, f)
    target = os.path.join(scratch, "silver")
    _, raw_rows, kept = flows.lenient_web_flow(spark, os.path.join(folder, "*.json"), target)
    assert (raw_rows, kept) == (4, 1)
    row = spark.read.parquet(target).first()
    assert (row.title, row.price, row.scraped_date) == ("A", 1.5, dt.date(2025, 6, 2))


def test_crawl_extract_rerun_replaces_the_day(spark, scratch):
    root = data_root("sf0.001")
    pages = _table(spark, root, "listing_pages")
    bronze = os.path.join(scratch, "bronze")
    first = dt.datetime(2025, 7, 1, 8, 0, tzinfo=dt.timezone.utc)
    second = dt.datetime(2025, 7, 1, 9, 30, 0, 250000, tzinfo=dt.timezone.utc)
    other_day = dt.datetime(2025, 7, 2, 8, 0, tzinfo=dt.timezone.utc)
    records, _ = flows.extract_web_snapshot(spark, pages, bronze, first)
    n = records.count()
    flows.extract_web_snapshot(spark, pages, bronze, other_day)
    flows.extract_web_snapshot(spark, pages, bronze, second)
    landed = spark.read.json(bronze)
    stamps = {(r.ingest_date, r.scraped_at) for r in landed.select("ingest_date", "scraped_at").distinct().collect()}
    assert stamps == {(dt.date(2025, 7, 1), "2025-07-01T09:30:00.250000"), (dt.date(2025, 7, 2), "2025-07-02T08:00:00")}
    assert landed.count() == 2 * n
