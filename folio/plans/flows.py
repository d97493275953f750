"""End-to-end catalogue flows: sources to bronze, bronze to silver.

Each flow reads its inputs, runs the cleaning plan and publishes through the
sinks.  Paths come from the caller; nothing here knows a particular lake.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions import parse_iso_instant
from folio.functions.temporal import as_utc
from folio.operators.quality import counts_from_groups, grouped_rows, invalid_from_groups, passes_all
from folio.plans.catalog import MAX_YEAR, clean_catalog
from folio.plans.crawl import captured_records, default_capture_time, failed_crawls
from folio.sources.pages import crawl_pages
from folio.plans.relational import default_run_time, enrich_histories
from folio.plans.web import RAW_COLUMNS, clean_web_lenient, type_web_records, web_rules
from folio.sinks.publish import Destination, publish_mirrored, publish_overwrite
from folio.sinks.snapshots import write_csv_snapshot, write_json_snapshot, write_parquet_snapshot, write_partitions
from folio.sinks.storage import exists
from folio.sources.exports import read_export_csv
from folio.sources.files import read_jdbc_table, scan_bronze_csv, scan_json_arrays

log = logging.getLogger(__name__)

# Bronze folders of the relational source tables.
RELATIONAL_TABLES = ("authors", "categories", "books")

# How many failed crawls are named in the log; all of them are returned.
FAILED_CRAWLS_LOGGED = 20

# Six text fields of a scraped web record.
WEB_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# Bronze record of a crawl: its crawl and page, the six text fields and the day.
CAPTURED_RECORD_SCHEMA = T.StructType(
    [T.StructField("crawl_id", T.LongType()), T.StructField("page_no", T.IntegerType())]
    + WEB_RECORD_SCHEMA.fields
    + [T.StructField("ingest_date", T.DateType())]
)


@dataclass
class QualityRun:
    """Outputs of a quality split: valid rows, distinct invalid rows and a
    one-row count table."""

    valid: DataFrame
    invalid: DataFrame
    counts: DataFrame
    written: list[bool]


def _log_preview(df: DataFrame, n: int, what: str) -> list:
    """Take ``n`` rows for inspection (a limit, not a scan of everything) and log them."""
    rows = df.take(n) if n > 0 else []
    log.info("%s preview:\n%s", what, "\n".join(str(r) for r in rows))
    return rows


# Relational flow ---------------------------------------------------------


def relational_flow(
    spark: SparkSession,
    bronze_root: str,
    destinations: Sequence[Destination],
    run_ts: dt.datetime | None = None,
    preview: int = 5,
) -> DataFrame:
    """Dated Parquet bronze of authors, categories and books to the enriched
    book table, published to every destination (computed once)."""
    authors, categories, books = (spark.read.parquet(f"{bronze_root.rstrip('/')}/{t}") for t in RELATIONAL_TABLES)
    if run_ts is None:
        run_ts = default_run_time(authors, categories, books)
    enriched = enrich_histories(authors, categories, books, run_ts)
    written = publish_mirrored(enriched, destinations)
    # Preview the published rows: reading a few rows of a written file is cheap,
    # while previewing the plan itself would run its aggregations a second time.
    published = [d.path for d, w in zip(destinations, written) if w]
    _log_preview(spark.read.parquet(published[0]) if published else enriched, preview, "enriched books")
    return enriched


def extract_relational_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    bronze_root: str,
    run_date: dt.date,
) -> DataFrame:
    """Land each source table whole as the Parquet snapshot of ``run_date``
    (a rerun replaces that day only) and report rows and columns per table
    plus the total rows.  The first failing table stops the job."""
    report = []
    for name, df in tables.items():
        path = f"{bronze_root.rstrip('/')}/{name}"
        write_parquet_snapshot(df, path, run_date)
        landed = spark.read.parquet(path).filter(F.col("ingest_date") == F.lit(run_date))
        report.append((name, landed.count(), len(df.columns)))
    schema = "table_name string, row_count bigint, column_count int"
    per_table = spark.createDataFrame(report, schema)
    total = per_table.agg(
        F.lit(None).cast("string").alias("table_name"),
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.lit(None).cast("int").alias("column_count"),
    )
    return per_table.unionByName(total)


@dataclass(frozen=True)
class SourceTable:
    """A database table read with a range split on a numeric key."""

    table: str
    key: str
    lower: int
    upper: int
    ranges: int


def extract_database(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, SourceTable],
    bronze_root: str,
    run_date: dt.date,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Full snapshot of each database table into dated Parquet bronze.

    Each table is read whole with parallel range queries on its key (see
    ``read_jdbc_table``), keeping declared types; the report is that of
    ``extract_relational_snapshot``.
    """
    frames = {
        name: read_jdbc_table(spark, url, t.table, t.key, t.lower, t.upper, t.ranges, properties)
        for name, t in tables.items()
    }
    return extract_relational_snapshot(spark, frames, bronze_root, run_date)


# Web flows -----------------------------------------------------------------


def scan_web_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Every day of the JSON Lines web bronze under ``path`` (six text fields
    and ingest_date from the folder)."""
    schema = T.StructType([*WEB_RECORD_SCHEMA.fields, T.StructField("ingest_date", T.DateType())])
    return spark.read.schema(schema).json(path)


def web_quality_run(
    raw: DataFrame,
    destinations: Sequence[Destination],
    invalid_path: str | None = None,
) -> QualityRun:
    """Type raw records, publish valid rows to the destinations and keep
    distinct invalid rows apart.  Invalid rows are a warning, not an error.

    Valid rows stream straight from the input.  Distinct invalid rows and
    the counts both come from one grouping of the typed rows by their full
    value, kept (memory, then disk) while both are written.
    """
    rules = web_rules()
    typed = type_web_records(raw)
    valid = typed.filter(passes_all(rules))
    groups = grouped_rows(typed, rules).persist(StorageLevel.MEMORY_AND_DISK)
    invalid, counts = invalid_from_groups(groups), counts_from_groups(groups)
    written = publish_mirrored(valid, destinations)
    if invalid_path is not None:
        publish_overwrite(invalid, invalid_path)
    summary = counts.first()
    groups.unpersist()
    if summary.has_invalid:
        log.warning("%d distinct invalid web records", summary.invalid_rows)
    return QualityRun(valid, invalid, counts, written)


def web_flow(
    spark: SparkSession,
    bronze_path: str,
    destinations: Sequence[Destination],
    invalid_path: str | None = None,
) -> QualityRun:
    """All bronze days of web records to write-once silver."""
    raw = scan_web_bronze(spark, bronze_path).drop("ingest_date")
    return web_quality_run(raw, destinations, invalid_path)


def utc_date(instant) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def lenient_web_flow(spark: SparkSession, source: str, destination: str) -> tuple[DataFrame, int, int]:
    """JSON array files to silver partitioned by capture day.

    Returns the cleaned rows with ``scraped_date`` and the raw and kept row
    counts.  The target is fully replaced.  Each file is parsed once.
    """
    raw = scan_json_arrays(spark, source)
    seen = Observation("lenient_web_raw")
    observed = raw.observe(seen, F.count(F.lit(1)).alias("raw_rows"))
    clean = clean_web_lenient(observed).withColumn("scraped_date", utc_date(parse_iso_instant("scraped_at")))
    publish_overwrite(clean, destination, partition_by=["scraped_date"])
    # The kept count comes from the written files' metadata.  If no record
    # survives, Spark drops the observed part of the plan and the records are
    # counted again.
    kept = spark.read.schema(clean.schema).parquet(destination).count()
    return clean, seen.get["raw_rows"] if kept else raw.count(), kept


def extract_web_snapshot(
    spark: SparkSession,
    pages: DataFrame,
    bronze_path: str,
    run_ts: dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Listing pages to dated JSON bronze records.

    Each record keeps the crawl and page it came from next to its six text
    fields.  Returns the landed records of the day (read back) and the
    crawls that produced no record, which are reported as failed; other
    crawls still land.
    """
    if run_ts is None:
        run_ts = default_capture_time(pages)
    day = as_utc(run_ts).date()
    # Pages are parsed once; records and the failure report both come from
    # the parsed pages (HTML dropped), kept while both are computed.
    parsed = crawl_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_json_snapshot(captured_records(parsed, run_ts), bronze_path, day)
        failed = failed_crawls(parsed)
        sample = failed.orderBy("crawl_id").limit(FAILED_CRAWLS_LOGGED).collect()
    finally:
        parsed.unpersist()
    if sample:
        log.warning(
            "crawls without records (first %d shown; the full list is returned): %s",
            len(sample),
            ", ".join(f"{r.crawl_id} ({r.crawl_date})" for r in sample),
        )
    landed = spark.read.schema(CAPTURED_RECORD_SCHEMA).json(bronze_path).filter(F.col("ingest_date") == F.lit(day))
    return landed.drop("ingest_date"), failed


def crawl_to_silver(
    spark: SparkSession,
    pages: DataFrame,
    bronze_path: str,
    destinations: Sequence[Destination],
    run_ts: dt.datetime | None = None,
    invalid_path: str | None = None,
) -> QualityRun:
    """Listing pages to bronze records, then typed and checked records to
    write-once silver, with invalid rows and counts."""
    if run_ts is None:
        run_ts = default_capture_time(pages)
    extract_web_snapshot(spark, pages, bronze_path, run_ts)
    day = as_utc(run_ts).date()
    raw = scan_web_bronze(spark, bronze_path).filter(F.col("ingest_date") == F.lit(day)).drop("ingest_date")
    return web_quality_run(raw, destinations, invalid_path)


def incremental_web_flow(
    spark: SparkSession,
    bronze: DataFrame,
    silver_path: str,
    ledger_path: str,
) -> list[dt.date]:
    """Process only bronze days not yet recorded in the ledger.

    Valid rows of each new day are written to the day's silver partition
    (replacing a partial write left by a stopped run), then the days are
    appended to the ledger.  Returns the days processed.
    """
    days = bronze.select("ingest_date").distinct()
    if exists(spark, ledger_path):
        days = days.join(spark.read.parquet(ledger_path), on="ingest_date", how="left_anti")
    todo = sorted(r.ingest_date for r in days.toLocalIterator())
    if not todo:
        return []
    batch = bronze.filter(F.col("ingest_date").isin(todo))
    typed = type_web_records(batch, keep=["ingest_date"])
    valid = typed.filter(passes_all(web_rules()))
    write_partitions(valid, silver_path, "parquet", ["ingest_date"])
    # A day without valid rows is written too, so that nothing of a stopped run stays.
    filled = {r.ingest_date for r in valid.select("ingest_date").distinct().toLocalIterator()}
    for day in sorted(set(todo) - filled):
        write_parquet_snapshot(valid.drop("ingest_date").limit(0), silver_path, day)
    spark.createDataFrame([(d,) for d in todo], "ingest_date date").write.mode("append").parquet(ledger_path)
    return todo


# CSV flow ------------------------------------------------------------------


def csv_flow(
    spark: SparkSession,
    export_path: str,
    bronze_path: str,
    destinations: Sequence[Destination],
    run_date: dt.date,
    max_year: int = MAX_YEAR,
) -> DataFrame:
    """Export files to a dated CSV bronze snapshot, then the cleaned
    catalogue history to write-once silver.  Header names are normalised to
    snake case in bronze."""
    export = read_export_csv(spark, export_path)
    export = export.toDF(*[c.strip().lower().replace("-", "_") for c in export.columns])
    write_csv_snapshot(export, bronze_path, run_date)
    history = scan_bronze_csv(spark, bronze_path).drop("ingest_date")
    clean = clean_catalog(history, max_year)
    publish_mirrored(clean, destinations)
    return clean
