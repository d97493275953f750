"""Plain scans of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.sources.files import scan_parquet
from folio.sources.tables import table_path


def book_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the book snapshot directory with its stored types."""
    return scan_parquet(spark, table_path(root, "book_snaps"))


# DuckDB statement for the scan above.
BOOK_SNAPSHOT_SCAN_SQL = "SELECT * FROM book_snaps"
