"""Dated bronze snapshots.

A snapshot is a dataset partitioned by its day column.  A day is written to its
own folder, so a rerun replaces exactly that day, also when it has no rows any
more or a stopped run left part of it, and keeps every other day.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from folio.sources.dialects import BRONZE_CSV_WRITE


@contextmanager
def _microseconds(spark: SparkSession, fmt: str):
    """Parquet timestamps in microseconds; Spark has no writer option for this."""
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key, None)
    if fmt == "parquet":
        spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if fmt == "parquet":
            spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def write_dated_snapshot(
    df: DataFrame,
    path: str,
    fmt: str,
    day,
    date_column: str = "ingest_date",
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as the snapshot of ``day`` under ``path``.

    ``df`` must not hold ``date_column``; the folder name carries it.
    """
    folder = f"{path.rstrip('/')}/{date_column}={day}"
    with _microseconds(df.sparkSession, fmt):
        df.write.mode("overwrite").format(fmt).options(**(options or {})).save(folder)


def write_partitions(
    df: DataFrame,
    path: str,
    fmt: str,
    partition_columns: list[str],
    options: dict[str, str] | None = None,
) -> None:
    """Replace the partitions of ``path`` that ``df`` holds, keeping the rest."""
    with _microseconds(df.sparkSession, fmt):
        (
            df.write.mode("overwrite")
            .format(fmt)
            .options(**(options or {}), partitionOverwriteMode="dynamic")
            .partitionBy(*partition_columns)
            .save(path)
        )


def write_csv_snapshot(df: DataFrame, path: str, day, date_column: str = "ingest_date") -> None:
    """UTF-8 semicolon CSV snapshot of ``day``."""
    write_dated_snapshot(df, path, "csv", day, date_column, BRONZE_CSV_WRITE)


def write_json_snapshot(df: DataFrame, path: str, day, date_column: str = "ingest_date") -> None:
    """UTF-8 JSON Lines snapshot of ``day``; non-ASCII written as itself and
    null fields written out."""
    write_dated_snapshot(
        df, path, "json", day, date_column, {"encoding": "UTF-8", "ignoreNullFields": "false"}
    )


def write_parquet_snapshot(df: DataFrame, path: str, day, date_column: str = "ingest_date") -> None:
    """Parquet snapshot of ``day`` with microsecond timestamps."""
    write_dated_snapshot(df, path, "parquet", day, date_column)
