"""Continuous catalogue cleaning: landed rows cleaned and appended to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from folio.plans.catalog import MAX_YEAR, clean_catalog


def start_catalog_stream(
    rows: DataFrame,
    silver: str,
    checkpoint: str,
    max_year: int = MAX_YEAR,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean arriving catalogue rows and append them to Parquet silver.

    Spark's file sink commits each batch in its metadata log, so readers of
    ``silver`` see every row exactly once across restarts.
    """
    clean = clean_catalog(rows.drop("ingest_date"), max_year)
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(silver)
