"""Continuous web quality split: valid records to silver, invalid records
apart, running counts per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.operators.quality import passes_all
from folio.plans.web import type_web_records, web_rules
from folio.sinks.snapshots import write_partitions

BATCH_COLUMN = "batch_id"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    write_partitions(df.withColumn(BATCH_COLUMN, F.lit(batch_id)), path, "parquet", [BATCH_COLUMN])


def start_web_quality_stream(
    records: DataFrame,
    valid_path: str,
    invalid_path: str,
    counts_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Type and check a stream of raw web records.

    Each micro-batch writes its valid rows, its invalid rows and one row of
    counts into folders keyed by batch id; a replayed batch (after a restart)
    overwrites its own folders, so nothing is lost or repeated.  Invalid rows
    are kept with repeats; read them with ``distinct`` for the set of invalid
    records.
    """
    rules = web_rules()

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = type_web_records(batch).withColumn("__ok", passes_all(rules)).persist()
        try:
            _write_batch(typed.filter("__ok").drop("__ok"), valid_path, batch_id)
            _write_batch(typed.filter(~F.col("__ok")).drop("__ok"), invalid_path, batch_id)
            counts = typed.agg(
                F.count_if("__ok").cast("bigint").alias("valid_rows"),
                F.count_if(~F.col("__ok")).cast("bigint").alias("invalid_rows"),
            )
            _write_batch(counts, counts_path, batch_id)
        finally:
            typed.unpersist()

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batches(spark, path: str) -> DataFrame:
    """Rows written by a batch-keyed stream, without the batch id."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def running_counts(spark, counts_path: str) -> DataFrame:
    """Valid and invalid rows over every batch written so far."""
    return spark.read.parquet(counts_path).agg(
        F.sum("valid_rows").cast("bigint").alias("valid_rows"),
        F.sum("invalid_rows").cast("bigint").alias("invalid_rows"),
    )
