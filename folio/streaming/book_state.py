"""Current book table kept up to date from a stream of daily snapshots.

The keyed target is stored merge-on-read:

* every micro-batch appends its newest row per book to ``log/batch_id=<n>``
  (a replayed batch overwrites its own folder),
* ``compact`` folds everything up to batch ``n`` into
  ``base/covered=<n>``,
* the current state is the newest row per book over the newest committed
  base and the log batches after it.

"Newest by snapshot day" is idempotent and order-free, so replays and
duplicate deliveries change nothing.  A base counts only once its write
committed (Spark's ``_SUCCESS`` marker), so a compaction stopped midway is
ignored.  Old folders are never deleted here; log batches covered by a base
are pruned from reads by their partition value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.operators.shaping import newest_per_key
from folio.sinks.snapshots import write_partitions
from folio.sinks.storage import exists, list_folders

BATCH_COLUMN = "batch_id"
COVERED_PREFIX = "covered="


def start_upsert_stream(
    snapshots: DataFrame,
    target: str,
    checkpoint: str,
    key: str = "book_id",
    date_column: str = "ingest_date",
    available_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of snapshot rows into the keyed target.

    With ``compact_every`` set, every that many batches the log is folded
    into a new base after the batch is written, which bounds the log a read
    has to merge.  A replayed batch repeats the same, idempotent compaction.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        newest = newest_per_key(batch, [key], date_column)
        write_partitions(newest.withColumn(BATCH_COLUMN, F.lit(batch_id)), f"{target}/log", "parquet", [BATCH_COLUMN])
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, target, key, date_column)

    writer = snapshots.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest_base(spark: SparkSession, target: str) -> int | None:
    covered = [
        int(name[len(COVERED_PREFIX):])
        for name in list_folders(spark, f"{target}/base")
        if name.startswith(COVERED_PREFIX) and exists(spark, f"{target}/base/{name}/_SUCCESS")
    ]
    return max(covered) if covered else None


def _merged(spark: SparkSession, target: str, key: str, date_column: str) -> tuple[DataFrame, int | None]:
    """Newest row per key (day column kept) and the last log batch included."""
    covered = _latest_base(spark, target)
    parts = []
    if covered is not None:
        parts.append(spark.read.parquet(f"{target}/base/{COVERED_PREFIX}{covered}"))
    last = covered
    if exists(spark, f"{target}/log"):
        log = spark.read.parquet(f"{target}/log")
        if covered is not None:
            log = log.filter(F.col(BATCH_COLUMN) > covered)
        newest_batch = log.agg(F.max(BATCH_COLUMN)).first()[0]
        if newest_batch is not None:
            last = newest_batch
        parts.append(log.drop(BATCH_COLUMN))
    if not parts:
        raise FileNotFoundError(f"no keyed state under {target}")
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return newest_per_key(merged, [key], date_column), last


def current_state(
    spark: SparkSession, target: str, key: str = "book_id", date_column: str = "ingest_date"
) -> DataFrame:
    """One row per key: its row from the newest snapshot day seen, with that
    day as ``last_seen_date``."""
    state, _ = _merged(spark, target, key, date_column)
    return state.withColumnRenamed(date_column, "last_seen_date")


def compact(spark: SparkSession, target: str, key: str = "book_id", date_column: str = "ingest_date") -> int | None:
    """Fold the newest base and the log batches after it into a new base;
    returns the last batch it covers (None when there is nothing yet)."""
    state, last = _merged(spark, target, key, date_column)
    if last is None or last == _latest_base(spark, target):
        return last
    state.write.mode("overwrite").parquet(f"{target}/base/{COVERED_PREFIX}{last}")
    return last
