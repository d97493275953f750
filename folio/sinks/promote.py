"""Promotion of staged datasets to the lake.

Files matching a pattern are copied byte for byte, keeping their path
relative to the source root (and so any partition folders).  The copy runs
in Spark tasks, which receive paths and stream the bytes through
``pyarrow.fs``.

A destination that already holds other data files, or that ``pyarrow.fs``
cannot open (Hadoop-only schemes such as ``s3a://``), is overwritten as rows
instead: Spark reads the matching files and writes them with the same partition
folders.  Either way rows are then
reconciled by reading both sides with Spark.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.sinks.files import copy_files
from folio.sinks.storage import exists, file_uri
from folio.sources.files import file_manifest

PROMOTION_SCHEMA = T.StructType(
    [
        T.StructField("files_total", T.LongType()),
        T.StructField("files_copied", T.LongType()),
        T.StructField("rows_source", T.LongType()),
        T.StructField("rows_target", T.LongType()),
    ]
)

SOURCES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("files_total", T.LongType()),
        T.StructField("files_copied", T.LongType()),
        T.StructField("rows_copied", T.LongType()),
    ]
)


class PromotionError(RuntimeError):
    """A dataset could not be promoted."""


def _copy_files(spark: SparkSession, source: str, destination: str, pattern: str) -> int:
    """Copy matching non-empty files; returns how many were written."""
    return copy_files(file_manifest(spark, source, pattern), file_uri(spark, source), file_uri(spark, destination))


def _holds_others(spark: SparkSession, source_files: DataFrame, destination: str, pattern: str) -> bool:
    """True when ``destination`` has data files that the source does not have."""
    return not file_manifest(spark, destination, pattern).join(source_files, "key", "left_anti").isEmpty()


def _byte_copy_supported(*paths: str) -> bool:
    try:
        for path in paths:
            pafs.FileSystem.from_uri(path)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, ValueError, OSError):
        return False
    return True


def _copy_rows(spark: SparkSession, source: str, destination: str, pattern: str, fmt: str, keys: list[str]) -> int:
    """Copy the dataset as rows, keeping partition folders; returns the number
    of data files written."""
    partition_columns = [part.split("=", 1)[0] for part in keys[0].split("/")[:-1] if "=" in part]
    rows = spark.read.format(fmt).option("pathGlobFilter", pattern).load(source)
    writer = rows.write.mode("overwrite").format(fmt)
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    writer.save(destination)
    return file_manifest(spark, destination, pattern).count()


def _rows(spark: SparkSession, path: str, fmt: str, pattern: str) -> int:
    return spark.read.format(fmt).option("pathGlobFilter", pattern).load(path).count()


def promote_dataset(
    spark: SparkSession,
    source: str,
    destination: str,
    pattern: str = "*.parquet",
    fmt: str = "parquet",
    allow_empty: bool = False,
    method: str = "auto",
) -> DataFrame:
    """Copy a staged dataset and report files found, files copied, rows at
    the source and rows read back at the destination.

    ``method`` is ``bytes`` (file copies), ``rows`` (Spark read and write,
    keeping partition folders; files copied counts the files written) or
    ``auto`` (bytes when ``pyarrow.fs`` can open both sides and the
    destination holds no other data files).  An empty
    or missing source fails unless ``allow_empty``; a copy that fails, or a
    destination whose rows differ from the source, fails.
    """
    manifest = file_manifest(spark, source, pattern)
    found = manifest.count()
    if found == 0:
        if not allow_empty:
            raise PromotionError(f"nothing to promote under {source}")
        return spark.createDataFrame([(0, 0, 0, 0)], PROMOTION_SCHEMA)
    if method not in ("auto", "bytes", "rows"):
        raise ValueError(f"unknown copy method {method!r}")
    by_bytes = method == "bytes" or (
        method == "auto"
        and _byte_copy_supported(file_uri(spark, source), file_uri(spark, destination))
        and not _holds_others(spark, manifest, destination, pattern)
    )
    if by_bytes:
        copied = _copy_files(spark, source, destination, pattern)
        complete = copied == found
    else:
        sample = [r.key for r in manifest.limit(1).collect()]
        copied = _copy_rows(spark, source, destination, pattern, fmt, sample)
        complete = copied > 0
    rows_source = _rows(spark, source, fmt, pattern)
    rows_target = _rows(spark, destination, fmt, pattern)
    if not complete or rows_source != rows_target:
        raise PromotionError(
            f"promotion of {source} incomplete: {copied}/{found} files, {rows_target}/{rows_source} rows"
        )
    return spark.createDataFrame([(found, copied, rows_source, rows_target)], PROMOTION_SCHEMA)


def promote_sources(
    spark: SparkSession,
    sources: Mapping[str, str],
    lake_root: str,
    pattern: str = "*.parquet",
    fmt: str = "parquet",
) -> DataFrame:
    """Promote each staged folder to ``lake_root/<prefix>``.

    One row per mapped prefix with files found, files copied and rows copied
    (zeros when its folder is missing or empty), and one row with ``source``
    null holding the sums.
    """
    rows = []
    for prefix, folder in sources.items():
        if not exists(spark, folder):
            rows.append((prefix, 0, 0, 0))
            continue
        report = promote_dataset(
            spark, folder, f"{lake_root.rstrip('/')}/{prefix}", pattern, fmt, allow_empty=True
        ).first()
        rows.append((prefix, report.files_total, report.files_copied, report.rows_target))
    per_source = spark.createDataFrame(rows, SOURCES_SCHEMA)
    return per_source.rollup("source").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("files_total", "files_copied", "rows_copied")]
    )
