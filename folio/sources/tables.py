"""Named Parquet tables under a root folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` (a file or a
    folder of files, partitioned or not)."""
    return spark.read.parquet(table_path(root, name))


def newest_date(frames: Sequence[DataFrame], column: str = "ingest_date") -> dt.date | None:
    """Newest value of ``column`` over several tables (one small aggregate)."""
    parts = [f.select(F.max(column).alias("d")) for f in frames]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(F.max("d")).first()[0]
