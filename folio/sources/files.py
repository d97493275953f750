"""File sources: bronze CSV, JSON arrays, Parquet and file listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.sinks.storage import exists, first_line, list_files, list_folders, qualified
from folio.sources.dialects import BRONZE_CSV_READ

MANIFEST_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("size_bytes", T.LongType())])


def scan_bronze_csv(spark: SparkSession, path: str) -> DataFrame:
    """All dated CSV snapshots under ``path`` as text columns plus the day
    from the folder name.  Short rows are padded with nulls and long rows cut
    to the header's width.  Days whose headers differ are read apart and joined
    by column name; a column that a day lacks is null there.  Multi-line
    records make each file one task; parallelism comes from the number of files."""
    headers: dict[str, list[str]] = {}
    for day in sorted(list_folders(spark, path)):
        folder = f"{path.rstrip('/')}/{day}"
        files = sorted(name for name in list_files(spark, folder) if not name.startswith(("_", ".")))
        if files:
            headers.setdefault(first_line(spark, f"{folder}/{files[0]}"), []).append(folder)
    if len(headers) < 2:
        return spark.read.options(**BRONZE_CSV_READ).csv(path)
    parts = [spark.read.options(**BRONZE_CSV_READ, basePath=path).csv(folders) for folders in headers.values()]
    days = [c for c in parts[0].columns if any(f"/{c}=" in f for f in next(iter(headers.values())))]
    joined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return joined.select(*[f"`{c}`" for c in joined.columns if c not in days], *days)


def scan_json_arrays(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Files each holding one top-level JSON array of records, one row per
    element.  Without ``schema`` it is inferred and columns are ordered by
    name.  Each file is read by one task; JSON Lines is not valid input."""
    reader = spark.read.option("multiLine", "true").option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset with its own schema and partition columns."""
    return spark.read.parquet(path)


def file_manifest(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Non-empty data files under ``root`` at any depth whose name matches
    ``pattern``: ``key`` relative to ``root`` with ``/`` separators and
    ``size_bytes``.

    Listing runs through Spark's file index (in parallel for large trees);
    only path and length are selected, so no file content is read.  Files
    whose name starts with ``_`` or ``.`` are not data files and are not
    listed.  A missing root gives no rows.
    """
    if not exists(spark, root):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    base = qualified(spark, root).rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "length")
    )
    return files.filter(F.col("length") > 0).select(
        F.substring(F.col("path"), len(base) + 1, 1 << 30).alias("key"), F.col("length").alias("size_bytes")
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    ranges: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Full read of a database table split into ``ranges`` parallel range
    queries on numeric column ``key``.

    The bounds only decide how the key space is split: the first and last
    ranges are open-ended (and the first also takes null keys), so every row
    is read exactly once whatever the bounds.  Declared column types are
    kept; no filter is sent to the database.
    """
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=ranges,
        properties={"preferTimestampNTZ": "true"} | (properties or {}),
    )
