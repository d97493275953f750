"""Bringing a dated Parquet history with drifting column types back to one schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.sinks.snapshots import write_partitions
from folio.sinks.storage import holds_anything, list_folders


def fitting(column: str, stored: T.DataType, declared: T.DataType) -> Column:
    """``column`` in its declared type; a value that does not fit ends the job.

    Whole-number types take only whole numbers within their range.  Decimals
    are rounded to their last digit.  Nulls stay null.
    """
    value = F.col(f"`{column}`")
    if stored == declared:
        return value
    target = declared.simpleString()
    cast = value.try_cast(target)
    fits = cast.isNotNull()
    if isinstance(declared, T.IntegralType) and isinstance(stored, (T.FractionalType, T.DecimalType)):
        fits = fits & (cast.cast(stored) == value)
    message = F.concat(F.lit(f"{column} does not fit {target}: "), value.cast("string"))
    return F.when(value.isNull(), F.lit(None).cast(target)).when(fits, cast).otherwise(F.raise_error(message).cast(target))


def days_by_schema(spark: SparkSession, path: str, date_column: str) -> list[list[str]]:
    """Day folders of the history, those whose files have the same schema together.

    Reads one file footer per day.
    """
    groups: dict[str, list[str]] = {}
    for name in sorted(list_folders(spark, path)):
        if name.startswith(f"{date_column}="):
            folder = f"{path.rstrip('/')}/{name}"
            groups.setdefault(spark.read.parquet(folder).schema.json(), []).append(folder)
    return list(groups.values())


def repair_types(
    spark: SparkSession, source: str, target: str, declared: T.StructType, date_column: str = "ingest_date"
) -> DataFrame:
    """Rewrite the history under ``source`` to ``target`` in the ``declared`` types, and read it back in one scan.

    ``declared`` lists the columns without ``date_column``.  Days that agree in
    their types are read together, so there is one scan per combination of
    types.  ``source`` stays as it is; ``target`` must be empty.  A day with
    missing or unknown columns ends the job before anything is written.
    """
    if holds_anything(spark, target):
        raise FileExistsError(f"{target} already holds data")
    parts = []
    for folders in days_by_schema(spark, source, date_column):
        types = {f.name: f.dataType for f in spark.read.parquet(folders[0]).schema}
        if set(types) != set(declared.names):
            raise ValueError(f"{folders[0]} has columns {sorted(types)}, not {sorted(declared.names)}")
        rows = spark.read.option("basePath", source).parquet(*folders)
        parts.append(rows.select(*(fitting(f.name, types[f.name], f.dataType).alias(f.name) for f in declared), date_column))
    if not parts:
        raise FileNotFoundError(f"no days under {source}")
    write_partitions(reduce(DataFrame.union, parts), target, "parquet", [date_column])
    day = T.StructField(date_column, T.DateType())
    return spark.read.schema(T.StructType([*declared.fields, day])).parquet(target)
