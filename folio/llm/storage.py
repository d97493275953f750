"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a shared folder.  A session
    with a local master and no such setting gets a new temporary folder; any
    other session without it is refused, since its executors could not read
    each other's files.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="folio-shared-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    This cuts the lineage: several consumers share one computation, and a lost
    executor costs only its own tasks.  Unlike a checkpoint of rows the table
    is compressed and readers can skip columns.  The files stay until the
    shared folder's owner clears it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/folio-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
