"""Writing whole files from Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_file_contents(df: DataFrame, root: str) -> int:
    """Write each row's ``content`` (binary) to ``root/<key>``, creating
    folders as needed; returns the number of files written.

    Every file is written by the task holding its row, through ``pyarrow.fs``
    (local, S3, GCS, HDFS and other URIs it supports).  A retried task
    rewrites the same files, so retries are harmless.
    """
    target = root.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = pafs.FileSystem.from_uri(target)
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for key, content in zip(keys, batch.column("content").to_pylist()):
                path = f"{base}/{key}"
                filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(path) as out:
                    out.write(content)
            yield pa.RecordBatch.from_arrays([pa.array([len(keys)], pa.int64())], names=["written"])

    total = df.select("key", "content").mapInArrow(write, "written long").agg(F.sum("written")).first()[0]
    return int(total or 0)


def copy_files(manifest: DataFrame, source: str, destination: str) -> int:
    """Copy the files named by ``key`` in ``manifest`` from one root URI to another; returns how many.

    Tasks receive names only and stream each file's bytes, so file size does
    not matter.  A retried task rewrites the same files.
    """

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, origin = pafs.FileSystem.from_uri(source)
        write, target = pafs.FileSystem.from_uri(destination)
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for key in keys:
                write.create_dir(f"{target}/{key}".rsplit("/", 1)[0], recursive=True)
                with read.open_input_stream(f"{origin}/{key}") as src, write.open_output_stream(f"{target}/{key}") as out:
                    while block := src.read(8 << 20):
                        out.write(block)
            yield pa.RecordBatch.from_arrays([pa.array([len(keys)], pa.int64())], names=["written"])

    total = manifest.select("key").mapInArrow(copy, "written long").agg(F.sum("written")).first()[0]
    return int(total or 0)
