"""File-system checks on any Hadoop URI, through the session's Hadoop
configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def holds_anything(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file or a folder with at least one entry."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    if fs.getFileStatus(hpath).isFile():
        return True
    return len(fs.listStatus(hpath)) > 0


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and authority, as Spark reports file paths."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def file_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a URI that other libraries read like Spark does, with the session's default file system."""
    full = qualified(spark, path).rstrip("/")
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


@contextmanager
def folder_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder next to ``path``, hidden from readers of the parent folder and removed at the end."""
    fs, hpath = _fs_and_path(spark, qualified(spark, path))
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath.getParent() or hpath, f"_parts-{uuid.uuid4().hex}")
    fs.mkdirs(made)
    try:
        yield str(made.toString())
    finally:
        fs.delete(made, True)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (none when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isFile()]


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails when it exists already."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.createNewFile(hpath):
        raise FileExistsError(path)


def first_line(spark: SparkSession, path: str) -> str:
    """First line of a UTF-8 text file; only its start is read."""
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return lines.readLine() or ""
    finally:
        lines.close()
