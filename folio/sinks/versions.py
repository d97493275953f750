"""Tables that are replaced as a whole, without a moment in which readers see less.

Every new version is written to a folder of its own.  It counts once an empty
marker file with the folder's name stands in ``commits``, which is a single
atomic step.  Readers follow the newest marker, so they never see a version that
is being written or that a stopped run left behind, and a read under way keeps
the folder it started with.

A version carries a ``label``, such as the day it covers, so what has been
applied is recorded together with the data.  One writer at a time may publish to
a table.  Old folders are never deleted here; ``outdated`` names those that can go.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from folio.sinks.storage import create_file, list_files, list_folders, make_dirs

NAME = re.compile(r"v(\d{9})_(.*)_([0-9a-f]{32})")


@dataclass(frozen=True)
class Version:
    """One version of the table under ``path``; ``folder`` holds its data."""

    path: str
    number: int
    label: str
    name: str

    @property
    def folder(self) -> str:
        return f"{self.path}/data/{self.name}"


def versions(spark: SparkSession, path: str) -> list[Version]:
    """Published versions, oldest first; none when the table does not exist yet."""
    path = path.rstrip("/")
    found = [(name, NAME.fullmatch(name)) for name in list_files(spark, f"{path}/commits")]
    return sorted((Version(path, int(m[1]), m[2], name) for name, m in found if m), key=lambda v: v.number)


def newest_version(spark: SparkSession, path: str) -> Version | None:
    return next(reversed(versions(spark, path)), None)


def begin_version(spark: SparkSession, path: str, label: str = "") -> Version:
    """A new version with an unused folder; nobody sees it before ``commit_version``."""
    if not re.fullmatch(r"[0-9A-Za-z.-]*", label):
        raise ValueError(f"a label holds letters, digits, dots and hyphens, not {label!r}")
    last = newest_version(spark, path)
    number = last.number + 1 if last else 1
    return Version(path.rstrip("/"), number, label, f"v{number:09d}_{label}_{uuid.uuid4().hex}")


def commit_version(spark: SparkSession, version: Version) -> Version:
    """Makes a version the one that readers see; fails if another writer published meanwhile."""
    last = newest_version(spark, version.path)
    if last and last.number >= version.number:
        raise RuntimeError(f"{version.path} was published by another run: {last.name}")
    make_dirs(spark, f"{version.path}/commits")
    create_file(spark, f"{version.path}/commits/{version.name}")
    return version


def read_version(spark: SparkSession, path: str, part: str = "") -> DataFrame | None:
    """The newest version's rows, or those of its sub-folder ``part``; None before the first one."""
    version = newest_version(spark, path)
    return spark.read.parquet(f"{version.folder}/{part}".rstrip("/")) if version else None


def outdated(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """Data folders beyond the newest ``keep`` versions, and remains of stopped runs.

    A reader may still use them, and a run under way owns one: delete them only
    when neither is possible.
    """
    kept = {v.name for v in versions(spark, path)[-keep:]} if keep > 0 else set()
    data = f"{path.rstrip('/')}/data"
    return [f"{data}/{name}" for name in sorted(list_folders(spark, data)) if name not in kept]
