"""Silver publishing policies.

* write-once: publish only when the target holds nothing (an existing empty
  folder is written; a filled one is left as is),
* overwrite: a full refresh,
* partitioned: a full refresh split into one folder per value,
* compacted: a fixed number of data files; the computation upstream stays
  parallel, and a single file is put together from compressed parts,
* versioned: a full refresh that readers see only once it is complete; read
  such a target with ``folio.sinks.versions.read_version``,
* mirrored: the same result to several destinations, computed once.

A plain overwrite deletes the old files first, so a run that stops midway
leaves the target incomplete; versioned targets keep their old version.

Write-once checks and then writes; it assumes one writer per target.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from folio.sinks.storage import folder_beside, holds_anything
from folio.sinks.versions import begin_version, commit_version

log = logging.getLogger(__name__)

# Parquet options for the parts of a single file, which one task reads whole.
SMALL_PARTS = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


@dataclass(frozen=True)
class Destination:
    """Where and how to publish: ``policy`` is ``once``, ``overwrite`` or ``versioned``;
    ``files`` fixes the number of data files; ``partition_by`` splits the
    output into folders."""

    path: str
    policy: str = "overwrite"
    files: int | None = None
    partition_by: tuple[str, ...] = ()


def publish_overwrite(df: DataFrame, path: str, files: int | None = None, partition_by: Sequence[str] = ()) -> bool:
    """Replace whatever ``path`` held with ``df``.

    Without a fixed number of files, partitioned output is first rebalanced by
    its partition columns: each folder gets few files, and large ones are
    written by several tasks.  A single file is written by one task, so the
    rows are first written in parallel as compressed columns beside ``path``;
    those are several times smaller to read than shuffled rows.
    """
    if files == 1:
        with folder_beside(df.sparkSession, path) as folder:
            df.write.options(**SMALL_PARTS).parquet(f"{folder}/rows")
            _write(df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows").coalesce(1), path, partition_by)
    elif files:
        _write(df.repartition(files), path, partition_by)
    else:
        _write(df.hint("rebalance", *partition_by) if partition_by else df, path, partition_by)
    return True


def _write(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_once(df: DataFrame, path: str, files: int | None = None, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` only when ``path`` holds nothing; returns whether it wrote."""
    if holds_anything(df.sparkSession, path):
        log.warning("target %s already holds data; nothing written", path)
        return False
    return publish_overwrite(df, path, files, partition_by)


def publish_version(
    df: DataFrame, path: str, files: int | None = None, partition_by: Sequence[str] = (), label: str = ""
) -> bool:
    """Publish ``df`` as the new version of the table under ``path``."""
    version = begin_version(df.sparkSession, path, label)
    publish_overwrite(df, version.folder, files, partition_by)
    commit_version(df.sparkSession, version)
    return True


def publish(df: DataFrame, dest: Destination) -> bool:
    """Publish ``df`` to one destination under its policy."""
    if dest.policy == "once":
        return publish_once(df, dest.path, dest.files, dest.partition_by)
    if dest.policy == "overwrite":
        return publish_overwrite(df, dest.path, dest.files, dest.partition_by)
    if dest.policy == "versioned":
        return publish_version(df, dest.path, dest.files, dest.partition_by)
    raise ValueError(f"unknown write policy {dest.policy!r}")


def publish_mirrored(df: DataFrame, destinations: Sequence[Destination]) -> list[bool]:
    """Publish the same result to every destination, each under its own
    policy.  When two or more will write, the result is persisted (memory,
    spilling to disk) so it is computed once; a lost executor's blocks are
    recomputed from lineage.  A failure at any destination raises."""
    writing = [d for d in destinations if d.policy != "once" or not holds_anything(df.sparkSession, d.path)]
    if len(writing) < 2:
        return [publish(df, d) for d in destinations]
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return [publish(cached, d) for d in destinations]
    finally:
        cached.unpersist()
