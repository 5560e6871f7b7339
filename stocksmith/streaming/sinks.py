"""Exactly-once result tables for streaming aggregates.

An aggregate in ``update`` mode hands each micro-batch only the keys whose
values changed. ``UpdatesWriter`` stores them in a version folder named
after the batch id and commits it last; a batch replayed after a restart
finds its version committed, or writes a fresh attempt. ``merged_updates``
reads the current table: for every key, its row from the latest committed
batch. Each micro-batch therefore writes in proportion to what it changed,
not to the size of the result.

``latest_snapshot`` reads a table that each micro-batch writes whole, such
as a single recomputed figure.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksmith.sources.store import is_committed, list_subdirs, read_version_table, write_version

BATCH_PREFIX = "batch="


def batch_dir(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"{BATCH_PREFIX}{batch_id:012d}")


def committed_batches(spark: SparkSession, out_dir: str) -> list[int]:
    ids = []
    for name in list_subdirs(spark, out_dir):
        if name.startswith(BATCH_PREFIX) and is_committed(spark, os.path.join(out_dir, name)):
            ids.append(int(name[len(BATCH_PREFIX):]))
    return sorted(ids)


class UpdatesWriter:
    """``foreachBatch`` function storing one micro-batch of changed keys."""

    def __init__(self, out_dir: str, table: str, keys: list[str]):
        self.out_dir = out_dir
        self.table = table
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_version(batch.sparkSession, batch_dir(self.out_dir, batch_id), {self.table: batch})
        compact_regularly(batch.sparkSession, self.out_dir, self.table, self.keys, batch_id)


COMPACTED_PREFIX = "compacted="
#: Micro-batches between two compactions, and so the most that a read has to merge.
COMPACT_EVERY = 20


def compactions(spark: SparkSession, out_dir: str) -> list[int]:
    ids = []
    for name in list_subdirs(spark, out_dir):
        if name.startswith(COMPACTED_PREFIX) and is_committed(spark, os.path.join(out_dir, name)):
            ids.append(int(name[len(COMPACTED_PREFIX):]))
    return sorted(ids)


def compaction_dir(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"{COMPACTED_PREFIX}{batch_id:012d}")


def merged_updates(
    spark: SparkSession, out_dir: str, table: str, keys: list[str], batches: list[int] | None = None
) -> DataFrame | None:
    """The current table: each key's row from the latest committed batch
    (among ``batches`` when given). Reading starts from the newest compaction
    that those batches cover, so only later batches are merged."""
    ids = committed_batches(spark, out_dir) if batches is None else sorted(batches)
    if not ids:
        return None
    covered = [c for c in compactions(spark, out_dir) if c <= ids[-1] and c in ids]
    parts = []
    if covered:
        base = covered[-1]
        parts.append(read_version_table(spark, compaction_dir(out_dir, base), table).withColumn("_batch", F.lit(base)))
        ids = [b for b in ids if b > base]
    parts += [read_version_table(spark, batch_dir(out_dir, b), table).withColumn("_batch", F.lit(b)) for b in ids]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    values = [c for c in rows.columns if c not in keys and c != "_batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact_updates(spark: SparkSession, out_dir: str, table: str, keys: list[str]) -> int | None:
    """Write the current table as of the latest committed batch once, so later
    reads start from it. Returns that batch id (None if there is none)."""
    ids = committed_batches(spark, out_dir)
    if not ids:
        return None
    merged = merged_updates(spark, out_dir, table, keys, ids)
    write_version(spark, compaction_dir(out_dir, ids[-1]), {table: merged})
    return ids[-1]


def compact_regularly(spark: SparkSession, out_dir: str, table: str, keys: list[str], batch_id: int) -> None:
    """Compacts after every ``COMPACT_EVERY``-th micro-batch, so that reads don't slow down over time."""
    if (batch_id + 1) % COMPACT_EVERY == 0:
        compact_updates(spark, out_dir, table, keys)


def latest_snapshot(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    ids = committed_batches(spark, out_dir)
    if not ids:
        return None
    return read_version_table(spark, batch_dir(out_dir, ids[-1]), table)
