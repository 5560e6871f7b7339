"""Partitions that stay small however large a table is.

Spark sizes partitions by their compressed bytes. Rows of ledgers are so alike that they take many times as
much in memory, so steps that hold their rows take a number of partitions that follows the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 500_000


def partition_count(rows: DataFrame, rows_per_partition: int | None = None) -> int:
    """How many partitions hold `rows` with about so many rows each; at least one per core."""
    size = rows_per_partition or ROWS_PER_PARTITION
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // size))
