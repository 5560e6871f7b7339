"""Dense, ordered id assignment.

New rows get ids ``k + current maximum`` where ``k`` numbers accepted commands
1, 2, 3, ... in ``seq`` order. A global ``row_number()`` over an unpartitioned
window would pull every row into one task, so the numbering is done in
parallel instead:

1. range-partition the rows by ``seq`` and sort each partition;
2. record each row's partition and position, and checkpoint that to the
   shared folder so the numbering cannot change if a task is retried;
3. count rows per partition (one small row per partition) and turn the counts
   into running offsets;
4. ``k = offset of the partition + position inside it + 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksmith.sources.store import ensure_checkpoint_dir


def number_in_order(df: DataFrame, order_col: str = "seq", out_col: str = "k") -> DataFrame:
    """Add ``out_col`` = 1-based rank of each row by ``order_col`` (unique, non-null)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = (
        df.repartitionByRange(n_parts, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # one row per partition: bounded by the partition count, safe to broadcast
    offsets = (
        placed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_first", "_before")
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long"))
        .drop("_part", "_pos", "_first", "_before")
    )


def next_id_base(df: DataFrame, id_col: str) -> int:
    """The current maximum of ``id_col``, 0 for an empty table or all NULLs."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def rank_within(df: DataFrame, group_col: str, value_col: str, out_col: str = "rank") -> DataFrame:
    """SQL ``rank()`` of ``value_col`` descending within each ``group_col`` group.

    A window partitioned by the group would rank a group holding a third of
    the rows in a single task. Instead rows are range-partitioned by (group,
    value descending), so a large group spans many partitions; equal
    (group, value) keys always land in the same partition, so ties never
    straddle a boundary. Each partition ranks its rows locally, and a small
    table of (partition, group) counts gives each group's rows in earlier
    partitions - all of which have a strictly greater value. ``value_col``
    must not be NULL.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = (
        df.repartitionByRange(n_parts, F.col(group_col).asc_nulls_first(), F.col(value_col).desc())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = placed.withColumn(
        "_local", F.rank().over(Window.partitionBy("_part", group_col).orderBy(F.col(value_col).desc()))
    )
    # one row per (partition, group) present in it: bounded by partitions x groups per partition
    before = (
        placed.groupBy("_part", group_col)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_rows").over(
                    Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_rows")
    )
    before = before.withColumnRenamed("_part", "_bpart").withColumnRenamed(group_col, "_bgroup")
    joined = local.join(
        before, (local["_part"] == before["_bpart"]) & local[group_col].eqNullSafe(before["_bgroup"])
    )
    return joined.withColumn(out_col, (F.col("_before") + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_before", "_bpart", "_bgroup"
    )
