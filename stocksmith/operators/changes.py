"""Differences between two versions of a table, repeated rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each row value that `old` and `new` don't hold equally often, with `more`: how many more `new` has.

    Both have the same columns. One grouping over both versions; repeated rows are counted before the shuffle.
    """
    counted = old.select("*", F.lit(-1).alias("_more")).unionByName(new.select("*", F.lit(1).alias("_more")))
    return counted.groupBy(*old.columns).agg(F.sum("_more").alias("more")).where("more <> 0")


def _times(rows: DataFrame, count) -> DataFrame:
    return rows.withColumn("more", F.explode(F.sequence(F.lit(1).cast("long"), count))).drop("more")


def removed(difference: DataFrame) -> DataFrame:
    """The rows that only the old version has, each as often as it has more of them."""
    return _times(difference.where("more < 0"), -F.col("more"))


def added(difference: DataFrame) -> DataFrame:
    """The rows that only the new version has, each as often as it has more of them."""
    return _times(difference.where("more > 0"), F.col("more"))


def apply_changes(old: DataFrame, removed_rows: DataFrame, added_rows: DataFrame) -> DataFrame:
    """A copy of the old version brought to the new one."""
    return old.exceptAll(removed_rows).unionByName(added_rows)


def change_counts(name: str, removed_rows: DataFrame, added_rows: DataFrame) -> DataFrame:
    """Per id, the table's first column, its removed and added rows: table_name, id, removed, added."""
    key = F.col(removed_rows.columns[0]).alias("id")
    rows = removed_rows.select(key, F.lit(False).alias("new")).unionByName(added_rows.select(key, F.lit(True).alias("new")))
    return rows.groupBy(F.lit(name).alias("table_name"), "id").agg(F.count_if(~F.col("new")).alias("removed"), F.count_if("new").alias("added"))
