"""Data-quality reports over the raw inventory tables.

The source store enforces no keys or constraints, so repeated rows, reused
ids, dangling references and unreadable dates all occur. These operators
take the tables *as stored* (dates as text) and report or isolate them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksmith.functions import ci, first_spelling
from stocksmith.functions.dates import is_bad_date
from stocksmith.operators.partitions import partition_count
from stocksmith.sources.schemas import DATE_COLUMNS, ID_COLUMNS, TABLES

# columns that must not be negative, per table
NON_NEGATIVE = {
    "products": ("price", "stock_quantity", "reorder_level"),
    "reorders": ("reorder_quantity",),
    "shipments": ("quantity_received",),
}

# (name, referring table, referring column, referred table, referred column)
REFERENCES = (
    ("stock_entries.product_id", "stock_entries", "product_id", "products", "product_id"),
    ("shipments.product_id", "shipments", "product_id", "products", "product_id"),
    ("reorders.product_id", "reorders", "product_id", "products", "product_id"),
    ("products.supplier_id", "products", "supplier_id", "suppliers", "supplier_id"),
    ("shipments.supplier_id", "shipments", "supplier_id", "suppliers", "supplier_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def date_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL date texts that do not parse, with their row counts."""
    parts = []
    for table, column in DATE_COLUMNS.items():
        parts.append(
            raw[table]
            .where(is_bad_date(column))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                "rows",
            )
        )
    return _union(parts)


def duplicate_rows_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table: row values occurring more than once, and the surplus rows."""
    parts = []
    for table in TABLES:
        df = raw[table]
        spread = df.repartition(partition_count(df), *df.columns)
        groups = spread.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
                F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_rows"),
            ).select(F.lit(table).alias("table_name"), "repeated_groups", "extra_rows")
        )
    return _union(parts)


def conflicting_ids_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Ids held by two or more distinct row values, per table."""
    parts = []
    for table in TABLES:
        df = raw[table]
        id_col = ID_COLUMNS[table]
        parts.append(
            df.where(F.col(id_col).isNotNull())
            .repartition(partition_count(df), *df.columns)
            .distinct()
            .groupBy(F.col(id_col).alias("id"))
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2)
            .select(F.lit(table).alias("table_name"), "id", "versions")
        )
    return _union(parts)


def orphan_references_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per relation: referring rows, NULL references and dangling ones.

    The referring column is counted per value first, so a hot value becomes
    one row before it meets the referred table.
    """
    parts = []
    for name, src, col, dst, dst_col in REFERENCES:
        refs = raw[src].groupBy(F.col(col).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        targets = raw[dst].where(F.col(dst_col).isNotNull()).select(F.col(dst_col).alias("_ref")).distinct()
        targets = targets.withColumn("_hit", F.lit(True))
        joined = refs.join(targets, "_ref", "left")
        parts.append(
            joined.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_refs"),
                F.coalesce(
                    F.sum(F.when(F.col("_ref").isNotNull() & F.col("_hit").isNull(), F.col("_n"))), F.lit(0)
                ).cast("long").alias("orphans"),
            ).select(F.lit(name).alias("relation"), "rows", "null_refs", "orphans")
        )
    return _union(parts)


def quarantine_reason(table: str, columns: list[str]) -> Column:
    """The first broken rule of a row, or NULL: null_id, bad_date, negative_value."""
    reason = F.when(F.col(ID_COLUMNS[table]).isNull(), F.lit("null_id"))
    if table in DATE_COLUMNS:
        reason = reason.when(is_bad_date(DATE_COLUMNS[table]), F.lit("bad_date"))
    negatives = [F.col(c) < 0 for c in NON_NEGATIVE.get(table, ()) if c in columns]
    if negatives:
        reason = reason.when(reduce(lambda a, b: a | b, negatives), F.lit("negative_value"))
    return reason


def tag_invalid_rows(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with a ``reason`` column (NULL for rows that pass)."""
    return {t: raw[t].withColumn("reason", quarantine_reason(t, raw[t].columns)) for t in TABLES}


def quarantine_counts(tagged: dict[str, DataFrame]) -> DataFrame:
    """Per (table, reason) with at least one row: the row count."""
    return _union(
        [
            df.where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), "reason", "rows")
            for t, df in tagged.items()
        ]
    )


def column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every stored column.

    Each column is counted by itself, with equal values together, so that a task holds its share of one
    column's distinct values.
    """
    parts = []
    for table in TABLES:
        df = raw[table]
        partitions = partition_count(df)
        for c in df.columns:
            values = df.select(F.col(c).alias("_v")).repartition(partitions, "_v").groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
            parts.append(
                values.agg(
                    F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                    F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
                    F.count("_v").alias("distinct_values"),
                ).select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "rows", "nulls", "distinct_values")
            )
    return _union(parts)


def category_variants(products: DataFrame) -> DataFrame:
    """Every spelling of each category group, to clean category names."""
    exact = products.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    return (
        exact.groupBy(ci("category").alias("_key"))
        .agg(
            first_spelling("category").alias("category"),
            F.sort_array(F.collect_list("category")).alias("spellings"),
            F.sum("_n").cast("long").alias("products"),
        )
        .drop("_key")
    )


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Exact product names shared by two or more distinct product ids."""
    return (
        products.where(F.col("product_name").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_name")
        .agg(F.count_distinct("product_id").alias("ids"), F.min("product_id").alias("smallest_id"))
        .where(F.col("ids") >= 2)
    )
