"""Approximate and distribution summaries of sales.

Distinct counts use Spark's HyperLogLog++ aggregate. Percentiles and heavy
hitters are computed from counts per distinct value instead of sketches: a
sale's units take few distinct values, so the per-value counts are small,
exact, and aggregate map-side like any other count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksmith.functions import ci, first_spelling
from stocksmith.operators.kpis import abs_units
from stocksmith.operators.sales import sales

# HyperLogLog++ relative standard deviation for distinct product counts
DISTINCT_RSD = 0.01
PERCENTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def approx_distinct_products_sold_by_month(entries: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month with a dated sale: approximate number of distinct products sold."""
    return (
        sales(entries)
        .where(F.col("entry_date").isNotNull())
        .groupBy(F.trunc("entry_date", "month").alias("month"))
        .agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"))
    )


def sale_quantity_percentiles(entries: DataFrame, products: DataFrame) -> DataFrame:
    """Per category group: n and the 50th, 90th and 99th percentile of units per sale.

    Each percentile q is the value at rank ceil(q x n) of the group's sorted
    units (sales paired with every product row of equal id). Sales are
    counted per (product, units) first, then per (category, units); the
    cumulative count per category runs over distinct unit values only.
    """
    per_value = (
        sales(entries)
        .where(F.col("change_quantity").isNotNull())
        .groupBy("product_id", abs_units().alias("units"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    pairs = per_value.join(products.select("product_id", "category"), "product_id")
    exact = pairs.groupBy("category", "units").agg(F.sum("_c").alias("_c"))
    dist = exact.groupBy(ci("category").alias("_key"), "units").agg(
        F.sum("_c").alias("_c"), first_spelling("category").alias("_spelling")
    )
    by_value = Window.partitionBy("_key").orderBy("units").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("_key")
    cum = dist.select(
        "*",
        F.sum("_c").over(by_value).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    aggs = [first_spelling("_spelling").alias("category"), F.max("_n").cast("long").alias("n")]
    for name, q in PERCENTILES:
        target = F.ceil(F.col("_n") * F.lit(q))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col("units"))).cast("int").alias(name))
    return cum.groupBy("_key").agg(*aggs).drop("_key")


def top_selling_by_count(entries: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all sale movements, with their counts."""
    sale_rows = sales(entries)
    total = sale_rows.select(F.count(F.lit(1))).scalar()
    return (
        sale_rows.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") >= total * F.lit(share))
        .select("product_id", F.col("_c").cast("double").alias("approx_count"))
    )
