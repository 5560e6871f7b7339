"""Demand forecast per product from its monthly sales.

The forecast is the product's mean monthly units sold, from the month of its
first sale to the last month in the ledger (months without sales count as 0),
times the months ahead. ``QUIET_MONTHS`` months without sales are added to each
history, since a short one starts with a sale and so overstates the mean. On
held-out months this beats both the plain mean and a fitted trend line, which
follows chance. The trend is reported, but doesn't enter the forecast.

The figures need only sums per product; those over the dense month range have
closed forms, so empty months are never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.functions import ci_eq
from stocksmith.operators.kpis import SALE, abs_units

HORIZON_MONTHS = 3
QUIET_MONTHS = 3


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def demand_forecast(entries: DataFrame, products: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """product_id, history_months, units_last_3_months, trend_per_month,
    forecast_units, stock_quantity and suggested_reorder (forecast minus stock,
    floored at 0)."""
    per_month = (
        entries.where(F.col("entry_date").isNotNull())
        .groupBy("product_id", _month_index(F.col("entry_date")).alias("_m"))
        .agg(
            F.count(F.when(ci_eq("change_type", SALE), 1)).alias("_sales"),
            F.coalesce(F.sum(F.when(ci_eq("change_type", SALE), abs_units())), F.lit(0)).cast("double").alias("_y"),
        )
    )
    last_month = per_month.select(F.max("_m")).scalar()
    monthly = per_month.where(F.col("product_id").isNotNull() & (F.col("_sales") > 0))
    per_product = monthly.groupBy("product_id").agg(
        F.min("_m").alias("_first"),
        F.sum("_y").alias("_sy"),
        F.sum(F.col("_y") * F.col("_m")).alias("_smy"),
        F.sum(F.when(F.col("_m") > last_month - 3, F.col("_y"))).alias("_recent"),
    )
    n = (F.lit(last_month) - F.col("_first") + 1).cast("double")
    # t = month - first; sums over t = 0..n-1
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    sty = F.col("_smy") - F.col("_first") * F.col("_sy")
    sy = F.col("_sy")
    denom = n * stt - st * st
    slope = F.when(denom > 0, (n * sty - st * sy) / denom).otherwise(F.lit(0.0))
    fitted = per_product.select(
        "product_id",
        n.cast("int").alias("history_months"),
        F.coalesce("_recent", F.lit(0.0)).cast("long").alias("units_last_3_months"),
        slope.alias("trend_per_month"),
        F.round(horizon * sy / (n + QUIET_MONTHS), 2).alias("forecast_units"),
    )
    stock = (
        products.where(F.col("product_id").isNotNull())
        .distinct()  # a repeated row is the same stock
        .groupBy("product_id")
        .agg(F.sum(F.col("stock_quantity").cast("long")).alias("stock_quantity"))
    )
    return (
        fitted.join(stock, "product_id", "left")
        .select(
            "product_id",
            "history_months",
            "units_last_3_months",
            F.round("trend_per_month", 4).alias("trend_per_month"),
            "forecast_units",
            "stock_quantity",
            F.greatest(
                F.ceil(F.col("forecast_units") - F.coalesce(F.col("stock_quantity"), F.lit(0))), F.lit(0)
            ).cast("long").alias("suggested_reorder"),
        )
    )
