"""Suppliers, reorders and stock on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.functions import ci, ci_eq, ci_in, first_spelling, money, money_term

OPEN_STATUSES = ("Pending", "Ordered")
RECEIVED = "Received"


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0))


def supplier_shipment_summary(shipments: DataFrame) -> DataFrame:
    """Deliveries per shipment supplier_id (NULL its own row)."""
    return shipments.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        _zero_if_null(F.sum(F.col("quantity_received").cast("long"))).alias("units"),
        F.count_distinct("product_id").alias("products"),
        F.min("shipment_date").alias("first_date"),
        F.max("shipment_date").alias("last_date"),
    )


def supplier_mismatch_shipments(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Shipments whose supplier differs from the product row's supplier."""
    listed = products.where(F.col("supplier_id").isNotNull()).select(
        "product_id", F.col("supplier_id").alias("product_supplier_id")
    )
    return (
        shipments.where(F.col("supplier_id").isNotNull())
        .join(listed, "product_id")
        .where(F.col("supplier_id") != F.col("product_supplier_id"))
        .select(
            "shipment_id",
            "product_id",
            F.col("supplier_id").alias("shipment_supplier_id"),
            "product_supplier_id",
            "shipment_date",
        )
    )


def reorder_status_summary(reorders: DataFrame) -> DataFrame:
    """Reorders per status group (case and accents ignored, blanks kept).

    Rows are first counted per exact spelling and product with a hash
    aggregate; only those partial rows are folded under the collation.
    """
    exact = reorders.groupBy("status", "product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("reorder_quantity").cast("long")).alias("_q")
    )
    return (
        exact.groupBy(ci("status").alias("_key"))
        .agg(
            first_spelling("status").alias("status"),
            F.sum("_n").cast("long").alias("reorders"),
            _zero_if_null(F.sum("_q")).cast("long").alias("quantity"),
            F.count_distinct("product_id").alias("products"),
        )
        .drop("_key")
    )


def open_reorders(reorders: DataFrame, statuses=OPEN_STATUSES) -> DataFrame:
    return reorders.where(ci_in("status", statuses))


def first_product_names(products: DataFrame) -> DataFrame:
    """Per product_id: the smallest non-NULL name in code-point order."""
    return (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"))
    )


def open_reorder_aging(reorders: DataFrame, products: DataFrame, today) -> DataFrame:
    """Open reorders with their age in days at ``today``."""
    return (
        open_reorders(reorders)
        .join(first_product_names(products), "product_id", "left")
        .select(
            "reorder_id",
            "product_id",
            "status",
            "reorder_date",
            F.datediff(F.lit(today).cast("date"), F.col("reorder_date")).alias("age_days"),
            "product_name",
        )
    )


def open_reorder_quantity_by_supplier(reorders: DataFrame, products: DataFrame) -> DataFrame:
    """Open reorders and quantity still to arrive, per product supplier.

    Open reorders are first summed per product, so the join to products sees
    one row per product.
    """
    per_product = (
        open_reorders(reorders)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.col("reorder_quantity").cast("long")).alias("_q"),
        )
    )
    pairs = per_product.join(products.select("product_id", "supplier_id"), "product_id")
    return pairs.groupBy("supplier_id").agg(
        F.sum("_n").cast("long").alias("open_reorders"),
        _zero_if_null(F.sum("_q")).cast("long").alias("open_quantity"),
    )


def movement_type_summary(entries: DataFrame) -> DataFrame:
    """Movements per type group: rows, units in and units out."""
    q = F.col("change_quantity").cast("long")
    exact = entries.groupBy("change_type").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(q > 0, q)).alias("_in"), F.sum(F.when(q < 0, -q)).alias("_out")
    )
    return (
        exact.groupBy(ci("change_type").alias("_key"))
        .agg(
            first_spelling("change_type").alias("change_type"),
            F.sum("_n").cast("long").alias("movements"),
            _zero_if_null(F.sum("_in")).cast("long").alias("units_in"),
            _zero_if_null(F.sum("_out")).cast("long").alias("units_out"),
        )
        .drop("_key")
    )


def products_per_supplier(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Catalogue per product supplier_id: known supplier, rows, units, rows below level."""
    per_supplier = products.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("products"),
        _zero_if_null(F.sum(F.col("stock_quantity").cast("long"))).alias("units"),
        F.count(F.when(F.col("stock_quantity") < F.col("reorder_level"), 1)).alias("below_level"),
    )
    known = suppliers.where(F.col("supplier_id").isNotNull()).select("supplier_id").distinct().withColumn(
        "_known", F.lit(True)
    )
    return per_supplier.join(known, "supplier_id", "left").select(
        "supplier_id",
        F.coalesce("_known", F.lit(False)).alias("known"),
        "products",
        "units",
        "below_level",
    )


def inventory_valuation_by_category(products: DataFrame) -> DataFrame:
    """Stock on hand and its value at current prices, per category group."""
    exact = products.groupBy("category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("stock_quantity").cast("long")).alias("_units"),
        F.sum(money_term("stock_quantity", "price")).alias("_value"),
    )
    return (
        exact.groupBy(ci("category").alias("_key"))
        .agg(
            first_spelling("category").alias("category"),
            F.sum("_n").cast("long").alias("products"),
            _zero_if_null(F.sum("_units")).cast("long").alias("units"),
            money(F.sum("_value")).alias("value"),
        )
        .drop("_key")
    )


def reorder_lead_time(reorders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Days from placing each received reorder to the delivery that filled it.

    Reorders do not record which shipment filled them, so a received reorder
    is matched to the first shipment of the same product dated on or after
    the reorder date (an as-of match). It is computed at (product, day)
    grain: the distinct shipment days and reorder days of each product are
    merged into one timeline, a backward-running ``min`` over it gives each
    reorder day its next shipment day, and the reorders are joined back on
    (product, day). A product's timeline holds at most one row per calendar
    day, however many rows the product has, so a hot product cannot swamp a
    task and no pairs of reorders and shipments are formed.

    Columns: reorder_id, product_id, reorder_date, received_date,
    supplier_id (of the earliest matched shipment that day, smallest id),
    reorder_quantity, lead_days. Reorders with no later shipment keep NULLs.
    """
    from pyspark.sql import Window

    received = reorders.where(ci_eq("status", RECEIVED)).where(
        F.col("product_id").isNotNull() & F.col("reorder_date").isNotNull()
    )
    ship_days = (
        shipments.where(F.col("product_id").isNotNull() & F.col("shipment_date").isNotNull())
        .groupBy("product_id", F.col("shipment_date").alias("day"))
        .agg(F.min("supplier_id").alias("_sup"))
    )
    order_days = received.select("product_id", F.col("reorder_date").alias("day")).distinct()
    timeline = ship_days.select("product_id", "day", F.lit(0).alias("_kind"), "_sup").unionByName(
        order_days.select("product_id", "day", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_sup"))
    )
    # walking back from the newest day; a same-day shipment sorts first and counts
    ahead = (
        Window.partitionBy("product_id")
        .orderBy(F.col("day").desc(), F.col("_kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_ship = (
        timeline.withColumn("_next", F.min(F.when(F.col("_kind") == 0, F.struct("day", "_sup"))).over(ahead))
        .where(F.col("_kind") == 1)
        .select("product_id", F.col("day").alias("reorder_date"), "_next")
    )
    return received.join(next_ship, ["product_id", "reorder_date"], "left").select(
        "reorder_id",
        "product_id",
        "reorder_date",
        F.col("_next.day").alias("received_date"),
        F.col("_next._sup").alias("supplier_id"),
        "reorder_quantity",
        F.datediff(F.col("_next.day"), F.col("reorder_date")).alias("lead_days"),
    )


def supplier_product_lead_time(lead_times: DataFrame) -> DataFrame:
    """Per delivering supplier and product: matched reorders, mean and longest lead days.

    Reorders without a delivery are left out; deliveries that name no supplier form a group."""
    return (
        lead_times.where(F.col("lead_days").isNotNull())
        .groupBy("supplier_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("reorders"),
            F.avg("lead_days").alias("average_days"),
            F.max("lead_days").alias("longest_days"),
        )
    )


def supplier_delivery_performance(lead_times: DataFrame, products: DataFrame, within_days: int = 30) -> DataFrame:
    """Per listed supplier of the ordered products: received reorders, how many
    match a delivery, how many of those came within ``within_days`` days, the
    on-time share of all reorders and the average lead time.

    A reorder without a delivery counts against the supplier it was meant for.
    Of several suppliers listed for one product the smallest id counts; products
    without one form the NULL row.
    """
    per_product = lead_times.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reorders"),
        F.count("lead_days").alias("delivered"),
        F.count(F.when(F.col("lead_days") <= within_days, 1)).alias("on_time"),
        F.sum("lead_days").alias("_days"),
    )
    listed = products.groupBy("product_id").agg(F.min("supplier_id").alias("supplier_id"))
    totals = per_product.join(listed, "product_id", "left").groupBy("supplier_id")
    return totals.agg(
        F.sum("reorders").alias("reorders"),
        F.sum("delivered").alias("delivered"),
        F.sum("on_time").alias("on_time"),
        F.round(F.sum("on_time") / F.sum("reorders"), 4).alias("on_time_share"),
        F.round(F.try_divide(F.sum("_days"), F.sum("delivered")), 2).alias("avg_lead_days"),
    )
