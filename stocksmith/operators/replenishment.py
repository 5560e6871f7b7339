"""When to order again: the age of stock on hand, reorder levels from demand, and overdue deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksmith.functions import ci_eq
from stocksmith.operators.kpis import SALE, abs_units
from stocksmith.operators.partitions import partition_count

UNLIMITED = (1 << 63) - 1


def stock_age(products: DataFrame, shipments: DataFrame, today) -> DataFrame:
    """Units on hand by the date they were received, first in, first out.

    What is left are the units received last, so each products row's stock fills the product's delivery
    dates from the latest back. Works on one row per product and date with the units received later, so
    that each stock meets just the dates that it reaches. Units beyond all deliveries have no date.
    Columns: product_id, received_date, units, age_days.
    """
    stock = products.where(F.col("product_id").isNotNull() & (F.col("stock_quantity") > 0))
    received = (
        shipments.where(F.col("shipment_date").isNotNull() & (F.col("quantity_received") > 0))
        .groupBy("product_id", F.col("shipment_date").alias("received_date"))
        .agg(F.sum(F.col("quantity_received").cast("long")).alias("received"))
    )
    unknown = stock.select("product_id", F.lit(None).cast("date").alias("received_date"), F.lit(UNLIMITED).alias("received")).distinct()
    latest_first = Window.partitionBy("product_id").orderBy(F.col("received_date").desc_nulls_last())
    later = F.coalesce(F.sum("received").over(latest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dates = received.unionByName(unknown).withColumn("later", later)
    held = stock.select("product_id", F.col("stock_quantity").cast("long").alias("stock")).join(dates, "product_id").where("stock > later")
    return held.select(
        "product_id",
        "received_date",
        F.least("received", F.col("stock") - F.col("later")).alias("units"),
        F.datediff(F.lit(today).cast("date"), "received_date").alias("age_days"),
    )


def reorder_points(products: DataFrame, entries: DataFrame, lead_times: DataFrame, percent: int = 95) -> DataFrame:
    """Per product the stock that covers its demand while goods are on their way.

    `lead_times` holds product_id and lead_days per received reorder; their mean, rounded up, is how many
    days the stock has to last. A product is followed from its first movement to the latest date in the
    ledger. The reorder point is the smallest number that `percent` % of all runs of that many days don't
    sell more than. Products without a lead time are left out.

    The total of a run changes only when a day with sales enters or leaves it. The days between two such
    changes count together, so the work follows the days with sales, not the calendar.
    Columns: product_id, lead_days, reorder_point.
    """
    days = F.sum("lead_days")
    leads = (
        lead_times.where(F.col("lead_days").isNotNull())
        .groupBy("product_id")
        .agg(F.greatest(F.ceil(days / F.count("lead_days")), F.lit(1)).cast("int").alias("lead_days"))
        .join(products.select("product_id").distinct(), "product_id", "left_semi")
    )
    last_day = entries.select(F.max("entry_date")).scalar()
    sold = F.sum(F.when(ci_eq("change_type", SALE), abs_units()))
    daily = (
        entries.where(F.col("product_id").isNotNull() & F.col("entry_date").isNotNull())
        .groupBy("product_id", "entry_date")
        .agg(F.coalesce(sold, F.lit(0)).alias("units"))
        .join(leads, "product_id")
        .repartition(partition_count(entries), "product_id")
        .withColumn("first_day", F.min("entry_date").over(Window.partitionBy("product_id")))
        .withColumn("run_days", F.least("lead_days", F.datediff(last_day, "first_day") + 1))
        .withColumn("last_start", F.date_sub(last_day, F.col("run_days") - 1))
    )
    # runs beginning from `start` on sell `change` more, or less, than those before
    enters = F.struct(F.greatest(F.date_sub("entry_date", F.col("run_days") - 1), "first_day").alias("start"), F.col("units").alias("change"))
    leaves = F.struct(F.date_add("entry_date", 1).alias("start"), (-F.col("units")).alias("change"))
    begins = F.struct(F.col("first_day").alias("start"), F.lit(0).cast("long").alias("change"))
    changes = (
        daily.select("product_id", "first_day", "last_start", F.inline(F.array(enters, leaves, begins)))
        .where("start <= last_start")
        .groupBy("product_id", "first_day", "last_start", "start")
        .agg(F.sum("change").alias("change"))
    )
    in_order = Window.partitionBy("product_id").orderBy("start")
    until = F.coalesce(F.lead("start").over(in_order), F.date_add("last_start", 1))
    totals = (
        changes.withColumn("total", F.sum("change").over(in_order))
        .withColumn("runs", F.datediff(until, "start"))
        .groupBy("product_id", (F.datediff("last_start", "first_day") + 1).alias("all_runs"), "total")
        .agg(F.sum("runs").alias("runs"))
    )
    covered = F.sum("runs").over(Window.partitionBy("product_id").orderBy("total"))
    points = totals.withColumn("covered", covered).where(100 * F.col("covered") >= percent * F.col("all_runs"))
    points = points.groupBy("product_id").agg(F.min("total").alias("reorder_point"))
    return leads.join(points, "product_id", "left").select("product_id", "lead_days", F.coalesce("reorder_point", F.lit(0)).alias("reorder_point"))


def with_reorder_points(products: DataFrame, points: DataFrame) -> DataFrame:
    """Products with their reorder points as reorder_level; those without one stay as they are."""
    level = F.when(F.col("reorder_point").isNotNull(), F.least("reorder_point", F.lit((1 << 31) - 1)).cast("int"))
    joined = products.join(points.select("product_id", "reorder_point"), "product_id", "left")
    return joined.withColumn("reorder_level", F.coalesce(level, "reorder_level")).select(products.columns)


def undelivered(reorders: DataFrame, delivery_days: DataFrame) -> DataFrame:
    """Reorders (product_id, reorder_date, due_date, ...) without a delivery from reorder_date to due_date.

    `delivery_days` holds product_id and shipment_date. All reorders of a day share their due date. One
    walk back over each product's days finds the next delivery after each, so no pairs are formed.
    """
    ordered = reorders.select("product_id", F.col("reorder_date").alias("day"), "due_date").distinct()
    delivered = delivery_days.select("product_id", F.col("shipment_date").alias("day"), F.lit(None).cast("date").alias("due_date")).distinct()
    ahead = Window.partitionBy("product_id").orderBy(F.desc("day"), F.col("due_date").asc_nulls_first())
    next_delivery = F.min(F.when(F.col("due_date").isNull(), F.col("day"))).over(ahead.rowsBetween(Window.unboundedPreceding, 0))
    in_time = ordered.unionByName(delivered).withColumn("next", next_delivery).where("next <= due_date")
    return reorders.join(in_time.select("product_id", F.col("day").alias("reorder_date")), ["product_id", "reorder_date"], "left_anti")
