"""Alerts for reorders whose goods did not arrive in time, from two streams.

Reorders and shipments arrive in any order and arbitrarily late, so no watermark can close the books on a
reorder. Each micro-batch appends what it brings: open reorders that are past due, and days with deliveries.
An alert is a reorder without a delivery in its time. The delivery's row may come later than the reorder's,
or before it; either way the alert is gone from the next reading on. Regularly all batches so far are folded
into one: reorders that were delivered in time leave for good, and deliveries of a day become one row.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocksmith.functions import parse_date
from stocksmith.operators.replenishment import undelivered
from stocksmith.operators.supply import open_reorders
from stocksmith.sources.store import read_version_table, write_version
from stocksmith.streaming.sinks import COMPACT_EVERY, batch_dir, committed_batches, compaction_dir, compactions

ALERT = ["reorder_id", "product_id", "reorder_quantity", "reorder_date", "due_date"]
ALERT_SCHEMA = "reorder_id long, product_id long, reorder_quantity int, reorder_date date, due_date date"
PARTS = ("orders", "deliveries")


class AlertFacts:
    """``foreachBatch`` function storing one micro-batch of overdue reorders and delivery days."""

    def __init__(self, out_dir: str, today, within_days: int):
        self.out_dir, self.today, self.within_days = out_dir, today, within_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.where(F.col("product_id").isNotNull() & F.col("day").isNotNull())
        orders = open_reorders(known.where("not delivered")).withColumnRenamed("day", "reorder_date")
        orders = orders.withColumn("due_date", F.date_add("reorder_date", self.within_days)).where(F.col("due_date") < F.lit(self.today).cast("date"))
        deliveries = known.where("delivered").select("product_id", F.col("day").alias("shipment_date")).distinct()
        write_version(spark, batch_dir(self.out_dir, batch_id), {"orders": orders.select(*ALERT), "deliveries": deliveries})
        if (batch_id + 1) % COMPACT_EVERY == 0:
            orders, deliveries = stored_facts(spark, self.out_dir)
            write_version(spark, compaction_dir(self.out_dir, batch_id), {"orders": undelivered(orders, deliveries), "deliveries": deliveries.distinct()})


def stored_facts(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame] | None:
    """Overdue reorders and delivery days of all committed micro-batches, from the newest fold on."""
    ids = committed_batches(spark, out_dir)
    if not ids:
        return None
    folded = compactions(spark, out_dir)[-1:]
    folders = [compaction_dir(out_dir, i) for i in folded] + [batch_dir(out_dir, i) for i in ids if i not in range(folded[0] + 1 if folded else 0)]
    return tuple(functools.reduce(DataFrame.unionByName, [read_version_table(spark, folder, part) for folder in folders]) for part in PARTS)


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts after the last committed micro-batch."""
    facts = stored_facts(spark, out_dir)
    return spark.createDataFrame([], ALERT_SCHEMA) if facts is None else undelivered(*facts).select(*ALERT)


def start_late_delivery_alerts(
    reorders: DataFrame, shipments: DataFrame, out_dir: str, today, within_days: int = 30, trigger=None
) -> StreamingQuery:
    """Keeps alerts current while both tables stream in (see ``current_alerts``)."""
    ordered = reorders.select(F.lit(False).alias("delivered"), "reorder_id", "product_id", "reorder_quantity", "status", parse_date("reorder_date").alias("day"))
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("reorder_id", "long"), ("reorder_quantity", "int"), ("status", "string"))]
    shipped = shipments.select(F.lit(True).alias("delivered"), "product_id", *nothing, parse_date("shipment_date").alias("day"))
    writer = ordered.unionByName(shipped).writeStream.foreachBatch(AlertFacts(out_dir, today, within_days))
    return writer.option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).trigger(**(trigger or {"availableNow": True})).start()
