"""Streaming jobs over the stock ledger, reorders and receipts.

Every job has two forms: ``start_*`` takes a streaming DataFrame and output
folder and returns the running ``StreamingQuery``; the plain-named function
takes a table folder, runs the stream until the files present have been
processed (``availableNow``), and returns the current result table. Running
it again resumes from the checkpoint and processes only new files.

Keyed aggregates run in ``update`` mode: each micro-batch stores only the
keys it changed, and the result is each key's latest row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from stocksmith.functions import ci, ci_eq, money, money_term, months_before, parse_date
from stocksmith.operators.kpis import RECENT_MONTHS, SALE, abs_units
from stocksmith.plans.params import BUSINESS_DATE
from stocksmith.sources import read_inventory
from stocksmith.streaming.receipts import ReceiptApplier, receipt_results
from stocksmith.sources.store import absolute, ensure_checkpoint_dir, output_dir, run_key, write_version
from stocksmith.streaming.alerts import current_alerts, start_late_delivery_alerts
from stocksmith.streaming.sinks import (
    UpdatesWriter,
    batch_dir,
    committed_batches,
    compact_regularly,
    latest_snapshot,
    merged_updates,
)
from stocksmith.streaming.sources import claim_output, single_files, stream_table


def _out(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None, streamed: tuple[str, ...], *params) -> str:
    """The output folder of a stream over the tables ``streamed``.

    Tables stored as one file are part of its default name: a stream reads each file once, so a rewritten
    file starts a new result. With a given folder it is an error.
    """
    state = single_files(spark, tables_dir, streamed)
    if out_dir:
        claim_output(spark, out_dir, run_key(state))
    return out_dir or output_dir(spark, job, absolute(tables_dir), *params, *state)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _updates_query(agg: DataFrame, out_dir: str, table: str, keys: list[str], trigger=None) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(UpdatesWriter(out_dir, table, keys))
    writer = writer.option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _merged(spark: SparkSession, out_dir: str, table: str, keys: list[str], schema: StructType, finish=None) -> DataFrame:
    df = merged_updates(spark, out_dir, table, keys)
    if df is None:
        return spark.createDataFrame([], schema)
    return finish(df) if finish else df


# --- stock balance -------------------------------------------------------------

BALANCE_SCHEMA = StructType(
    [StructField("product_id", LongType()), StructField("movements", LongType()), StructField("net_change", LongType())]
)


def start_stock_balance(entries: DataFrame, out_dir: str, trigger=None) -> StreamingQuery:
    """Per product: movements and net change, kept current as rows arrive."""
    agg = (
        entries.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.coalesce(F.sum(F.col("change_quantity").cast("long")), F.lit(0)).alias("net_change"),
        )
    )
    return _updates_query(agg, out_dir, "stock_balance", ["product_id"], trigger)


def stream_stock_balance(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per product: movements and net change, kept current from the streamed ledger."""
    out = _out(spark, "stream_stock_balance", tables_dir, out_dir, ("stock_entries",))
    _run(start_stock_balance(stream_table(spark, tables_dir, "stock_entries", max_files_per_trigger), out))
    return _merged(spark, out, "stock_balance", ["product_id"], BALANCE_SCHEMA)


# --- daily sales ---------------------------------------------------------------

DAILY_SALES_SCHEMA = StructType(
    [
        StructField("entry_date", DateType()),
        StructField("product_id", LongType()),
        StructField("units", LongType()),
        StructField("sales", LongType()),
    ]
)


def start_daily_sales(entries: DataFrame, out_dir: str, trigger=None) -> StreamingQuery:
    """Units sold and sale count per (day, product); late rows update their day."""
    sales = entries.where(ci_eq("change_type", SALE)).withColumn("entry_date", parse_date("entry_date"))
    agg = (
        sales.where(F.col("entry_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("entry_date", "product_id")
        .agg(
            F.coalesce(F.sum(abs_units()), F.lit(0)).alias("units"),
            F.count(F.lit(1)).alias("sales"),
        )
    )
    return _updates_query(agg, out_dir, "daily_sales", ["entry_date", "product_id"], trigger)


def stream_daily_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Units sold and sales per (day, product), late rows included, from the streamed ledger."""
    out = _out(spark, "stream_daily_sales", tables_dir, out_dir, ("stock_entries",))
    _run(start_daily_sales(stream_table(spark, tables_dir, "stock_entries", max_files_per_trigger), out))
    return _merged(spark, out, "daily_sales", ["entry_date", "product_id"], DAILY_SALES_SCHEMA)


# --- selling periods -----------------------------------------------------------


def periods_of_sales(daily: DataFrame, gap_days: int) -> DataFrame:
    """Runs of sale days per product that are at most ``gap_days`` days apart, from units and sales per day."""
    days = Window.partitionBy("product_id").orderBy("entry_date")
    pause = F.coalesce(F.datediff("entry_date", F.lag("entry_date").over(days)) > gap_days, F.lit(True))
    numbered = daily.withColumn("pause", pause.cast("int")).withColumn("period", F.sum("pause").over(days))
    return (
        numbered.groupBy("product_id", "period")
        .agg(
            F.min("entry_date").alias("first_date"),
            F.max("entry_date").alias("last_date"),
            F.sum("sales").alias("entries"),
            F.sum("units").alias("units"),
        )
        .drop("period")
    )


def selling_periods(
    spark: SparkSession, tables_dir: str, gap_days: int = 30, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """When each product sold and when it paused, kept current from the streamed ledger.

    A late row can start, extend or join periods, so the stream keeps sales per day, and periods are read from these.
    """
    out = _out(spark, "selling_periods", tables_dir, out_dir, ("stock_entries",))
    _run(start_daily_sales(stream_table(spark, tables_dir, "stock_entries", max_files_per_trigger), out))
    keys = ["entry_date", "product_id"]
    return periods_of_sales(_merged(spark, out, "daily_sales", keys, DAILY_SALES_SCHEMA), gap_days)


# --- late deliveries -----------------------------------------------------------


def late_delivery_alerts(
    spark: SparkSession,
    tables_dir: str,
    today=BUSINESS_DATE,
    within_days: int = 30,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Open reorders whose goods did not arrive within ``within_days`` days, from streamed reorders and shipments."""
    out = _out(spark, "late_delivery_alerts", tables_dir, out_dir, ("reorders", "shipments"), today, within_days)
    reorders, shipments = (stream_table(spark, tables_dir, name, max_files_per_trigger) for name in ("reorders", "shipments"))
    _run(start_late_delivery_alerts(reorders, shipments, out, today, within_days))
    return current_alerts(spark, out)


# --- recent sales value ----------------------------------------------------------


class _DailySalesValue:
    """``foreachBatch`` function keeping per-day sales value and the recent figure.

    Each micro-batch is summed per (day, product) first, so a hot product is
    one row per day; it is then priced in a batch join with products and
    added to the per-day totals of earlier batches (a table with one row per
    calendar day). The version of each batch holds the days it changed and
    the recomputed figure: the anchor (latest day of any movement) moves as
    later dates arrive.
    """

    def __init__(self, products: DataFrame, out_dir: str, months: int):
        self.products = products.select("product_id", "price")
        self.out_dir = out_dir
        self.months = months

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        committed = committed_batches(spark, self.out_dir)
        if batch_id in committed:
            return
        dated = batch.withColumn("entry_date", parse_date("entry_date")).where(F.col("entry_date").isNotNull())
        per_product = dated.groupBy("entry_date", "product_id").agg(
            F.sum(F.when(ci_eq("change_type", SALE), abs_units())).alias("_units")
        )
        per_day = (
            per_product.join(self.products, "product_id", "left")
            .groupBy("entry_date")
            .agg(F.sum(money_term("_units", "price")).alias("_new"))
        )
        earlier = [b for b in committed if b < batch_id]
        previous = merged_updates(spark, self.out_dir, "daily_value", ["entry_date"], batches=earlier)
        if previous is None:
            changed = per_day.select("entry_date", F.col("_new").alias("value"))
        else:
            joined = per_day.join(previous, "entry_date", "left")
            changed = joined.select(
                "entry_date",
                F.when(F.col("value").isNull(), F.col("_new"))
                .when(F.col("_new").isNull(), F.col("value"))
                .otherwise(F.col("value") + F.col("_new"))
                .alias("value"),
            )
        changed = changed.checkpoint(eager=True)
        days = changed if previous is None else previous.join(changed, "entry_date", "left_anti").unionByName(changed)
        start = days.select(months_before(F.max("entry_date"), self.months)).scalar()
        figure = days.where(F.col("entry_date") >= start).agg(money(F.sum("value")).alias("sales_value"))
        write_version(spark, batch_dir(self.out_dir, batch_id), {"daily_value": changed, "sales_value": figure})
        compact_regularly(spark, self.out_dir, "daily_value", ["entry_date"], batch_id)


def start_sales_value_last_3_months(
    entries: DataFrame, products: DataFrame, out_dir: str, months: int = RECENT_MONTHS, trigger=None
) -> StreamingQuery:
    """The dashboard's recent sales value, with the window moving as dates arrive."""
    return (
        entries.writeStream.foreachBatch(_DailySalesValue(products, out_dir, months))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_sales_value_last_3_months(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The dashboard's recent sales value, kept current from the streamed ledger."""
    out = _out(spark, "stream_sales_value_last_3_months", tables_dir, out_dir, ("stock_entries",))
    ensure_checkpoint_dir(spark)
    products = read_inventory(spark, tables_dir).products
    _run(start_sales_value_last_3_months(stream_table(spark, tables_dir, "stock_entries", max_files_per_trigger), products, out))
    df = latest_snapshot(spark, out, "sales_value")
    return df if df is not None else spark.range(1).select(F.lit(0.0).alias("sales_value"))


# --- reorder status counts ---------------------------------------------------------

STATUS_SCHEMA = StructType([StructField("status", StringType()), StructField("reorders", LongType())])


def start_reorder_status_counts(reorders: DataFrame, out_dir: str, trigger=None) -> StreamingQuery:
    """Reorders per status group as reorders arrive.

    State is kept per exact spelling (state stores need binary-comparable
    keys); spellings equal under case and accent folding are merged when the
    table is read (``fold_statuses``).
    """
    agg = reorders.groupBy("status").agg(F.count(F.lit(1)).alias("reorders"))
    return _updates_query(agg, out_dir, "status_counts", ["status"], trigger)


def fold_statuses(counts: DataFrame) -> DataFrame:
    """Merge per-spelling counts into status groups (case and accents ignored)."""
    return (
        counts.groupBy(ci("status").alias("_key"))
        .agg(F.min("status").alias("status"), F.sum("reorders").cast("long").alias("reorders"))
        .drop("_key")
    )


def stream_reorder_status_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reorders per status group, kept current from the streamed reorders."""
    out = _out(spark, "stream_reorder_status_counts", tables_dir, out_dir, ("reorders",))
    _run(start_reorder_status_counts(stream_table(spark, tables_dir, "reorders", max_files_per_trigger), out))
    return _merged(spark, out, "status_counts", ["status"], STATUS_SCHEMA, fold_statuses)


# --- clean ledger sink -----------------------------------------------------------------


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_ledger_dedup_sink(entries: DataFrame, out_dir: str, trigger=None) -> StreamingQuery:
    """Append each distinct stored movement to a clean ledger exactly once.

    Streaming ``dropDuplicates`` over all five stored columns remembers every
    row value seen, so a copy arriving much later is still dropped; the file
    sink's commit log makes appends exactly-once across restarts. That state
    grows with the ledger, so it is kept in RocksDB, which spills to disk.
    """
    clean = entries.dropDuplicates().select(
        "entry_id", "product_id", "change_quantity", "change_type", parse_date("entry_date").alias("entry_date")
    )
    writer = (
        clean.writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "stock_entries"))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
    )
    conf = entries.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()  # the query keeps the settings that it starts with
    finally:
        conf.set(STATE_STORE, before)


def stream_ledger_dedup_sink(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The clean ledger written by the dedup stream: each distinct stored row once."""
    out = _out(spark, "stream_ledger_dedup_sink", tables_dir, out_dir, ("stock_entries",))
    _run(start_ledger_dedup_sink(stream_table(spark, tables_dir, "stock_entries", max_files_per_trigger), out))
    return spark.read.parquet(os.path.join(out, "stock_entries"))


# --- receipts ------------------------------------------------------------------------------


def start_receive_reorders(
    receipts: DataFrame, base_dir: str, out_dir: str, today=BUSINESS_DATE, strict: bool = False, trigger=None
) -> StreamingQuery:
    """Apply receipts micro-batch by micro-batch, each batch as one new version."""
    return (
        receipts.writeStream.foreachBatch(ReceiptApplier(base_dir, out_dir, today, strict))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_receive_reorders(
    spark: SparkSession,
    tables_dir: str,
    today=BUSINESS_DATE,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Receipts applied as they arrive; returns one result row per receipt so far."""
    out = _out(spark, "stream_receive_reorders", tables_dir, out_dir, ("receipts",), today)
    _run(start_receive_reorders(stream_table(spark, tables_dir, "receipts", max_files_per_trigger), tables_dir, out, today))
    return receipt_results(spark, out)
