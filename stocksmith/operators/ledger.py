"""The stock ledger: balances, reconciliation, repeats and late rows.

``stock_quantity`` in products is a stored balance that the application
updates in place; it is never derived from the ledger, so the two drift.
These operators compute what the ledger itself says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksmith.functions import parse_date
from stocksmith.operators.partitions import partition_count

PART_BITS = 17  # 131,072 consecutive entry ids form a part


def _net(c: str = "change_quantity"):
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0))


def stock_ledger_reconciliation(products: DataFrame, entries: DataFrame) -> DataFrame:
    """Stored stock next to the ledger sum, per products row with an id."""
    ledger = entries.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.col("change_quantity").cast("long")).alias("_sum")
    )
    return (
        products.where(F.col("product_id").isNotNull())
        .select("product_id", "stock_quantity")
        .join(ledger, "product_id", "left")
        .select(
            "product_id",
            "stock_quantity",
            F.coalesce("_sum", F.lit(0)).alias("ledger_stock"),
        )
        .withColumn("difference", F.col("stock_quantity").cast("long") - F.col("ledger_stock"))
    )


def ledger_balance_as_of(entries: DataFrame, as_of) -> DataFrame:
    """Per product: balance and movement count over rows dated on or before ``as_of``."""
    return (
        entries.where(
            F.col("product_id").isNotNull()
            & F.col("entry_date").isNotNull()
            & (F.col("entry_date") <= F.lit(as_of).cast("date"))
        )
        .groupBy("product_id")
        .agg(_net().alias("balance"), F.count(F.lit(1)).alias("movements"))
    )


def daily_ledger_balance(entries: DataFrame) -> DataFrame:
    """Per product and day: net movement and running balance since the first day.

    The ledger is first reduced to one row per (product, day); the running
    sum then works on days, not movements, so a hot product costs its number
    of active days, not its number of rows.
    """
    daily = (
        entries.where(F.col("product_id").isNotNull() & F.col("entry_date").isNotNull())
        .groupBy("product_id", "entry_date")
        .agg(_net().alias("net_change"))
    )
    running = Window.partitionBy("product_id").orderBy("entry_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("balance", F.sum("net_change").over(running))


def dedupe_stock_entries(entries: DataFrame) -> DataFrame:
    """One row per distinct stored row value, date parsed afterwards.

    Rows are compared on all five stored columns (text exact, NULLs equal);
    ``entries`` should be the raw table so that two spellings of one date are
    kept apart.
    """
    return entries.repartition(partition_count(entries), *entries.columns).dropDuplicates().select(
        "entry_id", "product_id", "change_quantity", "change_type", parse_date("entry_date").alias("entry_date")
    )


def with_previous_max_date(entries: DataFrame, date: Column) -> DataFrame:
    """Adds ``previous_max_date``: the latest ``date`` among rows with a smaller entry_id.

    The running maximum works part by part, in parallel. A part holds
    consecutive ids, so it depends on the id alone; a table of one row per part
    carries the maximum of all earlier parts. Rows without an id get NULL; they
    spread over parts of their own, behind all others.
    """
    no_id = F.lit(1 << 50) + F.pmod(F.xxhash64(*entries.columns), F.lit(1024))
    placed = entries.withColumns(
        {
            "_part": F.coalesce(F.shiftright("entry_id", PART_BITS), no_id),
            "_place": F.col("entry_id").bitwiseAND(F.lit((1 << PART_BITS) - 1)),
            "_counted": date,
        }
    )
    in_part = Window.partitionBy("_part").orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy("_part")
        .agg(F.max("_counted").alias("_latest"))
        .select("_part", F.max("_latest").over(earlier_parts).alias("_carried"))
    )
    previous = F.when(F.col("entry_id").isNotNull(), F.greatest("_in_part", "_carried"))
    return (
        placed.withColumn("_in_part", F.max("_counted").over(in_part))
        .join(carried, "_part")
        .select(*entries.columns, previous.alias("previous_max_date"))
    )


def late_entries_report(entries: DataFrame) -> DataFrame:
    """Movements dated before a movement that arrived earlier (smaller entry_id).

    lateness_days = days from the row's date to the latest date among rows
    with a strictly smaller entry_id; rows at least one day late are listed.
    """
    dated = entries.where(F.col("entry_id").isNotNull() & F.col("entry_date").isNotNull()).select(
        "entry_id", "product_id", "entry_date"
    )
    return (
        with_previous_max_date(dated, F.col("entry_date"))
        .withColumn("lateness_days", F.datediff("previous_max_date", "entry_date"))
        .where(F.col("lateness_days") >= 1)
        .select("entry_id", "product_id", "entry_date", "lateness_days")
    )


def stockout_periods(entries: DataFrame) -> DataFrame:
    """Runs of days on which a product's ledger balance is 0 or less.

    A product is followed from its first movement to the latest date in the
    ledger; days without movements keep the balance before. Works on one row
    per product and day with movements, each standing for the days up to the
    next one.
    """
    last_day = entries.select(F.max("entry_date")).scalar()
    days = Window.partitionBy("product_id").orderBy("entry_date")
    spans = daily_ledger_balance(entries).select(
        "product_id",
        "entry_date",
        "balance",
        F.coalesce(F.date_sub(F.lead("entry_date").over(days), 1), last_day).alias("until"),
        # days in stock so far: equal within a run out of stock
        F.count(F.when(F.col("balance") > 0, 1)).over(days).alias("_run"),
    )
    runs = spans.where(F.col("balance") <= 0).groupBy("product_id", "_run")
    periods = runs.agg(
        F.min("entry_date").alias("start_date"), F.max("until").alias("end_date"), F.min("balance").alias("lowest_balance")
    )
    return periods.select(
        "product_id",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("days"),
        "lowest_balance",
        (F.col("end_date") == last_day).alias("ongoing"),
    )
