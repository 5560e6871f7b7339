"""The write workflows, applied to whole batches of commands.

The application adds one product, places one reorder or receives one reorder
per call. Here a batch of commands, ordered by a unique ``seq``, is applied
at once with the same end state as applying the commands one by one:

* new ids are ``k + current maximum`` where k numbers the accepted commands
  in seq order (``number_in_order``), exactly what successive ``MAX(id) + 1``
  inserts give;
* stock updates are summed per product before they meet ``products``, so
  several receipts for one product add up instead of multiplying rows;
* new rows are stamped with one business date per batch, so a rerun of the
  same batch writes the same rows.

Each workflow returns a ``BatchResult``: one result row per command, the
tables it updated in place (``replaced``), the rows it appended to others
(``appended``), and for convenience the whole new inventory in its stored
layout (dates as ISO text).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksmith.functions import ci_in
from stocksmith.operators.commands import (
    resolve_receipts_detail,
    validate_new_products,
    validate_reorder_requests,
)
from stocksmith.operators.ids import next_id_base, number_in_order
from stocksmith.sources.store import ensure_checkpoint_dir
from stocksmith.sources.tables import Inventory

RESTOCK = "Restock"
PENDING = "Pending"
ORDERED = "Ordered"
RECEIVED = "Received"
ADJUSTMENT = "Adjustment"


@dataclass(frozen=True)
class BatchResult:
    results: DataFrame
    inventory: Inventory
    replaced: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)


def _date_text(today) -> Column:
    if today is None:
        today = dt.date.today()
    return F.lit(str(today)).cast("date").cast("string")


def _numbered(results: DataFrame, accepted: Column) -> DataFrame:
    """Add k (1-based, seq order) to accepted rows; NULL for the others.

    The checked batch is checkpointed first: every table the workflow writes
    derives from it, and the checkpoint keeps the lookups behind it from
    running once per table.
    """
    ensure_checkpoint_dir(results.sparkSession)
    checked = results.checkpoint(eager=True)
    numbered = number_in_order(checked.where(accepted).select("seq"), "seq", "k")
    return checked.join(numbered, "seq", "left")


def add_products(inv: Inventory, commands: DataFrame, today=None) -> BatchResult:
    """Validate new-product commands and append products, opening shipments
    and opening 'Restock' entries for the accepted ones (even with stock 0)."""
    checked = validate_new_products(commands, inv.products, inv.suppliers)
    numbered = _numbered(checked, F.col("reject_reason").isNull())
    base_p = next_id_base(inv.products, "product_id")
    base_s = next_id_base(inv.shipments, "shipment_id")
    base_e = next_id_base(inv.stock_entries, "entry_id")
    k = F.col("k")
    with_ids = numbered.select(
        "*",
        (k + F.lit(base_p)).alias("new_product_id"),
        (k + F.lit(base_s)).alias("new_shipment_id"),
        (k + F.lit(base_e)).alias("new_entry_id"),
    )
    results = with_ids.select(
        "seq",
        "reject_reason",
        F.col("new_product_id").alias("product_id"),
        F.col("new_shipment_id").alias("shipment_id"),
        F.col("new_entry_id").alias("entry_id"),
    )
    accepted = with_ids.where(F.col("k").isNotNull())
    day = _date_text(today)
    new_products = accepted.select(
        F.col("new_product_id").alias("product_id"),
        "product_name",
        "category",
        F.round(F.col("price").cast("decimal(38,8)"), 2).cast("double").alias("price"),
        "stock_quantity",
        "reorder_level",
        "supplier_id",
    )
    new_shipments = accepted.select(
        F.col("new_shipment_id").alias("shipment_id"),
        F.col("new_product_id").alias("product_id"),
        "supplier_id",
        F.col("stock_quantity").alias("quantity_received"),
        day.alias("shipment_date"),
    )
    new_entries = accepted.select(
        F.col("new_entry_id").alias("entry_id"),
        F.col("new_product_id").alias("product_id"),
        F.col("stock_quantity").alias("change_quantity"),
        F.lit(RESTOCK).alias("change_type"),
        day.alias("entry_date"),
    )
    return BatchResult(
        results,
        inv.with_tables(
            products=inv.products.unionByName(new_products),
            shipments=inv.shipments.unionByName(new_shipments),
            stock_entries=inv.stock_entries.unionByName(new_entries),
        ),
        appended={"products": new_products, "shipments": new_shipments, "stock_entries": new_entries},
    )


def place_reorders(inv: Inventory, requests: DataFrame, today=None) -> BatchResult:
    """Validate reorder requests and append accepted ones as 'Ordered'."""
    checked = validate_reorder_requests(requests, inv.products)
    numbered = _numbered(checked, F.col("reject_reason").isNull())
    base = next_id_base(inv.reorders, "reorder_id")
    with_ids = numbered.withColumn("new_reorder_id", F.col("k") + F.lit(base))
    results = with_ids.select("seq", "reject_reason", F.col("new_reorder_id").alias("reorder_id"))
    new_rows = with_ids.where(F.col("k").isNotNull()).select(
        F.col("new_reorder_id").alias("reorder_id"),
        "product_id",
        "reorder_quantity",
        _date_text(today).alias("reorder_date"),
        F.lit(ORDERED).alias("status"),
    )
    return BatchResult(
        results, inv.with_tables(reorders=inv.reorders.unionByName(new_rows)), appended={"reorders": new_rows}
    )


def reorder_low_stock(inv: Inventory, today=None) -> BatchResult:
    """Order goods for every product below its reorder level without an open reorder.

    Repeated rows of a product order once, by their greatest shortage. New ids
    follow product_id order. Once the orders are placed, nothing needs goods.
    """
    is_open = ci_in("status", (PENDING, ORDERED)) & F.col("product_id").isNotNull()
    shortage = F.col("reorder_level").cast("long") - F.col("stock_quantity")
    needed = (
        inv.products.where(F.col("product_id").isNotNull() & (shortage > 0))
        .groupBy("product_id")
        .agg(F.max(shortage).alias("reorder_quantity"))
        .join(inv.reorders.where(is_open).select("product_id").distinct(), "product_id", "left_anti")
    )
    base = next_id_base(inv.reorders, "reorder_id")
    results = number_in_order(needed, "product_id", "k").select(
        "product_id", (F.col("k") + F.lit(base)).alias("reorder_id"), "reorder_quantity"
    )
    new_rows = results.select(
        "reorder_id",
        "product_id",
        F.col("reorder_quantity").cast("int").alias("reorder_quantity"),
        _date_text(today).alias("reorder_date"),
        F.lit(ORDERED).alias("status"),
    )
    return BatchResult(
        results, inv.with_tables(reorders=inv.reorders.unionByName(new_rows)), appended={"reorders": new_rows}
    )


def receive_reorders(
    inv: Inventory, receipts: DataFrame, today=None, strict: bool = False, id_bases: dict[str, int] | None = None
) -> BatchResult:
    """Apply receipts: mark reorders received, raise stock, book the goods.

    Without ``strict`` the receipts apply with no guard, as the application's
    procedure does: a repeated receipt adds stock again, and a receipt for an
    unknown reorder still books a shipment and an entry with NULL product and
    quantity. A reorder id matching several reorders rows, or a product id
    matching several products rows, cannot be applied and is rejected
    ('ambiguous_reorder', 'ambiguous_product').

    With ``strict`` a receipt is 'skipped' first when its reorder_id is NULL,
    unknown, already 'Received' before the batch, or repeats an earlier
    receipt's reorder_id in seq order.

    ``id_bases`` may give the current maximum shipment_id and entry_id when
    the caller already knows them, sparing a scan of both ledgers.
    """
    resolved = resolve_receipts_detail(receipts, inv.reorders, inv.products)
    reason = F.when(F.col("reorder_matches") > 1, F.lit("ambiguous_reorder")).when(
        F.col("product_matches") > 1, F.lit("ambiguous_product")
    )
    if strict:
        first_seq = (
            receipts.where(F.col("reorder_id").isNotNull())
            .groupBy("reorder_id")
            .agg(F.min("seq").alias("_first_seq"))
        )
        resolved = resolved.join(first_seq, "reorder_id", "left")
        skipped = (
            F.col("reorder_id").isNull()
            | (F.col("reorder_matches") == 0)
            | F.col("already_received")
            | (F.col("seq") != F.col("_first_seq"))
        )
        reason = F.when(skipped, F.lit("skipped")).otherwise(reason)
    checked = resolved.withColumn("reject_reason", reason)
    numbered = _numbered(checked, F.col("reject_reason").isNull())
    if id_bases is None:
        id_bases = {
            "shipments": next_id_base(inv.shipments, "shipment_id"),
            "stock_entries": next_id_base(inv.stock_entries, "entry_id"),
        }
    base_s, base_e = id_bases["shipments"], id_bases["stock_entries"]
    applied_flag = F.col("k").isNotNull()

    def if_applied(c: str) -> Column:
        return F.when(applied_flag, F.col(c))

    with_ids = numbered.select(
        "seq",
        "reorder_id",
        "reject_reason",
        if_applied("product_id").alias("product_id"),
        if_applied("quantity").alias("quantity"),
        if_applied("supplier_id").alias("supplier_id"),
        (F.col("k") + F.lit(base_s)).alias("shipment_id"),
        (F.col("k") + F.lit(base_e)).alias("entry_id"),
        "reorder_matches",
        "product_matches",
    )
    results = with_ids.drop("reorder_matches", "product_matches")
    applied = with_ids.where(F.col("shipment_id").isNotNull())

    received_ids = (
        applied.where(F.col("reorder_matches") == 1)
        .select("reorder_id")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    reorders = inv.reorders.join(received_ids, "reorder_id", "left").select(
        "reorder_id",
        "product_id",
        "reorder_quantity",
        "reorder_date",
        F.when(F.col("_hit"), F.lit(RECEIVED)).otherwise(F.col("status")).alias("status"),
    ).select(*inv.reorders.columns)

    deltas = (
        applied.where(F.col("product_matches") == 1)
        .groupBy("product_id")
        .agg(
            F.sum(F.col("quantity").cast("long")).alias("_delta"),
            F.max(F.col("quantity").isNull()).alias("_any_null"),
        )
    )
    new_stock = (
        F.when(F.col("_any_null").isNull(), F.col("stock_quantity"))
        .when(F.col("_any_null"), F.lit(None).cast("int"))
        .otherwise((F.col("stock_quantity").cast("long") + F.col("_delta")).cast("int"))
    )
    products = (
        inv.products.join(deltas, "product_id", "left")
        .withColumn("stock_quantity", new_stock)
        .select(*inv.products.columns)
    )
    day = _date_text(today)
    new_shipments = applied.select(
        "shipment_id",
        "product_id",
        "supplier_id",
        F.col("quantity").alias("quantity_received"),
        day.alias("shipment_date"),
    )
    new_entries = applied.select(
        "entry_id",
        "product_id",
        F.col("quantity").alias("change_quantity"),
        F.lit(RESTOCK).alias("change_type"),
        day.alias("entry_date"),
    )
    return BatchResult(
        results,
        inv.with_tables(
            reorders=reorders,
            products=products,
            shipments=inv.shipments.unionByName(new_shipments),
            stock_entries=inv.stock_entries.unionByName(new_entries),
        ),
        replaced={"reorders": reorders, "products": products},
        appended={"shipments": new_shipments, "stock_entries": new_entries},
    )


def correct_ledger(inv: Inventory, today=None) -> BatchResult:
    """Adjustments that bring each product's ledger to its stored stock.

    Counts products whose rows agree on one stock_quantity. Their adjustments get the next entry ids in
    product_id order. Afterwards ledger and stock agree, so that another run has nothing to do.
    """
    stock = inv.products.where(F.col("product_id").isNotNull()).groupBy("product_id")
    stock = stock.agg(F.min("stock_quantity").cast("long").alias("stored"), F.max("stock_quantity").alias("highest")).where("stored = highest")
    booked = inv.stock_entries.groupBy("product_id").agg(F.sum(F.col("change_quantity").cast("long")).alias("booked"))
    change = F.col("stored") - F.coalesce("booked", F.lit(0))
    wrong = stock.join(booked, "product_id", "left").select("product_id", change.alias("change_quantity")).where("change_quantity <> 0")
    base = next_id_base(inv.stock_entries, "entry_id")
    posted = number_in_order(wrong, "product_id").select("product_id", (F.col("k") + base).alias("entry_id"), "change_quantity")
    entries = posted.select(
        "entry_id", "product_id", F.col("change_quantity").cast("int").alias("change_quantity"), F.lit(ADJUSTMENT).alias("change_type"), _date_text(today).alias("entry_date")
    )
    return BatchResult(posted, inv.with_tables(stock_entries=inv.stock_entries.unionByName(entries)), appended={"stock_entries": entries})
