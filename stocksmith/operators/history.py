"""Inventory history: shipments and stock movements stacked, per product.

Both sources are labelled 'Stock Entry' and carry the *product's* supplier,
not the shipment's own, as the history view of the application defines it.
A receipt is booked in both ledgers, so it appears twice; summing the history
therefore does not give a stock balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.operators.lookups import rows_for_product
from stocksmith.operators.partitions import partition_count

STOCK_ENTRY = "Stock Entry"


def _stacked(shipments: DataFrame, entries: DataFrame, label: str) -> DataFrame:
    ships = shipments.select(
        "product_id",
        F.lit(label).alias("record_type"),
        F.col("shipment_date").alias("record_date"),
        F.col("quantity_received").alias("quantity"),
        F.lit(None).cast("string").alias("change_type"),
    )
    moves = entries.select(
        "product_id",
        F.lit(label).alias("record_type"),
        F.col("entry_date").alias("record_date"),
        F.col("change_quantity").alias("quantity"),
        "change_type",
    )
    return ships.unionByName(moves)


def inventory_history(
    products: DataFrame, shipments: DataFrame, entries: DataFrame, shipment_label: str = STOCK_ENTRY
) -> DataFrame:
    """Every shipment and movement joined to product rows of equal id.

    Rows of unknown products drop out; repeated product rows multiply. Tasks hold
    products only and let the movements pass, so a hot product needs no memory.
    """
    return _with_supplier(_stacked(shipments, entries, shipment_label), products.hint("shuffle_hash"))


def _with_supplier(stacked: DataFrame, products: DataFrame) -> DataFrame:
    return stacked.join(products.select("product_id", "supplier_id"), "product_id").select(
        "product_id", "record_type", "record_date", "quantity", "change_type", "supplier_id"
    )


def product_history(
    products: DataFrame, shipments: DataFrame, entries: DataFrame, product_id
) -> DataFrame:
    """One product's history, newest first, NULL dates last.

    The product filter is applied to each source before the union, so it
    reaches both Parquet scans. The history is sorted in ranges whose number
    follows the size of the ledger.
    """
    stacked = _stacked(rows_for_product(shipments, product_id), rows_for_product(entries, product_id), STOCK_ENTRY)
    history = _with_supplier(stacked, F.broadcast(rows_for_product(products, product_id)))
    newest_first = (
        F.col("record_date").desc_nulls_last(),
        F.col("change_type").asc_nulls_first(),
        F.col("quantity").asc_nulls_first(),
    )
    return history.repartitionByRange(partition_count(entries), *newest_first).orderBy(*newest_first)
