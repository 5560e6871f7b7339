"""A small hand-written inventory that pins the quirky cases.

Names, prices and dates are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stocksmith.sources.schemas import (
    NEW_PRODUCTS,
    PRODUCTS,
    RECEIPTS,
    REORDER_REQUESTS,
    REORDERS,
    SHIPMENTS,
    STOCK_ENTRIES,
    SUPPLIERS,
)
from stocksmith.sources.tables import Inventory

SUPPLIER_ROWS = [
    (1, "Zenith", None, None, None, None),
    (2, "bolt co", None, None, None, None),
    (5, "Émile SA", None, None, None, None),
]
PRODUCT_ROWS = [
    (1, "Widget", "Tools", 10.00, 5, 10, 1),  # low stock, pending reorder
    (2, "widget", "tools", 2.50, 3, 10, 2),  # low stock, reorder only Ordered
    (3, "Mug", "Café", 4.00, 10, 10, 1),  # exactly at the level
    (4, "Mug", "cafe", 8.00, 50, 10, 99),  # repeated name, unknown supplier
    (5, "Cable", None, None, None, 5, 2),
]
REORDER_ROWS = [
    (1, 1, 20, "2024-05-01", "pending"),
    (2, 2, 30, "2024-05-02", "Ordered"),
    (3, 4, 40, "2024-04-01", "Received"),
]
SHIPMENT_ROWS = [(1, 4, 2, 40, "2024-04-05")]
ENTRY_ROWS = [
    (1, 1, -2, "Sale", "2024-02-28"),  # one day before the cutoff
    (2, 1, -3, "Sale", "2024-02-29"),  # on the cutoff
    (3, 2, 4, "SALE", "2024-03-10"),  # positive quantity, upper case
    (4, 4, 40, "Restock", "2024-04-05"),
    (5, 5, -1, "Sale", "2024-05-01"),  # NULL price
    (6, 77, -9, "Sale", "2024-05-31"),  # unknown product; sets the anchor
]


def edge_inventory(spark: SparkSession, **overrides) -> Inventory:
    """The fixture as raw tables (dates as text); ``overrides`` replace row lists."""
    rows = {
        "suppliers": (SUPPLIER_ROWS, SUPPLIERS),
        "products": (PRODUCT_ROWS, PRODUCTS),
        "reorders": (REORDER_ROWS, REORDERS),
        "shipments": (SHIPMENT_ROWS, SHIPMENTS),
        "stock_entries": (ENTRY_ROWS, STOCK_ENTRIES),
    }
    frames = {}
    for name, (data, schema) in rows.items():
        frames[name] = spark.createDataFrame(overrides.get(name, data), schema)
    return Inventory(**frames)


def commands(spark: SparkSession, name: str, rows):
    schema = {"new_products": NEW_PRODUCTS, "reorder_requests": REORDER_REQUESTS, "receipts": RECEIPTS}[name]
    return spark.createDataFrame(rows, schema)
