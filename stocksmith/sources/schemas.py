"""Fixed schemas of the inventory tables and the command batches.

Every column is nullable and no key is enforced: the source store has no
primary or foreign keys, so repeated ids, repeated rows, NULL ids and
references to missing rows are all legal data. Ids are BIGINT, quantities INT,
prices DOUBLE and dates text as stored; ``typed`` turns the date columns into
DATE.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SUPPLIERS = _schema(
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("contact_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("address", StringType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("price", DoubleType()),
    ("stock_quantity", IntegerType()),
    ("reorder_level", IntegerType()),
    ("supplier_id", LongType()),
)

REORDERS = _schema(
    ("reorder_id", LongType()),
    ("product_id", LongType()),
    ("reorder_quantity", IntegerType()),
    ("reorder_date", StringType()),
    ("status", StringType()),
)

SHIPMENTS = _schema(
    ("shipment_id", LongType()),
    ("product_id", LongType()),
    ("supplier_id", LongType()),
    ("quantity_received", IntegerType()),
    ("shipment_date", StringType()),
)

STOCK_ENTRIES = _schema(
    ("entry_id", LongType()),
    ("product_id", LongType()),
    ("change_quantity", IntegerType()),
    ("change_type", StringType()),
    ("entry_date", StringType()),
)

NEW_PRODUCTS = _schema(
    ("seq", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("price", DoubleType()),
    ("stock_quantity", IntegerType()),
    ("reorder_level", IntegerType()),
    ("supplier_id", LongType()),
)

REORDER_REQUESTS = _schema(
    ("seq", LongType()),
    ("product_id", LongType()),
    ("reorder_quantity", IntegerType()),
)

RECEIPTS = _schema(
    ("seq", LongType()),
    ("reorder_id", LongType()),
)

# the five inventory tables, in the order reports list them
TABLES = ("suppliers", "products", "reorders", "shipments", "stock_entries")

RAW_SCHEMAS: dict[str, StructType] = {
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "reorders": REORDERS,
    "shipments": SHIPMENTS,
    "stock_entries": STOCK_ENTRIES,
}

COMMAND_SCHEMAS: dict[str, StructType] = {
    "new_products": NEW_PRODUCTS,
    "reorder_requests": REORDER_REQUESTS,
    "receipts": RECEIPTS,
}

# the text date column of each table that has one
DATE_COLUMNS: dict[str, str] = {
    "reorders": "reorder_date",
    "shipments": "shipment_date",
    "stock_entries": "entry_date",
}

# the id column (first column) of each inventory table
ID_COLUMNS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in RAW_SCHEMAS.items()}


def typed_schema(name: str) -> StructType:
    """Schema of a table after its date column became DATE."""
    date_col = DATE_COLUMNS.get(name)
    return StructType(
        [
            StructField(f.name, DateType(), True) if f.name == date_col else f
            for f in RAW_SCHEMAS[name].fields
        ]
    )
