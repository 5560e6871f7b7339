"""The dashboard's reports and the pickers of its forms.

Sorted outputs order by text under the case- and accent-insensitive
collation, NULLs first, with the id as tie-breaker so that repeated names
come out in a stable order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.functions import ci, first_spelling


def supplier_contacts(suppliers: DataFrame) -> DataFrame:
    """Contact sheet: every suppliers row, as stored."""
    return suppliers.select("supplier_name", "contact_name", "email", "phone")


def product_supplier_stock(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products paired with suppliers of equal id, ordered by product name.

    Products without a matching supplier are left out; repeated rows on either
    side multiply, as an inner join does.
    """
    joined = products.select(
        "product_id", "product_name", "supplier_id", "stock_quantity", "reorder_level"
    ).join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    return joined.orderBy(
        ci("product_name").asc_nulls_first(), F.col("product_id").asc_nulls_first()
    ).select("product_name", "supplier_name", "stock_quantity", "reorder_level")


def products_above_reorder_level(products: DataFrame, below_level: bool = False) -> DataFrame:
    """The 'need reorder' report as the dashboard builds it.

    Despite its label the report lists products whose stock is strictly
    *above* their reorder level; ``below_level=True`` gives the strictly
    below list instead. Equal stock is in neither.
    """
    cond = (
        F.col("stock_quantity") < F.col("reorder_level")
        if below_level
        else F.col("stock_quantity") > F.col("reorder_level")
    )
    return products.where(cond).select("product_name", "product_id", "stock_quantity", "reorder_level")


def list_categories(products: DataFrame) -> DataFrame:
    """Distinct categories ascending, NULL first; each shown by its smallest spelling."""
    return (
        products.select("category")
        .distinct()
        .groupBy(ci("category").alias("_key"))
        .agg(first_spelling("category").alias("category"))
        .orderBy(F.col("_key").asc_nulls_first())
        .select("category")
    )


def list_suppliers(suppliers: DataFrame) -> DataFrame:
    """Supplier picker: (supplier_id, supplier_name) by name, then id."""
    return suppliers.select("supplier_id", "supplier_name").orderBy(
        ci("supplier_name").asc_nulls_first(), F.col("supplier_id").asc_nulls_first()
    )


def list_products(products: DataFrame) -> DataFrame:
    """Product picker: (product_id, product_name) by name, then id."""
    return products.select("product_id", "product_name").orderBy(
        ci("product_name").asc_nulls_first(), F.col("product_id").asc_nulls_first()
    )
