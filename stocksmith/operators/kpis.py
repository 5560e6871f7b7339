"""The dashboard's six headline figures.

* total_suppliers, total_products: row counts (repeated rows count).
* total_categories: distinct non-NULL categories, ignoring case and accents.
* sales_value / restock_value: |quantity| x current price over 'Sale' /
  'Restock' movements dated on or after the recent-window start (see
  ``recent_window_start``), rounded half up to cents. With no term the sales
  value is 0 but the restock value is NULL, as the dashboard shows them.
* low_stock_no_pending: products below their reorder level whose id is NOT IN
  the product ids of 'Pending' reorders, with SQL's NULL rules.

Movements are aggregated per product before they meet ``products``, so the
join sees one row per product however skewed the ledger is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksmith.functions import ci, ci_eq, money, money_term, months_before

SALE = "Sale"
RESTOCK = "Restock"
PENDING = "Pending"
RECENT_MONTHS = 3


def recent_window_start(entries: DataFrame, months: int = RECENT_MONTHS) -> Column:
    """Scalar: the latest entry_date of all movements minus ``months`` months.

    The anchor is the newest movement of any type, unknown products included,
    not today. ``entries`` must have a parsed DATE ``entry_date``.
    """
    return entries.select(months_before(F.max("entry_date"), months)).scalar()


def recent_entries(entries: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Movements dated inside the recent window (start inclusive)."""
    return entries.where(F.col("entry_date") >= recent_window_start(entries, months))


def abs_units(c: str = "change_quantity") -> Column:
    return F.abs(F.col(c).cast("long"))


def units_by_product(entries: DataFrame) -> DataFrame:
    """Per product_id: |quantity| summed over Sale and over Restock movements."""
    return entries.groupBy("product_id").agg(
        F.sum(F.when(ci_eq("change_type", SALE), abs_units())).alias("sale_units"),
        F.sum(F.when(ci_eq("change_type", RESTOCK), abs_units())).alias("restock_units"),
    )


def movement_values(entries: DataFrame, products: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """One row: sales_value (0 when empty) and restock_value (NULL when empty)."""
    per_product = units_by_product(
        recent_entries(entries, months).where(
            ci_eq("change_type", SALE) | ci_eq("change_type", RESTOCK)
        )
    )
    priced = per_product.join(products.select("product_id", "price"), "product_id")
    return priced.agg(
        money(F.sum(money_term("sale_units", "price"))).alias("sales_value"),
        money(F.sum(money_term("restock_units", "price")), empty_as_zero=False).alias("restock_value"),
    )


def not_in_pending(products: DataFrame, reorders: DataFrame, statuses: tuple[str, ...] = (PENDING,)) -> DataFrame:
    """Products whose product_id is NOT IN the product ids of open reorders.

    SQL semantics: a NULL in the set selects nothing; a NULL product_id is
    kept only when the set is empty. Written as a shuffle anti join on the
    distinct ids plus two one-row guards, so the set is never broadcast
    whatever its size.
    """
    status_match = None
    for s in statuses:
        term = ci_eq("status", s)
        status_match = term if status_match is None else status_match | term
    pending = reorders.where(status_match).select("product_id")
    # one scalar subquery: does the set hold a NULL, and is it empty
    guards = pending.select(
        F.struct(
            F.coalesce(F.max(F.col("product_id").isNull().cast("int")), F.lit(0)).alias("has_null"),
            F.count(F.lit(1)).alias("size"),
        )
    ).scalar()
    kept = products.join(pending.where(F.col("product_id").isNotNull()).distinct(), "product_id", "left_anti")
    return kept.where((guards["has_null"] == 0) & ((guards["size"] == 0) | F.col("product_id").isNotNull()))


def low_stock_products(products: DataFrame, reorders: DataFrame) -> DataFrame:
    """Products counted as low on stock with no pending reorder."""
    low = products.where(F.col("stock_quantity") < F.col("reorder_level"))
    return not_in_pending(low, reorders)


def total_suppliers(suppliers: DataFrame) -> DataFrame:
    """One row: supplier rows, repeats included."""
    return suppliers.agg(F.count(F.lit(1)).alias("total_suppliers"))


def total_products(products: DataFrame) -> DataFrame:
    """One row: product rows, repeats included."""
    return products.agg(F.count(F.lit(1)).alias("total_products"))


def total_categories(products: DataFrame) -> DataFrame:
    """One row: distinct non-NULL categories, ignoring case and accents."""
    return products.select("category").distinct().agg(F.count_distinct(ci("category")).alias("total_categories"))


def low_stock_no_pending(products: DataFrame, reorders: DataFrame) -> DataFrame:
    """One row: products below their reorder level with no pending reorder."""
    return low_stock_products(products, reorders).agg(F.count(F.lit(1)).alias("low_stock_no_pending"))


def dashboard_kpis(inv) -> DataFrame:
    """The six figures as one row, in dashboard order."""
    # each figure is a one-row aggregate; the others join the first as scalar subqueries
    values = movement_values(inv.stock_entries, inv.products).select(
        F.struct("sales_value", "restock_value")
    ).scalar()
    return total_suppliers(inv.suppliers).select(
        "total_suppliers",
        total_products(inv.products).scalar().alias("total_products"),
        total_categories(inv.products).scalar().alias("total_categories"),
        values["sales_value"].alias("sales_value"),
        values["restock_value"].alias("restock_value"),
        low_stock_no_pending(inv.products, inv.reorders).scalar().alias("low_stock_no_pending"),
    )
