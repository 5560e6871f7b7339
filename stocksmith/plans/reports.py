"""Read-only reports over a folder of inventory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocksmith.operators import kpis, ledger, lookups, reports, sales, sketches, supply
from stocksmith.operators import anomalies, bundles, demand, duplicates, forecast, history, quality, replenishment
from stocksmith.plans.params import BALANCE_DATE, BUSINESS_DATE, RECENT_MONTHS, TOP_PRODUCTS
from stocksmith.sources import read_commands, read_inventory


def _inv(spark: SparkSession, tables_dir: str):
    return read_inventory(spark, tables_dir)


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_inventory(spark, tables_dir, parse_dates=False).tables()


# --- dashboard figures, one at a time ------------------------------------------


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six dashboard figures as one row, without writing a snapshot."""
    return kpis.dashboard_kpis(_inv(spark, tables_dir))


def total_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier rows, repeats included."""
    return kpis.total_suppliers(_inv(spark, tables_dir).suppliers)


def total_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows, repeats included."""
    return kpis.total_products(_inv(spark, tables_dir).products)


def total_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL categories, ignoring case and accents."""
    return kpis.total_categories(_inv(spark, tables_dir).products)


def sales_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent sales value (0 when there is none)."""
    inv = _inv(spark, tables_dir)
    return kpis.movement_values(inv.stock_entries, inv.products, RECENT_MONTHS).select("sales_value")


def restock_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent restock value (NULL when there is none)."""
    inv = _inv(spark, tables_dir)
    return kpis.movement_values(inv.stock_entries, inv.products, RECENT_MONTHS).select("restock_value")


def low_stock_no_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products below their reorder level whose id is not among pending reorders (SQL NOT IN rules)."""
    inv = _inv(spark, tables_dir)
    return kpis.low_stock_no_pending(inv.products, inv.reorders)


def inventory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory history view, lazily (``build_inventory_history`` writes it)."""
    inv = _inv(spark, tables_dir)
    return history.inventory_history(inv.products, inv.shipments, inv.stock_entries)


# --- dashboard reports -------------------------------------------------------


def supplier_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier contact sheet."""
    return reports.supplier_contacts(_inv(spark, tables_dir).suppliers)


def product_supplier_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with their supplier's name and stock, by product name."""
    inv = _inv(spark, tables_dir)
    return reports.product_supplier_stock(inv.products, inv.suppliers)


def products_above_reorder_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'need reorder' report as built: stock above the reorder level."""
    return reports.products_above_reorder_level(_inv(spark, tables_dir).products)


def low_stock_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-stock products with no pending reorder, with supplier contacts."""
    inv = _inv(spark, tables_dir)
    low = kpis.low_stock_products(inv.products, inv.reorders).select(
        "product_id", "product_name", "stock_quantity", "reorder_level", "supplier_id"
    )
    contacts = inv.suppliers.where("supplier_id IS NOT NULL").select(
        "supplier_id", "supplier_name", "contact_name", "email", "phone"
    )
    return low.join(contacts, "supplier_id", "left").select(
        "product_id",
        "product_name",
        "stock_quantity",
        "reorder_level",
        "supplier_id",
        "supplier_name",
        "contact_name",
        "email",
        "phone",
    )


# --- pickers and lookups -----------------------------------------------------


def list_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct categories ascending, NULL first, each by its smallest spelling: the category picker."""
    return reports.list_categories(_inv(spark, tables_dir).products)


def list_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier ids and names by name, then id: the supplier picker."""
    return reports.list_suppliers(_inv(spark, tables_dir).suppliers)


def list_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids and names by name, then id: the product picker."""
    return reports.list_products(_inv(spark, tables_dir).products)


def reorders_with_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorders of every status paired with product rows of equal id."""
    inv = _inv(spark, tables_dir)
    return lookups.reorders_with_product_names(inv.reorders, inv.products)


def reorder_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'ID <id> - <name>' labels for the reorders offered for receipt."""
    inv = _inv(spark, tables_dir)
    return lookups.reorder_labels(inv.reorders, inv.products)


def products_by_name(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Product rows matching ``name``; by default the most common name group."""
    products = _inv(spark, tables_dir).products
    return lookups.products_by_name(products, name if name is not None else lookups.most_common_name(products))


def _product(inv, product_id):
    return product_id if product_id is not None else lookups.busiest_product(inv.stock_entries)


def shipments_for_product(spark: SparkSession, tables_dir: str, product_id: int | None = None) -> DataFrame:
    """One product's shipments; by default the product with most movements."""
    inv = _inv(spark, tables_dir)
    return lookups.rows_for_product(inv.shipments, _product(inv, product_id))


def stock_entries_for_product(spark: SparkSession, tables_dir: str, product_id: int | None = None) -> DataFrame:
    """One product's stock movements; by default the product with most movements."""
    inv = _inv(spark, tables_dir)
    return lookups.rows_for_product(inv.stock_entries, _product(inv, product_id))


def reorders_for_product(spark: SparkSession, tables_dir: str, product_id: int | None = None) -> DataFrame:
    """One product's reorders, highest id first; by default the product with most movements."""
    inv = _inv(spark, tables_dir)
    return lookups.reorders_for_product(inv.reorders, _product(inv, product_id))


def product_history(spark: SparkSession, tables_dir: str, product_id: int | None = None) -> DataFrame:
    """One product's history, newest first."""
    inv = _inv(spark, tables_dir)
    return history.product_history(inv.products, inv.shipments, inv.stock_entries, _product(inv, product_id))


def resolve_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of a new-product batch resolved to existing product ids."""
    commands = read_commands(spark, tables_dir, "new_products").select("seq", "product_name")
    return lookups.resolve_product_ids(commands, _inv(spark, tables_dir).products).select(
        "seq", "product_name", "product_id"
    )


def resolve_supplier_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier ids of a new-product batch resolved to display names."""
    commands = read_commands(spark, tables_dir, "new_products").select("seq", "supplier_id")
    return lookups.resolve_supplier_names(commands, _inv(spark, tables_dir).suppliers).select(
        "seq", "supplier_id", "supplier_name"
    )


# --- sales -------------------------------------------------------------------


def monthly_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and sales value per calendar month and category group."""
    inv = _inv(spark, tables_dir)
    return sales.monthly_sales_by_category(inv.stock_entries, inv.products)


def monthly_kpi_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recent sales and restock values recomputed at every month end."""
    inv = _inv(spark, tables_dir)
    return sales.monthly_kpi_trend(inv.stock_entries, inv.products, RECENT_MONTHS)


def top_selling_products(spark: SparkSession, tables_dir: str, limit: int = TOP_PRODUCTS) -> DataFrame:
    """The products with the highest recent sales value, ranked."""
    inv = _inv(spark, tables_dir)
    return sales.top_selling_products(inv.stock_entries, inv.products, limit, RECENT_MONTHS)


def sales_rank_within_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent sales value of each product ranked within its category group."""
    inv = _inv(spark, tables_dir)
    return sales.sales_rank_within_category(inv.stock_entries, inv.products, RECENT_MONTHS)


def sales_value_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent sales units and value per supplier of the products sold."""
    inv = _inv(spark, tables_dir)
    return sales.sales_value_by_supplier(inv.stock_entries, inv.products, inv.suppliers, RECENT_MONTHS)


def product_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: units sold, restocked and net flow in the recent window."""
    return sales.product_net_flow(_inv(spark, tables_dir).stock_entries, RECENT_MONTHS)


def days_since_last_sale(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE) -> DataFrame:
    """Every product's latest sale date and the days since then."""
    inv = _inv(spark, tables_dir)
    return sales.days_since_last_sale(inv.stock_entries, inv.products, today)


def dead_stock_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding stock with no sale in the recent window, with the value tied up."""
    inv = _inv(spark, tables_dir)
    return sales.dead_stock_products(inv.stock_entries, inv.products, RECENT_MONTHS)


def approx_distinct_products_sold_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products sold per month (HyperLogLog++)."""
    return sketches.approx_distinct_products_sold_by_month(_inv(spark, tables_dir).stock_entries)


def approx_sale_quantity_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of units per sale, per category group."""
    inv = _inv(spark, tables_dir)
    return sketches.sale_quantity_percentiles(inv.stock_entries, inv.products)


def approx_top_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least one percent of all sale movements, with their counts."""
    return sketches.top_selling_by_count(_inv(spark, tables_dir).stock_entries)


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units expected to sell in the next three months per product, and a suggested reorder."""
    inv = _inv(spark, tables_dir)
    return forecast.demand_forecast(inv.stock_entries, inv.products)


def ledger_anomaly_flags(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE) -> DataFrame:
    """Movements flagged for review: outsized, misdirected, empty, unknown, undated or late."""
    raw = read_inventory(spark, tables_dir, parse_dates=False)
    return anomalies.ledger_anomaly_flags(raw.stock_entries, raw.products, today)


def abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products classed A, B or C by their share of recent sales value."""
    inv = _inv(spark, tables_dir)
    return sales.abc_classes(inv.stock_entries, inv.products, RECENT_MONTHS)


# --- suppliers and reorders ----------------------------------------------------


def supplier_shipment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per shipment supplier: count, units, products, first and last dates."""
    return supply.supplier_shipment_summary(_inv(spark, tables_dir).shipments)


def supplier_mismatch_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments delivered by a supplier other than the product's listed one."""
    inv = _inv(spark, tables_dir)
    return supply.supplier_mismatch_shipments(inv.shipments, inv.products)


def reorder_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorders per status group: count, quantity and distinct products."""
    return supply.reorder_status_summary(_inv(spark, tables_dir).reorders)


def open_reorder_aging(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE) -> DataFrame:
    """Open reorders with their age in days at the business date."""
    inv = _inv(spark, tables_dir)
    return supply.open_reorder_aging(inv.reorders, inv.products, today)


def open_reorder_quantity_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open reorders and quantity still to arrive, per product supplier."""
    inv = _inv(spark, tables_dir)
    return supply.open_reorder_quantity_by_supplier(inv.reorders, inv.products)


def movement_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock movements per type group: rows, units in and units out."""
    return supply.movement_type_summary(_inv(spark, tables_dir).stock_entries)


def products_per_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product supplier: known supplier, products, units and products below level."""
    inv = _inv(spark, tables_dir)
    return supply.products_per_supplier(inv.products, inv.suppliers)


def inventory_valuation_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock on hand and its value at current prices, per category group."""
    return supply.inventory_valuation_by_category(_inv(spark, tables_dir).products)


def reorder_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from placing each received reorder to the delivery that filled it."""
    inv = _inv(spark, tables_dir)
    return supply.reorder_lead_time(inv.reorders, inv.shipments)


def supplier_product_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual and longest lead time per supplier and product, to know how early to reorder."""
    inv = _inv(spark, tables_dir)
    return supply.supplier_product_lead_time(supply.reorder_lead_time(inv.reorders, inv.shipments))


def supplier_delivery_performance(spark: SparkSession, tables_dir: str, within_days: int = 30) -> DataFrame:
    """On-time delivery per supplier, from matched reorder lead times."""
    inv = _inv(spark, tables_dir)
    lead_times = supply.reorder_lead_time(inv.reorders, inv.shipments)
    return supply.supplier_delivery_performance(lead_times, inv.products, within_days)


def stock_cover_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of stock left per product at its recent rate of sale."""
    inv = _inv(spark, tables_dir)
    return sales.stock_cover_days(inv.stock_entries, inv.products, RECENT_MONTHS)


# --- ledger --------------------------------------------------------------------


def stock_ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored stock next to the ledger's sum of movements, per product row."""
    inv = _inv(spark, tables_dir)
    return ledger.stock_ledger_reconciliation(inv.products, inv.stock_entries)


def ledger_balance_as_of(spark: SparkSession, tables_dir: str, as_of=BALANCE_DATE) -> DataFrame:
    """Each product's ledger balance and movement count as of a date."""
    return ledger.ledger_balance_as_of(_inv(spark, tables_dir).stock_entries, as_of)


def daily_ledger_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and day: net movement and running ledger balance."""
    return ledger.daily_ledger_balance(_inv(spark, tables_dir).stock_entries)


def late_entries_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements dated before a movement that arrived earlier, with days late."""
    return ledger.late_entries_report(_inv(spark, tables_dir).stock_entries)


def stockout_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product was out of stock according to its ledger, and for how long."""
    return ledger.stockout_periods(_inv(spark, tables_dir).stock_entries)


# --- data quality ----------------------------------------------------------------


def date_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date texts that do not parse, per table and column, with counts."""
    return quality.date_quality_report(_raw(spark, tables_dir))


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: row values occurring more than once and the surplus rows."""
    return quality.duplicate_rows_report(_raw(spark, tables_dir))


def conflicting_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by two or more distinct row values, per table."""
    return quality.conflicting_ids_report(_raw(spark, tables_dir))


def orphan_references_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per relationship: referring rows, NULL references and dangling ones."""
    return quality.orphan_references_report(_raw(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every stored column."""
    return quality.column_profile(_raw(spark, tables_dir))


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of each category group, to clean category names."""
    return quality.category_variants(_inv(spark, tables_dir).products)


def product_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact product names shared by several product ids."""
    return quality.product_name_collisions(_inv(spark, tables_dir).products)


# --- command batches, checked without applying them ---------------------------------


def validate_new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failed add-product rule of each new-product command (NULL if accepted)."""
    from stocksmith.operators.commands import validate_new_products as validate

    inv = _inv(spark, tables_dir)
    return validate(read_commands(spark, tables_dir, "new_products"), inv.products, inv.suppliers).select(
        "seq", "reject_reason"
    )


def validate_reorder_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failed rule of each reorder request (NULL if accepted)."""
    from stocksmith.operators.commands import validate_reorder_requests as validate

    inv = _inv(spark, tables_dir)
    return validate(read_commands(spark, tables_dir, "reorder_requests"), inv.products).select(
        "seq", "reject_reason"
    )


def resolve_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each receipt would receive: the reorder's product and quantity and its supplier."""
    from stocksmith.operators.commands import resolve_receipts as resolve

    inv = _inv(spark, tables_dir)
    return resolve(read_commands(spark, tables_dir, "receipts"), inv.reorders, inv.products)



# --- purchasing ----------------------------------------------------------------


def stock_age(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE) -> DataFrame:
    """Units on hand by the date they were received, first in, first out."""
    inv = _inv(spark, tables_dir)
    return replenishment.stock_age(inv.products, inv.shipments, today)


def supplier_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of suppliers whose names differ by typing errors at most."""
    return duplicates.similar_suppliers(_inv(spark, tables_dir).suppliers)


def delivered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that a supplier often delivers on the same day, in sets as large as possible."""
    return bundles.delivered_together(_inv(spark, tables_dir).shipments)


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by supplier, category and quarter, with all subtotals and the grand total."""
    inv = _inv(spark, tables_dir)
    return sales.sales_subtotals(inv.stock_entries, inv.products)


def demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a product's level of demand changed for good, and from what to what."""
    return demand.demand_shifts(_inv(spark, tables_dir).stock_entries)
