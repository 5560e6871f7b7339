"""Sales analytics over the stock ledger.

A sale is a movement whose change_type equals 'Sale' ignoring case and
accents; its units are |change_quantity|. Values use the price *now* in
products, paired with every products row of equal id, and are summed as exact
decimals, then rounded half up to cents.

Every report aggregates the ledger to (product, ...) grain before joining
``products``: partial aggregation collapses a hot product inside each map
task, so the shuffle carries one row per key and the join sees no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksmith.functions import ci, ci_eq, first_spelling, money, money_term, months_before
from stocksmith.operators.ids import rank_within
from stocksmith.sources.store import ensure_checkpoint_dir
from stocksmith.operators.kpis import RECENT_MONTHS, RESTOCK, SALE, abs_units, recent_entries


def sales(entries: DataFrame) -> DataFrame:
    return entries.where(ci_eq("change_type", SALE))


def _priced(per_product: DataFrame, products: DataFrame, *extra: str) -> DataFrame:
    return per_product.join(products.select("product_id", "price", *extra), "product_id")


def monthly_sales_by_category(entries: DataFrame, products: DataFrame) -> DataFrame:
    """Units and value per (calendar month, category group)."""
    per_month = (
        sales(entries)
        .where(F.col("entry_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(F.trunc("entry_date", "month").alias("month"), "product_id")
        .agg(F.sum(abs_units()).alias("units"))
    )
    pairs = _priced(per_month, products, "category")
    exact = pairs.groupBy("month", "category").agg(
        F.sum("units").alias("_units"), F.sum(money_term("units", "price")).alias("_value")
    )
    return (
        exact.groupBy("month", ci("category").alias("_cat"))
        .agg(
            first_spelling("category").alias("category"),
            F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
            money(F.sum("_value")).alias("value"),
        )
        .select("month", "category", "units", "value")
    )


def month_ends(dated: DataFrame, date_col: str = "entry_date") -> DataFrame:
    """One row per calendar month from the earliest to the latest date."""
    bounds = dated.agg(
        F.trunc(F.min(date_col), "month").alias("_first"),
        F.trunc(F.max(date_col), "month").alias("_last"),
    )
    months = bounds.select(
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    )
    return months.select(F.last_day("_month").alias("month_end"))


def monthly_kpi_trend(entries: DataFrame, products: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """The dashboard's window values recomputed at every month end.

    Each month end E covers movements dated in [E - months, E]. Movements are
    first summed per (product, day) and priced; each day's value then counts
    toward the month ends whose window holds it. A window spans at most
    ``months + 1`` months, so every day is replicated a bounded number of
    times and no all-pairs join is formed. The month range comes from the
    same per-(product, day) table (every movement type is kept in it), so the
    ledger is read once.
    """
    daily = (
        entries.where(F.col("entry_date").isNotNull())
        .groupBy("entry_date", "product_id")
        .agg(
            F.sum(F.when(ci_eq("change_type", SALE), abs_units())).alias("sale_units"),
            F.sum(F.when(ci_eq("change_type", RESTOCK), abs_units())).alias("restock_units"),
        )
    )
    priced = (
        _priced(daily.where(F.col("sale_units").isNotNull() | F.col("restock_units").isNotNull()), products)
        .groupBy("entry_date")
        .agg(
            F.sum(money_term("sale_units", "price")).alias("sale_value"),
            F.sum(money_term("restock_units", "price")).alias("restock_value"),
        )
    )
    # month ends whose window [E - months, E] contains the day: E is the last
    # day of the day's month or of one of the next `months` months
    offsets = F.sequence(F.lit(0), F.lit(months))
    candidates = priced.select(
        "*",
        F.explode(
            F.transform(offsets, lambda k: F.last_day(F.add_months(F.col("entry_date"), k)))
        ).alias("month_end"),
    ).where(F.col("entry_date") >= months_before("month_end", months))
    values = candidates.groupBy("month_end").agg(
        money(F.sum("sale_value")).alias("sales_value"),
        money(F.sum("restock_value")).alias("restock_value"),
    )
    ends = month_ends(daily)
    return (
        ends.join(values, "month_end", "left")
        .select(
            "month_end",
            F.coalesce("sales_value", F.lit(0.0)).alias("sales_value"),
            F.coalesce("restock_value", F.lit(0.0)).alias("restock_value"),
        )
    )


def recent_sales_by_product(entries: DataFrame, products: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Per product_id with a sale in the recent window: units and value."""
    per_product = (
        sales(recent_entries(entries, months))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(abs_units()).alias("units"))
    )
    return per_product.join(products.select("product_id", "price", "product_name", "category", "supplier_id"), "product_id")


def top_selling_products(entries: DataFrame, products: DataFrame, limit: int = 10, months: int = RECENT_MONTHS) -> DataFrame:
    """The ``limit`` products with the highest recent sales value.

    Ties rank by product_id. The ranking keeps one row per product, so the
    final top-k is a small ``orderBy().limit()`` that Spark runs as a
    per-partition top-k followed by a merge.
    """
    pairs = recent_sales_by_product(entries, products, months)
    per_product = pairs.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        money(F.sum(money_term("units", "price"))).alias("value"),
    )
    top = per_product.orderBy(F.col("value").desc(), F.col("product_id").asc()).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("product_id").asc())).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "units",
        "value",
    )


def sales_rank_within_category(entries: DataFrame, products: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Products ranked by recent sales value inside their category group."""
    pairs = recent_sales_by_product(entries, products, months)
    exact = pairs.groupBy("category", "product_id").agg(F.sum(money_term("units", "price")).alias("_value"))
    per_product = exact.groupBy(ci("category").alias("_cat"), "product_id").agg(
        first_spelling("category").alias("category"),
        money(F.sum("_value")).alias("value"),
    )
    # one row per (category, product): materialized once, since the range
    # sampling, the ranking and the spelling lookup all read it
    ensure_checkpoint_dir(per_product.sparkSession)
    per_product = per_product.checkpoint(eager=True)
    # the shown spelling is the group's smallest; one row per group, joined back
    spelling = per_product.groupBy("_cat").agg(F.min("category").alias("_shown"))
    ranked = rank_within(per_product, "_cat", "value")
    return ranked.join(spelling, ranked["_cat"].eqNullSafe(spelling["_cat"])).select(
        F.col("_shown").alias("category"), "product_id", "value", "rank"
    )


def sales_value_by_supplier(entries: DataFrame, products: DataFrame, suppliers: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Recent sales per supplier of the products sold (NULL supplier included)."""
    per_product = (
        sales(recent_entries(entries, months))
        .groupBy("product_id")
        .agg(F.sum(abs_units()).alias("units"))
    )
    pairs = per_product.join(products.select("product_id", "price", "supplier_id"), "product_id")
    per_supplier = pairs.groupBy("supplier_id").agg(
        F.sum("units").cast("long").alias("units"),
        money(F.sum(money_term("units", "price"))).alias("value"),
    )
    names = (
        suppliers.where(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.min("supplier_name").alias("supplier_name"))
    )
    return per_supplier.join(names, "supplier_id", "left").select("supplier_id", "supplier_name", "units", "value")


def product_net_flow(entries: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Per product with a recent movement: units sold, restocked and net flow."""
    return (
        recent_entries(entries, months)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum(F.when(ci_eq("change_type", SALE), abs_units())), F.lit(0)).alias("sold"),
            F.coalesce(F.sum(F.when(ci_eq("change_type", RESTOCK), abs_units())), F.lit(0)).alias("restocked"),
            F.coalesce(F.sum(F.col("change_quantity").cast("long")), F.lit(0)).alias("net"),
        )
    )


def days_since_last_sale(entries: DataFrame, products: DataFrame, today) -> DataFrame:
    """Every distinct product id with its latest sale date and days since."""
    last = sales(entries).groupBy("product_id").agg(F.max("entry_date").alias("last_sale"))
    ids = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return ids.join(last, "product_id", "left").select(
        "product_id",
        "last_sale",
        F.datediff(F.lit(today).cast("date"), F.col("last_sale")).alias("days"),
    )


def dead_stock_products(entries: DataFrame, products: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Products holding stock with no sale in the recent window, with value tied up."""
    sold = sales(recent_entries(entries, months)).where(F.col("product_id").isNotNull()).select("product_id").distinct()
    holding = products.where(F.col("stock_quantity") > 0)
    return holding.join(sold, "product_id", "left_anti").select(
        "product_id",
        "product_name",
        "stock_quantity",
        F.round(money_term("stock_quantity", "price"), 2).cast("double").alias("value"),
    )


def stock_cover_days(entries: DataFrame, products: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Days each product's stock lasts at its recent rate of sale.

    The rate is units sold in the dashboard's recent window divided by the
    window's length in days (start and anchor inclusive). One row per
    products row with an id: product_id, product_name, stock_quantity,
    units_sold (0 without sales), daily_rate (rounded to 4 places), and
    cover_days = stock / daily_rate rounded half up to 0.1 day (NULL when
    nothing sold or no stock known).
    """
    from stocksmith.operators.kpis import recent_window_start

    anchor = entries.select(F.max("entry_date")).scalar()
    start = recent_window_start(entries, months)
    days = F.datediff(anchor, start) + F.lit(1)
    sold = (
        sales(recent_entries(entries, months))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(abs_units()).alias("_units"))
    )
    # exact ratios in decimal, rounded half up: stock / (units / days) = stock * days / units
    units = F.col("units_sold").cast("decimal(20,0)")
    span = days.cast("decimal(20,0)")
    return (
        products.where(F.col("product_id").isNotNull())
        .select("product_id", "product_name", "stock_quantity")
        .join(sold, "product_id", "left")
        .withColumn("units_sold", F.coalesce("_units", F.lit(0)).cast("long"))
        .withColumn("daily_rate", F.round(units / span, 4).cast("double"))
        .withColumn(
            "cover_days",
            F.when(
                F.col("units_sold") > 0,
                F.round(F.col("stock_quantity").cast("decimal(20,0)") * span / units, 1).cast("double"),
            ),
        )
        .select("product_id", "product_name", "stock_quantity", "units_sold", "daily_rate", "cover_days")
    )


def abc_classes(entries: DataFrame, products: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Products by their share of recent sales value: product_id, value, class.

    Going from the highest value down, products are 'A' until 80 % of the total
    lies ahead of them, 'B' until 95 %, then 'C', as are all without sales. The
    running total works in parallel on parts of similar values; a small table
    carries the total of all higher parts.
    """
    sold = (
        sales(recent_entries(entries, months))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(abs_units()).alias("units"))
    )
    valued = (
        products.where(F.col("product_id").isNotNull())
        .join(sold, "product_id", "left")
        .groupBy("product_id")
        .agg(F.coalesce(F.round(F.sum(money_term("units", "price")), 2), F.lit(0)).cast("decimal(38,2)").alias("_value"))
    )
    # higher values come in lower parts; what has no value spreads over parts behind them
    worthless = F.lit(1 << 20) + F.pmod(F.xxhash64("product_id"), F.lit(1024))
    part = F.when(F.col("_value") > 0, -F.floor(F.log(F.col("_value").cast("double")) * 32)).otherwise(worthless)
    placed = valued.withColumn("_part", part).withColumn("_gain", F.greatest("_value", F.lit(0).cast("decimal(38,2)")))
    every_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    higher_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.sum("_gain").cast("decimal(38,2)").alias("_gain")).select(
        "_part", F.sum("_gain").over(every_part).alias("_total"), F.sum("_gain").over(higher_parts).alias("_higher")
    )
    ahead = Window.partitionBy("_part").orderBy(F.desc("_value"), "product_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce("_ahead", F.lit(0)) + F.coalesce("_higher", F.lit(0))
    return (
        placed.withColumn("_ahead", F.sum("_gain").over(ahead))
        .join(parts, "_part")
        .select(
            "product_id",
            F.col("_value").cast("double").alias("value"),
            F.when(F.col("_value") <= 0, "C")
            .when(before * 100 < F.col("_total") * 80, "A")
            .when(before * 100 < F.col("_total") * 95, "B")
            .otherwise("C")
            .alias("class"),
        )
    )


def sales_subtotals(entries: DataFrame, products: DataFrame) -> DataFrame:
    """Units and value sold by supplier, category and calendar quarter, with every combination left out.

    supplier_id, category and quarter are NULL where all_suppliers, all_categories or all_quarters says
    that they are left out; elsewhere NULL is a group of its own. Movements are summed per product and
    quarter before they meet `products`, and per group before the subtotals multiply them.
    """
    sold = (
        sales(entries)
        .where(F.col("product_id").isNotNull() & F.col("entry_date").isNotNull())
        .groupBy("product_id", F.trunc("entry_date", "quarter").alias("quarter"))
        .agg(F.sum(abs_units()).alias("units"))
    )
    spellings = products.select("category").distinct()
    shown = Window.partitionBy(ci("category"))
    labels = spellings.where(F.col("category").isNotNull()).select("category", F.min("category").over(shown).alias("label"))
    listed = products.select("product_id", "supplier_id", "category", "price").join(labels, "category", "left")
    groups = (
        sold.join(listed.withColumn("category", F.col("label")), "product_id")
        .groupBy("supplier_id", "category", "quarter")
        .agg(F.sum("units").alias("units"), F.sum(money_term("units", "price")).alias("value"))
    )
    return groups.cube("supplier_id", "category", "quarter").agg(
        (F.grouping("supplier_id") == 1).alias("all_suppliers"),
        (F.grouping("category") == 1).alias("all_categories"),
        (F.grouping("quarter") == 1).alias("all_quarters"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        money(F.sum("value")).alias("value"),
    )
