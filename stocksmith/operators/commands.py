"""Validation and resolution of command batches.

The application's forms check their inputs before calling the write
procedures; here those checks run over a whole batch. Each command keeps its
row and gets ``reject_reason``, the first rule it fails, or NULL when it is
accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.functions import ci

# form limits: name and category lengths, and the price's 8 integer digits
MAX_NAME_CHARS = 255
MAX_CATEGORY_CHARS = 100
PRICE_LIMIT = 10**8
RECEIVED = "Received"


def _known(values: DataFrame, col: str, alias: str) -> DataFrame:
    return values.where(F.col(col).isNotNull()).select(F.col(col).alias(alias)).distinct().withColumn(
        f"{alias}_known", F.lit(True)
    )


def validate_new_products(commands: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to new-product commands.

    Rules, first failure wins:
    'empty_name' (NULL or empty name; blanks pass), 'unknown_category'
    (no products row has an equal category, ignoring case and accents),
    'negative_value' (price, stock or reorder level NULL or below 0),
    'unknown_supplier' (NULL or no suppliers row with that id),
    'too_long' (name over 255 or category over 100 characters, or price
    rounded half up to cents at 10^8 or more).
    """
    categories = (
        products.where(F.col("category").isNotNull())
        .select(ci("category").alias("_cat"))
        .distinct()
        .withColumn("_cat_known", F.lit(True))
    )
    supplier_ids = _known(suppliers, "supplier_id", "_sup")
    checked = commands.join(categories, ci(commands["category"]) == categories["_cat"], "left").join(
        supplier_ids, commands["supplier_id"] == supplier_ids["_sup"], "left"
    )
    cents = F.round(F.col("price").try_cast("decimal(38,8)"), 2)
    reason = (
        F.when(F.col("product_name").isNull() | (F.length("product_name") == 0), F.lit("empty_name"))
        .when(F.col("_cat_known").isNull(), F.lit("unknown_category"))
        .when(
            F.col("price").isNull()
            | F.col("stock_quantity").isNull()
            | F.col("reorder_level").isNull()
            | (F.col("price") < 0)
            | (F.col("stock_quantity") < 0)
            | (F.col("reorder_level") < 0),
            F.lit("negative_value"),
        )
        .when(F.col("_sup_known").isNull(), F.lit("unknown_supplier"))
        .when(
            (F.length("product_name") > MAX_NAME_CHARS)
            | (F.length("category") > MAX_CATEGORY_CHARS)
            | cents.isNull()
            | (cents >= F.lit(PRICE_LIMIT)),
            F.lit("too_long"),
        )
    )
    return checked.withColumn("reject_reason", reason).drop("_cat", "_cat_known", "_sup", "_sup_known")


def validate_reorder_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``reject_reason``: 'unknown_product', then 'bad_quantity' (NULL or below 1)."""
    product_ids = _known(products, "product_id", "_pid")
    checked = requests.join(product_ids, requests["product_id"] == product_ids["_pid"], "left")
    reason = F.when(F.col("_pid_known").isNull(), F.lit("unknown_product")).when(
        F.col("reorder_quantity").isNull() | (F.col("reorder_quantity") < 1), F.lit("bad_quantity")
    )
    return checked.withColumn("reject_reason", reason).drop("_pid", "_pid_known")


def resolve_receipts(receipts: DataFrame, reorders: DataFrame, products: DataFrame) -> DataFrame:
    """What each receipt would receive (see ``resolve_receipts_detail``)."""
    return resolve_receipts_detail(receipts, reorders, products).drop("already_received")


def resolve_receipts_detail(receipts: DataFrame, reorders: DataFrame, products: DataFrame) -> DataFrame:
    """What each receipt would receive.

    reorder_matches counts reorders rows with the receipt's reorder_id; with
    exactly one, product_id and quantity come from it. product_matches counts
    products rows with that product_id; with exactly one, supplier_id comes
    from it. Both sides are reduced to one row per key before joining, so
    repeated receipts and hot products cannot multiply rows.
    """
    wanted = receipts.where(F.col("reorder_id").isNotNull()).select("reorder_id").distinct()
    by_reorder = (
        reorders.join(wanted, "reorder_id", "left_semi")
        .groupBy("reorder_id")
        .agg(
            F.count(F.lit(1)).alias("reorder_matches"),
            F.min("product_id").alias("_pid"),
            F.min("reorder_quantity").alias("_qty"),
            F.max(F.coalesce(ci(F.col("status")) == F.lit(RECEIVED), F.lit(False))).alias("_received"),
        )
    )
    needed = by_reorder.where(F.col("reorder_matches") == 1).select(F.col("_pid").alias("product_id")).distinct()
    by_product = (
        products.join(needed, "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("product_matches"), F.min("supplier_id").alias("_sup"))
    )
    resolved = by_reorder.select(
        "reorder_id",
        "reorder_matches",
        F.when(F.col("reorder_matches") == 1, F.col("_pid")).alias("product_id"),
        F.when(F.col("reorder_matches") == 1, F.col("_qty")).alias("quantity"),
        "_received",
    )
    resolved = resolved.join(by_product, "product_id", "left").select(
        "reorder_id",
        "reorder_matches",
        "product_id",
        "quantity",
        F.coalesce("product_matches", F.lit(0)).alias("product_matches"),
        F.when(F.col("product_matches") == 1, F.col("_sup")).alias("supplier_id"),
        "_received",
    )
    return (
        receipts.join(resolved, "reorder_id", "left")
        .select(
            "seq",
            "reorder_id",
            F.coalesce("reorder_matches", F.lit(0)).alias("reorder_matches"),
            "product_id",
            "quantity",
            F.coalesce("product_matches", F.lit(0)).alias("product_matches"),
            "supplier_id",
            F.coalesce("_received", F.lit(False)).alias("already_received"),
        )
    )
