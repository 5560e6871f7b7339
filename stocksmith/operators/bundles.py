"""Products that arrive together: the largest sets that a supplier often delivers on one day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(shipments: DataFrame, min_deliveries: int) -> DataFrame:
    """(supplier_id, product_id, days, other, common): both directions of each pair with enough common days.

    A product's days are sorted, those with few products first. Two products with enough common days
    share one among all but the last ``min_deliveries - 1`` of each, so only these are joined, and a
    pair is taken on its first common day only.
    """
    known = F.col("supplier_id").isNotNull() & F.col("product_id").isNotNull() & F.col("shipment_date").isNotNull()
    lines = shipments.where(known).select("supplier_id", F.col("shipment_date").alias("day"), "product_id").distinct()
    sizes = lines.groupBy("supplier_id", "day").agg(F.count("*").alias("size")).where("size > 1")
    products = (
        lines.join(sizes, ["supplier_id", "day"])
        .groupBy("supplier_id", "product_id")
        .agg(F.sort_array(F.collect_list(F.struct("size", "day")))["day"].alias("days"))
        .where(F.size("days") >= min_deliveries)
    )
    first_days = F.slice("days", F.lit(1), F.size("days") - (min_deliveries - 1))
    listed = products.withColumn("day", F.explode(first_days))
    others = listed.select("supplier_id", "day", F.col("product_id").alias("other"), F.col("days").alias("other_days"))
    common = F.array_intersect("days", "other_days")
    return (
        listed.join(others, ["supplier_id", "day"])
        .where(F.col("product_id") != F.col("other"))
        .withColumn("common", common)
        .where((F.size("common") >= min_deliveries) & (F.col("common")[0] == F.col("day")))
        .select("supplier_id", "product_id", "days", "other", "common")
    )


def _closed(product: Column, days: Column, rest: Column) -> Column:
    """Splits ``rest`` into the products that came on all of ``days`` (`joined`) and the others (`rest`).

    `first_found` says whether ``product`` is smaller than all that join with it.
    """
    always = F.filter(rest, lambda x: F.size(x["days"]) == F.size(days))
    return F.struct(
        F.transform(always, lambda x: x["product"]).alias("joined"),
        F.filter(rest, lambda x: F.size(x["days"]) < F.size(days)).alias("rest"),
        F.forall(always, lambda x: x["product"] > product).alias("first_found"),
    )


def delivered_together(shipments: DataFrame, min_deliveries: int = 5) -> DataFrame:
    """Per supplier the sets of products that at least ``min_deliveries`` deliveries hold in full.

    A delivery is what one supplier sent on one day. Only sets that no larger such set contains are
    given: supplier_id, products (ascending), deliveries. Rows without supplier, product or date don't
    count, repeated ones count once.

    Sets grow by one product a step, each in a row of its own that also holds the products still
    possible beside it. Products that came on all of a set's days join it at once, so a large bundle
    is found in few steps and not through all of its subsets. A set that could be reached in several
    ways is followed only where the added product is smaller than those that join with it.
    """
    pairs = _pairs(shipments, min_deliveries)
    grown = pairs.groupBy("supplier_id", "product_id").agg(
        F.first("days").alias("days"), F.collect_list(F.struct(F.col("other").alias("product"), F.col("common").alias("days"))).alias("rest")
    ).withColumn("products", F.array().cast("array<bigint>"))
    complete = None
    while True:
        sets = (
            grown.withColumn("closed", _closed(F.col("product_id"), F.col("days"), F.col("rest")))
            .where("closed.first_found")
            .select(
                "supplier_id",
                F.col("product_id").alias("last"),
                F.concat("products", F.array("product_id"), "closed.joined").alias("products"),
                "days",
                "closed.rest",
            )
            .checkpoint()
        )
        found = sets.where(F.size("rest") == 0).select(
            "supplier_id", F.sort_array("products").alias("products"), F.size("days").cast("long").alias("deliveries")
        )
        complete = found if complete is None else complete.union(found)
        added = sets.withColumn("added", F.explode(F.filter("rest", lambda x: x["product"] > F.col("last"))))
        if added.isEmpty():
            return complete
        shared = F.transform(
            F.filter("rest", lambda x: x["product"] != F.col("added.product")),
            lambda x: F.struct(x["product"].alias("product"), F.array_intersect(x["days"], F.col("added.days")).alias("days")),
        )
        grown = added.select(
            "supplier_id",
            F.col("added.product").alias("product_id"),
            F.col("added.days").alias("days"),
            F.filter(shared, lambda x: F.size(x["days"]) >= min_deliveries).alias("rest"),
            "products",
        )
