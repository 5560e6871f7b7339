"""Lookups of the forms, re-aimed from one value at a time to whole tables.

Each lookup joins a table of requests to the inventory, keeping every request
row and giving NULL where nothing matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksmith.functions import ci, first_spelling


def busiest_product(entries: DataFrame) -> Column:
    """Scalar: the product_id with the most movements (ties: smallest id)."""
    counts = entries.where(F.col("product_id").isNotNull()).groupBy("product_id").count()
    return counts.select(
        F.min_by("product_id", F.struct((-F.col("count")).alias("c"), F.col("product_id").alias("p")))
    ).scalar()


def rows_for_product(df: DataFrame, product_id) -> DataFrame:
    """Rows of ``df`` with ``product_id`` equal to the given value or scalar."""
    value = product_id if isinstance(product_id, Column) else F.lit(product_id)
    return df.where(F.col("product_id") == value)


def reorders_for_product(reorders: DataFrame, product_id) -> DataFrame:
    """One product's reorders, highest reorder_id first (NULL ids last)."""
    return rows_for_product(reorders, product_id).orderBy(F.col("reorder_id").desc_nulls_last())


def most_common_name(products: DataFrame) -> Column:
    """Scalar: the name group (ignoring case and accents) with most rows.

    Ties go to the group whose smallest spelling comes first in code-point
    order; the result is that smallest spelling.
    """
    exact = products.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(F.count(F.lit(1)).alias("_n"))
    groups = exact.groupBy(ci("product_name").alias("_key")).agg(
        F.sum("_n").alias("_rows"), first_spelling("product_name").alias("_name")
    )
    return groups.select(
        F.min_by("_name", F.struct((-F.col("_rows")).alias("r"), F.col("_name").alias("n")))
    ).scalar()


def products_by_name(products: DataFrame, name) -> DataFrame:
    """Full product rows whose name equals ``name`` ignoring case and accents."""
    value = name if isinstance(name, Column) else F.lit(name)
    return products.where(ci("product_name") == ci(value))


def reorders_with_product_names(reorders: DataFrame, products: DataFrame) -> DataFrame:
    """Reorders of every status paired with product rows of equal id."""
    return reorders.select("reorder_id", "product_id").join(
        products.select("product_id", "product_name"), "product_id"
    ).select("reorder_id", "product_name")


def reorder_labels(reorders: DataFrame, products: DataFrame) -> DataFrame:
    """Labels 'ID <id> - <name>' for the reorders offered for receipt.

    A NULL id or name prints as 'None', the way the form renders it.
    """
    pairs = reorders_with_product_names(reorders, products)
    label = F.concat(
        F.lit("ID "),
        F.coalesce(F.col("reorder_id").cast("string"), F.lit("None")),
        F.lit(" - "),
        F.coalesce(F.col("product_name"), F.lit("None")),
    )
    return pairs.select("reorder_id", label.alias("label"))


def reorder_ids_for_labels(labels: DataFrame, chosen: DataFrame) -> DataFrame:
    """Map chosen labels back to reorder ids (the inverse of ``reorder_labels``)."""
    return chosen.join(labels, "label", "left")


def resolve_product_ids(requests: DataFrame, products: DataFrame, name_col: str = "product_name") -> DataFrame:
    """Name -> smallest product_id with exactly that name (case, accents, blanks count)."""
    first_ids = (
        products.where(F.col("product_name").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(F.col("product_name").alias("_name"))
        .agg(F.min("product_id").alias("product_id"))
    )
    return requests.join(first_ids, requests[name_col] == first_ids["_name"], "left").drop("_name")


def resolve_supplier_names(requests: DataFrame, suppliers: DataFrame, id_col: str = "supplier_id") -> DataFrame:
    """Supplier id -> the name that sorts first among that id's rows.

    Names sort ignoring case and accents, NULL first, ties in code-point order,
    as the supplier picker orders them.
    """
    first_names = (
        suppliers.where(F.col("supplier_id").isNotNull())
        .groupBy(F.col("supplier_id").alias("_sid"))
        .agg(
            F.min_by(
                "supplier_name",
                F.struct(
                    F.col("supplier_name").isNotNull().alias("present"),
                    ci("supplier_name").alias("folded"),
                    F.col("supplier_name").alias("exact"),
                ),
            ).alias("supplier_name")
        )
    )
    return requests.join(first_names, requests[id_col] == first_names["_sid"], "left").drop("_sid")
