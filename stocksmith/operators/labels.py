"""One spelling per category, status and movement type.

Values that differ only in case, accents or surrounding spaces mean the same.
Each such group gets one label: the application's own word where the group has
one, else the spelling that most rows hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.functions import ci, ci_eq

#: Columns holding labels, with the words that the application itself writes.
LABEL_COLUMNS = {
    "products": ("category", ()),
    "reorders": ("status", ("Pending", "Ordered", "Received")),
    "stock_entries": ("change_type", ("Sale", "Restock")),
}


def misspelt_labels(rows: DataFrame, column: str, words: tuple[str, ...] = ()) -> DataFrame:
    """(stored_value, label, rows) for each stored value that differs from its group's label.

    Ties between spellings go to the smallest in code-point order. NULLs have no label.
    """
    stored = (
        rows.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("stored_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("spelling", F.trim("stored_value"))
    )
    commonest = (
        stored.groupBy("spelling")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(ci("spelling").alias("group"))
        .agg(F.min(F.struct(-F.col("rows"), F.col("spelling").alias("spelling")))["spelling"].alias("label"))
    )
    label = F.coalesce(*[F.when(ci_eq("spelling", word), F.lit(word)) for word in words], F.col("label"))
    labelled = stored.join(commonest, ci(stored["spelling"]) == commonest["group"])
    return labelled.select("stored_value", label.alias("label"), "rows").where("stored_value <> label")


def with_labels(rows: DataFrame, column: str, misspelt: DataFrame) -> DataFrame:
    """``rows`` with the misspelt values of ``column`` replaced by their labels."""
    changes = misspelt.select(F.col("stored_value").alias("_stored"), F.col("label").alias("_label"))
    joined = rows.join(changes, rows[column] == changes["_stored"], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(rows.columns)
