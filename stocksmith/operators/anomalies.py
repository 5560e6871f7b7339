"""Flags on unusual stock movements, for review.

A movement is flagged when any of these holds:

* 'outsized_quantity': its |quantity| lies more than ``IQR_FACTOR`` times
  the interquartile range (at least 1 unit) above the upper quartile of the
  product's movements of the same type, a robust outlier rule that a few
  extreme rows cannot hide;
* 'direction_mismatch': a sale that adds stock or a restock that removes it;
* 'zero_quantity': a quantity of 0 or NULL;
* 'unknown_product': a NULL product id or one with no products row;
* 'bad_date': date text that is not a calendar date;
* 'future_date': dated after ``today``;
* 'late_arrival': dated more than ``LATE_DAYS`` days before a movement that
  arrived earlier (smaller entry_id); future dates don't count as earlier
  ones, so that one wrong date can't make all later movements look late.

Quartiles are exact: movements are first counted per distinct quantity,
so a hot product costs one row per distinct quantity, not one per movement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksmith.functions import ci, ci_eq, first_spelling, parse_date
from stocksmith.operators.kpis import RESTOCK, SALE
from stocksmith.operators.ledger import with_previous_max_date

IQR_FACTOR = 10.0
LATE_DAYS = 30


def _type_quartiles(entries: DataFrame) -> DataFrame:
    """Per (product_id, stored change_type): q1 and q3 of |quantity| over the
    product's movements of the same type group.

    Movements are counted per (product, stored spelling, units) with a hash
    aggregate, so a hot product becomes one row per distinct quantity. Only
    the few stored spellings are compared under the collation; each stands
    for its group's first one from then on. The quartiles are read off the
    cumulative counts (the value at rank ceil(q x n)).
    """
    stored = entries.where(F.col("change_type").isNotNull()).select("change_type").distinct()
    same_type = Window.partitionBy(ci("change_type"))
    types = F.broadcast(stored.select("change_type", first_spelling("change_type").over(same_type).alias("_type")))
    counts = (
        entries.where(F.col("_units").isNotNull())
        .groupBy("product_id", "change_type", "_units")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    group = ["product_id", "_type"]
    folded = counts.join(types, "change_type")
    dist = folded.groupBy(*group, "_units").agg(F.sum("_c").alias("_c"))
    running = Window.partitionBy(*group).orderBy("_units").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = dist.select("*", F.sum("_c").over(running).alias("_cum"), F.sum("_c").over(Window.partitionBy(*group)).alias("_n"))
    quartiles = cum.groupBy(*group).agg(
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * 0.25), F.col("_units"))).alias("_q1"),
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * 0.75), F.col("_units"))).alias("_q3"),
    )
    spellings = entries.where(F.col("_units").isNotNull()).select("product_id", "change_type").distinct().join(types, "change_type")
    return spellings.join(quartiles, ["product_id", "_type"]).drop("_type")


def ledger_anomaly_flags(raw_entries: DataFrame, products: DataFrame, today: dt.date) -> DataFrame:
    """Flagged movements: the five stored columns (date parsed) and ``flags``.

    The ledger meets one small table: quartiles per (product, stored type
    spelling) with the known-product flag, joined on plain keys.
    """
    entries = raw_entries.withColumn("_date", parse_date("entry_date")).withColumn(
        "_units", F.abs(F.col("change_quantity").cast("long"))
    )
    known = products.where(F.col("product_id").isNotNull()).select("product_id").distinct().withColumn(
        "_known", F.lit(True)
    )
    stats = _type_quartiles(entries).join(known, "product_id", "left")
    dated = with_previous_max_date(entries, F.when(F.col("_date") <= F.lit(today), F.col("_date")))
    scored = dated.join(
        stats,
        dated["product_id"].eqNullSafe(stats["product_id"]) & dated["change_type"].eqNullSafe(stats["change_type"]),
        "left",
    ).drop(stats["product_id"]).drop(stats["change_type"])
    q = F.col("change_quantity")
    checks = [
        (
            "outsized_quantity",
            (F.col("_units") - F.col("_q3"))
            > F.lit(IQR_FACTOR) * F.greatest(F.col("_q3") - F.col("_q1"), F.lit(1)),
        ),
        ("direction_mismatch", (ci_eq("change_type", SALE) & (q > 0)) | (ci_eq("change_type", RESTOCK) & (q < 0))),
        ("zero_quantity", q.isNull() | (q == 0)),
        ("unknown_product", F.col("_known").isNull()),
        ("bad_date", F.col("entry_date").isNotNull() & F.col("_date").isNull()),
        ("future_date", F.col("_date") > F.lit(today)),
        ("late_arrival", F.datediff("previous_max_date", "_date") > LATE_DAYS),
    ]
    flags = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return (
        scored.withColumn("flags", flags)
        .where(F.size("flags") > 0)
        .select(
            "entry_id",
            "product_id",
            "change_quantity",
            "change_type",
            F.col("_date").alias("entry_date"),
            "flags",
        )
    )
