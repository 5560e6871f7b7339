"""Bounded samples of labelled documents, on which the driver fits small models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int) -> pd.DataFrame:
    """At most `rows` documents as (text, label), half of each label where there are enough.

    `labels` holds doc_id and the label (0 or 1); ids with null or contradictory labels are left out,
    and so are texts over `max_chars` characters, so that the sample fits the driver's memory. The
    choice follows a hash of the id and is the same on each run over the same tables.
    """
    settled = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
        .select("doc_id", "label")
    )
    chosen = [settled.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for x in (0, 1)]
    texts = docs.where(F.length("text").between(1, max_chars)).select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # `rows` pairs of numbers at most
    return sample.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).select("text", "label").toPandas()
