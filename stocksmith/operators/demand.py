"""Lasting changes in demand.

A product's monthly sales are split into runs of similar months. A split has to lower the squared distance of
the months from their run's mean by more than the noise between successive months explains. The best splits of
all endings of a series follow from each other, and all series of one length are split at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.functions import ci_eq
from stocksmith.operators.kpis import SALE, abs_units

SHORTEST_RUN = 3
NOISE_PER_BORDER = 4


def best_borders(series: np.ndarray) -> np.ndarray:
    """Where each row of `series` (products x months) begins a new run, as a matrix of the same shape.

    Of equally good splits the one with the fewest borders counts, then the one with the earliest.
    """
    count, months = series.shape
    borders = np.zeros(series.shape, bool)
    if months < 2 * SHORTEST_RUN:
        return borders
    series = series.astype(float)
    total = np.cumsum(np.pad(series, ((0, 0), (1, 0))), axis=1)
    squares = np.cumsum(np.pad(series**2, ((0, 0), (1, 0))), axis=1)
    price = NOISE_PER_BORDER * np.log(months) * (np.diff(series, axis=1) ** 2).mean(axis=1) / 2
    equal = 1e-9 * (squares[:, -1] + price)[:, None]  # rounding must not decide between equal splits

    def spread(begin: int, ends: np.ndarray) -> np.ndarray:
        return squares[:, ends] - squares[:, [begin]] - (total[:, ends] - total[:, [begin]]) ** 2 / (ends - begin)

    cost, splits, following = np.zeros((count, months + 1)), np.zeros((count, months + 1), int), np.full((count, months + 1), months)
    for begin in range(months - SHORTEST_RUN, -1, -1):
        ends = np.append(np.arange(begin + SHORTEST_RUN, months - SHORTEST_RUN + 1), months).astype(int)
        more = (ends < months).astype(int)
        costs = spread(begin, ends) + cost[:, ends] + price[:, None] * more
        close = costs <= costs.min(axis=1, keepdims=True) + equal
        chosen = np.where(close, splits[:, ends] + more, months).argmin(axis=1)
        rows = np.arange(count)
        cost[:, begin], splits[:, begin], following[:, begin] = costs[rows, chosen], (splits[:, ends] + more)[rows, chosen], ends[chosen]
    place = following[:, 0]
    while (place < months).any():
        rows = np.flatnonzero(place < months)
        borders[rows, place[rows]] = True
        place = following[np.arange(count), place]
    return borders


def demand_shifts(entries: DataFrame) -> DataFrame:
    """Months from which on a product sells at another level: product_id, month, units_before, units_after.

    A series runs from the product's first month with sales to the month of the latest date in the ledger;
    months without sales count 0. Runs have three months at least, so series under six months stay whole.
    """
    number = F.year("entry_date") * 12 + F.month("entry_date") - 1
    last = entries.select(F.max(number)).scalar()
    monthly = (
        entries.where(ci_eq("change_type", SALE) & F.col("product_id").isNotNull() & F.col("entry_date").isNotNull())
        .groupBy("product_id", number.alias("month"))
        .agg(F.coalesce(F.sum(abs_units()), F.lit(0)).alias("units"))
    )
    # one short row per product: at most an entry for each calendar month
    series = monthly.groupBy("product_id").agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("units"))
    series = series.withColumn("months", F.sequence("first", last))
    series = series.select("product_id", "first", F.transform("months", lambda m: F.coalesce(F.try_element_at("units", m), F.lit(0))).alias("units"))

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, alike in batch.groupby(batch["units"].map(len)):
                units = np.stack(alike["units"].to_list())
                borders = best_borders(units)
                for product, first, own, begins in zip(alike["product_id"], alike["first"], units, borders):
                    if begins.any():
                        places = np.flatnonzero(begins)
                        means = [run.mean() for run in np.split(own, places)]
                        yield pd.DataFrame({"product_id": product, "number": first + places, "units_before": means[:-1], "units_after": means[1:]})

    found = series.mapInPandas(shifts, "product_id long, number int, units_before double, units_after double")
    month = F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1))
    return found.select("product_id", month.alias("month"), "units_before", "units_after")
