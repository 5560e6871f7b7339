"""Queries without reference SQL, checked against brute-force Python.

Inputs are small tables the tests build, with odd rows mixed in.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocksmith.operators import anomalies, forecast, ledger, sketches, supply
from stocksmith.sources import read_inventory
from stocksmith.sources.schemas import PRODUCTS, REORDERS, SHIPMENTS, STOCK_ENTRIES
from stocksmith.sources.tables import typed


def _entries(spark, rows):
    return typed(spark.createDataFrame(rows, STOCK_ENTRIES), "stock_entries")


def test_forecast_of_small_histories(spark):
    # product 1 sells more each month; product 2 has one sale, then silence
    rows, eid = [], 0
    for m in range(6):
        for _ in range(3):
            eid += 1
            rows.append((eid, 1, -(10 + 4 * m), "Sale", f"2025-{m + 1:02d}-1{m}"))
    rows.append((eid + 1, 2, -30, "sale", "2025-02-03"))
    rows.append((eid + 2, 2, 50, "Restock", "2025-06-20"))
    rows.append((eid + 3, None, -5, "Sale", "2025-06-21"))
    rows.append((eid + 4, 1, -5, "Sale", "bad"))
    # the repeated row of product 1 is one stock of 12
    products = spark.createDataFrame([(1, "A", "T", 1.0, 12, 1, 1)] * 2 + [(2, "B", "T", 1.0, 0, 1, 1)], PRODUCTS)
    got = {r.product_id: r for r in forecast.demand_forecast(_entries(spark, rows), products).collect()}
    for pid, monthly in ((1, [3 * (10 + 4 * m) for m in range(6)]), (2, [30, 0, 0, 0, 0])):
        n = len(monthly)
        assert got[pid].history_months == n
        assert got[pid].forecast_units == round(3 * sum(monthly) / (n + 3), 2)
        assert math.isclose(got[pid].trend_per_month, np.polyfit(np.arange(n), monthly, 1)[0], abs_tol=1e-4)
    assert got[1].stock_quantity == 12
    assert got[1].suggested_reorder == math.ceil(got[1].forecast_units - 12)


@pytest.mark.parametrize("cut", ["2025-10-01", "2025-07-01"])
def test_forecast_beats_the_monthly_mean_on_held_out_months(spark, data_root, cut):
    inv = read_inventory(spark, os.path.join(data_root, "sf0.01"))
    known = inv.stock_entries.where(F.col("entry_date") < cut)
    end = F.add_months(F.lit(cut).cast("date"), 3)
    later = inv.stock_entries.where((F.col("entry_date") >= cut) & (F.col("entry_date") < end) & (F.lower("change_type") == "sale"))
    sold = later.groupBy("product_id").agg(F.sum(F.abs("change_quantity")).alias("sold"))
    made = forecast.demand_forecast(known, inv.products).join(sold, "product_id", "left").fillna(0, ["sold"]).toPandas()
    mean = made["forecast_units"] * (made["history_months"] + forecast.QUIET_MONTHS) / made["history_months"]
    assert (made["forecast_units"] - made["sold"]).abs().sum() <= (mean - made["sold"]).abs().sum()


def test_percentiles_are_exact_ranks(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 2, 3]), -rng.randint(1, 40), rng.choice(["Sale", "SALE"]), "2025-01-01") for i in range(400)]
    rows += [(500, 1, None, "Sale", "2025-01-01"), (501, 9, -3, "Sale", "2025-01-01"), (502, 1, -99, "Restock", "2025-01-01")]
    products = spark.createDataFrame(
        [(1, "A", "Tools", 1.0, 1, 1, 1), (2, "B", "tools", 1.0, 1, 1, 1), (3, "C", None, 1.0, 1, 1, 1), (3, "C", None, 1.0, 1, 1, 1)],
        PRODUCTS,
    )
    got = {r.category: r for r in sketches.sale_quantity_percentiles(_entries(spark, rows), products).collect()}
    groups = {"Tools": [], None: []}
    for _, pid, q, _, _ in rows[:400]:
        if pid in (1, 2):
            groups["Tools"].append(abs(q))
        else:
            groups[None] += [abs(q), abs(q)]
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert getattr(got[cat], name) == values[math.ceil(q * n) - 1]


def test_distinct_products_within_five_percent(spark):
    rows = [(i, i % 3000, -1, "Sale", f"2025-0{1 + i % 2}-05") for i in range(12000)]
    got = {r.month: r.approx_products for r in sketches.approx_distinct_products_sold_by_month(_entries(spark, rows)).collect()}
    for month, exact in ((dt.date(2025, 1, 1), 1500), (dt.date(2025, 2, 1), 1500)):
        assert abs(got[month] - exact) <= 0.05 * exact


def test_heavy_hitters(spark):
    rows = [(i, 7, -1, "Sale", "2025-01-01") for i in range(30)]
    rows += [(100 + i, 1000 + i, -1, "Sale", "2025-01-01") for i in range(970)]
    rows += [(5000, 8, -1, "Restock", "2025-01-01")] * 50
    got = {r.product_id: r.approx_count for r in sketches.top_selling_by_count(_entries(spark, rows)).collect()}
    assert got == {7: 30.0}


def test_lead_time_takes_next_shipment(spark):
    reorders = typed(
        spark.createDataFrame(
            [
                (1, 5, 10, "2025-01-10", "Received"),
                (2, 5, 10, "2025-01-20", "received"),
                (3, 5, 10, "2025-03-01", "Received"),
                (4, 5, 10, "2025-01-10", "Pending"),
                (5, 6, 10, "2025-01-01", "Received"),
                (5, 6, 10, "2025-01-01", "Received"),
            ],
            REORDERS,
        ),
        "reorders",
    )
    shipments = typed(
        spark.createDataFrame(
            [(1, 5, 2, 10, "2025-01-15"), (2, 5, 3, 10, "2025-01-20"), (3, 6, 4, 10, "2024-12-30"), (4, 6, 9, 1, "2025-01-02")],
            SHIPMENTS,
        ),
        "shipments",
    )
    got = sorted((r.reorder_id, r.lead_days, r.supplier_id) for r in supply.reorder_lead_time(reorders, shipments).collect())
    assert got == [(1, 5, 2), (2, 0, 3), (3, None, None), (5, 1, 9), (5, 1, 9)]


def test_anomaly_flags(spark):
    # entry 0 is dated far in the future and must not make the others late
    rows = [(0, 1, -4, "Sale", "2055-01-02"), (None, 1, -4, "Sale", "2024-01-02")]
    rows += [(i, 1, -rng_q, "Sale", "2025-01-02") for i, rng_q in enumerate([3, 4, 5, 4, 3, 5, 4, 4, 3, 5], start=1)]
    rows += [
        (20, 1, -400, "Sale", "2025-01-03"),
        (21, 1, 6, "Sale", "2025-01-03"),
        (22, 42, -1, "Sale", "2025-01-03"),
        (23, 1, 0, "Sale", "31/12/2024"),
        (24, 1, -4, "Sale", "2024-10-01"),
    ]
    products = spark.createDataFrame([(1, "A", "T", 1.0, 1, 1, 1)], PRODUCTS)
    raw = spark.createDataFrame(rows, STOCK_ENTRIES)
    got = {r.entry_id: set(r.flags) for r in anomalies.ledger_anomaly_flags(raw, products, dt.date(2025, 6, 1)).collect()}
    assert got[0] == {"future_date"} and None not in got
    assert got[20] == {"outsized_quantity"}
    assert "direction_mismatch" in got[21]
    assert got[22] == {"unknown_product"}
    assert got[23] == {"zero_quantity", "bad_date"}
    assert got[24] == {"late_arrival"}
    assert not any(i in got for i in range(1, 11))


def test_stock_cover_days(spark):
    from stocksmith.operators import sales

    rows = [
        (1, 1, -30, "Sale", "2025-03-01"),
        (2, 1, -60, "sale", "2025-05-31"),
        (3, 2, 10, "Restock", "2025-05-01"),
        (4, 1, -500, "Sale", "2025-01-01"),
        (5, None, -5, "Sale", "2025-04-01"),
    ]
    products = spark.createDataFrame(
        [(1, "A", "T", 1.0, 180, 1, 1), (2, "B", "T", 1.0, 5, 1, 1), (None, "C", "T", 1.0, 5, 1, 1)], PRODUCTS
    )
    got = {r.product_id: r for r in sales.stock_cover_days(_entries(spark, rows), products).collect()}
    days = (dt.date(2025, 5, 31) - dt.date(2025, 2, 28)).days + 1
    assert got[1].units_sold == 90
    assert got[1].cover_days == round(180 / (90 / days), 1)
    assert got[2].units_sold == 0 and got[2].cover_days is None
    assert set(got) == {1, 2}


def test_supplier_delivery_performance(spark):
    # reorder 3 was never delivered and counts against supplier 5; another supplier delivered reorder 2
    lead = spark.createDataFrame(
        [(1, 10, 5, 2), (2, 10, 6, 45), (3, 11, None, None), (4, 12, None, 2), (5, 99, 6, 3)],
        "reorder_id long, product_id long, supplier_id long, lead_days int",
    )
    products = spark.createDataFrame(
        [(10, "A", "T", 1.0, 1, 1, 5), (10, "A", "T", 1.0, 1, 1, 5), (11, "B", "T", 1.0, 1, 1, 5), (12, "C", "T", 1.0, 1, 1, 6)],
        PRODUCTS,
    )
    got = {r.supplier_id: tuple(r)[1:] for r in supply.supplier_delivery_performance(lead, products, 30).collect()}
    assert got == {5: (3, 2, 1, 0.3333, 23.5), 6: (1, 1, 1, 1.0, 2.0), None: (1, 1, 1, 1.0, 3.0)}


def test_late_entries_across_parts_of_the_id_range(spark):
    rng = random.Random(11)
    ids = [rng.choice([-(1 << 40), 0, 1 << 17, 1 << 45]) + rng.randint(-3, 40) for _ in range(300)] + [None] * 3
    days = [dt.date(2025, 1, 1) + dt.timedelta(rng.randint(0, 60)) for _ in ids]
    rows = [(i, 1, -1, "Sale", str(day)) for i, day in zip(ids, days)]
    want = []
    for i, day in zip(ids, days):
        earlier = [other for j, other in zip(ids, days) if i is not None and j is not None and j < i]
        if earlier and max(earlier) > day:
            want.append((i, day, (max(earlier) - day).days))
    got = [(r.entry_id, r.entry_date, r.lateness_days) for r in ledger.late_entries_report(_entries(spark, rows)).collect()]
    assert sorted(got) == sorted(want)
