"""Applying a batch at once equals applying its commands one at a time.

A small Python model applies receipts, reorder requests and new products row
by row, as the application's procedures do; the Spark workflows must reach
the same results and tables. Inputs are random but seeded, with repeated ids,
unknown ids, NULLs and ambiguous keys.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stocksmith.operators import workflows
from stocksmith.sources.schemas import PRODUCTS, RECEIPTS, REORDER_REQUESTS, REORDERS, SHIPMENTS, STOCK_ENTRIES, SUPPLIERS
from stocksmith.sources.tables import Inventory

TODAY = dt.date(2026, 1, 2)
STATUSES = ["Pending", "Ordered", "Received", "received", "Received ", None]


def _random_tables(rng: random.Random):
    products = []
    for pid in range(1, 13):
        for _ in range(2 if rng.random() < 0.15 else 1):
            products.append((pid, f"P{pid}", "Tools", 1.5, rng.choice([None, 0, 5, 40]), 10, rng.choice([1, 2, None])))
    reorders = []
    for rid in range(1, 25):
        for _ in range(2 if rng.random() < 0.1 else 1):
            reorders.append(
                (rid, rng.choice([None, 99] + list(range(1, 13))), rng.choice([None, 0, 7, 30]), "2025-01-01", rng.choice(STATUSES))
            )
    shipments = [(i, rng.randint(1, 12), 1, 5, "2025-01-01") for i in range(1, 6)] + [(None, 1, 1, 1, None)]
    entries = [(i * 3, rng.randint(1, 12), -1, "Sale", "2025-01-01") for i in range(1, 6)]
    receipts = [(seq, rng.choice([None, 77] + list(range(1, 25)))) for seq in rng.sample(range(1, 500), 30)]
    return products, reorders, shipments, entries, receipts


def _model_receive(products, reorders, shipments, entries, receipts, strict):
    products = [list(p) for p in products]
    reorders = [list(r) for r in reorders]
    before = {tuple(r) for r in reorders}
    max_s = max([s[0] for s in shipments if s[0] is not None], default=0)
    max_e = max([e[0] for e in entries if e[0] is not None], default=0)
    new_s, new_e, results, seen, k = [], [], [], set(), 0
    for seq, rid in sorted(receipts):
        matches = [r for r in reorders if rid is not None and r[0] == rid]
        reason = None
        if strict:
            received_before = any(
                r[0] == rid and r[4] is not None and r[4].lower() == "received" for r in before
            )
            if rid is None or not matches or received_before or rid in seen:
                reason = "skipped"
        seen.add(rid)
        pid = matches[0][1] if len(matches) == 1 else None
        qty = matches[0][2] if len(matches) == 1 else None
        pm = [p for p in products if pid is not None and p[0] == pid]
        if reason is None and len(matches) > 1:
            reason = "ambiguous_reorder"
        elif reason is None and len(pm) > 1:
            reason = "ambiguous_product"
        if reason is not None:
            results.append((seq, rid, reason, None, None, None, None, None))
            continue
        k += 1
        sup = pm[0][6] if len(pm) == 1 else None
        for r in matches:
            r[4] = "Received"
        for p in pm:
            p[4] = None if p[4] is None or qty is None else p[4] + qty
        new_s.append((max_s + k, pid, sup, qty, str(TODAY)))
        new_e.append((max_e + k, pid, qty, "Restock", str(TODAY)))
        results.append((seq, rid, None, pid, qty, sup, max_s + k, max_e + k))
    return results, products, reorders, list(shipments) + new_s, list(entries) + new_e


def _inventory(spark, products, reorders, shipments, entries) -> Inventory:
    return Inventory(
        suppliers=spark.createDataFrame([(1, "S", None, None, None, None)], SUPPLIERS),
        products=spark.createDataFrame(products, PRODUCTS),
        reorders=spark.createDataFrame(reorders, REORDERS),
        shipments=spark.createDataFrame(shipments, SHIPMENTS),
        stock_entries=spark.createDataFrame(entries, STOCK_ENTRIES),
    )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_receive_batch_equals_sequence(spark, seed, strict):
    rng = random.Random(seed)
    products, reorders, shipments, entries, receipts = _random_tables(rng)
    inv = _inventory(spark, products, reorders, shipments, entries)
    got = workflows.receive_reorders(inv, spark.createDataFrame(receipts, RECEIPTS), TODAY, strict)
    want = _model_receive(products, reorders, shipments, entries, receipts, strict)
    assert _rows(got.results) == sorted(want[0], key=repr)
    assert _rows(got.inventory.products) == sorted((tuple(p) for p in want[1]), key=repr)
    assert _rows(got.inventory.reorders) == sorted((tuple(r) for r in want[2]), key=repr)
    assert _rows(got.inventory.shipments) == sorted(want[3], key=repr)
    assert _rows(got.inventory.stock_entries) == sorted(want[4], key=repr)


@pytest.mark.parametrize("seed", [4, 5])
def test_place_reorders_batch_equals_sequence(spark, seed):
    rng = random.Random(seed)
    products, reorders, shipments, entries, _ = _random_tables(rng)
    requests = [(seq, rng.choice([None, 99, 3, 7, 11]), rng.choice([None, -1, 0, 1, 50])) for seq in rng.sample(range(1000), 25)]
    inv = _inventory(spark, products, reorders, shipments, entries)
    got = workflows.place_reorders(inv, spark.createDataFrame(requests, REORDER_REQUESTS), TODAY)
    known = {p[0] for p in products}
    next_id = max(r[0] for r in reorders)
    want_results, want_rows = [], []
    for seq, pid, qty in sorted(requests):
        if pid is None or pid not in known:
            want_results.append((seq, "unknown_product", None))
        elif qty is None or qty < 1:
            want_results.append((seq, "bad_quantity", None))
        else:
            next_id += 1
            want_results.append((seq, None, next_id))
            want_rows.append((next_id, pid, qty, str(TODAY), "Ordered"))
    assert _rows(got.results) == sorted(want_results, key=repr)
    assert _rows(got.inventory.reorders) == sorted(reorders + want_rows, key=repr)
