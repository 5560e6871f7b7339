"""Quirks of the inventory semantics, pinned on a hand-written fixture."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocksmith.functions import parse_date
from stocksmith.operators import history, kpis, lookups, reports, workflows
from tests.fixtures import ENTRY_ROWS, REORDER_ROWS, commands, edge_inventory


@pytest.fixture()
def inv(spark):
    return edge_inventory(spark)


def test_categories_ignore_case_and_accents(inv):
    typed = inv.typed()
    row = kpis.dashboard_kpis(typed).first()
    assert row.total_categories == 2
    assert [r.category for r in reports.list_categories(typed.products).collect()] == [None, "Café", "Tools"]


def test_window_is_anchored_on_latest_movement(inv):
    typed = inv.typed()
    start = typed.stock_entries.select(kpis.recent_window_start(typed.stock_entries).alias("s")).first().s
    assert start == dt.date(2024, 2, 29)
    row = kpis.dashboard_kpis(typed).first()
    assert row.sales_value == 40.00
    assert row.restock_value == 320.00


def test_empty_ledger_gives_zero_sales_and_null_restock(spark):
    typed = edge_inventory(spark, stock_entries=[]).typed()
    row = kpis.dashboard_kpis(typed).first()
    assert row.sales_value == 0.0
    assert row.restock_value is None


def test_money_rounds_half_up(spark):
    typed = edge_inventory(
        spark,
        products=[(1, "Pin", "Tools", 0.125, 1, 0, 1)],
        stock_entries=[(1, 1, -1, "Sale", "2024-01-01")],
    ).typed()
    assert kpis.dashboard_kpis(typed).first().sales_value == 0.13


def test_low_stock_uses_not_in_semantics(spark, inv):
    assert kpis.dashboard_kpis(inv.typed()).first().low_stock_no_pending == 1
    with_null = edge_inventory(spark, reorders=REORDER_ROWS + [(4, None, 5, "2024-05-03", "Pending")])
    assert kpis.dashboard_kpis(with_null.typed()).first().low_stock_no_pending == 0
    # a NULL product id counts only while nothing is pending
    null_product = [(None, "Loose", "Tools", 1.0, 0, 5, 1)]
    empty_set = edge_inventory(spark, products=null_product, reorders=[])
    assert kpis.dashboard_kpis(empty_set.typed()).first().low_stock_no_pending == 1
    some_pending = edge_inventory(spark, products=null_product)
    assert kpis.dashboard_kpis(some_pending.typed()).first().low_stock_no_pending == 0


def test_reports(inv):
    typed = inv.typed()
    assert reports.product_supplier_stock(typed.products, typed.suppliers).count() == 4
    above = reports.products_above_reorder_level(typed.products).collect()
    assert [r.product_id for r in above] == [4]
    assert [r.supplier_id for r in reports.list_suppliers(typed.suppliers).collect()] == [2, 5, 1]
    assert [r.product_id for r in reports.list_products(typed.products).collect()] == [5, 3, 4, 1, 2]
    assert lookups.reorders_with_product_names(typed.reorders, typed.products).count() == 3


def test_history_stacks_both_ledgers_with_product_supplier(inv):
    typed = inv.typed()
    h = history.inventory_history(typed.products, typed.shipments, typed.stock_entries)
    assert h.count() == 6
    rows = history.product_history(typed.products, typed.shipments, typed.stock_entries, 4).collect()
    assert len(rows) == 2
    assert {r.record_type for r in rows} == {"Stock Entry"}
    assert {r.quantity for r in rows} == {40}
    assert {r.supplier_id for r in rows} == {99}


def test_bad_date_text_becomes_null(spark):
    df = spark.createDataFrame(
        [
            ("x",),
            ("2024-02-30",),
            (" 2025-7-4",),
            ("31/12/2024",),
            ("",),
            (None,),
            ("0000-00-00",),
            ("0000-01-01",),
            ("2024",),
            ("2024-01-01 10:00",),
            ("+2024-01-01",),
            ("2024-1-1 ",),
            ("2000-02-29",),
            ("1900-02-29",),
        ],
        "s string",
    )
    got = [r.d for r in df.select(parse_date("s").alias("d")).collect()]
    assert got == [
        None,
        None,
        dt.date(2025, 7, 4),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        dt.date(2024, 1, 1),
        dt.date(2000, 2, 29),
        None,
    ]


def test_name_resolution(spark, inv):
    requests = spark.createDataFrame([(1, "Mug"), (2, "widget"), (3, "MUG")], "seq long, product_name string")
    got = {r.seq: r.product_id for r in lookups.resolve_product_ids(requests, inv.products).collect()}
    assert got == {1: 3, 2: 2, 3: None}


def test_add_products_sample(spark, inv):
    batch = commands(spark, "new_products", [(1, "Bench vice", "workshop", 41.5, 60, 12, 5)])
    result = workflows.add_products(inv, batch, dt.date(2026, 1, 2))
    row = result.results.first()
    assert row.reject_reason == "unknown_category"
    # the write itself has no guard: with the category known it gets ids 6, 2, 7
    known = commands(spark, "new_products", [(1, "Bench vice", "Tools", 41.5, 60, 12, 5)])
    applied = workflows.add_products(inv, known, dt.date(2026, 1, 2))
    row = applied.results.first()
    assert (row.product_id, row.shipment_id, row.entry_id) == (6, 2, 7)
    new_entry = applied.inventory.stock_entries.where("entry_id = 7").first()
    assert (new_entry.change_type, new_entry.entry_date, new_entry.change_quantity) == ("Restock", "2026-01-02", 60)


def test_place_reorders(spark, inv):
    batch = commands(spark, "reorder_requests", [(1, 2, 5)])
    result = workflows.place_reorders(inv, batch, dt.date(2026, 1, 2))
    assert result.results.first().reorder_id == 4
    added = result.inventory.reorders.where("reorder_id = 4").first()
    assert added.status == "Ordered"
    typed = result.inventory.typed()
    assert kpis.dashboard_kpis(typed).first().low_stock_no_pending == 1
    empty = edge_inventory(spark, reorders=[])
    assert workflows.place_reorders(empty, batch).results.first().reorder_id == 1


def test_receive_reorders_without_guard(spark, inv):
    batch = commands(spark, "receipts", [(1, 2), (2, 2), (3, 999)])
    result = workflows.receive_reorders(inv, batch, dt.date(2026, 1, 2))
    stock = result.inventory.products.where("product_id = 2").first().stock_quantity
    assert stock == 63
    rows = sorted(result.results.collect(), key=lambda r: r.seq)
    assert [r.shipment_id for r in rows] == [2, 3, 4]
    assert [r.entry_id for r in rows] == [7, 8, 9]
    assert rows[2].product_id is None and rows[2].quantity is None
    status = result.inventory.reorders.where("reorder_id = 2").first().status
    assert status == "Received"


def test_receive_reorders_strict(spark, inv):
    batch = commands(spark, "receipts", [(1, 2), (2, 2), (3, 999), (4, 3)])
    result = workflows.receive_reorders(inv, batch, dt.date(2026, 1, 2), strict=True)
    assert result.inventory.products.where("product_id = 2").first().stock_quantity == 33
    reasons = {r.seq: r.reject_reason for r in result.results.collect()}
    assert reasons == {1: None, 2: "skipped", 3: "skipped", 4: "skipped"}
    assert result.inventory.shipments.count() == 2
    assert result.inventory.stock_entries.count() == len(ENTRY_ROWS) + 1


def test_receipt_with_null_quantity_nulls_stock(spark):
    inv = edge_inventory(spark, reorders=[(1, 1, None, "2024-05-01", "Ordered")])
    result = workflows.receive_reorders(inv, commands(spark, "receipts", [(1, 1)]))
    assert result.inventory.products.where("product_id = 1").first().stock_quantity is None


def test_ambiguous_reorder_is_rejected(spark):
    inv = edge_inventory(spark, reorders=[(1, 1, 5, "2024-05-01", "Ordered"), (1, 2, 6, "2024-05-01", "Ordered")])
    result = workflows.receive_reorders(inv, commands(spark, "receipts", [(1, 1)]))
    row = result.results.first()
    assert row.reject_reason == "ambiguous_reorder"
    assert row.shipment_id is None
    assert result.inventory.shipments.count() == 1
    assert result.inventory.reorders.where(F.col("status") == "Received").count() == 0


def test_labels_map_back_to_reorder_ids(spark, inv):
    labels = lookups.reorder_labels(inv.reorders, inv.products)
    got = {r.label: r.reorder_id for r in labels.collect()}
    assert got == {"ID 1 - Widget": 1, "ID 2 - widget": 2, "ID 3 - Mug": 3}
    chosen = spark.createDataFrame([("ID 2 - widget",), ("ID 9 - Nothing",)], "label string")
    back = {r.label: r.reorder_id for r in lookups.reorder_ids_for_labels(labels, chosen).collect()}
    assert back == {"ID 2 - widget": 2, "ID 9 - Nothing": None}


def test_labels_print_missing_values_as_none(spark):
    inv = edge_inventory(spark, reorders=[(None, 1, 5, "2024-05-01", "Ordered")], products=[(1, None, "Tools", 1.0, 1, 1, 1)])
    assert [r.label for r in lookups.reorder_labels(inv.reorders, inv.products).collect()] == ["ID None - None"]
