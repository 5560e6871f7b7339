"""The day's batches in a row, automatic reorders, and tables with one spelling per label."""

from __future__ import annotations

import os

import pytest

from stocksmith.operators import workflows
from stocksmith.plans import batch
from stocksmith.sources import read_inventory, read_table
from stocksmith.sources.tables import AppliedTables
from tests.fixtures import edge_inventory
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_batches_lead_to_the_state_of_the_batches_one_by_one(spark, data_root, tmp_path, folder):
    tables, out = os.path.join(data_root, folder), str(tmp_path / "day")
    rows = {r.step: tuple(r)[1:] for r in batch.run_daily_batches(spark, tables, out_dir=out).collect()}
    assert sorted(rows) == [0, 1, 2, 3] and rows[1] == rows[2]
    assert rows[0] == tuple(batch.dashboard_kpis(spark, tables, out_dir=str(tmp_path / "before")).first())
    final = AppliedTables(tables, (out,))
    assert rows[3] == tuple(batch.dashboard_kpis(spark, final, out_dir=str(tmp_path / "after")).first())

    state = AppliedTables(tables)
    for job in (batch.add_products, batch.place_reorders, batch.receive_reorders):
        own = str(tmp_path / job.__name__)
        job(spark, state, out_dir=own)
        state = AppliedTables(tables, (*state.versions, own))
    expected, actual = read_inventory(spark, state, parse_dates=False), read_inventory(spark, final, parse_dates=False)
    for name in ("products", "reorders", "shipments", "stock_entries"):
        assert actual.table(name).exceptAll(expected.table(name)).isEmpty()
        assert expected.table(name).exceptAll(actual.table(name)).isEmpty()


def test_daily_batches_go_on_after_a_stop(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    whole = batch.run_daily_batches(spark, tables, out_dir=str(tmp_path / "whole")).collect()
    stopped = str(tmp_path / "stopped")
    batch.add_products(spark, tables, out_dir=os.path.join(stopped, "add_products"))
    assert sorted(batch.run_daily_batches(spark, tables, out_dir=stopped).collect()) == sorted(whole)


def test_low_stock_is_ordered_once(spark):
    reorders = [(7, 1, 20, "2024-05-01", "pending"), (9, None, 5, "2024-05-01", "Ordered"), (3, 2, 5, "2024-01-01", "Received")]
    products = [
        (2, "widget", "tools", 2.5, 3, 10, 2),
        (2, "widget", "tools", 2.5, 1, 10, 2),
        (1, "Widget", "Tools", 10.0, 5, 10, 1),  # has a pending reorder
        (4, "Mug", "cafe", 8.0, -2, 0, 9),
        (5, "Cable", None, None, None, 5, 2),
        (None, "Lamp", None, 1.0, 0, 5, 2),
    ]
    first = workflows.reorder_low_stock(edge_inventory(spark, products=products, reorders=reorders), "2026-01-02")
    assert_same_rows(first.results.collect(), [(2, 10, 9), (4, 11, 2)])
    new = first.inventory.reorders.where("reorder_id > 9").collect()
    assert_same_rows(new, [(10, 2, 9, "2026-01-02", "Ordered"), (11, 4, 2, "2026-01-02", "Ordered")])
    assert workflows.reorder_low_stock(first.inventory, "2026-01-02").results.isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_standardized_tables_need_no_further_change(spark, data_root, tmp_path, folder):
    tables, out = os.path.join(data_root, folder), str(tmp_path / "out")
    batch.standardize_labels(spark, tables, out_dir=out)
    clean = str(tmp_path / "clean")
    for name in ("suppliers", "products", "reorders", "shipments", "stock_entries"):
        kept = name in ("suppliers", "shipments")
        rows = read_table(spark, tables, name) if kept else batch.read_loaded_table(spark, out, name)
        assert rows.count() == read_table(spark, tables, name).count()
        rows.write.parquet(os.path.join(clean, f"{name}.parquet"))
    assert batch.standardize_labels(spark, clean, out_dir=str(tmp_path / "again")).isEmpty()
