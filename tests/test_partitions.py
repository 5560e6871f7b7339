"""Steps that hold rows of large tables take partitions by the number of rows."""

from __future__ import annotations

import pytest

from stocksmith.operators import anomalies, history, ledger, partitions, quality, replenishment
from stocksmith.sources import read_inventory


@pytest.fixture()
def small(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 100)


@pytest.fixture()
def raw(spark, data_root):
    return read_inventory(spark, f"{data_root}/sf0.001", parse_dates=False)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def by_rows(rows) -> str:
    return f"{-(-rows.count() // 100)}), REPARTITION_BY_NUM"


def test_product_history_is_sorted_in_ranges_by_rows(raw, small):
    inv = raw.typed()
    found = plan(history.product_history(inv.products, inv.shipments, inv.stock_entries, 1))
    assert by_rows(inv.stock_entries) in found and "SortMergeJoin" not in found


def test_reorder_points_follow_products_in_partitions_by_rows(spark, raw, small):
    inv = raw.typed()
    leads = spark.createDataFrame([(1, 3)], "product_id long, lead_days int")
    assert by_rows(inv.stock_entries) in plan(replenishment.reorder_points(inv.products, inv.stock_entries, leads))


def test_inventory_history_holds_products_only(raw):
    inv = raw.typed()
    found = plan(history.inventory_history(inv.products, inv.shipments, inv.stock_entries))
    assert "ShuffledHashJoin" in found and "BuildRight" in found and "Sort " not in found


def test_built_history_repeats_movements_per_product_row(spark, data_root, out_dir):
    from stocksmith.plans import batch

    tables = f"{data_root}/sf0.001"
    inv = read_inventory(spark, tables)
    rows = inv.products.groupBy("product_id").count()
    moves = inv.shipments.select("product_id").unionAll(inv.stock_entries.select("product_id"))
    built = batch.build_inventory_history(spark, tables, out_dir=out_dir)
    assert built.count() == moves.join(rows, "product_id").agg({"count": "sum"}).first()[0]


def test_column_profile_counts_columns_apart(raw, small):
    found = plan(quality.column_profile(raw.tables()))
    assert by_rows(raw.stock_entries) in found and "Expand" not in found


def test_conflicting_ids_compare_rows_in_partitions_by_rows(raw, small):
    assert by_rows(raw.stock_entries) in plan(quality.conflicting_ids_report(raw.tables()))


def test_clean_ledger_compares_rows_in_partitions_by_rows(raw, small):
    assert by_rows(raw.stock_entries) in plan(ledger.dedupe_stock_entries(raw.stock_entries))


def test_duplicate_rows_are_counted_in_partitions_by_rows(raw, small):
    assert by_rows(raw.stock_entries) in plan(quality.duplicate_rows_report(raw.tables()))


def test_anomaly_flags_aggregate_movements_without_sorting(raw):
    found = plan(anomalies.ledger_anomaly_flags(raw.stock_entries, raw.typed().products, "2026-01-02"))
    assert "SortAggregate" not in found
