"""Plan checks: filters reach the scans, and no Python UDF runs anywhere."""

from __future__ import annotations

import os

import pytest

from stocksmith.operators import history
from stocksmith.plans import reports
from stocksmith.sources import read_inventory

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_product_filter_reaches_every_scan(spark, data_root):
    inv = read_inventory(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(history.product_history(inv.products, inv.shipments, inv.stock_entries, 39))
    assert plan.count("PushedFilters: [IsNotNull(product_id), EqualTo(product_id,39)]") == 3


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(reports.supplier_contacts(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<supplier_name:string,contact_name:string,email:string,phone:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "monthly_sales_by_category",
        "top_selling_products",
        "sales_rank_within_category",
        "daily_ledger_balance",
        "approx_sale_quantity_percentiles",
        "demand_forecast",
        "reorder_lead_time",
        "low_stock_worklist",
        "column_profile",
    ],
)
def test_no_python_in_plans(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_pending_set_is_not_broadcast_whole(spark, data_root):
    from stocksmith.operators import kpis

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inv = read_inventory(spark, os.path.join(data_root, "sf0.01"))
        plan = _plan(kpis.low_stock_products(inv.products, inv.reorders))
        # the pending ids meet products in a shuffle anti join, not a broadcast
        assert "SortMergeJoin" in plan and "LeftAnti" in plan
        assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _report_jobs():
    import inspect

    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    )


BOUNDED_WINDOW_ORDER = ("_part ASC",)  # per-partition tables: one row per partition


def test_no_unpartitioned_window_over_a_table(spark, data_root):
    """A window without partitioning runs in one task; it may only cover a
    one-row-per-partition table or the rows kept by a top-k limit."""
    import re

    tables = os.path.join(data_root, "sf0.001")
    for name in _report_jobs():
        plan = _plan(getattr(reports, name)(spark, tables))
        for line in plan.splitlines():
            if "Window [" not in line or not re.search(r"windowspecdefinition\([^,()]+ (ASC|DESC)", line):
                continue
            spec = re.sub(r"#\d+L?", "", line)
            assert any(order in spec for order in BOUNDED_WINDOW_ORDER) or name == "top_selling_products", (
                name,
                spec,
            )
