"""Reports over typed copies give the same rows as over the stored tables, and skip what lies before their window."""

from __future__ import annotations

import pytest

from stocksmith.operators.kpis import recent_entries
from stocksmith.plans import batch, reports
from stocksmith.sources import read_inventory
from stocksmith.sources.tables import LoadedTables
from tests.helpers import assert_same_rows

RECENT = [
    "kpi_summary",
    "sales_value",
    "restock_value",
    "top_selling_products",
    "sales_rank_within_category",
    "sales_value_by_supplier",
    "product_net_flow",
    "dead_stock_products",
    "stock_cover_days",
    "abc_classes",
    "monthly_kpi_trend",
]


@pytest.fixture(scope="module")
def loaded(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("loaded") / "tables")
    batch.load_inventory_tables(spark, f"{data_root}/odd", out_dir=out)
    return LoadedTables(out)


@pytest.mark.parametrize("name", RECENT)
def test_reports_are_the_same_over_typed_copies(spark, data_root, loaded, name):
    report = getattr(reports, name)
    assert_same_rows(report(spark, loaded).collect(), report(spark, f"{data_root}/odd").collect(), name)


def _scanned_rows(df) -> int:
    """Rows that the scans of an executed plan gave out."""
    df.collect()
    plan, rows = df._jdf.queryExecution().executedPlan(), 0
    waiting = [plan]
    while waiting:
        node = waiting.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            waiting.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            waiting.append(node.plan())
        elif name == "FileSourceScanExec":
            rows += node.metrics().apply("numOutputRows").value()
        children = node.children()
        waiting += [children.apply(i) for i in range(children.size())]
    return rows


def test_a_recent_window_skips_earlier_rows(spark, loaded):
    entries = read_inventory(spark, loaded).stock_entries
    recent = recent_entries(entries)
    assert recent.count() <= _scanned_rows(recent) < entries.count() / 2
