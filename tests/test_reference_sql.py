"""Every query with reference SQL returns the same rows as that SQL on DuckDB.

Run over the smallest scale and over the odd tables (NULLs, repeated rows and
repeated keys everywhere).
"""

from __future__ import annotations

import os

import pytest

from stocksmith.plans import batch, reports
from stocksmith.plans.sql import names, reference_sql
from stocksmith.streaming import jobs as streams
from tests.conftest import duckdb_views
from tests.helpers import assert_same_rows


def _job(name):
    for module in (batch, reports, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_query_matches_reference_sql(spark, data_root, tmp_path, folder, name):
    tables = os.path.join(data_root, folder)
    job = _job(name)
    kwargs = {"out_dir": str(tmp_path / name)} if "out_dir" in job.__code__.co_varnames else {}
    actual = job(spark, tables, **kwargs).collect()
    expected = duckdb_views(tables).execute(reference_sql(name)).fetchall()
    assert_same_rows(actual, expected, name)


ORDERED = {
    "list_categories": None,
    "list_suppliers": None,
    "list_products": None,
    "product_supplier_stock": None,
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_sorted_outputs_keep_reference_order(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.001")
    actual = [tuple(r) for r in _job(name)(spark, tables).collect()]
    expected = [tuple(r) for r in duckdb_views(tables).execute(reference_sql(name)).fetchall()]
    assert actual == expected


def test_history_and_reorders_are_newest_first(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    dates = [r.record_date for r in reports.product_history(spark, tables).collect()]
    present = [d for d in dates if d is not None]
    assert present == sorted(present, reverse=True)
    assert all(d is None for d in dates[len(present):])
    ids = [r.reorder_id for r in reports.reorders_for_product(spark, tables).collect()]
    known = [i for i in ids if i is not None]
    assert known == sorted(known, reverse=True)
