"""Catalog tables: empty typed tables for a new deployment, and views over a folder."""

from __future__ import annotations

import os

from stocksmith.sources.catalog import create_tables, register_tables, scan_table
from stocksmith.sources.schemas import RAW_SCHEMAS, TABLES


def test_create_tables_makes_empty_typed_tables(spark, tmp_path):
    names = create_tables(spark, "stock_new", str(tmp_path / "wh"))
    assert len(names) == 5
    for name in TABLES:
        df = scan_table(spark, f"stock_new.{name}")
        assert df.count() == 0
        assert [f.name for f in df.schema.fields] == RAW_SCHEMAS[name].fieldNames()
    # a second call keeps the tables
    assert create_tables(spark, "stock_new", str(tmp_path / "wh")) == names


def test_register_tables_exposes_a_folder_to_sql(spark, data_root):
    register_tables(spark, os.path.join(data_root, "sf0.001"))
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "stock_entries.parquet")).count()
    assert spark.sql("SELECT count(*) FROM stock_entries").first()[0] == raw


def test_append_rows_keeps_stored_layout(spark, tmp_path):
    from stocksmith.sources.tables import append_rows, read_table

    folder = str(tmp_path)
    first = spark.createDataFrame([(1, 2, 3)], "product_id long, reorder_id long, reorder_quantity int")
    append_rows(first, folder, "reorders")
    append_rows(spark.createDataFrame([(9,)], "reorder_id long"), folder, "reorders")
    rows = sorted(tuple(r) for r in read_table(spark, folder, "reorders").collect())
    assert rows == [(2, 1, 3, None, None), (9, None, None, None, None)]
