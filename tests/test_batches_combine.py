"""Batches follow their input, and later batches and reports start from what earlier ones left."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stocksmith.plans import batch, reports
from stocksmith.sources import read_table
from stocksmith.sources.schemas import COMMAND_SCHEMAS, TABLES
from stocksmith.sources.tables import AppliedTables, append_rows


def _copy(spark, source, target) -> str:
    for name in (*TABLES, *COMMAND_SCHEMAS):
        read_table(spark, source, name).write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_batches_build_on_each_other(spark, data_root, tmp_path):
    folder = _copy(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "tables"))
    added = str(tmp_path / "added")
    batch.add_products(spark, folder, out_dir=added)
    state = AppliedTables(folder, (added,))
    placed = str(tmp_path / "placed")
    results = batch.place_reorders(spark, state, out_dir=placed)
    new_ids = [r.reorder_id for r in results.where("reorder_id is not null").select("reorder_id").collect()]
    state = AppliedTables(folder, (added, placed))
    before = batch.applied_inventory(spark, AppliedTables(folder, (added,)), placed)

    # made-up receipts of two reorders that the batch before has just placed
    append_rows(spark.createDataFrame([(10**9, new_ids[0]), (10**9 + 1, new_ids[1])], "seq long, reorder_id long"), folder, "receipts")
    received = str(tmp_path / "received")
    batch.receive_reorders(spark, state, out_dir=received)
    after = batch.applied_inventory(spark, state, received)

    assert after.products.count() == before.products.count() > read_table(spark, folder, "products").count()
    assert after.reorders.count() == before.reorders.count() > read_table(spark, folder, "reorders").count()
    statuses = after.reorders.where(F.col("reorder_id").isin(new_ids[:2])).select("status").collect()
    assert [r.status for r in statuses] == ["Received", "Received"]
    old = read_table(spark, folder, "shipments").agg(F.max("shipment_id")).first()[0]
    new = after.shipments.where(F.col("shipment_id") > old)
    assert new.count() == new.select("shipment_id").distinct().count() > 2

    final = AppliedTables(folder, (added, placed, received))
    assert reports.total_products(spark, final).first()[0] == after.products.count()


def test_new_rows_and_commands_reach_the_next_run(spark, data_root, tmp_path):
    folder = _copy(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "tables"))
    suppliers = batch.dashboard_kpis(spark, folder).first().total_suppliers
    commands = batch.place_reorders(spark, folder).count()
    append_rows(spark.createDataFrame([(1,), (2,)], "supplier_id long"), folder, "suppliers")
    append_rows(spark.createDataFrame([(10**9, 1, 1)], "seq long, product_id long, reorder_quantity int"), folder, "reorder_requests")
    assert batch.dashboard_kpis(spark, folder).first().total_suppliers == suppliers + 2
    assert batch.place_reorders(spark, folder).count() == commands + 1


def test_unchanged_input_writes_nothing_again(spark, data_root, tmp_path):
    folder = _copy(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "tables"))
    first = batch.place_reorders(spark, folder).inputFiles()
    assert batch.place_reorders(spark, folder).inputFiles() == first


def test_snapshots_form_one_table_over_time(spark, data_root, tmp_path):
    folder = _copy(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "tables"))
    first = batch.dashboard_kpis(spark, folder, "2026-01-01").first()
    batch.dashboard_kpis(spark, folder, "2026-01-02").collect()
    append_rows(spark.createDataFrame([(1,), (2,)], "supplier_id long"), folder, "suppliers")
    rows = {str(r.snapshot_date): r.total_suppliers for r in batch.kpi_snapshots(spark, folder, "2026-01-02").collect()}
    assert rows == {"2026-01-01": first.total_suppliers, "2026-01-02": first.total_suppliers + 2}
