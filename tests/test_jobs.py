"""Jobs that write tables: reruns, typed copies and quarantine splits."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stocksmith.plans import batch
from stocksmith.sources import read_inventory
from stocksmith.sources.schemas import TABLES, typed_schema
from stocksmith.sources.store import read_version_table


def test_load_writes_typed_copies_once(spark, data_root, out_dir):
    tables = os.path.join(data_root, "odd")
    first = sorted(tuple(r) for r in batch.load_inventory_tables(spark, tables, out_dir=out_dir).collect())
    again = sorted(tuple(r) for r in batch.load_inventory_tables(spark, tables, out_dir=out_dir).collect())
    assert first == again
    raw = read_inventory(spark, tables, parse_dates=False)
    for name in TABLES:
        copy = batch.read_loaded_table(spark, out_dir, name)
        assert copy.count() == raw.table(name).count()
    for name in TABLES:
        copy = batch.read_loaded_table(spark, out_dir, name)
        assert [(f.name, f.dataType) for f in copy.schema.fields] == [
            (f.name, f.dataType) for f in typed_schema(name).fields
        ]


def test_quarantine_splits_every_row_once(spark, data_root, out_dir):
    tables = os.path.join(data_root, "odd")
    counts = {(r.table_name, r.reason): r.rows for r in batch.quarantine_invalid_rows(spark, tables, out_dir=out_dir).collect()}
    raw = read_inventory(spark, tables, parse_dates=False)
    for name in TABLES:
        clean = read_version_table(spark, out_dir, name).count()
        held = sum(v for (t, _), v in counts.items() if t == name)
        assert clean + held == raw.table(name).count()


def test_workflow_rerun_applies_batch_once(spark, data_root, out_dir):
    tables = os.path.join(data_root, "sf0.001")
    first = sorted(tuple(r) for r in batch.receive_reorders(spark, tables, out_dir=out_dir).collect())
    again = sorted(tuple(r) for r in batch.receive_reorders(spark, tables, out_dir=out_dir).collect())
    assert first == again
    new = batch.applied_inventory(spark, tables, out_dir)
    old = read_inventory(spark, tables, parse_dates=False)
    applied = sum(1 for r in first if r[6] is not None)
    assert new.shipments.count() == old.shipments.count() + applied
    assert new.stock_entries.count() == old.stock_entries.count() + applied
    assert new.reorders.count() == old.reorders.count()
    assert new.products.count() == old.products.count()


def test_add_products_version_holds_new_rows(spark, data_root, out_dir):
    tables = os.path.join(data_root, "sf0.001")
    results = batch.add_products(spark, tables, out_dir=out_dir)
    accepted = results.where(F.col("reject_reason").isNull()).count()
    new = batch.applied_inventory(spark, tables, out_dir)
    old = read_inventory(spark, tables, parse_dates=False)
    assert new.products.count() == old.products.count() + accepted
    assert new.shipments.where(F.col("shipment_date") == "2026-01-02").count() >= accepted


def test_workflow_versions_hold_only_changes(spark, data_root, out_dir):
    import os as _os

    tables = _os.path.join(data_root, "sf0.001")
    results = batch.receive_reorders(spark, tables, out_dir=out_dir)
    applied = results.where(F.col("shipment_id").isNotNull()).count()
    assert read_version_table(spark, out_dir, "shipments.appended").count() == applied
    assert read_version_table(spark, out_dir, "stock_entries.appended").count() == applied
    assert not _os.path.exists(_os.path.join(out_dir, "shipments.parquet"))
    assert not _os.path.exists(_os.path.join(out_dir, "suppliers.parquet"))


def test_versions_never_delete_what_they_find(spark, tmp_path):
    from stocksmith.sources.store import committed_attempt, is_committed, write_version

    version = tmp_path / "v"
    stale = version / "_attempt=stopped" / "t.parquet"
    stale.mkdir(parents=True)
    (stale / "part-0.parquet").write_bytes(b"left by a stopped run")
    (version / "notes.txt").write_text("kept")
    df = spark.createDataFrame([(1,)], "x int")
    assert write_version(spark, str(version), {"t": df})
    assert is_committed(spark, str(version))
    assert committed_attempt(spark, str(version)) != "_attempt=stopped"
    assert (stale / "part-0.parquet").exists() and (version / "notes.txt").read_text() == "kept"
    assert read_version_table(spark, str(version), "t").collect()[0].x == 1
    # a second run of a committed version writes nothing
    assert not write_version(spark, str(version), {"t": df})


def test_workflow_after_a_stopped_attempt(spark, data_root, tmp_path):
    """A folder left by a stopped run is ignored; the batch applies once."""
    tables = os.path.join(data_root, "sf0.001")
    clean = batch.place_reorders(spark, tables, out_dir=str(tmp_path / "clean"))
    stopped = tmp_path / "stopped"
    leftover = stopped / "_attempt=stopped" / "reorders.appended.parquet"
    leftover.mkdir(parents=True)
    (leftover / "part-0.parquet").write_bytes(b"incomplete")
    again = batch.place_reorders(spark, tables, out_dir=str(stopped))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in clean.collect())
    after = batch.applied_inventory(spark, tables, str(stopped))
    before = read_inventory(spark, tables, parse_dates=False)
    accepted = again.where(F.col("reject_reason").isNull()).count()
    assert after.reorders.count() == before.reorders.count() + accepted
