"""Streaming jobs give the batch answer whatever the micro-batches and restarts.

Each test copies the smallest tables into a scratch folder, splits the
streamed table into several files, runs the stream over the first files
(one file per micro-batch), stops, adds the remaining files and runs again
from the same checkpoint. The final result must equal the batch query over
the whole table.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stocksmith.operators import workflows
from stocksmith.plans import batch, reports
from stocksmith.sources import read_commands, read_inventory, read_table
from stocksmith.sources.schemas import TABLES
from stocksmith.streaming import jobs as streams
from stocksmith.streaming.receipts import receipt_inventory
from tests.helpers import assert_same_rows


def _copy_others(spark, source: str, target: str, streamed: str) -> None:
    """Copy every table but ``streamed`` to ``target``."""
    for name in TABLES + ("receipts",):
        if name != streamed:
            spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(
                os.path.join(target, f"{name}.parquet")
            )


def _waves(spark, source: str, streamed: str, order_col: str | None, repeat_rows: bool):
    df = spark.read.parquet(os.path.join(source, f"{streamed}.parquet"))
    if order_col:
        ordered = df.orderBy(order_col).collect()
        half = len(ordered) // 2
        first = spark.createDataFrame(ordered[:half], df.schema)
        second = spark.createDataFrame(ordered[half:], df.schema)
    else:
        first, second = df.randomSplit([0.5, 0.5], seed=11)
        if repeat_rows:
            # copies of early rows arrive again, much later
            second = second.unionByName(first.limit(25))
    return first, second


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def _run_two_waves(spark, data_root, scratch, streamed, order_col, run, repeat_rows=False, folder="sf0.001"):
    source = os.path.join(data_root, folder)
    tables = os.path.join(scratch, "tables")
    out = os.path.join(scratch, "out")
    _copy_others(spark, source, tables, streamed)
    first, second = _waves(spark, source, streamed, order_col, repeat_rows)
    target = os.path.join(tables, f"{streamed}.parquet")
    if order_col:
        # rows arrive in order: each chunk is its own, later file
        rows = first.orderBy(order_col).collect()
        cut = len(rows) // 2
        for chunk in (rows[:cut], rows[cut:]):
            spark.createDataFrame(chunk, first.schema).coalesce(1).write.mode("append").parquet(target)
    else:
        first.repartition(3).write.parquet(target)
    run(spark, tables, out_dir=out, max_files_per_trigger=1)
    (second.coalesce(1) if order_col else second.repartition(2)).write.mode("append").parquet(target)
    return tables, out, run(spark, tables, out_dir=out, max_files_per_trigger=1)


def test_stock_balance_over_restarts(spark, data_root, scratch):
    tables, _, got = _run_two_waves(spark, data_root, scratch, "stock_entries", None, streams.stream_stock_balance)
    entries = read_inventory(spark, tables).stock_entries
    want = (
        entries.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)), F.coalesce(F.sum("change_quantity"), F.lit(0)).cast("long"))
    )
    assert_same_rows(got.collect(), want.collect(), "stream_stock_balance")


def test_daily_sales_over_restarts(spark, data_root, scratch):
    tables, _, got = _run_two_waves(spark, data_root, scratch, "stock_entries", None, streams.stream_daily_sales)
    from stocksmith.functions import ci_eq

    entries = read_inventory(spark, tables).stock_entries
    want = (
        entries.where(ci_eq("change_type", "Sale") & F.col("entry_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("entry_date", "product_id")
        .agg(F.coalesce(F.sum(F.abs("change_quantity")), F.lit(0)).cast("long"), F.count(F.lit(1)))
    )
    assert_same_rows(got.collect(), want.collect(), "stream_daily_sales")


def test_sales_value_over_restarts(spark, data_root, scratch):
    tables, _, got = _run_two_waves(
        spark, data_root, scratch, "stock_entries", None, streams.stream_sales_value_last_3_months
    )
    want = batch.dashboard_kpis(spark, tables, out_dir=os.path.join(scratch, "kpi")).select("sales_value")
    assert_same_rows(got.collect(), want.collect(), "stream_sales_value_last_3_months")


def test_status_counts_over_restarts(spark, data_root, scratch):
    tables, _, got = _run_two_waves(spark, data_root, scratch, "reorders", None, streams.stream_reorder_status_counts)
    want = reports.reorder_status_summary(spark, tables).select("status", "reorders")
    assert_same_rows(got.collect(), want.collect(), "stream_reorder_status_counts")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_ledger_never_appends_a_row_twice(spark, data_root, scratch, folder):
    tables, _, got = _run_two_waves(
        spark, data_root, scratch, "stock_entries", None, streams.stream_ledger_dedup_sink, repeat_rows=True, folder=folder
    )
    want = batch.dedupe_stock_entries(spark, tables, out_dir=os.path.join(scratch, "dedupe"))
    assert_same_rows(got.collect(), want.collect(), "stream_ledger_dedup_sink")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_receipts_stream_equals_batch(spark, data_root, scratch, folder):
    tables, out, got = _run_two_waves(
        spark, data_root, scratch, "receipts", "seq", streams.stream_receive_reorders, folder=folder
    )
    inv = read_inventory(spark, tables, parse_dates=False)
    whole = workflows.receive_reorders(inv, read_commands(spark, tables, "receipts"), streams.BUSINESS_DATE)
    assert_same_rows(got.collect(), whole.results.collect(), "results")
    final = receipt_inventory(spark, tables, out)
    for name in TABLES:
        assert_same_rows(final.table(name).collect(), whole.inventory.table(name).collect(), name)
    # the chain of micro-batch versions compacts into one plain table folder
    from stocksmith.streaming.receipts import committed_batches
    from stocksmith.streaming.sinks import batch_dir

    versions = [batch_dir(out, b) for b in committed_batches(spark, out)]
    assert len(versions) >= 2
    compacted = os.path.join(scratch, "compacted")
    batch.compact_versions(spark, tables, versions, compacted).collect()
    plain = read_inventory(spark, compacted, parse_dates=False)
    for name in TABLES:
        assert_same_rows(plain.table(name).collect(), whole.inventory.table(name).collect(), name)


def test_compacted_results_read_the_same(spark, data_root, scratch):
    from stocksmith.streaming.sinks import compact_updates, merged_updates

    tables, out, got = _run_two_waves(spark, data_root, scratch, "stock_entries", None, streams.stream_stock_balance)
    before = got.collect()
    assert compact_updates(spark, out, "stock_balance", ["product_id"]) is not None
    after = merged_updates(spark, out, "stock_balance", ["product_id"]).collect()
    assert_same_rows(after, before, "compacted")


def test_reads_merge_few_batches_however_many_ran(spark, data_root, scratch, monkeypatch):
    from stocksmith.streaming import sinks

    monkeypatch.setattr(sinks, "COMPACT_EVERY", 3)
    tables, out = os.path.join(scratch, "many"), os.path.join(scratch, "many-out")
    entries = read_table(spark, os.path.join(data_root, "odd"), "stock_entries")
    entries.repartition(8).write.parquet(os.path.join(tables, "stock_entries.parquet"))
    got = streams.stream_stock_balance(spark, tables, out_dir=out, max_files_per_trigger=1)
    folders = {path.split(out)[1].split("/")[1] for path in got.inputFiles()}
    assert len(sinks.committed_batches(spark, out)) == 8
    assert folders == {"compacted=000000000005", "batch=000000000006", "batch=000000000007"}
    want = entries.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.count(F.lit(1)), F.coalesce(F.sum("change_quantity"), F.lit(0)).cast("long")
    )
    assert_same_rows(got.collect(), want.collect())
