"""Jobs that write tables: loads, snapshots and the three write workflows.

Each job writes its tables into one version folder: all tables are written,
then the folder is marked committed. A rerun of a committed run writes
nothing and returns the stored result; a rerun after a stop writes a fresh
attempt beside the unfinished one, which is never read. By default the folder sits under the session's
``spark.checkpoint.dir`` and is keyed by the files read and the job's
parameters, so new rows or commands give a new version; pass ``out_dir`` to
choose it.

A workflow's version holds only what the batch changed: the tables it
updated in place, whole, and the rows it appended to the others, plus one
result row per command. ``applied_inventory`` reads the input folder with
the version applied. To let one batch follow another, pass
``AppliedTables(folder, versions)`` in place of the folder.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksmith.functions.dates import is_bad_date
from stocksmith.operators import changes, history, kpis, labels, ledger, quality, replenishment, supply, workflows
from stocksmith.plans.params import BUSINESS_DATE
from stocksmith.sources import read_commands, read_inventory, typed
from stocksmith.sources.tables import AppliedTables, Inventory, TableFolder, in_date_order, input_state, read_applied_inventory
from stocksmith.sources.schemas import DATE_COLUMNS, TABLES
from stocksmith.sources.store import (
    APPENDED_SUFFIX,
    absolute,
    appended_rows,
    ensure_checkpoint_dir,
    is_committed as _committed,
    list_subdirs,
    output_dir,
    read_version_table,
    run_key,
    version_has,
    version_path,
    write_batch,
    write_version,
)


def _out(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None, *params) -> str:
    return out_dir or output_dir(spark, job, input_state(spark, tables_dir), *params)


def _snapshots_dir(spark: SparkSession, tables_dir: TableFolder) -> str:
    base = tables_dir.base if isinstance(tables_dir, AppliedTables) else tables_dir
    return output_dir(spark, "dashboard_kpis", absolute(base))


def dashboard_kpis(
    spark: SparkSession, tables_dir: str, snapshot_date=BUSINESS_DATE, out_dir: str | None = None
) -> DataFrame:
    """The six dashboard figures, also written as a dated KPI snapshot (see ``kpi_snapshots``)."""
    out = out_dir or os.path.join(
        _snapshots_dir(spark, tables_dir), str(snapshot_date), run_key(input_state(spark, tables_dir))
    )
    row = kpis.dashboard_kpis(read_inventory(spark, tables_dir))
    snapshot = row.withColumns({"snapshot_date": F.lit(str(snapshot_date)).cast("date"), "taken_at": F.current_timestamp()})
    write_version(spark, out, {"kpi_snapshot": snapshot.coalesce(1)})
    return read_version_table(spark, out, "kpi_snapshot").drop("snapshot_date", "taken_at")


def kpi_snapshots(spark: SparkSession, tables_dir: str, snapshot_date=BUSINESS_DATE) -> DataFrame:
    """The dashboard's figures over time: one row per snapshot date, the last one taken on it.

    Takes the snapshot of ``snapshot_date`` first if the tables have changed since.
    """
    figures = dashboard_kpis(spark, tables_dir, snapshot_date).columns
    root = _snapshots_dir(spark, tables_dir)
    versions = [os.path.join(root, date, key) for date in list_subdirs(spark, root) for key in list_subdirs(spark, os.path.join(root, date))]
    rows = spark.read.parquet(*[version_path(spark, v, "kpi_snapshot") for v in versions if _committed(spark, v)])
    last = rows.groupBy("snapshot_date").agg(F.max_by(F.struct(*figures), "taken_at").alias("last"))
    return last.select("snapshot_date", "last.*")


def load_inventory_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed copies of the five tables (DATE columns) and per-table counts.

    Each table is read with its declared schema and every row is kept; the
    copy differs only in its date column and the order of rows. Reports read the copies
    as ``LoadedTables(out_dir)``. Returns per table: rows, date texts
    that give no date, and NULL date texts.
    """
    out = _out(spark, "load_inventory_tables", tables_dir, out_dir)
    raw = read_inventory(spark, tables_dir, parse_dates=False).tables()
    write_version(spark, out, {name: in_date_order(typed(df, name), name) for name, df in raw.items()})
    counts = []
    for name in TABLES:
        date_col = DATE_COLUMNS.get(name)
        if date_col:
            bad = F.count(F.when(is_bad_date(date_col), 1))
            nulls = F.count(F.when(F.col(date_col).isNull(), 1))
        else:
            bad = nulls = F.lit(0).cast("long")
        counts.append(
            raw[name]
            .agg(F.count(F.lit(1)).alias("rows"), bad.alias("bad_dates"), nulls.alias("null_dates"))
            .select(F.lit(name).alias("table_name"), "rows", "bad_dates", "null_dates")
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def read_loaded_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A typed table written by ``load_inventory_tables``."""
    return read_version_table(spark, out_dir, name)


def build_inventory_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Materialize the inventory history of every product as a table."""
    out = _out(spark, "build_inventory_history", tables_dir, out_dir)
    inv = read_inventory(spark, tables_dir)
    write_version(spark, out, {"inventory_history": history.inventory_history(inv.products, inv.shipments, inv.stock_entries)})
    return read_version_table(spark, out, "inventory_history")


def dedupe_stock_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean ledger: exact repeats collapsed, dates typed."""
    out = _out(spark, "dedupe_stock_entries", tables_dir, out_dir)
    raw = read_inventory(spark, tables_dir, parse_dates=False)
    write_version(spark, out, {"stock_entries": ledger.dedupe_stock_entries(raw.stock_entries)})
    return read_version_table(spark, out, "stock_entries")


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split each table into clean rows and quarantined rows with a reason.

    Writes ``<table>`` (clean rows, stored layout) and ``<table>_quarantine``
    (rows with ``reason``), then counts the quarantine per table and reason.
    """
    out = _out(spark, "quarantine_invalid_rows", tables_dir, out_dir)
    raw = read_inventory(spark, tables_dir, parse_dates=False).tables()
    tagged = quality.tag_invalid_rows(raw)
    outputs = {}
    for name, df in tagged.items():
        outputs[name] = df.where(F.col("reason").isNull()).drop("reason")
        outputs[f"{name}_quarantine"] = df.where(F.col("reason").isNotNull())
    write_version(spark, out, outputs)
    return quality.quarantine_counts(
        {name: read_version_table(spark, out, f"{name}_quarantine") for name in TABLES}
    )


def _apply(spark, out: str, result: workflows.BatchResult) -> DataFrame:
    write_batch(spark, out, result.replaced, result.appended, {"results": result.results})
    return read_version_table(spark, out, "results")


def applied_inventory(spark: SparkSession, tables_dir: str, out_dir: str) -> Inventory:
    """The tables of ``tables_dir`` after the committed batch in ``out_dir``."""
    if isinstance(tables_dir, AppliedTables):
        return read_applied_inventory(spark, tables_dir.base, [*tables_dir.versions, out_dir])
    return read_applied_inventory(spark, tables_dir, [out_dir])


def add_products(
    spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None
) -> DataFrame:
    """Apply the folder's new_products batch; one result row per command.

    The version folder holds the appended products, opening shipments and
    opening entries, and ``results``.
    """
    out = _out(spark, "add_products", tables_dir, out_dir, today)
    if not _committed(spark, out):
        inv = read_inventory(spark, tables_dir, parse_dates=False)
        result = workflows.add_products(inv, read_commands(spark, tables_dir, "new_products"), today)
        return _apply(spark, out, result)
    return read_version_table(spark, out, "results")


def place_reorders(
    spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None
) -> DataFrame:
    """Apply the folder's reorder_requests batch; one result row per request."""
    out = _out(spark, "place_reorders", tables_dir, out_dir, today)
    if not _committed(spark, out):
        inv = read_inventory(spark, tables_dir, parse_dates=False)
        result = workflows.place_reorders(inv, read_commands(spark, tables_dir, "reorder_requests"), today)
        return _apply(spark, out, result)
    return read_version_table(spark, out, "results")


def receive_reorders(
    spark: SparkSession,
    tables_dir: str,
    today=BUSINESS_DATE,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the folder's receipts batch; one result row per receipt."""
    job = "receive_reorders_strict" if strict else "receive_reorders"
    out = _out(spark, job, tables_dir, out_dir, today)
    if not _committed(spark, out):
        inv = read_inventory(spark, tables_dir, parse_dates=False)
        result = workflows.receive_reorders(inv, read_commands(spark, tables_dir, "receipts"), today, strict)
        return _apply(spark, out, result)
    return read_version_table(spark, out, "results")


def receive_reorders_strict(
    spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None
) -> DataFrame:
    """Receipts applied at most once per reorder (see ``receive_reorders``)."""
    return receive_reorders(spark, tables_dir, today, strict=True, out_dir=out_dir)


def reorder_low_stock(
    spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None
) -> DataFrame:
    """Order goods for every product below its reorder level that has no open reorder; one row per order."""
    out = _out(spark, "reorder_low_stock", tables_dir, out_dir, today)
    if not _committed(spark, out):
        return _apply(spark, out, workflows.reorder_low_stock(read_inventory(spark, tables_dir, parse_dates=False), today))
    return read_version_table(spark, out, "results")


def correct_ledger(
    spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None
) -> DataFrame:
    """Post an adjustment for every product whose ledger disagrees with its stored stock; one row per adjustment."""
    out = _out(spark, "correct_ledger", tables_dir, out_dir, today)
    if not _committed(spark, out):
        return _apply(spark, out, workflows.correct_ledger(read_inventory(spark, tables_dir, parse_dates=False), today))
    return read_version_table(spark, out, "results")


def run_daily_batches(
    spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None
) -> DataFrame:
    """Apply the day's new products, reorder requests and receipts in turn.

    Each batch starts from the state the last one left. Returns the dashboard's
    figures as stored (step 0) and after each batch (steps 1 to 3). The version
    folder leads from ``tables_dir`` to the final state in one step and holds
    each batch's result rows as ``<batch>_results``. The batches keep versions
    of their own inside it, so a rerun after a stop goes on after the last
    batch that was applied.
    """
    out = _out(spark, "run_daily_batches", tables_dir, out_dir, today)
    if not _committed(spark, out):
        state = tables_dir if isinstance(tables_dir, AppliedTables) else AppliedTables(tables_dir)
        figures, extra, folders = [kpis.dashboard_kpis(read_inventory(spark, state))], {}, []
        for job in (add_products, place_reorders, receive_reorders):
            folders.append(os.path.join(out, job.__name__))
            extra[f"{job.__name__}_results"] = job(spark, state, today=today, out_dir=folders[-1])
            state = AppliedTables(state.base, (*state.versions, folders[-1]))
            figures.append(kpis.dashboard_kpis(read_inventory(spark, state)))
        steps = [row.select(F.lit(step).alias("step"), "*") for step, row in enumerate(figures)]
        extra["dashboard"] = functools.reduce(DataFrame.unionByName, steps)
        final = read_inventory(spark, state, parse_dates=False)
        appended = {
            name: appended_rows(spark, folders[0], name).unionByName(appended_rows(spark, folders[2], name))
            for name in ("shipments", "stock_entries")
        }
        write_batch(spark, out, {"products": final.products, "reorders": final.reorders}, appended, extra)
    return read_version_table(spark, out, "dashboard")


def reorder_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write products with reorder levels that cover the demand during their lead times; one row per new level."""
    out = _out(spark, "reorder_points", tables_dir, out_dir)
    if not _committed(spark, out):
        ensure_checkpoint_dir(spark)
        raw = read_inventory(spark, tables_dir, parse_dates=False)
        inv = raw.typed()
        lead_times = supply.reorder_lead_time(inv.reorders, inv.shipments)
        points = replenishment.reorder_points(inv.products, inv.stock_entries, lead_times).checkpoint()
        write_batch(spark, out, {"products": replenishment.with_reorder_points(raw.products, points)}, {}, {"results": points})
    return read_version_table(spark, out, "results")


def table_changes(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None) -> DataFrame:
    """Rows that the daily batches removed and added; per table and id with a difference, how many.

    The version folder holds `<table>_removed` and `<table>_added` with all columns, so that a copy
    elsewhere follows with ``changes.apply_changes``. Tables that batches only append to are not compared:
    their new rows are the ones appended.
    """
    out = _out(spark, "table_changes", tables_dir, out_dir, today)
    if not _committed(spark, out):
        ensure_checkpoint_dir(spark)
        batches = os.path.join(out, "batches")
        run_daily_batches(spark, tables_dir, today, batches)
        old, new = read_inventory(spark, tables_dir), applied_inventory(spark, tables_dir, batches).typed()
        outputs = {}
        for name in TABLES:
            if version_has(spark, batches, name):
                difference = changes.row_changes(old.table(name), new.table(name)).checkpoint()
                outputs[f"{name}_removed"], outputs[f"{name}_added"] = changes.removed(difference), changes.added(difference)
            else:
                appended = f"{name}{APPENDED_SUFFIX}"
                source = appended_rows(spark, batches, name) if version_has(spark, batches, appended) else old.table(name).limit(0)
                outputs[f"{name}_removed"], outputs[f"{name}_added"] = old.table(name).limit(0), typed(source, name)
        write_version(spark, out, outputs)
    counts = [
        changes.change_counts(name, read_version_table(spark, out, f"{name}_removed"), read_version_table(spark, out, f"{name}_added"))
        for name in TABLES
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def standardize_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write products, reorders and stock_entries with one spelling per category, status and movement type.

    Returns the stored values that changed, with their labels and numbers of rows.
    """
    out = _out(spark, "standardize_labels", tables_dir, out_dir)
    raw = read_inventory(spark, tables_dir, parse_dates=False)
    changes = os.path.join(out, "changes")
    # written first: Spark then knows their size when it plans the joins with the tables
    write_version(
        spark, changes, {name: labels.misspelt_labels(raw.table(name), *columns) for name, columns in labels.LABEL_COLUMNS.items()}
    )
    misspelt = {name: read_version_table(spark, changes, name) for name in labels.LABEL_COLUMNS}
    write_version(
        spark, out, {name: labels.with_labels(raw.table(name), column, misspelt[name]) for name, (column, _) in labels.LABEL_COLUMNS.items()}
    )
    rows = [
        misspelt[name].select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "stored_value", "label", "rows")
        for name, (column, _) in labels.LABEL_COLUMNS.items()
    ]
    return functools.reduce(DataFrame.unionByName, rows)


# --- the tables each workflow leaves behind ---------------------------------------
#
# A workflow writes every table it changes into one version folder; these
# return one table of that version (running the workflow first if no
# committed version exists for the same input and parameters).


def _version_table(spark: SparkSession, job, tables_dir: str, table: str, today, out_dir: str | None) -> DataFrame:
    job(spark, tables_dir, today=today, out_dir=out_dir)
    out = _out(spark, job.__name__, tables_dir, out_dir, today)
    return applied_inventory(spark, tables_dir, out).table(table)


def add_products_products(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None) -> DataFrame:
    """products after the new-product batch: accepted products appended."""
    return _version_table(spark, add_products, tables_dir, "products", today, out_dir)


def place_reorders_reorders(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None) -> DataFrame:
    """reorders after the reorder batch, with DATE dates: accepted requests appended as 'Ordered'."""
    return typed(_version_table(spark, place_reorders, tables_dir, "reorders", today, out_dir), "reorders")


def add_products_shipments(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None) -> DataFrame:
    """shipments after the new-product batch: opening shipments appended."""
    return _version_table(spark, add_products, tables_dir, "shipments", today, out_dir)


def add_products_entries(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None) -> DataFrame:
    """stock_entries after the new-product batch: opening 'Restock' entries appended."""
    return _version_table(spark, add_products, tables_dir, "stock_entries", today, out_dir)


def receive_reorders_stock(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None) -> DataFrame:
    """products after the receipts batch: received quantities added to stock."""
    return _version_table(spark, receive_reorders, tables_dir, "products", today, out_dir)


def receive_reorders_shipments(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None) -> DataFrame:
    """shipments after the receipts batch: one shipment per applied receipt appended."""
    return _version_table(spark, receive_reorders, tables_dir, "shipments", today, out_dir)


def receive_reorders_entries(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None) -> DataFrame:
    """stock_entries after the receipts batch: one 'Restock' entry per applied receipt appended."""
    return _version_table(spark, receive_reorders, tables_dir, "stock_entries", today, out_dir)


def receive_reorders_statuses(spark: SparkSession, tables_dir: str, today=BUSINESS_DATE, out_dir: str | None = None) -> DataFrame:
    """reorders after the receipts batch: received reorders marked 'Received'."""
    return _version_table(spark, receive_reorders, tables_dir, "reorders", today, out_dir)


def compact_versions(spark: SparkSession, base_dir: str, version_dirs, out_dir: str) -> DataFrame:
    """Write a base folder with its committed versions applied as a new plain
    table folder (``<out_dir>/<table>.parquet``), so that later jobs read one
    folder instead of a chain of versions. ``out_dir`` must not hold the
    tables yet; nothing is overwritten. Returns (table_name, rows).
    """
    inv = read_applied_inventory(spark, base_dir, list(version_dirs))
    counts = []
    for name in TABLES:
        inv.table(name).write.mode("errorifexists").parquet(os.path.join(out_dir, f"{name}.parquet"))
        counts.append(
            spark.read.parquet(os.path.join(out_dir, f"{name}.parquet"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "rows")
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
