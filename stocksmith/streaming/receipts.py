"""Receipts applied continuously, one table version per micro-batch.

Micro-batch ``b`` reads the base tables with every version committed before
it applied, runs the batch workflow on its receipts, and writes version
``b``: products and reorders whole (they are updated in place), only the new
shipments and entries, and its result rows. The ledgers are never copied,
and their current maximum ids are kept between micro-batches instead of
being rescanned. Because new ids continue from
the current maxima and stock changes add up, applying the receipts in
several consecutive batches gives the same final tables and result rows as
applying them in one. A batch replayed after a restart finds its own version
committed and does nothing, or writes a fresh attempt if the stop came
mid-write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocksmith.operators.ids import next_id_base
from stocksmith.operators.workflows import receive_reorders
from stocksmith.sources.schemas import ID_COLUMNS
from stocksmith.sources.store import appended_rows, version_path, write_batch
from stocksmith.sources.tables import Inventory, read_applied_inventory, read_table
from stocksmith.streaming.sinks import batch_dir, committed_batches

LEDGERS = ("shipments", "stock_entries")

RESULT_COLUMNS = ["seq", "reorder_id", "reject_reason", "product_id", "quantity", "supplier_id", "shipment_id", "entry_id"]


def current_inventory(spark: SparkSession, base_dir: str, out_dir: str, before: int | None = None) -> Inventory:
    """The base tables with every version committed before batch ``before`` applied."""
    ids = [b for b in committed_batches(spark, out_dir) if before is None or b < before]
    return read_applied_inventory(spark, base_dir, [batch_dir(out_dir, b) for b in ids])


class ReceiptApplier:
    """``foreachBatch`` function applying one micro-batch of receipts."""

    def __init__(self, base_dir: str, out_dir: str, today, strict: bool = False):
        self.base_dir = base_dir
        self.out_dir = out_dir
        self.today = today
        self.strict = strict
        self._base_max: dict[str, int] | None = None
        self._batch_max: dict[int, dict[str, int]] = {}

    def _id_bases(self, spark: SparkSession, batches: list[int]) -> dict[str, int]:
        """Maximum ids of the ledgers: the base scanned once per run, each
        committed batch's appended rows once."""
        if self._base_max is None:
            self._base_max = {
                name: next_id_base(read_table(spark, self.base_dir, name), ID_COLUMNS[name]) for name in LEDGERS
            }
        bases = dict(self._base_max)
        for b in batches:
            if b not in self._batch_max:
                folder = batch_dir(self.out_dir, b)
                self._batch_max[b] = {
                    name: next_id_base(appended_rows(spark, folder, name), ID_COLUMNS[name])
                    for name in LEDGERS
                }
            for name in LEDGERS:
                bases[name] = max(bases[name], self._batch_max[b][name])
        return bases

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        committed = committed_batches(spark, self.out_dir)
        if batch_id in committed:
            return
        earlier = [b for b in committed if b < batch_id]
        # the newest version holds products and reorders whole; of the ledgers only the maximum ids are needed
        inv = read_applied_inventory(spark, self.base_dir, [batch_dir(self.out_dir, b) for b in earlier[-1:]])
        applied = receive_reorders(inv, batch, self.today, self.strict, self._id_bases(spark, earlier))
        write_batch(
            spark,
            batch_dir(self.out_dir, batch_id),
            applied.replaced,
            applied.appended,
            {"results": applied.results.select(*RESULT_COLUMNS)},
        )


def receipt_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Result rows of every committed micro-batch."""
    ids = committed_batches(spark, out_dir)
    if not ids:
        from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

        schema = StructType(
            [StructField(c, StringType() if c == "reject_reason" else IntegerType() if c == "quantity" else LongType()) for c in RESULT_COLUMNS]
        )
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[version_path(spark, batch_dir(out_dir, b), "results") for b in ids])


def receipt_inventory(spark: SparkSession, base_dir: str, out_dir: str) -> Inventory:
    """The tables after every committed micro-batch."""
    return current_inventory(spark, base_dir, out_dir)
