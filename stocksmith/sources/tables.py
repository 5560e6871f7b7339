"""Reading the inventory tables.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Tables are read with their declared schema, never inferred, so a file with an
extra column or a missing one still yields the documented columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stocksmith.functions.dates import parse_date
from stocksmith.sources.schemas import COMMAND_SCHEMAS, DATE_COLUMNS, RAW_SCHEMAS, TABLES
from stocksmith.sources.store import files_digest, read_applied, read_version_table


@dataclass(frozen=True)
class AppliedTables:
    """A table folder with committed batch versions applied to it in order.

    Jobs and reports take it in place of a folder, and so start from the
    state that earlier batches left. Command batches come from the folder.
    """

    base: str
    versions: tuple[str, ...] = ()


@dataclass(frozen=True)
class LoadedTables:
    """The typed copies that ``load_inventory_tables`` wrote to a version folder.

    Reports take it in place of a folder. Dates are parsed once and rows lie in date order, so that a report
    on recent months reads those only.
    """

    folder: str


TableFolder = str | AppliedTables | LoadedTables


def table_path(tables_dir: TableFolder, name: str) -> str:
    base = tables_dir.base if isinstance(tables_dir, AppliedTables) else tables_dir
    return os.path.join(base, f"{name}.parquet")


def input_state(spark: SparkSession, tables_dir: TableFolder) -> tuple:
    """What a job over these tables reads: the files now present, and the versions applied."""
    paths = [table_path(tables_dir, name) for name in (*TABLES, *COMMAND_SCHEMAS)]
    return (files_digest(spark, paths), tables_dir.versions if isinstance(tables_dir, AppliedTables) else ())


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table as stored, with its fixed all-nullable schema."""
    schema = RAW_SCHEMAS.get(name) or COMMAND_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def typed(df: DataFrame, name: str) -> DataFrame:
    """Replace the table's text date column by a parsed DATE column."""
    date_col = DATE_COLUMNS.get(name)
    if date_col is None or dict(df.dtypes).get(date_col) == "date":
        return df
    return df.withColumn(date_col, parse_date(date_col))


def in_date_order(df: DataFrame, name: str) -> DataFrame:
    """Rows with a date in ranges of dates, one after the other, so that files and their row groups cover few days."""
    date_col = DATE_COLUMNS.get(name)
    return df.repartitionByRange(date_col).sortWithinPartitions(date_col) if date_col else df


@dataclass(frozen=True)
class Inventory:
    """The five inventory tables as DataFrames.

    Holds either the raw tables (dates as text) or typed ones (dates as DATE);
    ``typed()`` converts. Workflows return a new ``Inventory`` instead of
    changing one in place.
    """

    suppliers: DataFrame
    products: DataFrame
    reorders: DataFrame
    shipments: DataFrame
    stock_entries: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    def with_tables(self, **changes: DataFrame) -> "Inventory":
        return replace(self, **changes)

    def typed(self) -> "Inventory":
        return Inventory(**{name: typed(df, name) for name, df in self.tables().items()})


def read_inventory(spark: SparkSession, tables_dir: TableFolder, parse_dates: bool = True) -> Inventory:
    """The five inventory tables of a folder; dates parsed unless asked not to."""
    if isinstance(tables_dir, LoadedTables):
        return Inventory(**{name: read_version_table(spark, tables_dir.folder, name) for name in TABLES})
    if isinstance(tables_dir, AppliedTables):
        inv = read_applied_inventory(spark, tables_dir.base, tables_dir.versions)
    else:
        inv = Inventory(**{name: read_table(spark, tables_dir, name) for name in TABLES})
    return inv.typed() if parse_dates else inv


def read_applied_inventory(spark: SparkSession, base_dir: str, version_dirs) -> Inventory:
    """The inventory after committed batch versions, applied in order to a base folder."""
    return Inventory(**read_applied(spark, base_dir, list(version_dirs), TABLES, RAW_SCHEMAS))


def read_commands(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A command batch (new_products, reorder_requests or receipts)."""
    return read_table(spark, tables_dir, name)


def align(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` in a table's stored column order and types (missing columns NULL)."""
    from pyspark.sql import functions as F

    schema = RAW_SCHEMAS.get(name) or COMMAND_SCHEMAS[name]
    present = set(rows.columns)
    return rows.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def append_rows(rows: DataFrame, tables_dir: str, name: str) -> None:
    """Append rows to a table stored as a folder of Parquet parts.

    The rows are brought to the table's stored layout first. Each append is
    one Spark job whose files become visible together when the job commits.
    """
    align(rows, name).write.mode("append").parquet(table_path(tables_dir, name))
