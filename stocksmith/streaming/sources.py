"""Streaming reads of the inventory tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stocksmith.sources.schemas import COMMAND_SCHEMAS, RAW_SCHEMAS
from stocksmith.sources.store import _fs_and_path, list_subdirs
from stocksmith.sources.tables import table_path


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table read as a stream of Parquet files, with its fixed schema.

    A table stored as a folder is watched as a folder; a table stored as a
    single file is watched through its parent folder, filtered to that file.
    ``max_files_per_trigger`` bounds the files per micro-batch.
    """
    schema = RAW_SCHEMAS.get(name) or COMMAND_SCHEMAS[name]
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def single_files(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> list[tuple[str, int, int]]:
    """(path, bytes, modification time) of those tables that are stored as one file."""
    found = []
    for name in names:
        fs, path = _fs_and_path(spark, table_path(tables_dir, name))
        if fs.exists(path) and (status := fs.getFileStatus(path)).isFile():
            found.append((str(path), status.getLen(), status.getModificationTime()))
    return found


def claim_output(spark: SparkSession, out_dir: str, key: str) -> None:
    """Ties an output folder to the single files that a stream reads; fails if they have changed since."""
    claims = os.path.join(out_dir, "_files")
    if set(list_subdirs(spark, claims)) - {key}:
        raise ValueError(f"a streamed table's file was rewritten since {out_dir} began; use a new folder, or store the table as a folder of files")
    fs, path = _fs_and_path(spark, os.path.join(claims, key))
    fs.mkdirs(path)
