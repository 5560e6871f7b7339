"""Jobs that move the inventory tables between the lake and a relational database.

The caller supplies the JDBC URL and the credentials (``user``, ``password``
and any driver settings) as properties; they are used for the connection
only and never written to a table, file or log.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stocksmith.sources import database


def import_from_database(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    out_dir: str,
    partitions: int = database.DEFAULT_PARTITIONS,
) -> DataFrame:
    """Copy the five tables into ``out_dir`` in parallel id ranges; (table_name, rows)."""
    return database.import_tables(spark, url, properties, out_dir, partitions=partitions)


def export_to_database(
    spark: SparkSession,
    lake_dir: str,
    url: str,
    properties: Mapping[str, str],
    partitions: int = database.DEFAULT_PARTITIONS,
) -> DataFrame:
    """Replace the database's five tables with those of ``lake_dir``; (table_name, rows)."""
    return database.export_tables(spark, database.lake_tables(spark, lake_dir), url, properties, partitions)
