"""Catalog tables for SQL users.

``create_tables`` makes a database with the five inventory tables, empty and
typed, as a fresh deployment starts. ``register_tables`` exposes an existing
table folder as catalog tables so that ``spark.sql`` and ``spark.table`` reach
the same Parquet files the jobs read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stocksmith.sources.schemas import RAW_SCHEMAS, TABLES
from stocksmith.sources.tables import table_path


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create ``database`` and its five empty tables stored under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name in TABLES:
        full = f"`{database}`.`{name}`"
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(
                f"{database}.{name}",
                path=os.path.join(location, f"{name}.parquet"),
                source="parquet",
                schema=RAW_SCHEMAS[name],
            )
        created.append(full)
    return created


def register_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> list[str]:
    """Expose a table folder as catalog tables (temporary views without a database)."""
    names = []
    for name in TABLES:
        df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))
        if database is None:
            df.createOrReplaceTempView(name)
            names.append(name)
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            if not spark.catalog.tableExists(f"{database}.{name}"):
                spark.catalog.createTable(
                    f"{database}.{name}", path=table_path(tables_dir, name), source="parquet", schema=RAW_SCHEMAS[name]
                )
            names.append(f"{database}.{name}")
    return names


def scan_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Every row and column of a catalog table."""
    return spark.table(qualified_name)
