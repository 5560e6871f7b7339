"""Copying the inventory tables between a relational database and the lake.

The application keeps its tables in a relational database. ``import_tables``
reads each table in parallel id ranges over JDBC and writes typed Parquet
copies; ``export_tables`` writes lake tables back, replacing the database
contents. Credentials are passed in by the caller as JDBC properties and are
never written anywhere.

Ids are sparse, with large gaps between ranges, so equal-width ranges
between the minimum and maximum id would leave most tasks empty and a few
overloaded. The import therefore first reads the id column alone, takes
approximate quantiles of it in Spark, and cuts the table at those quantiles;
rows with a NULL id get a range of their own, so nothing is lost.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksmith.sources.schemas import DATE_COLUMNS, ID_COLUMNS, RAW_SCHEMAS, TABLES
from stocksmith.sources.store import is_committed, read_version_table, write_version
from stocksmith.sources.tables import typed

DEFAULT_PARTITIONS = 16
QUANTILE_ERROR = 0.001


def range_predicates(id_col: str, cuts: Sequence[int]) -> list[str]:
    """WHERE clauses that split a table at ``cuts`` and cover every row once.

    The first range is open below, the last open above, and NULL ids form a
    range of their own.
    """
    points = sorted(set(int(c) for c in cuts))
    if not points:
        return [f"{id_col} IS NOT NULL", f"{id_col} IS NULL"]
    preds = [f"{id_col} < {points[0]}"]
    preds += [f"{id_col} >= {lo} AND {id_col} < {hi}" for lo, hi in zip(points, points[1:])]
    preds.append(f"{id_col} >= {points[-1]}")
    preds.append(f"{id_col} IS NULL")
    return preds


def _id_bounds(spark: SparkSession, url: str, table: str, id_col: str, props: Mapping[str, str]):
    row = (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("query", f"SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}")
        .load()
        .first()
    )
    return row[0], row[1]


def _cuts(spark: SparkSession, url: str, table: str, id_col: str, props: Mapping[str, str], partitions: int) -> list[int]:
    lo, hi = _id_bounds(spark, url, table, id_col, props)
    if lo is None or hi is None or partitions <= 1:
        return []
    ids = (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("dbtable", f"(SELECT {id_col} FROM {table}) id_only")
        .option("partitionColumn", id_col)
        .option("lowerBound", str(lo))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", str(partitions))
        .load()
    )
    probs = [i / partitions for i in range(1, partitions)]
    return [int(v) for v in ids.approxQuantile(id_col, probs, QUANTILE_ERROR)]


def read_table_jdbc(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str], partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """One inventory table read over JDBC in parallel id ranges, with its fixed schema."""
    id_col = ID_COLUMNS[table]
    props = dict(properties)
    preds = range_predicates(id_col, _cuts(spark, url, table, id_col, props, partitions))
    df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    schema = RAW_SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def import_tables(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    out_dir: str,
    tables: Sequence[str] = TABLES,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Copy tables from the database into ``out_dir`` with parsed dates.

    Returns (table_name, rows) counted from the written copies.
    """
    copies = {name: typed(read_table_jdbc(spark, url, name, properties, partitions), name) for name in tables}
    write_version(spark, out_dir, copies)
    counts = [
        read_version_table(spark, out_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in tables
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def as_stored(df: DataFrame, table: str) -> DataFrame:
    """A lake table in the database layout: dates as ISO year-month-day text."""
    date_col = DATE_COLUMNS.get(table)
    if date_col and dict(df.dtypes).get(date_col) == "date":
        df = df.withColumn(date_col, F.date_format(date_col, "yyyy-MM-dd"))
    return df.select(*RAW_SCHEMAS[table].fieldNames())


def export_tables(
    spark: SparkSession,
    frames: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Replace the database tables with the lake tables, writing in parallel.

    ``overwrite`` with ``truncate`` empties each table and keeps its
    definition; a rerun replaces the rows again instead of adding to them.
    Returns (table_name, rows) as counted in the lake.
    """
    props = dict(properties)
    counts = []
    for name, df in frames.items():
        stored = as_stored(df, name).repartition(partitions)
        (
            stored.write.mode("overwrite")
            .option("truncate", "true")
            .option("numPartitions", str(partitions))
            .jdbc(url, name, properties=props)
        )
        counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def lake_tables(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame]:
    """The five tables of a lake folder: a committed version written by the
    load or import jobs, or a plain folder of tables."""
    if is_committed(spark, lake_dir):
        return {name: read_version_table(spark, lake_dir, name) for name in TABLES}
    return {name: spark.read.parquet(os.path.join(lake_dir, f"{name}.parquet")) for name in TABLES}
