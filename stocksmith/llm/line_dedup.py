"""Removal of lines that many sites share (menus, notices, licence lines).

The spread of a line is the number of distinct sites that carry it. HyperLogLog sketches, merged per
line, estimate it for all lines at once; only lines whose estimate lies near the limit are counted
exactly. Lines that many sites carry because they copied a whole text are no boilerplate: in a second
count, each copied text adds one site. Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 8  # 256 registers: a standard error of about 7 %
NEAR = 0.35  # five standard errors: beyond them the estimate alone decides
SALTS = 32


def _lines(text: str) -> Column:
    return F.split(text, "\n", -1)


def _row(docs: DataFrame) -> Column:
    """A hash that tells rows apart; rows that agree in it are served alike."""
    return F.xxhash64(*[F.col(name) for name, kind in docs.dtypes if kind in ("bigint", "int", "string")])


def _long_lines(docs: DataFrame, site: str, text: str, min_chars: int) -> DataFrame:
    """(row, site, text's hash, line's hash) for each distinct line of at least `min_chars` characters in each row."""
    lines = docs.select(_row(docs).alias("row"), F.col(site).cast("string").alias("site"), F.xxhash64(text).alias("whole"), F.explode(F.array_distinct(_lines(text))).alias("line"))
    return lines.where(F.length(F.trim("line")) >= min_chars).select("row", "site", "whole", F.xxhash64("line").alias("line"))


def _marked(rows: DataFrame, marked: DataFrame, key: str = "line") -> DataFrame:
    """The rows whose `key` is one of `marked`; those of a very common one spread over `SALTS` tasks."""
    salted = rows.withColumn("salt", F.pmod("row", F.lit(SALTS)))
    every_salt = marked.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(every_salt, [key, "salt"], "left_semi")


def shared_lines(docs: DataFrame, site: str, text: str, min_sites: int, min_chars: int) -> DataFrame:
    """Hashes (`line`) of the lines of at least `min_chars` characters that occur on `min_sites` sites.

    All sites with the same whole text count as one.
    """
    lines = _long_lines(docs, site, text, min_chars).where(F.col("site").isNotNull())
    spread = F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS))
    estimated = lines.groupBy("line").agg(spread.alias("sites")).where(F.col("sites") >= min_sites * (1 - NEAR)).checkpoint()
    sure = estimated.where(F.col("sites") > min_sites * (1 + NEAR)).select("line")
    near = estimated.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    counted = _marked(lines, near).groupBy("line").agg(F.count_distinct("site").alias("sites"))
    spread_wide = sure.union(counted.where(F.col("sites") >= min_sites).select("line"))
    texts = _marked(lines, spread_wide).groupBy("line", "whole").agg(F.min("site").alias("first"), F.max("site").alias("last"))
    origin = F.when(F.col("first") == F.col("last"), F.xxhash64("first")).otherwise(F.col("whole"))
    return texts.groupBy("line").agg(F.count_distinct(origin).alias("origins")).where(F.col("origins") >= min_sites).select("line")


def _copied_rows(docs: DataFrame, site: str, text: str, min_sites: int) -> DataFrame:
    """The rows (`row`) whose whole text occurs on `min_sites` sites."""
    rows = docs.where(F.col(text) != "").select(_row(docs).alias("row"), F.col(site).cast("string").alias("site"), F.xxhash64(text).alias("whole"))
    copied = rows.groupBy("whole").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites)
    return _marked(rows, copied.select("whole"), "whole").select("row")


def drop_shared_lines(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    min_sites: int = 5,
    min_chars: int = 12,
    max_share: float = 0.5,
) -> DataFrame:
    """The documents without the lines that at least `min_sites` distinct sites share.

    All rows and columns stay; only `text` changes. Lines under `min_chars` characters coincide by
    chance and stay. A text that `min_sites` sites copied whole stays as it is if it would lose over
    `max_share` of its characters: edited copies share its lines. All others lose their shared lines,
    whatever the share. Null sites count as none; null and empty texts stay as they are.
    """
    shared = shared_lines(docs, site, text, min_sites, min_chars)
    hits = _marked(_long_lines(docs, site, text, min_chars), shared).select("row", "line", F.lit(False).alias("copied"))
    copies = _copied_rows(docs, site, text, min_sites).select("row", F.lit(None).cast("long").alias("line"), F.lit(True).alias("copied"))
    found = hits.union(copies).groupBy("row").agg(F.collect_set("line").alias("_shared"), F.bool_or("copied").alias("_copied"))
    kept = F.array_join(F.filter(_lines(text), lambda line: ~F.array_contains("_shared", F.xxhash64(line))), "\n")
    cleaned = docs.withColumn("_row", _row(docs)).join(found.withColumnRenamed("row", "_row"), "_row", "left").withColumn("_kept", F.when(F.size("_shared") > 0, kept))
    changes = F.col("_kept").isNotNull() & (~F.col("_copied") | (F.length("_kept") >= F.length(text) * (1 - max_share)))
    return cleaned.withColumn(text, F.when(changes, F.col("_kept")).otherwise(F.col(text))).select(docs.columns)
