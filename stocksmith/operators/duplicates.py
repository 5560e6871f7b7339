"""Suppliers entered twice, found by the distance of their names.

Two names within k edits become equal when up to k characters are deleted from each. Names with few edits
meet by what such deletions leave, so that a common ending such as "Trading" brings no names together.

Longer names leave too many texts. They share a piece: cut into k + 1 pieces, one of them stands unchanged in
the other name, moved by a few places at most. So pieces of the longer name are joined with the substrings
that the other name has around their places. Only the pairs that meet are compared.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stocksmith.operators.partitions import partition_count

CHARACTERS_PER_EDIT = 7
FEW_EDITS = 2  # a name of 20 characters leaves 190 texts
NAMES_PER_PARTITION = 2_000  # each stands for some hundred texts


@F.arrow_udf(StringType())
def plain_name(names: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Lower case, without accents and outer blanks."""
    for batch in names:
        apart = (unicodedata.normalize("NFD", name.lower()) for name in batch.to_pylist())
        bare = ("".join(x for x in name if not unicodedata.combining(x)) for name in apart)
        yield pa.array([unicodedata.normalize("NFC", name).strip(" ") for name in bare], pa.string())


def _without_one(texts: Column) -> Column:
    """All texts that come from deleting one character of one of `texts`."""

    def shorter(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(text))
        return F.transform(places, lambda at: F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1)))

    return F.array_distinct(F.flatten(F.transform(texts, shorter)))


def _meet_by_rest(names: DataFrame, characters_per_edit: int, partitions: int) -> DataFrame:
    """Pairs of names within few edits: deleting as many characters as there may be edits leaves equal texts."""
    rests = names.withColumn("rests", F.array(F.array("name"))).withColumn("own", F.length("name"))
    for _ in range(FEW_EDITS):
        rests = rests.withColumn("rests", F.concat("rests", F.array(_without_one(F.element_at("rests", -1)))))
    longest = f"own * {characters_per_edit} div {characters_per_edit - 1}"
    sizes = rests.withColumn("size", F.explode(F.expr(f"sequence(own, cast({longest} as int))")))
    sizes = sizes.withColumn("edits", F.expr(f"cast(size div {characters_per_edit} as int)")).where(F.col("edits") <= FEW_EDITS)
    # the shorter name has fewer characters to delete, by the difference in length
    rest = sizes.select("name", "own", "size", "edits", F.explode(F.expr("rests[edits - (size - own)]")).alias("rest"))
    keys = rest.select("name", "own", "size", "edits", F.xxhash64("size", "rest").alias("key"))
    one = keys.select(F.col("name").alias("one"), "key").repartition(partitions, "key")
    other = keys.where("size = own").select(F.col("name").alias("other"), "edits", "key").repartition(partitions, "key")
    return one.join(other, "key").where("length(one) < length(other) or one < other").select("one", "other", "edits")


def _meet_by_piece(names: DataFrame, characters_per_edit: int, partitions: int) -> DataFrame:
    """Pairs of longer names that share a piece in about the same place."""
    pieces = names.selectExpr("name as other", "length(name) as size", f"length(name) div {characters_per_edit} as edits")
    pieces = pieces.where(F.col("edits") > FEW_EDITS).withColumn("piece", F.explode(F.expr("sequence(0, edits)")))
    begin, end = "size * piece div (edits + 1)", "size * (piece + 1) div (edits + 1)"
    pieces = pieces.selectExpr("other", "size", "edits", "cast(piece as int) piece", f"substr(other, cast({begin} + 1 as int), cast({end} - ({begin}) as int)) as text")

    shorter = names.selectExpr("name as one", "length(name) as own")
    # a name of n characters may have n / characters_per_edit edits, so this is the longest that can be alike
    longest = f"own * {characters_per_edit} div {characters_per_edit - 1}"
    places = shorter.withColumn("size", F.explode(F.expr(f"sequence(own, cast({longest} as int))"))).withColumn("edits", F.expr(f"size div {characters_per_edit}"))
    places = places.where(F.col("edits") > FEW_EDITS).withColumn("piece", F.explode(F.expr("sequence(0, cast(edits as int))")))
    # with `piece` pieces before it and `edits - piece` after it untouched by chance, it can't have moved further
    low = f"greatest({begin} - piece, {begin} + own - size - (edits - piece), 0)"
    high = f"least({begin} + piece, {begin} + own - size + (edits - piece), own - (({end}) - ({begin})))"
    places = places.withColumn("at", F.explode(F.expr(f"case when {low} <= {high} then sequence({low}, {high}) else cast(array() as array<bigint>) end")))
    places = places.selectExpr("one", "size", "piece", f"substr(one, cast(at + 1 as int), cast({end} - ({begin}) as int)) as text").distinct()

    key = ["size", "piece", "text"]
    met = pieces.repartition(partitions, *key).join(places.repartition(partitions, *key), key)
    return met.where("length(one) < size or one < other").selectExpr("one", "other", "cast(edits as int) edits")


def names_to_compare(names: DataFrame, characters_per_edit: int = CHARACTERS_PER_EDIT) -> DataFrame:
    """Pairs (one, other, edits) of different names, among them all that are within `edits` edits."""
    partitions = partition_count(names, NAMES_PER_PARTITION)
    spread = names.select("name").repartition(partitions, "name")
    met = [meet(spread, characters_per_edit, partitions) for meet in (_meet_by_rest, _meet_by_piece)]
    return met[0].unionByName(met[1]).distinct()


def similar_names(names: DataFrame, characters_per_edit: int = CHARACTERS_PER_EDIT) -> DataFrame:
    """Pairs (one, other, distance) of distinct names with at most one edit per so many characters.

    `names` holds distinct non-empty texts as `name`. The longer one decides how many edits are allowed.
    Each pair comes once, in one of both orders; a name is also paired with itself.
    """
    compared = names_to_compare(names, characters_per_edit).withColumn("distance", F.levenshtein("one", "other"))
    itself = names.select(F.col("name").alias("one"), F.col("name").alias("other"), F.lit(0).alias("distance"))
    return compared.where("distance <= edits").select("one", "other", "distance").unionByName(itself)


def similar_suppliers(suppliers: DataFrame) -> DataFrame:
    """Pairs of supplier ids with alike names: at most one edit for every seven characters of the longer name.

    Case, accents and outer blanks don't count. Columns: supplier_id (the smaller), duplicate_id,
    supplier_name and duplicate_name as stored (those closest to each other), distance.
    """
    named = suppliers.where(F.col("supplier_id").isNotNull() & F.col("supplier_name").isNotNull())
    stored = named.select("supplier_name").distinct().withColumn("name", plain_name("supplier_name")).where("name <> ''").checkpoint()
    ids = named.join(stored, "supplier_name").groupBy("name", "supplier_id").agg(F.min("supplier_name").alias("supplier_name"))
    ids = ids.checkpoint()
    pairs = similar_names(stored.select("name").distinct())
    one, other = (ids.select(F.col("name").alias(side), F.struct("supplier_id", "supplier_name").alias(f"{side}_supplier")) for side in ("one", "other"))
    matched = pairs.join(one, "one").join(other, "other").where("one_supplier.supplier_id <> other_supplier.supplier_id")
    first, second = F.least("one_supplier", "other_supplier"), F.greatest("one_supplier", "other_supplier")
    closest = F.min(F.struct("distance", first.alias("first"), second.alias("second"))).alias("closest")
    result = matched.groupBy(first.supplier_id.alias("supplier_id"), second.supplier_id.alias("duplicate_id")).agg(closest)
    return result.select("supplier_id", "duplicate_id", F.col("closest.first.supplier_name"), F.col("closest.second.supplier_name").alias("duplicate_name"), "closest.distance")
