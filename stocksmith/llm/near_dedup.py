"""Near-duplicate documents by circulant MinHash.

One permutation scatters a document's shingles; a second one, shifted by one place per coordinate,
yields all coordinates of the signature. Documents that agree in a band of coordinates are candidates.

Documents with equal sets are one node from the start. Within a bucket of candidates only those stay
together whose whole signatures allow the wanted similarity, which cuts families of similar documents
out of the buckets. Inside a family every pair is compared on its full sets, block against block, so
that no family has to fit a task. A block pair reports each document with the smallest one that it is
connected to, never all pairs.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.llm.batches import text_parts
from stocksmith.llm.components import components
from stocksmith.llm.shingles import Shingler

UNIVERSE = 1 << 20
BAND_ROWS, BANDS = 4, 20  # misses 1 pair in 40,000 at a similarity of 0.8, 1 in 2,000,000 at 0.85
COORDINATES = BAND_ROWS * BANDS
SKETCH_BLOCK, SET_BLOCK = 1024, 128
DOCS_AT_ONCE = 256
PROFILE = pa.struct([("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])


@functools.cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(2_654_435_761)
    scatter, ranks = random.permutation(UNIVERSE), random.permutation(UNIVERSE).astype(np.uint32)
    return scatter, np.concatenate([ranks, ranks[:COORDINATES]])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates for each non-empty set of shingles."""
    scatter, ranks = _permutations()
    places = scatter[(np.concatenate(sets) % np.uint64(UNIVERSE)).astype(np.int64)]
    begins = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(ranks[k:][places], begins) for k in range(COORDINATES)], axis=1)


def _profile(sets: list[np.ndarray]) -> pa.Array:
    """Size, digest, band keys and shortened signature of each set of shingles; without shingles the size only."""
    rows, signed = [], iter(signatures(filled) if (filled := [x for x in sets if len(x)]) else ())
    for own in sets:
        if not len(own):
            rows.append({"n_shingles": 0})
            continue
        signature = next(signed)
        bands = enumerate(signature.reshape(BANDS, BAND_ROWS))
        keys = [int.from_bytes(hashlib.blake2b(band.tobytes(), digest_size=8, salt=bytes([k])).digest(), "big", signed=True) for k, band in bands]
        digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
        rows.append({"n_shingles": len(own), "digest": digest, "bands": keys, "sketch": signature.astype(np.uint8).tobytes()})
    return pa.array(rows, PROFILE)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    @F.arrow_udf("n_shingles long, digest binary, bands array<bigint>, sketch binary")
    def profile(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for part in text_parts(texts, DOCS_AT_ONCE):
            yield _profile(shingler.sets(part))

    return docs.withColumn("profile", profile("text")).select("doc_id", "profile.*")


def _in_blocks(members: DataFrame, group: str, rows: int) -> DataFrame:
    """Deals groups out in blocks of about `rows`, and a member's row to each pair of blocks (`one`, `other`)."""
    sizes = members.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / rows).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = members.join(sizes, group).withColumn("own", own).withColumn("_with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.select(*members.columns, F.least("own", "_with").alias("one"), F.greatest("own", "_with").alias("other"))


def _connected(near: np.ndarray) -> np.ndarray:
    """For each row the smallest row that it is connected to; near: symmetric, with its diagonal set."""
    lowest = np.arange(len(near))
    while True:
        new = np.where(near, lowest, len(near)).min(axis=1)
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def _links(blocks: DataFrame, group: str, value: str, alike: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Links (a, b) from each node to the smallest it is connected to within a pair of blocks."""
    keys = [group, "one", "other"]
    sorted_blocks = blocks.repartition(*keys).sortWithinPartitions(*keys, "node")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            numbers = held[keys].to_numpy()
            begins = np.flatnonzero(np.r_[True, (numbers[1:] != numbers[:-1]).any(axis=1)])
            yield found(held, begins)
            held = held.iloc[begins[-1] :]  # its group may go on in the next batch
        if held is not None:
            yield found(held, np.array([0, len(held)]))

    def found(rows: pd.DataFrame, begins: np.ndarray) -> pd.DataFrame:
        nodes, values, ends = rows["node"].to_numpy(), rows[value].tolist(), []
        for begin, end in zip(begins[:-1], begins[1:]):
            if end - begin > 1:
                lowest = _connected(alike(values[begin:end]))
                ends.append(np.stack([nodes[begin:end], nodes[begin:end][lowest]], axis=1)[lowest < np.arange(end - begin)])
        return pd.DataFrame(np.concatenate(ends) if ends else np.zeros((0, 2), np.int64), columns=["a", "b"])

    return sorted_blocks.select(*keys, "node", value).mapInPandas(link, "a long, b long").distinct()


def _plausible(similarity: float) -> Callable[[list[bytes]], np.ndarray]:
    """Whether signatures agree in as many coordinates as all but one in a million pairs so similar do."""
    least = math.floor(COORDINATES * similarity - 4.8 * math.sqrt(COORDINATES * similarity * (1 - similarity)))

    def alike(sketches: list[bytes]) -> np.ndarray:
        rows = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, COORDINATES)
        return np.stack([(row == rows).sum(axis=1) >= least for row in rows])

    return alike


def _similar(percent: int) -> Callable[[list[bytes]], np.ndarray]:
    """Whether sets of shingles have a Jaccard similarity of at least `percent`."""

    def alike(sets: list[bytes]) -> np.ndarray:
        sizes = np.array([len(x) // 8 for x in sets])
        distinct, codes = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
        owner, order = np.repeat(np.arange(len(sets)), sizes), np.argsort(codes, kind="stable")
        owner, codes = owner[order], codes[order]
        common, width = np.zeros((len(sets), len(sets)), np.float32), 8192
        for begin in range(0, len(distinct), width):
            part = slice(*np.searchsorted(codes, [begin, begin + width]))
            present = np.zeros((len(sets), min(width, len(distinct) - begin)), np.float32)
            present[owner[part], codes[part] - begin] = 1
            common += present @ present.T
        return 100 * common >= percent * (sizes[:, None] + sizes - common)

    return alike


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if the Jaccard similarity of their sets of `words`-word shingles is at least
    `percent` hundredths (80 or more). component_id is the smallest doc_id reachable over links; the
    row with that id is kept. Words are lower-cased (A-Z). A text of fewer words is one shingle; one
    without words, or null, is linked with nothing and kept. Rows without doc_id are kept and have no
    component_id. Rows with one doc_id are one document. Other columns are ignored.
    """
    profiles = _profiles(docs.select("doc_id", "text"), words).checkpoint()
    own = F.struct("bands", "sketch")
    classes = (
        profiles.where("doc_id is not null and digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.min_by(own, "doc_id").alias("own"))
        .select("digest", "node", "own.*")
        .checkpoint()
    )
    buckets = _in_blocks(classes.select(F.explode("bands").alias("band"), "node"), "band", SKETCH_BLOCK)
    candidates = _links(buckets.join(classes.select("node", "sketch"), "node"), "band", "sketch", _plausible(percent / 100))
    families = components(candidates)

    @F.arrow_udf("binary")
    def shingle_sets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for part in text_parts(texts, DOCS_AT_ONCE):
            yield pa.array([x.tobytes() for x in shingler.sets(part)], pa.binary())

    members = docs.select(F.col("doc_id").alias("node"), "text").join(families.select("node"), "node")
    sets = members.groupBy("node").agg(F.max("text").alias("text")).select("node", shingle_sets("text").alias("shingles"))
    blocks = _in_blocks(families, "component", SET_BLOCK).join(sets, "node")
    links = _links(blocks, "component", "shingles", _similar(percent))
    linked = components(links.union(profiles.join(classes.select("digest", "node"), "digest").where("doc_id <> node").select("doc_id", "node").distinct()))

    joined = profiles.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
