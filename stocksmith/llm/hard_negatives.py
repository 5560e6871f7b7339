"""Hard negatives for contrastive training, found by coordinate pruning.

Vectors are kept in shards, each shard in buckets of similar length, and each bucket has a sorted list of
values per coordinate. What an anchor's score has to reach bounds its angle to a vector, and so the values
that the vector can have in the anchor's largest coordinates. Only vectors inside all these ranges are
scored. A shard's buckets are searched from the longest vectors on, so that the bar rises early.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BUCKET_ROWS = 4_096
ANCHOR_ROWS = 512
FOCUS = 3
SLACK = 1e-9  # rounding of angles must not lose a vector
PACKED = "vec_ids binary, labels binary, vectors binary, positives array<array<bigint>>"


class Anchors:
    """A block of anchors with their largest coordinates."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        self.focus = np.argsort(-np.abs(vectors), axis=1, kind="stable")[:, :FOCUS]
        largest = np.take_along_axis(vectors, self.focus, axis=1) / np.where(self.lengths > 0, self.lengths, 1)[:, None]
        self.angles = np.arccos(np.clip(largest, -1, 1))


class Bucket:
    """Vectors of similar length, with a sorted list of directions for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0).T
        self.values = np.take_along_axis(directions.T, self.order, axis=1)

    def scores(self, anchors: Anchors, bars: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(anchor, rows, scores) for all rows whose score with the anchor can reach the anchor's bar."""
        reach = anchors.lengths * self.longest
        # shorter vectors come closer to 0, so a bar of 0 or less rules no direction out
        widest = np.where((bars > 0) & (reach > 0), np.arccos(np.clip(bars / np.where(reach > 0, reach, 1), -1, 1)), np.pi)[:, None] + SLACK
        lowest = np.cos(np.minimum(anchors.angles + widest, np.pi)) - SLACK
        highest = np.cos(np.maximum(anchors.angles - widest, 0)) + SLACK
        begins, ends = np.zeros(lowest.shape, np.int64), np.zeros(lowest.shape, np.int64)
        for coordinate in np.unique(anchors.focus):
            where = anchors.focus == coordinate
            begins[where] = np.searchsorted(self.values[coordinate], lowest[where], "left")
            ends[where] = np.searchsorted(self.values[coordinate], highest[where], "right")
        able = bars <= reach * (1 + SLACK)
        ruled_out = (ends - begins).min(axis=1) < len(self.ids) / 4
        for i in np.flatnonzero(able & ruled_out):
            inside = [self.order[f, begin:end] for f, begin, end in zip(anchors.focus[i], begins[i], ends[i])]
            rows = np.flatnonzero(np.bincount(np.concatenate(inside), minlength=len(self.ids)) == len(inside))
            yield i, rows, self.vectors[rows] @ anchors.vectors[i]
        together = np.flatnonzero(able & ~ruled_out)  # ranges that leave most rows: one product for all anchors
        for i, scores in zip(together, anchors.vectors[together] @ self.vectors.T):
            rows = np.flatnonzero(scores >= bars[i])
            yield i, rows, scores[rows]


class Shard:
    """Some thousand vectors, in buckets from the longest to the shortest."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        parts = [order[i : i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS)]
        self.buckets = [Bucket(ids[x], labels[x], vectors[x], lengths[x]) for x in parts]

    def best(self, anchors: Anchors, same: bool, bands: list[np.ndarray], k: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """Per anchor and band (lowest, highest score) the k best (ids, scores) of the same, or of all other labels."""
        found = [[(np.zeros(0, np.int64), np.zeros(0))] * len(own) for own in bands]
        bars = [own[:, 0].copy() for own in bands]
        for bucket in self.buckets:
            for i, rows, scores in bucket.scores(anchors, np.array([own.min(initial=np.inf) for own in bars])):
                fits = ((bucket.labels[rows] == anchors.labels[i]) == same) & (bucket.ids[rows] != anchors.ids[i])
                ids, scores = bucket.ids[rows[fits]], scores[fits]
                for j, (_, highest) in enumerate(bands[i]):
                    take = (scores >= bars[i][j]) & (scores <= highest)
                    if take.any():
                        near, own = np.append(found[i][j][0], ids[take]), np.append(found[i][j][1], scores[take])
                        order = np.lexsort((near, -own))[:k]
                        found[i][j] = near[order], own[order]
                        if len(order) == k:
                            bars[i][j] = own[order[-1]]
        return found


def _packed(rows: DataFrame, size: int, number: str) -> DataFrame:
    """Rows in groups of about `size`, numbered from 0, their columns as binary arrays."""
    groups = max(1, -(-rows.count() // size))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        ids, labels = ([group[x].to_numpy("<i8").tobytes()] for x in ("vec_id", "label"))
        vectors = [np.stack(group["vector"].to_list()).astype("<f8").tobytes()]
        return pd.DataFrame({number: group[number].iloc[:1], "vec_ids": ids, "labels": labels, "vectors": vectors, "positives": [group["positives"].to_list()]})

    numbered = rows.withColumn(number, F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
    return numbered.groupBy(number).applyInPandas(pack, f"{number} long, {PACKED}")


def _searched(shards: DataFrame, anchors: DataFrame, search: Callable[[Shard, Anchors, list], pd.DataFrame], schema: str) -> DataFrame:
    """Runs `search` for each shard with each block of anchors; a shard's row comes before its blocks."""
    last = shards.agg(F.coalesce(F.max("shard"), F.lit(-1))).first()[0]
    blocks = _packed(anchors, ANCHOR_ROWS, "block").withColumn("shard", F.explode(F.array(*map(F.lit, range(last + 1))).cast("array<bigint>")))
    rows = shards.withColumn("block", F.lit(-1)).unionByName(blocks).repartition("shard").sortWithinPartitions("shard", "block")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shard = None
        for batch in batches:
            for row in batch.itertuples():
                ids, labels = np.frombuffer(row.vec_ids, "<i8"), np.frombuffer(row.labels, "<i8")
                vectors = np.frombuffer(row.vectors, "<f8").reshape(len(ids), -1)
                if row.block < 0:
                    number, shard = row.shard, Shard(ids, labels, vectors)
                elif row.shard == number:
                    yield search(shard, Anchors(ids, labels, vectors), [np.array([*x], np.int64).reshape(-1, 2) for x in row.positives])

    return rows.mapInPandas(run, schema)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """Vectors of other labels that score almost as high as an anchor's positives.

    Both tables hold vec_id, label and `vector` (array of integral doubles). An anchor's positives are the
    `positives` rows of its label with the highest inner products, itself left out. For each positive the
    `negatives` rows of other labels come back that score highest between `lowest` and `highest` % of the
    positive's score: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    Ties go to the smaller vec_id; where there are fewer, all are returned. Scores are exact below 2^53.
    Rows with a null id or label, or a vector that is null, empty or holds null or non-finite numbers, take
    no part. Shorter vectors are filled up with zeros. Of rows with one id the greatest (vector, label) counts.
    Other columns are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & whole)
        rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("vector").cast("array<double>").alias("vector"), F.col("label").cast("long").alias("label")).alias("row"))
        return rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")

    def scored(found: list, ids: list[int], names: tuple[str, str, str]) -> pd.DataFrame:
        lengths = [len(near) for near, _ in found]
        columns = np.repeat(np.array(ids, np.int64), lengths), *(np.concatenate([np.zeros(0), *x]).astype(np.int64) for x in ([near for near, _ in found], [own for _, own in found]))
        return pd.DataFrame(dict(zip(names, columns)))

    def same_label(shard: Shard, block: Anchors, _: list) -> pd.DataFrame:
        found = shard.best(block, True, [np.array([[-np.inf, np.inf]])] * len(block.ids), positives)
        return scored([own for own, in found], block.ids.tolist(), ("anchor_id", "positive_id", "positive_score"))

    def other_labels(shard: Shard, block: Anchors, chosen: list[np.ndarray]) -> pd.DataFrame:
        bands = [np.stack([-(-lowest * own[:, 1] // 100), highest * own[:, 1] // 100], axis=1).astype(float) for own in chosen]
        found = [own for each in shard.best(block, False, bands, negatives) for own in each]
        pairs = np.concatenate([np.column_stack([np.full(len(own), anchor), own]) for anchor, own in zip(block.ids, chosen)])
        rows = scored(found, range(len(pairs)), ("pair", "negative_id", "negative_score"))
        for i, name in enumerate(("anchor_id", "positive_id", "positive_score")):
            rows[name] = pairs[rows["pair"], i]
        return rows.drop(columns="pair")

    known, asked = usable(vectors), usable(anchors)
    width = known.unionByName(asked).agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    nothing = F.array().cast("array<bigint>")
    known, asked = (rows.withColumns({"vector": filled, "positives": nothing}) for rows in (known, asked))
    shards = _packed(known, SHARD_ROWS, "shard").checkpoint()

    near = _searched(shards, asked, same_label, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    near = near.groupBy("anchor_id").agg(F.flatten(F.collect_list(F.array("positive_id", "positive_score"))).alias("positives"))
    chosen = asked.drop("positives").join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id").checkpoint()

    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    far = _searched(shards, chosen, other_labels, ", ".join(f"{name} long" for name in ["negative_id", "negative_score", "anchor_id", "positive_id", "positive_score"]))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select(*names[:2], "rank", *names[2:])
