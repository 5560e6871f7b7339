"""Exact search for the vectors with the highest inner products, by MaxScore.

A dimension is a term, its column of weights the posting list. Per query, each term's share of a score
has an upper bound; terms in order of their bounds are essential until the rest together can't lift a
vector over the lowest score that counts. Essential postings are traversed for all vectors; the other
terms are probed only while a vector can still compete. Shards of vectors are searched on their own,
and their best results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 20_000
QUERY_ROWS = 1_000
FIRST = 1_024
PROBES = 8


class Shard:
    """Posting lists of up to some 20,000 vectors, ordered by id."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.postings = ids, np.ascontiguousarray(weights.T)
        self.highest, self.lowest = self.postings.max(axis=1), self.postings.min(axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own, ties to the smaller id."""
        terms = min(len(query), len(self.postings))  # a dimension that one side lacks adds nothing
        query = query[:terms]
        bounds = np.maximum(query * self.highest[:terms], query * self.lowest[:terms])
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)

        other = self.ids != query_id
        first = query @ self.postings[:terms, :FIRST]
        first = first[other[:FIRST]]
        least = np.partition(first, -k)[-k] if len(first) >= k else -np.inf
        essential = int(np.argmax(rest <= max(least, 0) / 2)) if least > 0 else terms
        alive = np.flatnonzero(other)
        scores = (query[order[:essential]] @ self.postings[order[:essential]])[alive]
        while essential < terms:
            competitive = scores + rest[essential] >= least
            alive, scores = alive[competitive], scores[competitive]
            probed = order[essential : essential + PROBES]
            scores = scores + query[probed] @ self.postings[np.ix_(probed, alive)]
            essential += len(probed)
        best = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive[best]], scores[best]


def _packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors in groups of about `rows`: (name, ids, weights), the last two as binary arrays."""
    groups = max(1, -(-vectors.count() // rows))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        width = group["vector"].map(len).max()
        weights = np.stack([np.pad(x, (0, width - len(x))) for x in group["vector"]]).astype("<f8")
        return pd.DataFrame({name: group[name].iloc[:1], "ids": [group["vec_id"].to_numpy("<i8").tobytes()], "weights": [weights.tobytes()]})

    numbered = vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
    return numbered.groupBy(name).applyInPandas(pack, f"{name} long, ids binary, weights binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner products per query: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and `vector` (array of integral doubles). A query isn't compared with the
    vector of its own id; ties go to the smaller vec_id; where there are fewer vectors, all are
    returned. Scores are exact below 2^53. Rows with a null id, or a vector that is null, empty or
    holds null or non-finite numbers, take no part. Of rows with one id the greatest vector counts.
    """

    def usable(rows: DataFrame) -> DataFrame:
        whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & whole).groupBy("vec_id").agg(F.max("vector").alias("vector"))

    def matrix(row) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(row.ids, "<i8")
        return ids, np.frombuffer(row.weights, "<f8").reshape(len(ids), -1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, shard = None, None
        for batch in batches:
            for row in batch.itertuples():
                if row.shard != number:
                    number, shard = row.shard, Shard(*matrix(row))
                rows = []
                for query_id, query in zip(*matrix(row._replace(ids=row.query_ids, weights=row.query_weights))):
                    ids, scores = shard.search(query_id, query, k)
                    rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype(np.int64)}))
                yield pd.concat(rows)

    shards = _packed(usable(vectors), SHARD_ROWS, "shard")
    asked = _packed(usable(queries), QUERY_ROWS, "block").select(
        F.col("ids").alias("query_ids"), F.col("weights").alias("query_weights")
    )
    count = max(1, -(-usable(vectors).count() // SHARD_ROWS))
    asked = asked.withColumn("shard", F.explode(F.expr(f"sequence(0L, {count - 1}L)")))
    found = shards.join(asked, "shard").mapInPandas(search, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
