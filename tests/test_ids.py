"""Dense ordered ids are assigned in parallel without gaps or repeats."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stocksmith.operators.ids import next_id_base, number_in_order


def test_numbering_matches_sorted_order(spark):
    rng = random.Random(7)
    seqs = rng.sample(range(-10**12, 10**12), 5000)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(13)
    got = {r.seq: r.k for r in number_in_order(df).collect()}
    want = {s: i + 1 for i, s in enumerate(sorted(seqs))}
    assert got == want


def test_numbering_of_empty_input(spark):
    df = spark.createDataFrame([], "seq long")
    assert number_in_order(df).count() == 0


def test_next_id_base(spark):
    assert next_id_base(spark.createDataFrame([(None,), (4,)], "id long"), "id") == 4
    assert next_id_base(spark.createDataFrame([(None,)], "id long"), "id") == 0
    assert next_id_base(spark.createDataFrame([], "id long").where(F.lit(True)), "id") == 0


def test_rank_within_matches_window_rank_with_a_hot_group(spark):
    from pyspark.sql import Window

    from stocksmith.operators.ids import rank_within

    rng = random.Random(11)
    rows = [("hot", rng.randint(0, 300) / 4) for _ in range(3000)]
    rows += [(g, float(rng.randint(0, 20))) for g in ("a", "b", None) for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, v double").withColumn("id", F.monotonically_increasing_id())
    df = df.checkpoint(eager=True)
    got = {r.id: r.rank for r in rank_within(df, "g", "v").collect()}
    want = {
        r.id: r.rank
        for r in df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc()))).collect()
    }
    assert got == want
