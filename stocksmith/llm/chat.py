"""Training texts from logged conversations.

Chat logs often hold a conversation once per exchange, each time with all earlier turns. Such
snapshots are prefixes of a longer conversation. A running hash over the turns names every prefix; a
conversation whose whole hash is another one's prefix goes, and of equal conversations one stays.
What remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 256
LAST = (1 << 63) - 1


def _turns(logs: DataFrame) -> DataFrame:
    """One row for each distinct (conversation, turn, role, text); turns without a number come last."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(LAST))
    return logs.where(F.col("conv_id").isNotNull()).select(
        "conv_id", turn.alias("turn"), F.floor(turn / PART_TURNS).alias("part"), "role", "text"
    ).distinct()


def maximal_conversations(logs: DataFrame) -> DataFrame:
    """Ids (`conv_id`) of the conversations that aren't the beginning of another one.

    Of conversations with equal turns the smallest id stays. Running sums go part by part, so that a
    conversation of any length spreads over tasks.
    """
    content = [F.xxhash64(F.lit(seed), F.struct("role"), F.struct("text")).cast("decimal(20,0)") for seed in (1, 2)]
    turns = _turns(logs).groupBy("conv_id", "part", "turn").agg(F.sum(content[0]).alias("a"), F.sum(content[1]).alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    counted = turns.groupBy("conv_id", "part").agg(F.count("*").alias("size")).withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    # snapshots may be numbered otherwise than the whole, so a turn counts by its place
    place = F.col("before") + F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn"))
    placed = turns.join(counted, ["conv_id", "part"]).withColumn("place", place)
    turns = placed.select("conv_id", "part", "turn", *[F.xxhash64("place", x).cast("decimal(38,0)").alias(x) for x in ("a", "b")])
    parts = turns.groupBy("conv_id", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.max("turn").alias("last"))
    parts = parts.select(
        "conv_id",
        "part",
        F.coalesce(F.sum("a").over(earlier), F.lit(0)).alias("before_a"),
        F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("before_b"),
        F.when(F.count("part").over(later) == 0, F.col("last")).alias("last"),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = (
        turns.withColumns({"a": F.sum("a").over(so_far), "b": F.sum("b").over(so_far)})
        .join(parts, ["conv_id", "part"])
        .select(
            "conv_id",
            F.concat_ws(":", F.col("a") + F.col("before_a"), F.col("b") + F.col("before_b")).alias("prefix"),
            F.coalesce(F.col("turn") == F.col("last"), F.lit(False)).alias("whole"),
        )
    )
    hashes = prefixes.groupBy("prefix").agg(
        F.min(F.when(F.col("whole"), F.col("conv_id"))).alias("conv_id"), F.bool_and("whole").alias("maximal")
    )
    return hashes.where("maximal").select("conv_id")


def render(logs: DataFrame, opening: str = "<|im_start|>%s\n", closing: str = "<|im_end|>\n") -> DataFrame:
    """Maximal conversations as text, one row each: conv_id, n_turns, text.

    Turns follow their numbers, then role and text. Repeated rows count
    once; rows without conv_id are left out; a null role reads `unknown` and a null text is empty.
    Other columns of `logs` are ignored.
    """
    turn = F.concat(F.format_string(opening, F.coalesce("role", F.lit("unknown"))), F.coalesce("text", F.lit("")), F.lit(closing))
    turns = _turns(logs).join(maximal_conversations(logs), "conv_id", "left_semi")
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", turn.alias("shown")))).alias("turns"))
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda x: x["shown"]), "").alias("text"),
    )
