"""From raw documents to token ids: the stages of a training corpus, each written before the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksmith.llm import byte_bpe, decontamination, line_dedup, near_dedup, quality
from stocksmith.llm.vocabularies import vocabulary_bytes

GOOD_FROM = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model, into="_quality").where(F.col("_quality") >= GOOD_FROM).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that many sources share, and sets n_chars anew."""
    cleaned = line_dedup.drop_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, whatever the rows' doc_ids.

    Rows are told apart by 64-bit hashes of doc_id and text; of rows that are equal in both, one stays.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc"))
    copies = near_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).where("not kept")
    return rows.dropDuplicates(["row"]).join(copies.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_passages(docs, benchmark).where(F.size("passages") == 0).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds token ids, their number, and whether decoding them gives the text back."""
    ranks = vocabulary_bytes("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn("reversible", same).drop("decoded")


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; results go to a new folder under spark.checkpoint.dir."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
