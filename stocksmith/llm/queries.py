"""Each corpus operator with its production parameters over a table folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksmith.llm import (
    byte_bpe,
    chat,
    decontamination,
    hard_negatives,
    licenses,
    line_dedup,
    near_dedup,
    phrases,
    pseudonyms,
    quality,
    token_counts,
    toxicity,
    vector_search,
)
from stocksmith.llm.vocabularies import vocabulary_bytes

CONTEXT_TOKENS = 4096
TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def training_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Logged conversations as training texts, without those that others begin with."""
    return chat.render(_table(spark, tables, "conversations"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes every document, decodes the ids again and returns digests of both."""
    ranks = vocabulary_bytes("byte_bpe_50k.tiktoken")
    docs = byte_bpe.decode(byte_bpe.encode(_table(spark, tables, "documents"), ranks), ranks)
    return docs.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = token_counts.count_tokens(_table(spark, tables, "documents"), vocabulary_bytes("piece_bpe_32k.model"))
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _vectors(spark: SparkSession, tables: str) -> DataFrame:
    """(vec_id, vector, label) with vectors in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    # the integers hide infinities and NaN, so these are looked for before
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return _table(spark, tables, "embeddings").where(finite).select("vec_id", steps.alias("vector"), "label")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best inner products, in steps of 1/256, for every fiftieth vector."""
    vectors = _vectors(spark, tables).drop("label")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def hard_negative_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Per fiftieth vector and each of its five best positives, the three hardest negatives.

    Every seventh vector gets the next label, so that classes overlap.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _vectors(spark, tables).withColumn("label", label)
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))


def typical_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest collocations of two to four words per language."""
    return phrases.collocations(_table(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which one stays."""
    return near_dedup.near_duplicates(_table(spark, tables, "documents"), words=3, percent=85)


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    docs = decontamination.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return docs.select("doc_id", F.inline("passages"))


def pseudonymised_documents(spark: SparkSession, tables: str, key: bytes | None = None) -> DataFrame:
    """Documents with pseudonyms for personal data.

    The key comes from the caller or from $PSEUDONYM_KEY. Without one a fresh key is drawn, so that
    pseudonyms link values within this result only.
    """
    key = key or os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    return pseudonyms.pseudonymise(_table(spark, tables, "documents"), key)


def _learning_rows(labels: DataFrame, folds: int, held_out: int) -> DataFrame:
    return labels.where(_fold(folds) != held_out)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a network that never saw a third of the labels."""
    docs = _table(spark, tables, "documents")
    model = toxicity.fit(docs, _learning_rows(_table(spark, tables, "labels"), 3, 1))
    return toxicity.score(docs, model).select(
        "doc_id",
        F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return line_dedup.drop_shared_lines(_table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, by a classifier that never saw a fifth of the labels."""
    docs = _table(spark, tables, "documents")
    model = quality.fit(docs, _learning_rows(_table(spark, tables, "labels"), 5, 0))
    return quality.score(docs, model).select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def license_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that documents name or carry: places of the three main names, and all labels found."""
    docs = licenses.find_licenses(_table(spark, tables, "documents"), licenses.NAMES + licenses.NOTICES)
    docs = docs.withColumn("named", F.filter("spans", lambda x: x["notice"] < len(licenses.NAMES)))

    def labels(spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{spans}.label"))), ",")

    return docs.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"),
        F.array_max("named.first_word").alias("last_word"),
        labels("named").alias("base_labels"),
        labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"),
    )
