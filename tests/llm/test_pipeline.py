"""The corpus pipeline on the small tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    result = corpus_pipeline.run(spark, tables)
    kept = result.select("doc_id", "reversible", "n_tokens").collect()
    total = spark.read.parquet(f"{tables}/documents.parquet").count()
    assert 0.5 * total < len(kept) < total and all(r.reversible for r in kept)


def test_copies_go_whatever_their_ids(spark):
    one, two, three = ("one text of six words here", "two texts can have one id", "three rows of this have none")
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, one), (None, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text or "" for r in kept) == ["", one, three, two]
