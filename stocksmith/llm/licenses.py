"""Which licenses texts name or carry, by votes on diagonals.

Rolling hashes of word groups are joined to their places in known phrases and notices. A copy of a notice
puts all its hits on one diagonal (place in the text less place in the notice), and an inserted or missing
word only moves the rest to a neighbouring one. Diagonals without all hits are therefore merged with their
neighbours, and a span counts if enough of the notice's words stand in it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksmith.llm.shingles import PUNCTUATION, Shingler

GROUP_WORDS = 3
DRIFT = 8
CHUNK_BYTES = 1 << 22
NO_NOTICE = -1  # stands for the text itself, so that texts without hits stay

#: Phrases that name a license, with its label.
NAMES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Further names, and notices that appear without a name: the wording that the licenses ask for.
NOTICES = [
    ("agpl", "affero general public license"),
    ("bsd", "bsd license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc", "creative commons attribution"),
    ("cc", "creative commons license"),
    ("cc", "licensed under cc by"),
    ("cc0", "creative commons zero"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl", "lesser general public license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("mpl", "mozilla public license"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]


def _groups(words: np.ndarray, sizes: list[int]) -> np.ndarray:
    """For each word the hashes of the groups of each size that begin with it, 0 where the text ends before."""
    hashes = np.zeros((len(words), len(sizes)), np.uint64)
    for i, size in enumerate(sizes):
        if len(words) >= size:
            hashes[: len(words) - size + 1, i] = Shingler(size).in_order(words)
    return hashes


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]], percent: int = 80) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_words and `spans`, sorted by their place in the text.

    `notices` holds (label, text) of at least two words each. A span holds first_word, last_word (from 0),
    notice (its place in the list), label and share: how much of the longer of notice and span is words of
    the notice in their order. Shares from `percent` hundredths on count; of phrases of up to four words all
    are needed. Words are runs of letters, digits and other characters from U+0080 on, A-Z counting as a-z.
    Null and empty texts have no words and no spans; repeated rows stay. Other columns are ignored.
    """
    split = Shingler(1, PUNCTUATION)
    known = split.words([text for _, text in notices])
    sizes = sorted({min(GROUP_WORDS, len(words)) for words in known})
    places = [(0, NO_NOTICE, 0, 1, 0, "")]
    for number, ((label, _), words) in enumerate(zip(notices, known)):
        size = min(GROUP_WORDS, len(words))
        groups = _groups(words, [size])[: len(words) - size + 1, 0].view(np.int64)
        places += [(group, number, place, size, len(words), label) for place, group in enumerate(groups.tolist())]
    places = docs.sparkSession.createDataFrame(places, "hash long, notice int, place int, size int, length int, label string")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64) // CHUNK_BYTES
            for begin, end in itertools.pairwise([0, *(np.flatnonzero(np.diff(chunk)) + 1), len(chunk)]):
                rows = batch.slice(begin, end - begin)
                words = split.words(rows["text"].to_pylist())
                hashes = [x for own in words for x in (np.zeros(1, np.uint64), _groups(own, sizes).ravel())]
                lengths = np.array([len(own) for own in words], np.int64)
                ends = np.cumsum(np.append(0, lengths * len(sizes) + 1)).astype(np.int32)
                hashes = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*hashes, np.zeros(0, np.uint64)]).view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows["row"], rows["doc_id"], pa.array(lengths), hashes], names=["row", "doc_id", "n_words", "hashes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    grouped = numbered.mapInArrow(hashed, f"row long, doc_id {kind}, n_words long, hashes array<bigint>")
    # the first hash stands for the text, then come those of each word; 0 later on marks the text's end
    each = grouped.select("row", "doc_id", "n_words", F.posexplode("hashes").alias("at", "hash")).where("hash <> 0 or at = 0")
    word = F.floor((F.col("at") - 1) / len(sizes)).cast("long")
    hits = each.join(F.broadcast(places), "hash").withColumn("word", word).repartition("row")

    text, notice = ["row", "doc_id", "n_words"], ["notice", "label", "size", "length"]
    diagonals = hits.groupBy(*text, *notice, (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.min("word").alias("first"), F.max("word").alias("last"), F.collect_list("place").alias("places")
    )
    whole = F.size("places") == F.col("length") - F.col("size") + 1
    in_order = Window.partitionBy("row", "notice", "whole").orderBy("diagonal")
    apart = F.col("whole") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT, F.lit(True))
    merged = diagonals.withColumn("whole", whole).withColumn("apart", apart).withColumn("span", F.sum(F.col("apart").cast("int")).over(in_order))
    spans = merged.groupBy(*text, *notice, "whole", "span").agg(
        F.min("first").alias("first_word"), (F.max("last") + F.col("size") - 1).alias("last_word"), F.flatten(F.collect_list("places")).alias("places")
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda x: F.sequence(x, x + F.col("size") - 1)))))
    share = covered / F.greatest("length", F.col("last_word") - F.col("first_word") + 1)
    found = F.struct("first_word", "last_word", "notice", "label", "share")
    counts = (F.col("notice") != NO_NOTICE) & (100 * F.col("share") >= percent)
    return spans.withColumn("share", share).groupBy(*text).agg(F.sort_array(F.collect_list(F.when(counts, found))).alias("spans")).drop("row")
