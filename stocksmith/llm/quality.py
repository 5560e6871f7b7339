"""Text quality from supervised subword embeddings.

A document is the mean of the learned vectors of its words and their character n-grams, all found by
hashing, followed by a softmax layer over the two labels. Stochastic gradient descent fits vectors
and layer together on a bounded sample. As everything before the softmax is linear, scoring needs one
number per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.llm.batches import text_parts
from stocksmith.llm.samples import labelled_sample
from stocksmith.llm.words import WordTable, joined_words, subword_buckets

BUCKETS = 1 << 17
DIMENSIONS = 10
DOCS_AT_ONCE = 512
WORDS_AT_ONCE = 4096
REPEATED = "\x00again"  # stands for a word that equals the one before it


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the log odds of label 1, before the mean over a document."""

    weights: np.ndarray


def _document_words(texts: list[str]) -> tuple[list[str], np.ndarray]:
    words, lengths = joined_words(texts)
    return [REPEATED if word == before else word for word, before in zip(words, [""] + words)], lengths


def train(texts: list[str], labels: list[int], epochs: int = 5, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fits vectors and softmax layer on texts with labels 0 or 1."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.1, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = random.uniform(-0.1, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bags = []
    for text in texts:
        words, _ = _document_words([text])
        distinct, counts = np.unique(np.array(words, dtype=object), return_counts=True) if words else ([], [])
        if len(distinct):
            buckets, owner = subword_buckets(list(distinct), BUCKETS)
            bucket, place = np.unique(buckets, return_inverse=True)
            share = np.bincount(place, counts[owner]).astype(np.float32)
            bags.append((bucket.astype(np.int32), share / share.sum()))
        else:
            bags.append(None)
    steps = epochs * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = random.permutation(len(bags))
        i = order[step % len(bags)]
        if bags[i] is None:
            continue
        bucket, share = bags[i]
        mean = share @ vectors[bucket]
        odds = np.exp(mean @ layer - (mean @ layer).max())
        error = odds / odds.sum()
        error[labels[i]] -= 1
        slope = rate * (1 - step / steps)
        down = layer @ error
        layer -= slope * np.outer(mean, error)
        # a document's features share its step, so each gets more than its part of the mean
        vectors[bucket] -= slope * np.outer(share * min(len(share), 100), down)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]))


class QualityScorer:
    """Scores texts with a fitted model."""

    def __init__(self, model: QualityModel):
        self.table = WordTable(lambda words: _word_sums(words, model.weights))

    def score(self, texts: list[str]) -> np.ndarray:
        words, lengths = _document_words(texts)
        filled = np.flatnonzero(lengths)
        scores = np.zeros(len(texts))
        if len(filled):
            codes = self.table.codes(words)
            begins = (np.cumsum(lengths) - lengths)[filled]
            total = np.add.reduceat(self.table.rows[codes], begins)
            scores[filled] = 1 / (1 + np.exp(-total[:, 0] / total[:, 1]))
        return scores


def _word_sums(words: list[str], weights: np.ndarray) -> np.ndarray:
    """For each word the sum of its features' weights, and their number."""
    sums = np.zeros((len(words), 2))
    for i in range(0, len(words), WORDS_AT_ONCE):
        part = words[i : i + WORDS_AT_ONCE]
        buckets, owner = subword_buckets(part, len(weights))
        sums[i : i + len(part), 0] = np.bincount(owner, weights[buckets], len(part))
        sums[i : i + len(part), 1] = np.bincount(owner, minlength=len(part))
    return sums


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 3000, max_chars: int = 20_000) -> QualityModel:
    """Learns from at most `sample_rows` labelled documents of up to `max_chars` characters each.

    Without any labelled document all texts score alike (0.5).
    """
    sample = labelled_sample(docs, labels, label, sample_rows, max_chars)
    return train(sample["text"].tolist(), sample["label"].tolist()) if len(sample) else QualityModel(np.zeros(BUCKETS))


def score(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Adds `into` (double): how likely label 1 is, from the whole text. Null and empty texts get 0.

    A column that already has this name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB whatever the corpus

    @F.arrow_udf("double")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = QualityScorer(shared.value)
        for part in text_parts(texts, DOCS_AT_ONCE):
            yield pa.array(scorer.score(part))

    return docs.withColumn(into, scores(F.coalesce(F.col(text), F.lit(""))))
