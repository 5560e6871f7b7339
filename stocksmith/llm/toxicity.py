"""Toxicity of whole texts from a bidirectional gated recurrent network with attention pooling.

Each word enters as the mean of a vector of its own and vectors of its character n-grams. Two gated
recurrent layers read a window of words in both directions, attention pools their states, and a
logistic output scores the window. Windows overlap by half and cover the whole text; a text scores as
its worst window. In training a document counts as toxic if any of its windows is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.llm.samples import labelled_sample
from stocksmith.llm.words import WordTable, joined_words, subword_buckets

BUCKETS = 1 << 15
INPUTS = 12
STATES = 8
WINDOW = 32
DOCS_AT_ONCE = 256
WINDOWS_AT_ONCE = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _weights(seed: int) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)

    def draw(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    return {
        "embedding": draw(BUCKETS, INPUTS, scale=0.3),
        "input": draw(INPUTS, 6 * STATES, scale=0.3),
        "bias": np.zeros(6 * STATES, np.float32),
        "forward": draw(STATES, 3 * STATES, scale=0.3),
        "backward": draw(STATES, 3 * STATES, scale=0.3),
        "attention": draw(2 * STATES, scale=0.3),
        "output": draw(2 * STATES, scale=0.3),
        "offset": np.full(1, -2, np.float32),
    }


@dataclass(frozen=True)
class ToxicityModel:
    """The network's weights by name (under 2 MB)."""

    weights: dict[str, np.ndarray] = field(default_factory=lambda: _weights(0))


def _read(gates: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each word; gates: (time, window, 3 x STATES), the words' part of the gates' inputs."""
    states = np.zeros((len(gates) + 1, gates.shape[1], STATES), np.float32)
    for t, own in enumerate(gates):
        state = states[t]
        past = state @ recurrent
        both = _sigmoid(own[:, : 2 * STATES] + past[:, : 2 * STATES])
        hold, reset = both[:, :STATES], both[:, STATES:]
        new = np.tanh(own[:, 2 * STATES :] + reset * past[:, 2 * STATES :])
        states[t + 1] = new + hold * (state - new)
        if keep is not None:
            keep.append((hold, reset, new, past[:, 2 * STATES :]))
    return states


def _unread(slopes: np.ndarray, states: np.ndarray, keep: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the words' part and of the recurrent weights, from those of the states."""
    own, weights, carried = np.zeros((*slopes.shape[:2], 3 * STATES), np.float32), np.zeros_like(recurrent), 0
    for t in range(len(slopes) - 1, -1, -1):
        hold, reset, new, past = keep[t]
        down = slopes[t] + carried
        at_new = down * (1 - hold) * (1 - new**2)
        at_hold = down * (states[t] - new) * hold * (1 - hold)
        at_reset = at_new * past * reset * (1 - reset)
        own[t] = np.concatenate([at_hold, at_reset, at_new], axis=1)
        through = np.concatenate([at_hold, at_reset, at_new * reset], axis=1)
        weights += states[t].T @ through
        carried = down * hold + through @ recurrent.T
    return own, weights


def _pool(weights: dict[str, np.ndarray], states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of each window, its attention and its pooled state; real: which places hold a word."""
    attention = np.exp(np.where(real, np.clip(states @ weights["attention"], -30, 30), -np.inf))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", attention, states)
    return pooled @ weights["output"] + weights["offset"], attention, pooled


def _windows(lengths: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the words in each window (time, window), which of them are real, and windows a text."""
    counts = np.maximum(1, -(-(lengths - WINDOW) // step) + 1)
    text = np.repeat(np.arange(len(lengths)), counts)
    begins = np.cumsum(lengths) - lengths
    first = begins[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
    places = first + np.arange(WINDOW)[:, None]
    real = places < (begins + lengths)[text]
    return np.where(real, places, 0), real, counts


def train(texts: list[str], labels: list[int], epochs: int = 6, rate: float = 0.01, seed: int = 5) -> ToxicityModel:
    """Fits the network to texts with labels 0 or 1, by back-propagation through time and Adam."""
    weights, random = _weights(seed), np.random.default_rng(seed)
    moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in weights.items()}
    kept = [i for i, text in enumerate(texts) if text.split()]
    step = 0
    for _ in range(epochs):
        order = random.permutation(kept)
        for begin in range(0, len(order), 64):
            batch = order[begin : begin + 64]
            step += 1
            slopes = _slopes(weights, [texts[i] for i in batch], np.array([labels[i] for i in batch]))
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel(weights)


def _slopes(weights: dict[str, np.ndarray], texts: list[str], labels: np.ndarray) -> dict[str, np.ndarray]:
    words, lengths = joined_words([text.lower() for text in texts])
    distinct, codes = np.unique(np.array(words, dtype=object), return_inverse=True)
    buckets, owner = subword_buckets(list(distinct), BUCKETS)
    shares = (1 / np.bincount(owner)).astype(np.float32)
    vectors = np.add.reduceat(weights["embedding"][buckets], np.flatnonzero(np.diff(owner, prepend=-1))) * shares[:, None]
    places, real, counts = _windows(lengths, WINDOW)
    gates = (vectors @ weights["input"] + weights["bias"])[codes[places]]
    kept: tuple[list, list] = ([], [])
    ahead = _read(gates[:, :, : 3 * STATES], weights["forward"], kept[0])
    back = _read(gates[::-1, :, 3 * STATES :], weights["backward"], kept[1])
    states = np.concatenate([ahead[1:], back[:0:-1]], axis=2)
    odds, attention, pooled = _pool(weights, states, real)

    # a text is clean if all its windows are: its log likelihood of that is minus the sum of softplus
    firsts = np.cumsum(counts) - counts
    clean = np.exp(-np.maximum(np.add.reduceat(np.logaddexp(0, odds), firsts), 1e-4))
    pull = np.where(labels == 1, -clean / (1 - clean), 1.0)
    at_odds = (np.repeat(pull, counts) * _sigmoid(odds) / len(texts)).astype(np.float32)

    at_pooled = at_odds[:, None] * weights["output"]
    at_attention = np.einsum("tnh,nh->tn", states, at_pooled)
    at_score = attention * (at_attention - (attention * at_attention).sum(axis=0))
    at_states = attention[:, :, None] * at_pooled + at_score[:, :, None] * weights["attention"]
    own_ahead, forward = _unread(at_states[:, :, :STATES], ahead, kept[0], weights["forward"])
    own_back, backward = _unread(at_states[::-1, :, STATES:], back, kept[1], weights["backward"])
    at_gates = np.concatenate([own_ahead, own_back[::-1]], axis=2)[real]
    used = codes[places][real]
    by_word = np.stack([np.bincount(used, at_gates[:, i], len(distinct)) for i in range(6 * STATES)], axis=1).astype(np.float32)
    at_vectors = (by_word @ weights["input"].T * shares[:, None])[owner]
    return {
        "embedding": np.stack([np.bincount(buckets, at_vectors[:, i], BUCKETS) for i in range(INPUTS)], axis=1).astype(np.float32),
        "input": vectors.T @ by_word,
        "bias": at_gates.sum(axis=0),
        "forward": forward,
        "backward": backward,
        "attention": np.einsum("tn,tnh->h", at_score, states),
        "output": at_odds @ pooled,
        "offset": at_odds.sum(keepdims=True),
    }


class ToxicityScorer:
    """Scores texts with a fitted network; a word's part of the gates is computed once per distinct word."""

    def __init__(self, model: ToxicityModel):
        self.weights = model.weights
        self.table = WordTable(self._gates)

    def _gates(self, words: list[str]) -> np.ndarray:
        buckets, owner = subword_buckets(words, BUCKETS)
        total = np.add.reduceat(self.weights["embedding"][buckets], np.flatnonzero(np.diff(owner, prepend=-1)))
        return total / np.bincount(owner)[:, None].astype(np.float32) @ self.weights["input"] + self.weights["bias"]

    def score(self, texts: list[str]) -> np.ndarray:
        words, lengths = joined_words([text.lower() for text in texts])
        scores, filled = np.zeros(len(texts)), np.flatnonzero(lengths)
        if not len(filled):
            return scores
        codes = self.table.codes(words)
        places, real, counts = _windows(lengths[filled], WINDOW // 2)
        odds = []
        for i in range(0, places.shape[1], WINDOWS_AT_ONCE):
            part = slice(i, i + WINDOWS_AT_ONCE)
            gates = self.table.rows[codes[places[:, part]]]
            ahead = _read(gates[:, :, : 3 * STATES], self.weights["forward"])
            back = _read(gates[::-1, :, 3 * STATES :], self.weights["backward"])
            odds.append(_pool(self.weights, np.concatenate([ahead[1:], back[:0:-1]], axis=2), real[:, part])[0])
        scores[filled] = _sigmoid(np.maximum.reduceat(np.concatenate(odds), np.cumsum(counts) - counts))
        return scores


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 2400, max_chars: int = 10_000) -> ToxicityModel:
    """Learns from at most `sample_rows` labelled documents of up to `max_chars` characters each.

    Without any labelled document the scores say nothing.
    """
    sample = labelled_sample(docs, labels, label, sample_rows, max_chars)
    return train(sample["text"].tolist(), sample["label"].tolist()) if len(sample) else ToxicityModel()


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Adds `into` (double): how likely the text is toxic. Null and empty texts get 0.

    A column that already has this name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # under 2 MB whatever the corpus

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ToxicityScorer(shared.value)
        for batch in texts:
            parts = [scorer.score(batch.iloc[i : i + DOCS_AT_ONCE].tolist()) for i in range(0, len(batch), DOCS_AT_ONCE)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(into, scores(F.coalesce(F.col(text), F.lit(""))))
