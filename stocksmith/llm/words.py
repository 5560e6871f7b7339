"""Words as numbers: hashed subword features, and tables that describe each distinct word once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

PRIME = np.uint64(1_099_511_628_211)
MIX = np.uint64(0x9E3779B97F4A7C15)


def subword_buckets(words: list[str], buckets: int, sizes: tuple[int, ...] = (3, 4, 5)) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word and of its byte n-grams, begin and end marked: (bucket, word's position), by word."""
    marked = [b"<" + word.encode("utf-8", "replace") + b">" for word in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(marked)), lengths)
    offset = np.arange(len(data)) - begins[owner]
    powers = np.cumprod(np.full(int(lengths.max(initial=1)), PRIME, np.uint64))
    hashes, owners = [np.add.reduceat(data * powers[offset], begins)], [np.arange(len(marked))]
    for size in sizes:
        if len(data) >= size:
            rolled = np.zeros(len(data) - size + 1, np.uint64)
            for i in range(size):
                rolled = rolled * PRIME + data[i : len(data) - size + 1 + i]
            inside = offset[: len(rolled)] + size <= lengths[owner[: len(rolled)]]
            hashes.append(rolled[inside] + np.uint64(size))
            owners.append(owner[: len(rolled)][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    mixed = np.concatenate(hashes)[order] * MIX
    return ((mixed >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64), owners[order]


class WordTable(dict):
    """A row of numbers for each distinct word, made by `describe` when the word first comes."""

    def __init__(self, describe: Callable[[list[str]], np.ndarray], limit: int = 150_000):
        self.describe, self.limit = describe, limit
        self.fresh: list[str] = []
        self.rows: np.ndarray | None = None

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        self.fresh.append(word)
        return code

    def codes(self, words: list[str]) -> np.ndarray:
        """Row numbers in `rows` for the words; they hold until the next call."""
        if len(self) > self.limit:
            self.clear()
            self.rows = None
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.fresh:
            rows = self.describe(self.fresh)
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
            self.fresh = []
        return codes


def joined_words(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The texts' words one after the other, and the number of words of each text."""
    split = [text.split() for text in texts]
    return [word for words in split for word in words], np.fromiter(map(len, split), np.int64, len(split))
