"""Word shingles of texts as 64-bit hashes, computed over the texts' bytes at once."""

from __future__ import annotations

import numpy as np

PRIME = np.uint64(0x9E3779B97F4A7C15)
PLACES = np.random.default_rng(1_442_695).integers(0, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)


def _letters(separators: bytes) -> np.ndarray:
    """What each byte counts as inside a word (A-Z as a-z), 0 for separators."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] += np.uint64(32)
    values[list(separators)] = 0
    return values


#: Words are what white space separates.
BLANKS = _letters(b" \t\n\v\f\r")
#: Words are letters and digits, so that punctuation doesn't count.
PUNCTUATION = _letters(bytes(c for c in range(128) if not chr(c).isalnum()))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Shingler:
    """Cuts words of texts into shingles of `size` words."""

    def __init__(self, size: int, letters: np.ndarray = BLANKS):
        self.size, self.letters = size, letters

    def words(self, texts: list[str | None]) -> list[np.ndarray]:
        """The hashes of each text's words, in order."""
        data = [(text or "").encode("utf-8", "surrogatepass") + b"\n" for text in texts]
        letters = self.letters[np.frombuffer(b"".join(data), np.uint8)]
        inside = np.concatenate([[False], letters > 0]).view(np.int8)
        turns = np.flatnonzero(np.diff(inside))  # a text ends with a separator, so begins and ends pair up
        begins, lengths = turns[::2], turns[1::2] - turns[::2]
        letters = letters[letters > 0]
        firsts = np.cumsum(lengths) - lengths
        offset = np.arange(len(letters)) - np.repeat(firsts, lengths)
        weights = PLACES[offset & 4095]
        if len(lengths) and lengths.max() > 4096:
            weights += (offset >> 12).astype(np.uint64) * PRIME
        hashes = mixed(np.add.reduceat(letters * weights, firsts)) if len(firsts) else np.zeros(0, np.uint64)
        return np.split(hashes, np.searchsorted(begins, np.cumsum([len(x) for x in data])[:-1])) if data else []

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's sorted distinct shingles; of a short text all words as one; none without words."""
        return [np.unique(self.in_order(words)) for words in self.words(texts)]

    def in_order(self, words: np.ndarray) -> np.ndarray:
        """A shingle for each place where one begins."""
        size = min(self.size, len(words))
        if not size:
            return words
        joined = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            joined = mixed(joined * PRIME + words[i : len(words) - size + 1 + i])
        return joined
