"""Finds passages of benchmark items in documents.

Windows of half an item's size slide over the texts. The SimHash fingerprint of a window is looked up
among those of the items' first and last words: cut into four blocks, any two fingerprints that differ
in up to eleven bits have a block that differs in two at most, so the index misses none within that
radius. Only windows made of enough shingles that some item has are looked up.

Then the item is compared with item-sized stretches at every place of the text, all at once, by their
shingles and how often they occur. Stretches may reach past either end of the text, where it begins or
ends amid an item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.llm.batches import text_parts
from stocksmith.llm.shingles import PUNCTUATION, Shingler

BLOCKS, BLOCK_RADIUS = 4, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
NEARBY = np.flatnonzero(np.bitwise_count(np.arange(1 << 16)) <= BLOCK_RADIUS)  # differences that a block may have
WORDS_AT_ONCE = 1 << 18
#: Thai to Burmese, Khmer, kana and Chinese characters: scripts without blanks between words.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
ITEMS_AT_ONCE = 10_000
DOCS_AT_ONCE = 256
PASSAGES = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]))


def fingerprints(windows: np.ndarray) -> np.ndarray:
    """64-bit SimHash of each row of word hashes."""
    bits = np.unpackbits(np.ascontiguousarray(windows)[:, :, None].view(np.uint8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > windows.shape[1], axis=1).view(np.uint64)[:, 0]


class FingerprintIndex:
    """Fingerprints of one window size, found by any that differs in up to `RADIUS` bits."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.prints, self.items, self.blocks = fingerprints(windows), items, []
        for block in self.prints[:, None].view(np.uint16).T:
            values = (block[:, None] ^ NEARBY).ravel()
            order = np.argsort(values, kind="stable")
            self.blocks.append((np.searchsorted(values[order], np.arange((1 << 16) + 1)), (order // len(NEARBY)).astype(np.int32)))

    def near(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of `windows`, item) for each fingerprint within the radius."""
        own, rows, items = fingerprints(windows), [], []
        for (begins, places), block in zip(self.blocks, own[:, None].view(np.uint16).astype(np.int64).T):
            sizes = begins[block + 1] - begins[block]
            row = np.repeat(np.arange(len(own)), sizes)
            place = places[np.arange(len(row)) + np.repeat(begins[block] - (np.cumsum(sizes) - sizes), sizes)]
            close = np.bitwise_count(own[row] ^ self.prints[place]) <= RADIUS
            rows.append(row[close])
            items.append(self.items[place[close]])
        return np.concatenate(rows), np.concatenate(items)


def _window_size(words: int, shingle: int) -> int:
    """Half an item's words, rounded down to 6, 8, 12, 16, ..., so that few sizes serve all items."""
    half = max(words // 2, 1)
    power = 1 << (half.bit_length() - 1)
    return max(power + power // 2 * (half >= power + power // 2), min(words, shingle + 1))


class PassageFinder:
    """Benchmark items, indexed to be looked up in texts."""

    def __init__(self, ids: list[int], texts: list[str | None], words: int, similarity: float, min_words: int = 3):
        self.similarity = similarity
        self.shingler = Shingler(words, PUNCTUATION)
        every = [(i, x) for i, x in zip(ids, self._words(texts)) if len(x) >= min_words]
        self.short: dict[int, dict[int, list[int]]] = {}  # number of words -> the only shingle -> items
        for i, x in every:
            if len(x) < words:
                self.short.setdefault(len(x), {}).setdefault(int(self.shingler.in_order(x)[0]), []).append(i)
        items = [(i, x) for i, x in every if len(x) >= words]
        self.ids, shingles = [i for i, _ in items], [self.shingler.in_order(x) for _, x in items]
        self.sizes = np.array([len(x) for x in shingles], np.int64)
        if not items:
            return
        self.known, codes = np.unique(np.concatenate(shingles), return_inverse=True)
        # code, first place, count and last place of each item's distinct shingles
        in_order = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.parts = [(*np.unique(x, return_index=True, return_counts=True), len(x) - 1 - np.unique(x[::-1], return_index=True)[1]) for x in in_order]
        by_size: dict[int, list[int]] = {}
        for i, (_, x) in enumerate(items):
            by_size.setdefault(_window_size(len(x), words), []).append(i)
        self.indexes = {}
        for size, own in by_size.items():
            ends = np.stack([part for i in own for part in (items[i][1][:size], items[i][1][-size:])])
            # a stretch that is similar enough lacks no more than this share of the item's shingles
            lacking = int(self.sizes[own].max() * (1 - similarity) / (1 + similarity) + 1e-6)
            self.indexes[size] = max(size - words + 1 - lacking, 1), FingerprintIndex(ends, np.repeat(own, 2))

    def _words(self, texts: list[str | None]) -> list[np.ndarray]:
        return self.shingler.words([text and (text if text.isascii() else UNSPACED.sub(r" \1 ", text)).lower() for text in texts])

    def find(self, texts: list[str | None]) -> list[dict[int, tuple[float, int]]]:
        """For each text the items it holds: item id -> (similarity, first word's position)."""
        split = self._words(texts)
        words, size = np.concatenate(split) if split else np.zeros(0, np.uint64), self.shingler.size
        found: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
        lengths = np.array([len(x) for x in split], np.int64)
        owner, begins = np.repeat(np.arange(len(split)), lengths), np.cumsum(lengths) - lengths
        for length, items in self.short.items():
            whole = Shingler(length).in_order(words) if len(words) >= length else words[:0]
            for place in np.flatnonzero(np.isin(whole, np.array(list(items), np.uint64)))[::-1]:
                if owner[place] == owner[place + length - 1]:
                    found[owner[place]] |= {i: (1.0, int(place - begins[owner[place]])) for i in items[int(whole[place])]}
        if len(words) < size or not self.ids:
            return found
        shingles = self.shingler.in_order(words)
        codes = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        known = (owner[size - 1 :] == owner[: len(shingles)]) & (self.known[codes] == shingles)
        places = np.flatnonzero(known)
        for text, item in self._candidates(words, owner, known):
            own = places[slice(*np.searchsorted(places, [begins[text], begins[text] + lengths[text]]))]
            score, first = self._best_place(item, codes[own], own - begins[text], int(lengths[text]) - size + 1)
            if score >= self.similarity and score > found[text].get(self.ids[item], (0.0, 0))[0]:
                found[text][self.ids[item]] = score, first
        return found

    def _candidates(self, words: np.ndarray, owner: np.ndarray, known: np.ndarray) -> list[tuple[int, int]]:
        """(text, item) where a window's fingerprint is near one of the item's; `known`: shingles that items have."""
        held, pairs = np.concatenate([[0], np.cumsum(known)]), set()
        for size, (least, index) in self.indexes.items():
            shingles = size - self.shingler.size + 1
            if len(words) < size:
                continue
            windows = np.flatnonzero((held[shingles:] - held[:-shingles] >= least) & (owner[size - 1 :] == owner[: len(words) - size + 1]))
            step = max(WORDS_AT_ONCE // size, 1)
            for i in range(0, len(windows), step):
                part = windows[i : i + step]
                rows, items = index.near(words[part[:, None] + np.arange(size)])
                pairs.update(zip(owner[part[rows]].tolist(), items.tolist()))
        return sorted(pairs)

    def _best_place(self, item: int, codes: np.ndarray, places: np.ndarray, length: int) -> tuple[float, int]:
        """The highest similarity of a stretch of a text of `length` shingles, and where it begins."""
        size, (own, firsts, counts, lasts) = int(self.sizes[item]), self.parts[item]
        rank = np.minimum(np.searchsorted(own, codes), len(own) - 1)
        shared = np.flatnonzero(own[rank] == codes)
        shared = shared[np.argsort(rank[shared], kind="stable")]
        rank, places = rank[shared], places[shared]
        # a shingle that the item has n times counts up to n times: from after its n-th last occurrence on
        earlier = np.arange(len(rank)) - counts[rank]
        repeated = (earlier >= 0) & (rank[np.maximum(earlier, 0)] == rank)
        begins = np.maximum(places - size + 1, np.where(repeated, places[np.maximum(earlier, 0)] + 1, -size)) + size
        change = np.bincount(begins, minlength=length + size + 1) - np.bincount(places + size + 1, minlength=length + size + 1)
        common, first = np.cumsum(change)[1 : length + size], np.arange(1 - size, length)
        within = np.minimum(first + size, length) - np.maximum(first, 0)
        # past an end of the text, only where a shingle of the item lies in its own place
        aligned = within == size
        aligned[places - firsts[rank] + size - 1] = aligned[places - lasts[rank] + size - 1] = True
        scores = aligned * common / (size + within - common)
        best = int(np.argmax(scores))
        return float(scores[best]), max(int(first[best]), 0)


def find_passages(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Adds `passages`: the items (item_id, similarity, first_word) of `benchmark` that a text holds.

    Compared are words without case and punctuation, in shingles of `words`; in scripts without blanks each
    character is a word. Per item the best place is given. Items of fewer words are found where they stand
    whole; those of one or two words occur by chance and are in no text, like null ones. Null and empty
    texts hold none. A benchmark of any size is searched in parts of some 10,000 items, which each task gets whole.
    A column that already has this name is replaced.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    docs = docs.withColumn("passages", F.expr("cast(array() as array<struct<item_id: bigint, similarity: double, first_word: bigint>>)"))
    for part in range(parts):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toPandas()
        docs = docs.withColumn("passages", F.concat("passages", _passages(docs, held, words, similarity)(F.col("text"))))
    return docs


def _passages(docs: DataFrame, items: pd.DataFrame, words: int, similarity: float):
    shared = docs.sparkSession.sparkContext.broadcast((items["item_id"].tolist(), items["text"].tolist()))

    @F.arrow_udf("array<struct<item_id: bigint, similarity: double, first_word: bigint>>")
    def passages(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = PassageFinder(*shared.value, words, similarity)
        for part in text_parts(texts, DOCS_AT_ONCE):
            yield pa.array([[{"item_id": i, "similarity": s, "first_word": p} for i, (s, p) in sorted(x.items())] for x in finder.find(part)], PASSAGES)

    return passages
