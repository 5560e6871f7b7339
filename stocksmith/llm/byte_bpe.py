"""Byte-level BPE encoding and decoding of whole texts.

Token sequences form a monoid: two encoded halves are joined into the encoding of the whole. A join
re-encodes a window of tokens around the seam and doubles it until the tokens on either side of the
window can no longer change. They can't once each of them, encoded together with its neighbour in
the window, stays as it is: merges inside a sequence never cross a border that no neighbouring pair
crosses. Decoding concatenates the halves' bytes.
"""

from __future__ import annotations

import base64
import heapq
import struct
import weakref
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksmith.llm.batches import text_parts

#: How a text is split before merging; no merge crosses these matches.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

LEAF_BYTES = 16
LONG_PIECE = 256
MEMO_PIECES = 200_000
ROWS_AT_ONCE = 256
NEVER = 1 << 62


class BytePairCodec:
    """Encodes and decodes with one table of ranks, given as the bytes of a rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.memo = _PieceMemo(self)

    def encode(self, text: str) -> bytes:
        """Token ids as consecutive little-endian unsigned 32-bit integers."""
        return b"".join(map(self.memo.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes | None:
        """The text's bytes; None if an id isn't in the vocabulary."""
        try:
            return self._decode(np.frombuffer(ids, "<u4"))
        except KeyError:
            return None

    def _decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= 4096:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self._decode(ids[:middle]) + self._decode(ids[middle:])

    def encode_piece(self, piece: bytes) -> list[bytes]:
        """The tokens of one match of the split pattern."""
        if piece in self.ranks:
            return [piece]
        if len(piece) <= LEAF_BYTES:
            return self._merge(piece)
        middle = len(piece) // 2
        return self.join(self.encode_piece(piece[:middle]), self.encode_piece(piece[middle:]))

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two encoded neighbours' joined bytes."""
        reach = 1
        while True:
            before, after = left[:-reach], right[reach:]
            window = self._merge(b"".join(left[-reach:] + right[:reach]))
            if (not before or self._settled(before[-1], window[0])) and (not after or self._settled(window[-1], after[0])):
                return before + window + after
            reach *= 2

    def _settled(self, a: bytes, b: bytes) -> bool:
        return self._merge(a + b) == [a, b]

    def _merge(self, piece: bytes) -> list[bytes]:
        """Merges neighbours, lowest rank first and leftmost among equals, until none is left."""
        rank = self.ranks.get
        parts = [piece[i : i + 1] for i in range(len(piece))]
        if len(parts) > LONG_PIECE:
            return self._merge_long(parts)
        pairs = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (lowest := min(pairs)) < NEVER:
            i = pairs.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], NEVER)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
        return parts

    def _merge_long(self, parts: list[bytes]) -> list[bytes]:
        """The same with a heap, for windows that grew long (runs of one character)."""
        rank, end = self.ranks.get, len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i) for i in range(end - 1) if (r := rank(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j == end or rank(parts[i] + parts[j]) != r:
                continue
            parts[i], parts[j] = parts[i] + parts[j], b""
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (r := rank(parts[a] + parts[b])) is not None:
                    heapq.heappush(heap, (r, a))
        return [part for part in parts if part]


class _PieceMemo(dict):
    """Packed ids by piece; emptied when full."""

    def __init__(self, codec: BytePairCodec):
        self.codec = weakref.proxy(codec)  # so that both are freed as soon as a task ends

    def __missing__(self, piece: str) -> bytes:
        tokens = self.codec.encode_piece(piece.encode())
        ids = struct.pack(f"<{len(tokens)}I", *map(self.codec.ranks.__getitem__, tokens))
        if len(piece) <= 64:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def encode(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Adds `token_ids` (binary: little-endian unsigned 32-bit ids) and `n_tokens` (long).

    A null text counts as empty: no ids, 0 tokens. Columns that already have these names are replaced.
    """

    @F.arrow_udf("binary")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(rank_file)
        for part in text_parts(texts, ROWS_AT_ONCE):
            yield pa.array(map(codec.encode, part), pa.binary())

    docs = docs.withColumn("token_ids", ids(F.coalesce(F.col(text), F.lit(""))))
    return docs.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Adds `decoded` (binary): the bytes that `token_ids` stand for; null where an id is unknown."""

    @F.arrow_udf("binary")
    def texts(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(rank_file)
        for part in text_parts(ids, ROWS_AT_ONCE):
            yield pa.array([None if x is None else codec.decode(x) for x in part], pa.binary())

    return encoded.withColumn("decoded", texts("token_ids"))
