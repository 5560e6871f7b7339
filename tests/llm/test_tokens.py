"""Encoding, decoding and counting against the tokenizer libraries."""

from __future__ import annotations

import gc
import random
import weakref

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from stocksmith.llm import byte_bpe, token_counts
from stocksmith.llm.batches import text_parts
from stocksmith.llm.vocabularies import vocabulary_bytes

RANKS = vocabulary_bytes("byte_bpe_50k.tiktoken")
MODEL = vocabulary_bytes("piece_bpe_32k.model")


def _texts(count: int) -> list[str]:
    """Made-up texts from small alphabets, with runs and long words."""
    source = random.Random(3)
    alphabets = ["ab", "= -", "aeinrst", "\n \t", "éñ€漢😀 a", "0123 ", "'sre l!.", "ACGT", "ab ▁\n"]
    texts = ["", " ", "a ", "  a  b ", "\x00", "<s> </s><|endoftext|>", "=" * 3000 + "a" * 777]
    for _ in range(count):
        alphabet = source.choice(alphabets)
        texts.append("".join(source.choices(alphabet, k=source.choice([3, 20, 60, 300]))))
    return texts


def test_encoding_equals_library():
    codec = byte_bpe.BytePairCodec(RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    for text in _texts(3000):
        ids = codec.encode(text)
        assert ids == np.array(library.encode_ordinary(text), "<u4").tobytes(), repr(text[:50])
        assert codec.decode(ids) == text.encode()


def test_joining_any_two_halves_gives_the_whole():
    codec = byte_bpe.BytePairCodec(RANKS)
    for text in _texts(200):
        piece = text.replace(" ", "").encode()
        for cut in range(1, len(piece), max(1, len(piece) // 5)):
            assert codec.join(codec._merge(piece[:cut]), codec._merge(piece[cut:])) == codec._merge(piece)


def test_tables_are_freed_with_their_codec():
    gc.disable()
    try:
        codec = byte_bpe.BytePairCodec(RANKS)
        codec.encode("some words")
        left = weakref.ref(codec)
        del codec
        assert left() is None
    finally:
        gc.enable()


def _own_mb() -> float:
    return sum(int(line.split()[1]) for line in open("/proc/self/smaps_rollup") if line.startswith("Private_Dirty:")) / 1024


def test_memory_of_texts_goes_back_to_the_system():
    before = _own_mb()
    batches = (pa.array(["made up for the test " * 150] * 5000) for _ in range(4))
    assert sum(len(part) for part in text_parts(batches, 256)) == 20_000
    assert _own_mb() - before < 12


def test_counts_equal_library():
    counter, texts = token_counts.PieceCounter(MODEL), _texts(3000)
    assert counter.count(texts) == [len(ids) for ids in counter.processor.encode(texts)]


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "two words", "x")], "doc_id long, text string, n_tokens string")
    encoded = byte_bpe.decode(byte_bpe.encode(rows, RANKS), RANKS)
    assert [(r.n_tokens, bytes(r.decoded)) for r in encoded.collect()] == [(0, b""), (0, b""), (2, b"two words")]
    assert [r.n_tokens for r in token_counts.count_tokens(rows, MODEL).collect()] == [0, 0, 2]
    assert token_counts.count_tokens(rows.limit(0), MODEL).count() == byte_bpe.encode(rows.limit(0), RANKS).count() == 0
    unknown = spark.createDataFrame([(bytearray(b"\xff\xff\xff\xff"),)], "token_ids binary")
    assert byte_bpe.decode(unknown, RANKS).select(F.col("decoded").isNull()).first()[0]
