"""Collocations: phrases whose words occur together more often than their parts let expect.

The phrases are mined after Toivonen. A sample proposes frequent phrases. A full pass counts these and
their negative border exactly: all phrases whose two parts, one without the last and one without the
first word, were proposed. Where a phrase of the border proves frequent, longer ones may have been
missed, so a second pass counts what the enlarged proposal adds. It takes each phrase that it counts as
frequent and counts the longer ones at once, so it misses none: two passes are enough for any length.

The proposal travels to the tasks as a set of marked bits. Its size is fixed: two phrases with one bit
only let a few more be counted, so the result is exact whatever the corpus.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_LANGUAGE = "und"
SAMPLE_SHARE, SAMPLE_LEAST = 1 / 8, 2
FILTER_BITS = 1 << 26  # 8 MB
BITMAP_BYTES = 4096  # of Spark's bitmap aggregates
CHUNK_BYTES = 1 << 22
PRIME = np.uint64(0x9E3779B97F4A7C15)
BREAK = b"\xff"  # not part of any UTF-8 text
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)


def _seed(language: str) -> int:
    return xxhash.xxh64_intdigest(language.encode(), 42)


def _marked(bits: bytes | None, hashes: np.ndarray) -> np.ndarray:
    """Whether the phrases' bits are set; without bits every phrase counts as marked."""
    if bits is None:
        return np.ones(len(hashes), bool)
    places = hashes % np.uint64(FILTER_BITS)
    return (np.frombuffer(bits, np.uint8)[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key one of its places and how often it occurs; for each place its key's number."""
    order = np.argsort(keys)
    begins = np.flatnonzero(np.diff(keys[order], prepend=-1))
    total = np.diff(begins, append=len(keys))
    which = np.empty(len(keys), np.int64)
    which[order] = np.repeat(np.arange(len(begins)), total)
    return order[begins], total, which


def _words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The texts' words as numbers, in order, and the distinct words; number 0 stands between pieces."""
    pieces = BREAK.join([b"", *texts]).translate(_LETTERS).replace(BREAK, b" \xff ")
    words = pc.split_pattern(pa.array([pieces], pa.binary()), " ").values
    coded = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def phrase_counts(
    texts: list[bytes], language: str, longest: int, proposed: bytes | None, counted: bytes | None
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(phrases, occurrences) for each length; the empty phrase occurs as often as there are words.

    Phrases are counted if both their parts are proposed. With `counted`, those that the pass over that
    proposal counted are left out, and each phrase counted now is taken as proposed.
    """
    here, words = _words(texts)
    if counted is None:
        total = np.bincount(here, minlength=len(words))[1:]
        yield pa.concat_arrays([pa.array([b""], pa.binary()), words[1:]]), np.append(total.sum(), total)
    word_hashes = np.fromiter(map(functools.partial(xxhash.xxh64_intdigest, seed=_seed(language)), words.to_pylist()), np.uint64, len(words))[here]
    ids, hashes = here, word_hashes
    able = _marked(proposed, hashes) & (here > 0)
    done = able & _marked(counted, hashes) if counted is not None else np.zeros(len(here), bool)
    for size in range(2, longest + 1):
        places = np.flatnonzero(able[:-1] & able[1:])
        known = done[places] & done[places + 1]
        joined = hashes[places] * PRIME + word_hashes[places + size - 1]
        opens = _marked(proposed, joined) if counted is None else _marked(proposed, joined) | ~known
        wanted = opens & (size < longest) | ~known
        places, known, joined, opens = places[wanted], known[wanted], joined[wanted], opens[wanted]
        first, total, which = _distinct(ids[places] * len(words) + here[places + size - 1])
        fresh = ~known[first]
        begins = places[first[fresh]]
        yield pc.binary_join_element_wise(*(words.take(pa.array(here[begins + i])) for i in range(size)), b" "), total[fresh]
        ids, hashes, able, done = (np.zeros(max(len(able) - 1, 0), x.dtype) for x in (ids, hashes, able, done))
        ids[places], hashes[places], able[places], done[places] = which, joined, opens, known & _marked(counted, joined)


def _count(docs: DataFrame, longest: int, proposed: bytes | None, counted: bytes | None, least: int) -> DataFrame:
    """(lang, phrase, n, words) of the phrases that occur at least `least` times, and of the empty phrase."""
    shared = docs.sparkSession.sparkContext.broadcast((proposed, counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_BYTES
            begins = [0, *(np.flatnonzero(np.diff(chunk)) + 1), len(chunk)]
            for begin, end in itertools.pairwise(begins):
                rows, by_language = batch.slice(begin, end - begin), defaultdict(list)
                for language, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
                    by_language[language].append(text)
                for language, texts in by_language.items():
                    for phrases, total in phrase_counts(texts, language, longest, *shared.value):
                        columns = [pa.repeat(language, len(phrases)), phrases.view(pa.string()), pa.array(total, pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])

    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    counts = texts.mapInArrow(count, "lang string, phrase string, n long")
    total = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))
    return total.withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))))


def _proposal(phrases: DataFrame) -> bytes:
    """The phrases as marked bits, at most FILTER_BITS / 8 bytes in all."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for language, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist()):
                seed = _seed(language)
                hashes.append(functools.reduce(lambda x, word: x * int(PRIME) + xxhash.xxh64_intdigest(word, seed), phrase.split(b" "), 0) % FILTER_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64())], names=["place"])

    found = phrases.where("words > 0").select("lang", F.col("phrase").cast("binary").alias("phrase")).mapInArrow(places, "place long")
    place = F.col("place") + 1  # bitmaps begin with 1
    marks = found.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    bits = bytearray(FILTER_BITS // 8)
    for row in marks.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        bits[(row.bucket - 1) * BITMAP_BYTES : row.bucket * BITMAP_BYTES] = row.bits
    return bytes(bits)


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """(lang, phrase, words, n): all phrases of up to `longest` words that occur `least` times or more.

    The empty phrase (0 words) holds each language's number of words. See `collocations` for the rules.
    """
    proposed = _proposal(_count(docs.sample(SAMPLE_SHARE, seed=1), longest - 1, None, None, SAMPLE_LEAST))
    found = _count(docs, longest, proposed, None, least).checkpoint()
    enlarged = np.frombuffer(proposed, np.uint8) | np.frombuffer(_proposal(found.where(F.col("words") < longest)), np.uint8)
    if enlarged.tobytes() == proposed:
        return found
    return found.union(_count(docs, longest, enlarged.tobytes(), proposed, least).checkpoint())


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, keep: int = 2000) -> DataFrame:
    """The `keep` best phrases of 2 to `longest` words for each language of `docs` (text, lang).

    Texts are lower-cased (A-Z) and cut into pieces at .,;:!? and line breaks, pieces into words at blanks
    and tabs; phrases don't cross pieces. A phrase that occurs a >= `least` times is cut where its parts,
    which occur l and r times, give the lowest score 2000000 a / (l + r), rounded down; of equal cuts the
    first counts. Phrases inside a longer one that occurs `covered` % as often, or more, are left out.
    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and score, ties to the higher a,
    then to the smaller phrase. Null texts are empty, a null lang is `und`, repeated rows count. Other
    columns are ignored. An empty table has no phrases.
    """
    found = frequent_phrases(docs, longest, least)
    known = found.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    phrases = found.where("words > 1").withColumnRenamed("n", "a")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    first = known.select("lang", F.col("part").alias("first"), F.col("times").alias("l"))
    rest = known.select("lang", F.col("part").alias("rest"), F.col("times").alias("r"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = phrases.withColumn("size", F.explode(F.expr("sequence(2, words - 1)"))) if longest > 2 else phrases.limit(0).withColumn("size", F.lit(2))
    inner = inner.where("words > 2")
    inner = inner.withColumn("end", F.explode(F.expr("sequence(size, words)")))
    part = F.expr("substring_index(substring_index(phrase, ' ', end), ' ', -size)")
    longer = inner.groupBy("lang", part.alias("phrase")).agg(F.max("a").alias("longer"))
    own = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= keep)
    words = found.where("words = 0").select("lang", "n")
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
