"""Token counts of whole texts without producing the texts' ids.

No piece of the vocabulary goes on after a blank that follows another character, so a text's count is
the sum over its pre-tokens: a run of blanks with the characters up to the next blank. A task counts
the pieces of each distinct pre-token once, looks the counts up for every document's pre-token
frequencies and adds them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"  # how the vocabulary writes a blank
DOCS_AT_ONCE = 256
MEMO_PIECES = 200_000


class PieceCounter:
    """Counts the pieces of texts under one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in pieces):
            raise ValueError("the model has pieces of several words, so its counts don't add up over pre-tokens")
        self.split = re.compile(" +[^ ]*").findall
        self.last_blank = len(self.processor.encode("a ")) - len(self.processor.encode("a"))
        self.counts = {" ": self.last_blank}

    def count(self, texts: list[str]) -> list[int]:
        frequencies = [Counter(self.split(" " + text.replace(BLANK, " "))) if text else {} for text in texts]
        if len(self.counts) > MEMO_PIECES:
            self.counts = {" ": self.last_blank}
        new = [piece for piece in set().union(*frequencies) if piece not in self.counts]
        # the model itself puts one blank before what it is given
        self.counts.update(zip(new, map(len, self.processor.encode([piece[1:] for piece in new], num_threads=1))))
        return [sum(n * self.counts[piece] for piece, n in frequency.items()) for frequency in frequencies]


def count_tokens(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Adds `n_tokens` (long), without begin, end or special tokens; a null or empty text has 0.

    A column that already has this name is replaced.
    """

    @F.pandas_udf("long")
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(model)
        for batch in texts:
            batch = batch.tolist()
            yield pd.Series([n for i in range(0, len(batch), DOCS_AT_ONCE) for n in counter.count(batch[i : i + DOCS_AT_ONCE])], dtype="int64")

    return docs.withColumn("n_tokens", counts(F.coalesce(F.col(text), F.lit(""))))
