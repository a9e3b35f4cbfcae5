"""Token counts of whole texts, with huge ones encoded in overlapping chunks.

A text beyond ``chunk_chars`` is encoded chunk by chunk, so that memory stays
bounded.  Each chunk runs on into the next by ``overlap`` characters.  A
position in that overlap at which both encodings begin a word is a stable
boundary: the left encoding shows that a word begins there in the whole text,
and the right one, whatever it made of its cut-off start, reads on from there as
the whole text does.  The counts are spliced at the first such boundary.  Where
the overlap has none (one word longer than the overlap), both chunks are widened
until it has, or until the text ends.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm.batches import sliced
from crashlens.llm.library_encoder import library_encoder
from crashlens.llm.vocabulary import default_vocabulary, encode_texts

#: A word's start this close to a chunk's end may depend on what follows.
GUARD = 32


def _word_starts(tokenizer: Tokenizer, text: str, base: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Where words begin in the whole text, the number of tokens before each, and the number in all."""
    encoding = tokenizer.encode(text, add_special_tokens=False)
    begins = np.array([start for start, _ in encoding.offsets], np.int64)
    # A token at the same place as the one before continues a character; a null word is a special token.
    words = np.array([-1 if w is None else w for w in encoding.word_ids], np.int64)
    first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) & (begins[1:] > begins[:-1])][: len(begins)])
    return begins[first] + base, first, len(begins)


def count_in_chunks(text: str, tokenizer: Tokenizer, chunk_chars: int, overlap: int) -> int:
    """The number of tokens of ``text``, never encoding much more than a chunk or a few times its longest word at once."""

    @functools.lru_cache(maxsize=2)
    def encoded(begin: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        return _word_starts(tokenizer, text[begin:end], begin)

    total = begin = spliced = 0
    while True:
        next_begin, wide = max(begin + chunk_chars, spliced), overlap
        common: list[int] = []
        while not common:
            places, before, count = encoded(begin, next_begin + wide)
            skipped = int(before[np.searchsorted(places, spliced)]) if spliced else 0
            if next_begin + wide >= len(text):
                return total + count - skipped
            others = encoded(next_begin, next_begin + chunk_chars + wide)[0]
            both = np.intersect1d(places, others, assume_unique=True)
            proven = both[both < next_begin + wide - GUARD].tolist()
            common = [c for c in proven if not unicodedata.combining(text[c])]
            wide *= 2
        total += int(before[np.searchsorted(places, common[0])]) - skipped
        begin, spliced = next_begin, common[0]


def count_tokens(
    docs: DataFrame,
    path: str | None = None,
    text: str = "text",
    key: str = "doc_id",
    chunk_chars: int = 1 << 16,
    overlap: int = 256,
) -> DataFrame:
    """How many tokens the ``tokenizers`` library makes of every whole text.

    Returns ``key``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens``, one
    row per input row, repeated rows included; a null or empty text has none of
    either.  Other columns of ``docs`` are ignored.
    """
    vocabulary_path = path or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary_path)
        for batch in sliced(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            huge = pc.greater(pc.utf8_length(texts), chunk_chars)
            _, counts = encode_texts(pc.if_else(huge, "", texts), vocabulary_path, encoder)
            for row in np.flatnonzero(huge.to_numpy(zero_copy_only=False)).tolist():
                counts[row] = count_in_chunks(texts[row].as_py(), encoder.tokenizer, chunk_chars, overlap)
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), sizes, pa.array(counts, pa.int64())], ["key", "n_bytes", "n_tokens"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
