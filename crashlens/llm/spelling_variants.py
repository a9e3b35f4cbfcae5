"""Spelling variants of words: which words differ by one character, and the usual form of each.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Every word's neighbourhood is generated as hashes only, each from
the word's own hash in a step, and looked up in Bloom filters over the
vocabulary.  Edits that may be words are then spelled out and joined to the
vocabulary, which drops the false ones; all others never leave their task.

Of the two words of a pair only one needs to generate the other, so a word tries
its deletions and those replacements that sort before the replaced character.

The filters share one array of 64-bit blocks, in which every word length has a
section of its own; a word sets and tests bits of a single block.  The array is
broadcast in parts of at most :data:`PART_BLOCKS`, one search after the other,
so what a task holds doesn't grow with the vocabulary.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import offsets_of
from crashlens.sources.sinks import written

#: Letters of the scripts of western Europe.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Blocks of 64 bits in one broadcast (16 MB), and words for each block.
PART_BLOCKS, WORDS_PER_BLOCK = 1 << 21, 4
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
#: Characters that are worked on at once.
TOGETHER = 1 << 18


def words_of(docs: DataFrame, min_chars: int = 7, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``word`` for each run of at least ``min_chars`` letters in whole texts, A to Z lower-cased."""
    found = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_chars},}}+"), 0)
    return docs.select(F.col(key), F.explode(found).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)])


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their rows in the batch, and their characters as a matrix."""
    values = words.to_pylist()
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    codes = np.frombuffer("".join(values).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = offsets_of(lengths)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, -(-len(rows) * length // TOGETHER)):
            if len(part):
                yield part, codes[starts[part][:, None] + np.arange(length)]


@dataclass(frozen=True)
class Sections:
    """Where the filter of each word length begins in the array of blocks, and how many blocks it has."""

    begin: dict[int, int]
    size: dict[int, int]

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word of this length, and the bits it has there."""
        hashes = _mixed(hashes)
        block = self.begin[length] + ((hashes >> np.uint64(32)) * np.uint64(self.size[length]) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros_like(hashes)
        for k in range(5):
            bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
        return block, bits


def _hashes(codes: np.ndarray) -> np.ndarray:
    return (_mixed(codes) * _powers(codes.shape[1])).sum(axis=1, dtype=np.uint64)


def _edits(codes: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of edited words: the new character (-1: deleted), and the row, place and hash of each edit."""
    length = codes.shape[1]
    terms = _mixed(codes) * _powers(length)
    sums = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = sums[:, -1:]
    # Deleting any of several equal characters in a row gives the same word.
    row, place = np.nonzero(np.c_[codes[:, 1:] != codes[:, :-1], np.ones(len(codes), bool)])
    shorter = sums - terms + (whole - sums) * _INVERSE
    yield -1, row, place, shorter[row, place]
    others = whole - terms
    for letter in alphabet:
        row, place = np.nonzero(codes > letter)
        yield int(letter), row, place, others[row, place] + _mixed(letter[None]) * _powers(length)[place]


def _filter_blocks(vocabulary: DataFrame, sections: Sections) -> DataFrame:
    """All blocks with a bit set: ``block`` and ``bits``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column("word")):
                block, bits = sections.place(_hashes(codes), codes.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    rows = vocabulary.select("word").mapInArrow(build, "block long, bits long")
    return rows.groupBy("block").agg(F.bit_or("bits").alias("bits"))


def _likely_words(
    batches: Iterator[pa.RecordBatch], shared: object, sections: Sections, alphabet: np.ndarray, first: int
) -> Iterator[pa.RecordBatch]:
    """The edits of every word that this part of the filters, beginning with block ``first``, lets pass."""
    blocks = shared.value
    for batch in batches:
        words = batch.column("word").to_pylist()
        for rows, codes in _by_length(batch.column("word")):
            found: list[tuple[int, str]] = []
            for letter, row, place, hashes in _edits(codes, alphabet):
                length = codes.shape[1] - (letter < 0)
                if length not in sections.begin:
                    continue
                block, bits = sections.place(hashes, length)
                here = (block >= first) & (block < first + len(blocks))
                hit = here & (blocks[np.where(here, block - first, 0)] & bits == bits)
                new = "" if letter < 0 else chr(letter)
                for k, at in zip(rows[row[hit]].tolist(), place[hit].tolist()):
                    found.append((k, words[k][:at] + new + words[k][at + 1 :]))
            if found:
                source, edited = zip(*found)
                own = batch.take(pa.array(source))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(edited, pa.string())], ["word", "n", "near"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of near words once: ``word``, ``n``, ``near`` and ``near_n``.

    ``vocabulary`` has each ``word`` once, with its number of occurrences ``n``.
    """
    spark = vocabulary.sparkSession
    # Few lengths and characters, however many words.
    lengths = vocabulary.groupBy(F.char_length("word").alias("length")).count().orderBy("length").collect()
    sizes = {row["length"]: -(-row["count"] // WORDS_PER_BLOCK) for row in lengths}
    ends = offsets_of(np.array(list(sizes.values()), np.int64)).tolist()
    sections = Sections(dict(zip(sizes, ends)), sizes)
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct()
    alphabet = np.array(sorted(ord(row.c) for row in letters.collect()), np.uint64)
    filters = written(_filter_blocks(vocabulary, sections), "word-filters")
    found = spark.createDataFrame([], "word string, n long, near string")
    for first in range(0, ends[-1], PART_BLOCKS):
        blocks = np.zeros(min(PART_BLOCKS, ends[-1] - first), np.uint64)
        part = filters.where(F.col("block").between(first, first + PART_BLOCKS - 1)).toArrow()
        blocks[part.column("block").to_numpy() - first] = part.column("bits").to_numpy().view(np.uint64)
        search = functools.partial(
            _likely_words, shared=spark.sparkContext.broadcast(blocks), sections=sections, alphabet=alphabet, first=first
        )
        found = found.unionByName(vocabulary.select("word", "n").mapInArrow(search, found.schema))
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def spelling_variants(words: DataFrame, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of every word that occurs at least ``min_count`` times.

    ``words`` has a row for each occurrence, in the column ``word``; null and
    empty words are left out and other columns ignored.  Returns ``word``, ``n``
    (occurrences), ``n_near`` (near words), ``form`` (the near word with most
    occurrences, the first in code-point order among equals, if it has at least
    ``ratio`` times as many, else null), ``form_n`` (its occurrences) and
    ``root`` (where the forms lead from one to the next; the word itself without
    one).  An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms can't lead back to a word")
    counts = words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = written(counts, "vocabulary")
    pairs = written(near_words(vocabulary), "near-words")
    sides = pairs.select("word", "n", F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")).alias("other"))
    sides = sides.unionByName(
        pairs.select(
            F.col("near").alias("word"),
            F.col("near_n").alias("n"),
            F.struct((-F.col("n")).alias("less"), F.col("word").alias("word")).alias("other"),
        )
    )
    alone = vocabulary.select("word", "n", F.lit(None).cast(sides.schema["other"].dataType).alias("other"))
    best = sides.unionByName(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.count("other").alias("n_near"), F.min("other").alias("best")
    )
    usual = -F.col("best.less") >= ratio * F.col("n")
    result = written(
        best.select(
            *["word", "n", "n_near"],
            F.when(usual, F.col("best.word")).alias("form"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each form has ``ratio`` times the occurrences of the one before, so chains are short.
    most = result.agg(F.max("form_n")).first()[0] or 1
    onward = result.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    rooted = result.withColumn("root", F.coalesce("form", "word"))
    for _ in range(int(math.log(most / max(min_count, 1), ratio) + 1e-9) - 1):
        rooted = rooted.join(onward, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return rooted.select("word", "n", "n_near", "form", "form_n", "root")
