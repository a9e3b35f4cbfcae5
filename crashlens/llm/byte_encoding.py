"""Byte-level BPE encoding and decoding with the vocabularies of the ``tiktoken`` library.

A pattern splits a text into pieces, and each piece's bytes become tokens by the
vocabulary's ranks.  Long texts are split in parallel: their chunks go to
different tasks, each running on into the next by an overlap.  A place in the
overlap at which both chunks begin a piece is a boundary of the whole text: what
the pattern finds from there on depends on nothing before it.  The text is cut at
these places, and the parts are encoded independently.  Where an overlap has no
such place (a piece longer than the overlap), the text is split again with longer
chunks and overlaps.

Decoding is the tokens' bytes, one after the other.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.batches import offsets_of, runs, sliced, sums_by_run
from crashlens.llm.patterns import EVERY_CHARACTER, as_ranges, spelled_out
from crashlens.sources.sinks import written

#: The split pattern of the vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: How many of the characters behind it a piece may depend on.
GUARD = 3
IDS = np.dtype("<u4")


def default_ranks() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def _members(character_class: str) -> str:
    """The characters that ``tiktoken`` counts to a class, as ranges."""
    single = tiktoken.Encoding(
        "bytes", pat_str=character_class, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={}
    )
    return as_ranges(bytes(single.encode_ordinary(EVERY_CHARACTER)).decode())


@functools.cache
def compiled(pattern: str) -> re.Pattern:
    """``pattern`` for Python's ``re``, with the character classes of ``tiktoken``."""
    return re.compile(spelled_out(pattern, _members))


class ByteEncoder:
    """Splits texts by a pattern and encodes the pieces by the ranks in a file."""

    def __init__(self, path: str, pattern: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.pattern = compiled(pattern)
        # Each call encodes one piece, whatever it holds.
        self.whole = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([by_rank.get(k) for k in range(max(by_rank) + 1)], pa.binary())

    def split(self, text: str, context: int = 0) -> list[str]:
        """The pieces of ``text`` without its last ``context`` characters, before which a piece ends."""
        pieces = self.pattern.findall(text)
        while context > 0:
            context -= len(pieces.pop())
        return pieces

    def encode(self, texts: pa.Array, context: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and each text's number of ids."""
        split = list(map(self.split, texts.to_pylist(), context.to_pylist() if context else itertools.repeat(0)))
        found = pa.array(itertools.chain.from_iterable(split), pa.string()).dictionary_encode()
        codes = found.indices.to_numpy()
        encoded = [self.whole.encode_ordinary(piece) for piece in found.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(itertools.chain.from_iterable(encoded), IDS, int(sizes.sum()))
        pieces = np.fromiter(map(len, split), np.int64, len(split))
        return ids[runs(offsets_of(sizes)[:-1][codes], sizes[codes])], sums_by_run(sizes[codes], pieces)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The bytes that each text's ids stand for."""
        lists = pa.ListArray.from_arrays(pa.array(offsets_of(counts).astype(np.int32)), self.tokens.take(pa.array(ids)))
        return pc.binary_join(lists, b"")


@functools.lru_cache(maxsize=2)
def byte_encoder(path: str, pattern: str = PATTERN) -> ByteEncoder:
    """The encoder of the ranks at ``path``, built once per process."""
    return ByteEncoder(path, pattern)


def _packed(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    data, cuts = ids.astype(IDS).tobytes(), (offsets_of(counts) * IDS.itemsize).tolist()
    return pa.array([data[a:b] for a, b in itertools.pairwise(cuts)], pa.binary())


def _boundaries(texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """For each ``row`` of ``texts``, the places to cut it and whether every overlap has one: ``cuts``, ``aligned``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text in ((r["row"], r["text"]) for b in sliced(batches, "text") for r in b.to_pylist()):
            begins = range(0, len(text), chunk)
            parts = [text[begin : begin + chunk + overlap] for begin in begins]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row] * len(parts)), pa.array(begins, pa.int64()), pa.array(parts, pa.string())], ["row", "begin", "part"]
            )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = compiled(pattern)
        for batch in sliced(batches, "part"):
            opens, closes = [], []
            for begin, part in zip(batch.column("begin").to_pylist(), batch.column("part").to_pylist()):
                starts = [begin + m.start() for m in pieces.finditer(part)]
                opens.append([s for s in starts if s < begin + overlap])
                closes.append([s for s in starts if begin + chunk <= s <= begin + len(part) - GUARD])
            own = [pa.array(side, pa.list_(pa.int64())) for side in (opens, closes)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *own], ["row", "begin", "opens", "closes"])

    chunks = texts.select("row", "text").mapInArrow(cut, "row long, begin long, part string").repartition("row", "begin")
    found = chunks.mapInArrow(split, "row long, begin long, opens array<long>, closes array<long>")
    following = F.lead("opens").over(Window.partitionBy("row").orderBy("begin"))
    common = found.select("row", F.array_min(F.array_intersect("closes", following)).alias("cut"))
    return common.groupBy("row").agg(
        F.sort_array(F.collect_list("cut")).alias("cuts"), (F.count("cut") == F.count("*") - 1).alias("aligned")
    )


def _encoded_in_parts(texts: DataFrame, path: str, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """``row`` and ``ids`` of long texts."""
    cuts, left = None, texts
    while not left.isEmpty():
        found = written(_boundaries(left, pattern, chunk, overlap), "boundaries")
        aligned = found.where("aligned").select("row", "cuts")
        cuts = aligned if cuts is None else cuts.unionByName(aligned)
        left = texts.join(found.where("not aligned"), "row", "left_semi")
        overlap *= 16
        chunk = max(4 * chunk, overlap)
    if cuts is None:
        return texts.sparkSession.createDataFrame([], "row long, ids binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (r for b in sliced(batches, "text") for r in b.to_pylist()):
            size = len(r["text"])
            spans = list(itertools.pairwise([0, *r["cuts"], size]))
            columns = {
                "row": pa.array([r["row"]] * len(spans)),
                "nr": pa.array(range(len(spans)), pa.int32()),
                "part": pa.array([r["text"][a : b + GUARD] for a, b in spans], pa.string()),
                "context": pa.array([min(GUARD, size - b) for _, b in spans], pa.int32()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "part"):
            ids = _packed(*byte_encoder(path, pattern).encode(batch.column("part"), batch.column("context")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], ids], ["row", "nr", "ids"])

    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), pc.binary_join(batch.column("parts"), b"")], ["row", "ids"])

    parts = texts.join(cuts, "row").select("row", "text", "cuts").mapInArrow(cut, "row long, nr int, part string, context int")
    encoded = parts.repartition("row", "nr").mapInArrow(encode, "row long, nr int, ids binary")
    ordered = encoded.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("nr", "ids"))).alias("parts"))
    return ordered.select("row", F.col("parts.ids").alias("parts")).mapInArrow(splice, "row long, ids binary")


def encode_documents(
    docs: DataFrame,
    path: str | None = None,
    pattern: str = PATTERN,
    text: str = "text",
    key: str = "doc_id",
    chunk_chars: int = 1 << 16,
    overlap: int = 256,
) -> DataFrame:
    """The token ids of every whole text: ``key`` and ``ids`` (little-endian unsigned 32-bit integers).

    One row per input row, repeated rows included; a null or empty text has no
    ids.  Strings of special tokens are ordinary text.  Other columns of ``docs``
    are ignored.
    """
    ranks = path or default_ranks()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    is_long = F.char_length("text") > chunk_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            ids = _packed(*byte_encoder(ranks, pattern).encode(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("key"), ids], ["key", "ids"])

    short = rows.where(~is_long).mapInArrow(encode, f"key {kind}, ids binary")
    # Row numbers last because they are stored.
    texts = written(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    long = texts.select("row", "key").join(_encoded_in_parts(texts, ranks, pattern, chunk_chars, overlap), "row")
    return short.unionByName(long.select("key", "ids")).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that ``ids`` stand for, null where they are."""
    ranks = path or default_ranks()
    columns = [c for c in encoded.columns if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "ids"):
            packed = batch.column("ids")
            counts = pc.fill_null(pc.binary_length(packed), 0).to_numpy(zero_copy_only=False) // IDS.itemsize
            ids = np.frombuffer(b"".join(pc.fill_null(packed, b"").to_pylist()), IDS)
            decoded = pc.if_else(pc.is_valid(packed), byte_encoder(ranks).decode(ids, counts), None)
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*columns, "decoded"])

    rows = encoded.select(*columns)
    return rows.mapInArrow(decode, rows.withColumn("decoded", F.lit(None).cast("binary")).schema)
