"""Near-duplicate texts by SimHash, found through deletion-variant signatures.

Two 64-bit fingerprints that differ in at most ``2 * segments - 1`` bits differ
in at most one bit of some segment.  Each segment is therefore indexed once for
each of its bits, with that bit left out.  Fingerprints that agree in a variant
meet in an equality join and are compared in full, so no link is lost.

Fingerprints are made distinct first: however many copies a text has, they meet
as one.  Where many different fingerprints share a variant, they are not
compared pair by pair: each search step takes away all that are linked to the
one at hand, and only the links of a spanning tree are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import sliced
from crashlens.operators.components import connected_components
from crashlens.sources.sinks import written

BITS = 64
#: Groups up to this size are compared pair by pair, all groups at once.
SMALL = 8


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles (0 without words); only A to Z are lower-cased."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    wide = min(shingle_words, len(words)) - 1
    places = zip(starts[: len(words) - wide].tolist(), ends[wide:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in places], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``print`` (the fingerprint's bits as a signed long) of every whole text; null counts as empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "").to_numpy(zero_copy_only=False)
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints)], ["key", "print"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, f"key {rows.schema['key'].dataType.simpleString()}, print long")


def _variants(segments: int) -> F.Column:
    """For each bit, its number and the fingerprint's bits of the same segment without it."""
    edges = [round(k * BITS / segments) for k in range(segments + 1)]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    return F.array(
        *[
            F.struct(F.lit(bit).alias("bit"), F.col("print").bitwiseAND(F.lit(signed(mask & ~(1 << bit))).cast("long")).alias("rest"))
            for low, high in zip(edges, edges[1:])
            for mask in [(1 << high) - (1 << low)]
            for bit in range(low, high)
        ]
    )


def _tree(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect whatever is connected among ``prints``: one and those first reached from it."""
    left = prints
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            for one in reached.pop():
                near = np.bitwise_count(left ^ one) <= max_distance
                if near.any():
                    yield one, left[near]
                    reached.append(left[near])
                    left = left[~near]


def group_links(bit: np.ndarray, rest: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked fingerprints among those equal in ``bit`` and ``rest``, which must be sorted."""
    begins = np.flatnonzero(np.r_[True, (bit[1:] != bit[:-1]) | (rest[1:] != rest[:-1])])
    sizes = np.diff(np.r_[begins, len(bit)])
    group = np.repeat(np.arange(len(begins)), sizes)
    found = [(prints[:0], prints[:0])]
    few = np.repeat((sizes > 1) & (sizes <= SMALL), sizes)
    group_few, prints_few = group[few], prints[few]
    for lag in range(1, SMALL):
        a, b = prints_few[:-lag], prints_few[lag:]
        near = (group_few[lag:] == group_few[:-lag]) & (np.bitwise_count(a ^ b) <= max_distance)
        found.append((a[near], b[near]))
    for k in np.flatnonzero(sizes > SMALL).tolist():
        for one, others in _tree(prints[begins[k] : begins[k] + sizes[k]], max_distance):
            found.append((np.full(len(others), one), others))
    return tuple(np.concatenate(side) for side in zip(*found))


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct longs in ``prints.print`` that connect all within ``max_distance`` bits."""
    segments = max_distance // 2 + 1
    keys = prints.select("print", F.explode(_variants(segments)).alias("v")).select("v.bit", "v.rest", "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns[:2]] + [batch.column(2).to_numpy().view(np.uint64)]
            held = [np.concatenate(pair) for pair in zip(held, columns)] if held else columns
            if not len(held[0]):
                continue
            # The last group may go on in the next batch.
            cut = int(np.argmax((held[0] == held[0][-1]) & (held[1] == held[1][-1])))
            if cut:
                yield _pairs(*group_links(*(c[:cut] for c in held), max_distance))
                held = [c[cut:] for c in held]
        if held:
            yield _pairs(*group_links(*held, max_distance))

    sorted_keys = keys.repartition("bit", "rest").sortWithinPartitions("bit", "rest")
    return sorted_keys.mapInArrow(link, "a long, b long")


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Fingerprint and group of every document: ``key``, ``print`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest key that can be
    reached over links.  One row per input row, repeated rows included.  Null
    and empty texts have fingerprint 0 and are linked to each other like any
    others.
    """
    signed = written(fingerprints(docs, shingle_words, text, key), "fingerprints")
    distinct = written(signed.groupBy("print").agg(F.min("key").alias("first")), "distinct-fingerprints")
    links = linked_fingerprints(distinct, max_distance).distinct()
    for side in ("a", "b"):
        links = links.join(distinct.select(F.col("print").alias(side), F.col("first").alias(f"first_{side}")), side)
    components = connected_components(links, "first_a", "first_b")
    groups = distinct.join(components, F.col("first") == F.col("node"), "left").select(
        "print", F.coalesce("component", "first").alias("component_id")
    )
    return signed.join(groups, "print").select(F.col("key").alias(key), "print", "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", **settings: int) -> DataFrame:
    """The rows of ``docs`` with the smallest key of their group of near duplicates, all columns kept."""
    found = near_duplicates(docs, text=text, key=key, **settings)
    copies = written(found.where(F.col(key) != F.col("component_id")).select(key).distinct(), "copies")
    return docs.join(copies, key, "left_anti").select(docs.columns)
