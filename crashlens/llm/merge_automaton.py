"""BPE encoding and decoding with an automaton compiled from the merges.

The automaton reads tokens.  It starts as one that accepts every sequence of
single-byte tokens and then takes in the merges in order of rank, each by one
gadget: merging ``a b`` into ``ab`` removes the arc ``b`` from the state behind
``a``, gives every state that has an arc ``a`` an arc ``ab``, and lets the state
behind ``ab`` have the arcs of the state behind ``b``.  What it accepts in the
end are exactly the sequences that BPE produces.  All arcs with one label lead
to one state, so a state is named by the last token and the whole automaton is
one bit table: label by state.

Every prefix of a word then has one accepted token sequence.  Encoding walks
the vocabulary's trie over all distinct words of a batch together and keeps, at
each byte, the token whose arc exists: table look-ups only, whatever the number
of merges.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import offsets_of, sliced
from crashlens.llm.vocabulary import WORD_END, Vocabulary, default_vocabulary, encode_texts, trie, vocabulary


class MergeAutomaton:
    """Which token may follow which, compiled from the merges of a vocabulary."""

    def __init__(self, entries: Vocabulary):
        # Only tokens inside a word have a state behind them that matters.
        inside = [t for label, t in entries.ids.items() if not label.endswith(WORD_END)]
        self.state = np.full(len(entries.labels), -1, np.int32)
        self.state[inside] = np.arange(len(inside))
        state, ids = self.state, entries.ids
        known = 1 + max(ids[a] for a in ids if len(a.removesuffix(WORD_END)) == 1)
        arcs = np.zeros((len(entries.labels), (len(inside) + 7) // 8), np.uint8)
        merged = {a + b for a, b in entries.merges}
        first = [t for label, t in ids.items() if label not in merged]
        for token in first:
            if state[token] >= 0:
                arcs[first, state[token] >> 3] |= np.uint8(1 << (state[token] & 7))
        for a, b in entries.merges:
            left, right, both = ids[a], ids[b], ids[a + b]
            if state[both] >= 0:
                byte, bit = divmod(int(state[both]), 8)
                behind = int(state[right])
                arcs[:known, byte] |= (arcs[:known, behind >> 3] >> np.uint8(behind & 7) & np.uint8(1)) << np.uint8(bit)
            before = int(state[left])
            arcs[right, before >> 3] &= ~np.uint8(1 << (before & 7))
            arcs[both] = arcs[left]
            known = max(known, both + 1)
        # Most labels lead on from the same states as some other label, so equal rows are kept once.
        rows: dict[bytes, int] = {}
        self.row = np.array([rows.setdefault(row.tobytes(), len(rows)) for row in arcs], np.int32)
        self.arcs = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)

    def follows(self, last: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether the state behind each ``last`` token has an arc labelled ``token``."""
        state = self.state[last]
        return (self.arcs[self.row[token], state >> 3] >> (state & 7).astype(np.uint8)) & 1 == 1

    def __getstate__(self) -> tuple:
        return self.state, self.row, self.arcs.shape, zstandard.compress(self.arcs.tobytes())

    def __setstate__(self, packed: tuple) -> None:
        self.state, self.row, shape, arcs = packed
        self.arcs = np.frombuffer(zstandard.decompress(arcs), np.uint8).reshape(shape)


@functools.lru_cache(maxsize=2)
def automaton(path: str) -> MergeAutomaton:
    """The automaton of the vocabulary at ``path``, compiled once per process."""
    return MergeAutomaton(vocabulary(path))


def encode_pieces(pieces: list[str], path: str, machine: MergeAutomaton) -> tuple[np.ndarray, np.ndarray]:
    """The BPE token ids of pre-split pieces, one piece after the other, and their counts."""
    special = vocabulary(path).special_pieces
    plain = pa.array(["" if p in special else p for p in pieces], pa.string())
    lengths = pc.binary_length(plain).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = offsets_of(lengths + 1)[:-1]
    last = np.full(int(lengths.sum()) + len(pieces), -1, np.int32)
    back = np.zeros(len(last), np.int64)
    is_start = np.zeros(len(last), bool)
    is_start[starts] = True
    for source, target, token in trie(path).arcs(plain):
        ok = is_start[source]
        ok[~ok] = machine.follows(last[source[~ok]], token[~ok])
        last[target[ok]], back[target[ok]] = token[ok], source[ok]
    # Walk back from every piece's end; the tokens come out last first.
    at, piece = starts + lengths, np.arange(len(pieces))
    tokens, owners = [], []
    while len(at):
        on = ~is_start[at]
        at, piece = at[on], piece[on]
        tokens.append(last[at])
        owners.append(piece)
        at = back[at]
    owner = np.concatenate(owners[::-1] or [piece])
    order = np.argsort(owner, kind="stable")
    ids, counts = np.concatenate(tokens[::-1] or [last])[order], np.bincount(owner, minlength=len(pieces))
    for k in [k for k, p in enumerate(pieces) if p in special]:
        ids = np.insert(ids, counts[:k].sum(), special[pieces[k]])
        counts[k] = 1
    return ids.astype(np.int32), counts


def decode_ids(ids: np.ndarray, counts: np.ndarray, path: str) -> pa.Array:
    """The labels of the ids of each text, joined by single spaces."""
    labels = pa.array(vocabulary(path).labels, pa.string()).take(pa.array(ids))
    return pc.binary_join(pa.ListArray.from_arrays(offsets_of(counts).astype(np.int32), labels), " ")


def encode_documents(docs: DataFrame, path: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The token ids of every text and what they decode to.

    Returns ``key``, ``ids`` (array of int, without begin or end tokens) and
    ``decoded`` (the labels of the ids joined by spaces).  One row per input
    row, repeated rows included; a null or empty text has no ids and decodes to
    an empty text.  Other columns of ``docs`` are ignored.
    """
    vocabulary_path = path or default_vocabulary()
    # Compiled here once; some megabytes, whatever the size of the corpus.
    machine = docs.sparkSession.sparkContext.broadcast(automaton(vocabulary_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = functools.partial(encode_pieces, path=vocabulary_path, machine=machine.value)
        for batch in sliced(batches, "text"):
            ids, counts = encode_texts(batch.column("text"), vocabulary_path, encoder)
            lists = pa.ListArray.from_arrays(pa.array(offsets_of(counts).astype(np.int32)), pa.array(ids))
            decoded = decode_ids(ids, counts, vocabulary_path).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists, decoded], ["key", "ids", "decoded"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)
