"""Helpers shared by the operators: Arrow batches of texts.

The operators that run Python receive Arrow record batches from Spark and work
on whole columns with Arrow kernels and numpy, so no Python runs per word.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sliced(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each (always whole rows)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in itertools.pairwise(cuts):
            if end > start:
                yield batch.slice(start, end - start)
    # The worker lives on; the next stage shares its memory with the JVM.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and each text's word count.

    Words are runs of characters other than space and U+0009 to U+000D.  A
    null text has no words.
    """
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    words = lists.flatten()
    if empty.any():
        words = words.filter(pc.not_equal(words, ""))
        counts[empty] = 0
    return words, counts


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Start of each run when runs of these lengths follow one another, with the total last."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def sums_by_run(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over consecutive runs of these lengths (0 for an empty run)."""
    total = np.concatenate((np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)))
    offsets = offsets_of(counts)
    return total[offsets[1:]] - total[offsets[:-1]]


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``starts[k], starts[k] + 1, ...`` of every run, one run after the other."""
    before = offsets_of(counts)
    return np.arange(before[-1]) + np.repeat(starts - before[:-1], counts)
