"""Removal of word passages that repeat anywhere in the corpus, found exactly.

Every window of :data:`WINDOW` consecutive words is judged.  To bring equal
windows together without sending each one, a window belongs to the smallest
hash among its word triples, its minimiser.  Consecutive windows mostly share
it, and such a run of windows travels as one packed string of words to the
bucket of the minimiser: some three times the text, where single windows would
take twenty times.  In the bucket, the windows are sorted and all but the first
occurrence of each are marked.

Runs that repeat within one task are settled there and stay behind, so a
passage that a large share of all documents carries reaches its bucket once
from each task.

A bucket is read as a stream.  One that is larger than a task should hold isn't
solved but dealt again, piece by piece: first by other bits of the minimisers,
then by whole windows, so that a word triple common to many different passages
is spread too.  Equal windows always stay together, and each piece settles its
own repeats, so every pass leaves less.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import offsets_of, runs, sliced, split_words
from crashlens.llm.vocabulary import word_codes
from crashlens.sources.sinks import written

WINDOW = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
RANGES = "key long, begin long, stop long"
#: Words that a task holds at once, and the buckets that a larger bucket is dealt to.
BUCKET_BYTES, DEALT_TO = 16 << 20, 256
#: However long the words are, so many pieces of a bucket are held, so that dealing ends.
LEAST_HELD = 4


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def _triples(hashes: np.ndarray) -> np.ndarray:
    """A hash of every three consecutive words."""
    return _mixed((hashes[:-2] * _MIX + hashes[1:-1]) * _MIX + hashes[2:])


def _minimisers(hashes: np.ndarray) -> np.ndarray:
    """For each place, the smallest hash of the word triples in the window that begins there."""
    least, width = _triples(hashes), 1
    while 2 * width <= WINDOW - 2:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = WINDOW - 2 - width
    return np.minimum(least[: len(least) - rest], least[rest:])


def _run_hashes(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A polynomial hash of each run ``values[start : start + count]``, equal for equal runs."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(values), _MIX)])
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(values), np.uint64(pow(int(_MIX), -1, 1 << 64)))])
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_mixed(values) * powers[:-1])))
    return (sums[starts + counts] - sums[starts]) * inverse[starts]


def _repeats(codes: np.ndarray, starts: np.ndarray, counts: np.ndarray, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which runs of ``codes`` also occur at a smaller (key, place); runs must come in that order.

    Equal hashes are compared word by word, so the answer is exact.
    """
    hashes = _run_hashes(codes.astype(np.uint64) + np.uint64(1), starts, counts)
    repeated = np.zeros(len(starts), bool)
    order = np.argsort(hashes, kind="stable")
    while len(order) > 1:
        new = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]]
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]][~new]
        later = order[~new]
        same = counts[first] == counts[later]
        sizes = np.where(same, counts[later], 0)
        unequal = codes[runs(starts[first], sizes)] != codes[runs(starts[later], sizes)]
        same[np.repeat(np.arange(len(later)), sizes)[unequal]] = False
        repeated[later] = same & ((keys[first] != keys[later]) | (places[first] != places[later]))
        order = later[~same]  # different runs of one hash are compared among themselves
    return repeated


def _ranges(keys: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(x.astype(np.int64)) for x in (keys, begins, stops)], ["key", "begin", "stop"]
    )


def _stream(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _packed(keys: np.ndarray, places: np.ndarray, counts: np.ndarray, words: pa.Array) -> bytes:
    """Runs of words with their places, each run as one text."""
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets_of(counts).astype(np.int32)), words), " ")
    return _stream(pa.RecordBatch.from_arrays([pa.array(keys), pa.array(places), texts], ["key", "place", "words"]))


def _named(distinct: pa.Array) -> np.ndarray:
    """A hash of each word, the same in every task."""
    return np.array([xxhash.xxh64_intdigest(w) for w in distinct.to_numpy(zero_copy_only=False)], np.uint64)


def _by_bucket(buckets: np.ndarray) -> Iterator[np.ndarray]:
    """The indices of each bucket's runs, in their order."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(buckets[order]) != 0, True]).tolist()
    return (order[a:b] for a, b in zip(cuts, cuts[1:]))


def _window_runs(batch: pa.RecordBatch, buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack the windows of a batch by bucket; runs settled here go out as ranges without words."""
    words, counts = split_words(batch.column("text"))
    if len(words) < WINDOW:
        return
    distinct, codes = word_codes(words)
    least = _minimisers(_named(distinct)[codes])
    owner = np.repeat(np.arange(len(counts)), counts)
    inside = owner[: len(least)] == owner[WINDOW - 1 :]
    new = np.r_[True, (least[1:] != least[:-1]) | ~inside[:-1]] & inside
    starts = np.flatnonzero(new)
    if not len(starts):
        return
    windows = np.add.reduceat(inside.astype(np.int64), starts)
    sizes = windows + WINDOW - 1
    keys = batch.column("key").to_numpy()[owner[starts]]
    places = starts - offsets_of(counts)[owner[starts]]
    order = np.lexsort((places, keys))
    starts, sizes, keys, places = starts[order], sizes[order], keys[order], places[order]
    settled = _repeats(codes, starts, sizes, keys, places)
    bucket = (least[starts] % np.uint64(buckets)).astype(np.int64)
    bucket[settled] = -1
    names, frames = [], []
    for of in _by_bucket(bucket):
        if bucket[of[0]] < 0:
            # Any bucket will do: the ranges are only handed on.
            names.append(int(starts[of[0]]) % buckets)
            frames.append(_stream(_ranges(keys[of], places[of], places[of] + sizes[of])))
        else:
            names.append(int(bucket[of[0]]))
            own = words.take(pa.array(runs(starts[of], sizes[of])))
            frames.append(_packed(keys[of], places[of], sizes[of], own))
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(frames, pa.binary())], ["bucket", "frame"])


def _joined(pieces: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the pieces' runs, and each run's length, key and place."""
    words, sizes = split_words(pa.concat_arrays([b.column("words") for b in pieces]))
    keys, places = (np.concatenate([b.column(c).to_numpy() for b in pieces]) for c in ("key", "place"))
    return words, sizes, keys, places


def _single_windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each window's run, and its place in the run, for runs of these lengths."""
    windows = sizes - WINDOW + 1
    return np.repeat(np.arange(len(sizes)), windows), runs(np.zeros(len(sizes), np.int64), windows)


def _bucket_repeats(pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Ranges of words covered by windows of one bucket that occur earlier."""
    words, sizes, keys, places = _joined(pieces)
    _, codes = word_codes(words)
    starts = offsets_of(sizes)[:-1]
    order = np.lexsort((places, keys))
    starts, keys, places = starts[order], keys[order], places[order]
    run, step = _single_windows(sizes[order])
    place = places[run] + step
    repeated = _repeats(codes, starts[run] + step, np.full(len(run), WINDOW), keys[run], place)
    # Neighbouring windows of a run make one range.
    begins = repeated & np.r_[True, ~repeated[:-1] | (run[1:] != run[:-1])]
    stops = repeated & np.r_[~repeated[1:] | (run[1:] != run[:-1]), True]
    return _ranges(keys[run[begins]], place[begins], place[stops] + WINDOW)


def _dealt_again(pieces: list[pa.RecordBatch], bucket: int, deal: int) -> tuple[pa.RecordBatch, list[int], list[bytes]]:
    """Ranges of the runs that repeat within ``pieces``, and the other runs packed by new buckets.

    The second deal keeps runs whole, since all windows of a run share their
    minimiser; later ones take every window alone.
    """
    words, sizes, keys, places = _joined(pieces)
    distinct, codes = word_codes(words)
    named = _named(distinct)[codes]
    starts = offsets_of(sizes)[:-1]
    if deal == 2:
        hashes = _minimisers(named)[starts]
    else:
        run, step = _single_windows(sizes)
        starts, keys, places, sizes = starts[run] + step, keys[run], places[run] + step, np.full(len(run), WINDOW)
        hashes = _run_hashes(named, starts, sizes)
    order = np.lexsort((places, keys))
    starts, sizes, keys, places, hashes = (x[order] for x in (starts, sizes, keys, places, hashes))
    settled = _repeats(codes, starts, sizes, keys, places)
    left = np.flatnonzero(~settled)
    # Different bits of the hash in every deal.
    part = (_mixed(hashes[left] + np.uint64(deal)) >> np.uint64(32)) % np.uint64(DEALT_TO)
    names, frames = [], []
    for of in _by_bucket(part.astype(np.int64)):
        names.append((bucket * DEALT_TO + int(part[of[0]])) % (1 << 62))
        of = left[of]
        own = words.take(pa.array(runs(starts[of], sizes[of])))
        frames.append(_packed(keys[of], places[of], sizes[of], own))
    return _ranges(keys[settled], places[settled], places[settled] + sizes[settled]), names, frames


def _found(ranges: pa.RecordBatch) -> pa.RecordBatch:
    """Ranges as rows of a solved bucket."""
    n = ranges.num_rows
    return pa.RecordBatch.from_arrays(
        [*ranges.columns, pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())], ["key", "begin", "stop", "bucket", "frame"]
    )


def _left(names: list[int], frames: list[bytes]) -> pa.RecordBatch:
    """Packed runs as rows for the next deal."""
    nothing = [pa.nulls(len(names), pa.int64())] * 3
    return pa.RecordBatch.from_arrays(
        [*nothing, pa.array(names, pa.int64()), pa.array(frames, pa.binary())], ["key", "begin", "stop", "bucket", "frame"]
    )


def _solved(dealt: DataFrame, deal: int, bucket_bytes: int) -> DataFrame:
    """The ranges found in buckets of up to ``bucket_bytes``, and the runs of larger ones for the next deal."""

    def again(held: list[pa.RecordBatch], bucket: int) -> Iterator[pa.RecordBatch]:
        ranges, names, frames = _dealt_again(held, bucket, deal + 1)
        yield _found(ranges)
        yield _left(names, frames)

    def find(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held, size, whole = key[0].as_py(), [], 0, True
        for batch in batches:
            for frame in batch.column("frame"):
                piece = pa.ipc.open_stream(frame.as_buffer()).read_next_batch()
                if "begin" in piece.schema.names:
                    yield _found(piece)
                    continue
                if len(held) >= LEAST_HELD and size + piece.nbytes > bucket_bytes:
                    yield from again(held, bucket)
                    held, size, whole = [], 0, False
                held.append(piece)
                size += piece.nbytes
        if held and whole:
            yield _found(_bucket_repeats(held))
        elif held:
            yield from again(held, bucket)

    return dealt.groupBy("bucket").applyInArrow(find, f"{RANGES}, bucket long, frame binary")


def repeated_ranges(
    docs: DataFrame, text: str = "text", key: str = "doc_id", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Word ranges (``key``, ``begin``, ``stop``) covered by windows that occur earlier in the corpus.

    Earlier means a smaller key, or the same key and an earlier place.  Ranges
    may overlap.  Buckets of more than ``bucket_bytes`` are dealt again.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Larger batches pack more windows together and settle more repeats here.
        for batch in sliced(batches, "text", 16 << 20):
            yield from _window_runs(batch, buckets)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("text is not null")
    dealt, deal, solved = rows.mapInArrow(pack, "bucket long, frame binary"), 1, []
    while deal == 1 or not dealt.isEmpty():
        result = written(_solved(dealt, deal, bucket_bytes), "repeated_ranges")
        solved.append(result.where("frame is null").select("key", "begin", "stop"))
        dealt, deal = result.where("frame is not null").select("bucket", "frame"), deal + 1
    return functools.reduce(DataFrame.unionByName, solved)


def _without_ranges(texts: pa.Array, ranges: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text's word count, the number of its words in ``ranges``, and the other words joined by spaces."""
    words, counts = split_words(texts)
    starts = offsets_of(counts)
    owner, flat = pc.list_parent_indices(ranges).to_numpy(), ranges.flatten()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts[owner] + flat.field("begin").to_numpy(), 1)
    np.add.at(change, starts[owner] + flat.field("stop").to_numpy(), -1)
    kept = np.cumsum(change)[:-1] == 0
    left = np.concatenate(([0], np.cumsum(kept)))[starts]
    lists = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(kept)))
    return counts, counts - np.diff(left), pc.binary_join(lists, " ")


def _ranges_by_key(docs: DataFrame, text: str, key: str, name: str = "_ranges") -> DataFrame:
    found = repeated_ranges(docs, text, key).groupBy("key")
    return found.agg(F.collect_list(F.struct("begin", "stop")).alias(name)).withColumnRenamed("key", key)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every text without the words that repeat earlier ones.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept`` (the remaining
    words joined by single spaces), one row per input row.  ``key`` is an
    integer and not null; rows that repeat a key and its text count as one
    document, so they don't remove each other.  A null text has no words.
    """
    rows = docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            counts, removed, kept = _without_ranges(batch.column("text"), batch.column("_ranges"))
            columns = [batch.column(key), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), kept]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_words", "n_removed", "kept"])

    joined = rows.join(_ranges_by_key(docs, text, key), key, "left").select(key, "text", "_ranges")
    return joined.mapInArrow(remove, f"`{key}` long, n_words long, n_removed long, kept string")


def replace_repeated(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with all columns, the texts that repeat earlier passages cut as by :func:`remove_repeats`."""
    columns = docs.columns
    # Longer than any other name, so new.
    ranges = "_" * max(map(len, columns)) + "ranges"

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            _, removed, kept = _without_ranges(batch.column(text), batch.column(ranges))
            cut = pc.if_else(pa.array(removed > 0), kept, batch.column(text))
            yield pa.RecordBatch.from_arrays([cut if c == text else batch.column(c) for c in columns], columns)

    joined = docs.join(_ranges_by_key(docs, text, key, ranges), key, "left").select(*columns, ranges)
    return joined.mapInArrow(replace, docs.schema)
