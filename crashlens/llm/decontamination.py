"""Benchmark passages in documents, also reworded, by latent semantic retrieval.

The benchmark's passages form a TF-IDF matrix whose word weights come from all
documents.  A randomised singular value decomposition, each step of which is a
Spark job over the passages, gives a space of at most :data:`RANK` dimensions.
Every document is cut into overlapping windows of about the passages' lengths.
Windows that have enough words of some passage's answer in and around them are
folded into that space and compared with all passages by cosine.

Close pairs are checked word by word: the longest common subsequence must cover
most of the passage, and the passage's answer must be there.  Since only words of
an answer lead to a window, and answers are rare words, ordinary text costs
little however many passages there are; no match is lost by it.

The passages are searched for in blocks of a fixed size, each of which passes
over all documents, so that what every task holds doesn't grow with the
benchmark.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import offsets_of, runs, sliced, split_words, sums_by_run
from crashlens.llm.vocabulary import word_codes
from crashlens.sources.sinks import written

BLOCK_PASSAGES, RANK, EXTRA_DIMENSIONS, POWER_STEPS = 10_000, 128, 10, 2
#: A window's least cosine with a passage.
LEAST_COSINE = 0.5
#: The least share of a passage's words in common order, and of its answer's words.
LEAST_COMMON, LEAST_ANSWER = 0.6, 0.5
#: Without a given answer, a passage's rarest words stand for it.
ANSWER_WORDS = 10
#: Words whose answers are looked up at once.
LOOKED_UP = 32_768
PUNCTUATION = ".,;:!?\"'()[]{}«»“”‘’…-–—"


def terms_of(words: pa.Array) -> pa.Array:
    """Words without letter case and surrounding punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


@dataclass(frozen=True)
class Passage:
    """A benchmark passage as indices into the terms of its block."""

    item: object
    terms: np.ndarray
    answer: frozenset


@dataclass(frozen=True)
class Answers:
    """The passages whose answer has a term, term by term, and each passage's answer."""

    starts: np.ndarray
    passages: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray

    @property
    def needed(self) -> np.ndarray:
        """The least number of answer words that each passage's match has."""
        return np.maximum(1, np.ceil(LEAST_ANSWER * self.sizes - 1e-9)).astype(np.int64)


@dataclass(frozen=True)
class Index:
    """What a search for one block of passages needs."""

    terms: pa.Array
    weights: np.ndarray
    basis: np.ndarray
    passages: list[Passage]
    vectors: np.ndarray

    @functools.cached_property
    def answers(self) -> Answers:
        sizes = np.array([len(p.answer) for p in self.passages])
        terms = np.concatenate([sorted(p.answer) for p in self.passages]).astype(np.int64)
        by_term = np.argsort(terms, kind="stable")
        starts = offsets_of(np.bincount(terms, minlength=len(self.terms)))
        return Answers(starts, np.repeat(np.arange(len(sizes)), sizes)[by_term], terms, sizes)

    def spans(self) -> dict[int, np.ndarray]:
        """Passages by the length of the windows that they are compared with."""
        # Lengths go up by half powers of two, so a window is at most 1.5 times as long as its passages.
        lengths = np.array([max(8, len(p.terms)) for p in self.passages])
        sizes = np.ceil(2 ** (np.ceil(2 * np.log2(lengths) - 1e-9) / 2)).astype(np.int64)
        return {int(size): np.flatnonzero(sizes == size) for size in np.unique(sizes)}


def _known(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's index among ``terms`` (-1: not there), and each text's word count."""
    words, counts = split_words(texts)
    distinct, codes = word_codes(words)
    places = pc.fill_null(pc.index_in(terms_of(distinct), terms), -1).to_numpy(zero_copy_only=False)
    return places[codes], counts


def document_frequencies(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """In how many texts each term occurs; ``docs`` has the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in sliced(batches, "text"):
            places, counts = _known(batch.column("text"), terms)
            owner = np.repeat(np.arange(len(counts)), counts)[places >= 0]
            found = np.unique(owner * len(terms) + places[places >= 0])
            total += np.bincount(found % len(terms), minlength=len(terms))
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["term", "n"])

    summed = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    frequencies = np.zeros(len(terms), np.int64)
    for row in summed.collect():
        frequencies[row.term] = row.n
    return frequencies


def randomised_basis(passages: DataFrame, n_terms: int, rank: int) -> np.ndarray:
    """The leading right singular vectors (term by dimension) of the matrix with rows ``terms``, ``values``.

    Starts from random directions and multiplies them by the matrix and its
    transpose; every product is a sum over the partitions.
    """
    width = min(n_terms, rank + EXTRA_DIMENSIONS)

    def product(directions: np.ndarray, gram: bool) -> np.ndarray:
        shape = (width if gram else n_terms, width)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for terms, values in zip(batch.column("terms"), batch.column("values")):
                    terms, values = terms.values.to_numpy(), values.values.to_numpy()
                    row = values @ directions[terms]
                    if gram:
                        total += np.outer(row, row)
                    else:
                        total[terms] += np.outer(values, row)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

        sums = passages.mapInArrow(multiply, "total binary").toLocalIterator()
        return sum((np.frombuffer(row.total).reshape(shape) for row in sums), np.zeros(shape))

    directions = np.random.default_rng(0).standard_normal((n_terms, width))
    for _ in range(POWER_STEPS):
        directions = np.linalg.qr(product(directions, gram=False))[0]
    values, vectors = np.linalg.eigh(product(directions, gram=True))
    leading = np.argsort(-values)[:rank]
    return (directions @ vectors[:, leading[values[leading] > 1e-9]]).astype(np.float32)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, all of ``a`` at once as the bits of one integer."""
    where: dict[int, int] = {}
    for place, term in enumerate(a.tolist()):
        where[term] = where.get(term, 0) | 1 << place
    every = (1 << len(a)) - 1
    free = every
    for term in b.tolist():
        if hit := free & where.get(term, 0):
            free = (free + hit | free - hit) & every
    return len(a) - free.bit_count()


def build_index(docs: DataFrame, rows: list, n_docs: int) -> Index | None:
    """The index of a block of benchmark ``rows`` (``item``, ``text``, ``answer``); ``None`` without words."""
    words = [terms_of(split_words(pa.array([row.text], pa.string()))[0]) for row in rows]
    answers = [terms_of(split_words(pa.array([row.answer], pa.string()))[0]) for row in rows]
    terms = pc.unique(pa.concat_arrays([*words, *answers, pa.array([], pa.string())]))
    if not len(terms):
        return None
    weights = np.log1p(n_docs / np.maximum(document_frequencies(docs, terms), 1))
    passages = []
    for row, own, answer in zip(rows, words, answers):
        places = pc.index_in(own, terms).to_numpy(zero_copy_only=False).astype(np.int64)
        if not len(places):
            continue
        if len(answer):
            key = pc.index_in(answer, terms).to_pylist()
        else:
            distinct = np.unique(places)
            key = distinct[np.argsort(-weights[distinct], kind="stable")][:ANSWER_WORDS].tolist()
        passages.append(Passage(row.item, places, frozenset(key)))
    if not passages:
        return None
    matrix = []
    for passage in passages:
        own, times = np.unique(passage.terms, return_counts=True)
        values = times * weights[own]
        matrix.append((own.tolist(), (values / np.linalg.norm(values)).tolist()))
    spark = docs.sparkSession
    parts = max(1, min(8, len(matrix) // 500))
    table = spark.createDataFrame(matrix, "terms array<long>, values array<double>").coalesce(parts)
    basis = randomised_basis(written(table, "passages"), len(terms), RANK)
    vectors = np.array([np.array(values) @ basis[own] for own, values in matrix], np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return Index(terms, weights, basis, passages, vectors)


def answered(places: np.ndarray, index: Index, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of ``places`` with as many words of a passage's answer as a match needs: passage, first and last place.

    ``reach`` holds the length of text in which each passage's words are looked for.
    """
    answers, needed = index.answers, index.answers.needed
    sizes = np.diff(answers.starts)
    found = []
    # Each part overlaps the next one, so that no stretch is cut.
    for part in range(0, len(places), LOOKED_UP):
        own = places[part : part + LOOKED_UP + int(reach.max())]
        at = np.flatnonzero(own >= 0)
        times = sizes[own[at]]
        passages = answers.passages[runs(answers.starts[own[at]], times)]
        order = np.sort(passages * len(own) + np.repeat(at, times))
        passages, at = np.divmod(order, len(own))
        last = np.arange(len(at)) + needed[passages] - 1
        inside = np.flatnonzero(last < len(at))
        last = last[inside]
        near = (passages[last] == passages[inside]) & (at[last] - at[inside] < reach[passages[inside]])
        found.append((passages[inside[near]], part + at[inside[near]], part + at[last[near]]))
    return tuple(np.concatenate(column) for column in zip(*found))


def holding(first: np.ndarray, last: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which ranges from ``begin`` to before ``end`` hold one of the stretches from ``first`` to ``last``."""
    order = np.argsort(first)
    soonest = np.r_[np.minimum.accumulate(last[order][::-1])[::-1], np.iinfo(np.int64).max]
    return soonest[np.searchsorted(first[order], begin)] < end


def candidates(places: np.ndarray, counts: np.ndarray, index: Index) -> Iterator[tuple[int, int, int, int, float]]:
    """Windows close to a passage in the latent space: text, begin, end, passage and cosine."""
    starts = offsets_of(counts)
    # Index -1, an unknown word, adds nothing.
    weighted = np.vstack([index.basis * index.weights[:, None], np.zeros(index.basis.shape[1])]).astype(np.float32)
    spans = index.spans()
    reach, span = np.zeros(len(index.passages), np.int64), np.zeros(len(index.passages), np.int64)
    for size, of in spans.items():
        reach[of], span[of] = 2 * size, size
    if not len(places):
        return
    asked, asked_first, asked_last = answered(places, index, reach)
    answers, needed = index.answers, index.answers.needed
    answer_starts = offsets_of(answers.sizes)
    # The last place stands for unknown words.
    present = np.zeros(len(index.terms) + 1, bool)
    for size, of in spans.items():
        step = size // 4
        # The last window of a text may run short.
        per_text = np.maximum(0, -(-(counts - size) // step)) + (counts > 0)
        text = np.repeat(np.arange(len(counts)), per_text)
        begin = starts[text] + step * runs(np.zeros(len(counts), np.int64), per_text)
        end = np.minimum(begin + size, starts[text + 1])
        # As far around the window as the longest passage is looked for.
        first, last = np.maximum(begin - size // 2, starts[text]), np.minimum(end + size // 2, starts[text + 1])
        own = span[asked] == size
        likely = holding(asked_first[own], asked_last[own], first, last)
        text, begin, end, first, last = (x[likely] for x in (text, begin, end, first, last))
        for part in range(0, len(text), 2048):
            a, b = begin[part : part + 2048], end[part : part + 2048]
            folded = np.zeros((len(a), weighted.shape[1]), np.float32)
            for place in range(size):
                folded += weighted[np.where(a + place < b, places[np.minimum(a + place, len(places) - 1)], -1)]
            folded /= np.maximum(np.linalg.norm(folded, axis=1, keepdims=True), 1e-9)
            cosine = folded @ index.vectors[of].T
            for row, close in enumerate(cosine >= LEAST_COSINE):
                columns = np.flatnonzero(close)
                numbers = of[columns]
                around = places[first[part + row] : last[part + row]]
                present[around] = True
                present[-1] = False
                there = present[answers.terms[runs(answer_starts[numbers], answers.sizes[numbers])]]
                enough = sums_by_run(there.astype(np.int64), answers.sizes[numbers]) >= needed[numbers]
                present[around] = False
                for column in columns[enough]:
                    yield int(text[part + row]), int(a[row]), int(b[row]), int(of[column]), float(cosine[row, column])


def _matches(batch: pa.RecordBatch, index: Index) -> Iterator[tuple]:
    places, counts = _known(batch.column("text"), index.terms)
    starts = offsets_of(counts)
    for text, begin, end, number, cosine in candidates(places, counts, index):
        passage = index.passages[number]
        # A passage may begin before its window or run on behind it.
        more = len(passage.terms) // 2
        around = places[max(begin - more, starts[text]) : min(end + more, starts[text + 1])]
        common = common_subsequence(passage.terms, around) / len(passage.terms)
        answer = len(passage.answer.intersection(around.tolist())) / len(passage.answer)
        if common >= LEAST_COMMON and answer >= LEAST_ANSWER:
            yield batch.column("key")[text].as_py(), passage.item, cosine, common, answer


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    item: str = "item_id",
    answer: str | None = None,
) -> DataFrame:
    """Documents that hold a benchmark passage, as it is or reworded.

    Returns ``key``, ``item``, and the best ``cosine``, ``common`` (share of the
    passage's words found in order) and ``answer_found`` of each pair; clean
    documents have no row.  ``answer`` names a column of ``benchmark`` with the
    answer that must be there too.  Passages and texts that are null or have no
    words match nothing; repeated rows count once.  If ``key`` and ``item`` are
    named alike, the second is returned as ``benchmark_<item>``.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    given = F.lit(None).cast("string") if answer is None else F.col(answer)
    items = benchmark.select(F.col(item).alias("item"), F.col("text"), given.alias("answer")).where("text is not null")
    kinds = {c: t.dataType.simpleString() for c, t in (("key", rows.schema["key"]), ("item", items.schema["item"]))}
    schema = f"key {kinds['key']}, item {kinds['item']}, cosine double, common double, answer_found double"
    n_docs = rows.count()
    # Nothing to search means no weights either.
    blocks = -(-items.count() // BLOCK_PASSAGES) if n_docs else 0

    def search(batches: Iterator[pa.RecordBatch], shared: object) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            if found := list(_matches(batch, shared.value)):
                names = ["key", "item", "cosine", "common", "answer_found"]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names)

    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        if index := build_index(rows, sorted(chosen, key=lambda r: (str(r.item), r.text)), n_docs):
            shared = docs.sparkSession.sparkContext.broadcast(index)
            found = found.unionByName(rows.mapInArrow(functools.partial(search, shared=shared), schema))
    best = [F.max(c).alias(c) for c in ("cosine", "common", "answer_found")]
    return found.groupBy("key", "item").agg(*best).withColumnsRenamed(
        {"key": key, "item": item if item != key else f"benchmark_{item}"}
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **names: str) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, all columns kept."""
    found = find_benchmark_passages(docs, benchmark, key=key, **names)
    return docs.join(written(found.select(key).distinct(), "contaminated"), key, "left_anti").select(docs.columns)
