"""Language identification with unigram piece models, summed over all segmentations.

Each language has a probability for every entry of one fixed public vocabulary.
The probability of a word is the sum, over all ways to cut it into entries, of
the product of their probabilities; a forward pass over the word computes it
without listing the ways.  A text's words are independent.  The vocabulary
holds all single bytes, so every word has a probability.

The piece probabilities are fitted by expectation maximisation over the same
sums, one task per language, on at most :data:`SAMPLE` labelled documents each.
Every document is scored on its whole text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.batches import offsets_of, runs, sliced, split_words, sums_by_run
from crashlens.llm.vocabulary import cut_words, default_vocabulary, lowered, trie, vocabulary, word_codes

#: Labelled documents per language that a model is fitted on, those with the smallest key hashes.
SAMPLE = 1000
ROUNDS, SMOOTHING = 4, 0.05
#: Piece probabilities are multiplied by this much for each byte, so that long words stay representable.
PER_BYTE = np.exp(2.0)
#: A run's probabilities are brought back to 1 after so many bytes; models are fitted on parts of so many letters.
RESCALED, PART = 64, 20
UNKNOWN = "und"
_LETTERS = regex.compile(r"\n|\p{L}+")


def _letter_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case runs of letters, and the texts' runs as indices into them, with each text's count."""
    words, word_counts = split_words(texts)
    distinct, word_code = word_codes(words)
    found, run_code, per_word = cut_words(lowered(distinct), _LETTERS)
    # A word's runs count once for each time the word occurs.
    times = per_word[word_code]
    places = runs(offsets_of(per_word)[:-1][word_code], times)
    return pa.array(found, pa.string()), run_code[places], sums_by_run(times, word_counts)


def _forward(pieces: pa.Array, probability: np.ndarray, path: str, arcs: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled probability of every prefix of every run in each language; where each run ends; each run's log scale.

    Every :data:`RESCALED` bytes, what a run has reached in a language is divided
    by its largest value, so that runs of any length stay representable.
    """
    lengths = pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths + 1) - 1
    sums = np.zeros((int(lengths.sum()) + len(pieces), probability.shape[1]))
    sums[ends - lengths] = 1
    scale = np.zeros((len(pieces), probability.shape[1]))
    ahead, done = np.arange(trie(path).depth), 0
    for source, target, token in trie(path).arcs(pieces):
        # Single bytes are entries, so the first arcs from a place are one byte long and there for every run.
        if len(source) and target[0] == source[0] + 1:
            done += 1
            if done % RESCALED == 0:
                run = np.searchsorted(ends, source)
                reached = np.minimum(source[:, None] + ahead, ends[run][:, None])
                largest = sums[reached].max(axis=1)
                largest[largest == 0] = 1
                scale[run] += np.log(largest)
                row, column = np.nonzero(np.diff(reached, prepend=-1, axis=1))
                sums[reached[row, column]] /= largest[row]
        sums[target] += sums[source] * probability[token]
        if arcs is not None:
            arcs.append((source, target, token))
    return sums, ends, scale


def _scaled(probability: np.ndarray, path: str) -> np.ndarray:
    sizes = np.array([len(label.removesuffix("</w>")) for label in vocabulary(path).labels])
    return probability * (PER_BYTE**sizes)[:, None]


def fit_pieces(texts: pa.Array, path: str) -> np.ndarray:
    """Piece probabilities of one language, from a bounded number of its texts."""
    found, codes, _ = _letter_runs(texts)
    times = np.bincount(codes, minlength=len(found))
    # Longer runs are fitted in parts, which need no rescaling.
    parts = [[run[k : k + PART] for k in range(0, len(run), PART)] for run in found.to_pylist()]
    times = np.repeat(times, [len(own) for own in parts])
    pieces, times = pa.array(itertools.chain.from_iterable(parts), pa.string()).filter(pa.array(times > 0)), times[times > 0]
    size = len(vocabulary(path).labels)
    probability = np.full(size, 1 / size)
    for _ in range(ROUNDS):
        arcs: list = []
        scaled = _scaled(probability[:, None], path)
        forward, ends, _ = _forward(pieces, scaled, path, arcs)
        backward = np.zeros(len(forward))
        # Each run's occurrences are shared out among its segmentations.
        whole = forward[ends, 0]
        backward[ends] = np.divide(times, whole, out=np.zeros(len(ends)), where=whole > 0)
        expected = np.zeros(size)
        for source, target, token in reversed(arcs):
            share = scaled[token, 0] * backward[target]
            backward[source] += share
            expected += np.bincount(token, forward[source, 0] * share, size)
        probability = (expected + SMOOTHING) / (expected.sum() + SMOOTHING * size)
    return probability


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities (vocabulary entry by language) of the learned languages."""

    languages: list[str]
    probability: np.ndarray
    path: str

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The most probable language of each text, and its share of the probability of all languages."""
        pieces, codes, counts = _letter_runs(texts)
        if not self.languages:
            return np.full(len(texts), UNKNOWN), np.zeros(len(texts))
        sums, ends, scale = _forward(pieces, _scaled(self.probability, self.path), self.path)
        logs = np.log(np.maximum(sums[ends], 1e-300)) + scale
        totals = sums_by_run(logs[codes], counts)
        totals -= totals.max(axis=1, keepdims=True)
        shares = np.exp(totals) / np.exp(totals).sum(axis=1, keepdims=True)
        best, known = shares.argmax(axis=1), counts > 0
        names = np.where(known, np.array(self.languages)[best], UNKNOWN)
        return names, np.where(known, shares.max(axis=1), 0.0)


def fit_languages(
    labelled: DataFrame, path: str | None = None, text: str = "text", lang: str = "lang", key: str = "doc_id"
) -> LanguageModel:
    """Fit one piece model per value of ``lang``; rows without a language or a text are left out."""
    vocabulary_path = path or default_vocabulary()
    rows = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    usable = rows.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = usable.select("key", "lang", F.row_number().over(order).alias("nr")).where(F.col("nr") <= SAMPLE)
    # At most SAMPLE keys for each language.
    sample = usable.join(F.broadcast(chosen.select("key", "lang").distinct()), ["key", "lang"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        probability = fit_pieces(pa.array(group["text"], pa.string()), vocabulary_path)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "probability": [probability]})

    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, probability array<double>")
    models = sorted((row.lang, row.probability) for row in fitted.collect())
    probability = np.array([p for _, p in models]).T if models else np.zeros((0, 0))
    return LanguageModel([name for name, _ in models], probability, vocabulary_path)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The language of every whole text: ``key``, ``lang_pred`` and ``score`` (0 to 1).

    One row per input row, repeated rows included.  A null text and one without
    a letter are ``und`` with score 0.  Only the text decides; other columns of
    ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            names, shares = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names, pa.string()), pa.array(shares)], ["key", "lang_pred", "score"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language with at least ``least_score``, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            names, shares = shared.value.predict(batch.column(text))
            yield batch.filter(pa.array((names != UNKNOWN) & (shares >= least_score)))

    return docs.mapInArrow(keep, docs.schema)
