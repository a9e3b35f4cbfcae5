"""Language identification: segmentation sums against enumeration, and held-out accuracy."""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlens.llm import language, queries
from crashlens.llm.vocabulary import byte_characters, default_vocabulary, vocabulary


def _segmentations(word: str) -> Iterator[list[str]]:
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        at = [0, *(k + 1 for k, cut in enumerate(cuts) if cut), len(word)]
        pieces = [word[a:b] for a, b in itertools.pairwise(at)]
        yield [*pieces[:-1], pieces[-1] + "</w>"]


def _log_sum(run: str, logs: dict[str, float]) -> float:
    """The log probability of a run, one place after the other."""
    word = "".join(BYTES[b] for b in run.encode())
    sums = [0.0]
    for end in range(1, len(word) + 1):
        last = "</w>" if end == len(word) else ""
        parts = [sums[a] + logs[word[a:end] + last] for a in range(max(0, end - 40), end) if word[a:end] + last in logs]
        sums.append(float(np.logaddexp.reduce(parts)))
    return sums[-1]


BYTES = {byte: character for character, byte in byte_characters().items()}
TEXTS = [
    *["them", "'s", "12 'm", "<|endoftext|>", "THE Cat's  hat\u00a0on", "x1y2z3", "Été l'été", "日本語、テキスト"],
    *["ab" * 2500, "天地玄黄" * 300, "a" * 63 + " " + "b" * 64 + " " + "c" * 65],
]


def test_scores_of_whole_texts_sum_all_segmentations():
    path = default_vocabulary()
    ids = vocabulary(path).ids
    probability = np.random.default_rng(1).random((len(vocabulary(path).labels), 2)) ** 3 / 100
    model = language.LanguageModel(["one", "two"], probability, path)
    logs = [{label: math.log(probability[token, k]) for label, token in ids.items()} for k in (0, 1)]
    listed = [sum(math.prod(probability[ids[p], 0] for p in s) for s in _segmentations("them") if all(p in ids for p in s))]
    assert np.isclose(_log_sum("them", logs[0]), math.log(listed[0]))
    names, shares = model.predict(pa.array([*TEXTS, None, "", "12 !?"]))
    for text, name, share in zip(TEXTS, names, shares):
        runs = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        one, two = (sum(_log_sum(run, own) for run in runs) for own in logs)
        assert name == ("one" if one >= two else "two"), text
        assert np.isclose(share, 1 / (1 + math.exp(-abs(one - two))) if abs(one - two) < 700 else 1), text
    assert names[-3:].tolist() == ["und"] * 3 and not shares[-3:].any()


def test_unspaced_languages_are_told_apart():
    """Two languages made up for the test, of other characters with some in common, without spaces."""
    rng = np.random.default_rng(2)
    alphabets = [[chr(0x4E00 + k) for k in range(a, a + 60)] for a in (0, 40)]
    path = default_vocabulary()
    texts = [["".join(rng.choice(own, 150)) for _ in range(30)] for own in alphabets]
    model = language.LanguageModel(["one", "two"], np.array([language.fit_pieces(pa.array(t), path) for t in texts]).T, path)
    for length in (200, 5000):
        names, _ = model.predict(pa.array(["".join(rng.choice(own, length)) for own in alphabets]))
        assert names.tolist() == ["one", "two"]


def test_held_out_documents_follow_the_checksum_of_their_id(spark):
    ids = spark.range(300).withColumnRenamed("id", "doc_id").withColumn("held", queries.is_held_out())
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in ids.collect())


def test_held_out_accuracy(spark, sf001):
    found = queries.document_languages(spark, sf001)
    labels = queries.documents(spark, sf001).select("doc_id", "lang")
    held = found.join(labels, "doc_id").where("held_out and lang is not null")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


@pytest.fixture(scope="module")
def small(spark):
    """Rows made up for the test, with a clashing column, nulls and repeated rows."""
    rows = [(k, "the cat sat on the mat with a hat", "en", 1.0) for k in range(3)]
    rows += [(k, "der hund und die katze sind nicht hier", "de", 1.0) for k in range(3, 6)]
    rows += [(6, None, "en", 1.0), (7, "123 !!", None, 1.0), (8, "", "de", 1.0), (9, "the mat", None, 1.0)]
    rows += [(9, "the mat", None, 1.0), (10, "die " * 4000 + "e" * 3000, None, 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_odd_rows(small):
    model = language.fit_languages(small)
    found = [(r.doc_id, r.lang_pred) for r in language.predict_languages(small, model).collect()]
    assert sorted(found)[6:] == [(6, "und"), (7, "und"), (8, "und"), (9, "en"), (9, "en"), (10, "de")]
    kept = language.keep_identified(small, model)
    assert kept.columns == small.columns and kept.count() == 9


def test_no_labelled_rows(small):
    model = language.fit_languages(small.where("false"))
    assert {r.lang_pred for r in language.predict_languages(small, model).collect()} == {"und"}
    assert language.predict_languages(small.where("false"), model).count() == 0
