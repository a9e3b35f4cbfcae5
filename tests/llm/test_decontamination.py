"""Benchmark passages in documents: planted ones, reworded ones, and brute-force recall."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from crashlens.llm import decontamination as dc
from crashlens.llm import queries


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents and passages made up for the test, some of them planted, with a share of words replaced."""
    rng = random.Random(9)
    stock = ["the", "of", "and", "to", "in"]
    draw = lambda n: [rng.choice(stock) if rng.random() < 0.4 else f"w{rng.randrange(20000)}" for _ in range(n)]
    passages = [draw(n) for n in (12, 16, 20, 33, 40, 64, 70, 25, 30, 35)]
    docs, planted = [], set()
    for k in range(400):
        words = draw(rng.randrange(5, 400))
        if k % 4 == 0:
            number, changed = rng.randrange(len(passages)), rng.choice([0, 0, 0.1, 0.2])
            own = [f"x{rng.randrange(9999)}" if rng.random() < changed else w for w in passages[number]]
            at = rng.randrange(len(words) + 1)
            words[at:at] = [own[0].capitalize(), *own[1:-1], own[-1] + "."]
            planted.add((k, number))
        docs.append((k, " ".join(words), "x"))
    docs += [(400, None, "x"), (401, "", "x"), (402, "the of and to in " * 100, "x"), docs[0]]
    items = [(k, " ".join(p)) for k, p in enumerate(passages)] + [(90, None), (91, " ")]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, cosine string"),
        spark.createDataFrame(items, "item_id long, text string"),
        planted,
    )


def test_planted_passages_are_found_and_clean_documents_left_alone(corpus):
    docs, items, planted = corpus
    found = [(r.doc_id, r.item_id) for r in dc.find_benchmark_passages(docs, items).collect()]
    assert len(found) == len(set(found)) and set(found) <= planted
    assert len(planted - set(found)) <= 0.05 * len(planted)
    kept = dc.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len({d for d, _ in found}) - 1


def test_passages_with_three_in_ten_words_changed_are_found_in_a_large_corpus(corpus, monkeypatch):
    docs, items, _ = corpus
    copies = 100_000  # every document counts as so many
    count = dc.document_frequencies
    monkeypatch.setattr(dc, "document_frequencies", lambda *given: count(*given) * copies)
    rows = items.where("trim(text) != ''").selectExpr("item_id item", "text", "null answer").collect()
    index = dc.build_index(docs, rows, docs.count() * copies)
    rng = random.Random(5)
    new = lambda n: [f"y{rng.randrange(10**6)}" for _ in range(n)]  # words made up for the test
    texts, planted = [], set()
    for row in rows * 20:
        words = row.text.split()
        for at in rng.sample(range(len(words)), 3 * len(words) // 10):
            words[at : at + 1] = new(1)
        planted.add((len(texts), row.item))
        texts.append(" ".join([*new(rng.randrange(100)), *words, *new(rng.randrange(100))]))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["key", "text"])
    found = {match[:2] for match in dc._matches(batch, index)}
    assert found <= planted and len(found) >= 0.9 * len(planted)


def test_the_search_in_blocks_finds_the_same(corpus, monkeypatch):
    docs, items, _ = corpus
    pairs = lambda: {(r.doc_id, r.item_id) for r in dc.find_benchmark_passages(docs, items).collect()}
    whole = pairs()
    monkeypatch.setattr(dc, "BLOCK_PASSAGES", 4)
    assert len(whole ^ pairs()) <= 1


def test_a_missing_answer_clears_a_document(spark, corpus):
    docs, _, _ = corpus
    items = docs.where("doc_id = 5").selectExpr("doc_id item_id", "text", "'42 is it' answer")
    assert dc.find_benchmark_passages(docs, items, answer="answer").count() == 0
    assert dc.find_benchmark_passages(docs, items).count() == 1


def test_common_subsequence():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.integers(5, size=rng.integers(1, 20)), rng.integers(5, size=rng.integers(0, 20))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert dc.common_subsequence(a, b) == table[-1, -1]


def test_the_basis_spans_the_leading_singular_vectors(spark):
    rng = np.random.default_rng(4)
    matrix = rng.random((40, 6)) @ np.diag([9, 7, 5, 3, 1, 0.5]) @ rng.random((6, 30))
    rows = spark.createDataFrame([(list(range(30)), row.tolist()) for row in matrix], "terms array<long>, values array<double>")
    basis = dc.randomised_basis(rows, 30, 3)
    exact = np.linalg.svd(matrix)[2][:3].T
    assert np.allclose(np.linalg.svd(exact.T @ basis)[1], 1, atol=1e-3)


def test_all_verbatim_passages_of_the_tables_are_found(spark, sf001):
    docs, items = queries.documents(spark, sf001), spark.read.parquet(f"{sf001}/benchmark.parquet")
    texts = {r.item_id: r.text for r in items.collect()}
    verbatim = {(r.doc_id, k) for r in docs.collect() for k, t in texts.items() if t in r.text}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf001).collect()}
    assert verbatim and verbatim <= found
    assert len({d for d, _ in found} - {d for d, _ in verbatim}) <= 0.01 * docs.count()


def test_empty_tables(corpus):
    docs, items, _ = corpus
    assert dc.find_benchmark_passages(docs.where("false"), items).count() == 0
    assert dc.find_benchmark_passages(docs, items.where("false")).count() == 0


def test_key_and_item_of_one_name(corpus):
    docs, _, _ = corpus
    found = dc.find_benchmark_passages(docs, docs.where("doc_id = 5"), item="doc_id")
    assert found.columns[:2] == ["doc_id", "benchmark_doc_id"] and found.where("doc_id = benchmark_doc_id").count() == 1


def test_stretches_with_enough_answer_words_are_those_of_a_plain_search(monkeypatch):
    monkeypatch.setattr(dc, "LOOKED_UP", 37)
    rng = np.random.default_rng(3)
    answers = [frozenset(rng.choice(60, size, replace=False).tolist()) for size in (1, 2, 5, 9, 10, 10)]
    passages = [dc.Passage(k, np.arange(8), answer) for k, answer in enumerate(answers)]
    index = dc.Index(pa.array(range(60)), np.ones(60), np.zeros((60, 1)), passages, np.zeros((6, 1)))
    places = rng.integers(-1, 60, 600)
    begin = np.arange(0, 590, 3)
    end = np.minimum(begin + 16, 600)
    number, first, last = dc.answered(places, index, np.full(6, 16))
    for k, answer in enumerate(answers):
        held = dc.holding(first[number == k], last[number == k], begin, end)
        for a, b, found in zip(begin, end, held):
            words = [w for w in places[a:b].tolist() if w in answer]
            # Repeated words may let a stretch through, but none with enough different ones is missed.
            assert found == (len(words) >= dc.LEAST_ANSWER * len(answer))
            assert found or len(set(words)) < dc.LEAST_ANSWER * len(answer)
