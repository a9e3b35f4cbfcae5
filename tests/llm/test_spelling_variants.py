"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from crashlens.llm import spelling_variants as sv


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _expected(words: list[str], min_count: int, ratio: int) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(w for w in words if w).items() if c >= min_count}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def _words() -> list[str | None]:
    """Made-up words with frequent ones, misspellings of them, repeated letters, accents and very long ones."""
    rng = random.Random(3)
    words: list[str | None] = [None, "", "a", "a", "aaaa", "aaaa", "aaa", "aaa", "x" * 5000, "x" * 5000, "x" * 5001, "x" * 5001]
    for length in (3, 7, 8):
        for _ in range(30):
            word = "".join(rng.choices("abcéÀ", k=length))
            for times in (400, 25, 2):
                words += [word] * times
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "b", "é"]) + word[at + rng.randrange(2) :]
    return words


@pytest.mark.parametrize("part_blocks", [sv.PART_BLOCKS, 30])
def test_near_words_forms_and_roots_equal_those_of_all_pairs(spark, monkeypatch, part_blocks):
    monkeypatch.setattr(sv, "PART_BLOCKS", part_blocks)
    words = _words()
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, near string").repartition(4)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in sv.spelling_variants(table).collect()}
    assert got == _expected(words, 2, 10)
    assert any(form and root != form for _, _, form, _, root in got.values()), "no chain of forms in the test"


def test_words_are_whole_runs_of_letters(spark):
    rows = [(1, "Straßenbahn, ÉTÉ-ÉTERNEL abcdefg's ABCDEFGH1abcdefg short"), (2, None), (3, ""), (None, "Ordinary")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.word) for r in sv.words_of(docs).collect())
    assert got == sorted(
        [("1", w) for w in ("straßenbahn", "Éternel")]
        + [("1", "abcdefg"), ("1", "abcdefg"), ("1", "abcdefgh"), ("None", "ordinary")]
    )


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
