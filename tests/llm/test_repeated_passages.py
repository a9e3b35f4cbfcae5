"""Removal of repeated passages against a plain search."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from crashlens.llm import repeated_passages as rp


def plain_kept(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in texts.items()}
    seen, result = set(), {}
    for key in sorted(words):
        covered = set()
        for k in range(len(words[key]) - 19):
            window = tuple(words[key][k : k + 20])
            if window in seen:
                covered.update(range(k, k + 20))
            seen.add(window)
        kept = [w for k, w in enumerate(words[key]) if k not in covered]
        result[key] = len(words[key]), len(covered), " ".join(kept)
    return result


def test_against_a_plain_search(spark):
    rng = random.Random(4)
    draw = lambda n: " ".join(rng.choice(["a", "b", "the", "É", "c."]) + str(rng.randrange(40)) for _ in range(n))
    passages = [draw(n) for n in (19, 20, 21, 55, 120)]
    texts: list[str | None] = [None, "", "a", "one " * 70, "x y " * 40, draw(20), draw(3000)]
    for _ in range(80):
        parts = [draw(rng.randrange(30)), rng.choice(passages), draw(rng.randrange(5)), rng.choice(passages)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += texts[-3:]
    rows = [(k - 5, t, "x") for k, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, kept string").repartition(5)
    found = rp.remove_repeats(docs).collect()
    assert len(found) == len(rows) + 1
    expected = plain_kept({k: t for k, t, _ in rows})
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_equal_hashes_of_different_windows(monkeypatch):
    monkeypatch.setattr(rp, "_run_hashes", lambda values, starts, counts: np.zeros(len(starts), np.uint64))
    codes = np.array([1, 2, 3, 4, 1, 2, 3, 4, 3, 4])
    starts, ones = np.arange(0, 10, 2), np.zeros(5, np.int64)
    repeated = rp._repeats(codes, starts, np.full(5, 2), ones, starts)
    assert repeated.tolist() == [False, False, True, True, True]


def test_buckets_too_large_for_a_task_are_dealt_again(spark, monkeypatch):
    rng = random.Random(5)
    draw = lambda n: " ".join(f"w{rng.randrange(500)}" for _ in range(n))
    # One passage in every text, and in many different passages one word triple, which is their minimiser.
    passage = draw(30)
    triple = min((f"x{k} y z" for k in range(5000)), key=lambda t: rp._triples(rp._named(pa.array(t.split())))[0])
    texts = [f"{draw(12)} {passage} {draw(19)} {triple} {draw(25)}" for _ in range(300)]
    texts += [*texts[:20], "same " * 90]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(48)
    deals = []
    solved = rp._solved
    monkeypatch.setattr(rp, "_solved", lambda dealt, deal, size: deals.append(deal) or solved(dealt, deal, size))
    covered: dict[int, set[int]] = {}
    for r in rp.repeated_ranges(docs, bucket_bytes=2000).collect():
        covered.setdefault(r.key, set()).update(range(r.begin, r.stop))
    assert len(deals) > 2
    expected = {k: n for k, (_, n, _) in plain_kept(dict(enumerate(texts))).items() if n}
    assert {k: len(places) for k, places in covered.items()} == expected


def test_empty_table(spark):
    assert rp.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_column_is_kept_whatever_its_name(spark):
    passage = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, passage, "x"), (2, f"a {passage}", "y")], "doc_id long, text string, _ranges string")
    assert sorted(map(tuple, rp.replace_repeated(docs).collect())) == [(1, passage, "x"), (2, "a", "y")]
