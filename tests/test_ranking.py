"""Ranking operators against a plain Python sort, on random rows with ties and nulls.

All rows are made up for the test.
"""

from __future__ import annotations

import random

import pytest

from crashlens.operators.ranking import rank_slice, top_k, top_one_per_group


def _order_key(measure, key):
    # measure descending, nulls last; then key ascending, nulls last
    return (measure is None, -(measure or 0), key is None, key or "")


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    keys = [None] + [f"K{i:02d}" for i in range(n)]
    return [(key, rng.choice([None, 1, 2, 2, 3, 5, 5])) for key in keys]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_top_k_and_slice(spark, seed):
    rows = _rows(seed, 30)
    df = spark.createDataFrame(rows, "key string, measure bigint")
    expected = sorted(rows, key=lambda r: _order_key(r[1], r[0]))
    got = [tuple(r) for r in top_k(df, "measure", "key", 7).collect()]
    assert got == [(i + 1, k, m) for i, (k, m) in enumerate(expected[:7])]
    sliced = [tuple(r) for r in rank_slice(df, "measure", "key", 3, 5).collect()]
    assert sliced == [(i + 3, k, m) for i, (k, m) in enumerate(expected[2:5])]


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_top_one_per_group(spark, seed):
    rng = random.Random(seed)
    rows = [
        (rng.choice([None, "A", "B", "C"]), rng.choice([None, "x", "y", "z"]), rng.choice([None, 1, 2, 2, 3]))
        for _ in range(60)
    ]
    # One row per (group, key), as after an aggregation.
    unique = list({(g, k): (g, k, m) for g, k, m in rows}.values())
    df = spark.createDataFrame(unique, "grp string, key string, measure bigint")
    got = {r["grp"]: (r["key"], r["measure"]) for r in top_one_per_group(df, "grp", "measure", "key").collect()}
    expected = {}
    for g in {row[0] for row in unique}:
        best = sorted((r for r in unique if r[0] == g), key=lambda r: _order_key(r[2], r[1]))[0]
        expected[g] = (best[1], best[2])
    assert got == expected
