"""Clusters against plain Python whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from crashlens.llm import centroid_clustering as cc
from crashlens.llm import queries


def _expected(rows: list[tuple], dimensions: int, clusters: int, rounds: int) -> dict[int, tuple]:
    kept = {
        k: [math.floor(64 * x) for x in v]
        for k, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    }
    order = sorted(kept, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centroids = [kept[k] for k in order[:clusters]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))[::-1]

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[0], []).append(v)
        for k, group in groups.items():
            centroids[k] = [sum(column) // len(group) for column in zip(*group)]
    found = {k: nearest(v) for k, v in kept.items()}
    inertia = [sum(d for c, d in found.values() if c == k) for k in range(len(centroids))]
    return {k: (c, d, inertia[c], sum(inertia), centroids[c]) for k, (c, d) in found.items()}


def _rows(dimensions: int) -> list[tuple]:
    rng = random.Random(5)
    rows = [(k, [rng.gauss(k % 4, 0.3) for _ in range(dimensions)]) for k in range(300)]
    rows += [(k, rows[7][1]) for k in range(300, 400)]
    good = [0.5] * dimensions
    bad = [None, [], good[1:], [None, *good[1:]], [math.nan, *good[1:]], [-math.inf, *good[1:]]]
    return rows + [(1000 + k, v) for k, v in enumerate(bad)]


@pytest.mark.parametrize("dimensions", [6, 5])
def test_clusters_equal_those_of_plain_whole_numbers(spark, monkeypatch, dimensions):
    monkeypatch.setattr(cc, "UNIT", 37)
    rows = _rows(dimensions)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as cluster", "2 as key")
    found = cc.cluster_vectors(table.repartition(5), dimensions, clusters=7).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == _expected(rows, dimensions, 7, 3)


def test_few_vectors_and_none(spark):
    kind = "vec_id long, embedding array<float>"
    two = cc.cluster_vectors(spark.createDataFrame([(1, [0.5]), (1, [0.5]), (2, [9.0])], kind), 1).collect()
    assert len(two) == 3 and {r.inertia for r in two} == {0}
    assert cc.cluster_vectors(spark.createDataFrame([], kind), 1).collect() == []


def test_clusters_of_the_embeddings_table(spark, root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/sf0.001/embeddings.parquet").collect()]
    expected = {
        k: (*found[:4], hashlib.sha256(",".join(map(str, found[4])).encode()).hexdigest())
        for k, found in _expected(rows, 64, 16, 3).items()
    }
    found = queries.vector_clusters(spark, f"{root}/sf0.001").collect()
    assert {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in found} == expected
