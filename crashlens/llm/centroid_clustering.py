"""Clusters of vectors around centroids (Lloyd's algorithm), exact in whole numbers.

Vectors are stored without loss as codes: each block of :data:`BLOCK` dimensions
has a dictionary of the distinct subvectors that occur there, and a vector is a
code for each block.  In every round, the distances of all distinct subvectors to
the centroids are computed once, and a vector's distance is the sum of those that
its codes name.  Likewise, a centroid's sum counts each subvector's codes.

Each unit of up to 10,000 vectors carries its own dictionaries, so a task holds
one unit at a time and nothing is broadcast but the centroids, however many
different values the vectors have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.sinks import written


#: Dimensions that share a dictionary, and vectors that do.
BLOCK, UNIT = 2, 10_000
#: Larger components could overflow a squared distance.
LARGEST = 1 << 27


def whole_vectors(table: DataFrame, dimensions: int, scale: int, vector: str, key: str) -> DataFrame:
    """``key`` and ``vector`` with each component x as floor(scale * x); unusable vectors are left out."""
    usable = F.forall(vector, lambda x: F.abs(x.cast("double")) < LARGEST / scale)
    kept = table.where((F.size(vector) == dimensions) & usable)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return kept.select(F.col(key).cast("long").alias("key"), whole.alias("vector"))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, UNIT):
            batch = whole.slice(start, UNIT)
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            blocks = []
            for first in range(0, vectors.shape[1], BLOCK):
                values, codes = np.unique(vectors[:, first : first + BLOCK], axis=0, return_inverse=True)
                blocks.append({"values": values.ravel(), "codes": codes.ravel().astype(np.int32)})
            kind = pa.list_(pa.struct({"values": pa.list_(pa.int64()), "codes": pa.list_(pa.int32())}))
            keys = pa.array([batch.column("key").to_numpy()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, pa.array([blocks], kind)], ["keys", "blocks"])


def _units(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[np.ndarray, list]]:
    """Each unit's keys, and the first dimension, distinct subvectors and codes of its blocks."""
    for batch in batches:
        for keys, blocks in zip(batch.column("keys"), batch.column("blocks")):
            values, codes = (blocks.values.field(name) for name in ("values", "codes"))
            yield keys.values.to_numpy(), [
                (first, values[k].values.to_numpy().reshape(-1, min(BLOCK, dimensions - first)), codes[k].values.to_numpy())
                for k, first in enumerate(range(0, dimensions, BLOCK))
            ]


def _nearest(blocks: list, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector (the first among equals), and its squared distance."""
    total = np.zeros((len(blocks[0][2]), len(centroids)), np.int64)
    for first, values, codes in blocks:
        apart = values[:, None, :] - centroids[None, :, first : first + values.shape[1]]
        total += (apart**2).sum(axis=2)[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(cluster)), cluster]


def _totals(units: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each cluster, the sum of its vectors by dimension, their number and their summed distance."""
    k, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 2), np.int64)
        for _, blocks in _units(batches, dimensions):
            cluster, distance = _nearest(blocks, centroids)
            for first, values, codes in blocks:
                times = np.bincount(cluster * len(values) + codes, minlength=k * len(values)).reshape(k, -1)
                total[:, first : first + values.shape[1]] += times @ values
            total[:, -2] += np.bincount(cluster, minlength=k)
            np.add.at(total[:, -1], cluster, distance)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

    sums = units.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    result = np.zeros(k * (dimensions + 2), np.int64)
    # One row for each component of a centroid at most.
    for row in sums.collect():
        result[row.place] = row.total
    return result.reshape(k, -1)


def cluster_vectors(
    table: DataFrame,
    dimensions: int,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    vector: str = "embedding",
    key: str = "vec_id",
) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` of assigning vectors and moving centroids.

    Components count as floor(``scale`` * x).  The first centroids are the
    vectors whose ``key`` has the smallest SHA-256 together with ``seed``; a
    centroid moves to the floor of its vectors' mean, and one without vectors
    stays.  Ties go to the centroid with the smaller number.

    Returns ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``, one row per usable row, repeated rows included.  Left out are
    vectors that are null, have another length, or have a component that is null,
    not finite or beyond 2**27 / ``scale``.  ``key`` is an integer and not null.
    With fewer vectors than ``clusters``, each starts one; without any, the
    result is empty.
    """
    vectors = whole_vectors(table, dimensions, scale, vector, key)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = vectors.orderBy(name, "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dimensions)
    units = written(vectors.mapInArrow(_encode, "keys array<long>, blocks array<struct<values array<long>, codes array<int>>>"), "vectors")
    for _ in range(rounds if first else 0):
        totals = _totals(units, centroids)
        counts = totals[:, -2:-1]
        centroids = np.where(counts > 0, totals[:, :-2] // np.maximum(counts, 1), centroids)
    inertias = _totals(units, centroids)[:, -1].tolist() if first else []

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, blocks in _units(batches, dimensions):
            cluster, distance = _nearest(blocks, centroids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(cluster, pa.int32()), pa.array(distance)], [key, "cluster", "distance"]
            )

    found = [(k, inertia, sum(inertias), centroids[k].tolist()) for k, inertia in enumerate(inertias)]
    of_cluster = table.sparkSession.createDataFrame(
        found, "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    )
    assigned = units.mapInArrow(assign, f"`{key}` long, cluster int, distance long")
    # One row for each cluster.
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
