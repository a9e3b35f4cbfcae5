"""Relational building blocks shared by the analyses.

The analyses that pair rows of two or three tables "within the same crash"
(every unit row with every person row of its crash) never build that product.
Each side is first reduced to per-crash counts or sums (eager aggregation,
Yan and Larson, VLDB 1995); the reduced sides are joined on ``CRASH_ID`` and
the products of the weights summed.  This matters at scale: one mass incident
can hold a large share of all units, and the plain join would emit
units x persons rows for it inside one task, whereas the partial aggregate
before each exchange folds that crash into one row per group value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CRASH = "CRASH_ID"


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One row holding the number of rows of ``df`` (0 when empty), as ``bigint``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def count_distinct_values(df: DataFrame, cols: str | Sequence[str], name: str) -> DataFrame:
    """Number of distinct values of ``cols``, a null value counting as one value.

    ``count(DISTINCT x)`` skips nulls; grouping keeps them, so this counts the
    groups of a ``distinct`` instead.
    """
    return count_rows(df.select(*_names(cols)).distinct(), name)


def distinct_keys(df: DataFrame, cols: str | Sequence[str] = CRASH) -> DataFrame:
    """Distinct values of ``cols``; the partial aggregate folds hot keys before the shuffle."""
    return df.select(*_names(cols)).distinct()


def partitioned_by(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """``df`` partitioned by ``cols`` into the session's number of shuffle partitions.

    Adaptive execution would merge partitions by their compressed size, and rows
    full of repeated labels take many times that in a task's memory; it leaves a
    given number alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_names(cols))


def distinct_within(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Distinct rows of ``df``, partitioned and sorted by ``cols``.

    Whole rows are shuffled and sorted once, and a later join on ``cols`` needs
    neither again.
    """
    copies = Window.partitionBy(*_names(cols), *[c for c in df.columns if c not in _names(cols)]).orderBy(*_names(cols))
    numbered = partitioned_by(df, cols).withColumn("_copy", F.row_number().over(copies))
    return numbered.where("_copy = 1").drop("_copy")


def keys_in_both(left: DataFrame, right: DataFrame, cols: str | Sequence[str] = CRASH) -> DataFrame:
    """Distinct key values present in both inputs (an intersection of key sets).

    Both sides are deduplicated first, so the join pairs unique keys: no row
    multiplication and no skew, however many rows a key has.
    """
    keys = _names(cols)
    return distinct_keys(left, keys).join(distinct_keys(right, keys), keys, "inner")


def weights_per(
    df: DataFrame,
    keys: str | Sequence[str],
    weights: dict[str, Column] | None = None,
    count_name: str = "n",
) -> DataFrame:
    """Rows per ``keys`` as ``count_name`` plus any extra aggregate ``weights``."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if weights:
        aggs += [expr.alias(name) for name, expr in weights.items()]
    return df.groupBy(*_names(keys)).agg(*aggs)


def pair_count_by(
    left: DataFrame,
    left_group: str | Sequence[str] | None,
    right: DataFrame,
    right_group: str | Sequence[str] | None,
    name: str,
    key: str | Sequence[str] = CRASH,
) -> DataFrame:
    """Number of (left row, right row) pairs with equal ``key``, per group values.

    Equivalent to ``left.join(right, key).groupBy(groups).count()`` (null group
    values form groups; null keys never pair) without building the product:
    both sides are counted per (key, group) and the counts multiplied.
    """
    keys = _names(key)
    lg = _names(left_group) if left_group else []
    rg = _names(right_group) if right_group else []
    lw = weights_per(left, keys + lg, count_name="_n_left")
    rw = weights_per(right, keys + rg, count_name="_n_right")
    product = F.col("_n_left") * F.col("_n_right")
    return lw.join(rw, keys, "inner").groupBy(*(lg + rg)).agg(F.sum(product).alias(name))
