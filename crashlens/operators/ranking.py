"""Deterministic rankings: top-k, rank slices, top-one-per-group, top-N membership.

Every ranking orders by its measure descending (nulls last) and breaks ties by
its key ascending in code-point order (nulls last), so results never depend on
partitioning or task timing.  Ranks are ``bigint`` and are computed *after*
the limit: ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``, which
keeps only k rows per task before merging, and the numbering window then sees
at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def top_k(
    df: DataFrame,
    measure: str,
    key: str | Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, numbered 1..k in ``rank_col``.

    ``df`` should hold one row per ``key`` (an aggregate); the tie-break on
    ``key`` then makes the order total.
    """
    keys = _keys(key)
    order = _order(measure, keys)
    top = df.orderBy(*order).limit(k)
    # The window sees at most k rows, so numbering them in one partition is cheap.
    numbered = F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(rank_col)
    return top.select(numbered, *[F.col(c) for c in df.columns])


def rank_slice(
    df: DataFrame,
    measure: str,
    key: str | Sequence[str],
    first: int,
    last: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Positions ``first`` to ``last`` (1-based, inclusive) of the ranking; fewer if fewer rows."""
    return top_k(df, measure, key, last, rank_col).filter(F.col(rank_col) >= first)


def top_one_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    measure: str,
    key: str | Sequence[str],
) -> DataFrame:
    """For each ``group`` value (null included), the row with the largest ``measure``.

    Planned as a window partitioned by ``group`` behind a ``WindowGroupLimit``,
    so each task keeps only its local winner per group before the exchange.
    """
    order = _order(measure, _keys(key))
    w = Window.partitionBy(*[F.col(g) for g in _keys(group)]).orderBy(*order)
    return (
        df.withColumn("_position", F.row_number().over(w))
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def top_values(df: DataFrame, column: str, k: int, count_col: str = "unit_count") -> DataFrame:
    """The ``k`` most frequent non-null values of ``column`` with their row counts, ranked."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_col)
    )
    return top_k(counts, count_col, column, k)


def keep_top_members(df: DataFrame, column: str, members: DataFrame, member_col: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``members`` (a top-k result).

    ``members`` comes from a ``limit(k)``, so its size is bounded by k and it is
    broadcast: the big side is filtered in place with no shuffle, and Spark
    never pulls the list through the driver.
    """
    small = F.broadcast(members.select(F.col(member_col).alias("_member")))
    return df.join(small, F.col(column) == F.col("_member"), "left_semi")
