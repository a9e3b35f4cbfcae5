"""Writers for derived tables, quarantine folders and text reports.

Derived tables are written with Spark's ``overwrite`` mode, which replaces the
previous version at the target path as one job.  Tables keyed by a column are
sorted on it within each output file, so Parquet row-group min/max statistics
let readers skip row groups when they look up keys.  The rows keep the
partitioning the plan already has (the derived tables come out of an
aggregation or join on their key), so writing adds no shuffle; range
partitioning would add a sampling job that recomputes the whole plan.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    key: str | list[str] | None = None,
    fmt: str = "parquet",
    partitions: int | None = None,
) -> None:
    """Write ``df`` to ``path``, replacing an earlier version.

    With ``key``, rows are sorted by it within each file.  ``partitions``
    asks for that many files, hash-partitioned on ``key`` (one shuffle).
    """
    out = df
    if key is not None:
        keys = [key] if isinstance(key, str) else list(key)
        if partitions:
            out = out.repartition(partitions, *keys)
        out = out.sortWithinPartitions(*keys)
    elif partitions:
        out = out.repartition(partitions)
    out.write.mode("overwrite").format(fmt).save(path)


def write_bucketed_table(
    df: DataFrame,
    path: str,
    table_name: str,
    key: str | list[str],
    buckets: int,
    fmt: str = "parquet",
) -> None:
    """Save ``df`` as catalog table ``table_name`` at ``path``, bucketed and sorted by ``key``.

    Later joins and aggregations on ``key`` between tables bucketed the same
    way read matching buckets side by side, with no shuffle.  Replaces an
    earlier version of the table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    (
        df.write.mode("overwrite")
        .format(fmt)
        .option("path", path)
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .saveAsTable(table_name)
    )


@functools.cache
def _one_machine_work_dir() -> str:
    """A new temporary folder, the same one for every job of this process."""
    return tempfile.mkdtemp(prefix="crashlens-work-")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``; jobs that cut lineage or keep
    streaming progress write below it, never to a machine-local folder.  Only
    when the application runs on one machine (a ``local`` master) and the
    setting is unset does it fall back to a new temporary folder, which that
    one machine shares with itself.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = _one_machine_work_dir()
    return configured.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the folder the cluster shares."""
    return f"{shared_work_dir(spark)}/crashlens/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read of the table instead of
    the work that made it, and Spark knows the table's true size when it later
    chooses between a broadcast and a shuffled join.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
