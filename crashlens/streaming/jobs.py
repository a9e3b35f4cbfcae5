"""Streaming jobs: start a query over arriving table files, or run it over what is there.

Each job takes the folders the tables' files arrive in and a work folder for
its checkpoint and output.  :func:`start_stream` starts a query that keeps
running (one micro-batch per interval); the ``streaming_*`` functions process
everything available, stop, and return the published result.  Either way a
restart with the same work folder resumes from the checkpoint and processes
only files that arrived since.  Micro-batches take files of about
:data:`~crashlens.streaming.queries.BATCH_BYTES` in all, or at most
``max_files_per_trigger`` files where that is given, so a large backlog is
worked off in bounded batches instead of one giant first batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.operators.relational import count_rows
from crashlens.sources.tables import schema_of
from crashlens.streaming import queries as Q


def _sources(spark, folders, max_files, *tables: str) -> list[DataFrame]:
    return [
        Q.stream_table(spark, folders[table], table, max_files)
        for table in tables
    ]


def _start_motor_vehicle_units(spark, folders, work, max_files, interval) -> StreamingQuery:
    (units,) = _sources(spark, folders, max_files, "units")
    return Q.run_complete_to_table(
        Q.motor_vehicle_count(units), f"{work}/result", f"{work}/checkpoint", interval=interval
    )


def _start_top_vehicle_colors(spark, folders, work, max_files, interval, k=10) -> StreamingQuery:
    (units,) = _sources(spark, folders, max_files, "units")
    return Q.run_complete_to_table(
        Q.color_counts(units),
        f"{work}/result",
        f"{work}/checkpoint",
        finish=lambda counts: Q.top_colors(counts, k),
        interval=interval,
    )


def _start_units_dedup_ingest(spark, folders, work, max_files, interval) -> StreamingQuery:
    (units,) = _sources(spark, folders, max_files, "units")
    return Q.run_append_to_files(
        Q.distinct_units(units), f"{work}/table", f"{work}/checkpoint", interval=interval
    )


def _start_high_fatality_crashes(spark, folders, work, max_files, interval) -> StreamingQuery:
    units, persons = _sources(spark, folders, max_files, "units", "primary_person")
    return Q.run_append_to_files(
        Q.high_fatality_crash_ids(units, persons), f"{work}/crashes", f"{work}/checkpoint", interval=interval
    )


def _start_insured_severe_damage_crashes(spark, folders, work, max_files, interval) -> StreamingQuery:
    units, damages = _sources(spark, folders, max_files, "units", "damages")
    return Q.run_append_to_files(
        Q.insured_severe_damage_crash_ids(units, damages),
        f"{work}/crashes",
        f"{work}/checkpoint",
        interval=interval,
    )


STARTERS: dict[str, Callable[..., StreamingQuery]] = {
    "motor_vehicle_units": _start_motor_vehicle_units,
    "top_vehicle_colors": _start_top_vehicle_colors,
    "units_dedup_ingest": _start_units_dedup_ingest,
    "high_fatality_crashes": _start_high_fatality_crashes,
    "insured_severe_damage_crashes": _start_insured_severe_damage_crashes,
}


def start_stream(
    spark: SparkSession,
    name: str,
    folders: dict[str, str],
    work: str,
    interval: str | None = "1 minute",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start streaming query ``name`` (a key of :data:`STARTERS`) and return its handle.

    With ``interval`` the query keeps running until stopped; ``None`` makes it
    process what is available and stop.  The published result is read with
    :func:`read_result`.  ``state_partitions`` sets how many partitions the
    query's state is split into when it first starts (Spark keeps that number
    in the checkpoint); by default the session's shuffle partition count.  It
    applies to this query only: the query captures the session's settings
    when it starts, and the session's own value is restored right after.
    """
    Q.use_rocksdb_state(spark)
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        return STARTERS[name](spark, folders, work, max_files_per_trigger, interval)
    finally:
        spark.conf.set(key, previous)


def read_result(spark: SparkSession, name: str, work: str) -> DataFrame:
    """The result streaming query ``name`` has published so far in ``work``."""
    if name == "motor_vehicle_units":
        result = Q.read_newest(spark, f"{work}/result", "unit_count bigint")
        # Before any file arrives the running count is 0.
        return result.agg(F.coalesce(F.max("unit_count"), F.lit(0)).cast("bigint").alias("unit_count"))
    if name == "top_vehicle_colors":
        return Q.read_newest(spark, f"{work}/result", "rank bigint, color string, unit_count bigint")
    if name == "units_dedup_ingest":
        return Q.read_or_empty(spark, f"{work}/table", schema_of("units"))
    crashes = Q.read_or_empty(spark, f"{work}/crashes", "CRASH_ID bigint")
    return count_rows(crashes, "crash_count")


def _run_available(spark, name, folders, work, max_files, state_partitions) -> DataFrame:
    query = start_stream(spark, name, folders, work, None, max_files, state_partitions)
    query.awaitTermination()
    return read_result(spark, name, work)


def streaming_motor_vehicle_units(
    spark: SparkSession,
    folders: dict[str, str],
    work: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Running count of motor-vehicle unit rows; returns the count after all available files."""
    return _run_available(
        spark, "motor_vehicle_units", folders, work, max_files_per_trigger, state_partitions
    )


def streaming_top_vehicle_colors(
    spark: SparkSession,
    folders: dict[str, str],
    work: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Per-colour running counts; publishes and returns the top ten after all available files."""
    return _run_available(
        spark, "top_vehicle_colors", folders, work, max_files_per_trigger, state_partitions
    )


def streaming_units_dedup_ingest(
    spark: SparkSession,
    folders: dict[str, str],
    work: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append each distinct unit once to a clean table; returns that table."""
    return _run_available(
        spark, "units_dedup_ingest", folders, work, max_files_per_trigger, state_partitions
    )


def streaming_high_fatality_crashes(
    spark: SparkSession,
    folders: dict[str, str],
    work: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Crashes with a male person and a unit with more than two deaths, over two streams."""
    return _run_available(
        spark, "high_fatality_crashes", folders, work, max_files_per_trigger, state_partitions
    )


def streaming_insured_severe_damage_crashes(
    spark: SparkSession,
    folders: dict[str, str],
    work: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Crashes with a no-property record and an insured, severely damaged unit, over two streams."""
    return _run_available(
        spark, "insured_severe_damage_crashes", folders, work, max_files_per_trigger,
        state_partitions,
    )
