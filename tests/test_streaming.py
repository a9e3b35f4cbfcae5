"""Streaming queries: files arrive in two deliveries, the job restarts in between, and the
final result equals the batch analysis over the whole tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens import entrypoints as ep
from crashlens.plans import crash_analyses as crash
from crashlens.streaming import jobs


def _deliver(spark, source: str, table: str, target: str, half: int) -> None:
    """Append one half of ``table`` (split by a hash of all columns) to ``target`` as four files."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    part = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == half)
    part.repartition(4).write.mode("append").parquet(target)


def _folders(scratch: str, tables: tuple[str, ...]) -> dict[str, str]:
    out = {t: os.path.join(scratch, "in", t) for t in tables}
    for folder in out.values():
        os.makedirs(folder, exist_ok=True)
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_running_count_survives_restart(spark, odd, scratch_dir):
    folders = _folders(scratch_dir, ("units",))
    work = os.path.join(scratch_dir, "work")
    _deliver(spark, odd, "units", folders["units"], 0)
    first = jobs.streaming_motor_vehicle_units(spark, folders, work, max_files_per_trigger=1).collect()
    _deliver(spark, odd, "units", folders["units"], 1)
    final = jobs.streaming_motor_vehicle_units(spark, folders, work, max_files_per_trigger=1)
    expected = crash.motor_vehicle_units(spark.read.parquet(f"{odd}/units.parquet"))
    assert first[0]["unit_count"] < final.collect()[0]["unit_count"]
    assert _rows(final) == _rows(expected)


def test_top_colors_survive_restart(spark, odd, scratch_dir):
    folders = _folders(scratch_dir, ("units",))
    work = os.path.join(scratch_dir, "work")
    _deliver(spark, odd, "units", folders["units"], 1)
    jobs.streaming_top_vehicle_colors(spark, folders, work, max_files_per_trigger=2).collect()
    _deliver(spark, odd, "units", folders["units"], 0)
    final = jobs.streaming_top_vehicle_colors(spark, folders, work, max_files_per_trigger=2)
    expected = crash.top_vehicle_colors(spark.read.parquet(f"{odd}/units.parquet"))
    assert _rows(final) == _rows(expected)


def test_two_stream_crash_counts_whichever_side_arrives_first(spark, odd, scratch_dir):
    folders = _folders(scratch_dir, ("units", "primary_person", "damages"))
    fatal_work = os.path.join(scratch_dir, "fatal")
    damage_work = os.path.join(scratch_dir, "damage")
    # First delivery: all persons and damages, no units yet.
    for table in ("primary_person", "damages"):
        _deliver(spark, odd, table, folders[table], 0)
        _deliver(spark, odd, table, folders[table], 1)
    assert jobs.streaming_high_fatality_crashes(spark, folders, fatal_work).collect()[0][0] == 0
    assert jobs.streaming_insured_severe_damage_crashes(spark, folders, damage_work).collect()[0][0] == 0
    # Then the units arrive, in two parts.
    _deliver(spark, odd, "units", folders["units"], 0)
    jobs.streaming_high_fatality_crashes(spark, folders, fatal_work).collect()
    _deliver(spark, odd, "units", folders["units"], 1)
    fatal = jobs.streaming_high_fatality_crashes(spark, folders, fatal_work, max_files_per_trigger=2)
    damage = jobs.streaming_insured_severe_damage_crashes(spark, folders, damage_work)
    units = spark.read.parquet(f"{odd}/units.parquet")
    persons = spark.read.parquet(f"{odd}/primary_person.parquet")
    damages = spark.read.parquet(f"{odd}/damages.parquet")
    assert _rows(fatal) == _rows(crash.high_fatality_crashes(units, persons))
    assert _rows(damage) == _rows(crash.insured_severe_damage_crashes(units, damages))


def test_continuous_query_picks_up_new_files(spark, odd, scratch_dir):
    folders = _folders(scratch_dir, ("units",))
    work = os.path.join(scratch_dir, "work")
    _deliver(spark, odd, "units", folders["units"], 0)
    query = jobs.start_stream(spark, "motor_vehicle_units", folders, work, interval="1 second")
    try:
        query.processAllAvailable()
        first = jobs.read_result(spark, "motor_vehicle_units", work).collect()[0][0]
        _deliver(spark, odd, "units", folders["units"], 1)
        query.processAllAvailable()
        final = jobs.read_result(spark, "motor_vehicle_units", work)
    finally:
        query.stop()
    expected = crash.motor_vehicle_units(spark.read.parquet(f"{odd}/units.parquet"))
    assert 0 < first < final.collect()[0][0]
    assert _rows(final) == _rows(expected)


def test_state_partitions_apply_to_the_query_only(spark, odd, scratch_dir):
    folders = _folders(scratch_dir, ("units",))
    _deliver(spark, odd, "units", folders["units"], 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = jobs.start_stream(
        spark, "top_vehicle_colors", folders, os.path.join(scratch_dir, "work"), interval=None, state_partitions=3
    )
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3


def test_registered_streams_read_tables_of_several_files(spark, odd, scratch_dir):
    """A table is a folder of part files, and a part with a month-old date arrives after the others."""
    for table in ("units", "primary_person", "damages"):
        df = spark.read.parquet(f"{odd}/{table}.parquet")
        df.repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    first = ep.streaming_motor_vehicle_units(spark, scratch_dir).collect()[0][0]
    more = f"{scratch_dir}/late"
    spark.read.parquet(f"{odd}/units.parquet").coalesce(1).write.parquet(more)
    (part,) = [f for f in os.listdir(more) if f.startswith("part-")]
    os.link(f"{more}/{part}", f"{scratch_dir}/units.parquet/late-{part}")
    old = os.stat(f"{more}/{part}").st_mtime - 30 * 24 * 3600
    os.utime(f"{scratch_dir}/units.parquet/late-{part}", (old, old))
    assert ep.streaming_motor_vehicle_units(spark, scratch_dir).collect()[0][0] == 2 * first > 0
    for name in ("top_vehicle_colors", "high_fatality_crashes", "insured_severe_damage_crashes"):
        assert _rows(getattr(ep, f"streaming_{name}")(spark, scratch_dir)) == _rows(getattr(ep, name)(spark, scratch_dir))
    assert _rows(ep.streaming_units_dedup_ingest(spark, scratch_dir)) == _rows(ep.deduplicate_units(spark, scratch_dir))
