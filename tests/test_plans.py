"""Plan properties: building a query runs no job; plans hold no Cartesian product or
Python evaluation; pre-aggregated pair counts equal plain joins on random tables;
results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crashlens import entrypoints as ep
from crashlens.operators.relational import pair_count_by
from crashlens.plans import crash_analyses as crash
from crashlens.sources.tables import crash_tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    # Open every table now, so that reading schemas is not counted as building a plan.
    return dict(crash_tables(spark, sf001).items())


def test_scan_reads_only_needed_columns(spark, loaded):
    df = crash.motor_vehicle_units(loaded["units"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<UNIT_DESC_ID:string>" in plan or "struct<UNIT_DESC_ID:string>" in plan


def _random_side(spark, rng, n, groups, name):
    """Random rows made up for the test: a hot key, other keys, null keys and null groups."""
    rows = []
    for _ in range(n):
        key = rng.choice([1, 1, 1, 2, 3, None])  # key 1 is hot; null keys never pair
        rows.append((key, rng.choice(groups + [None])))
    return spark.createDataFrame(rows, f"CRASH_ID bigint, {name} string")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pair_counts_equal_plain_join(spark, seed):
    rng = random.Random(seed)
    left = _random_side(spark, rng, 40, ["a", "b", "c"], "g")
    right = _random_side(spark, rng, 30, ["x", "y"], "h")
    fast = pair_count_by(left, "g", right, "h", "n")
    plain = left.join(right, "CRASH_ID").groupBy("g", "h").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


@pytest.mark.parametrize("name", ["top_makes_speeding", "top_ethnicity_by_body_style", "crash_summary"])
def test_results_do_not_depend_on_partitioning(spark, root, name):
    data_dir = f"{root}/odd"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted((tuple(r) for r in getattr(ep, name)(spark, data_dir).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


PRE_AGGREGATED = [
    "high_fatality_crashes", "top_makes_fatal_no_airbag", "hit_and_run_licensed_makes",
    "makes_by_casualties", "top_ethnicity_by_body_style", "top_zips_alcohol",
    "insured_severe_damage_crashes", "top_makes_speeding", "males_killed_crashes",
    "two_wheelers_charged", "top_car_makes_driver_killed_no_airbag", "hit_and_run_licensed_vehicles",
    "top_state_crashes_without_female", "makes_by_unit_casualties", "top_ethnicity_by_body_style_per_unit",
    "top_zips_alcohol_crashes", "insured_severe_no_property_damage", "top_makes_speeding_by_unit",
    "crash_summary", "licence_profile_by_class",
]


def _hash_exchange_children(plan: str) -> list[str]:
    """The node directly under each hash-partitioning exchange of a plan's tree string."""
    lines = plan.splitlines()
    children = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            depth = line.index("Exchange")
            for below in lines[i + 1:]:
                stripped = below.lstrip(" :+-")
                if stripped and below.index(stripped[0]) > depth:
                    children.append(stripped)
                    break
    return children
