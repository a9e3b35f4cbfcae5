"""Repeated vehicles, the casualty cube and the airbag comparison against SQL and rows worked out by hand."""

from __future__ import annotations

import pytest

from crashlens import entrypoints as ep
from crashlens.plans import vehicles
from tests.oracle import assert_same

CASES = {
    "repeat_vehicles": vehicles.REPEAT_VEHICLES_SQL,
    "casualty_cube": vehicles.CASUALTY_CUBE_SQL,
    "airbag_effect": vehicles.AIRBAG_EFFECT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_results_match_sql(spark, root, folder, name):
    data_dir = f"{root}/{folder}"
    assert_same(getattr(ep, name)(spark, data_dir), data_dir, CASES[name])


def test_a_vehicle_is_followed_over_a_chain_of_misread_numbers(spark):
    """Numbers made up for the test: the last two differ in two places and meet over the first."""
    base = "A" * 17
    rows = [(1, 1, base), (2, 1, f" {base.lower()} "), (3, 1, "B" + base[1:]), (4, 1, base[:-1] + "C"), (4, 1, base[:-1] + "C")]
    rows += [(5, 1, "Z" * 17), (5, 2, "Z" * 17), (6, 1, base[1:]), (7, 1, None), (8, 1, "BB" + "D" * 15)]
    found = vehicles.repeat_vehicles(spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, VIN string")).collect()
    assert sorted((r.CRASH_ID, r.vehicle, r.crash_count) for r in found) == [(k, base, 4) for k in (1, 2, 3, 4)]


def test_near_numbers_meet_with_one_shuffle_of_each_part(spark):
    """Numbers made up for the test: each base, and one copy for every place with another character there."""
    def differ(a, b):
        return sum(x != y for x, y in zip(a, b))

    bases = ["1HGCM82633A004352", "5YJSA1E26HF000337"]
    numbers = bases + [b[:k] + "Q" + b[k + 1:] for b in bases for k in range(17)] + ["1HGCM82633A00QQQ2"]
    links = vehicles.near_numbers(spark.createDataFrame([(n,) for n in numbers], "vin string"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    found = {frozenset(r) for r in links.collect()}
    assert all(differ(*pair) == 1 for pair in found)
    assert {frozenset((b, n)) for b in bases for n in numbers if differ(b, n) == 1} <= found


def test_no_units(spark):
    assert vehicles.repeat_vehicles(spark.createDataFrame([], "CRASH_ID long, UNIT_NBR int, VIN string")).count() == 0


def test_subtotals_are_not_made_per_crash(spark, odd):
    plan = ep.casualty_cube(spark, odd)._jdf.queryExecution().executedPlan().toString()
    expanded = [line for line in plan.splitlines() if " Expand " in line]
    assert expanded and not any("CRASH_ID" in line for line in expanded)
