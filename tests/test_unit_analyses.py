"""The unit-grain analyses agree with SQL on the shared tables and the odd tables."""

from __future__ import annotations

import pytest

from crashlens import entrypoints as ep
from crashlens.plans import unit_analyses as unit
from tests.oracle import assert_same

CASES = [
    ("males_killed_crashes", unit.MALES_KILLED_CRASHES_SQL),
    ("two_wheelers_charged", unit.TWO_WHEELERS_CHARGED_SQL),
    ("top_car_makes_driver_killed_no_airbag", unit.TOP_CAR_MAKES_DRIVER_KILLED_NO_AIRBAG_SQL),
    ("hit_and_run_licensed_vehicles", unit.HIT_AND_RUN_LICENSED_VEHICLES_SQL),
    ("top_state_crashes_without_female", unit.TOP_STATE_CRASHES_WITHOUT_FEMALE_SQL),
    ("makes_by_unit_casualties", unit.MAKES_BY_UNIT_CASUALTIES_SQL),
    ("top_ethnicity_by_body_style_per_unit", unit.TOP_ETHNICITY_BY_BODY_STYLE_PER_UNIT_SQL),
    ("top_zips_alcohol_crashes", unit.TOP_ZIPS_ALCOHOL_CRASHES_SQL),
    ("insured_severe_no_property_damage", unit.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL),
    ("top_makes_speeding_by_unit", unit.TOP_MAKES_SPEEDING_BY_UNIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, root, folder, name, sql):
    data_dir = f"{root}/{folder}"
    assert_same(getattr(ep, name)(spark, data_dir), data_dir, sql)
