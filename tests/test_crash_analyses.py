"""The crash-grain analyses agree with plain-join SQL on the shared tables and the odd tables."""

from __future__ import annotations

import pytest

from crashlens import entrypoints as ep
from crashlens.plans import crash_analyses as crash
from tests.oracle import assert_same

CASES = [
    ("high_fatality_crashes", crash.HIGH_FATALITY_CRASHES_SQL),
    ("motor_vehicle_units", crash.MOTOR_VEHICLE_UNITS_SQL),
    ("top_makes_fatal_no_airbag", crash.TOP_MAKES_FATAL_NO_AIRBAG_SQL),
    ("hit_and_run_licensed_makes", crash.HIT_AND_RUN_LICENSED_MAKES_SQL),
    ("top_state_non_female", crash.TOP_STATE_NON_FEMALE_SQL),
    ("makes_by_casualties", crash.MAKES_BY_CASUALTIES_SQL),
    ("top_ethnicity_by_body_style", crash.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    ("top_zips_alcohol", crash.TOP_ZIPS_ALCOHOL_SQL),
    ("insured_severe_damage_crashes", crash.INSURED_SEVERE_DAMAGE_CRASHES_SQL),
    ("top_vehicle_states", crash.TOP_VEHICLE_STATES_SQL),
    ("top_vehicle_colors", crash.TOP_VEHICLE_COLORS_SQL),
    ("top_makes_speeding", crash.TOP_MAKES_SPEEDING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, root, folder, name, sql):
    data_dir = f"{root}/{folder}"
    assert_same(getattr(ep, name)(spark, data_dir), data_dir, sql)
