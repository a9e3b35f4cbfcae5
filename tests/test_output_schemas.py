"""Each query returns exactly its documented columns and types."""

from __future__ import annotations

import pytest

from crashlens import entrypoints as ep
from crashlens.sources.tables import TABLE_SCHEMAS

UNITS = [(name, dtype.simpleString()) for name, dtype in TABLE_SCHEMAS["units"].items()]
RANKED = [("rank", "bigint")]

EXPECTED = {
    "high_fatality_crashes": [("crash_count", "bigint")],
    "motor_vehicle_units": [("unit_count", "bigint")],
    "top_makes_fatal_no_airbag": RANKED + [("make", "string"), ("pair_count", "bigint")],
    "hit_and_run_licensed_makes": [("make_count", "bigint")],
    "top_state_non_female": [("state", "string"), ("person_count", "bigint")],
    "makes_by_casualties": RANKED + [("make", "string"), ("casualties", "bigint")],
    "top_ethnicity_by_body_style": [("body_style", "string"), ("ethnicity", "string")],
    "top_zips_alcohol": RANKED + [("zip", "string"), ("pair_count", "bigint")],
    "insured_severe_damage_crashes": [("crash_count", "bigint")],
    "top_vehicle_states": RANKED + [("state", "string"), ("unit_count", "bigint")],
    "top_vehicle_colors": RANKED + [("color", "string"), ("unit_count", "bigint")],
    "top_makes_speeding": RANKED + [("make", "string"), ("triple_count", "bigint")],
    "males_killed_crashes": [("crash_count", "bigint")],
    "two_wheelers_charged": [("unit_count", "bigint")],
    "top_car_makes_driver_killed_no_airbag": RANKED + [("make", "string"), ("unit_count", "bigint")],
    "hit_and_run_licensed_vehicles": [("unit_count", "bigint")],
    "top_state_crashes_without_female": [("state", "string"), ("crash_count", "bigint")],
    "makes_by_unit_casualties": RANKED + [("make", "string"), ("casualties", "bigint")],
    "top_ethnicity_by_body_style_per_unit": [("body_style", "string"), ("ethnicity", "string"), ("person_count", "bigint")],
    "top_zips_alcohol_crashes": RANKED + [("zip", "string"), ("crash_count", "bigint")],
    "insured_severe_no_property_damage": [("crash_count", "bigint")],
    "top_makes_speeding_by_unit": RANKED + [("make", "string"), ("unit_count", "bigint")],
    "crash_summary": [("CRASH_ID", "bigint")] + [(c, "bigint") for c in (
        "unit_count", "person_count", "charge_count", "damage_count", "restriction_count",
        "endorsement_count", "injuries", "deaths")],
    "deduplicate_units": UNITS,
    "column_quality_profile": [("table_name", "string"), ("column_name", "string"), ("row_count", "bigint"),
                               ("null_count", "bigint"), ("na_count", "bigint"), ("distinct_count", "bigint")],
    "orphan_rows": [("table_name", "string"), ("CRASH_ID", "bigint"), ("UNIT_NBR", "int"), ("row_count", "bigint")],
    "top_charges": RANKED + [("charge", "string"), ("charge_count", "bigint")],
    "licence_profile_by_class": [("licence_class", "string"), ("person_count", "bigint"),
                                 ("restricted_count", "bigint"), ("endorsed_count", "bigint")],
    "approx_distinct_crashes_by_make": [("make", "string"), ("crashes_estimate", "double")],
    "load_configured_tables": [("table_name", "string"), ("row_count", "bigint")],
    "run_all_reports": [("report", "string"), ("line_no", "bigint"), ("line", "string")],
    "streaming_motor_vehicle_units": [("unit_count", "bigint")],
    "streaming_top_vehicle_colors": RANKED + [("color", "string"), ("unit_count", "bigint")],
    "streaming_units_dedup_ingest": UNITS,
    "streaming_high_fatality_crashes": [("crash_count", "bigint")],
    "streaming_insured_severe_damage_crashes": [("crash_count", "bigint")],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_columns_and_types(spark, root, name):
    df = getattr(ep, name)(spark, f"{root}/sf0.001")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == EXPECTED[name]
