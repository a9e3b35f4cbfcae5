"""Hand-sized inputs with nulls, NA labels, ties and text-ordered levels.

Every table here is made up for the test; columns not given are null.
"""

from __future__ import annotations

import pytest

from crashlens.plans import crash_analyses as crash
from crashlens.plans import unit_analyses as unit
from crashlens.sources.tables import schema_of


def table(spark, name, rows):
    schema = schema_of(name)
    full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(full, schema)


def values(df):
    return [tuple(r) for r in df.collect()]


def test_male_and_deadly_unit_need_not_match(spark):
    units = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": 1, "DEATH_CNT": 3}])
    persons = table(spark, "primary_person", [{"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 0}])
    assert values(crash.high_fatality_crashes(units, persons)) == [(1,)]


def test_unit_deaths_are_per_unit(spark):
    units = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": n, "DEATH_CNT": 1} for n in (1, 2, 3)])
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": n, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 1} for n in (1, 2, 3)
    ])
    assert values(crash.high_fatality_crashes(units, persons)) == [(0,)]
    # Summed per crash, three male deaths do exceed two.
    assert values(unit.males_killed_crashes(persons)) == [(1,)]


def test_fatal_pairs_keep_na_make_and_drop_null(spark):
    units = table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "FORD"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": "NA"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_MAKE_ID": None},
    ])
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": n, "PRSN_NBR": 1, "DEATH_CNT": 1, "PRSN_AIRBAG_ID": "NOT DEPLOYED"} for n in (1, 2)
    ])
    assert values(crash.top_makes_fatal_no_airbag(units, persons)) == [(1, "FORD", 2), (2, "NA", 2)]


@pytest.mark.parametrize("licence_class,expected", [("CLASS C", 2), (None, 0)])
def test_hit_and_run_makes_count_null_make(spark, licence_class, expected):
    units = table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": n, "VEH_HNR_FL": "Y", "VEH_MAKE_ID": make}
        for n, make in ((1, "FORD"), (2, "FORD"), (3, None))
    ])
    persons = table(spark, "primary_person", [{
        "CRASH_ID": 1, "UNIT_NBR": 4, "PRSN_NBR": 1,
        "DRVR_LIC_TYPE_ID": "DRIVER LICENSE", "DRVR_LIC_CLS_ID": licence_class,
    }])
    assert values(crash.hit_and_run_licensed_makes(units, persons)) == [(expected,)]


def test_non_female_state_drops_null_gender(spark):
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": n, "PRSN_NBR": 1, "DRVR_LIC_STATE_ID": "Texas", "PRSN_GNDR_ID": g}
        for n, g in enumerate(("MALE", "UNKNOWN", "FEMALE", None))
    ])
    assert values(crash.top_state_non_female(persons)) == [("Texas", 2)]


def test_casualties_null_when_a_sum_has_no_value(spark):
    rows = (("A", 3, 0), ("B", 2, 0), ("C", 1, 0), ("D", None, 9))
    units = table(spark, "units", [{"CRASH_ID": i, "UNIT_NBR": 1, "VEH_MAKE_ID": m} for i, (m, _, _) in enumerate(rows)])
    persons = table(spark, "primary_person", [
        {"CRASH_ID": i, "UNIT_NBR": 1, "PRSN_NBR": 1, "TOT_INJRY_CNT": inj, "DEATH_CNT": d}
        for i, (_, inj, d) in enumerate(rows)
    ])
    assert values(crash.makes_by_casualties(units, persons)) == [(3, "C", 1), (4, "D", None)]


def test_ethnicity_tie_goes_to_first_label(spark):
    units = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN"}])
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": n, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": e} for n, e in ((1, "WHITE"), (2, "HISPANIC"))
    ])
    assert values(crash.top_ethnicity_by_body_style(units, persons)) == [("VAN", "HISPANIC")]


def test_alcohol_pairs_keep_leading_zero_zip(spark):
    units = table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "CONTRIB_FACTR_1_ID": "UNDER INFLUENCE - ALCOHOL"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "CONTRIB_FACTR_2_ID": "ALCOHOL"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "CONTRIB_FACTR_2_ID": "alcohol"},
    ])
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": n, "PRSN_NBR": 1, "DRVR_ZIP": z} for n, z in ((1, "07001"), (2, "75002"), (3, None))
    ])
    assert values(crash.top_zips_alcohol(units, persons)) == [(1, "07001", 2), (2, "75002", 2)]


def test_severe_damage_needs_a_damages_row(spark):
    units = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": "DAMAGED 5", "FIN_RESP_TYPE_ID": "PROOF OF LIABILITY INSURANCE"}])
    damages = table(spark, "damages", [])
    assert values(crash.insured_severe_damage_crashes(units, damages)) == [(0,)]
    # The unit-grain question counts crashes without damages rows.
    assert values(unit.insured_severe_no_property_damage(units, damages)) == [(1,)]


def test_damage_levels_compare_as_text(spark):
    levels = ["DAMAGED 4", "DAMAGED 5", "DAMAGED 10", "UNKNOWN", "NA"]
    units = table(spark, "units", [
        {"CRASH_ID": i, "UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": lv, "FIN_RESP_TYPE_ID": "LIABILITY INSURANCE POLICY"}
        for i, lv in enumerate(levels)
    ])
    damages = table(spark, "damages", [{"CRASH_ID": i, "DAMAGED_PROPERTY": "NONE"} for i in range(len(levels))])
    assert values(crash.insured_severe_damage_crashes(units, damages)) == [(2,)]


def test_damage_levels_parsed_as_numbers(spark):
    levels = ["DAMAGED 4", "DAMAGED 5", "DAMAGED 10", "DAMAGED 7 HIGHEST", "DAMAGED 4 ", "damaged 5", "DAMAGED 05", "UNKNOWN", "NO DAMAGE"]
    units = table(spark, "units", [
        {"CRASH_ID": i, "UNIT_NBR": 1, "VEH_DMAG_SCL_2_ID": lv, "FIN_RESP_TYPE_ID": "PROOF OF LIABILITY INSURANCE"}
        for i, lv in enumerate(levels)
    ])
    # Crash 2 (DAMAGED 10) has real property damage; crash 3 only 'none ' variants.
    damages = table(spark, "damages", [
        {"CRASH_ID": 2, "DAMAGED_PROPERTY": "FENCE"},
        {"CRASH_ID": 3, "DAMAGED_PROPERTY": " none "},
        {"CRASH_ID": 3, "DAMAGED_PROPERTY": None},
    ])
    # Severe: DAMAGED 5, DAMAGED 10, DAMAGED 7 HIGHEST, DAMAGED 05; crash 2 is removed.
    assert values(unit.insured_severe_no_property_damage(units, damages)) == [(3,)]


def test_speeding_triples_multiply(spark):
    charges = table(spark, "charges", [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"}] * 2)
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": n, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"} for n in (1, 2)
    ])
    units = table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": n, "VEH_MAKE_ID": "FORD", "VEH_COLOR_ID": "RED", "VEH_LIC_STATE_ID": "NA"} for n in (1, 2, 3)
    ])
    assert values(crash.top_makes_speeding(charges, persons, units)) == [(1, "FORD", 12)]


def test_empty_tables(spark):
    units = table(spark, "units", [])
    persons = table(spark, "primary_person", [])
    charges = table(spark, "charges", [])
    damages = table(spark, "damages", [])
    for df in (
        crash.high_fatality_crashes(units, persons),
        crash.motor_vehicle_units(units),
        crash.hit_and_run_licensed_makes(units, persons),
        crash.insured_severe_damage_crashes(units, damages),
        unit.males_killed_crashes(persons),
        unit.two_wheelers_charged(units, charges),
        unit.insured_severe_no_property_damage(units, damages),
    ):
        assert values(df) == [(0,)]
    for df in (
        crash.top_makes_fatal_no_airbag(units, persons),
        crash.top_state_non_female(persons),
        crash.makes_by_casualties(units, persons),
        crash.top_ethnicity_by_body_style(units, persons),
        crash.top_zips_alcohol(units, persons),
        crash.top_makes_speeding(charges, persons, units),
        crash.top_vehicle_states(units),
        crash.top_vehicle_colors(units),
        unit.top_state_crashes_without_female(persons),
        unit.top_makes_speeding_by_unit(charges, persons, units),
    ):
        assert values(df) == []
