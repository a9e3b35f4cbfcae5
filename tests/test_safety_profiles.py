"""Safety profiles agree with SQL on the shared tables and the odd tables."""

from __future__ import annotations

import math

import pytest

from crashlens import entrypoints as ep
from crashlens.plans import safety_profiles as safety
from tests.oracle import assert_same, duckdb_rows

CASES = [
    ("fatality_rate_by_body_style", safety.FATALITY_RATE_BY_BODY_STYLE_SQL),
    ("deaths_by_hour_of_day", safety.DEATHS_BY_HOUR_OF_DAY_SQL),
    ("alcohol_results_by_age_band", safety.ALCOHOL_RESULTS_BY_AGE_BAND_SQL),
    ("restricted_driver_fatality", safety.RESTRICTED_DRIVER_FATALITY_SQL),
]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, root, folder, name, sql):
    data_dir = f"{root}/{folder}"
    df = getattr(ep, name)(spark, data_dir)
    got = {r[0]: tuple(r[1:]) for r in df.collect()}
    names, rows = duckdb_rows(data_dir, sql)
    expected = {r[0]: tuple(r[1:]) for r in rows}
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert all(_close(a, b) for a, b in zip(got[key], values, strict=True)), (key, got[key], values)


@pytest.mark.parametrize("name,sql", [
    ("damage_level_distribution", safety.DAMAGE_LEVEL_DISTRIBUTION_SQL),
    ("top_makes_by_hit_and_run_units", safety.TOP_MAKES_BY_HIT_AND_RUN_UNITS_SQL),
], ids=["damage_level_distribution", "top_makes_by_hit_and_run_units"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_exactly(spark, root, folder, name, sql):
    data_dir = f"{root}/{folder}"
    assert_same(getattr(ep, name)(spark, data_dir), data_dir, sql)
