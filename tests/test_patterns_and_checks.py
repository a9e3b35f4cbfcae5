"""Crash patterns and record checks agree with SQL, and with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from crashlens import entrypoints as ep
from crashlens.plans import crash_patterns as patterns
from crashlens.plans import record_checks
from crashlens.sources.tables import crash_tables
from tests.oracle import assert_same, duckdb_rows

EXACT = [
    ("collision_partners", patterns.COLLISION_PARTNERS_SQL),
    ("damaged_property_by_crash_severity", patterns.DAMAGED_PROPERTY_BY_CRASH_SEVERITY_SQL),
    ("monthly_road_deaths", patterns.MONTHLY_ROAD_DEATHS_SQL),
    ("standardise_labels", record_checks.STANDARDISE_LABELS_SQL),
    ("inconsistent_records", record_checks.INCONSISTENT_RECORDS_SQL),
    ("unqualified_drivers", record_checks.UNQUALIFIED_DRIVERS_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[c[0] for c in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, root, folder, name, sql):
    data_dir = f"{root}/{folder}"
    assert_same(getattr(ep, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_factors_match_sql(spark, root, folder):
    data_dir = f"{root}/{folder}"
    got = {r[:2]: r[2:] for r in map(tuple, ep.fatality_risk_factors(spark, data_dir).collect())}
    expected = {r[:2]: r[2:] for r in duckdb_rows(data_dir, patterns.FATALITY_RISK_FACTORS_SQL)[1]}
    assert got.keys() == expected.keys()
    for key, (units, fatal, risk) in expected.items():
        assert got[key][:2] == (units, fatal), key
        assert got[key][2] == risk or math.isclose(got[key][2], risk, rel_tol=1e-12), key


def test_collision_partners_by_hand(spark):
    rows = [(1, 1, "CAR", 1), (1, 1, "CAR", 1), (1, 2, "CAR", None), (1, 3, "BUS", 2), (2, 1, "CAR", 5), (2, 2, None, 1)]
    units = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, VEH_BODY_STYL_ID string, DEATH_CNT int")
    got = {tuple(r) for r in patterns.collision_partners(units).collect()}
    assert got == {("CAR", "CAR", 1, 1), ("CAR", "BUS", 1, 1), ("BUS", "CAR", 1, 2)}


def test_property_categories_by_hand(spark):
    texts = {
        None: "NONE", " none ": "NONE", "No Damage": "NONE", "": "NONE", "12 STREET": "OTHER", "FENCES": "OTHER",
        "tree and fence": "TREE", "SIGNAL POLE": "SIGNAL", "stop_sign": "SIGN", "CURB2": "CURB", "NONE, TREE": "TREE",
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r[0]: r[1] for r in df.select("text", patterns.property_category(df.text)).collect()}
    assert got == texts


def test_months_do_not_follow_the_session_time_zone(spark):
    times = [dt.datetime(2020, 1, 31, 23, 30, tzinfo=dt.UTC), dt.datetime(2021, 1, 1, 0, 0, tzinfo=dt.UTC)]
    persons = spark.createDataFrame(
        [(1, 1, 1, times[0]), (1, 1, 1, times[0]), (2, 1, 1, times[1])],
        "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_DEATH_TIME timestamp",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [tuple(r) for r in patterns.monthly_road_deaths(persons).orderBy("month").collect()]
        none = patterns.monthly_road_deaths(persons.limit(0)).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(got) == 13 and none == 0
    assert got[0] == (dt.date(2020, 1, 1), 1, None, None)
    assert got[11] == (dt.date(2020, 12, 1), 0, 1, None)
    assert got[12] == (dt.date(2021, 1, 1), 1, 1, None)


def test_spellings_by_hand(spark):
    rows = [("Texas",), ("Texas",), ("texas ",), ("NA",), (None,), ("b",), ("B",)]
    df = spark.createDataFrame(rows, "STATE_ID string")
    got = {tuple(r) for r in record_checks.standardise_labels({"t": df}).collect()}
    assert got == {("t", "STATE_ID", "texas ", "Texas", 1), ("t", "STATE_ID", "b", "B", 1)}


def test_risk_factors_shuffle_each_table_once_by_unit(spark, odd):
    tables = crash_tables(spark, odd)
    plan = patterns.fatality_risk_factors(tables["units"], tables["primary_person"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(CRASH_ID") == 2
