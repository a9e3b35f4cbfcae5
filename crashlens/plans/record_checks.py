"""Checks of single records: labels in several spellings, contradictions, and drivers without the right licence."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.relational import distinct_keys

UNIT = ["CRASH_ID", "UNIT_NBR"]
PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def standardise_labels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every stored label that differs from its standard spelling, with that spelling and its number of rows.

    Labels are the values of text columns named ``..._ID``.  Those equal but
    for letter case and outer white space are one label; its standard spelling
    is the one with most rows, the first in code-point order among equals.
    """
    counts = None
    for name, df in tables.items():
        columns = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name.endswith("_ID")]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        counted = (
            df.select(F.lit(name).alias("table_name"), F.explode(cells).alias("cell"))
            .filter(F.col("cell.value").isNotNull())
            .groupBy("table_name", "cell.column_name", "cell.value")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        counts = counted if counts is None else counts.unionByName(counted)
    label = F.upper(F.regexp_replace("value", r"\A\s+|\s+\z", ""))
    spellings = Window.partitionBy("table_name", "column_name", label).orderBy(F.desc("row_count"), "value")
    return (
        counts.withColumn("standard_value", F.first("value").over(spellings))
        .filter(F.col("value") != F.col("standard_value"))
        .select("table_name", "column_name", "value", "standard_value", "row_count")
    )


STANDARDISE_LABELS_SQL = r"""
WITH cells AS (
  SELECT 'units' AS table_name, name AS column_name, value FROM (SELECT COLUMNS('_ID$') FROM (SELECT * EXCLUDE CRASH_ID FROM units))
    UNPIVOT (value FOR name IN (COLUMNS(*)))
  UNION ALL SELECT 'primary_person', name, value FROM (SELECT COLUMNS('_ID$') FROM (SELECT * EXCLUDE CRASH_ID FROM primary_person))
    UNPIVOT (value FOR name IN (COLUMNS(*)))
  UNION ALL SELECT 'restrictions', 'DRVR_LIC_RESTRIC_ID', DRVR_LIC_RESTRIC_ID FROM restrictions
  UNION ALL SELECT 'endorsements', 'DRVR_LIC_ENDORS_ID', DRVR_LIC_ENDORS_ID FROM endorsements),
counts AS (SELECT table_name, column_name, value, count(*) AS row_count FROM cells WHERE value IS NOT NULL GROUP BY ALL),
named AS (SELECT *, first_value(value) OVER (
            PARTITION BY table_name, column_name, upper(regexp_replace(value, '^\s+|\s+$', '', 'g'))
            ORDER BY row_count DESC, value) AS standard_value FROM counts)
SELECT table_name, column_name, value, standard_value, row_count FROM named WHERE value <> standard_value
"""


def _failed(checks: Mapping[str, Column]) -> Column:
    """One row per check whose condition is true; a null condition is no failure."""
    return F.explode(F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()])))


def inconsistent_records(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit and person records that contradict themselves or each other, one row per failed check.

    A unit fails where it has fewer deaths or injuries than its own persons or
    an impossible model year; a person where the severity or the time of death
    disagrees with the death count.  ``PRSN_NBR`` is null for units.
    """
    people = persons.select(*PERSON, "PRSN_INJRY_SEV_ID", "PRSN_DEATH_TIME", "TOT_INJRY_CNT", "DEATH_CNT").distinct()
    sums = people.groupBy(*UNIT).agg(F.sum("DEATH_CNT").alias("deaths"), F.sum("TOT_INJRY_CNT").alias("injuries"))
    own = units.select(*UNIT, "DEATH_CNT", "TOT_INJRY_CNT", "VEH_MOD_YEAR").distinct().join(sums, UNIT, "left")
    unit_checks = {
        "unit_deaths": F.col("DEATH_CNT") < F.coalesce("deaths", F.lit(0)),
        "unit_injuries": F.col("TOT_INJRY_CNT") < F.coalesce("injuries", F.lit(0)),
        "model_year": ~F.col("VEH_MOD_YEAR").between(1901, 2099),
    }
    killed, alive, dead = F.col("PRSN_INJRY_SEV_ID") == "KILLED", F.col("DEATH_CNT") == 0, F.col("DEATH_CNT") > 0
    timed = F.col("PRSN_DEATH_TIME").isNotNull()
    person_checks = {"severity": (killed & alive) | (~killed & dead), "death_time": (timed & alive) | (~timed & dead)}
    return own.select(_failed(unit_checks).alias("failed_check"), *UNIT, F.lit(None).cast("int").alias("PRSN_NBR")).unionByName(
        people.select(_failed(person_checks).alias("failed_check"), *PERSON)
    )


INCONSISTENT_RECORDS_SQL = """
WITH u AS (SELECT DISTINCT * FROM units), p AS (SELECT DISTINCT * FROM primary_person),
s AS (SELECT CRASH_ID, UNIT_NBR, sum(DEATH_CNT) AS deaths, sum(TOT_INJRY_CNT) AS injuries FROM p GROUP BY ALL),
j AS (SELECT u.*, coalesce(deaths, 0) AS deaths, coalesce(injuries, 0) AS injuries FROM u LEFT JOIN s USING (CRASH_ID, UNIT_NBR))
SELECT 'unit_deaths' AS failed_check, CRASH_ID, UNIT_NBR, CAST(NULL AS INTEGER) AS PRSN_NBR FROM j WHERE DEATH_CNT < deaths
UNION ALL SELECT 'unit_injuries', CRASH_ID, UNIT_NBR, NULL FROM j WHERE TOT_INJRY_CNT < injuries
UNION ALL SELECT 'model_year', CRASH_ID, UNIT_NBR, NULL FROM j WHERE VEH_MOD_YEAR < 1901 OR VEH_MOD_YEAR > 2099
UNION ALL SELECT 'severity', CRASH_ID, UNIT_NBR, PRSN_NBR FROM p
  WHERE (PRSN_INJRY_SEV_ID = 'KILLED' AND DEATH_CNT = 0) OR (PRSN_INJRY_SEV_ID <> 'KILLED' AND DEATH_CNT > 0)
UNION ALL SELECT 'death_time', CRASH_ID, UNIT_NBR, PRSN_NBR FROM p
  WHERE (PRSN_DEATH_TIME IS NOT NULL AND DEATH_CNT = 0) OR (PRSN_DEATH_TIME IS NULL AND DEATH_CNT > 0)
"""


def unqualified_drivers(units: DataFrame, persons: DataFrame, endorsements: DataFrame, charges: DataFrame) -> DataFrame:
    """Drivers whose licence doesn't cover their vehicle: what is missing, and whether they were charged.

    Drivers without a readable licence class are not judged.
    """
    licence, style = F.col("DRVR_LIC_CLS_ID"), F.col("VEH_BODY_STYL_ID")
    judged = F.col("PRSN_TYPE_ID").startswith("DRIVER") & ((licence == "UNLICENSED") | licence.startswith("CLASS "))
    drivers = persons.filter(judged).select(*PERSON, "DRVR_LIC_CLS_ID").distinct()
    vehicles = units.select(*UNIT, "VEH_BODY_STYL_ID").distinct()
    school_bus = distinct_keys(endorsements.filter(F.col("DRVR_LIC_ENDORS_ID") == "SCHOOL BUS"), UNIT)
    missing = (
        F.when(licence == "UNLICENSED", "LICENCE")
        .when(style.contains("MOTORCYCLE") & ~licence.rlike(r" M\b"), "CLASS M")
        .when((style == "TRUCK TRACTOR") & ~licence.rlike(r" A\b"), "CLASS A")
        .when((style == "YELLOW SCHOOL BUS") & F.col("endorsed").isNull(), "SCHOOL BUS")
    )
    lacking = (
        drivers.join(vehicles, UNIT)
        .join(school_bus.withColumn("endorsed", F.lit(True)), UNIT, "left")
        .select(*PERSON, missing.alias("missing"))
        .filter(F.col("missing").isNotNull())
    )
    charged = distinct_keys(charges, PERSON).withColumn("charged", F.lit(True))
    return lacking.join(charged, PERSON, "left").select(
        *PERSON, "missing", F.coalesce("charged", F.lit(False)).alias("charged")
    )


UNQUALIFIED_DRIVERS_SQL = r"""
WITH d AS (SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, DRVR_LIC_CLS_ID AS class, VEH_BODY_STYL_ID AS style
           FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
           WHERE PRSN_TYPE_ID LIKE 'DRIVER%' AND (DRVR_LIC_CLS_ID = 'UNLICENSED' OR DRVR_LIC_CLS_ID LIKE 'CLASS %')),
m AS (SELECT *, CASE
        WHEN class = 'UNLICENSED' THEN 'LICENCE'
        WHEN contains(style, 'MOTORCYCLE') AND NOT list_contains(string_split(substr(class, 7), ' AND '), 'M') THEN 'CLASS M'
        WHEN style = 'TRUCK TRACTOR' AND NOT list_contains(string_split(substr(class, 7), ' AND '), 'A') THEN 'CLASS A'
        WHEN style = 'YELLOW SCHOOL BUS' AND NOT EXISTS (SELECT 1 FROM endorsements e WHERE e.CRASH_ID = d.CRASH_ID
             AND e.UNIT_NBR = d.UNIT_NBR AND e.DRVR_LIC_ENDORS_ID = 'SCHOOL BUS') THEN 'SCHOOL BUS' END AS missing FROM d)
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, missing, EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = m.CRASH_ID
       AND c.UNIT_NBR = m.UNIT_NBR AND c.PRSN_NBR = m.PRSN_NBR) AS charged
FROM m WHERE missing IS NOT NULL
"""
