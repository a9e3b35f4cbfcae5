"""Safety profiles: how deadly vehicles and drivers are, when deaths happen, who tests positive.

All three count distinct units or persons (exact repeated rows count once) and
aggregate with a partial aggregate in front of each shuffle, so a crash or a
label holding a large share of the rows folds early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators.ranking import top_k

UNIT = ["CRASH_ID", "UNIT_NBR"]
PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def fatality_rate_by_body_style(units: DataFrame) -> DataFrame:
    """Per body style (null is a style): units, units with a death, deaths and the fatal share."""
    per_unit = units.select(*UNIT, "VEH_BODY_STYL_ID", "DEATH_CNT").distinct()
    counts = per_unit.groupBy(F.col("VEH_BODY_STYL_ID").alias("body_style")).agg(
        F.count(F.lit(1)).alias("unit_count"),
        F.count(F.when(F.col("DEATH_CNT") > 0, True)).alias("fatal_units"),
        F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("deaths"),
    )
    return counts.withColumn("fatal_share", F.col("fatal_units") / F.col("unit_count"))


FATALITY_RATE_BY_BODY_STYLE_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, DEATH_CNT FROM units)
SELECT VEH_BODY_STYL_ID AS body_style,
       CAST(count(*) AS BIGINT) AS unit_count,
       CAST(count(*) FILTER (WHERE DEATH_CNT > 0) AS BIGINT) AS fatal_units,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths,
       CAST(count(*) FILTER (WHERE DEATH_CNT > 0) AS DOUBLE) / count(*) AS fatal_share
FROM u GROUP BY VEH_BODY_STYL_ID
"""


def deaths_by_hour_of_day(persons: DataFrame) -> DataFrame:
    """Persons with a recorded time of death, per hour of the day (0-23, UTC).

    The hour is taken from epoch seconds, so it does not depend on the
    session time zone.
    """
    killed = persons.filter(F.col("PRSN_DEATH_TIME").isNotNull()).select(*PERSON, "PRSN_DEATH_TIME").distinct()
    utc_hour = F.floor(F.pmod(F.unix_seconds(F.col("PRSN_DEATH_TIME")), F.lit(86400)) / 3600).cast("int")
    return killed.groupBy(utc_hour.alias("hour")).agg(F.count(F.lit(1)).alias("killed_persons"))


DEATHS_BY_HOUR_OF_DAY_SQL = """
WITH p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_DEATH_TIME FROM primary_person
           WHERE PRSN_DEATH_TIME IS NOT NULL)
SELECT CAST(floor((CAST(epoch(PRSN_DEATH_TIME) AS BIGINT) % 86400) / 3600) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS killed_persons
FROM p GROUP BY 1
"""

# Alcohol test results that count as a test taken.
ALCOHOL_TEST_RESULTS = ("Positive", "Negative")


def alcohol_results_by_age_band(persons: DataFrame, band_years: int = 10) -> DataFrame:
    """Per age band of ``band_years`` (null age its own band): persons tested, positive, positive share."""
    tested = persons.filter(F.col("PRSN_ALC_RSLT_ID").isin(*ALCOHOL_TEST_RESULTS)).select(
        *PERSON, "PRSN_AGE", "PRSN_ALC_RSLT_ID"
    ).distinct()
    band = (F.floor(F.col("PRSN_AGE") / band_years) * band_years).cast("int")
    counts = tested.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("tested"),
        F.count(F.when(F.col("PRSN_ALC_RSLT_ID") == "Positive", True)).alias("positive"),
    )
    return counts.withColumn("positive_share", F.col("positive") / F.col("tested"))


ALCOHOL_RESULTS_BY_AGE_BAND_SQL = """
WITH p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_AGE, PRSN_ALC_RSLT_ID FROM primary_person
           WHERE PRSN_ALC_RSLT_ID IN ('Positive', 'Negative'))
SELECT CAST(floor(PRSN_AGE / 10) * 10 AS INTEGER) AS age_band,
       CAST(count(*) AS BIGINT) AS tested,
       CAST(count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'Positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'Positive') AS DOUBLE) / count(*) AS positive_share
FROM p GROUP BY floor(PRSN_AGE / 10)
"""


def damage_level_distribution(units: DataFrame) -> DataFrame:
    """Distinct units per parsed first damage level and insurance.

    ``damage_level`` is n for labels ``DAMAGED <n>`` (then nothing, or a space
    and more text) and null for every other label or a missing one;
    ``insured`` is whether the unit shows liability insurance.
    """
    per_unit = units.select(*UNIT, "VEH_DMAG_SCL_1_ID", "FIN_RESP_TYPE_ID").distinct()
    digits = F.regexp_extract(F.col("VEH_DMAG_SCL_1_ID"), P.DAMAGE_LEVEL_PATTERN, 1)
    level = F.when(F.length(digits) > 0, digits.try_cast("int"))
    insured = F.coalesce(P.is_insured(), F.lit(False))
    return per_unit.groupBy(level.alias("damage_level"), insured.alias("insured")).agg(
        F.count(F.lit(1)).alias("unit_count")
    )


DAMAGE_LEVEL_DISTRIBUTION_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, FIN_RESP_TYPE_ID FROM units),
l AS (SELECT TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '(?s)^DAMAGED ([0-9]+)( .*)?\\z', 1) AS INTEGER) AS damage_level,
             coalesce(FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY'), false) AS insured
      FROM u)
SELECT damage_level, insured, CAST(count(*) AS BIGINT) AS unit_count FROM l GROUP BY damage_level, insured
"""


def top_makes_by_hit_and_run_units(units: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` makes (null is a make) with the most distinct hit-and-run units."""
    hit_and_run = units.filter(F.col("VEH_HNR_FL") == "Y").select(*UNIT, "VEH_MAKE_ID").distinct()
    counts = hit_and_run.groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(
        F.count(F.lit(1)).alias("unit_count")
    )
    return top_k(counts, "unit_count", "make", k)


TOP_MAKES_BY_HIT_AND_RUN_UNITS_SQL = """
WITH counts AS (
  SELECT VEH_MAKE_ID AS make, count(*) AS unit_count
  FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units WHERE VEH_HNR_FL = 'Y')
  GROUP BY VEH_MAKE_ID)
SELECT CAST(row_number() OVER (ORDER BY unit_count DESC, make ASC NULLS LAST) AS BIGINT) AS rank,
       make, CAST(unit_count AS BIGINT) AS unit_count
FROM counts ORDER BY unit_count DESC, make ASC NULLS LAST LIMIT 5
"""

# Restriction labels that mean "no restriction recorded".
EMPTY_RESTRICTION_LABELS = ("NONE", "NA")


def restricted_driver_fatality(units: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Fatal share of units whose driver's licence carries a restriction, beside all units.

    One row per ``restricted`` value (true or false): distinct units, units
    with a death, and their share.  A unit is restricted when restrictions has
    a row for it whose label is present and neither ``NONE`` nor ``NA``.
    """
    restricted = (
        restrictions.filter(
            F.col("DRVR_LIC_RESTRIC_ID").isNotNull()
            & ~F.col("DRVR_LIC_RESTRIC_ID").isin(*EMPTY_RESTRICTION_LABELS)
        )
        .select(*UNIT)
        .distinct()
        .withColumn("_restricted", F.lit(True))
    )
    per_unit = units.select(*UNIT, "DEATH_CNT").distinct()
    flagged = per_unit.join(restricted, UNIT, "left")
    counts = flagged.groupBy(F.coalesce(F.col("_restricted"), F.lit(False)).alias("restricted")).agg(
        F.count(F.lit(1)).alias("unit_count"),
        F.count(F.when(F.col("DEATH_CNT") > 0, True)).alias("fatal_units"),
    )
    return counts.withColumn("fatal_share", F.col("fatal_units") / F.col("unit_count"))


RESTRICTED_DRIVER_FATALITY_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DEATH_CNT FROM units),
r AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM restrictions
      WHERE DRVR_LIC_RESTRIC_ID IS NOT NULL AND DRVR_LIC_RESTRIC_ID NOT IN ('NONE', 'NA')),
f AS (SELECT u.*, EXISTS (SELECT 1 FROM r WHERE r.CRASH_ID = u.CRASH_ID AND r.UNIT_NBR = u.UNIT_NBR) AS restricted FROM u)
SELECT restricted, CAST(count(*) AS BIGINT) AS unit_count,
       CAST(count(*) FILTER (WHERE DEATH_CNT > 0) AS BIGINT) AS fatal_units,
       CAST(count(*) FILTER (WHERE DEATH_CNT > 0) AS DOUBLE) / count(*) AS fatal_share
FROM f GROUP BY restricted
"""
