"""The crash questions answered at unit grain.

A unit is a ``(CRASH_ID, UNIT_NBR)`` pair; a person meets only their own unit
(the join uses both columns), and exact repeated rows count once.  The tables
promise that rows equal in their key columns are copies, so removing repeats
only needs the key and the columns a question reads: each plan projects those
columns first and deduplicates the narrow rows, and the partial aggregate in
front of each exchange folds copies before they are shuffled.

Each function has an equivalent DuckDB/Spark SQL statement (the ``*_SQL``
constants) over tables named ``units``, ``primary_person``, ``charges``,
``damages``, ``restrictions`` and ``endorsements``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators.ranking import keep_top_members, rank_slice, top_k, top_one_per_group
from crashlens.operators.relational import CRASH, count_rows, distinct_keys, pair_count_by

UNIT = ["CRASH_ID", "UNIT_NBR"]
PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def _units(units: DataFrame, *cols: str) -> DataFrame:
    """One row per unit with ``cols`` (units rows equal in the unit key are copies)."""
    return units.select(*UNIT, *cols).distinct()


def _persons(persons: DataFrame, *cols: str) -> DataFrame:
    """One row per person with ``cols`` (person rows equal in the person key are copies)."""
    return persons.select(*PERSON, *cols).distinct()


# --- crashes where more than two male persons were killed -----------------

def males_killed_crashes(persons: DataFrame, gender: str = "MALE", more_than: int = 2) -> DataFrame:
    """Crashes whose ``gender`` persons' deaths add up to more than ``more_than``."""
    males = _persons(persons.filter(F.col("PRSN_GNDR_ID") == gender), "DEATH_CNT")
    deaths = males.groupBy(CRASH).agg(F.sum("DEATH_CNT").alias("_deaths"))
    return count_rows(deaths.filter(F.col("_deaths") > more_than), "crash_count")


MALES_KILLED_CRASHES_SQL = """
WITH persons AS (SELECT DISTINCT * FROM primary_person),
deaths AS (
  SELECT CRASH_ID, sum(DEATH_CNT) AS deaths FROM persons
  WHERE PRSN_GNDR_ID = 'MALE' GROUP BY CRASH_ID)
SELECT CAST(count(*) AS BIGINT) AS crash_count FROM deaths WHERE deaths > 2
"""


# --- motorcycles against whose unit a charge was booked --------------------

def two_wheelers_charged(units: DataFrame, charges: DataFrame, body_text: str = "MOTORCYCLE") -> DataFrame:
    """Units whose body style contains ``body_text`` and that have at least one charge."""
    bikes = distinct_keys(units.filter(F.col("VEH_BODY_STYL_ID").contains(body_text)), UNIT)
    charged = bikes.join(distinct_keys(charges, UNIT), UNIT, "left_semi")
    return count_rows(charged, "unit_count")


TWO_WHEELERS_CHARGED_SQL = """
SELECT CAST(count(*) AS BIGINT) AS unit_count FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units u
  WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
    AND EXISTS (SELECT 1 FROM charges c
                WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR))
"""


# --- passenger-car makes whose own driver died with no airbag ---------------

def top_car_makes_driver_killed_no_airbag(
    units: DataFrame,
    persons: DataFrame,
    k: int = 5,
    body_prefix: str = "PASSENGER CAR",
    person_type: str = "DRIVER",
    airbag: str = "NOT DEPLOYED",
) -> DataFrame:
    """Top ``k`` makes by passenger cars whose own driver was killed while the airbag stayed off."""
    cars = _units(
        units.filter(
            F.col("VEH_BODY_STYL_ID").startswith(body_prefix) & F.col("VEH_MAKE_ID").isNotNull()
        ),
        "VEH_MAKE_ID",
    )
    killed = persons.filter(
        (F.col("PRSN_TYPE_ID") == person_type)
        & (F.col("DEATH_CNT") > 0)
        & (F.col("PRSN_AIRBAG_ID") == airbag)
    )
    qualifying = cars.join(distinct_keys(killed, UNIT), UNIT, "left_semi")
    counts = qualifying.groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(
        F.count(F.lit(1)).alias("unit_count")
    )
    return top_k(counts, "unit_count", "make", k)


TOP_CAR_MAKES_DRIVER_KILLED_NO_AIRBAG_SQL = """
WITH cars AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units
  WHERE VEH_BODY_STYL_ID LIKE 'PASSENGER CAR%' AND VEH_MAKE_ID IS NOT NULL),
killed AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM primary_person
  WHERE PRSN_TYPE_ID = 'DRIVER' AND DEATH_CNT > 0 AND PRSN_AIRBAG_ID = 'NOT DEPLOYED'),
counts AS (
  SELECT c.VEH_MAKE_ID AS make, count(*) AS unit_count
  FROM cars c JOIN killed k ON c.CRASH_ID = k.CRASH_ID AND c.UNIT_NBR = k.UNIT_NBR
  GROUP BY c.VEH_MAKE_ID)
SELECT CAST(row_number() OVER (ORDER BY unit_count DESC, make ASC) AS BIGINT) AS rank,
       make, CAST(unit_count AS BIGINT) AS unit_count
FROM counts ORDER BY unit_count DESC, make ASC LIMIT 5
"""


# --- hit-and-run vehicles whose own driver held a valid licence -------------

def hit_and_run_licensed_vehicles(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Hit-and-run units whose own person holds a licence of a valid class."""
    hit_and_run = distinct_keys(units.filter(F.col("VEH_HNR_FL") == "Y"), UNIT)
    licensed = distinct_keys(persons.filter(P.is_licensed() & P.has_valid_licence_class()), UNIT)
    return count_rows(hit_and_run.join(licensed, UNIT, "inner"), "unit_count")


HIT_AND_RUN_LICENSED_VEHICLES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS unit_count FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE u.VEH_HNR_FL = 'Y'
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    AND p.DRVR_LIC_CLS_ID IS NOT NULL
    AND p.DRVR_LIC_CLS_ID NOT IN ('UNLICENSED', 'UNKNOWN'))
"""


# --- licence state with the most crashes free of female persons -------------

def top_state_crashes_without_female(persons: DataFrame, excluded_gender: str = "FEMALE") -> DataFrame:
    """The licence state with the most crashes in which no person is ``excluded_gender``."""
    with_female = distinct_keys(persons.filter(F.col("PRSN_GNDR_ID") == excluded_gender), CRASH)
    state_crashes = distinct_keys(
        persons.filter(F.col("DRVR_LIC_STATE_ID").isNotNull()), [CRASH, "DRVR_LIC_STATE_ID"]
    )
    kept = state_crashes.join(with_female, CRASH, "left_anti")
    counts = kept.groupBy(F.col("DRVR_LIC_STATE_ID").alias("state")).agg(
        F.count(F.lit(1)).alias("crash_count")
    )
    return top_k(counts, "crash_count", "state", 1).select("state", "crash_count")


TOP_STATE_CRASHES_WITHOUT_FEMALE_SQL = """
WITH female AS (SELECT DISTINCT CRASH_ID FROM primary_person WHERE PRSN_GNDR_ID = 'FEMALE'),
pairs AS (
  SELECT DISTINCT CRASH_ID, DRVR_LIC_STATE_ID AS state FROM primary_person
  WHERE DRVR_LIC_STATE_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM female))
SELECT state, CAST(count(*) AS BIGINT) AS crash_count FROM pairs
GROUP BY state ORDER BY crash_count DESC, state ASC LIMIT 1
"""


# --- makes at positions 3..5 by their own units' casualties -----------------

def makes_by_unit_casualties(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at positions ``first``..``last`` by injuries plus deaths on their own units (nulls as 0)."""
    per_unit = _units(units, "VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT")
    casualties = F.coalesce(F.col("TOT_INJRY_CNT"), F.lit(0)) + F.coalesce(F.col("DEATH_CNT"), F.lit(0))
    sums = per_unit.groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(
        F.sum(casualties).cast("bigint").alias("casualties")
    )
    return rank_slice(sums, "casualties", "make", first, last)


MAKES_BY_UNIT_CASUALTIES_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
sums AS (
  SELECT VEH_MAKE_ID AS make,
         CAST(sum(coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0)) AS BIGINT) AS casualties
  FROM u GROUP BY VEH_MAKE_ID),
ranked AS (
  SELECT row_number() OVER (ORDER BY casualties DESC NULLS LAST, make ASC NULLS LAST) AS rank,
         make, casualties FROM sums)
SELECT CAST(rank AS BIGINT) AS rank, make, casualties FROM ranked
WHERE rank BETWEEN 3 AND 5 ORDER BY rank
"""


# --- top ethnicity per body style among the units' own persons -------------

def top_ethnicity_by_body_style_per_unit(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each body style, the most frequent ethnicity of the persons of units of that style."""
    styles = _units(units, "VEH_BODY_STYL_ID")
    people = _persons(persons, "PRSN_ETHNICITY_ID")
    counts = pair_count_by(
        styles, "VEH_BODY_STYL_ID", people, "PRSN_ETHNICITY_ID", "person_count", key=UNIT
    )
    best = top_one_per_group(counts, "VEH_BODY_STYL_ID", "person_count", "PRSN_ETHNICITY_ID")
    return best.select(
        F.col("VEH_BODY_STYL_ID").alias("body_style"),
        F.col("PRSN_ETHNICITY_ID").alias("ethnicity"),
        F.col("person_count").cast("bigint").alias("person_count"),
    )


TOP_ETHNICITY_BY_BODY_STYLE_PER_UNIT_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units),
p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_ETHNICITY_ID FROM primary_person),
counts AS (
  SELECT u.VEH_BODY_STYL_ID AS body_style, p.PRSN_ETHNICITY_ID AS ethnicity, count(*) AS n
  FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID),
ranked AS (
  SELECT body_style, ethnicity, n,
         row_number() OVER (PARTITION BY body_style
                            ORDER BY n DESC, ethnicity ASC NULLS LAST) AS position
  FROM counts)
SELECT body_style, ethnicity, CAST(n AS BIGINT) AS person_count FROM ranked WHERE position = 1
"""


# --- postal codes by distinct crashes with an alcohol-related own unit ------

def top_zips_alcohol_crashes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` driver postal codes by distinct crashes where the driver's own unit lists alcohol."""
    alcohol = distinct_keys(units.filter(P.mentions_alcohol()), UNIT)
    zips = distinct_keys(persons.filter(F.col("DRVR_ZIP").isNotNull()), UNIT + ["DRVR_ZIP"])
    crashes = zips.join(alcohol, UNIT, "left_semi").select("DRVR_ZIP", CRASH).distinct()
    counts = crashes.groupBy(F.col("DRVR_ZIP").alias("zip")).agg(F.count(F.lit(1)).alias("crash_count"))
    return top_k(counts, "crash_count", "zip", k)


TOP_ZIPS_ALCOHOL_CRASHES_SQL = """
WITH counts AS (
  SELECT p.DRVR_ZIP AS zip, count(DISTINCT p.CRASH_ID) AS crash_count
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE (u.CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%')
    AND p.DRVR_ZIP IS NOT NULL
  GROUP BY p.DRVR_ZIP)
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, zip ASC) AS BIGINT) AS rank,
       zip, CAST(crash_count AS BIGINT) AS crash_count
FROM counts ORDER BY crash_count DESC, zip ASC LIMIT 5
"""


# --- crashes with an insured unit above level 4 and no damaged property -----

def insured_severe_no_property_damage(units: DataFrame, damages: DataFrame, level: int = 4) -> DataFrame:
    """Crashes with an insured unit damaged above ``level`` and no damaged property other than none."""
    severe = distinct_keys(units.filter(P.is_insured() & P.is_severe_by_level(level=level)), CRASH)
    damaged = distinct_keys(damages.filter(P.is_property_damage()), CRASH)
    return count_rows(severe.join(damaged, CRASH, "left_anti"), "crash_count")


INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL = """
WITH severe AS (
  SELECT DISTINCT CRASH_ID FROM units
  WHERE FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
    AND (regexp_matches(VEH_DMAG_SCL_1_ID, '(?s)^DAMAGED 0*([5-9]|[1-9][0-9]+)( .*)?\\z')
      OR regexp_matches(VEH_DMAG_SCL_2_ID, '(?s)^DAMAGED 0*([5-9]|[1-9][0-9]+)( .*)?\\z'))),
damaged AS (
  SELECT DISTINCT CRASH_ID FROM damages
  WHERE DAMAGED_PROPERTY IS NOT NULL AND upper(trim(DAMAGED_PROPERTY)) <> 'NONE')
SELECT CAST(count(*) AS BIGINT) AS crash_count FROM severe
WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM damaged)
"""


# --- makes of licensed speeding units in top colours and charge states -----

def top_charge_states(units: DataFrame, charges: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` plate states with the most distinct charge rows, each charge taking its unit's state."""
    per_unit = charges.distinct().groupBy(*UNIT).agg(F.count(F.lit(1)).alias("_charges"))
    states = _units(units.filter(F.col("VEH_LIC_STATE_ID").isNotNull()), "VEH_LIC_STATE_ID")
    counts = per_unit.join(states, UNIT, "inner").groupBy(F.col("VEH_LIC_STATE_ID").alias("state")).agg(
        F.sum("_charges").alias("charge_count")
    )
    return top_k(counts, "charge_count", "state", k)


def top_unit_colors(units: DataFrame, k: int = 10, missing_label: str = "NA") -> DataFrame:
    """The ``k`` colours (null and ``missing_label`` left out) with the most distinct units."""
    colored = _units(
        units.filter(F.col("VEH_COLOR_ID").isNotNull() & (F.col("VEH_COLOR_ID") != missing_label)),
        "VEH_COLOR_ID",
    )
    counts = colored.groupBy(F.col("VEH_COLOR_ID").alias("color")).agg(
        F.count(F.lit(1)).alias("unit_count")
    )
    return top_k(counts, "unit_count", "color", k)


def top_makes_speeding_by_unit(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    k: int = 5,
    n_states: int = 25,
    n_colors: int = 10,
    charge_text: str = "SPEED",
) -> DataFrame:
    """Top ``k`` makes by units charged with speeding whose own driver is licensed.

    The unit's colour must be among the ``n_colors`` colours with most units
    and its plate state among the ``n_states`` states with most charges.  The
    two top lists are bounded by k and broadcast; the remaining filters are
    semi joins on the unit key, which share one partitioning of the units.
    """
    per_unit = _units(units, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
    eligible = keep_top_members(per_unit, "VEH_COLOR_ID", top_unit_colors(units, n_colors), "color")
    eligible = keep_top_members(
        eligible, "VEH_LIC_STATE_ID", top_charge_states(units, charges, n_states), "state"
    )
    speeding = distinct_keys(charges.filter(F.upper(F.col("CHARGE")).contains(charge_text)), UNIT)
    licensed = distinct_keys(persons.filter(P.is_licensed()), UNIT)
    qualifying = eligible.join(speeding, UNIT, "left_semi").join(licensed, UNIT, "left_semi")
    counts = qualifying.groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(
        F.count(F.lit(1)).alias("unit_count")
    )
    return top_k(counts, "unit_count", "make", k)


TOP_MAKES_SPEEDING_BY_UNIT_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_COLOR_ID, VEH_LIC_STATE_ID FROM units),
c AS (SELECT DISTINCT * FROM charges),
states AS (
  SELECT u.VEH_LIC_STATE_ID AS state FROM c JOIN u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_LIC_STATE_ID IS NOT NULL
  GROUP BY u.VEH_LIC_STATE_ID ORDER BY count(*) DESC, state ASC LIMIT 25),
colors AS (
  SELECT VEH_COLOR_ID AS color FROM u WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, color ASC LIMIT 10),
qualifying AS (
  SELECT * FROM u
  WHERE VEH_COLOR_ID IN (SELECT color FROM colors)
    AND VEH_LIC_STATE_ID IN (SELECT state FROM states)
    AND EXISTS (SELECT 1 FROM c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
                AND upper(c.CHARGE) LIKE '%SPEED%')
    AND EXISTS (SELECT 1 FROM primary_person p
                WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))),
counts AS (SELECT VEH_MAKE_ID AS make, count(*) AS unit_count FROM qualifying GROUP BY VEH_MAKE_ID)
SELECT CAST(row_number() OVER (ORDER BY unit_count DESC, make ASC NULLS LAST) AS BIGINT) AS rank,
       make, CAST(unit_count AS BIGINT) AS unit_count
FROM counts ORDER BY unit_count DESC, make ASC NULLS LAST LIMIT 5
"""
