"""The ten crash analyses, answered at crash grain.

These analyses relate tables only through ``CRASH_ID``: a unit and a person
"of the same crash" pair up whatever their unit numbers, and repeated rows
multiply.  That multiplicity is part of each answer, so it is kept exactly;
the plans reach it through per-crash weights (see
:mod:`crashlens.operators.relational`) instead of materialising the pairs.

Each function takes lazy DataFrames and returns a lazy DataFrame; thresholds,
labels and k are keyword parameters.  Each has an equivalent SQL statement
over tables named ``units``, ``primary_person``, ``charges`` and ``damages``
(the ``*_SQL`` constants), written with plain joins so that it checks the
pre-aggregated plans independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators.ranking import keep_top_members, rank_slice, top_k, top_one_per_group, top_values
from crashlens.operators.relational import (
    CRASH,
    count_distinct_values,
    count_rows,
    keys_in_both,
    pair_count_by,
    weights_per,
)


# --- crashes with a male person and a unit with more than two deaths -------

def high_fatality_crashes(
    units: DataFrame, persons: DataFrame, gender: str = "MALE", min_unit_deaths: int = 2
) -> DataFrame:
    """Crashes having a ``gender`` person and a unit with more than ``min_unit_deaths`` deaths.

    The two rows need not be the same unit: the deaths are the unit's total
    over all occupants.  Both sides are reduced to distinct crash ids before
    the join, so the join pairs unique keys.
    """
    male = persons.filter(F.col("PRSN_GNDR_ID") == gender)
    deadly = units.filter(F.col("DEATH_CNT") > min_unit_deaths)
    return count_rows(keys_in_both(male, deadly), "crash_count")


HIGH_FATALITY_CRASHES_SQL = """
SELECT CAST(count(DISTINCT p.CRASH_ID) AS BIGINT) AS crash_count
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
WHERE p.PRSN_GNDR_ID = 'MALE' AND u.DEATH_CNT > 2
"""


# --- unit rows describing a motor vehicle ---------------------------------

def motor_vehicle_units(units: DataFrame, text: str = "MOTOR VEHICLE") -> DataFrame:
    """Unit rows whose description contains ``text``, repeats included."""
    return count_rows(units.filter(F.col("UNIT_DESC_ID").contains(text)), "unit_count")


MOTOR_VEHICLE_UNITS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS unit_count FROM units
WHERE UNIT_DESC_ID LIKE '%MOTOR VEHICLE%'
"""


# --- makes by unit-person pairs where the person died, airbag not deployed --

def top_makes_fatal_no_airbag(
    units: DataFrame, persons: DataFrame, k: int = 5, airbag: str = "NOT DEPLOYED"
) -> DataFrame:
    """Top ``k`` non-null makes by pairs of (unit, dead person with ``airbag``) in one crash."""
    fatal = persons.filter((F.col("DEATH_CNT") > 0) & (F.col("PRSN_AIRBAG_ID") == airbag))
    makes = units.filter(F.col("VEH_MAKE_ID").isNotNull())
    pairs = pair_count_by(makes, "VEH_MAKE_ID", fatal, None, "pair_count")
    return top_k(pairs.withColumnRenamed("VEH_MAKE_ID", "make"), "pair_count", "make", k)


TOP_MAKES_FATAL_NO_AIRBAG_SQL = """
WITH counts AS (
  SELECT u.VEH_MAKE_ID AS make, count(*) AS pair_count
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE p.DEATH_CNT > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID IS NOT NULL
  GROUP BY u.VEH_MAKE_ID)
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, make ASC) AS BIGINT) AS rank,
       make, CAST(pair_count AS BIGINT) AS pair_count
FROM counts ORDER BY pair_count DESC, make ASC LIMIT 5
"""


# --- distinct makes of hit-and-run units in crashes with a valid licence ----

def hit_and_run_licensed_makes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct makes (null counted once) of hit-and-run units whose crash has a validly licensed person."""
    hit_and_run = units.filter(F.col("VEH_HNR_FL") == "Y").select(CRASH, "VEH_MAKE_ID").distinct()
    licensed = (
        persons.filter(P.is_licensed() & P.has_valid_licence_class()).select(CRASH).distinct()
    )
    makes = hit_and_run.join(licensed, CRASH, "left_semi")
    return count_distinct_values(makes, "VEH_MAKE_ID", "make_count")


HIT_AND_RUN_LICENSED_MAKES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS make_count FROM (
  SELECT DISTINCT u.VEH_MAKE_ID
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_HNR_FL = 'Y'
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    AND p.DRVR_LIC_CLS_ID IS NOT NULL
    AND p.DRVR_LIC_CLS_ID NOT IN ('UNLICENSED', 'UNKNOWN'))
"""


# --- licence state with the most non-female persons -----------------------

def top_state_non_female(persons: DataFrame, excluded_gender: str = "FEMALE") -> DataFrame:
    """The licence state (null is a state) with most persons of known, non-``excluded_gender`` gender."""
    kept = persons.filter(
        F.col("PRSN_GNDR_ID").isNotNull() & (F.col("PRSN_GNDR_ID") != excluded_gender)
    )
    counts = kept.groupBy(F.col("DRVR_LIC_STATE_ID").alias("state")).agg(
        F.count(F.lit(1)).alias("person_count")
    )
    return top_k(counts, "person_count", "state", 1).select("state", "person_count")


TOP_STATE_NON_FEMALE_SQL = """
SELECT DRVR_LIC_STATE_ID AS state, CAST(count(*) AS BIGINT) AS person_count
FROM primary_person
WHERE PRSN_GNDR_ID IS NOT NULL AND PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY person_count DESC, state ASC NULLS LAST LIMIT 1
"""


# --- makes at positions 3..5 by casualties of persons in the same crash -----

def makes_by_casualties(
    units: DataFrame, persons: DataFrame, first: int = 3, last: int = 5
) -> DataFrame:
    """Makes at positions ``first``..``last`` by injuries plus deaths of persons sharing the crash.

    Per make: sum over (unit, person) pairs of one crash of the person's
    injuries, plus the same sum of deaths.  Each sum skips nulls and is null
    when the make's pairs hold no value, so casualties is null then.  Persons
    are reduced to per-crash sums and non-null counts, units to per-(crash,
    make) counts; the pair sums are products of those.
    """
    per_crash = weights_per(
        persons,
        CRASH,
        {
            "_inj": F.sum("TOT_INJRY_CNT"),
            "_inj_n": F.count("TOT_INJRY_CNT"),
            "_dth": F.sum("DEATH_CNT"),
            "_dth_n": F.count("DEATH_CNT"),
        },
        count_name="_persons",
    )
    per_make = weights_per(units, [CRASH, "VEH_MAKE_ID"], count_name="_units")
    n = F.col("_units")
    sums = per_make.join(per_crash, CRASH, "inner").groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(
        F.sum(n * F.col("_inj")).alias("_inj"),
        F.sum(n * F.col("_inj_n")).alias("_inj_n"),
        F.sum(n * F.col("_dth")).alias("_dth"),
        F.sum(n * F.col("_dth_n")).alias("_dth_n"),
    )
    casualties = F.when(F.col("_inj_n") > 0, F.col("_inj")) + F.when(
        F.col("_dth_n") > 0, F.col("_dth")
    )
    ranked = sums.select("make", casualties.cast("bigint").alias("casualties"))
    return rank_slice(ranked, "casualties", "make", first, last)


MAKES_BY_CASUALTIES_SQL = """
WITH sums AS (
  SELECT u.VEH_MAKE_ID AS make,
         CAST(sum(p.TOT_INJRY_CNT) + sum(p.DEATH_CNT) AS BIGINT) AS casualties
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  GROUP BY u.VEH_MAKE_ID),
ranked AS (
  SELECT row_number() OVER (ORDER BY casualties DESC NULLS LAST, make ASC NULLS LAST) AS rank,
         make, casualties FROM sums)
SELECT CAST(rank AS BIGINT) AS rank, make, casualties FROM ranked
WHERE rank BETWEEN 3 AND 5 ORDER BY rank
"""


# --- top ethnicity per body style over unit-person pairs of one crash -------

def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each body style (null included), the ethnicity with most (unit, person) pairs of one crash.

    Ties go to the ethnicity first in code-point order, null last.  Pairs are
    counted as products of per-(crash, style) and per-(crash, ethnicity)
    counts, so a crash contributes at most styles x ethnicities rows.
    """
    pairs = pair_count_by(units, "VEH_BODY_STYL_ID", persons, "PRSN_ETHNICITY_ID", "_pairs")
    best = top_one_per_group(pairs, "VEH_BODY_STYL_ID", "_pairs", "PRSN_ETHNICITY_ID")
    return best.select(
        F.col("VEH_BODY_STYL_ID").alias("body_style"),
        F.col("PRSN_ETHNICITY_ID").alias("ethnicity"),
    )


TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
WITH counts AS (
  SELECT u.VEH_BODY_STYL_ID AS body_style, p.PRSN_ETHNICITY_ID AS ethnicity, count(*) AS n
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID),
ranked AS (
  SELECT body_style, ethnicity,
         row_number() OVER (PARTITION BY body_style
                            ORDER BY n DESC, ethnicity ASC NULLS LAST) AS position
  FROM counts)
SELECT body_style, ethnicity FROM ranked WHERE position = 1
"""


# --- driver postal codes by pairs with an alcohol-related unit --------------

def top_zips_alcohol(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` driver postal codes by (alcohol unit, person with that code) pairs of one crash."""
    alcohol_units = units.filter(P.mentions_alcohol())
    zips = persons.filter(F.col("DRVR_ZIP").isNotNull())
    pairs = pair_count_by(zips, "DRVR_ZIP", alcohol_units, None, "pair_count")
    return top_k(pairs.withColumnRenamed("DRVR_ZIP", "zip"), "pair_count", "zip", k)


TOP_ZIPS_ALCOHOL_SQL = """
WITH counts AS (
  SELECT p.DRVR_ZIP AS zip, count(*) AS pair_count
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE (u.CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%')
    AND p.DRVR_ZIP IS NOT NULL
  GROUP BY p.DRVR_ZIP)
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, zip ASC) AS BIGINT) AS rank,
       zip, CAST(pair_count AS BIGINT) AS pair_count
FROM counts ORDER BY pair_count DESC, zip ASC LIMIT 5
"""


# --- crashes with a no-property record and an insured, severe unit ----------

def insured_severe_damage_crashes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes with a damages row of no property (null or ``NONE``) and an insured unit severe in text order."""
    no_property = damages.filter(P.is_no_property_record())
    severe_insured = units.filter(P.is_insured() & P.is_severe_by_text())
    return count_rows(keys_in_both(severe_insured, no_property), "crash_count")


INSURED_SEVERE_DAMAGE_CRASHES_SQL = """
SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS crash_count
FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
WHERE (d.DAMAGED_PROPERTY IS NULL OR d.DAMAGED_PROPERTY = 'NONE')
  AND u.FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
  AND ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4'
        AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4'
        AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
"""


# --- most frequent plate states and colours over all unit rows -------------

def top_vehicle_states(units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` plate states (null left out) with the most unit rows."""
    top = top_values(units, "VEH_LIC_STATE_ID", k)
    return top.withColumnRenamed("VEH_LIC_STATE_ID", "state")


TOP_VEHICLE_STATES_SQL = """
WITH counts AS (
  SELECT VEH_LIC_STATE_ID AS state, count(*) AS unit_count FROM units
  WHERE VEH_LIC_STATE_ID IS NOT NULL GROUP BY VEH_LIC_STATE_ID)
SELECT CAST(row_number() OVER (ORDER BY unit_count DESC, state ASC) AS BIGINT) AS rank,
       state, CAST(unit_count AS BIGINT) AS unit_count
FROM counts ORDER BY unit_count DESC, state ASC LIMIT 25
"""


def top_vehicle_colors(units: DataFrame, k: int = 10, missing_label: str = "NA") -> DataFrame:
    """The ``k`` colours (null and ``missing_label`` left out) with the most unit rows."""
    colored = units.filter(F.col("VEH_COLOR_ID") != missing_label)
    return top_values(colored, "VEH_COLOR_ID", k).withColumnRenamed("VEH_COLOR_ID", "color")


TOP_VEHICLE_COLORS_SQL = """
WITH counts AS (
  SELECT VEH_COLOR_ID AS color, count(*) AS unit_count FROM units
  WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID)
SELECT CAST(row_number() OVER (ORDER BY unit_count DESC, color ASC) AS BIGINT) AS rank,
       color, CAST(unit_count AS BIGINT) AS unit_count
FROM counts ORDER BY unit_count DESC, color ASC LIMIT 10
"""


# --- makes by (speed charge, licensed person, unit) triples of one crash ----

def top_makes_speeding(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    k: int = 5,
    n_states: int = 25,
    n_colors: int = 10,
    charge_text: str = "SPEED",
) -> DataFrame:
    """Top ``k`` makes (null is a make) by (charge, person, unit) triples of one crash.

    Kept triples: the charge contains ``charge_text``, the person is licensed,
    and the unit's colour and plate state are among the top ``n_colors`` and
    ``n_states`` over all unit rows.  Those two lists are at most 10 and 25
    rows, so they are broadcast into semi joins.  Triples are counted as
    products of per-crash charge and person counts and per-(crash, make) unit
    counts.
    """
    states = top_vehicle_states(units, n_states)
    colors = top_vehicle_colors(units, n_colors)
    eligible = keep_top_members(units, "VEH_COLOR_ID", colors, "color")
    eligible = keep_top_members(eligible, "VEH_LIC_STATE_ID", states, "state")
    speed = weights_per(charges.filter(F.col("CHARGE").contains(charge_text)), CRASH, count_name="_c")
    licensed = weights_per(persons.filter(P.is_licensed()), CRASH, count_name="_p")
    crash_weight = speed.join(licensed, CRASH, "inner").select(
        CRASH, (F.col("_c") * F.col("_p")).alias("_w")
    )
    per_make = weights_per(eligible, [CRASH, "VEH_MAKE_ID"], count_name="_u")
    triples = per_make.join(crash_weight, CRASH, "inner").groupBy(
        F.col("VEH_MAKE_ID").alias("make")
    ).agg(F.sum(F.col("_u") * F.col("_w")).alias("triple_count"))
    return top_k(triples, "triple_count", "make", k)


TOP_MAKES_SPEEDING_SQL = """
WITH states AS (
  SELECT VEH_LIC_STATE_ID AS state FROM units WHERE VEH_LIC_STATE_ID IS NOT NULL
  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, state ASC LIMIT 25),
colors AS (
  SELECT VEH_COLOR_ID AS color FROM units
  WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, color ASC LIMIT 10),
counts AS (
  SELECT u.VEH_MAKE_ID AS make, count(*) AS triple_count
  FROM charges c
  JOIN primary_person p ON c.CRASH_ID = p.CRASH_ID
  JOIN units u ON c.CRASH_ID = u.CRASH_ID
  WHERE c.CHARGE LIKE '%SPEED%'
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    AND u.VEH_COLOR_ID IN (SELECT color FROM colors)
    AND u.VEH_LIC_STATE_ID IN (SELECT state FROM states)
  GROUP BY u.VEH_MAKE_ID)
SELECT CAST(row_number() OVER (ORDER BY triple_count DESC, make ASC NULLS LAST) AS BIGINT) AS rank,
       make, CAST(triple_count AS BIGINT) AS triple_count
FROM counts ORDER BY triple_count DESC, make ASC NULLS LAST LIMIT 5
"""
