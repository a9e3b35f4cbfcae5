"""The single steps the crash analyses are built from, each applied to the crash tables.

Every function here is one projection, filter, join, aggregation, window,
ranking or scalar step of an analysis, run over whole tables so that each
step can be inspected and tested on its own.  Steps that are a single
built-in call use it directly.  Joins that the analyses express "per crash"
are shown in their scalable form: one side is first reduced to one row per
crash (distinct ids or per-crash counts), so no join multiplies the rows of a
crash with each other.

Each step has an equivalent SQL statement (``*_SQL``) over tables named
``units``, ``primary_person``, ``charges`` and ``damages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators.ranking import keep_top_members, rank_slice, top_k, top_one_per_group
from crashlens.operators.relational import CRASH, count_distinct_values, count_rows, pair_count_by, weights_per

# --- projections ----------------------------------------------------------------------


def project_columns(units: DataFrame) -> DataFrame:
    """Keep the unit key, make and body style of every unit row."""
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID")


PROJECT_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID FROM units"


def drop_column(persons: DataFrame) -> DataFrame:
    """Persons without their death count, which would clash with the unit's after a join."""
    return persons.drop("DEATH_CNT")


DROP_COLUMN_SQL = "SELECT * EXCLUDE (DEATH_CNT) FROM primary_person"


#: Unit numbers per slot when rows of a crash are spread over tasks.
SLOT_UNITS = 1000


def with_crash_rows(units: DataFrame, per_crash: DataFrame) -> DataFrame:
    """Unit rows beside their crash's row in ``per_crash``, which has one row per crash.

    Joined on the crash and a slot of unit numbers, for which the crash's row is
    repeated: the many units of a mass incident spread over tasks, and an
    ordinary crash has one slot.
    """
    slot = F.floor(F.col("UNIT_NBR") / SLOT_UNITS).alias("_slot")
    spread = per_crash.join(units.select(CRASH, slot).distinct(), CRASH)
    return units.select("*", slot).join(spread, [CRASH, "_slot"]).drop("_slot")


def derived_column(units: DataFrame) -> DataFrame:
    """Each unit's casualties as a computed column (null when either count is null)."""
    return units.select(
        "CRASH_ID", "UNIT_NBR", (F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).alias("casualties")
    )


DERIVED_COLUMN_SQL = "SELECT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT + DEATH_CNT AS casualties FROM units"


def qualified_columns(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit deaths beside the deaths of the crash's persons, told apart by relation alias.

    Both inputs carry ``CRASH_ID`` and ``DEATH_CNT``; the persons side is one
    row per crash, so each unit row meets one row.
    """
    per_crash = persons.alias("p").groupBy(CRASH).agg(F.sum("p.DEATH_CNT").cast("bigint").alias("person_deaths"))
    unit_deaths = units.alias("u").select(CRASH, "UNIT_NBR", F.col("u.DEATH_CNT").alias("unit_deaths"))
    return with_crash_rows(unit_deaths, per_crash)


QUALIFIED_COLUMNS_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.DEATH_CNT AS unit_deaths, CAST(p.DEATH_CNT AS BIGINT) AS person_deaths
FROM units u JOIN (SELECT CRASH_ID, sum(DEATH_CNT) AS DEATH_CNT FROM primary_person GROUP BY CRASH_ID) p
  ON u.CRASH_ID = p.CRASH_ID
"""

# --- filters -----------------------------------------------------------------------------


def filter_equals(units: DataFrame) -> DataFrame:
    """Hit-and-run unit rows (exact, case-sensitive equality)."""
    return units.filter(F.col("VEH_HNR_FL") == "Y")


FILTER_EQUALS_SQL = "SELECT * FROM units WHERE VEH_HNR_FL = 'Y'"


def filter_not_equals(persons: DataFrame) -> DataFrame:
    """Persons whose gender is not ``FEMALE``; a null gender is dropped too."""
    return persons.filter(F.col("PRSN_GNDR_ID") != "FEMALE")


FILTER_NOT_EQUALS_SQL = "SELECT * FROM primary_person WHERE PRSN_GNDR_ID <> 'FEMALE'"


def filter_numeric_threshold(units: DataFrame) -> DataFrame:
    """Units with more than two deaths."""
    return units.filter(F.col("DEATH_CNT") > 2)


FILTER_NUMERIC_THRESHOLD_SQL = "SELECT * FROM units WHERE DEATH_CNT > 2"


def filter_string_threshold(units: DataFrame) -> DataFrame:
    """Units whose first damage level sorts after ``DAMAGED 4`` as text."""
    return units.filter(F.col("VEH_DMAG_SCL_1_ID") > F.lit("DAMAGED 4"))


FILTER_STRING_THRESHOLD_SQL = "SELECT * FROM units WHERE VEH_DMAG_SCL_1_ID > 'DAMAGED 4'"


def filter_in_list(units: DataFrame) -> DataFrame:
    """Insured units."""
    return units.filter(P.is_insured())


FILTER_IN_LIST_SQL = """
SELECT * FROM units
WHERE FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
"""


def filter_not_in_list(persons: DataFrame) -> DataFrame:
    """Persons whose licence class is neither unlicensed nor unknown; null classes drop out."""
    return persons.filter(~F.col("DRVR_LIC_CLS_ID").isin(*P.INVALID_LICENCE_CLASSES))


FILTER_NOT_IN_LIST_SQL = "SELECT * FROM primary_person WHERE DRVR_LIC_CLS_ID NOT IN ('UNLICENSED', 'UNKNOWN')"


def filter_not_null(persons: DataFrame) -> DataFrame:
    """Persons with a postal code (the label ``NA`` included)."""
    return persons.filter(F.col("DRVR_ZIP").isNotNull())


FILTER_NOT_NULL_SQL = "SELECT * FROM primary_person WHERE DRVR_ZIP IS NOT NULL"


def filter_null_or_sentinel(damages: DataFrame) -> DataFrame:
    """Damages rows recording no damaged property: null or exactly ``NONE``."""
    return damages.filter(P.is_no_property_record())


FILTER_NULL_OR_SENTINEL_SQL = "SELECT * FROM damages WHERE DAMAGED_PROPERTY IS NULL OR DAMAGED_PROPERTY = 'NONE'"


def filter_compound(units: DataFrame) -> DataFrame:
    """Insured units with a damage level severe in text order (nested AND, OR and NOT)."""
    return units.filter(P.is_insured() & P.is_severe_by_text())


FILTER_COMPOUND_SQL = """
SELECT * FROM units
WHERE FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
  AND ((VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
"""

# --- joins ---------------------------------------------------------------------------------


def join_using_key(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Unit rows of crashes with a no-property damages record, joined on ``CRASH_ID`` (one key column kept)."""
    crashes = damages.filter(P.is_no_property_record()).select(CRASH).distinct()
    return with_crash_rows(units, crashes)


JOIN_USING_KEY_SQL = """
SELECT u.* FROM units u
JOIN (SELECT DISTINCT CRASH_ID FROM damages WHERE DAMAGED_PROPERTY IS NULL OR DAMAGED_PROPERTY = 'NONE') d
  USING (CRASH_ID)
"""


def join_on_expression(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Hit-and-run units beside their crash's count of licensed persons, joined by a condition (both keys kept)."""
    hit_and_run = units.filter(F.col("VEH_HNR_FL") == "Y")
    licensed = persons.filter(P.is_licensed()).groupBy(F.col(CRASH).alias("person_crash_id")).agg(
        F.count(F.lit(1)).alias("licensed_persons")
    )
    crashes = hit_and_run.select(CRASH).distinct()
    matched = crashes.join(licensed, crashes[CRASH] == licensed["person_crash_id"], "inner")
    return with_crash_rows(hit_and_run.select(CRASH, "UNIT_NBR", "VEH_MAKE_ID"), matched)


JOIN_ON_EXPRESSION_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID, p.CRASH_ID AS person_crash_id, p.licensed_persons
FROM units u JOIN (
  SELECT CRASH_ID, count(*) AS licensed_persons FROM primary_person
  WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.') GROUP BY CRASH_ID) p
  ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_HNR_FL = 'Y'
"""


def join_three_way(charges: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per crash and make: (speed charge, licensed person, unit) triples, from three joined per-crash counts."""
    speed = weights_per(charges.filter(F.col("CHARGE").contains("SPEED")), CRASH, count_name="_c")
    licensed = weights_per(persons.filter(P.is_licensed()), CRASH, count_name="_p")
    per_make = weights_per(units, [CRASH, "VEH_MAKE_ID"], count_name="_u")
    joined = speed.join(licensed, CRASH).join(per_make, CRASH)
    return joined.select(
        CRASH,
        F.col("VEH_MAKE_ID").alias("make"),
        (F.col("_c") * F.col("_p") * F.col("_u")).alias("triple_count"),
    )


JOIN_THREE_WAY_SQL = """
SELECT u.CRASH_ID, u.VEH_MAKE_ID AS make, count(*) AS triple_count
FROM charges c
JOIN primary_person p ON c.CRASH_ID = p.CRASH_ID
JOIN units u ON c.CRASH_ID = u.CRASH_ID
WHERE c.CHARGE LIKE '%SPEED%' AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
GROUP BY u.CRASH_ID, u.VEH_MAKE_ID
"""


def join_top_n_membership(units: DataFrame, k: int = 10) -> DataFrame:
    """Unit rows whose colour is among the ``k`` most frequent colours (broadcast semi join)."""
    colors = top_k(
        units.filter(F.col("VEH_COLOR_ID").isNotNull() & (F.col("VEH_COLOR_ID") != "NA"))
        .groupBy("VEH_COLOR_ID")
        .agg(F.count(F.lit(1)).alias("unit_count")),
        "unit_count",
        "VEH_COLOR_ID",
        k,
    )
    return keep_top_members(units, "VEH_COLOR_ID", colors, "VEH_COLOR_ID")


JOIN_TOP_N_MEMBERSHIP_SQL = """
SELECT * FROM units WHERE VEH_COLOR_ID IN (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10)
"""

# --- aggregations ---------------------------------------------------------------------------


def count_all_rows(units: DataFrame) -> DataFrame:
    """Number of unit rows (0 on empty input), computed lazily."""
    return count_rows(units, "row_count")


COUNT_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM units"


def count_distinct_makes(units: DataFrame) -> DataFrame:
    """Distinct makes among unit rows, null counted as one value."""
    return count_distinct_values(units, "VEH_MAKE_ID", "distinct_count")


COUNT_DISTINCT_VALUES_SQL = "SELECT CAST(count(*) AS BIGINT) AS distinct_count FROM (SELECT DISTINCT VEH_MAKE_ID FROM units)"


def group_count(persons: DataFrame) -> DataFrame:
    """Persons per licence state, null forming a group."""
    return persons.groupBy(F.col("DRVR_LIC_STATE_ID").alias("state")).agg(
        F.count(F.lit(1)).alias("person_count")
    )


GROUP_COUNT_SQL = """
SELECT DRVR_LIC_STATE_ID AS state, CAST(count(*) AS BIGINT) AS person_count
FROM primary_person GROUP BY DRVR_LIC_STATE_ID
"""


def group_count_two_keys(units: DataFrame, persons: DataFrame) -> DataFrame:
    """(unit, person) pairs of one crash per (body style, ethnicity), as sums of per-crash products."""
    counts = pair_count_by(units, "VEH_BODY_STYL_ID", persons, "PRSN_ETHNICITY_ID", "pair_count")
    return counts.select(
        F.col("VEH_BODY_STYL_ID").alias("body_style"),
        F.col("PRSN_ETHNICITY_ID").alias("ethnicity"),
        F.col("pair_count").cast("bigint").alias("pair_count"),
    )


GROUP_COUNT_TWO_KEYS_SQL = """
SELECT u.VEH_BODY_STYL_ID AS body_style, p.PRSN_ETHNICITY_ID AS ethnicity, CAST(count(*) AS BIGINT) AS pair_count
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
"""


def group_sum(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per make, injuries and deaths of persons sharing a crash with its units (each sum skips nulls)."""
    per_crash = weights_per(
        persons,
        CRASH,
        {"_inj": F.sum("TOT_INJRY_CNT"), "_inj_n": F.count("TOT_INJRY_CNT"),
         "_dth": F.sum("DEATH_CNT"), "_dth_n": F.count("DEATH_CNT")},
    )
    per_make = weights_per(units, [CRASH, "VEH_MAKE_ID"], count_name="_u")
    n = F.col("_u")
    sums = per_make.join(per_crash, CRASH).groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(
        F.sum(n * F.col("_inj")).alias("_inj"), F.sum(n * F.col("_inj_n")).alias("_inj_n"),
        F.sum(n * F.col("_dth")).alias("_dth"), F.sum(n * F.col("_dth_n")).alias("_dth_n"),
    )
    return sums.select(
        "make",
        F.when(F.col("_inj_n") > 0, F.col("_inj")).cast("bigint").alias("injuries"),
        F.when(F.col("_dth_n") > 0, F.col("_dth")).cast("bigint").alias("deaths"),
    )


GROUP_SUM_SQL = """
SELECT u.VEH_MAKE_ID AS make, CAST(sum(p.TOT_INJRY_CNT) AS BIGINT) AS injuries,
       CAST(sum(p.DEATH_CNT) AS BIGINT) AS deaths
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
GROUP BY u.VEH_MAKE_ID
"""

# --- windows and rankings ---------------------------------------------------------------------


def _units_per_make(units: DataFrame) -> DataFrame:
    return units.groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(F.count(F.lit(1)).alias("unit_count"))


def top_make_per_body_style(units: DataFrame) -> DataFrame:
    """For each body style (null included), the make with most unit rows; ties to the first make, null last."""
    counts = units.groupBy(
        F.col("VEH_BODY_STYL_ID").alias("body_style"), F.col("VEH_MAKE_ID").alias("make")
    ).agg(F.count(F.lit(1)).alias("unit_count"))
    return top_one_per_group(counts, "body_style", "unit_count", "make")


TOP_ONE_PER_GROUP_SQL = """
WITH counts AS (
  SELECT VEH_BODY_STYL_ID AS body_style, VEH_MAKE_ID AS make, count(*) AS unit_count
  FROM units GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY body_style ORDER BY unit_count DESC, make ASC NULLS LAST) AS position
  FROM counts)
SELECT body_style, make, CAST(unit_count AS BIGINT) AS unit_count FROM ranked WHERE position = 1
"""


def top_makes(units: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` makes (null is a make) with most unit rows, ranked."""
    return top_k(_units_per_make(units), "unit_count", "make", k)


TOP_K_SQL = """
WITH counts AS (SELECT VEH_MAKE_ID AS make, count(*) AS unit_count FROM units GROUP BY VEH_MAKE_ID)
SELECT CAST(row_number() OVER (ORDER BY unit_count DESC, make ASC NULLS LAST) AS BIGINT) AS rank,
       make, CAST(unit_count AS BIGINT) AS unit_count
FROM counts ORDER BY unit_count DESC, make ASC NULLS LAST LIMIT 5
"""


def top_licence_state(persons: DataFrame) -> DataFrame:
    """The licence state (null is a state) with most persons, and that count."""
    return top_k(group_count(persons), "person_count", "state", 1).select("state", "person_count")


TOP_ONE_SQL = """
SELECT DRVR_LIC_STATE_ID AS state, CAST(count(*) AS BIGINT) AS person_count
FROM primary_person GROUP BY DRVR_LIC_STATE_ID
ORDER BY person_count DESC, state ASC NULLS LAST LIMIT 1
"""


def makes_ranked_three_to_five(units: DataFrame) -> DataFrame:
    """Makes at positions 3 to 5 by unit rows; fewer when fewer makes."""
    return rank_slice(_units_per_make(units), "unit_count", "make", 3, 5)


RANK_SLICE_SQL = """
WITH counts AS (SELECT VEH_MAKE_ID AS make, count(*) AS unit_count FROM units GROUP BY VEH_MAKE_ID),
ranked AS (SELECT row_number() OVER (ORDER BY unit_count DESC, make ASC NULLS LAST) AS rank, make, unit_count FROM counts)
SELECT CAST(rank AS BIGINT) AS rank, make, CAST(unit_count AS BIGINT) AS unit_count FROM ranked
WHERE rank BETWEEN 3 AND 5
"""

# --- scalar functions ---------------------------------------------------------------------------


def string_like(units: DataFrame) -> DataFrame:
    """Units whose description matches ``%MOTOR VEHICLE%`` (case-sensitive pattern)."""
    return units.filter(F.col("UNIT_DESC_ID").like("%MOTOR VEHICLE%")).select(
        "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID"
    )


STRING_LIKE_SQL = "SELECT CRASH_ID, UNIT_NBR, UNIT_DESC_ID FROM units WHERE UNIT_DESC_ID LIKE '%MOTOR VEHICLE%'"


def string_contains(units: DataFrame) -> DataFrame:
    """Units whose either contributing factor contains ``ALCOHOL`` (case-sensitive)."""
    return units.filter(P.mentions_alcohol()).select(
        "CRASH_ID", "UNIT_NBR", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"
    )


STRING_CONTAINS_SQL = """
SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID FROM units
WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
"""


def add_measures(units: DataFrame) -> DataFrame:
    """Per make, sum of injuries plus sum of deaths of its unit rows; null when either sum is null."""
    return units.groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(
        (F.sum("TOT_INJRY_CNT") + F.sum("DEATH_CNT")).cast("bigint").alias("casualties")
    )


ADD_MEASURES_SQL = """
SELECT VEH_MAKE_ID AS make, CAST(sum(TOT_INJRY_CNT) + sum(DEATH_CNT) AS BIGINT) AS casualties
FROM units GROUP BY VEH_MAKE_ID
"""
