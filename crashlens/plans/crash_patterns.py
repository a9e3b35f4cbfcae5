"""What crashes have in common: who collides with whom, what is damaged, when people die, and what raises the risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.relational import CRASH, distinct_within, partitioned_by

UNIT = ["CRASH_ID", "UNIT_NBR"]
PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def collision_partners(units: DataFrame) -> DataFrame:
    """Per ordered pair of body styles that met in a crash: the crashes, and the deaths on the first style's side.

    Units are folded to one entry per crash and style before styles are paired,
    so a crash costs at most the square of the number of styles, however many
    units it has.  A style meets itself where two units of a crash share it.
    """
    styled = units.filter(F.col("VEH_BODY_STYL_ID").isNotNull())
    per_style = (
        styled.select(*UNIT, F.col("VEH_BODY_STYL_ID").alias("style"), "DEATH_CNT").distinct()
        .groupBy(CRASH, "style")
        .agg(F.count(F.lit(1)).alias("units"), F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).alias("deaths"))
    )
    per_crash = per_style.groupBy(CRASH).agg(F.collect_list(F.struct("style", "units", "deaths")).alias("styles"))
    pairs = per_crash.select(F.explode("styles").alias("own"), "styles").select(
        "own", F.explode("styles").alias("other")
    )
    met = pairs.filter((F.col("own.style") != F.col("other.style")) | (F.col("own.units") > 1))
    return met.groupBy(F.col("own.style").alias("body_style"), F.col("other.style").alias("other_style")).agg(
        F.count(F.lit(1)).alias("crash_count"), F.sum("own.deaths").cast("bigint").alias("deaths")
    )


COLLISION_PARTNERS_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID AS style, DEATH_CNT
           FROM units WHERE VEH_BODY_STYL_ID IS NOT NULL),
s AS (SELECT CRASH_ID, style, count(*) AS n, coalesce(sum(DEATH_CNT), 0) AS deaths FROM u GROUP BY ALL)
SELECT a.style AS body_style, b.style AS other_style, count(*) AS crash_count, CAST(sum(a.deaths) AS BIGINT) AS deaths
FROM s a JOIN s b ON a.CRASH_ID = b.CRASH_ID AND (a.style <> b.style OR a.n > 1)
GROUP BY ALL
"""

#: Kinds of damaged property that descriptions name, and texts that mean no damage.
PROPERTY_WORDS = ("FENCE", "MAILBOX", "POLE", "GUARDRAIL", "SIGNAL", "SIGN", "BUILDING", "TREE", "CURB")
NO_PROPERTY = ("", "NONE", "NONE SEEN", "NO DAMAGE")


def property_category(description: Column) -> Column:
    """``NONE``, the first whole word of :data:`PROPERTY_WORDS` in the text, or ``OTHER``."""
    trimmed = F.upper(F.regexp_replace(description, r"\A\s+|\s+\z", ""))
    word = F.regexp_extract(description, rf"(?i)(?<![A-Z])({'|'.join(PROPERTY_WORDS)})(?![A-Z])", 1)
    return (
        F.when(description.isNull() | trimmed.isin(*NO_PROPERTY), "NONE").when(word == "", "OTHER").otherwise(F.upper(word))
    )


def damaged_property_by_crash_severity(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes per number of deaths and category of damaged property; a crash counts once in each of its categories."""
    categories = damages.select(CRASH, property_category(F.col("DAMAGED_PROPERTY")).alias("category")).distinct()
    deaths = units.select(*UNIT, "DEATH_CNT").distinct().groupBy(CRASH).agg(F.sum("DEATH_CNT").alias("deaths"))
    counted = categories.join(deaths, CRASH, "left").groupBy(
        F.coalesce("deaths", F.lit(0)).cast("bigint").alias("crash_deaths"), "category"
    )
    return counted.agg(F.count(F.lit(1)).alias("crash_count"))


DAMAGED_PROPERTY_BY_CRASH_SEVERITY_SQL = r"""
WITH texts AS (SELECT CRASH_ID, DAMAGED_PROPERTY AS t,
                      upper(regexp_replace(DAMAGED_PROPERTY, '^\s+|\s+$', '', 'g')) AS trimmed,
                      upper(regexp_extract(DAMAGED_PROPERTY,
                        '(?i)(?:^|[^A-Z])(FENCE|MAILBOX|POLE|GUARDRAIL|SIGNAL|SIGN|BUILDING|TREE|CURB)(?:[^A-Z]|$)', 1)) AS word
               FROM damages),
c AS (SELECT DISTINCT CRASH_ID, CASE WHEN t IS NULL OR trimmed IN ('', 'NONE', 'NONE SEEN', 'NO DAMAGE') THEN 'NONE'
                                     WHEN word = '' THEN 'OTHER' ELSE word END AS category FROM texts),
d AS (SELECT CRASH_ID, sum(DEATH_CNT) AS deaths FROM (SELECT DISTINCT * FROM units) GROUP BY CRASH_ID)
SELECT CAST(coalesce(deaths, 0) AS BIGINT) AS crash_deaths, category, count(*) AS crash_count
FROM c LEFT JOIN d USING (CRASH_ID) GROUP BY ALL
"""


def monthly_road_deaths(persons: DataFrame) -> DataFrame:
    """Deaths per calendar month (UTC), the sum over twelve months, and its change on the year before.

    Every month from the first death to the last has a row.  The first eleven
    months have no twelve-month sum.
    """
    died = persons.filter(F.col("PRSN_DEATH_TIME").isNotNull()).select(*PERSON, "PRSN_DEATH_TIME").distinct()
    # Days since 1970 don't depend on the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("PRSN_DEATH_TIME") / 86400).cast("int"))
    counts = died.groupBy(F.trunc(day, "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter(F.col("first").isNotNull())
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    filled = months.join(counts, "month", "left").select("month", F.coalesce("n", F.lit(0)).cast("bigint").alias("deaths"))
    # One row per month is left, so ordering them all in one task is cheap.
    order = Window.orderBy("month")
    year = F.when(F.row_number().over(order) >= 12, F.sum("deaths").over(order.rowsBetween(-11, 0)))
    totals = filled.withColumn("deaths_12_months", year)
    return totals.withColumn("change_on_year", F.col("deaths_12_months") - F.lag("deaths_12_months", 12).over(order))


MONTHLY_ROAD_DEATHS_SQL = """
WITH d AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, CAST(date_trunc('month', PRSN_DEATH_TIME) AS DATE) AS month
           FROM primary_person WHERE PRSN_DEATH_TIME IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM d),
f AS (SELECT months.month, count(d.month) AS deaths, row_number() OVER (ORDER BY months.month) AS nr
      FROM months LEFT JOIN d USING (month) GROUP BY months.month),
y AS (SELECT *, CASE WHEN nr >= 12 THEN (SELECT sum(deaths) FROM f g WHERE g.nr BETWEEN f.nr - 11 AND f.nr) END AS total FROM f)
SELECT y.month, y.deaths, CAST(y.total AS BIGINT) AS deaths_12_months, CAST(y.total - before.total AS BIGINT) AS change_on_year
FROM y LEFT JOIN y before ON before.nr = y.nr - 12
"""

#: Columns that together hold the values of one attribute.
SHARED_ATTRIBUTES = {
    "CONTRIB_FACTR_1_ID": "CONTRIB_FACTR_ID",
    "CONTRIB_FACTR_2_ID": "CONTRIB_FACTR_ID",
    "VEH_DMAG_SCL_1_ID": "VEH_DMAG_SCL_ID",
    "VEH_DMAG_SCL_2_ID": "VEH_DMAG_SCL_ID",
}
#: States the outcome itself.
OUTCOME_COLUMN = "PRSN_INJRY_SEV_ID"


def _label_columns(df: DataFrame) -> list[str]:
    """Text columns named ``..._ID``, without the outcome."""
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name.endswith("_ID") and f.name != OUTCOME_COLUMN]


def _cell(column: str, value: Column) -> Column:
    return F.struct(F.lit(SHARED_ATTRIBUTES.get(column, column)).alias("attribute"), value.alias("value"))


def _cells(column: str) -> Column:
    """The cells of a column that holds arrays of values or null."""
    return F.transform(F.coalesce(column, F.array().cast("array<string>")), lambda value: _cell(column, value))


def fatality_risk_factors(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For every label of units and their persons, how much more often units with it have a death.

    ``relative_risk`` compares with units that have only other values of the
    attribute; it is null where there are none or none of them is fatal.  Both
    tables are shuffled once, by unit and with their labels only; repeats are
    removed and labels named after that.
    """
    of_units, of_persons = _label_columns(units), _label_columns(persons)
    known = units.filter(F.col("DEATH_CNT").isNotNull())
    own = distinct_within(known.select(*UNIT, (F.col("DEATH_CNT") > 0).cast("int").alias("fatal"), *of_units), UNIT)
    people = partitioned_by(persons.select(*UNIT, *of_persons), UNIT)
    theirs = people.groupBy(*UNIT).agg(*[F.collect_set(c).alias(c) for c in of_persons])
    own_cells = F.array_distinct(F.filter(F.array(*[_cell(c, F.col(c)) for c in of_units]), lambda cell: cell["value"].isNotNull()))
    cells = own.join(theirs, UNIT, "left").select("fatal", F.concat(own_cells, *map(_cells, of_persons)).alias("cells"))
    # A cell without a value counts the units that have any value of the attribute.
    any_value = F.array_distinct(F.transform(
        "cells", lambda c: F.struct(c["attribute"].alias("attribute"), F.lit(None).cast("string").alias("value"))
    ))
    counts = (
        cells.select("fatal", F.explode(F.concat("cells", any_value)).alias("cell"))
        .groupBy("cell.attribute", "cell.value")
        .agg(F.count(F.lit(1)).alias("unit_count"), F.sum("fatal").alias("fatal_count"))
    )
    of_attribute = Window.partitionBy("attribute")
    all_units, all_fatal = (F.max(F.when(F.col("value").isNull(), F.col(c))).over(of_attribute) for c in ("unit_count", "fatal_count"))
    compared = counts.select(
        "*", (all_units - F.col("unit_count")).alias("other_units"), (all_fatal - F.col("fatal_count")).alias("other_fatal")
    )
    other_units, other_fatal = F.col("other_units"), F.col("other_fatal")
    risk = (F.col("fatal_count") / F.col("unit_count")) / (other_fatal / F.nullif(other_units, F.lit(0)))
    return compared.filter(F.col("value").isNotNull()).select(
        "attribute", "value", "unit_count", "fatal_count", F.when(other_fatal > 0, risk).alias("relative_risk")
    )


FATALITY_RISK_FACTORS_SQL = """
WITH u AS (SELECT DISTINCT * FROM units WHERE DEATH_CNT IS NOT NULL),
cells AS (
  SELECT CRASH_ID, UNIT_NBR, name, value FROM (
    SELECT CRASH_ID, UNIT_NBR, UNIT_DESC_ID, VEH_LIC_STATE_ID, VEH_COLOR_ID, VEH_MAKE_ID, VEH_BODY_STYL_ID, FIN_RESP_TYPE_ID,
           VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID FROM u)
  UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (CRASH_ID, UNIT_NBR))))
  UNION ALL
  SELECT CRASH_ID, UNIT_NBR, name, value FROM (
    SELECT CRASH_ID, UNIT_NBR, PRSN_TYPE_ID, PRSN_ETHNICITY_ID, PRSN_GNDR_ID, PRSN_AIRBAG_ID, PRSN_ALC_RSLT_ID,
           DRVR_LIC_TYPE_ID, DRVR_LIC_STATE_ID, DRVR_LIC_CLS_ID FROM primary_person)
  UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (CRASH_ID, UNIT_NBR))))),
has AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DEATH_CNT > 0 AS fatal,
               regexp_replace(name, '^(CONTRIB_FACTR|VEH_DMAG_SCL)_[12]_ID$', '\\1_ID') AS attribute, value
        FROM cells JOIN u USING (CRASH_ID, UNIT_NBR)),
totals AS (SELECT attribute, count(*) AS n, count(*) FILTER (WHERE fatal) AS f
           FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, fatal, attribute FROM has) GROUP BY attribute),
counts AS (SELECT attribute, value, count(*) AS n, count(*) FILTER (WHERE fatal) AS f FROM has GROUP BY ALL)
SELECT attribute, value, c.n AS unit_count, c.f AS fatal_count,
       CASE WHEN t.f > c.f THEN (c.f / c.n) / ((t.f - c.f) / (t.n - c.n)) END AS relative_risk
FROM counts c JOIN totals t USING (attribute)
"""
