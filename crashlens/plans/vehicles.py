"""Analyses of vehicles: repeated ones, casualties by every view, and airbags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.operators.relational import CRASH, partitioned_by
from crashlens.sources.sinks import written

UNIT = ["CRASH_ID", "UNIT_NBR"]
VIN_LENGTH = 17
#: First place and length of the parts by which numbers are compared.
VIN_PARTS = ((1, 6), (7, 5), (12, 6))
VIEWS = {"make": "VEH_MAKE_ID", "body_style": "VEH_BODY_STYL_ID", "damage": "VEH_DMAG_SCL_1_ID"}


def repeat_vehicles(units: DataFrame) -> DataFrame:
    """Units of vehicles that were in at least two crashes, one wrong character of the number allowed.

    Numbers that differ in one place at most are linked (:func:`near_numbers`),
    and chains of links are one vehicle, named by the number that most of its
    units have.  Numbers of one crash without a link are left out before their
    units are looked up.
    """
    vin = F.upper(F.regexp_replace("VIN", r"\A\s+|\s+\z", ""))
    named = units.select(*UNIT, vin.alias("vin")).where(F.char_length("vin") == VIN_LENGTH)
    several = (F.min(CRASH) != F.max(CRASH)).alias("several_crashes")
    numbers = written(named.groupBy("vin").agg(several), "vehicle-numbers")
    linked = connected_components(near_numbers(numbers.select("vin")), "vin", "first").withColumnRenamed("node", "vin")
    alone = numbers.where("several_crashes").join(linked, "vin", "left_anti").select("vin", F.col("vin").alias("component"))
    seen = written(named.join(linked.unionByName(alone), "vin").distinct(), "repeated-vehicles")
    usual = F.min_by("vin", F.struct(-F.col("units"), "vin")).alias("vehicle")
    names = seen.groupBy("component", "vin").agg(F.count("*").alias("units")).groupBy("component").agg(usual)
    crashes = seen.select("component", CRASH).distinct().groupBy("component").agg(F.count("*").alias("crash_count"))
    vehicles = names.join(crashes.where("crash_count > 1"), "component")
    return seen.join(vehicles, "component").select(*UNIT, "vin", "vehicle", "crash_count")


def near_numbers(numbers: DataFrame) -> DataFrame:
    """Links ``vin`` to ``first`` that connect all distinct numbers differing in exactly one place.

    Such numbers agree in all but one of the parts, so each number is shuffled once
    for each part, by its other parts.  The place is looked for only among numbers
    that met there, without another shuffle: those that agree in all other places
    are linked to the first of them, so large groups make no pairs.
    """
    parts = [
        F.struct(
            F.lit(start).alias("start"), F.expr(f"substr(vin, {start}, {length})").alias("part"),
            F.expr(f"concat(substr(vin, 1, {start - 1}), substr(vin, {start + length}))").alias("others"),
        )
        for start, length in VIN_PARTS
    ]
    met = Window.partitionBy("start", "others")
    entries = numbers.select(F.inline(F.array(*parts))).withColumn("n", F.count("*").over(met)).where("n > 1")
    places = entries.select("start", "others", "part", F.explode(F.expr("sequence(1, char_length(part))")).alias("place"))
    rest = F.expr("concat(substr(part, 1, place - 1), substr(part, place + 1))")
    alike = Window.partitionBy("start", "others", "place", "rest")
    firsts = places.withColumn("rest", rest).withColumn("first_part", F.min("part").over(alike)).where("part <> first_part")
    whole = "concat(substr(others, 1, start - 1), {}, substr(others, start))"
    return firsts.select(F.expr(whole.format("part")).alias("vin"), F.expr(whole.format("first_part")).alias("first"))


REPEAT_VEHICLES_SQL = r"""
WITH RECURSIVE named AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, upper(regexp_replace(VIN, '^\s+|\s+$', '', 'g')) AS vin FROM units),
u AS (SELECT * FROM named WHERE length(vin) = 17),
v AS (SELECT vin, count(*) AS n FROM u GROUP BY vin),
entries AS (SELECT vin, place, substr(vin, 1, place - 1) || substr(vin, place + 1) AS others FROM v, range(1, 18) r(place)),
links AS (SELECT DISTINCT a.vin AS a, b.vin AS b FROM entries a JOIN entries b USING (place, others) WHERE a.vin <> b.vin),
reached AS (SELECT vin AS a, vin AS b FROM v UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
named_by AS (SELECT a AS vin, first(b ORDER BY n DESC, b) AS vehicle FROM reached JOIN v ON b = v.vin GROUP BY a),
c AS (SELECT vehicle, count(DISTINCT CRASH_ID) AS crash_count FROM u JOIN named_by USING (vin) GROUP BY vehicle)
SELECT CRASH_ID, UNIT_NBR, vin, vehicle, crash_count FROM u JOIN named_by USING (vin) JOIN c USING (vehicle) WHERE crash_count > 1
"""


def casualty_cube(units: DataFrame) -> DataFrame:
    """Units, crashes, injuries and deaths by make, body style and damage level, with every subtotal.

    ``grouped_by`` names the columns that a row is not summed over; only there
    is a null a missing label.  Units are first folded per crash and labels, so a
    very large crash is few rows.  In each view, the first of a crash's rows with
    equal labels stands for the crash; those firsts are summed like the other
    figures, so subtotals are made from one row per combination of labels.
    """
    measures = ["unit_count", "injuries", "deaths"]
    records = units.select(*UNIT, *[F.col(c).alias(name) for name, c in VIEWS.items()], "TOT_INJRY_CNT", "DEATH_CNT").distinct()
    folded = records.groupBy(CRASH, *VIEWS).agg(
        F.count("*").alias("unit_count"),
        F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).alias("injuries"),
        F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).alias("deaths"),
    )
    names = list(VIEWS)
    firsts = {",".join(names): F.lit(True)}
    # Every view is the beginning of one of three orders, so a crash's rows are sorted three times.
    for k in range(len(names)):
        order = names[k:] + names[:k]
        rows = Window.partitionBy(CRASH).orderBy(*order)
        first = firsts[""] = F.row_number().over(rows) == 1
        for size, name in enumerate(order[:-1], 1):
            first = first | ~F.lag(name).over(rows).eqNullSafe(F.col(name))
            firsts[",".join(n for n in names if n in order[:size])] = first
    crashes = {view: f"crashes_{k}" for k, view in enumerate(firsts)}
    flagged = partitioned_by(folded, CRASH).select(*names, *measures, *[first.alias(crashes[view]) for view, first in firsts.items()])
    combinations = flagged.groupBy(*names).agg(
        *[F.sum(m).alias(m) for m in measures], *[F.count_if(F.col(c)).alias(c) for c in crashes.values()]
    )
    named = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in names])
    totals = combinations.cube(*names).agg(
        named.alias("grouped_by"), *[F.sum(c).alias(c) for c in (*measures, *crashes.values())]
    )
    crash_count = F.coalesce(*[F.when(F.col("grouped_by") == view, F.col(c)) for view, c in crashes.items()])
    return totals.select("grouped_by", *names, "unit_count", crash_count.alias("crash_count"), "injuries", "deaths")


CASUALTY_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(make) = 0 THEN 'make' END, CASE WHEN grouping(body_style) = 0 THEN 'body_style' END,
                 CASE WHEN grouping(damage) = 0 THEN 'damage' END) AS grouped_by,
       make, body_style, damage, count(*) AS unit_count, count(DISTINCT CRASH_ID) AS crash_count,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries, CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM (SELECT DISTINCT *, VEH_MAKE_ID AS make, VEH_BODY_STYL_ID AS body_style, VEH_DMAG_SCL_1_ID AS damage FROM units)
GROUP BY CUBE (make, body_style, damage)
"""


def airbag_effect(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Share of drivers who died with and without a deployed airbag, per damage level, among drivers who are alike.

    Drivers are compared within groups of equal damage, body style, gender and
    ten-year age band; each group weighs as many as its drivers.  Groups with only
    one airbag state say nothing and are counted as left out.
    """
    alike = ["damage", "VEH_BODY_STYL_ID", "PRSN_GNDR_ID", "age_from"]
    airbag = F.col("PRSN_AIRBAG_ID")
    drivers = persons.where(
        F.col("PRSN_TYPE_ID").startswith("DRIVER")
        & F.col("DEATH_CNT").isNotNull()
        & ((airbag == "NOT DEPLOYED") | airbag.startswith("DEPLOYED"))
    )
    drivers = drivers.select(
        *UNIT, "PRSN_NBR", "PRSN_GNDR_ID", (F.floor(F.col("PRSN_AGE") / 10) * 10).alias("age_from"),
        airbag.startswith("DEPLOYED").alias("deployed"), (F.col("DEATH_CNT") > 0).cast("int").alias("died"),
    ).distinct()
    vehicles = units.select(*UNIT, F.col("VEH_DMAG_SCL_1_ID").alias("damage"), "VEH_BODY_STYL_ID").distinct()
    deployed = F.col("deployed")
    groups = drivers.join(vehicles, UNIT).groupBy(*alike).agg(
        F.count_if(deployed).alias("with"),
        F.count_if(~deployed).alias("without"),
        F.avg(F.when(deployed, F.col("died"))).alias("died_with"),
        F.avg(F.when(~deployed, F.col("died"))).alias("died_without"),
    )
    all_drivers, both = F.expr("`with` + without"), F.expr("`with` > 0 and without > 0")
    weight = F.sum(F.when(both, all_drivers))
    return (
        groups.groupBy("damage")
        .agg(
            F.sum(F.when(both, F.col("with"))).alias("deployed_count"),
            F.sum(F.when(both, F.col("without"))).alias("not_deployed_count"),
            F.sum(F.when(both, 0).otherwise(all_drivers)).alias("left_out_count"),
            # Rounded, so that they don't depend on the order in which groups are summed.
            F.round(F.sum(F.when(both, F.col("died_with") * all_drivers)) / weight, 12).alias("deployed_death_share"),
            F.round(F.sum(F.when(both, F.col("died_without") * all_drivers)) / weight, 12).alias("not_deployed_death_share"),
        )
        .where("deployed_count is not null")
    )


AIRBAG_EFFECT_SQL = """
WITH d AS (
  SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR, PRSN_NBR, VEH_DMAG_SCL_1_ID AS damage, VEH_BODY_STYL_ID AS style, PRSN_GNDR_ID AS gender,
         floor(PRSN_AGE / 10) AS age, PRSN_AIRBAG_ID <> 'NOT DEPLOYED' AS deployed, CAST(p.DEATH_CNT > 0 AS INTEGER) AS died
  FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE PRSN_TYPE_ID LIKE 'DRIVER%' AND p.DEATH_CNT IS NOT NULL AND (PRSN_AIRBAG_ID = 'NOT DEPLOYED' OR PRSN_AIRBAG_ID LIKE 'DEPLOYED%')),
g AS (SELECT damage, count(*) AS n, count(*) FILTER (WHERE deployed) AS a, count(*) FILTER (WHERE NOT deployed) AS b,
             avg(died) FILTER (WHERE deployed) AS x, avg(died) FILTER (WHERE NOT deployed) AS y
      FROM d GROUP BY damage, style, gender, age),
o AS (SELECT damage, sum(n) AS n FROM g WHERE a = 0 OR b = 0 GROUP BY damage)
SELECT g.damage, CAST(sum(a) AS BIGINT) AS deployed_count, CAST(sum(b) AS BIGINT) AS not_deployed_count,
       CAST(coalesce(any_value(o.n), 0) AS BIGINT) AS left_out_count, round(sum(x * g.n) / sum(g.n), 12) AS deployed_death_share,
       round(sum(y * g.n) / sum(g.n), 12) AS not_deployed_death_share
FROM g LEFT JOIN o ON g.damage IS NOT DISTINCT FROM o.damage WHERE a > 0 AND b > 0 GROUP BY g.damage
"""
