"""The ten crash analyses answered together, from tables that they share.

Run alone, each analysis reads the source tables for itself.  Here each source
table is read once: of units and persons, a few labels and the conditions that
the analyses ask for are stored, and everything else is computed from those.  The
four analyses that rank or count vehicle makes share one join of units to
persons and one small table of makes.

Results equal those of :mod:`crashlens.plans.crash_analyses`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators.ranking import rank_slice, top_k, top_one_per_group
from crashlens.operators.relational import CRASH, count_rows, keys_in_both


def _holds(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("long")


def unit_facts(units: DataFrame) -> DataFrame:
    """Every unit row as its crash, four labels, and a 1 for each condition that holds."""
    return units.select(
        *[CRASH, "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"],
        F.lit(1).cast("long").alias("units"),
        _holds(F.col("UNIT_DESC_ID").contains("MOTOR VEHICLE")).alias("motor_vehicles"),
        _holds(F.col("VEH_HNR_FL") == "Y").alias("hit_and_run"),
        _holds(F.col("DEATH_CNT") > 2).alias("deadly"),
        _holds(P.mentions_alcohol()).alias("alcohol"),
        _holds(P.is_insured() & P.is_severe_by_text()).alias("insured_severe"),
    )


def person_facts(persons: DataFrame) -> DataFrame:
    """Every person row as its crash, three labels, casualties, and a 1 for each condition that holds."""
    gender, injuries, deaths = F.col("PRSN_GNDR_ID"), F.col("TOT_INJRY_CNT"), F.col("DEATH_CNT")
    return persons.select(
        *[CRASH, "PRSN_ETHNICITY_ID", "DRVR_ZIP", "DRVR_LIC_STATE_ID"],
        F.lit(1).cast("long").alias("persons"),
        _holds(gender == "MALE").alias("males"),
        _holds(gender != "FEMALE").alias("non_females"),
        _holds((deaths > 0) & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")).alias("fatal_no_airbag"),
        _holds(P.is_licensed()).alias("licensed"),
        _holds(P.is_licensed() & P.has_valid_licence_class()).alias("validly_licensed"),
        *[injuries.cast("long").alias("injuries"), _holds(injuries.isNotNull()).alias("with_injuries")],
        *[deaths.cast("long").alias("deaths"), _holds(deaths.isNotNull()).alias("with_deaths")],
    )


def _most_frequent(units: DataFrame, column: str, k: int) -> DataFrame:
    """At most ``k`` values of ``column`` with the most unit rows, marked ``top_<column>``."""
    counts = units.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("units").alias("n"))
    return F.broadcast(top_k(counts, "n", column, k).select(column, F.lit(1).alias(f"top_{column}")))


def makes(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Per vehicle make, the sums over pairs and triples of one crash that the analyses of makes need."""
    marked = units.join(_most_frequent(units, "VEH_LIC_STATE_ID", 25), "VEH_LIC_STATE_ID", "left").join(
        _most_frequent(units.where("VEH_COLOR_ID <> 'NA'"), "VEH_COLOR_ID", 10), "VEH_COLOR_ID", "left"
    )
    common = F.col("top_VEH_LIC_STATE_ID").isNotNull() & F.col("top_VEH_COLOR_ID").isNotNull()
    of_make = marked.groupBy(CRASH, "VEH_MAKE_ID").agg(
        F.sum("units").alias("units"),
        F.sum("hit_and_run").alias("hit_and_run"),
        F.sum(F.when(common, F.col("units")).otherwise(0)).alias("common_units"),
    )
    summed = ["fatal_no_airbag", "licensed", "validly_licensed", "injuries", "with_injuries", "deaths", "with_deaths"]
    of_crash = persons.groupBy(CRASH).agg(*[F.sum(c).alias(c) for c in summed])
    speeding = charges.where(F.col("CHARGE").contains("SPEED")).groupBy(CRASH).agg(F.count("*").alias("speeding"))
    units_times = lambda column: F.sum(F.col("units") * F.col(column))
    pairs = of_make.join(of_crash, CRASH).join(speeding, CRASH, "left")
    return pairs.groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(
        units_times("fatal_no_airbag").alias("fatal_pairs"),
        F.sum(F.col("hit_and_run") * F.col("validly_licensed")).alias("hit_and_run_pairs"),
        (
            F.when(units_times("with_injuries") > 0, units_times("injuries"))
            + F.when(units_times("with_deaths") > 0, units_times("deaths"))
        ).alias("casualties"),
        F.coalesce(F.sum(F.col("common_units") * F.col("licensed") * F.col("speeding")), F.lit(0)).alias("triples"),
    )


def _pairs(left: DataFrame, left_key: list[str], left_n: str, right: DataFrame, right_key: list[str], right_n: str) -> DataFrame:
    """``n``: pairs of a counted left and a counted right row of one crash, per label."""
    sides = [
        df.where(F.col(n) > 0).groupBy(CRASH, *key).agg(F.sum(n).alias(name))
        for df, key, n, name in ((left, left_key, left_n, "n_left"), (right, right_key, right_n, "n_right"))
    ]
    return sides[0].join(sides[1], CRASH).groupBy(*left_key, *right_key).agg(F.sum(F.expr("n_left * n_right")).alias("n"))


def all_analyses(tables: Mapping[str, DataFrame], folder: str) -> list[Callable[[], DataFrame]]:
    """Functions that give the results of the ten analyses, in report order.

    The shared tables are written below ``folder``, that of makes while the
    analyses that don't need it may already run.
    """

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    pool = ThreadPoolExecutor(2)
    facts = [
        pool.submit(stored, unit_facts(tables["units"]), "unit_facts"),
        pool.submit(stored, person_facts(tables["primary_person"]), "person_facts"),
    ]
    units, persons = (job.result() for job in facts)
    of_make = pool.submit(stored, makes(units, persons, tables["charges"]), "makes").result
    pool.shutdown(wait=False)
    states = persons.where("non_females > 0").groupBy(F.col("DRVR_LIC_STATE_ID").alias("state"))
    styles = _pairs(units, ["VEH_BODY_STYL_ID"], "units", persons, ["PRSN_ETHNICITY_ID"], "persons")
    undamaged = tables["damages"].where(P.is_no_property_record())
    zips = _pairs(persons.where("DRVR_ZIP is not null"), ["DRVR_ZIP"], "persons", units, [], "alcohol")

    def ranked(where: str, measure: str, name: str) -> DataFrame:
        return top_k(of_make().where(where).select("make", F.col(measure).alias(name)), name, "make", 5)

    return [
        lambda: count_rows(keys_in_both(persons.where("males > 0"), units.where("deadly > 0")), "crash_count"),
        lambda: units.agg(F.coalesce(F.sum("motor_vehicles"), F.lit(0)).alias("unit_count")),
        lambda: ranked("make is not null and fatal_pairs > 0", "fatal_pairs", "pair_count"),
        lambda: count_rows(of_make().where("hit_and_run_pairs > 0"), "make_count"),
        lambda: top_k(states.agg(F.sum("non_females").alias("person_count")), "person_count", "state", 1),
        lambda: rank_slice(of_make().select("make", "casualties"), "casualties", "make", 3, 5),
        lambda: top_one_per_group(styles, "VEH_BODY_STYL_ID", "n", "PRSN_ETHNICITY_ID").select(
            F.col("VEH_BODY_STYL_ID").alias("body_style"), F.col("PRSN_ETHNICITY_ID").alias("ethnicity")
        ),
        lambda: top_k(zips.select(F.col("DRVR_ZIP").alias("zip"), F.col("n").alias("pair_count")), "pair_count", "zip", 5),
        lambda: count_rows(keys_in_both(units.where("insured_severe > 0"), undamaged), "crash_count"),
        lambda: ranked("triples > 0", "triples", "triple_count"),
    ]
