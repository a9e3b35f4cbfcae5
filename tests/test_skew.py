"""Heavy skew: one crash holds a third of all units and many persons.

The tables are made up for the test.  The plain-join SQL materialises every
unit-person pair of the hot crash (millions of rows in DuckDB); the Spark
plans fold that crash before any shuffle and must give the same answers.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens.plans import building_blocks as blocks
from crashlens.plans import crash_analyses as crash
from crashlens.sources.tables import TABLE_SCHEMAS

HOT = 1
N_OTHER_CRASHES = 4000
HOT_UNITS = 12000
HOT_PERSONS = 300


def _complete(df, table):
    """Add the contract columns the generator does not set, as nulls of their type."""
    cols = []
    for name, dtype in TABLE_SCHEMAS[table].items():
        cols.append(F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    makes = F.element_at(F.array(*[F.lit(m) for m in ("FORD", "CHEVROLET", "TOYOTA", "NA")]), (F.col("id") % 4 + 1).cast("int"))
    other = spark.range(N_OTHER_CRASHES * 2).select(
        (F.col("id") % N_OTHER_CRASHES + 2).alias("CRASH_ID"), (F.col("id") / N_OTHER_CRASHES + 1).cast("int").alias("UNIT_NBR"), "id"
    )
    hot = spark.range(HOT_UNITS).select(F.lit(HOT).cast("bigint").alias("CRASH_ID"), (F.col("id") + 1).cast("int").alias("UNIT_NBR"), "id")
    units = other.unionByName(hot).select(
        "CRASH_ID", "UNIT_NBR",
        F.when(F.col("id") % 7 == 0, None).otherwise(makes).alias("VEH_MAKE_ID"),
        F.when(F.col("id") % 3 == 0, "SUV").otherwise("VAN").alias("VEH_BODY_STYL_ID"),
        F.when(F.col("id") % 5 == 0, "HAD BEEN DRINKING - ALCOHOL").alias("CONTRIB_FACTR_1_ID"),
        F.lit("BLK").alias("VEH_COLOR_ID"), F.lit("TX").alias("VEH_LIC_STATE_ID"),
        (F.col("id") % 4).cast("int").alias("DEATH_CNT"),
    )
    persons = spark.range(HOT_PERSONS + N_OTHER_CRASHES).select(
        F.when(F.col("id") < HOT_PERSONS, F.lit(HOT)).otherwise(F.col("id") - HOT_PERSONS + 2).cast("bigint").alias("CRASH_ID"),
        F.lit(1).alias("UNIT_NBR"), (F.col("id") + 1).cast("int").alias("PRSN_NBR"),
        F.when(F.col("id") % 2 == 0, "MALE").otherwise("FEMALE").alias("PRSN_GNDR_ID"),
        F.lit("NOT DEPLOYED").alias("PRSN_AIRBAG_ID"),
        (F.col("id") % 3 == 0).cast("int").alias("DEATH_CNT"),
        F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 2).cast("int").alias("TOT_INJRY_CNT"),
        F.when(F.col("id") % 2 == 0, "WHITE").otherwise("HISPANIC").alias("PRSN_ETHNICITY_ID"),
        F.format_string("750%02d", F.col("id") % 13).alias("DRVR_ZIP"),
        F.lit("DRIVER LICENSE").alias("DRVR_LIC_TYPE_ID"),
    )
    charges = persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", F.lit("SPEEDING").alias("CHARGE"))
    for name, df in (("units", units), ("primary_person", persons), ("charges", charges)):
        _complete(df, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_the_units_of_a_hot_crash_spread_over_tasks(spark, skewed_dir):
    """Joined to one row per crash without a broadcast, no task gets most of the hot crash's rows."""
    units, persons = (spark.read.parquet(os.path.join(skewed_dir, f"{t}.parquet")) for t in ("units", "primary_person"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = blocks.qualified_columns(units, persons).where(F.col("CRASH_ID") == HOT)
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert sum(per_task) == HOT_UNITS and max(per_task) < HOT_UNITS / 2
