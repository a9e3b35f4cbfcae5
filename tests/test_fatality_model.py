"""The unit fatality model gives chances of death: right on average, and high where a pattern says so."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from crashlens.models import fatality


def test_every_unit_has_a_probability_near_the_true_rate(spark, sf001):
    units = spark.read.parquet(f"{sf001}/units.parquet")
    persons = spark.read.parquet(f"{sf001}/primary_person.parquet")
    scored, _auc = fatality.unit_fatality_scores(units, persons)
    distinct_units = units.select("CRASH_ID", "UNIT_NBR").distinct().count()
    assert scored.count() == distinct_units
    assert scored.select("CRASH_ID", "UNIT_NBR").distinct().count() == distinct_units
    held_out = scored.where("held_out").agg(F.avg("death_probability"), F.avg("has_death"), F.count("*")).first()
    assert held_out[2] > 0 and abs(held_out[0] - held_out[1]) < 0.01


def test_a_planted_pattern_is_learned(spark, sf001):
    """Deaths are made up for the test: every fourth motorcycle unit has one, and one in a hundred others."""
    units = spark.read.parquet(f"{sf001}/units.parquet")
    persons = spark.read.parquet(f"{sf001}/primary_person.parquet")
    chance = F.pmod(F.xxhash64("CRASH_ID", "UNIT_NBR"), F.lit(100))
    deadly = F.coalesce(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"), F.lit(False))
    planted = units.withColumn("DEATH_CNT", (chance < F.when(deadly, 25).otherwise(1)).cast("int"))
    scored, auc = fatality.unit_fatality_scores(planted, persons)
    assert auc > 0.6
    by_kind = planted.select("CRASH_ID", "UNIT_NBR", deadly.alias("deadly")).distinct().join(scored, ["CRASH_ID", "UNIT_NBR"])
    means = {r.deadly: r.p for r in by_kind.groupBy("deadly").agg(F.avg("death_probability").alias("p")).collect()}
    assert means[True] > 0.15 and means[False] < 0.03


def test_label_vectors_are_those_of_one_hot_encoders(spark):
    """Labels are made up for the test; LIGHT and BUS are unseen when the labels are indexed."""
    schema = "row int, style string, colour string, age double"
    seen = spark.createDataFrame([(1, "VAN", "RED", 0.0), (2, "VAN", "BLU", 31.0), (3, "SUV", "RED", -4.5)], schema)
    later = seen.union(spark.createDataFrame([(4, "BUS", "RED", 7.0), (5, "SUV", "LIGHT", 0.0)], schema))
    indexer = StringIndexer(inputCols=["style", "colour"], outputCols=["s", "c"], handleInvalid="keep").fit(seen)
    indexed = indexer.transform(later)
    one_hot = OneHotEncoder(inputCols=["s", "c"], outputCols=["s_vec", "c_vec"], handleInvalid="keep")
    expected = VectorAssembler(inputCols=["s_vec", "c_vec", "age"], outputCol="v").transform(
        one_hot.fit(indexer.transform(seen)).transform(indexed)
    )
    actual = fatality.LabelVectors(inputCols=["s", "c", "age"], outputCol="v").transform(indexed)
    rows = [{r.row: r.v.toArray().tolist() for r in df.select("row", "v").collect()} for df in (actual, expected)]
    assert len(rows[0]) == 5 and rows[0] == rows[1]


def test_persons_are_shuffled_once(spark, sf001):
    units, persons = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("units", "primary_person"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with tables too large to broadcast
    try:
        plan = fatality.unit_features(units, persons)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    # Two shuffles of the units: to find copies, and to meet their persons.
    assert plan.count("Exchange hashpartitioning") == 3
