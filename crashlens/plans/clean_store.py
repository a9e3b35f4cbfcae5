"""A clean copy of a delivered extract: one spelling per label, each record once, no rows of unknown units.

A run writes all tables of a new version and then publishes the version with a
single small file.  Readers follow the latest published version, so they never
see tables of two runs together, and a run that fails changes nothing for them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.operators.relational import distinct_keys
from crashlens.plans.record_checks import STANDARDISE_LABELS_SQL, standardise_labels

UNIT = ["CRASH_ID", "UNIT_NBR"]
#: Tables with labels; those in which equal rows are one record; those whose rows belong to a unit.
LABELLED = ("units", "primary_person", "restrictions", "endorsements")
ONE_RECORD = ("units", "primary_person")
OF_UNITS = ("primary_person", "charges", "restrictions", "endorsements")
#: More corrected spellings than this in one column are joined by a shuffle instead of a broadcast.
MOST_BROADCAST = 100_000


def with_standard_labels(df: DataFrame, fixes: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """``df`` with stored spellings replaced; ``fixes`` are its corrections and ``sizes`` their number per column."""
    columns = df.columns
    for column, size in sizes.items():
        own = fixes.where(F.col("column_name") == column).select(F.col("value").alias(column), "standard_value")
        joined = df.join(F.broadcast(own) if size <= MOST_BROADCAST else own, column, "left")
        df = joined.withColumn(column, F.coalesce("standard_value", column)).select(columns)
    return df


def with_orphans_marked(df: DataFrame, unit_keys: DataFrame) -> DataFrame:
    """``df`` with a column ``orphan``: whether ``unit_keys`` lack the row's unit.

    Always a shuffled join: the keys' size is guessed too low from the files of
    units, and every table's job would then hold all of them on the driver.
    """
    known = unit_keys.withColumn("known", F.lit(True)).hint("merge")
    return df.join(known, UNIT, "left").select(*df.columns, F.col("known").isNull().alias("orphan"))


def build_clean_store(spark: SparkSession, tables: Mapping[str, DataFrame], store: str) -> DataFrame:
    """Clean the six tables, publish them in the folder ``store``, and count what was changed, one row per table.

    Labels get their standard spelling
    (:func:`crashlens.plans.record_checks.standardise_labels`).  Equal units and
    equal persons stay once; equal rows of other tables may be separate items and
    all stay.  Rows that name a unit missing from ``units`` are set aside
    (:func:`read_store` returns either part).
    """
    folder = f"{store}/versions/{uuid.uuid4().hex}"
    fixes_path = f"{folder}/corrections"
    standardise_labels({name: tables[name] for name in LABELLED}).write.parquet(fixes_path)
    fixes = spark.read.parquet(fixes_path)
    per_column = fixes.groupBy("table_name", "column_name").agg(F.count("*").alias("n"), F.sum("row_count").alias("rows"))
    # One row per label column.
    changes = per_column.collect()
    unit_keys = distinct_keys(tables["units"], UNIT)

    def write(name: str) -> tuple:
        own = [row for row in changes if row.table_name == name]
        delivered = tables[name]
        clean = with_standard_labels(delivered, fixes.where(F.col("table_name") == name), {r.column_name: r.n for r in own})
        if name in ONE_RECORD:
            clean = clean.distinct()
        if name in OF_UNITS:
            clean = with_orphans_marked(clean, unit_keys)
        else:
            clean = clean.withColumn("orphan", F.lit(False))
        clean.write.partitionBy("orphan").parquet(f"{folder}/tables/{name}")
        written, orphans = (_part(spark, folder, name, delivered.schema, side).count() for side in (False, True))
        read = delivered.count()
        return name, read, sum(r.rows for r in own), read - written - orphans, orphans, written

    with ThreadPoolExecutor(len(tables)) as pool:
        counts = list(pool.map(write, tables))
    schemas = [(folder, name, df.schema.json()) for name, df in tables.items()]
    version = spark.createDataFrame(schemas, "folder string, table_name string, schema string")
    # One file, which appears whole or not at all.
    version.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{store}/published")
    return spark.createDataFrame(
        counts,
        "table_name string, rows_read long, labels_changed long, repeats_removed long, orphans_removed long, rows_written long",
    )


def _part(spark: SparkSession, folder: str, name: str, schema: StructType, orphans: bool) -> DataFrame:
    rows = spark.createDataFrame([], schema).withColumn("orphan", F.lit(False))
    stored = spark.read.schema(rows.schema).parquet(f"{folder}/tables/{name}")
    return stored.where(F.col("orphan") == orphans).drop("orphan")


def read_store(spark: SparkSession, store: str, orphans: bool = False) -> dict[str, DataFrame]:
    """The tables last published in ``store``, or with ``orphans`` the rows that were set aside; empty before the first."""
    try:
        published = spark.read.parquet(f"{store}/published")
    except AnalysisException:
        return {}
    latest = published.orderBy(F.desc("published_at"), "folder").limit(1).select("folder")
    # One row per table.
    rows = published.join(F.broadcast(latest), "folder", "left_semi").collect()
    return {
        r.table_name: _part(spark, r.folder, r.table_name, StructType.fromJson(json.loads(r.schema)), orphans)
        for r in rows
    }


CLEAN_STORE_COUNTS_SQL = f"""
WITH changed AS (SELECT table_name, sum(row_count) AS n FROM ({STANDARDISE_LABELS_SQL}) GROUP BY table_name),
u AS (SELECT DISTINCT * FROM units), p AS (SELECT DISTINCT * FROM primary_person),
counts AS (
  SELECT 'units' AS table_name, (SELECT count(*) FROM units) AS rows_read, (SELECT count(*) FROM u) AS kept, 0 AS orphans
  UNION ALL SELECT 'damages', count(*), count(*), 0 FROM damages
  UNION ALL SELECT 'primary_person', (SELECT count(*) FROM primary_person), count(*),
    count(*) FILTER (WHERE (CRASH_ID, UNIT_NBR) NOT IN (SELECT (CRASH_ID, UNIT_NBR) FROM units)) FROM p
  UNION ALL SELECT 'charges', count(*), count(*),
    count(*) FILTER (WHERE (CRASH_ID, UNIT_NBR) NOT IN (SELECT (CRASH_ID, UNIT_NBR) FROM units)) FROM charges
  UNION ALL SELECT 'restrictions', count(*), count(*),
    count(*) FILTER (WHERE (CRASH_ID, UNIT_NBR) NOT IN (SELECT (CRASH_ID, UNIT_NBR) FROM units)) FROM restrictions
  UNION ALL SELECT 'endorsements', count(*), count(*),
    count(*) FILTER (WHERE (CRASH_ID, UNIT_NBR) NOT IN (SELECT (CRASH_ID, UNIT_NBR) FROM units)) FROM endorsements)
SELECT table_name, rows_read, CAST(coalesce(changed.n, 0) AS BIGINT) AS labels_changed, rows_read - kept AS repeats_removed,
       CAST(orphans AS BIGINT) AS orphans_removed, kept - orphans AS rows_written
FROM counts LEFT JOIN changed USING (table_name)
"""
