"""CSV and Parquet loading: columns bound by name, text kept as stored, key column required."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens.plans import reports
from crashlens.sources import tables
from crashlens.sources.tables import MissingKeyColumnError, read_table


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_csv_binds_by_name_and_keeps_text(spark, scratch_dir):
    # Made up for the test: columns in an unusual order, an extra column,
    # quoted commas and doubled quotes.
    path = _write(
        os.path.join(scratch_dir, "persons.csv"),
        "EXTRA,DRVR_ZIP,CRASH_ID,PRSN_GNDR_ID,DEATH_CNT,PRSN_ETHNICITY_ID\n"
        'x,07001,10,NA,1,"HISPANIC, OTHER"\n'
        'y,75001-1234,11,,NA,"a ""b"", c"\n'
        "z,75002,12, MALE ,2,WHITE\n",
    )
    df = read_table(spark, path, "primary_person")
    assert dict(df.dtypes)["CRASH_ID"] == "bigint"
    assert dict(df.dtypes)["DEATH_CNT"] == "int"
    assert dict(df.dtypes)["DRVR_ZIP"] == "string"
    rows = {r["CRASH_ID"]: r for r in df.collect()}
    assert rows[10]["DRVR_ZIP"] == "07001"
    assert rows[10]["PRSN_GNDR_ID"] == "NA"
    assert rows[10]["PRSN_ETHNICITY_ID"] == "HISPANIC, OTHER"
    assert rows[11]["DRVR_ZIP"] == "75001-1234"
    assert rows[11]["PRSN_GNDR_ID"] is None
    assert rows[11]["DEATH_CNT"] is None
    assert rows[11]["PRSN_ETHNICITY_ID"] == 'a "b", c'
    assert rows[12]["PRSN_GNDR_ID"] == " MALE "
    assert rows[12]["EXTRA"] == "z"


def test_header_only_csv_gives_typed_empty_table(spark, scratch_dir):
    # Made-up files, as in the tests below.
    path = _write(os.path.join(scratch_dir, "units.csv"), "CRASH_ID,DEATH_CNT\n")
    df = read_table(spark, path, "units")
    assert df.count() == 0
    assert dict(df.dtypes) == {"CRASH_ID": "bigint", "DEATH_CNT": "int"}


def test_table_without_key_is_an_error(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "damages.csv"), "DAMAGED_PROPERTY\nFENCE\n")
    with pytest.raises(MissingKeyColumnError):
        read_table(spark, path, "damages")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_key_fails_the_job(spark, scratch_dir, ansi):
    path = _write(os.path.join(scratch_dir, "damages_bad.csv"), "CRASH_ID,DAMAGED_PROPERTY\n12,NONE\nabc,FENCE\n")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="malformed CRASH_ID"):
            read_table(spark, path, "damages").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_csv_report_job_matches_parquet_job(spark, root, scratch_dir):
    """Reports from CSV copies of the tables equal those from the Parquet originals."""
    source = f"{root}/odd"
    csv_dir = os.path.join(scratch_dir, "csv")
    files = {}
    for logical in reports.REPORT_TABLES:
        table = tables.LOGICAL_TABLES[logical]
        df = spark.read.parquet(f"{source}/{table}.parquet")
        writer = df.write.option("header", "true").option("escape", '"')
        # Spark's CSV writer trims outer spaces unless told not to; the copy must be exact.
        writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        writer.csv(os.path.join(csv_dir, table))
        files[logical] = table
    config = {"input_path": csv_dir, "output_path": os.path.join(scratch_dir, "out_csv"), "files": files, "format": "csv"}
    from_csv = reports.run_reports(spark, config, work_dir=os.path.join(scratch_dir, "work_csv"))
    parquet_config = tables.parquet_folder_config(source, os.path.join(scratch_dir, "out_pq"))
    from_parquet = reports.run_reports(spark, parquet_config, work_dir=os.path.join(scratch_dir, "work_pq"))
    key = [F.col("report"), F.col("line_no")]
    assert from_csv.orderBy(*key).collect() == from_parquet.orderBy(*key).collect()


def test_configured_tables_are_views_under_logical_names(spark, root):
    data_dir = f"{root}/odd"
    loaded = tables.load_configured_tables(spark, data_dir, tables.PARQUET_FILES)
    assert set(loaded) == set(tables.LOGICAL_TABLES)
    for logical, table in tables.LOGICAL_TABLES.items():
        expected = spark.read.parquet(f"{data_dir}/{table}.parquet").count()
        assert spark.table(logical).count() == expected
    # 'NA' stays a label and postal codes keep their text form.
    assert spark.table("primary_person").filter("DRVR_ZIP LIKE '0%'").count() > 0
    assert spark.table("units").filter("VEH_MAKE_ID = 'NA'").count() > 0
