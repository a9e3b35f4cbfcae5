"""The report job and configured loading."""

from __future__ import annotations

import os

import pytest

from crashlens import entrypoints as ep
from crashlens.plans import reports
from crashlens.sources import tables
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_lines_match_sql(spark, root, folder):
    data_dir = f"{root}/{folder}"
    assert_same(ep.run_all_reports(spark, data_dir), data_dir, reports.ALL_REPORT_LINES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_row_counts_match_sql(spark, root, folder):
    data_dir = f"{root}/{folder}"
    assert_same(ep.load_configured_tables(spark, data_dir), data_dir, tables.LOADED_ROW_COUNTS_SQL)


def test_report_files_written_in_order(spark, root, scratch_dir):
    data_dir = f"{root}/odd"
    out = os.path.join(scratch_dir, "reports")
    config = tables.parquet_folder_config(data_dir, out)
    lines = reports.run_reports(spark, config, work_dir=os.path.join(scratch_dir, "work"))
    expected = {}
    for row in lines.orderBy("report", "line_no").collect():
        expected.setdefault(row["report"], []).append(row["line"])
    assert sorted(os.listdir(out)) == sorted(f.name for f in reports.REPORT_FORMATS)
    for fmt in reports.REPORT_FORMATS:
        folder = os.path.join(out, fmt.name)
        parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
        text = "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts)
        assert text.splitlines() == expected.get(fmt.name, []), fmt.name


def test_reports_of_empty_tables(spark, scratch_dir):
    """Empty tables give the four scalar lines (all 0) and the headings only."""
    from crashlens.sources.tables import schema_of

    empty = {
        logical: spark.createDataFrame([], schema_of(tables.LOGICAL_TABLES[logical]))
        for logical in reports.REPORT_TABLES
    }
    path = os.path.join(scratch_dir, "lines")
    reports.write_report_lines(spark, empty, path, os.path.join(scratch_dir, "work"))
    lines = spark.read.parquet(path).select("report", "line_no", "line").orderBy("report", "line_no").collect()
    got = {(r["report"], r["line_no"]): r["line"] for r in lines}
    assert got[("analytics_1", 1)] == "Number of crashes with more than 2 males killed: 0"
    assert got[("analytics_9", 1)] == "Number of distinct Crash IDs meeting the criteria: 0"
    assert ("analytics_5", 1) not in got
    assert got[("analytics_10", 1)] == "Top 5 Vehicle Makes where drivers meet the specified criteria:"
    assert len(got) == 4 + 5  # four scalar lines, five headings


def test_every_source_row_is_read_once(spark, odd, scratch_dir):
    loaded = tables.crash_tables(spark, odd)
    read = {name: spark.sparkContext.accumulator(0) for name in reports.REPORT_TABLES}

    def watched(name):
        def count(batches):
            for batch in batches:
                read[name].add(batch.num_rows)
                yield batch

        return loaded[name].mapInArrow(count, loaded[name].schema)

    reports.write_report_lines(
        spark, {name: watched(name) for name in read}, os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "work")
    )
    assert {name: rows.value for name, rows in read.items()} == {name: loaded[name].count() for name in read}


def test_report_plans_run_no_python(spark, odd, scratch_dir):
    plan = reports.all_report_lines(spark, tables.crash_tables(spark, odd), scratch_dir)._jdf.queryExecution().executedPlan()
    for marker in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan.toString()


def test_an_analysis_run_alone_leaves_its_report(spark, odd, scratch_dir):
    for k, name in enumerate(["high_fatality_crashes", "motor_vehicle_units", "top_makes_fatal_no_airbag"], 1):
        getattr(ep, name)(spark, odd)
        written = reports.read_text_reports(spark, ep._output(spark, "reports", odd)).where(f"report = 'analytics_{k}'")
        loaded = dict(tables.crash_tables(spark, odd).items())
        expected = reports.all_report_lines(spark, loaded, scratch_dir).where(f"report = 'analytics_{k}'")
        assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
