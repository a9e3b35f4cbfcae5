"""The clean store: counts against SQL, a second run on its own output, and a run that fails halfway."""

from __future__ import annotations

import pytest

from crashlens import entrypoints as ep
from crashlens.plans import clean_store
from crashlens.sources.tables import crash_tables
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_sql(spark, root, folder):
    data_dir = f"{root}/{folder}"
    assert_same(ep.build_clean_store(spark, data_dir), data_dir, clean_store.CLEAN_STORE_COUNTS_SQL)


def test_clean_tables_stay_as_they_are_and_survive_a_failed_run(spark, odd, scratch_dir):
    assert clean_store.read_store(spark, scratch_dir) == {}
    delivered = dict(crash_tables(spark, odd).items())
    counts = {r.table_name: r for r in clean_store.build_clean_store(spark, delivered, scratch_dir).collect()}
    clean = clean_store.read_store(spark, scratch_dir)
    aside = clean_store.read_store(spark, scratch_dir, orphans=True)
    assert {n: df.schema for n, df in clean.items()} == {n: df.schema for n, df in delivered.items()}
    assert {n: (df.count(), aside[n].count()) for n, df in clean.items()} == {
        n: (r.rows_written, r.orphans_removed) for n, r in counts.items()
    }
    for r in clean_store.build_clean_store(spark, clean, f"{scratch_dir}/again").collect():
        assert (r.labels_changed, r.repeats_removed, r.orphans_removed) == (0, 0, 0), r
    again = clean_store.read_store(spark, f"{scratch_dir}/again")
    assert all(again[n].exceptAll(df).isEmpty() and df.exceptAll(again[n]).isEmpty() for n, df in clean.items())
    broken = delivered | {"charges": delivered["charges"].selectExpr("*", "raise_error('made up for the test') as LOST")}
    with pytest.raises(Exception, match="made up for the test"):
        clean_store.build_clean_store(spark, broken, scratch_dir)
    assert {n: df.count() for n, df in clean_store.read_store(spark, scratch_dir).items()} == {
        n: r.rows_written for n, r in counts.items()
    }


def test_labels_are_corrected_by_either_join(spark, odd, monkeypatch):
    units = crash_tables(spark, odd)["units"]
    fixes = clean_store.standardise_labels({"units": units}).select("column_name", "value", "standard_value")
    sizes = {r.column_name: r["count"] for r in fixes.groupBy("column_name").count().collect()}
    assert sizes
    results = []
    for most in (0, 1000):
        monkeypatch.setattr(clean_store, "MOST_BROADCAST", most)
        results.append(clean_store.with_standard_labels(units, fixes, sizes))
    assert results[0].exceptAll(results[1]).isEmpty() and results[1].exceptAll(results[0]).isEmpty()
    assert clean_store.standardise_labels({"units": results[0]}).isEmpty()


def test_unit_keys_are_never_gathered_on_the_driver(spark, odd):
    tables = crash_tables(spark, odd)
    keys = tables["units"].select("CRASH_ID", "UNIT_NBR").distinct()
    marked = clean_store.with_orphans_marked(tables["charges"], keys)
    assert "Broadcast" not in marked._jdf.queryExecution().executedPlan().toString()
    assert marked.where("orphan").exceptAll(marked.join(keys, ["CRASH_ID", "UNIT_NBR"], "left_anti").select(marked.columns)).isEmpty()
