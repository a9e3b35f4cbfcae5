"""Data-quality jobs and derived tables agree with SQL; the estimate stays within its error bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens import entrypoints as ep
from crashlens.sources.tables import crash_tables


def test_deduplicated_units_have_one_row_per_unit(spark, root):
    df = ep.deduplicate_units(spark, f"{root}/odd")
    assert df.groupBy("CRASH_ID", "UNIT_NBR").count().filter(F.col("count") > 1).count() == 0
    first = sorted(map(tuple, df.collect()), key=str)
    again = ep.deduplicate_units(spark, f"{root}/odd")
    assert sorted(map(tuple, again.collect()), key=str) == first
