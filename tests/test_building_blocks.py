"""Each single step of the analyses agrees with SQL on the shared tables and the odd tables."""

from __future__ import annotations

import pytest

from crashlens import entrypoints as ep
from crashlens.plans import building_blocks as blocks
from crashlens.plans import reports
from tests.oracle import assert_same

CASES = [
    ("project_columns", blocks.PROJECT_COLUMNS_SQL),
    ("drop_column", blocks.DROP_COLUMN_SQL),
    ("derived_column", blocks.DERIVED_COLUMN_SQL),
    ("qualified_columns", blocks.QUALIFIED_COLUMNS_SQL),
    ("filter_equals", blocks.FILTER_EQUALS_SQL),
    ("filter_not_equals", blocks.FILTER_NOT_EQUALS_SQL),
    ("filter_numeric_threshold", blocks.FILTER_NUMERIC_THRESHOLD_SQL),
    ("filter_string_threshold", blocks.FILTER_STRING_THRESHOLD_SQL),
    ("filter_in_list", blocks.FILTER_IN_LIST_SQL),
    ("filter_not_in_list", blocks.FILTER_NOT_IN_LIST_SQL),
    ("filter_not_null", blocks.FILTER_NOT_NULL_SQL),
    ("filter_null_or_sentinel", blocks.FILTER_NULL_OR_SENTINEL_SQL),
    ("filter_compound", blocks.FILTER_COMPOUND_SQL),
    ("join_using_key", blocks.JOIN_USING_KEY_SQL),
    ("join_on_expression", blocks.JOIN_ON_EXPRESSION_SQL),
    ("join_three_way", blocks.JOIN_THREE_WAY_SQL),
    ("join_top_n_membership", blocks.JOIN_TOP_N_MEMBERSHIP_SQL),
    ("count_rows", blocks.COUNT_ROWS_SQL),
    ("count_distinct_values", blocks.COUNT_DISTINCT_VALUES_SQL),
    ("group_count", blocks.GROUP_COUNT_SQL),
    ("group_count_two_keys", blocks.GROUP_COUNT_TWO_KEYS_SQL),
    ("group_sum", blocks.GROUP_SUM_SQL),
    ("top_one_per_group", blocks.TOP_ONE_PER_GROUP_SQL),
    ("top_k", blocks.TOP_K_SQL),
    ("top_one", blocks.TOP_ONE_SQL),
    ("rank_slice", blocks.RANK_SLICE_SQL),
    ("string_like", blocks.STRING_LIKE_SQL),
    ("string_contains", blocks.STRING_CONTAINS_SQL),
    ("add_measures", blocks.ADD_MEASURES_SQL),
    ("format_report_lines", reports.ALL_REPORT_LINES_SQL),
    ("report_sink", reports.ALL_REPORT_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, root, folder, name, sql):
    data_dir = f"{root}/{folder}"
    assert_same(getattr(ep, name)(spark, data_dir), data_dir, sql)
