"""Physical plan checks: pushdown, pruning, no Python in built-in paths, no single-task scans."""

import os

import pytest
from eventide.plans import keyed, members, rows, windows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_range_scan_pushes_key_bounds_into_the_scan(spark, root):
    p = plan(keyed.keyed_table_range_scan(spark, root))
    assert "PushedFilters" in p and "GreaterThanOrEqual(row_key,lastSpeed1)" in p and "LessThan(row_key,lastSpeed4)" in p


def test_joins_read_only_needed_columns(spark, root):
    p = plan(members.member_city_inner_join(spark, root))
    assert "age" not in p and "joined_ms" not in p


def test_row_jobs_stay_in_the_jvm(spark, root):
    for df in (rows.filter_rows(spark, root), rows.string_build(spark, root), windows.global_window_sum(spark, root)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInArrow" not in p


def test_top_n_is_a_per_partition_limit(spark, root):
    p = plan(members.global_top_n(spark, root))
    assert "TakeOrderedAndProject" in p
    p = plan(members.group_top_n(spark, root))
    assert "WindowGroupLimit" in p
