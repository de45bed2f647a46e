"""Physical plans keep the properties the operators rely on at scale."""

from __future__ import annotations

import re

from tableaudit.plans import bookings, meters

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    p = plan(bookings.top_values(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_duplicate_marks_join_on_the_position_without_row_windows(spark, sf001):
    p = plan(bookings.flag_duplicates(spark, sf001))
    assert "Window " not in p and "Join" in p


def test_profiles_stay_in_the_jvm(spark, sf001):
    for df in (bookings.column_profile(spark, sf001), bookings.missing_by_column(spark, sf001),
               bookings.duplicate_summary(spark, sf001), bookings.whitespace_issues(spark, sf001),
               meters.correlation_matrix(spark, sf001), meters.iqr_outliers(spark, sf001)):
        p = plan(df)
        assert not any(node in p for node in PYTHON_NODES), p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(meters.iqr_outliers(spark, sf001))
    assert "ReadSchema: struct<voltage" in p and "status" not in p and "firmware" not in p


def test_correlation_aggregate_is_code_generated(spark, sf001):
    df = meters.correlation_matrix(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\*\(\d+\) HashAggregate", final), final
