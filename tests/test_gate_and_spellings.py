"""The gate for arriving rows and common spellings, against rows worked out one by one."""

from __future__ import annotations

import re
import statistics

import pytest

from tableaudit.operators import spellings
from tableaudit.operators.gate import learn_limits, violations
from tableaudit.operators.spellings import apply_spellings, spelling_changes

CATEGORIES = ["room_type", "channel", "is_member", "currency"]


def spelled(value):
    return re.sub(r"\s+", " ", value.strip())


def test_baseline_passes_its_own_gate(spark, sf0001):
    old = spark.read.parquet(f"{sf0001}/bookings_baseline.parquet")
    found = violations(old, learn_limits(old, CATEGORIES, ["row_pos"]), "row_pos")
    assert found.where("reason IN ('missing', 'unknown_value')").isEmpty()


@pytest.mark.parametrize("most, by_row", [(100, False), (2, True), (0, True)])
def test_only_columns_with_many_replacements_are_shuffled(spark, monkeypatch, most, by_row):
    monkeypatch.setattr(spellings, "BROADCAST_CHANGES", most)
    rows = [(1, "Suite", "a b", "x"), (2, " Suite", "a  b", "y"), (3, "suite", "A b", None), (4, "Suite", "a b", "z"), (5, None, "a b ", ""), (6, " ", None, "x")]
    df = spark.createDataFrame(rows, "row_pos long, room string, `guest.name` string, note string")
    changes = spelling_changes(df, ["row_pos"]).localCheckpoint()
    assert {tuple(r) for r in changes.collect()} == {
        ("room", " Suite", "Suite", 1), ("room", "suite", "Suite", 1), ("room", " ", "", 1),
        ("guest.name", "a  b", "a b", 1), ("guest.name", "A b", "a b", 1), ("guest.name", "a b ", "a b", 1)}
    unified = apply_spellings(df, changes, "row_pos")
    assert {tuple(r) for r in unified.collect()} == {
        (1, "Suite", "a b", "x"), (2, "Suite", "a b", "y"), (3, "Suite", "a b", None), (4, "Suite", "a b", "z"), (5, None, "a b", ""), (6, "", None, "x")}
    plan = unified._jdf.queryExecution().sparkPlan().toString()
    assert "note" not in "".join(line for line in plan.splitlines() if "Generate" in line)
    assert ("collect_list" in plan) == by_row
