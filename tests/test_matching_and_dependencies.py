"""Guests under several names, and columns that determine others, against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tableaudit.operators import dependencies
from tableaudit.operators.dependencies import _by_value, _hashed, _possible_pairs, _repeated_values, column_dependencies
from tableaudit.operators.matching import connected, match_people


def test_long_chains_are_one_group(spark):
    links = [(f"{i * 37 % 101:03}", f"{(i + 1) * 37 % 101:03}") for i in range(100)] + [("x", "y"), ("y", "x")]
    found = connected(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(found) == 103 and {r["root"] for r in found} == {"000", "x"}


def test_people_without_any_name_are_left_out(spark):
    rows = [(1, 7, None), (2, None, " A@b.c\t"), (3, 7, "a@B.c"), (4, None, "none"), (5, None, None), (6, 8, "")]
    found = match_people(spark.createDataFrame(rows, "n int, id long, mail string"), "id", "mail").collect()
    assert {(r["n"], r["person_id"], r["person_email"]) for r in found} == {
        (1, 7, "a@b.c"), (2, 7, "a@b.c"), (3, 7, "a@b.c"), (6, 8, None)}


@pytest.mark.parametrize("share", [0.05, 0.5])
def test_dependencies_match_counts_pair_by_pair(spark, sf0001, share):
    df = spark.read.parquet(f"{sf0001}/bookings.parquet")
    names = [c for c in df.columns if c not in ("row_pos", "tags")]
    everything = [r.asDict() for r in df.collect()]

    def value(v):
        return None if isinstance(v, float) and math.isnan(v) else v

    rows = list({str({k: v for k, v in r.items() if k != "row_pos"}): r for r in everything}.values())
    names = [c for c in names if len({value(r[c]) for r in rows} - {None}) > 1]
    want, doubtful = set(), set()
    for a in names:
        for b in (b for b in names if b != a):
            others = defaultdict(Counter)
            for r in rows:
                if value(r[a]) is not None and value(r[b]) is not None:
                    others[r[a]][r[b]] += 1
            repeated = [c for c in others.values() if c.total() > 1]
            n, wrong = sum(c.total() for c in repeated), sum(c.total() - max(c.values()) for c in repeated)
            if n and wrong <= share * n:
                want.add((a, b, n, wrong))
                doubtful |= {(a, b, r["row_pos"]) for r in everything
                             if value(r[a]) is not None and value(r[b]) is not None and len(others[r[a]]) > 1}
    rules, in_doubt = column_dependencies(df, ["tags"], "row_pos", share)
    assert {tuple(r) for r in rules.collect()} == want
    assert {tuple(r) for r in in_doubt.collect()} == doubtful


def test_pairs_are_ruled_out_by_a_part_of_the_determinants_values(spark):
    df = spark.range(4000).selectExpr("id div 2 AS a", "id * 7919 % 1000 AS b", "id div 2 % 100 AS c")
    pairs = _possible_pairs(_hashed(df, df.columns), 0.05)
    assert (0, 2) in pairs and (0, 1) not in pairs
    assert (0, 1) in _possible_pairs(_hashed(df, df.columns), 0.05, parts=())


@pytest.mark.parametrize("most", [0, 100_000])
def test_values_that_occur_once_are_left_out_of_nearly_unique_columns(spark, monkeypatch, most):
    monkeypatch.setattr(dependencies, "BROADCAST_VALUES", most)  # joined by a shuffle, or sent to every task
    df = spark.range(1000).selectExpr(
        "id AS row_pos", "CASE WHEN id < 20 THEN id div 2 WHEN id > 25 THEN id END AS ref", "id % 4 div 2 AS kind",
        "IF(id = 0, double('NaN'), id % 10 div 2) AS part", "id % 2 AS side")
    names = df.columns[1:]
    rows = _hashed(df, names)
    keys, values = repeated = _repeated_values(rows, len(names))
    assert keys == [0] and values.count() == 10
    assert _by_value(rows, [(0, 1), (1, 0)], repeated=repeated).groupBy("a").agg(F.sum("n")).count() == 2
    assert _by_value(rows, [(0, 1)], repeated=repeated).count() == 10
    rules, in_doubt = column_dependencies(df, [], "row_pos")
    assert {tuple(r) for r in rules.collect()} == {("ref", "kind", 20, 0), ("ref", "part", 18, 0)}
    assert in_doubt.isEmpty()
