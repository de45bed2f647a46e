"""Small tables with answers worked out by hand from the formulas."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tableaudit.functions.ranks import cumulative, exact_quantiles, value_counts
from tableaudit.operators import cleaning, profiling


def test_sequential_removal_recomputes_fences(spark):
    a = [1, 1, 1, 1, 1, 1, 1, 9, 9]
    b = [1, 2, 3, 4, 5, 6, 12, 20, 20]
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip(a, b))],
                               "pos long, a double, b double")
    assert cleaning.remove_outliers(df, ["a", "b"]).count() == 6


def test_temporal_fill_is_spread_over_tasks(spark):
    readings = spark.range(400_000).select(
        F.col("id").alias("pos"), F.when(F.col("id") % 90_000 == 70_000, F.timestamp_seconds("id")).alias("at"))
    filled = cleaning.impute_temporal(readings, "pos")
    assert filled.select(F.spark_partition_id()).distinct().count() > 1
    expected = F.timestamp_seconds(F.greatest(F.floor((F.col("pos") - 70_000) / 90_000), F.lit(0)) * 90_000 + 70_000)
    assert filled.where(~F.col("at").eqNullSafe(expected)).count() == 0


@pytest.mark.parametrize("rows_per_bucket", [5_000_000, 1])
def test_temporal_fill(spark, rows_per_bucket):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    df = spark.createDataFrame([(1, None), (2, t1), (3, None), (4, t2), (5, None)], "pos long, t timestamp_ntz")
    out = cleaning.impute_temporal(df, "pos", rows_per_bucket=rows_per_bucket).orderBy("pos").collect()
    assert [r.t for r in out] == [t1, t1, t1, t2, t2]


def test_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert [r.s for r in cleaning.impute_mode(df).collect()].count("a") == 3


def test_fractional_fill_stays_double_and_integer_widens(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 2), (None, None)], "x double, n int")
    out = cleaning.impute_numeric(df)
    assert dict(out.dtypes) == {"x": "double", "n": "double"}
    assert sorted(r.x for r in out.collect()) == [1.0, 1.5, 2.0]
    whole = spark.createDataFrame([(1,), (3,), (None,)], "n int")
    assert dict(cleaning.impute_numeric(whole).dtypes) == {"n": "int"}


def test_text_normalization(spark):
    # made-up text value
    df = spark.createDataFrame([(" Café - Bar ",), (None,), ("a \t b",)], "s string")
    plain = [r.s for r in cleaning.normalize_text(df).collect()]
    assert plain == ["Café - Bar", None, "a b"]
    aggressive = [r.s for r in cleaning.normalize_text(df, aggressive=True).collect()]
    assert aggressive[0] == "caf  bar" and aggressive[1] is None


def test_exact_quantiles_match_pandas_and_ignore_partitioning(spark):
    import random

    rnd = random.Random(3)
    vals = [rnd.choice([rnd.random() * 100, 5.0, 5.0, float("nan"), None]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    import pandas as pd

    s = pd.Series([v for v in vals if v is not None and not math.isnan(v)])
    want = [s.quantile(p) for p in (0.1, 0.25, 0.5, 0.9)]
    for parts in (1, 5):
        got = exact_quantiles(df.repartition(parts), ["x"], [0.1, 0.25, 0.5, 0.9], rows_per_bucket=50)["x"]
        assert [got[p] for p in (0.1, 0.25, 0.5, 0.9)] == pytest.approx(want)
    cum = cumulative(value_counts(df, ["x"]), ["cnt"], rows_per_bucket=40).collect()
    assert max(r.cum_cnt for r in cum) == len(s)


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    from tableaudit.operators.types import parse_with

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09 02:30:00",), ("2025-02-30",), ("2025-03-09",), ("2025-03-09 24:00:00",),
                                    ("2025-3-09",), ("2025-03-09T01:00:00",)], "v string")
        got = [r.t for r in df.select(parse_with(F.col("v"), "yyyy-MM-dd").alias("t")).collect()]
        assert got == [dt.datetime(2025, 3, 9, 2, 30), None, dt.datetime(2025, 3, 9), None, None, None]
        ts = spark.createDataFrame([(dt.datetime(2026, 1, 1), ), (dt.datetime(2026, 6, 30, 23, 45),)], "t timestamp_ntz")
        assert profiling.datetime_profile(ts).collect()[0].date_range_days == 180
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_binary_search_bucketing_matches_a_linear_count(spark):
    import random

    from tableaudit.functions.ranks import edges_at_or_below

    rnd = random.Random(5)
    for n_edges in (1, 2, 3, 7, 64, 100):
        edges = sorted({round(rnd.uniform(-50, 50), 1) for _ in range(n_edges)})
        vals = [round(rnd.uniform(-60, 60), 1) for _ in range(200)] + edges
        df = spark.createDataFrame([(v,) for v in vals], "v double")
        got = [r.b for r in df.select(edges_at_or_below(F.col("v"), edges).alias("b")).collect()]
        assert got == [sum(1 for e in edges if e <= v) for v in vals]
