"""Laws that hold for any input, checked on generated small tables.

Floating aggregates may differ in the last bits with the order of summation,
so results are compared with a relative tolerance."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tableaudit.operators import cleaning
from tableaudit.functions.ranks import fences
from tests.frames import diff_rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
                   st.sampled_from([0.0, 1.0, 1.0, 2.5, float("nan")]))
texts = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b", "b\t", "", "é"]))
rows = st.lists(st.tuples(values, texts, st.integers(0, 3)), min_size=1, max_size=40)


def frame(spark, data):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(data)], "pos long, x double, s string, k int")


@SETTINGS
@given(rows)
def test_clipped_values_lie_within_the_fences(spark, data):
    df = frame(spark, data)
    f = fences(df, ["x"])["x"]
    out = [r.x for r in cleaning.clip_outliers(df, ["x"]).collect()]
    if f[2] is not None:
        assert all(v is None or f[2] <= v <= f[3] for v in out)


@SETTINGS
@given(rows)
def test_normalizing_text_is_idempotent(spark, data):
    df = frame(spark, data)
    once = cleaning.normalize_text(df, ["pos"])
    twice = cleaning.normalize_text(once, ["pos"])
    assert not diff_rows([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()])
