"""Each report with reference SQL agrees with it on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tableaudit.plans import bookings, contacts, drift, meters, uploads
from tableaudit.plans.oracles import reference_sql
from tests.frames import diff_rows, duck_rows

MODULES = (bookings, meters, contacts, drift, uploads)
SQL = reference_sql()


def report(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        pytest.skip(f"no {folder} tables")
    df = report(name)(spark, data)
    cols, want = duck_rows(data, SQL[name])
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)
