"""Reference SQL for the registered reports, used as independent checks.

Each ``sql/<report>.sql`` file states in DuckDB SQL what one report returns,
over the tables registered as views under their own names.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """{report name: SQL text} for every report that has reference SQL."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
