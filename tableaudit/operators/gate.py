"""Checking arriving rows against what an earlier table taught."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions import columns as C
from tableaudit.operators.cleaning import date_columns, normalize_value, read_date


@dataclass(frozen=True)
class Limits:
    """Columns that are never missing, (mean, deviation) of numbers, date formats, and all values of categories."""

    required: list[str]
    numbers: dict[str, tuple[float, float]]
    dates: dict[str, list[str]]
    categories: list[str]
    known: DataFrame


def _spelling(name: str) -> F.Column:
    return F.lower(normalize_value(C.col(name)))


def learn_limits(df: DataFrame, categories: Sequence[str], exclude: Sequence[str] = ()) -> Limits:
    """Learn from all rows of ``df``; identifiers have no range."""
    names = [f.name for f in C.analyzed_fields(df, exclude)]
    numeric = C.non_id_numeric_columns(df, exclude)
    row = df.agg(F.array(*[F.count_if(C.missing(df, n)) for n in names]).alias("missing"),
                 F.array(*[F.struct(F.avg(C.as_double(df, n)), F.stddev_pop(C.as_double(df, n))) for n in numeric]).alias("m")).first()
    pairs = [F.struct(F.lit(n).alias("column_name"), _spelling(n).alias("spelling")) for n in categories]
    known = df.select(F.inline(F.array(*pairs))).where("spelling IS NOT NULL").distinct()
    return Limits([n for n, count in zip(names, row["missing"], strict=True) if not count],
                  {n: tuple(m) for n, m in zip(numeric, row["m"], strict=True) if m[1]},
                  date_columns(df, exclude), list(categories), known)


def violations(df: DataFrame, limits: Limits, order_by: str, deviations: float = 3.0) -> DataFrame:
    """(``order_by``, column_name, reason): missing, out_of_range, unknown_value or not_a_date.

    A missing value can only be missing.
    """
    found = [(n, "missing", C.missing(df, n), None) for n in limits.required]
    found += [(n, "out_of_range", F.abs(C.as_double(df, n) - mean) > deviations * deviation, None)
              for n, (mean, deviation) in limits.numbers.items()]
    found += [(n, "not_a_date", C.col(n).isNotNull() & read_date(C.col(n), f).isNull(), None) for n, f in limits.dates.items()]
    found += [(n, "unknown_value", C.col(n).isNotNull(), _spelling(n)) for n in limits.categories]  # until it is looked up
    checks = F.array(*[F.when(bad, F.struct(
        F.lit(n).alias("column_name"), F.lit(reason).alias("reason"),
        (F.lit(None).cast("string") if value is None else value).alias("spelling"))) for n, reason, bad, value in found])
    return (df.select(C.col(order_by), F.inline(F.array_compact(checks)))
            .join(limits.known, ["column_name", "spelling"], "left_anti").select(order_by, "column_name", "reason"))
