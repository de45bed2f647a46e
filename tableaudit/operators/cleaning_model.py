"""Cleaning with statistics learned once from another table.

``fit_cleaning`` learns fill values, fences and date formats from a whole reference
table; ``apply_cleaning`` is one projection with these numbers as literals.  A row's
result depends on that row and the model alone, so it can run on a stream, in any
batches and any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions import columns as C
from tableaudit.functions.ranks import exact_quantiles
from tableaudit.operators.cleaning import date_columns, mode_values, normalize_value, read_date


@dataclass(frozen=True)
class CleaningModel:
    """What one table taught: by column, (fill, lower fence, upper fence) of numbers, the fill of texts, date formats."""

    numbers: dict[str, tuple[float | None, float | None, float | None]]
    texts: dict[str, str]
    dates: dict[str, list[str]]


def fit_cleaning(df: DataFrame, exclude: Sequence[str] = (), k: float = 1.5, min_values: int = 4) -> CleaningModel:
    """Learn from all rows of ``df``: medians, interquartile fences, most frequent texts and date columns.

    Identifiers are left out.  A column with fewer than ``min_values`` values has no fences.
    """
    numeric = C.non_id_numeric_columns(df, exclude)
    quartiles = exact_quantiles(df, numeric, [0.25, 0.5, 0.75])
    present = df.agg(F.lit(0), *[F.count(C.as_double(df, n)) for n in numeric]).first()[1:]
    numbers = {}
    for name, count in zip(numeric, present, strict=True):
        q = quartiles.get(name, {})
        reach = k * (q[0.75] - q[0.25]) if count >= min_values else None
        numbers[name] = (q.get(0.5), None, None) if reach is None else (q[0.5], q[0.25] - reach, q[0.75] + reach)
    texts = C.string_columns(df, exclude)
    modes = mode_values(df, texts)
    return CleaningModel(numbers, {n: modes.get(n, "Unknown") for n in texts}, date_columns(df, exclude))


def apply_cleaning(df: DataFrame, model: CleaningModel) -> DataFrame:
    """Fill, read dates, normalize texts and move numbers outside the fences to the nearer fence.

    Numbers leave as doubles, whatever was learned.  Columns unknown to the model pass through.
    """
    out = []
    for field in df.schema.fields:
        name, value = field.name, C.col(field.name)
        if name in model.numbers:
            fill, low, high = model.numbers[name]
            value = F.coalesce(C.as_double(df, name), F.lit(fill).cast("double"))
            if low is not None:
                value = F.when(value < low, F.lit(low)).when(value > high, F.lit(high)).otherwise(value)
        elif name in model.texts:
            value = F.coalesce(value, F.lit(model.texts[name]))
            value = read_date(value, model.dates[name]) if name in model.dates else normalize_value(value)
        out.append(value.alias(name))
    return df.select(*out)
