"""Cleaning transforms: DataFrame -> DataFrame steps and the chained clean job.

Every step computes its few statistics (medians, modes, fences, date formats)
as a bounded set of numbers, then applies them as literals in one ``select``
so each step stays a single whole-stage-codegen projection over the table.
Ordered fills use value-range buckets of the row position with a broadcast
per-bucket carry, so no fill runs as one task over the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from tableaudit.functions import columns as C
from tableaudit.functions.lineage import cut_lineage
from tableaudit.functions.ranks import edges_at_or_below, exact_quantiles, fences, fits_one_bucket
from tableaudit.operators.types import DATE_FORMATS, parse_with, strip_ws

#: Date formats that the clean job reads.
KNOWN_DATES = (*DATE_FORMATS, "dd.MM.yyyy")
INT64_MIN = -(2 ** 63)
INT64_MAX = 2 ** 63


def _fill_literal(dtype: T.DataType, value: float) -> tuple[Column, bool]:
    """A literal fill for ``dtype``; the flag says whether the column must widen to double."""
    if isinstance(dtype, T.FractionalType):
        return F.lit(float(value)).cast(dtype), False
    if float(value).is_integer():
        return F.lit(int(value)).cast(dtype), False
    return F.lit(float(value)), True


def numeric_fills(df: DataFrame, names: Sequence[str], strategy: str = "median") -> dict[str, float | None]:
    """Fill value per numeric column: median, mean or zero (unknown strategies mean median)."""
    if strategy == "zero":
        return {n: 0.0 for n in names}
    if strategy == "mean":
        if not names:
            return {}
        row = df.agg(*[F.avg(C.as_double(df, n)).alias(f"m{i}") for i, n in enumerate(names)]).collect()[0]
        return {n: row[f"m{i}"] for i, n in enumerate(names)}
    med = exact_quantiles(df, names, [0.5])
    return {n: med.get(n, {}).get(0.5) for n in names}


def apply_numeric_fills(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace missing values (NaN included) by literal fills; an integer column
    becomes double only when its fill is fractional."""
    out = []
    for f in df.schema.fields:
        fill = fills.get(f.name)
        if fill is None:
            out.append(C.col(f.name))
            continue
        lit, widen = _fill_literal(f.dataType, fill)
        value = C.as_double(df, f.name) if widen else C.clean_value(df, f.name)
        out.append(F.coalesce(value, lit).alias(f.name))
    return df.select(*out)


def impute_numeric(df: DataFrame, exclude: Sequence[str] = (), strategy: str = "median") -> DataFrame:
    """Fill missing numeric values (NaN included) with median, mean or zero.

    Identifier-like columns are filled too.  Unknown strategies mean median.
    An all-missing column stays null except under ``zero``.  An integer column
    becomes double only when its fill value is fractional.
    """
    return apply_numeric_fills(df, numeric_fills(df, C.numeric_columns(df, exclude), strategy))


# Upper bound on position ranges for ordered fills; the per-range carry table
# that is broadcast has at most this many rows.
MAX_POSITION_BUCKETS = 65536


def _position_buckets(df: DataFrame, order_by: str, rows_per_bucket: int) -> Column:
    """Bucket index from approximate quantile edges of the (unique) row position."""
    n = df.count()
    buckets = min(MAX_POSITION_BUCKETS, math.ceil(n / rows_per_bucket)) if n else 1
    if buckets <= 1:
        return F.lit(0)
    probs = [i / buckets for i in range(1, buckets)]
    accuracy = max(10000, 4 * buckets)
    edges = df.agg(F.percentile_approx(C.col(order_by), probs, accuracy).alias("e")).collect()[0]["e"]
    return edges_at_or_below(C.col(order_by).cast("double"), sorted(set(edges)))


def impute_temporal(df: DataFrame, order_by: str, exclude: Sequence[str] = (),
                    rows_per_bucket: int = 50_000) -> DataFrame:
    """Forward-fill timestamp and date columns in ``order_by`` order, then back-fill leading gaps.

    The table is cut into position buckets; each bucket fills internally and
    takes its carry-in (the last value before it) from a per-bucket table
    whose size is bounded by the bucket count.
    """
    names = C.columns_of_class(df, C.DATETIME, [*exclude, order_by])
    if not names:
        return df
    keyed = df.withColumn("__bucket", _position_buckets(df, order_by, rows_per_bucket))
    pos = C.col(order_by)
    per_bucket = keyed.groupBy("__bucket").agg(
        *[F.max_by(C.col(n), F.when(C.col(n).isNotNull(), pos)).alias(f"__last{i}") for i, n in enumerate(names)],
        *[F.min_by(C.col(n), F.when(C.col(n).isNotNull(), pos)).alias(f"__first{i}") for i, n in enumerate(names)])
    wb = W.orderBy("__bucket")
    carry = per_bucket.select(
        "__bucket",
        *[F.last(f"__last{i}", ignorenulls=True).over(wb.rowsBetween(W.unboundedPreceding, -1)).alias(f"__carry{i}")
          for i in range(len(names))],
        *[F.first(f"__first{i}", ignorenulls=True).over(wb.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
          .alias(f"__lead{i}") for i in range(len(names))])
    joined = keyed.join(F.broadcast(carry), "__bucket")
    w = W.partitionBy("__bucket").orderBy(pos).rowsBetween(W.unboundedPreceding, W.currentRow)
    out = []
    for f in df.schema.fields:
        if f.name in names:
            i = names.index(f.name)
            filled = F.coalesce(C.col(f.name), F.last(C.col(f.name), ignorenulls=True).over(w),
                                F.col(f"__carry{i}"), F.col(f"__lead{i}"))
            out.append(filled.alias(f.name))
        else:
            out.append(C.col(f.name))
    return joined.select(*out)


def mode_values(df: DataFrame, names: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value per column, ties to the smallest; one row per column."""
    if not names:
        return {}
    pairs = [F.struct(F.lit(n).alias("column_name"), C.col(n).cast("string").alias("value")) for n in names]
    vc = df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull()).groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    w = W.partitionBy("column_name").orderBy(F.desc("cnt"), F.asc("value"))
    top = vc.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1).collect()
    return {r["column_name"]: r["value"] for r in top}


def mode_fill_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in C.analyzed_fields(df, exclude)
            if C.column_class(f.dataType) == C.CATEGORICAL or isinstance(f.dataType, T.BooleanType)]


def apply_mode_fills(df: DataFrame, names: Sequence[str], modes: dict[str, object],
                     unknown: str = "Unknown") -> DataFrame:
    out = []
    for f in df.schema.fields:
        if f.name not in names:
            out.append(C.col(f.name))
            continue
        m = modes.get(f.name)
        if m is None:
            fill = F.lit(unknown) if isinstance(f.dataType, T.StringType) else F.lit(None).cast(f.dataType)
        else:
            fill = F.lit(m).cast(f.dataType)
        out.append(F.coalesce(C.col(f.name), fill).alias(f.name))
    return df.select(*out)


def impute_mode(df: DataFrame, exclude: Sequence[str] = (), unknown: str = "Unknown") -> DataFrame:
    """Fill nulls of string and boolean columns with the column's mode.

    Ties go to the smallest value (binary order); an all-null string column
    gets ``unknown``.
    """
    names = mode_fill_columns(df, exclude)
    return apply_mode_fills(df, names, mode_values(df, names), unknown)


def impute_missing(df: DataFrame, order_by: str | None, exclude: Sequence[str] = (),
                   strategy: str = "median") -> DataFrame:
    """Numeric, mode and temporal fills, all decided on the input table."""
    ex = [*exclude, *([order_by] if order_by else [])]
    fills = numeric_fills(df, C.numeric_columns(df, ex), strategy)
    names = mode_fill_columns(df, ex)
    out = apply_mode_fills(apply_numeric_fills(df, fills), names, mode_values(df, names))
    if order_by is not None:
        out = impute_temporal(out, order_by, exclude)
    return out


def cast_dates(df: DataFrame, formats: dict[str, str]) -> DataFrame:
    """Turn each ``{column: format}`` text column into timestamp_ntz; unparseable -> null."""
    return df.select(*[parse_with(C.col(f.name), formats[f.name]).alias(f.name) if f.name in formats
                       else C.col(f.name) for f in df.schema.fields])


def _date_text(c: Column) -> Column:
    return F.regexp_replace(strip_ws(c), "T(?=[0-9]{2}:)", " ")


def date_columns(df: DataFrame, exclude: Sequence[str] = ()) -> dict[str, list[str]]:
    """Text columns in which more than half of the present values are dates, decided on all of them.

    Each comes with all known formats, those that read most of its values first, so that
    ``03/04/2025`` is read as most of its column is.
    """
    names = C.string_columns(df, exclude)
    looks = [_date_text(C.col(n)).rlike(r"^[0-9]{2,4}[-/.][0-9]{2}[-/.][0-9]{2,4}") for n in names]
    if not names:
        return {}
    row = df.agg(*[(F.count_if(x) > 0.5 * F.count(C.col(n))).alias(f"d{i}") for i, (n, x) in enumerate(zip(names, looks))]).first()
    names = [n for i, n in enumerate(names) if row[f"d{i}"]]
    if not names:
        return {}
    text = df.select(*[_date_text(C.col(n)).alias(f"t{i}") for i, n in enumerate(names)])
    reads = [[parse_with(F.col(f"t{i}"), f).isNotNull() for f in KNOWN_DATES] for i in range(len(names))]
    row = text.agg(*[F.array(F.count(f"t{i}"), F.count_if(reduce(or_, r)), *[F.count_if(x) for x in r]).alias(f"n{i}")
                     for i, r in enumerate(reads)]).first()
    found = {}
    for i, n in enumerate(names):
        present, dates, *each = row[f"n{i}"]
        if dates > 0.5 * present:
            found[n] = [f for _, f in sorted(zip(each, KNOWN_DATES, strict=True), key=lambda x: -x[0])]
    return found


def read_date(c: Column, formats: Sequence[str]) -> Column:
    """The timestamp of a text in the first format that fits, ``formats`` before all others, or null."""
    known = dict.fromkeys([*formats, *KNOWN_DATES])
    # A list of one text, so that it is tidied once and not for each field of each format.
    return F.transform(F.array(_date_text(c)), lambda text: F.coalesce(*[parse_with(text, f) for f in known]))[0]


def cast_dates_safely(df: DataFrame, formats: dict[str, str | Sequence[str]]) -> DataFrame:
    """Turn date columns into timestamps without losing a present value.

    Each value is read in the column's format or formats, or else in the first other known
    one that fits.  If some values fit none, their text stays in an added column
    ``<name>_unparsed``.
    """
    formats = {n: [f] if isinstance(f, str) else f for n, f in formats.items()}
    unread = {n: F.when(read_date(C.col(n), f).isNull(), C.col(n)) for n, f in formats.items()}
    if not unread:
        return df
    lost = df.agg(*[F.count(c).alias(f"c{i}") for i, c in enumerate(unread.values())]).first()
    kept = {f"{n}_unparsed": c for i, (n, c) in enumerate(unread.items()) if lost[i]}
    return df.withColumns(kept).withColumns({n: read_date(C.col(n), f) for n, f in formats.items()})


def integer_safe_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Of ``names``, the floating columns whose values are all whole and within int64."""
    names = [n for n in names if C.is_floating(C.dtype_of(df, n))]
    if not names:
        return []
    aggs = []
    for i, n in enumerate(names):
        v = C.as_double(df, n)
        bad = v.isNotNull() & (~((v % 1) == 0) | (v < float(INT64_MIN)) | (v >= float(INT64_MAX)))
        aggs += [F.count(v).alias(f"nn{i}"), F.count_if(bad).alias(f"bad{i}")]
    row = df.agg(*aggs).collect()[0]
    return [n for i, n in enumerate(names) if row[f"nn{i}"] > 0 and row[f"bad{i}"] == 0]


def cast_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Store whole-number floating columns as bigint; columns failing the check stay unchanged."""
    ok = set(integer_safe_columns(df, columns))
    return df.select(*[C.as_double(df, f.name).cast("long").alias(f.name) if f.name in ok else C.col(f.name)
                       for f in df.schema.fields])


def normalize_value(c: Column) -> Column:
    """Trim Unicode white space and collapse inner runs to one space."""
    return F.regexp_replace(strip_ws(c), rf"{C.WS_CLASS}+", " ")


def normalize_value_aggressive(c: Column) -> Column:
    """Trim, lower-case, then delete everything but ASCII letters, digits and white space."""
    return F.regexp_replace(F.lower(strip_ws(c)), r"[^a-zA-Z0-9\p{IsWhite_Space}\x{1c}-\x{1f}]", "")


def normalize_text(df: DataFrame, exclude: Sequence[str] = (), aggressive: bool = False) -> DataFrame:
    """Apply the text normalization to every string column; nulls stay null."""
    names = set(C.string_columns(df, exclude))
    fn = normalize_value_aggressive if aggressive else normalize_value
    return df.select(*[fn(C.col(f.name)).alias(f.name) if f.name in names else C.col(f.name)
                       for f in df.schema.fields])


def _bounded(df: DataFrame, name: str, lo: float, hi: float) -> Column:
    dtype = C.dtype_of(df, name)
    widen = not isinstance(dtype, T.FractionalType) and not (float(lo).is_integer() and float(hi).is_integer())
    v = C.as_double(df, name) if widen or C.is_floating(dtype) else C.col(name)
    lo_l = F.lit(lo) if widen or C.is_floating(dtype) else F.lit(int(lo)).cast(dtype)
    hi_l = F.lit(hi) if widen or C.is_floating(dtype) else F.lit(int(hi)).cast(dtype)
    return F.when(v < lo_l, lo_l).when(v > hi_l, hi_l).otherwise(v)


def clip_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clamp each column to its IQR fences computed on the input; NaN becomes null.

    Columns with fewer than 4 values are left unchanged.  An integer column
    becomes double only when a fence is fractional.
    """
    fs = fences(df, list(columns))
    out = []
    for f in df.schema.fields:
        fence = fs.get(f.name)
        if fence is None or fence[2] is None:
            out.append(C.col(f.name))
        else:
            out.append(_bounded(df, f.name, fence[2], fence[3]).alias(f.name))
    return df.select(*out)


def flag_outliers(df: DataFrame, columns: Sequence[str], suffix: str = "_is_outlier") -> DataFrame:
    """Add ``<column>_is_outlier``: strictly outside the input's fences; false for null."""
    fs = fences(df, list(columns))
    flags = []
    for n in columns:
        lo, hi = fs[n][2], fs[n][3]
        v = C.as_double(df, n)
        flag = F.lit(False) if lo is None else F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))
        flags.append(flag.alias(n + suffix))
    return df.select("*", *flags)


def remove_outliers(df: DataFrame, columns: Sequence[str], checkpoint_every: int = 0) -> DataFrame:
    """Column by column, recompute fences on the surviving rows and keep rows inside.

    Bounds are inclusive and rows null in the column are dropped.  Each step's
    fences are collected as literals, so the plan grows by one filter per
    column instead of nesting the previous statistics.  With
    ``checkpoint_every`` > 0 the lineage is cut every that many columns.
    """
    out = df
    # Surviving rows never hold more distinct values than the input, so one
    # size probe on the input serves every step.
    small = fits_one_bucket(df, list(columns))
    for i, n in enumerate(columns):
        lo, hi = fences(out, [n], min_values=1, small=small)[n][2:]
        v = C.as_double(out, n)
        keep = F.lit(False) if lo is None else (v >= F.lit(lo)) & (v <= F.lit(hi))
        out = out.where(keep)
        if checkpoint_every and (i + 1) % checkpoint_every == 0:
            out = out.checkpoint()
    return out


def constant_column_names(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Columns with exactly one distinct non-null value (NaN as null)."""
    fields = [f for f in C.analyzed_fields(df, exclude) if not isinstance(f.dataType, T.MapType)]
    if not fields:
        return []
    value = [C.clean_value(df, f.name) for f in fields]
    row = df.agg(*[(F.min(v) == F.max(v)).alias(f"same{i}") for i, v in enumerate(value)]).collect()[0]
    return [f.name for i, f in enumerate(fields) if row[f"same{i}"]]


def drop_constant_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Drop columns holding a single distinct non-null value; all-null columns stay."""
    drop = set(constant_column_names(df, exclude))
    return df.select(*[C.col(f.name) for f in df.schema.fields if f.name not in drop])


@dataclass(frozen=True)
class CleaningOptions:
    """Options of the clean job; defaults follow the analyzers' own defaults."""

    duplicate_strategy: str = "flag"
    missing_strategy: str = "median"
    outlier_method: str = "clip"
    normalize: bool = True
    aggressive_text: bool = False
    remove_constants: bool = False


def clean_dataset(df: DataFrame, order_by: str, exclude: Sequence[str] = (),
                  options: CleaningOptions = CleaningOptions(),
                  date_formats: dict[str, Sequence[str]] | None = None, integer_columns: Sequence[str] | None = None,
                  outlier_columns: Sequence[str] | None = None,
                  duplicate_severity: str | None = None) -> DataFrame:
    """Impute, treat duplicates, cast types, normalize text, treat outliers, drop constants.

    Casts, outlier columns and the duplicate severity are decided on the raw
    table (computed here when not given), as the audit reports them.
    """
    from tableaudit.operators.duplicates import duplicate_summary, handle_duplicates
    from tableaudit.operators.outliers import outlier_columns as numeric_targets
    from tableaudit.operators.types import integer_candidates

    ex = [*exclude, order_by]
    if date_formats is None:
        date_formats = date_columns(df, ex)
    if integer_columns is None:
        integer_columns = [r["column_name"] for r in integer_candidates(df, ex).collect()]
    if outlier_columns is None:
        outlier_columns = numeric_targets(df, ex)
    if duplicate_severity is None and options.duplicate_strategy == "auto":
        duplicate_severity = duplicate_summary(df, ex).collect()[0]["severity"]
    out = impute_missing(df, order_by, exclude, options.missing_strategy)
    out, _ = handle_duplicates(out, order_by, exclude, options.duplicate_strategy, duplicate_severity)
    # The date and integer checks and the fences read the table as it is now; write it
    # once instead of recomputing the fills and duplicate marks per statistic.
    out = cut_lineage(out)
    out = cast_dates_safely(out, date_formats)
    if options.normalize:
        out = normalize_text(out, ex, options.aggressive_text)
    out = cast_integers(out, integer_columns)
    present = [c for c in outlier_columns if c in out.columns]
    if options.outlier_method == "clip":
        out = clip_outliers(out, present)
    elif options.outlier_method == "flag":
        out = flag_outliers(out, present)
    elif options.outlier_method == "remove":
        out = remove_outliers(out, present)
    elif options.outlier_method != "none":
        raise ValueError(f"unknown outlier method {options.outlier_method!r}")
    if options.remove_constants:
        out = drop_constant_columns(out, ex)
    return out
