"""Column profiles: types, distinct values, nulls, summary statistics, size.

All per-column numbers of a profile come from one fused aggregate
(``column_stats``); per-value work (top values) goes through one
``groupBy(column_name, value)`` whose map-side combine absorbs hot values.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from tableaudit.functions import columns as C
from tableaudit.functions.ranks import exact_quantiles
from tableaudit.functions.stats import column_stats, rows_of


def select_by_class(df: DataFrame, cls: str, keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` columns, then every column of class ``cls`` in schema order."""
    names = C.columns_of_class(df, cls, exclude=keep)
    return df.select(*[C.col(k) for k in keep], *[C.col(n) for n in names])


def drop_id_like(df: DataFrame, patterns: Sequence[str] = C.ID_PATTERNS_OUTLIERS,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns whose lower-cased name contains any pattern; ``keep`` survives."""
    names = [f.name for f in df.schema.fields if f.name in keep or not C.is_id_like(f.name, patterns)]
    return df.select(*[C.col(n) for n in names])


def column_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: Spark type, class, exact distinct count, nulls (NaN included)."""
    fields = C.analyzed_fields(df, exclude)
    stats = column_stats(df, [f.name for f in fields])
    structs = [F.struct(
        F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("data_type"),
        F.lit(C.column_class(f.dataType)).alias("column_class"),
        F.col(f"dist__{i}").cast("long").alias("unique_values"),
        F.col(f"miss__{i}").cast("long").alias("null_count"),
        C.pct(F.col(f"miss__{i}"), F.col("n")).alias("null_percentage"),
    ) for i, f in enumerate(fields)]
    return rows_of(stats, structs, "column_name string, data_type string, column_class string, "
                                   "unique_values bigint, null_count bigint, null_percentage double")


# Below this estimate a distinct count is recounted exactly, so small
# cardinalities (where a relative error means whole values) are exact.
EXACT_BELOW = 10_000


def column_profile_approx(df: DataFrame, exclude: Sequence[str] = (), rsd: float = 0.01) -> DataFrame:
    """Column profile with HyperLogLog distinct counts for very large tables.

    Null counts are exact.  Distinct counts come from ``approx_count_distinct``
    (relative standard deviation ``rsd``), capped by the non-null count; columns
    whose estimate is under ``EXACT_BELOW`` are recounted exactly in a second,
    cheap pass (few distinct values collapse in the map-side combine).
    """
    fields = C.analyzed_fields(df, exclude)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(fields):
        aggs += [F.count_if(C.missing(df, f.name)).alias(f"miss__{i}"),
                 F.count_if(~C.missing(df, f.name)).alias(f"nn__{i}"),
                 F.approx_count_distinct(C.clean_value(df, f.name), rsd).alias(f"est__{i}")]
    first = df.agg(*aggs).collect()[0]
    small = [i for i, _ in enumerate(fields) if first[f"est__{i}"] < EXACT_BELOW]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(C.clean_value(df, fields[i].name)).alias(f"d__{i}")
                       for i in small]).collect()[0]
        exact = {i: row[f"d__{i}"] for i in small}
    n = first["n"]
    rows = []
    for i, f in enumerate(fields):
        est = exact.get(i, min(first[f"est__{i}"], first[f"nn__{i}"]))
        miss = first[f"miss__{i}"]
        rows.append((f.name, f.dataType.simpleString(), int(est), int(miss),
                     None if n == 0 else _half_up(miss * 100.0 / n)))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, data_type string, unique_values bigint, null_count bigint, "
              "null_percentage double")


def numeric_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """min, max, mean, exact median, sample std, zeros, negatives per numeric column.

    One long-form aggregate grouped by column (NaN as null), plus the exact
    median from the distributed rank computation.
    """
    names = C.numeric_columns(df, exclude)
    schema = ("column_name string, min double, max double, mean double, median double, std double, "
              "zeros bigint, negatives bigint")
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    medians = exact_quantiles(df, names, [0.5])
    long = C.long_form(df, names, "double")
    v = F.col("value")
    stats = long.groupBy("column_name").agg(
        F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.count_if(v == 0).cast("long").alias("zeros"), F.count_if(v < 0).cast("long").alias("negatives"))
    med = df.sparkSession.createDataFrame([(n, medians.get(n, {}).get(0.5)) for n in names],
                                          "column_name string, median double")
    return med.join(stats, "column_name", "left").select(
        "column_name", "min", "max", "mean", "median", "std",
        F.coalesce("zeros", F.lit(0)).cast("long").alias("zeros"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"))


def numeric_profile_approx(df: DataFrame, exclude: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Exact min, max, mean; quartiles and median from ``percentile_approx``.

    The rank error of each quantile is at most m / ``accuracy``; the default
    keeps it within 1% of the non-null count.
    """
    names = C.numeric_columns(df, exclude)
    schema = ("column_name string, min double, max double, mean double, q1 double, median double, "
              "q3 double")
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, n in enumerate(names):
        v = C.as_double(df, n)
        aggs += [F.min(v).alias(f"min__{i}"), F.max(v).alias(f"max__{i}"), F.avg(v).alias(f"mean__{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q__{i}")]
    stats = df.agg(*aggs)
    structs = [F.struct(
        F.lit(n).alias("column_name"), F.col(f"min__{i}").alias("min"), F.col(f"max__{i}").alias("max"),
        F.col(f"mean__{i}").alias("mean"), F.col(f"q__{i}")[0].alias("q1"),
        F.col(f"q__{i}")[1].alias("median"), F.col(f"q__{i}")[2].alias("q3"),
    ) for i, n in enumerate(names)]
    return rows_of(stats, structs, schema)


def string_value_counts(df: DataFrame, exclude: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, count) of every non-null value of the string columns."""
    names = C.string_columns(df, exclude) if names is None else list(names)
    long = C.long_form(df, names, "string").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def top_values(df: DataFrame, exclude: Sequence[str] = (), k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per string column, ties by value (binary order)."""
    vc = string_value_counts(df, exclude)
    w = W.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    ranked = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", F.col("count").cast("long"))


def cardinality_classes(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """high if distinct > 0.5 n, else medium if distinct > 20, else low."""
    names = C.string_columns(df, exclude)
    stats = column_stats(df, names)
    structs = []
    for i, n in enumerate(names):
        d = F.col(f"dist__{i}")
        cls = F.when(d > 0.5 * F.col("n"), "high").when(d > 20, "medium").otherwise("low")
        structs.append(F.struct(F.lit(n).alias("column_name"), d.cast("long").alias("unique_values"),
                                cls.alias("cardinality")))
    return rows_of(stats, structs, "column_name string, unique_values bigint, cardinality string")


def datetime_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Earliest, latest and whole elapsed days per timestamp or date column."""
    names = C.columns_of_class(df, C.DATETIME, exclude)
    schema = "column_name string, min_date timestamp_ntz, max_date timestamp_ntz, date_range_days bigint"
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, n in enumerate(names):
        ts = C.col(n).cast("timestamp_ntz")
        aggs += [F.min(ts).alias(f"lo__{i}"), F.max(ts).alias(f"hi__{i}")]
    stats = df.agg(*aggs)
    structs = []
    for i, n in enumerate(names):
        lo, hi = F.col(f"lo__{i}"), F.col(f"hi__{i}")
        days = F.coalesce(F.timestamp_diff("DAY", lo, hi), F.lit(0)).cast("long")
        structs.append(F.struct(F.lit(n).alias("column_name"), lo.alias("min_date"), hi.alias("max_date"),
                                days.alias("date_range_days")))
    return rows_of(stats, structs, schema)


def candidate_keys(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Columns with no nulls whose exact distinct count equals the row count."""
    fields = C.analyzed_fields(df, exclude)
    stats = column_stats(df, [f.name for f in fields])
    structs = [F.struct(F.lit(f.name).alias("column_name"),
                        ((F.col(f"miss__{i}") == 0) & (F.col(f"dist__{i}") == F.col("n"))).alias("ok"))
               for i, f in enumerate(fields)]
    return rows_of(stats, structs, "column_name string, ok boolean").where("ok").select("column_name")


def _half_up(value: float) -> float:
    """Round to 2 decimals as Spark's ``round`` does."""
    return float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def constant_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Columns with exactly one distinct non-null value, that value as text, and nulls."""
    fields = [f for f in C.analyzed_fields(df, exclude) if not isinstance(f.dataType, T.MapType)]
    stats = column_stats(df, [f.name for f in fields])
    structs = [F.struct(F.lit(f.name).alias("column_name"), (F.col(f"lo__{i}") == F.col(f"hi__{i}")).alias("ok"),
                        F.col(f"lo__{i}").cast("string").alias("value"),
                        F.col(f"miss__{i}").cast("long").alias("null_count"))
               for i, f in enumerate(fields)]
    out = rows_of(stats, structs, "column_name string, ok boolean, value string, null_count bigint")
    return out.where("ok").select("column_name", "value", "null_count")


def data_size(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Logical bytes per column and a ``_total`` row, with MiB to 2 decimals."""
    fields = C.analyzed_fields(df, exclude)
    stats = column_stats(df, [f.name for f in fields])
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"bytes__{i}").alias("bytes"))
               for i, f in enumerate(fields)]
    total = sum((F.col(f"bytes__{i}") for i in range(len(fields))), F.lit(0).cast("long"))
    structs.append(F.struct(F.lit("_total").alias("column_name"), total.alias("bytes")))
    out = rows_of(stats, structs, "column_name string, bytes bigint")
    return out.select("column_name", F.col("bytes").cast("long"),
                      F.round(F.col("bytes") / F.lit(1048576.0), 2).alias("mib"))


def high_cardinality_strings(df: DataFrame, exclude: Sequence[str] = (), ratio: float = 0.8,
                             minimum: int = 100) -> DataFrame:
    """String columns with distinct > ratio x n and > minimum, counted exactly.

    A HyperLogLog pass first drops columns that are far below the bar (its
    estimate is within a few percent); only the rest are counted exactly.
    """
    names = C.string_columns(df, exclude)
    schema = "column_name string, unique_count bigint, cardinality_ratio double"
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    est = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.approx_count_distinct(C.col(n), 0.02).alias(f"e{i}") for i, n in enumerate(names)]).collect()[0]
    bar = max(ratio * est["n"], minimum)
    maybe = [n for i, n in enumerate(names) if est[f"e{i}"] >= 0.8 * bar]
    if not maybe:
        return df.sparkSession.createDataFrame([], schema)
    stats = column_stats(df, maybe)
    structs = [F.struct(F.lit(n).alias("column_name"), F.col(f"dist__{i}").cast("long").alias("unique_count"),
                        F.round(F.try_divide(F.col(f"dist__{i}").cast("double"), F.col("n").cast("double")), 2)
                        .alias("cardinality_ratio"),
                        ((F.col(f"dist__{i}") > ratio * F.col("n")) & (F.col(f"dist__{i}") > minimum)).alias("ok"))
               for i, n in enumerate(maybe)]
    out = rows_of(stats, structs, schema + ", ok boolean")
    return out.where("ok").select("column_name", "unique_count", "cardinality_ratio")


def profile_summary(df: DataFrame, exclude: Sequence[str] = (), duplicate_rows: DataFrame | None = None) -> DataFrame:
    """One row: shape, class counts, duplicates, size, notable columns and warnings.

    ``duplicate_rows`` is a one-row frame with a ``duplicate_count`` column; it is
    computed from ``df`` when not given.
    """
    from tableaudit.operators.duplicates import duplicate_summary

    fields = C.analyzed_fields(df, exclude)
    names = [f.name for f in fields]
    stats = column_stats(df, names)
    if duplicate_rows is None:
        duplicate_rows = duplicate_summary(df, exclude)
    classes = [C.column_class(f.dataType) for f in fields]

    def listed(conds):
        return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in conds]) if conds else
                        F.array().cast("array<string>"), lambda x: x.isNotNull())

    n = F.col("n")
    high = listed([(f.name, F.col(f"dist__{i}") > 0.5 * n) for i, f in enumerate(fields)
                   if classes[i] == C.CATEGORICAL])
    keys = listed([(f.name, (F.col(f"miss__{i}") == 0) & (F.col(f"dist__{i}") == n)) for i, f in enumerate(fields)])
    const = listed([(f.name, F.col(f"dist__{i}") == 1) for i, f in enumerate(fields)])
    total_bytes = sum((F.col(f"bytes__{i}") for i in range(len(fields))), F.lit(0).cast("long"))
    base = stats.select(
        n.cast("long").alias("rows"), F.lit(len(fields)).alias("columns"),
        *[F.lit(sum(1 for c in classes if c == k)).alias(k) for k in (C.NUMERIC, C.CATEGORICAL, C.DATETIME, C.OTHER)],
        F.round(total_bytes / F.lit(1048576.0), 2).alias("memory_mib"),
        high.alias("high_cardinality"), keys.alias("candidate_keys"), const.alias("constant_columns"))
    joined = base.crossJoin(duplicate_rows.select(F.col("duplicate_count").alias("duplicate_rows")))
    warnings = F.filter(F.array(
        F.when(F.col("memory_mib") > 100, F.lit("large_table")),
        F.when(F.col("duplicate_rows") > 0.05 * F.col("rows"), F.lit("many_duplicates")),
        F.when(F.size("constant_columns") > 0, F.lit("constant_columns")),
        F.when(F.size("high_cardinality") > 0, F.lit("high_cardinality"))), lambda x: x.isNotNull())
    return joined.select("rows", "columns", "numeric", "categorical", "datetime", "other",
                         F.col("duplicate_rows").cast("long"), "memory_mib", "high_cardinality",
                         "candidate_keys", "constant_columns", warnings.alias("warnings"))
