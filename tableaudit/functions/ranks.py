"""Exact ranks, quantiles and running distributions without one-task buffers.

Spark's exact ``percentile`` keeps every value of a group in one buffer, and a
window ordered over a whole column runs in a single task.  Both break on a
column with billions of values.  Instead we:

1. count each distinct ``(column_name, value)`` (a combinable aggregate, so a
   hot value costs one row after the map-side combine);
2. cut each column's distinct values into value-range buckets whose edges come
   from ``percentile_approx`` over the distinct values (edges only affect
   balance, never the result);
3. run the ordered running sum inside ``(column_name, bucket)`` windows and add
   the bucket's carry-in from a small per-bucket table that is broadcast (its
   size is bounded by columns x ``MAX_BUCKETS``); a value finds its bucket by
   binary search over the edges.

From the running counts, linear-interpolated quantiles and empirical
distribution functions are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tableaudit.functions.columns import long_form

# Distinct values handled by one bucket window; more means more buckets.
ROWS_PER_BUCKET = 2_000_000
# Upper bound on buckets per column, which bounds the broadcast carry-in table.
MAX_BUCKETS = 4096
_GRID = [i / MAX_BUCKETS for i in range(1, MAX_BUCKETS)]


def edges_at_or_below(value: Column, edges: Sequence[float]) -> Column:
    """How many of the sorted ``edges`` are <= ``value``: a binary search of
    ceil(log2(len + 1)) steps, so bucketing costs O(log buckets) per row."""
    n = len(edges)
    if n == 0:
        return F.lit(0)
    arr = F.array(*[F.lit(float(e)) for e in edges])
    steps = max(1, math.ceil(math.log2(n + 1)))

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        right = F.element_at(arr, mid + 1) <= value
        return (F.when(lo >= hi, acc)
                .when(right, F.struct((mid + 1).alias("lo"), hi.alias("hi")))
                .otherwise(F.struct(lo.alias("lo"), mid.alias("hi"))))

    start = F.struct(F.lit(0).alias("lo"), F.lit(n).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["lo"]


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """(column_name, value double, cnt) over the non-null numeric values."""
    long = long_form(df, names, "double").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _bucket_column(vc: DataFrame, rows_per_bucket: int) -> Column:
    """Bucket index per row from approximate edges collected per column."""
    sizes = (vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("d"))
             .where(F.col("d") > rows_per_bucket).collect())
    wide = {r["column_name"]: r["d"] for r in sizes}
    if not wide:
        return F.lit(0)
    grids = (vc.where(F.col("column_name").isin(list(wide)))
             .groupBy("column_name")
             .agg(F.percentile_approx("value", _GRID, 10000).alias("grid"))
             .collect())
    expr = None
    for r in grids:
        n_buckets = min(MAX_BUCKETS, math.ceil(wide[r["column_name"]] / rows_per_bucket))
        step = len(_GRID) / n_buckets
        edges = sorted({r["grid"][min(len(_GRID) - 1, int(round(i * step)) - 1)]
                        for i in range(1, n_buckets)})
        idx = edges_at_or_below(F.col("value"), edges)
        cond = F.col("column_name") == r["column_name"]
        expr = F.when(cond, idx) if expr is None else expr.when(cond, idx)
    return expr.otherwise(F.lit(0))


def cumulative(vc: DataFrame, count_cols: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET,
               small: bool = False) -> DataFrame:
    """Add running totals over value order within each column.

    For each count column ``c`` the result has ``cum_c`` (sum of ``c`` over
    values <= this one) and ``total_c`` (column total), plus ``next_value``,
    the next larger distinct value of the column (null for the largest).
    ``vc`` must hold one row per ``(column_name, value)``.  ``small`` says the
    caller already knows no column has more than ``rows_per_bucket`` distinct
    values, which skips the size probe.
    """
    vc = vc.withColumn("bucket", F.lit(0) if small else _bucket_column(vc, rows_per_bucket))
    per_bucket = vc.groupBy("column_name", "bucket").agg(
        *[F.sum(c).alias(f"btot_{c}") for c in count_cols],
        F.min("value").alias("bucket_first"))
    wb = W.partitionBy("column_name").orderBy("bucket")
    before = wb.rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy("column_name")
    carry = per_bucket.select(
        "column_name", "bucket",
        *[F.coalesce(F.sum(f"btot_{c}").over(before), F.lit(0)).alias(f"off_{c}") for c in count_cols],
        *[F.sum(f"btot_{c}").over(whole).alias(f"total_{c}") for c in count_cols],
        F.lead("bucket_first").over(wb).alias("next_bucket_first"))
    w = W.partitionBy("column_name", "bucket").orderBy("value")
    running = w.rowsBetween(W.unboundedPreceding, W.currentRow)
    joined = vc.join(F.broadcast(carry), ["column_name", "bucket"])
    return joined.select(
        "column_name", "value", *count_cols,
        *[(F.col(f"off_{c}") + F.sum(c).over(running)).alias(f"cum_{c}") for c in count_cols],
        *[F.col(f"total_{c}") for c in count_cols],
        F.coalesce(F.lead("value").over(w), F.col("next_bucket_first")).alias("next_value"))


def _fits(vc: DataFrame, rows_per_bucket: int) -> bool:
    big = vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") > rows_per_bucket)
    return big.limit(1).count() == 0


def quantiles_from_counts(vc: DataFrame, probs: Sequence[float],
                          rows_per_bucket: int = ROWS_PER_BUCKET, small: bool | None = None) -> DataFrame:
    """(column_name, p, value, m): linear-interpolated quantiles per column.

    When no column has more than ``rows_per_bucket`` distinct values, one
    ``percentile`` aggregate weighted by the counts does it (its buffer holds at
    most that many distinct values); otherwise the bucketed running sums are
    used.  ``small`` passes that knowledge in and skips the size probe.
    """
    if small is None:
        small = _fits(vc, rows_per_bucket)
    if small:
        agg = vc.groupBy("column_name").agg(F.percentile(F.col("value"), [float(p) for p in probs], F.col("cnt")).alias("q"),
                                            F.sum("cnt").alias("m"))
        p_arr = F.array(*[F.lit(float(p)) for p in probs])
        return agg.select("column_name", "m", F.posexplode("q").alias("pi", "value")).select(
            "column_name", F.element_at(p_arr, F.col("pi") + 1).alias("p"), "value", "m")
    cum = cumulative(vc, ["cnt"], rows_per_bucket)
    m = F.col("total_cnt")
    targets = []
    for i, p in enumerate(probs):
        r = F.lit(float(p)) * (m - 1)
        k_lo = F.floor(r)
        k_hi = F.least(k_lo + 1, m - 1)
        targets.append(F.struct(F.lit(i).alias("pi"), r.alias("r"), k_lo.alias("k_lo"), k_hi.alias("k_hi")))
    before = F.col("cum_cnt") - F.col("cnt")

    def holds(k: Column) -> Column:
        return (before <= k) & (k < F.col("cum_cnt"))

    hits = cum.select("column_name", "value", "total_cnt", "cum_cnt", "cnt",
                      F.explode(F.array(*targets)).alias("t"))
    hits = hits.where(holds(F.col("t.k_lo")) | holds(F.col("t.k_hi")))
    agg = hits.groupBy("column_name", F.col("t.pi").alias("pi")).agg(
        F.first("t.r").alias("r"), F.first("t.k_lo").alias("k_lo"), F.first("total_cnt").alias("m"),
        F.max(F.when(holds(F.col("t.k_lo")), F.col("value"))).alias("v_lo"),
        F.max(F.when(holds(F.col("t.k_hi")), F.col("value"))).alias("v_hi"))
    frac = F.col("r") - F.col("k_lo")
    p_col = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("pi") + 1)
    return agg.select("column_name", p_col.alias("p"),
                      (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac).alias("value"),
                      F.col("m"))


def exact_quantiles(df: DataFrame, names: Sequence[str], probs: Sequence[float],
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> dict[str, dict[float, float]]:
    """Exact quantiles of numeric columns, collected as {column: {p: value}}.

    Only ``len(names) x len(probs)`` numbers reach the driver; columns with no
    value are absent.
    """
    if not names:
        return {}
    vc = value_counts(df, names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = quantiles_from_counts(vc, probs, rows_per_bucket).collect()
    finally:
        vc.unpersist()
    out: dict[str, dict[float, float]] = {}
    for r in rows:
        out.setdefault(r["column_name"], {})[r["p"]] = r["value"]
    return out


def fits_one_bucket(df: DataFrame, names: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> bool:
    """True when no column of ``names`` has more than ``rows_per_bucket`` distinct values."""
    if not names:
        return True
    return _fits(value_counts(df, names), rows_per_bucket)


def fences(df: DataFrame, names: Sequence[str], k: float = 1.5, min_values: int = 4,
           small: bool | None = None) -> dict[str, tuple]:
    """IQR fences per column as {column: (q1, q3, lower, upper)}.

    Columns with fewer than ``min_values`` values get ``(None,) * 4``.
    ``small`` skips the bucket size probe (see ``cumulative``).
    """
    if not names:
        return {}
    vc = value_counts(df, names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        q = quantiles_from_counts(vc, [0.25, 0.75], small=small).collect()
    finally:
        vc.unpersist()
    got: dict[str, dict] = {}
    for r in q:
        got.setdefault(r["column_name"], {"m": r["m"]})[r["p"]] = r["value"]
    out = {}
    for n in names:
        g = got.get(n)
        if g is None or g["m"] < min_values:
            out[n] = (None, None, None, None)
            continue
        q1, q3 = g[0.25], g[0.75]
        iqr = q3 - q1
        out[n] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out
