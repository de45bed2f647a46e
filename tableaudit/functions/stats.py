"""One fused aggregate of per-column statistics.

Most checks need the same handful of numbers per column (row count, missing
count, distinct count, logical bytes).  ``column_stats`` computes all of them
in one ``agg``; Catalyst prunes the aggregates a caller does not select, so a
check pays only for what it reads.  Statistic ``s`` of the i-th column is
named ``s__i`` so that any column name is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions.columns import clean_value, col, dtype_of, missing

FIXED_WIDTH = {
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
    T.IntegerType: 4, T.FloatType: 4, T.DateType: 4, T.ShortType: 2, T.ByteType: 1,
    T.BooleanType: 1, T.DecimalType: 16,
}


def logical_bytes(df: DataFrame, name: str) -> Column:
    """Per-row logical size of a value: UTF-8 bytes for text, width for fixed types."""
    dtype = dtype_of(df, name)
    c = col(name)
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.octet_length(c)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.StringType, T.BinaryType)):
        return F.aggregate(F.transform(c, lambda x: F.coalesce(F.octet_length(x), F.lit(0))),
                           F.lit(0).cast("long"), lambda a, b: a + b)
    for t, width in FIXED_WIDTH.items():
        if isinstance(dtype, t):
            return F.when(c.isNotNull(), F.lit(width))
    return F.lit(None).cast("long")


def distinct_count(df: DataFrame, name: str) -> Column:
    dtype = dtype_of(df, name)
    if isinstance(dtype, T.MapType):
        return F.lit(None).cast("long")
    return F.count_distinct(clean_value(df, name))


def column_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row: ``n`` plus ``nn__i``, ``miss__i``, ``dist__i``, ``bytes__i``,
    ``lo__i`` and ``hi__i`` (min and max of the NaN-free value) per column."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, name in enumerate(names):
        v = clean_value(df, name)
        aggs += [
            F.count_if(~missing(df, name)).alias(f"nn__{i}"),
            F.count_if(missing(df, name)).alias(f"miss__{i}"),
            distinct_count(df, name).alias(f"dist__{i}"),
            F.coalesce(F.sum(logical_bytes(df, name)), F.lit(0)).cast("long").alias(f"bytes__{i}"),
        ]
        if not isinstance(dtype_of(df, name), T.MapType):
            aggs += [F.min(v).alias(f"lo__{i}"), F.max(v).alias(f"hi__{i}")]
    return df.agg(*aggs)


def rows_of(stats: DataFrame, structs: list[Column], empty_schema: str) -> DataFrame:
    """Reshape a one-row statistics frame into one row per struct."""
    if not structs:
        return stats.sparkSession.createDataFrame([], empty_schema)
    return stats.select(F.inline(F.array(*structs)))
