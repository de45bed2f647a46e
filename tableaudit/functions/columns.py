"""Column classification and null handling shared by every check.

Every analyzer works column by column.  These helpers decide which class a
column belongs to, which columns look like identifiers, and what counts as a
missing value, so that all operators agree on those rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = "numeric"
CATEGORICAL = "categorical"
DATETIME = "datetime"
OTHER = "other"

# Name fragments that mark a column as an identifier, per check family.
ID_PATTERNS_OUTLIERS = ("id", "key", "index", "number", "code")
ID_PATTERNS_CORRELATIONS = ("id", "key", "index", "number")
ID_PATTERNS_DUPLICATES = ("id", "index")

# Text that a CSV loader reads as a missing value (the pandas 2.x defaults).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Unicode White_Space plus the four separator controls U+001C to U+001F.
WS_CLASS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"


def column_class(dtype: T.DataType) -> str:
    """Class of a Spark type: numeric, categorical, datetime or other."""
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    if isinstance(dtype, (T.StringType, T.CharType, T.VarcharType)):
        return CATEGORICAL
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return DATETIME
    return OTHER


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def analyzed_fields(df: DataFrame, exclude: Iterable[str] = ()) -> list[T.StructField]:
    skip = set(exclude)
    return [f for f in df.schema.fields if f.name not in skip]


def columns_of_class(df: DataFrame, cls: str, exclude: Iterable[str] = ()) -> list[str]:
    return [f.name for f in analyzed_fields(df, exclude) if column_class(f.dataType) == cls]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    return columns_of_class(df, CATEGORICAL, exclude)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    return columns_of_class(df, NUMERIC, exclude)


def is_id_like(name: str, patterns: Sequence[str]) -> bool:
    low = name.lower()
    return any(p in low for p in patterns)


def non_id_numeric_columns(
    df: DataFrame, exclude: Iterable[str] = (), patterns: Sequence[str] = ID_PATTERNS_OUTLIERS
) -> list[str]:
    return [c for c in numeric_columns(df, exclude) if not is_id_like(c, patterns)]


def col(name: str) -> Column:
    """Reference a column by its exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is null, or NaN for floating columns."""
    c = col(name)
    if is_floating(dtype_of(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_value(df: DataFrame, name: str) -> Column:
    """The value with floating NaN mapped to null and -0.0 folded into 0.0."""
    c = col(name)
    if is_floating(dtype_of(df, name)):
        return F.when(F.isnan(c), F.lit(None)).when(c == 0, F.lit(0.0).cast(dtype_of(df, name))).otherwise(c)
    return c


def as_double(df: DataFrame, name: str) -> Column:
    """Numeric value as double, NaN as null."""
    c = col(name).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def pct(num: Column, den: Column, digits: int = 2) -> Column:
    """num / den x 100 rounded, null when den is 0."""
    return F.round(F.try_divide(num.cast("double") * 100.0, den.cast("double")), digits)


def missing_severity(p: Column) -> Column:
    """Severity of a missing share p (percent, unrounded)."""
    return (F.when(p == 0, "None").when(p < 5, "Low").when(p < 20, "Medium").otherwise("High"))


def long_form(df: DataFrame, names: Sequence[str], value_type: str, keep: Sequence[str] = ()) -> DataFrame:
    """Reshape to (keep..., column_name, value) with one row per cell.

    The value is cast to ``value_type``; floating NaN becomes null.  An empty
    column list gives an empty frame with the same schema.
    """
    keep_cols = [col(k) for k in keep]
    if not names:
        return df.select(*keep_cols, F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast(value_type).alias("value")).where(F.lit(False))
    pairs = [F.struct(F.lit(n).alias("column_name"), clean_value(df, n).cast(value_type).alias("value"))
             for n in names]
    return df.select(*keep_cols, F.inline(F.array(*pairs)))


def literal_rows(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A small driver-built frame (column lists, thresholds), never table data."""
    return spark.createDataFrame(rows, schema)
