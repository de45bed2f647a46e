"""Audit jobs over the hotel booking export (``bookings``).

Each function takes a Spark session and the data folder holding the tables
and returns the report as a DataFrame.  ``row_pos`` is the export position:
it orders rows and is excluded from every check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions import columns as C
from tableaudit.operators import (cleaning, correlations, duplicates, inconsistencies, missing, profiling,
                                  score, types)
from tableaudit.operators import preview
from tableaudit.plans.tables import ROW_POS, read_table

EX = [ROW_POS]


def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bookings")


def select_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_pos and the numeric columns."""
    return profiling.select_by_class(_bookings(spark, data_dir), C.NUMERIC, keep=EX)


def drop_id_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table without identifier-like columns (outlier and drift patterns)."""
    return profiling.drop_id_like(_bookings(spark, data_dir), C.ID_PATTERNS_OUTLIERS, keep=EX)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(_bookings(spark, data_dir), EX)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_profile(_bookings(spark, data_dir), EX)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_values(_bookings(spark, data_dir), EX)


def cardinality_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cardinality_classes(_bookings(spark, data_dir), EX)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.constant_columns(_bookings(spark, data_dir), EX)


def data_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical size of every column, row_pos included."""
    return profiling.data_size(_bookings(spark, data_dir))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_summary(_bookings(spark, data_dir), EX)


def high_cardinality_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.high_cardinality_strings(_bookings(spark, data_dir), EX)


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.missing_by_column(_bookings(spark, data_dir), EX)


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.missing_summary(_bookings(spark, data_dir), EX)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.missing_patterns(_bookings(spark, data_dir), EX)


def missing_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.missing_recommendations(_bookings(spark, data_dir), EX)


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_summary(_bookings(spark, data_dir), EX)


def subset_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.subset_duplicates(_bookings(spark, data_dir), EX)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_groups(_bookings(spark, data_dir), ROW_POS)


def duplicate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_recommendations(_bookings(spark, data_dir), EX)


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.flag_duplicates(_bookings(spark, data_dir), ROW_POS)


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.remove_duplicates(_bookings(spark, data_dir), ROW_POS)


def handle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The automatic strategy: which rows stay and whether each is marked a copy."""
    df = _bookings(spark, data_dir)
    out, applied = duplicates.handle_duplicates(df, ROW_POS, strategy="auto")
    flag = F.col("_is_duplicate") if applied == "flag" else F.lit(False)
    return out.select(ROW_POS, F.lit(applied).alias("applied"), flag.alias("is_duplicate"))


def date_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return types.date_candidates(_bookings(spark, data_dir), ROW_POS)


def integer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return types.integer_candidates(_bookings(spark, data_dir), EX)


def type_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return types.type_recommendations(_bookings(spark, data_dir), ROW_POS)


def cast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected date columns as (row_pos, column_name, value_text, value_ts)."""
    df = _bookings(spark, data_dir)
    formats = {r["column_name"]: r["format"] for r in types.date_candidates(df, ROW_POS).collect()}
    names = list(formats)
    if not names:
        return spark.createDataFrame([], "row_pos bigint, column_name string, value_text string, "
                                         "value_ts timestamp_ntz")
    cast = cleaning.cast_dates(df.select(ROW_POS, *[C.col(n).alias(f"__ts{i}") for i, n in enumerate(names)],
                                         *[C.col(n) for n in names]),
                               {f"__ts{i}": formats[n] for i, n in enumerate(names)})
    pairs = [F.struct(F.lit(n).alias("column_name"), C.col(n).alias("value_text"),
                      F.col(f"__ts{i}").alias("value_ts")) for i, n in enumerate(names)]
    return cast.select(ROW_POS, F.inline(F.array(*pairs)))


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number double columns stored as bigint, with row_pos."""
    df = _bookings(spark, data_dir)
    targets = [r["column_name"] for r in types.integer_candidates(df, EX).collect()]
    return cleaning.cast_integers(df, targets).select(ROW_POS, *[C.col(n) for n in targets])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """String columns with nulls filled by their mode, with row_pos."""
    df = _bookings(spark, data_dir)
    names = C.string_columns(df, EX)
    return cleaning.impute_mode(df, EX).select(ROW_POS, *[C.col(n) for n in names])


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_constant_columns(_bookings(spark, data_dir), EX)


def whitespace_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return inconsistencies.whitespace_issues(_bookings(spark, data_dir), ROW_POS)


def case_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return inconsistencies.case_issues(_bookings(spark, data_dir), EX)


def special_char_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return inconsistencies.special_char_issues(_bookings(spark, data_dir), ROW_POS)


def mixed_alphanumeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return inconsistencies.mixed_alphanumeric(_bookings(spark, data_dir), EX)


def rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return inconsistencies.rare_categories(_bookings(spark, data_dir), EX)


def length_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return inconsistencies.length_inconsistencies(_bookings(spark, data_dir), EX)


def inconsistency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inconsistencies.inconsistency_summary(_bookings(spark, data_dir), ROW_POS)


def categorical_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.categorical_associations(_bookings(spark, data_dir), EX)


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return score.quality_score(_bookings(spark, data_dir), ROW_POS)


def cleaning_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the clean job would fill, cast, normalize and clip in each column."""
    return preview.cleaning_preview(_bookings(spark, data_dir), ROW_POS)
