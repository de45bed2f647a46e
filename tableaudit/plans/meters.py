"""Audit and cleaning jobs over the smart-meter readings (``meter_readings``),
the largest table: approximate profiles, correlations, outliers, anomaly
scores, numeric and temporal fills, and outlier treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions import columns as C
from tableaudit.operators import cleaning, correlations, forest, outliers, profiling
from tableaudit.plans.tables import ROW_POS, read_table

EX = [ROW_POS]


def _meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def _outlier_columns(df: DataFrame) -> list[str]:
    return outliers.outlier_columns(df, EX)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile_approx(_meters(spark, data_dir), EX)


def column_profile_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact types, distinct and missing values per column, to set against the approximate profile."""
    return profiling.column_profile(_meters(spark, data_dir), EX)


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_profile_approx(_meters(spark, data_dir), EX)


def datetime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.datetime_profile(_meters(spark, data_dir), EX)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.correlation_matrix(_meters(spark, data_dir), EX)


def high_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.high_correlations(_meters(spark, data_dir), EX)


def correlation_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.correlation_warnings(_meters(spark, data_dir), EX)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iqr_outliers(_meters(spark, data_dir), EX)


def iqr_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iqr_outliers_approx(_meters(spark, data_dir), EX)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.zscore_outliers(_meters(spark, data_dir), EX)


def outlier_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_samples(_meters(spark, data_dir), ROW_POS)


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_summary(_meters(spark, data_dir), EX)


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.isolation_forest(_meters(spark, data_dir), ROW_POS)


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.anomaly_severity(_meters(spark, data_dir), ROW_POS)


def _fill_view(df: DataFrame, filled: DataFrame) -> DataFrame:
    names = [n for n in _outlier_columns(df)]
    return filled.select(ROW_POS, *[C.col(n) for n in names])


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fills of every numeric column; row_pos and the measurement columns shown."""
    df = _meters(spark, data_dir)
    return _fill_view(df, cleaning.impute_numeric(df, EX, "median"))


def impute_numeric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _meters(spark, data_dir)
    return _fill_view(df, cleaning.impute_numeric(df, EX, "mean"))


def impute_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _meters(spark, data_dir)
    return cleaning.impute_temporal(df, ROW_POS).select(ROW_POS, "read_at")


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _meters(spark, data_dir)
    names = _outlier_columns(df)
    return cleaning.clip_outliers(df, names).select(ROW_POS, *[C.col(n) for n in names])


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _meters(spark, data_dir)
    names = _outlier_columns(df)
    return cleaning.flag_outliers(df, names).select(ROW_POS, *[C.col(n + "_is_outlier") for n in names])


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _meters(spark, data_dir)
    names = _outlier_columns(df)
    return cleaning.remove_outliers(df, names).select(ROW_POS, *[C.col(n) for n in names])


def meter_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of the meter readings, the largest table."""
    from tableaudit.operators.score import quality_score

    return quality_score(_meters(spark, data_dir), ROW_POS)
