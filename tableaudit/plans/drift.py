"""Drift jobs: the current booking export against the one a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableaudit.operators import drift
from tableaudit.plans.tables import ROW_POS, read_table

EX = [ROW_POS]


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "bookings_baseline"), read_table(spark, data_dir, "bookings")


def statistic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.statistic_drift(*_pair(spark, data_dir), EX)


def wasserstein_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.wasserstein_drift(*_pair(spark, data_dir), EX)


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.ks_drift(*_pair(spark, data_dir), EX)


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.psi_drift(*_pair(spark, data_dir), EX)


def category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.category_changes(*_pair(spark, data_dir), EX)


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.drift_summary(*_pair(spark, data_dir), EX)
