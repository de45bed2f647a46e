"""Jobs over the customer contact export read as plain text (``contacts_raw``):
null tokens, load-type inference, mixed kinds of values, boolean flags and
text normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableaudit.operators import cleaning, missing, types
from tableaudit.plans.tables import ROW_POS, read_table

EX = [ROW_POS]


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contacts_raw")


def boolean_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return types.boolean_candidates(_contacts(spark, data_dir), EX)


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return types.infer_types(_contacts(spark, data_dir), EX)


def missing_tokens_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.missing_tokens_by_column(_contacts(spark, data_dir), EX)


def mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return types.mixed_types(_contacts(spark, data_dir), EX)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_text(_contacts(spark, data_dir), EX)


def normalize_text_aggressive(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_text(_contacts(spark, data_dir), EX, aggressive=True)
