"""Writing the contact export as a cleaned CSV folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableaudit.plans.tables import read_table
from tableaudit.plans.workspace import job_folder
from tableaudit.sources.csv_files import read_written_csv, write_csv as write


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write contacts_raw as ``contacts_raw_cleaned`` CSV and read it back as text."""
    path = write(read_table(spark, data_dir, "contacts_raw"), job_folder(spark, "write_csv"), "contacts_raw")
    return read_written_csv(spark, path)


def typed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact export typed as a CSV loader would type it (null tokens to null)."""
    from tableaudit.operators.types import apply_load_types

    return apply_load_types(read_table(spark, data_dir, "contacts_raw"), exclude=["row_pos"])


def contacts_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of the contact export after load typing."""
    from tableaudit.operators.score import quality_score

    return quality_score(typed_contacts(spark, data_dir), "row_pos")


def contacts_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, clean (default options) and export the contact export as
    ``contacts_raw_cleaned`` CSV; returns rows and columns before and after."""
    from pyspark.sql import functions as F

    from tableaudit.operators.cleaning import clean_dataset

    typed = typed_contacts(spark, data_dir)
    cleaned = clean_dataset(typed, "row_pos")
    path = write(cleaned, job_folder(spark, "contacts_clean_export"), "contacts_raw")
    back = read_written_csv(spark, path)
    before = typed.agg(F.count(F.lit(1)).alias("rows_before"))
    after = back.agg(F.count(F.lit(1)).alias("rows_after"))
    return before.crossJoin(after).select(
        "rows_before", "rows_after", F.lit(len(typed.columns)).alias("columns_before"),
        F.lit(len(back.columns)).alias("columns_after"), F.lit(path).alias("path"))
