"""Streaming jobs over the meter readings and the booking export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tableaudit.operators.cleaning_model import fit_cleaning
from tableaudit.plans.tables import ROW_POS, read_table, table_path
from tableaudit.plans.uploads import glob_of
from tableaudit.plans.workspace import resumable_folder
from tableaudit.streaming.monitors import cleaning_stream, missing_monitor, parquet_stream


def stream_missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the missing-value monitor over all readings and return its result table; a stopped run is resumed."""
    folder = resumable_folder(spark, "stream_missing_by_column", table_path(data_dir, "meter_readings"))
    result = os.path.join(folder, "result")
    stream = parquet_stream(spark, glob_of(table_path(data_dir, "meter_readings")))
    missing_monitor(stream, result, os.path.join(folder, "checkpoint"), exclude=[ROW_POS]).awaitTermination()
    return spark.read.parquet(result)


def stream_clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean arriving bookings by what last year's table teaches and return the cleaned table; a stopped run is resumed."""
    table = table_path(data_dir, "bookings")
    folder = resumable_folder(spark, "stream_clean_bookings", table)
    cleaned = os.path.join(folder, "bookings")
    model = fit_cleaning(read_table(spark, data_dir, "bookings_baseline"), [ROW_POS])
    stream = parquet_stream(spark, glob_of(table))
    cleaning_stream(stream, model, cleaned, os.path.join(folder, "checkpoint")).awaitTermination()
    return spark.read.parquet(cleaned)
