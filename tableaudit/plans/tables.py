"""Reading the audited tables from a data folder.

Tables are Parquet files named ``<table>.parquet`` inside a data folder.  The
row position column ``row_pos`` gives row order ("first copy", "first
examples", fill direction) and is never analyzed itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ROW_POS = "row_pos"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
