"""Merging all uploads of a table into one.

Files belong to the same table if their headers are equal.  A record that several
files hold, or one file several times, is kept once, with the place where it first
came in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.columns import NULL_TOKENS, col
from tableaudit.sources.uploads import parse_uploads, records


def table_id(header: Column) -> Column:
    """A name for the table that a header stands for."""
    return F.concat(F.lit("t"), F.substring(F.sha2(F.to_json(header), 256), 1, 16))


def merge_records(kept: DataFrame) -> DataFrame:
    """One row per distinct record of a table: where it first occurs, its ``copies`` and the ``files`` that hold it.

    ``kept`` has the columns of ``records``.  Copies are counted per file first, so a record
    repeated in a third of all rows is few rows when they meet.
    """
    origin = F.min(F.struct("modified_at", "path", "record_no")).alias("origin")
    per_file = kept.groupBy("header", "fields", "path").agg(origin, F.count(F.lit(1)).alias("copies"))
    merged = per_file.groupBy("header", "fields").agg(
        F.min("origin").alias("origin"), F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("files"))
    return merged.select("origin.path", "origin.record_no", "header", "fields", "copies", "files")


def merge_uploads(files: DataFrame, folder: str, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Merge all uploads, write one table per header under ``folder``, and return the records of all tables."""
    merged = merge_records(records(parse_uploads(files, tokens)))
    merged.withColumn("table", table_id(F.col("header"))).write.partitionBy("table").parquet(folder)
    return files.sparkSession.read.schema(merged.schema).parquet(folder).drop("table")


def read_merged_table(spark: SparkSession, folder: str, header: Sequence[str]) -> DataFrame:
    """The merged table with this header, with its own columns, all text."""
    rows = spark.read.parquet(folder).where(col("table") == table_id(F.lit(list(header))))
    return rows.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(header)])
