"""The upload ingest job: detect, parse and store every uploaded file.

Each run writes three tables under the output folder:

* ``cells``: parsed cells keyed by path and record number;
* ``quarantine``: records with more fields than the header, with raw text;
* ``manifest``: one row per file (encoding, delimiter, header width, rows
  loaded, skipped and padded).

A run writes them into a folder whose name starts with an underscore, which no
reader looks into, and then renames that folder.  The rename commits all three
tables at once: a run stopped before it leaves nothing behind that is ever read,
and the next run processes the files that are missing from the manifest.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.columns import NULL_TOKENS
from tableaudit.sources.uploads import cells, file_summaries, parse_uploads, skipped_records

MANIFEST_COLUMNS = ["path", "encoding", "delimiter", "columns", "rows_loaded", "rows_skipped", "rows_padded"]


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def committed(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """``cells``, ``quarantine`` or ``manifest`` of all finished runs; none before the first."""
    fs, hadoop_path = _file_system(spark, out_dir)
    folders = os.path.join(out_dir, "run=*", table)
    return spark.read.parquet(folders) if fs.globStatus(hadoop_path(folders)) else None


def _commit(spark: SparkSession, staged: str, final: str) -> None:
    fs, hadoop_path = _file_system(spark, staged)
    if not fs.rename(hadoop_path(staged), hadoop_path(final)):
        raise OSError(f"cannot rename {staged} to {final}")


def ingest_uploads(files: DataFrame, out_dir: str, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Ingest the files not yet in the manifest and return the whole manifest."""
    spark = files.sparkSession
    done = committed(spark, out_dir, "manifest")
    todo = files if done is None else files.join(done.select("path"), "path", "left_anti")
    if done is None or not todo.select("path").isEmpty():
        run = uuid.uuid4().hex
        staged = os.path.join(out_dir, f"_{run}")
        parsed = parse_uploads(todo, tokens).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            cells(parsed).write.parquet(os.path.join(staged, "cells"))
            skipped_records(parsed).write.parquet(os.path.join(staged, "quarantine"))
            file_summaries(parsed).select(*MANIFEST_COLUMNS).write.parquet(os.path.join(staged, "manifest"))
        finally:
            parsed.unpersist()
        _commit(spark, staged, os.path.join(out_dir, f"run={run}"))
    return committed(spark, out_dir, "manifest")
