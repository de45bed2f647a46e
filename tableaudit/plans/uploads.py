"""Jobs over the table of uploaded CSV files (``upload_files``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.lineage import cut_lineage
from tableaudit.operators import profiling
from tableaudit.operators import upload_drift as drift
from tableaudit.plans.tables import read_table, table_path
from tableaudit.plans.upload_reports import column_types, parsed_uploads, value_counts
from tableaudit.plans.workspace import job_folder, resumable_folder
from tableaudit.sources import ingest, merge, uploads
from tableaudit.streaming.monitors import parquet_stream, read_audit_sink, upload_audit_stream


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_files")


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the upload table that identify its rows (binary compared by bytes)."""
    return profiling.candidate_keys(_files(spark, data_dir))


def detect_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.detect_encodings(_files(spark, data_dir))


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.detect_delimiters(_files(spark, data_dir))


def read_uploaded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.read_uploaded_csv(_files(spark, data_dir))


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_file_audit(_files(spark, data_dir))


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every uploaded file into cells, quarantine and manifest tables; a stopped run is finished by the next."""
    folder = resumable_folder(spark, "ingest_uploads", table_path(data_dir, "upload_files"))
    return ingest.ingest_uploads(_files(spark, data_dir), folder)


def merge_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """All uploads of the same table merged into one, each distinct record once with its origin."""
    return merge.merge_uploads(_files(spark, data_dir), os.path.join(job_folder(spark, "merge_uploads"), "tables"))


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file against the previous upload of the same table: drift per column and overall."""
    parsed = parsed_uploads(_files(spark, data_dir))
    values = cut_lineage(value_counts(uploads.cells(parsed)))
    summaries = parsed.where("kind = 'file' AND loaded > 0").select("path", "modified_at", "header")
    return drift.upload_drift(values.drop("column_name"), column_types(values), summaries)


def stream_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit upload files as they arrive, then return the sink table; a stopped run is resumed."""
    table = table_path(data_dir, "upload_files")
    folder = resumable_folder(spark, "stream_upload_audit", table)
    sink = os.path.join(folder, "audit")
    stream = parquet_stream(spark, glob_of(table))
    upload_audit_stream(stream, sink, os.path.join(folder, "checkpoint")).awaitTermination()
    return read_audit_sink(spark, sink)


def glob_of(path: str) -> str:
    """A glob matching exactly ``path`` (file streams list folders or globs, not files)."""
    return path[:-1] + "[" + path[-1] + "]"
