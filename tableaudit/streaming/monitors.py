"""Structured Streaming monitors.

``missing_monitor``: running missing-value counts per column over arriving
rows.  The counts are a streaming aggregation whose state lives in the
checkpoint, so a restarted query resumes without counting a row twice; after
every micro-batch the per-column result table is rewritten.

``upload_audit_stream``: every arriving uploaded file gets its audit row once.
Each file is audited from its own bytes, so batching and arrival order do not
change a row; each micro-batch writes its rows into a folder named after the
batch id, which makes a replayed batch overwrite rather than duplicate.

``cleaning_stream``: arriving rows are cleaned by a model and appended to a table.
Spark's file sink logs the files of every finished micro-batch, so a restarted query
neither loses nor repeats a row.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions import columns as C
from tableaudit.operators.cleaning_model import CleaningModel, apply_cleaning
from tableaudit.sources.uploads import upload_file_audit

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


def missing_counts(stream: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Streaming aggregate: total rows and missing count per analyzed column."""
    fields = C.analyzed_fields(stream, exclude)
    return stream.agg(F.count(F.lit(1)).alias("n"),
                      *[F.count_if(C.missing(stream, f.name)).alias(f"m{i}") for i, f in enumerate(fields)])


def missing_rows(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Reshape the one-row counts into the per-column missing report."""
    structs = []
    for i, n in enumerate(names):
        p = F.try_divide(F.col(f"m{i}") * 100.0, F.col("n").cast("double"))
        structs.append(F.struct(F.lit(n).alias("column_name"), F.col(f"m{i}").cast("long").alias("missing_count"),
                                F.round(p, 2).alias("missing_percentage"), C.missing_severity(p).alias("severity")))
    out = counts.select(F.inline(F.array(*structs)))
    return out.where(F.col("missing_count") > 0)


def missing_monitor(stream: DataFrame, result_path: str, checkpoint: str, exclude: Sequence[str] = (),
                    trigger: dict | None = None):
    """Start the monitor; returns the StreamingQuery."""
    names = [f.name for f in C.analyzed_fields(stream, exclude)]

    def publish(batch: DataFrame, batch_id: int) -> None:
        missing_rows(batch, names).write.mode("overwrite").parquet(result_path)

    writer = (missing_counts(stream, exclude).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def parquet_stream(spark: SparkSession, path: str, max_files: int | None = None, max_bytes: int = 2 << 30) -> DataFrame:
    """A stream over the Parquet files at ``path`` (a folder, file or glob), oldest first.

    A micro-batch takes files of about ``max_bytes`` together, so that the number of batches
    follows the size of the table and not its number of files, or ``max_files`` files when given.
    """
    limit = ("maxBytesPerTrigger", max_bytes) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(spark.read.parquet(path).schema).option(*limit).parquet(path)


def upload_folder_stream(spark: SparkSession, folder: str, pattern: str = "*.csv", max_files: int = 100) -> DataFrame:
    """Uploaded files arriving in a folder, as (path, modified_at, size_bytes, content)."""
    raw = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", pattern)
           .option("maxFilesPerTrigger", max_files).load(folder))
    return raw.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                      F.col("length").alias("size_bytes"), "content")


def upload_audit_stream(files: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the per-file audit stream; returns the StreamingQuery."""

    def audit(batch: DataFrame, batch_id: int) -> None:
        out = upload_file_audit(batch)
        out.write.mode("overwrite").parquet(os.path.join(sink_path, f"batch_id={batch_id}"))

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(audit)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_audit_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).drop("batch_id")


def cleaning_stream(rows: DataFrame, model: CleaningModel, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Start cleaning ``rows`` into the Parquet table at ``table_path``; returns the StreamingQuery."""
    writer = apply_cleaning(rows, model).writeStream.format("parquet").outputMode("append")
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start(table_path)
