"""Jobs that are stopped half-way: the next call finishes them, and no row is lost or repeated."""

from __future__ import annotations

import os
import shutil

import pytest
from tableaudit.plans import streams, uploads
from tableaudit.sources import ingest
from tableaudit.streaming import monitors


@pytest.fixture
def data_dir(sf0001, tmp_path):
    """A copy of the tables, so that no earlier run has worked on them."""
    for name in ("upload_files", "meter_readings", "bookings", "bookings_baseline"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path)
    return str(tmp_path)


def stopped(monkeypatch, module, name, job, *args):
    """Run ``job`` with a function that fails, as if the cluster went away there."""

    def fail(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(module, name, fail)
        with pytest.raises(Exception, match="stopped"):
            job(*args)


def test_ingest_is_finished_by_the_next_call(spark, monkeypatch, data_dir):
    stopped(monkeypatch, ingest, "_commit", uploads.ingest_uploads, spark, data_dir)
    manifest = {r["path"]: r for r in uploads.ingest_uploads(spark, data_dir).collect()}
    files = spark.read.parquet(f"{data_dir}/upload_files.parquet").select("path").collect()
    assert sorted(manifest) == sorted(r["path"] for r in files)
    folder = uploads.resumable_folder(spark, "ingest_uploads", f"{data_dir}/upload_files.parquet")
    cells = ingest.committed(spark, folder, "cells")
    assert cells.groupBy("path", "record_no", "column_no").count().where("count > 1").isEmpty()
    assert cells.count() == uploads.read_uploaded_csv(spark, data_dir).count()
    with monkeypatch.context() as m:  # nothing is left to parse
        m.setattr(ingest, "parse_uploads", None)
        assert uploads.ingest_uploads(spark, data_dir).count() == len(files)


def test_upload_audit_stream_is_resumed(spark, monkeypatch, data_dir):
    stopped(monkeypatch, monitors, "upload_file_audit", uploads.stream_upload_audit, spark, data_dir)
    want = sorted(map(tuple, uploads.upload_file_audit(spark, data_dir).collect()))
    for _ in range(2):
        assert sorted(map(tuple, uploads.stream_upload_audit(spark, data_dir).collect())) == want


def test_cleaning_stream_neither_loses_nor_repeats_rows(spark, data_dir, tmp_path):
    bookings = spark.read.parquet(f"{data_dir}/bookings.parquet")
    whole = {r["row_pos"]: r for r in streams.stream_clean_bookings(spark, data_dir).collect()}
    assert len(whole) == bookings.count() == streams.stream_clean_bookings(spark, data_dir).count()
    model = monitors_model(spark, data_dir)
    for k in range(3):  # the same rows arriving in three files, in another order
        bookings.where(f"row_pos % 3 = {2 - k}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/arriving")
    for trigger in ({"once": True}, {"availableNow": True}):  # stops after the first file, then goes on
        rows = monitors.parquet_stream(spark, f"{tmp_path}/arriving", max_files=1)
        monitors.cleaning_stream(rows, model, f"{tmp_path}/cleaned", f"{tmp_path}/progress", trigger).awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/cleaned").collect()
    assert len(got) == len(whole) and {r["row_pos"]: r for r in got} == whole


def monitors_model(spark, data_dir):
    from tableaudit.operators.cleaning_model import fit_cleaning

    return fit_cleaning(spark.read.parquet(f"{data_dir}/bookings_baseline.parquet"), ["row_pos"])
