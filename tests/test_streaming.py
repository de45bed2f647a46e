"""Streaming monitors: results after a stop and restart equal the batch reports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from tableaudit.sources.uploads import upload_file_audit
from tableaudit.streaming import monitors


def _write_parts(frames, folder):
    for i, f in enumerate(frames):
        f.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        time.sleep(1.1)


def test_upload_audit_stream_writes_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "src")
    when = dt.datetime(2026, 1, 1)
    items = [(f"f{i}.csv", when, b"a,b\n1,\n1,\n%d,x\n" % i) for i in range(6)]
    files = spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, t, c in items],
                                  "path string, modified_at timestamp_ntz, size_bytes long, content binary")
    _write_parts([files.where(f"path in ('f{2 * k}.csv', 'f{2 * k + 1}.csv')") for k in range(3)], src)
    glob = os.path.join(src, "part*", "*.parquet")
    sink, ck = os.path.join(base, "sink"), os.path.join(base, "ck")
    monitors.upload_audit_stream(monitors.parquet_stream(spark, glob), sink, ck, {"once": True}).awaitTermination()
    monitors.upload_audit_stream(monitors.parquet_stream(spark, glob), sink, ck).awaitTermination()
    got = sorted(tuple(r) for r in monitors.read_audit_sink(spark, sink).collect())
    want = sorted(tuple(r) for r in upload_file_audit(files).collect())
    assert got == want


def test_small_files_share_a_micro_batch(spark, tmp_path):
    df = spark.createDataFrame([(i, None if i % 4 else 1.0) for i in range(40)], "row_pos long, v double")
    df.repartition(20).write.parquet(f"{tmp_path}/rows")
    query = monitors.missing_monitor(monitors.parquet_stream(spark, f"{tmp_path}/rows"), f"{tmp_path}/result", f"{tmp_path}/ck", ["row_pos"])
    query.awaitTermination()
    assert {p["batchId"] for p in query.recentProgress if p["numInputRows"]} == {0}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/result").collect()] == [("v", 30, 75.0, "High")]
