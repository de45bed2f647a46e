"""Uploads of the same table over time: merging them, and drift from one to the next."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tableaudit.functions.columns import NULL_TOKENS
from tableaudit.operators import upload_drift
from tableaudit.plans import upload_reports, uploads
from tableaudit.sources.merge import merge_uploads, read_merged_table
from tableaudit.sources.uploads import detect_delimiters, detect_encodings, decode_bytes


def upload_table(spark, folder, items):
    """Write ``{path: (day, bytes)}`` as the table of uploads of a data folder."""
    rows = [(p, dt.datetime(2026, 1, day), len(b), bytearray(b)) for p, (day, b) in items.items()]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, size_bytes long, content binary")
    df.write.parquet(f"{folder}/upload_files.parquet")
    return df


def expected_merge(files, encodings, delimiters):
    """{(header, fields): (first place, copies, files)} by reading one file after the other."""
    seen = defaultdict(list)
    for r in files:
        text = decode_bytes(bytes(r["content"]), encodings[r["path"]])
        rows = [x for x in csv.reader(io.StringIO(text, newline=""), delimiter=delimiters[r["path"]]) if x]
        for no, fields in enumerate(rows[1:], 1):
            if len(fields) <= len(rows[0]):
                values = [None if v in NULL_TOKENS else v for v in fields] + [None] * (len(rows[0]) - len(fields))
                seen[tuple(rows[0]), tuple(values)].append((r["modified_at"], r["path"], no))
    return {k: (min(v)[1:], len(v), len({p for _, p, _ in v})) for k, v in seen.items()}


def as_merge(rows):
    return {(tuple(r["header"]), tuple(r["fields"])): ((r["path"], r["record_no"]), r["copies"], r["files"]) for r in rows}


def test_merged_uploads_match_files_read_one_by_one(spark, sf001):
    files = spark.read.parquet(f"{sf001}/upload_files.parquet")
    want = expected_merge(files.collect(), dict(detect_encodings(files).select("path", "encoding").collect()),
                          dict(detect_delimiters(files).select("path", "delimiter").collect()))
    merged = uploads.merge_uploads(spark, sf001)
    assert merged.columns == ["path", "record_no", "header", "fields", "copies", "files"]
    rows = merged.collect()
    assert len(rows) == len(want) and as_merge(rows) == want


def test_merged_tables_keep_their_own_columns(spark, tmp_path):
    one, again = b"id,name\n1,x\n1,x\n2,\n3,y,extra\n", b"id;name\n2;NA\n4;z\n"
    files = upload_table(spark, tmp_path, {"b.csv": (2, one), "a.csv": (2, one), "c.csv": (1, again),
                                           "other.csv": (1, b"ID,name\n1,x\n"), "empty.csv": (1, b""), "head.csv": (1, b"id,name\n")})
    got = as_merge(merge_uploads(files, f"{tmp_path}/merged").collect())
    assert got == {(("id", "name"), ("1", "x")): (("a.csv", 1), 4, 2), (("id", "name"), ("2", None)): (("c.csv", 1), 3, 3),
                   (("id", "name"), ("4", "z")): (("c.csv", 2), 1, 1), (("ID", "name"), ("1", "x")): (("other.csv", 1), 1, 1)}
    table = read_merged_table(spark, f"{tmp_path}/merged", ["id", "name"])
    assert table.columns == ["id", "name"]
    assert sorted(map(tuple, table.collect()), key=str) == [("1", "x"), ("2", None), ("4", "z")]


def csv_bytes(rng, n, shift=0.0, kinds="abc"):
    rows = [f"{i},{rng.gauss(50 + shift, 5):.2f},{rng.choice(kinds)},{rng.choice(['', '7'])}" for i in range(n)]
    return "\n".join(["customer_id,amount,kind,few", *rows]).encode()


def test_tasks_that_compare_uploads_follow_the_number_of_values(spark):
    rows = [(f"{k}.csv", 1, str(v), 1) for k in range(2) for v in range(500)]
    values = spark.createDataFrame(rows, "path string, column_no int, value string, cnt long")
    types = spark.createDataFrame([(f"{k}.csv", 1, "amount", True) for k in range(2)],
                                  "path string, column_no int, column_name string, numeric boolean")
    files = spark.createDataFrame([(f"{k}.csv", dt.datetime(2026, 1, 1 + k), ["amount"]) for k in range(2)],
                                  "path string, modified_at timestamp_ntz, header array<string>")
    found = upload_drift.upload_drift(values, types, files, task_values=20)
    assert [tuple(r)[:6] for r in found.collect()] == [("1.csv", 1, "0.csv", "amount", "numeric", 0.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(pair" in plan and ", 100), REPARTITION_BY_NUM" in plan


def test_uploads_in_one_row_group_are_parsed_by_many_tasks(spark, tmp_path):
    files = upload_table(spark, tmp_path, {f"{k}.csv": (1, b"a,b\n1,x\n") for k in range(64)}).coalesce(1)
    files.write.parquet(f"{tmp_path}/one")
    parsed = upload_reports.parsed_uploads(spark.read.parquet(f"{tmp_path}/one"))
    assert parsed.count() == 128
    tasks = parsed.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == spark.sparkContext.defaultParallelism


def test_every_file_is_parsed_once_for_its_audit(spark, sf0001):
    plan = uploads.upload_file_audit(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    assert upload_reports.column_types(uploads.read_uploaded_csv(spark, sf0001)).where(F.col("numeric")).count() > 0
