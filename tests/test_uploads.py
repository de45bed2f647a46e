"""Uploaded CSV files built in the test: dialects, encodings, ragged rows,
quoting, null tokens, the ingest restart, and CSV round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tableaudit.sources import csv_files, ingest, uploads

HEADER = ["a", "b", "c"]
ROWS = [["1", "x", "u"], ["2", "y", "v"], ["3", "z", "w"]]


def files_frame(spark, items):
    when = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(p, when, len(b), bytearray(b)) for p, b in items],
                                 "path string, modified_at timestamp_ntz, size_bytes long, content binary")


def text(delim, rows=ROWS, header=HEADER, end="\n"):
    return end.join(delim.join(r) for r in [header, *rows]) + end


def test_delimiters_are_detected(spark):
    items = [(f"f{i}.csv", text(d).encode()) for i, d in enumerate([",", ";", "\t", "|"])]
    items.append(("single.csv", "name\nalpha\nbeta\n".encode()))
    got = {r.path: r.delimiter for r in uploads.detect_delimiters(files_frame(spark, items)).collect()}
    assert got == {"f0.csv": ",", "f1.csv": ";", "f2.csv": "\t", "f3.csv": "|", "single.csv": ","}


def test_encodings_decode_to_the_same_text(spark):
    body = "name\ncafé\n"
    items = [("u8.csv", body.encode("utf-8")), ("sig.csv", body.encode("utf-8-sig")),
             ("u16.csv", body.encode("utf-16")), ("latin.csv", body.encode("iso-8859-1"))]
    files = files_frame(spark, items)
    enc = {r.path: r.encoding for r in uploads.detect_encodings(files).collect()}
    assert enc == {"u8.csv": "utf-8", "sig.csv": "utf-8-sig", "u16.csv": "utf-16", "latin.csv": "iso-8859-1"}
    values = {r.path: r.value for r in uploads.read_uploaded_csv(files).collect()}
    assert set(values.values()) == {"café"}
    names = {r.column_name for r in uploads.read_uploaded_csv(files).collect()}
    assert names == {"name"}


def test_cut_character_and_late_bad_bytes_stay_utf8(spark):
    # made-up files with deliberately invalid bytes
    cut = b"x" * 9999 + "é".encode()  # the two-byte character straddles byte 10,000
    late = b"y" * 10000 + b"\xff"
    bad = b"\xff" + b"z" * 20
    files = files_frame(spark, [("cut.csv", cut), ("late.csv", late), ("bad.csv", bad), ("empty.csv", b"")])
    got = {r.path: (r.encoding, r.sample_bytes) for r in uploads.detect_encodings(files).collect()}
    assert got == {"cut.csv": ("utf-8", 10000), "late.csv": ("utf-8", 10000), "bad.csv": ("iso-8859-1", 21),
                   "empty.csv": ("utf-8", 0)}


def test_ragged_rows_quoting_and_tokens(spark):
    body = 'a,b,c\n1,x,u\n2,y\n3,z,u,extra\n\n4,"q""r","d,e"\n5,"line1\nline2",NA\n6,#N/A, \n'
    files = files_frame(spark, [("r.csv", body.encode())])
    cells = uploads.read_uploaded_csv(files).collect()
    by = {(r.record_no, r.column_no): r.value for r in cells}
    assert by[(2, 3)] is None and by[(2, 2)] == "y"
    assert not any(r.record_no == 3 for r in cells)
    assert by[(4, 2)] == 'q"r' and by[(4, 3)] == "d,e"
    assert by[(5, 2)] == "line1\nline2" and by[(5, 3)] is None
    assert by[(6, 2)] is None and by[(6, 3)] == " "
    audit = uploads.upload_file_audit(files).collect()[0]
    assert (audit.rows, audit.columns) == (5, 3)
    summary = uploads.file_summaries(uploads.parse_uploads(files)).collect()[0]
    assert (summary.rows_loaded, summary.rows_skipped, summary.rows_padded) == (5, 1, 1)


def test_header_only_and_duplicate_records(spark):
    files = files_frame(spark, [("h.csv", b"a,b\n"), ("d.csv", b"a,b\n1,\n1,\n2,x\n")])
    audit = {r.path: r for r in uploads.upload_file_audit(files).collect()}
    assert (audit["h.csv"].rows, audit["h.csv"].columns, audit["h.csv"].missing_percentage) == (0, 2, None)
    assert (audit["d.csv"].duplicate_rows, audit["d.csv"].missing_cells) == (1, 2)


def test_ingest_restart_processes_only_new_files(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = files_frame(spark, [("a.csv", text(",").encode()), ("b.csv", b"a,b\n1,2,3\n4,5\n")])
    m1 = ingest.ingest_uploads(first, out)
    assert m1.count() == 2
    both = first.unionByName(files_frame(spark, [("c.csv", text(";").encode())]))
    m2 = {r.path: r for r in ingest.ingest_uploads(both, out).collect()}
    assert sorted(m2) == ["a.csv", "b.csv", "c.csv"]
    assert (m2["b.csv"].rows_loaded, m2["b.csv"].rows_skipped) == (1, 1)
    cells = ingest.committed(spark, out, "cells")
    assert cells.groupBy("path", "record_no", "column_no").count().where("count > 1").count() == 0
    quarantine = ingest.committed(spark, out, "quarantine").collect()
    assert [(r.path, r.record_no, r.raw_text) for r in quarantine] == [("b.csv", 1, "1,2,3\n")]


def test_write_csv_round_trip(spark):
    # made-up values covering padding, quotes, delimiters, line ends and Unicode
    rows = [(1, " a ", 'x"y', None), (2, "", "l1\nl2", "\tt "), (3, "a,b", '"q"', "ü€")]
    df = spark.createDataFrame(rows, "row_pos long, a string, b string, c string")
    folder = tempfile.mkdtemp(prefix="csv-")
    path = csv_files.write_csv(df, folder, "t")
    assert os.path.basename(path) == "t_cleaned"
    back = csv_files.read_written_csv(spark, path).orderBy(F.col("row_pos").cast("long")).collect()
    assert [tuple(r) for r in back] == [("1", " a ", 'x"y', None), ("2", "", "l1\nl2", "\tt "),
                                        ("3", "a,b", '"q"', "ü€")]
    part_files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert all(open(os.path.join(path, f), encoding="utf-8").readline().startswith("row_pos,") for f in part_files)


def test_read_csv_folder_detects_each_file(spark):
    from tableaudit.operators.types import apply_load_types

    folder = tempfile.mkdtemp(prefix="csvdir-")
    rows = [["1", "café", "NA"], ["2", "b,c", "3.5"], ["3", "x", "4"]]
    body = "id,name,score\n" + "\n".join(",".join(f'"{v}"' if "," in v else v for v in r) for r in rows) + "\n"
    with open(os.path.join(folder, "a.csv"), "wb") as fh:
        fh.write(body.encode("utf-8-sig"))
    with open(os.path.join(folder, "b.csv"), "wb") as fh:
        fh.write("id;name;score\n4;dé;5\n5;e\n6;f;1;extra\n".encode("iso-8859-1"))
    df = csv_files.read_csv(spark, folder)
    assert df.columns == ["id", "name", "score"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("1", "café", "NA"), ("2", "b,c", "3.5"), ("3", "x", "4"), ("4", "dé", "5"), ("5", "e", None)]
    typed = apply_load_types(df)
    assert dict(typed.dtypes) == {"id": "bigint", "name": "string", "score": "double"}
    assert sorted(r.score for r in typed.collect() if r.score is not None) == [3.5, 4.0, 5.0]


def test_read_csv_matches_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csvdir-")
    for name, body in (("a.csv", "id,name\n1,x\n"), ("b.csv", "name,id\ny,2\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    assert sorted((r["id"], r["name"]) for r in csv_files.read_csv(spark, folder).collect()) == [("1", "x"), ("2", "y")]


def test_cleaning_keeps_values_that_need_no_change(spark):
    from tableaudit.plans.upload_reports import clean_cells, column_types

    # made-up rows: long ids with one far away, codes with leading zeros, a missing and an extreme amount, a padded copy
    rows = [f"{12345670 + k},0{k}234,{k}.50,t{k}" for k in range(1, 9)]
    rows += ["99999999,01,,t9", "12345680,02,12345678901,t10", " 12345680,02,12345678901,t10 "]
    files = files_frame(spark, [("f.csv", ("customer_id,area,amount,label\n" + "\n".join(rows) + "\n").encode())])
    c = uploads.read_uploaded_csv(files)
    table = {}
    for r in clean_cells(c, column_types(c)).collect():
        table.setdefault(r["record_no"], {})[r["column_name"]] = r["value"]
    got = [table[k] for k in sorted(table)]
    assert len(got) == 10
    assert [r["customer_id"] for r in got] == [str(12345670 + k) for k in range(1, 9)] + ["99999999", "12345680"]
    assert [r["area"] for r in got][:8] == [f"0{k}234" for k in range(1, 9)]
    assert [r["amount"] for r in got][:8] == [f"{k}.50" for k in range(1, 9)]
    assert got[8]["amount"] == "6" and got[9]["amount"] == "15"  # the median, and the upper fence


def test_per_file_anomalies_independent_of_chunking(spark):
    import random

    from tableaudit.plans.upload_reports import column_types, file_anomalies

    rnd = random.Random(11)
    lines = ["x,y,label"] + [f"{rnd.gauss(0, 1):.4f},{rnd.gauss(0, 1):.4f},a" for _ in range(600)]
    lines += [f"{40 + j},{-40 - j},b" for j in range(4)]
    files = files_frame(spark, [("big.csv", ("\n".join(lines) + "\n").encode()),
                                ("text.csv", b"a,b\nx,y\n")])
    c = uploads.read_uploaded_csv(files)
    types = column_types(c)
    one = {r.path: r.anomalies for r in file_anomalies(c, types).collect()}
    many = {r.path: r.anomalies for r in file_anomalies(c, types, chunk_rows=50).collect()}
    assert one == many
    assert 4 <= one["big.csv"] < 100 and "text.csv" not in one


def test_bad_bytes_after_a_bom_are_dropped_with_the_bom(spark):
    # made-up file: a byte-order mark, then a deliberately invalid byte
    raw = b"\xef\xbb\xbfname\nab\xffc\n"
    files = files_frame(spark, [("sig.csv", raw)])
    cells = uploads.read_uploaded_csv(files).collect()
    assert [(r.column_name, r.value) for r in cells] == [("name", "abc")]
