"""Reports without reference SQL, checked against brute-force computations in
pandas or plain Python, against each other, and against their error bounds."""

from __future__ import annotations

import csv
import io
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tableaudit.plans import bookings, contacts_io, drift, meters, uploads
from tableaudit.plans.tables import read_table
from tableaudit.sources.uploads import decode_bytes


@pytest.fixture(scope="module")
def meter_pdf(spark, sf001):
    return read_table(spark, sf001, "meter_readings").toPandas()


MEAS = ["voltage", "current_a", "power_factor", "kw", "kwh", "temp_c"]


def test_remove_outliers_matches_sequential_pandas(spark, sf001, meter_pdf):
    kept = meter_pdf.copy()
    for c in MEAS:
        q1, q3 = kept[c].quantile(0.25), kept[c].quantile(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        kept = kept[(kept[c] >= lo) & (kept[c] <= hi)]
    got = {r.row_pos for r in meters.remove_outliers(spark, sf001).select("row_pos").collect()}
    assert got == set(kept["row_pos"])


def test_approximate_profiles_stay_within_bounds(spark, sf001, meter_pdf):
    approx = {r.column_name: r for r in meters.column_profile_approx(spark, sf001).collect()}
    for c in meter_pdf.columns:
        if c == "row_pos":
            continue
        s = meter_pdf[c]
        s = s.where(~s.isna()) if s.dtype.kind == "f" else s
        exact = s.dropna().nunique()
        est = approx[c].unique_values
        assert est <= s.notna().sum()
        if exact <= 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.05 * exact
        assert approx[c].null_count == s.isna().sum()
    prof = {r.column_name: r for r in meters.numeric_profile_approx(spark, sf001).collect()}
    for c in ["meter_id", *MEAS]:
        vals = np.sort(meter_pdf[c].dropna().to_numpy())
        m = len(vals)
        for p, got in ((0.25, prof[c].q1), (0.5, prof[c].median), (0.75, prof[c].q3)):
            exact_rank = p * (m - 1) + 1
            ranks = np.flatnonzero(vals == got) + 1
            assert len(ranks) and np.min(np.abs(ranks - exact_rank)) <= 0.01 * m
    fences = {r.column_name: r for r in meters.iqr_outliers_approx(spark, sf001).collect()}
    for c in MEAS:
        f = fences[c]
        assert f.lower == f.q1 - 1.5 * (f.q3 - f.q1) and f.upper == f.q3 + 1.5 * (f.q3 - f.q1)
        s = meter_pdf[c].dropna()
        assert f.outlier_count == int(((s < f.lower) | (s > f.upper)).sum())


def _python_delimiter(raw: bytes, encoding: str) -> tuple[str, float | None]:
    text = decode_bytes(raw, encoding)
    sample = text[:2048]
    import re

    body = re.sub(r'"[^"]*"', "", sample)
    lines = re.split(r"\r\n|\n|\r", body)
    if len(text) > 2048 and len(lines) > 1:
        lines = lines[:-1]
    lines = [x for x in lines if x]
    best = None
    for i, d in enumerate([",", ";", "\t", "|"]):
        counts = pd.Series([x.count(d) for x in lines])
        if counts.empty:
            continue
        freq = counts.value_counts()
        top = freq[freq == freq.max()].index.max()
        share = freq[top] / len(lines)
        if top > 0 and (best is None or share > best[1]):
            best = (d, share)
    return best if best else (",", None)


def test_detect_delimiters_brute_force(spark, sf001):
    files = read_table(spark, sf001, "upload_files").toPandas()
    enc = {r.path: r.encoding for r in uploads.detect_encodings(spark, sf001).collect()}
    got = {r.path: (r.delimiter, r.share) for r in uploads.detect_delimiters(spark, sf001).collect()}
    for path, content in zip(files["path"], files["content"]):
        d, share = _python_delimiter(bytes(content), enc[path])
        assert got[path][0] == d
        assert (got[path][1] is None and share is None) or got[path][1] == pytest.approx(share)


def test_read_uploaded_csv_brute_force(spark, sf001):
    files = read_table(spark, sf001, "upload_files").toPandas()
    enc = {r.path: r.encoding for r in uploads.detect_encodings(spark, sf001).collect()}
    dl = {r.path: r.delimiter for r in uploads.detect_delimiters(spark, sf001).collect()}
    tokens = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
              "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
    want = set()
    for path, content in zip(files["path"], files["content"]):
        recs = [r for r in csv.reader(io.StringIO(decode_bytes(bytes(content), enc[path]), newline=""),
                                      delimiter=dl[path]) if r]
        if not recs:
            continue
        header = recs[0]
        for no, rec in enumerate(recs[1:], start=1):
            if len(rec) > len(header):
                continue
            for j, name in enumerate(header):
                v = rec[j] if j < len(rec) else None
                want.add((path, no, j + 1, name, None if v is None or v in tokens else v))
    got = {tuple(r) for r in uploads.read_uploaded_csv(spark, sf001).collect()}
    assert got == want
    manifest = {r.path: r for r in uploads.ingest_uploads(spark, sf001).collect()}
    per_file = {}
    for path, no, *_ in want:
        per_file.setdefault(path, set()).add(no)
    for path, m in manifest.items():
        assert m.rows_loaded == len(per_file.get(path, ()))


def test_write_csv_reads_back_to_the_input(spark, sf001):
    src = read_table(spark, sf001, "contacts_raw")
    want = {tuple(r) for r in src.select(*[F.col(c).cast("string") for c in src.columns]).collect()}
    back = contacts_io.write_csv(spark, sf001)
    assert back.columns == src.columns
    assert {tuple(r) for r in back.collect()} == want


def test_summaries_agree_with_their_parts(spark, sf001):
    inc = bookings.inconsistency_summary(spark, sf001).collect()[0]
    assert inc.whitespace_findings == bookings.whitespace_issues(spark, sf001).count()
    assert inc.case_findings == bookings.case_issues(spark, sf001).count()
    assert inc.special_char_findings == bookings.special_char_issues(spark, sf001).count()
    assert inc.length_findings == bookings.length_inconsistencies(spark, sf001).count()
    assert inc.issue_count == (inc.whitespace_findings + inc.case_findings + inc.special_char_findings
                               + inc.mixed_alnum_findings + inc.rare_findings)

    sev = meters.anomaly_severity(spark, sf001).collect()[0]
    flagged = meters.isolation_forest(spark, sf001).where("is_anomaly").count()
    n = read_table(spark, sf001, "meter_readings").count()
    assert sev.total_outliers == flagged and sev.outlier_percentage == round(100.0 * flagged / n, 2)

    q = bookings.quality_score(spark, sf001).collect()[0]
    pcts = [r.missing_percentage for r in bookings.missing_by_column(spark, sf001).collect()]
    missing_pen = min(30, sum(10 if p > 20 else 5 if p > 5 else 2 if p > 0 else 0 for p in pcts))
    dup = bookings.duplicate_summary(spark, sf001).collect()[0].duplicate_percent
    dup_pen = 15 if dup > 5 else 8 if dup > 1 else 3 if dup > 0 else 0
    assert (q.missing_penalty, q.duplicate_penalty) == (missing_pen, dup_pen)
    assert q.score == 100 - q.missing_penalty - q.duplicate_penalty - q.outlier_penalty - q.inconsistency_penalty

    summary = {r.column_name: r for r in drift.drift_summary(spark, sf001).collect()}
    for r in drift.wasserstein_drift(spark, sf001).collect():
        assert summary[r.column_name].severity == r.severity
    for r in drift.psi_drift(spark, sf001).collect():
        assert summary[r.column_name].severity == r.severity
    assert len({r.overall_severity for r in summary.values()}) == 1


def test_type_recommendations_follow_the_checks(spark, sf001):
    recs = {r.column_name: r.advice for r in bookings.type_recommendations(spark, sf001).collect()}
    for r in bookings.date_candidates(spark, sf001).collect():
        assert recs[r.column_name] in ("to_timestamp", "to_boolean", "lookup_table")
    for r in bookings.integer_candidates(spark, sf001).collect():
        assert recs[r.column_name] == ("to_integer_nullable" if r.has_nulls else "to_integer")
    for r in bookings.high_cardinality_strings(spark, sf001).collect():
        assert recs[r.column_name] == "lookup_table"


def test_upload_audit_stream_equals_batch(spark, sf001):
    batch = sorted(tuple(r) for r in uploads.upload_file_audit(spark, sf001).collect())
    stream = sorted(tuple(r) for r in uploads.stream_upload_audit(spark, sf001).collect())
    assert batch == stream


def test_contact_export_typing_score_and_clean_export(spark, sf001):
    from tableaudit.operators.types import infer_types

    raw = read_table(spark, sf001, "contacts_raw")
    inferred = {r.column_name: r.inferred_type for r in infer_types(raw, ["row_pos"]).collect()}
    typed = contacts_io.typed_contacts(spark, sf001)
    for name, t in inferred.items():
        assert dict(typed.dtypes)[name] == t
    score = contacts_io.contacts_quality_score(spark, sf001).collect()[0]
    assert 0 <= score.score <= 100
    out = contacts_io.contacts_clean_export(spark, sf001).collect()[0]
    assert out.rows_after == out.rows_before == raw.count()
    assert out.path.endswith("contacts_raw_cleaned")
