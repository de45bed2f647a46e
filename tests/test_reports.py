"""The whole reports: every section against the analyzer that makes it."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from tableaudit.operators.cleaning import CleaningOptions
from tableaudit.operators.types import apply_load_types
from tableaudit.plans import  upload_reports
from tableaudit.sources.uploads import parse_uploads


def written_files(spark, folder, bodies):
    when = dt.datetime(2026, 1, 1)
    rows = [(p, when, len(b), bytearray(b)) for p, b in bodies.items()]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, size_bytes long, content binary")
    files.write.parquet(f"{folder}/upload_files.parquet")
    return files


def made_up_file(seed, n):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        x = rng.gauss(100, 10) * (30 if k % 37 == 5 else 1)
        note = rng.choice(["Blue", "blue", " red", "green!", "a1", "a longer remark about the colour", "", f"once{k}"])
        rows.append([str(k), f"{x:.2f}", f"{2 * x + rng.random():.3f}", note, rng.choice(["Yes", "No"]), "same", ""])
    return ["id", "price", "total", "note", "member", "fixed", "nothing"], rows


def test_options_of_cleaned_uploads(spark, tmp_path):
    rows = ["10,a", "10,a", "12,b", "11,", ",b", "13,b", "900,b"]
    files = written_files(spark, tmp_path, {"f.csv": ("amount,kind\n" + "\n".join(rows)).encode()})
    parsed = parse_uploads(files)

    def cleaned(name, **options):
        out = upload_reports.write_cleaned_uploads(parsed, f"{tmp_path}/{name}", CleaningOptions(**options)).first()
        text = [r["value"] for p in sorted(map(str, (tmp_path / name).rglob("part-*"))) for r in spark.read.text(p).collect()]
        return out["rows_before"], out["rows_after"], [line.split(",") for line in text]

    before, after, lines = cleaned("flag")
    assert (before, after) == (7, 7) and lines[0] == ["amount", "kind", "_is_duplicate"]
    assert [x[2] for x in lines[1:]] == ["False", "True"] + ["False"] * 5 and lines[4][1] == "b"
    assert float(lines[7][0]) < 900 and float(lines[5][0]) == 11.5
    assert cleaned("remove", duplicate_strategy="remove")[1] == cleaned("auto", duplicate_strategy="auto")[1] == 6
    _, _, lines = cleaned("mean", duplicate_strategy="keep", missing_strategy="mean", outlier_method="none", aggressive_text=True)
    assert float(lines[5][0]) == pytest.approx(statistics.mean([10, 10, 12, 11, 13, 900])) and lines[7] == ["900", "b"]
    _, after, lines = cleaned("outliers", duplicate_strategy="keep", outlier_method="remove")
    assert after == 6 and ["900", "b"] not in lines
    _, _, lines = cleaned("flags", duplicate_strategy="keep", outlier_method="flag")
    assert lines[0] == ["amount", "kind", "amount_is_outlier"] and [x[2] for x in lines[1:]] == ["False"] * 6 + ["True"]
