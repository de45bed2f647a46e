"""Cleaning by a learned model, the preview of the clean job, and date columns decided on all values."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from tableaudit.operators import cleaning
from tableaudit.operators.cleaning_model import apply_cleaning, fit_cleaning
from tableaudit.plans import bookings, meters


def test_preview_counts_what_the_clean_job_does(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/bookings.parquet")
    cleaned = cleaning.clean_dataset(raw, "row_pos")
    filled = cleaning.impute_missing(raw, "row_pos")
    rows = {r["column_name"]: r for r in bookings.cleaning_preview(spark, sf001).collect()}
    assert list(rows) == [c for c in raw.columns if c != "row_pos"]
    both = filled.alias("a").join(cleaned.alias("b"), "row_pos")
    for name, r in rows.items():
        assert r["missing_after"] == cleaned.where(F.col(name).isNull()).count()
        assert r["missing_after"] == r["missing_before"] - r["filled"] + r["unreadable"]
        changed = both.where(F.col(f"a.{name}").cast("string") != F.col(f"b.{name}").cast("string")) \
            if dict(raw.dtypes)[name] == "string" else both.where(F.col(f"a.{name}") != F.col(f"b.{name}"))
        if name not in ("checkin_date", "tags", "booked_at"):
            assert changed.count() == r["normalized"] + r["clipped"], name
    assert rows["checkin_date"]["unreadable"] == cleaned.where("checkin_date_unparsed IS NOT NULL").count() > 0


def test_dates_are_decided_on_all_values(spark):
    # made-up check-in dates: no date among the first 120 rows, and days before months in the rest
    texts = ["TBD"] * 120 + [f"{d:02}/{m:02}/2025" for m in range(1, 13) for d in range(1, 28)] + [None]
    df = spark.createDataFrame(list(enumerate(texts)), "row_pos long, day string")
    cleaned = cleaning.clean_dataset(df, "row_pos")
    assert dict(cleaned.dtypes)["day"] == "timestamp_ntz"
    got = [r["day"] for r in cleaned.where("row_pos >= 120").orderBy("row_pos").collect()][:-1]
    assert [f"{t:%d/%m/%Y}" for t in got] == texts[120:-1]
    assert cleaned.where("day_unparsed = 'TBD'").count() == 121  # the last text was missing and filled


def test_a_model_cleans_rows_by_another_table(spark):
    taught = [(k, float(k % 10), k % 5, " B " if k % 3 else "a", 900 + k, "2025-01-31") for k in range(60)] + [(60,) + (None,) * 5]
    schema = "row_pos long, amount double, seats int, kind string, guest_id long, day string"
    model = fit_cleaning(spark.createDataFrame(taught, schema), ["row_pos"])
    amounts = [t[1] for t in taught[:-1]]
    q1, median, q3 = statistics.quantiles(amounts, n=4, method="inclusive")
    rows = [(1, float("nan"), None, None, None, None), (2, 99.0, -50, "x \t y ", 5, "31.12.2025"), (3, 4.0, 2, "", 7, "soon")]
    cleaned = apply_cleaning(spark.createDataFrame(rows, schema), model)
    assert dict(cleaned.dtypes)["seats"] == "double"
    got = [tuple(r)[1:5] for r in cleaned.orderBy("row_pos").collect()]
    assert got == [(median, 2.0, "B", None), (q3 + 1.5 * (q3 - q1), -2.0, "x y", 5), (4.0, 2.0, "", 7)]
    assert [str(r["day"]) for r in cleaned.orderBy("row_pos").collect()] == ["2025-01-31 00:00:00", "2025-12-31 00:00:00", "None"]


def test_exact_and_approximate_profiles_agree(spark, sf001):
    exact = {r["column_name"]: r for r in meters.column_profile_large(spark, sf001).collect()}
    for r in meters.column_profile_approx(spark, sf001).collect():
        e = exact[r["column_name"]]
        assert (r["data_type"], r["null_count"], r["null_percentage"]) == (e["data_type"], e["null_count"], e["null_percentage"])
        assert abs(r["unique_values"] - e["unique_values"]) <= 0.05 * e["unique_values"]


def test_a_text_is_tidied_once_for_all_date_formats(spark, capsys):
    df = spark.createDataFrame([(" 2025-01-02T03:04:05 ",), ("31.12.2024",), ("soon",), (None,)], "t string")
    dates = df.select(cleaning.read_date(F.col("t"), ["yyyy-MM-dd"]).alias("d"))
    assert [str(r["d"]) for r in dates.collect()] == ["2025-01-02 03:04:05", "2024-12-31 00:00:00", "None", "None"]
    dates.explain()
    assert capsys.readouterr().out.count("regexp_replace") == 2
