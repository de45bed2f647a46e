"""Constant columns, date formats and number sizes at the edges of their rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tableaudit.operators import cleaning, profiling, types
from tableaudit.plans.tables import read_table


def constant_table(spark):
    """A constant that floating sums don't reproduce exactly, over uneven partitions."""
    parts = [spark.range(n).select(F.lit(7.3).alias("level"), F.lit(0.1).alias("step"), F.rand(n).alias("x"))
             for n in (3, 41, 97, 153)]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def test_constant_column_listing(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "b", None), (None, "a", None)], "one int, two string, none int")
    assert [r["column_name"] for r in profiling.constant_columns(df).collect()] == ["one"]
    assert cleaning.drop_constant_columns(df).columns == ["two", "none"]


def test_a_trailing_line_end_is_neither_a_number_nor_a_date(spark):
    df = spark.createDataFrame([("1\n", "2025-01-01\n"), ("2", "2025-01-02")], "n string, d string")
    kinds = {r["column_name"]: r["inferred_type"] for r in types.infer_types(df).collect()}
    assert kinds["n"] == "string"
    dates = [r["d"] for r in cleaning.cast_dates(df, {"d": "yyyy-MM-dd"}).collect()]
    assert dates == [None, dt.datetime(2025, 1, 2)]


def test_whole_numbers_beyond_64_bits_stay_text(spark):
    df = spark.createDataFrame([("12345678901234567890", "1"), ("1", "2")], "long_id string, n string")
    typed = types.apply_load_types(df)
    assert dict(typed.dtypes) == {"long_id": "string", "n": "bigint"}
    assert typed.first()["long_id"] == "12345678901234567890"


def test_cleaning_keeps_every_present_date(spark, sf0001):
    df = read_table(spark, sf0001, "bookings")
    cleaned = cleaning.cast_dates_safely(df, {"checkin_date": "yyyy-MM-dd"})
    lost = F.col("checkin_date").isNull() & F.col("checkin_date_unparsed").isNull()
    assert cleaned.where(lost).count() == df.where("checkin_date IS NULL").count()
    assert not cleaned.where(F.col("checkin_date_unparsed").rlike(r"^[0-3][0-9]\.[01][0-9]\.20")).count()


def test_dates_in_other_formats_are_read(spark):
    df = spark.createDataFrame([("2025-04-24",), ("04/24/2025",), ("17.06.2025",)], "d string")
    cleaned = cleaning.cast_dates_safely(df, {"d": "yyyy-MM-dd"})
    assert cleaned.columns == ["d"]
    assert [r["d"].day for r in cleaned.collect()] == [24, 24, 17]
