"""One common spelling for text values that differ only in case or white space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions import columns as C
from tableaudit.operators.cleaning import normalize_value
from tableaudit.operators.profiling import string_value_counts

#: Most replacements of a column that are sent to every task; those of other columns are joined by a shuffle.
BROADCAST_CHANGES = 10_000


def spelling_changes(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """(column_name, value, standard, row_count) of all values that are not spelled as most of their variants.

    The standard is the form, without needless white space, that most rows have; ties go to
    the smallest in binary order.
    """
    counts = string_value_counts(df, exclude).withColumn("form", normalize_value(F.col("value"))).withColumn("key", F.lower("form"))
    variants = Window.partitionBy("column_name", "key")
    # Dealt out by key once, which serves both windows; each distinct value is a single row by now.
    forms = counts.repartition("column_name", "key").withColumn("n", F.sum("count").over(variants.partitionBy("column_name", "key", "form")))
    standard = F.first("form").over(variants.orderBy(F.desc("n"), "form"))
    return forms.withColumn("standard", standard).where("value != standard").select(
        "column_name", "value", "standard", F.col("count").alias("row_count"))


def apply_spellings(df: DataFrame, changes: DataFrame, order_by: str) -> DataFrame:
    """``df`` with all values replaced by their standard; ``order_by`` tells rows apart."""
    number = {r["column_name"]: r["count"] for r in changes.groupBy("column_name").count().collect()}  # at most one row per column
    names = [n for n in C.string_columns(df, [order_by]) if n in number]
    many = [n for n in names if number[n] > BROADCAST_CHANGES]
    new, out = {}, df
    if many:
        cells = C.long_form(df, many, "string", keep=[order_by]).where("value IS NOT NULL")
        found = cells.join(changes.select("column_name", "value", "standard"), ["column_name", "value"]).groupBy(order_by).agg(
            F.map_from_entries(F.collect_list(F.struct("column_name", "standard"))).alias("__new"))
        out = out.join(found, order_by, "left")
        new = {n: F.col("__new")[F.lit(n)] for n in many}
    for i, name in enumerate(n for n in names if n not in many):
        few = changes.where(F.col("column_name") == name).select(F.col("value").alias(f"__value{i}"), F.col("standard").alias(f"__new{i}"))
        out = out.join(F.broadcast(few), C.col(name) == F.col(f"__value{i}"), "left")
        new[name] = F.col(f"__new{i}")
    return out.select(*[F.coalesce(new[f.name], C.col(f.name)).alias(f.name) if f.name in new else C.col(f.name)
                        for f in df.schema.fields])
