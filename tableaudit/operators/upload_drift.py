"""Drift of every uploaded file against the previous upload of the same table.

All pairs of files are compared in one pass.  Values are counted once per file and
column; each count then serves twice, as the new side of its own file and as the old
side of the file that follows.  A column of one file is ordered in one task, as it
was when the file was parsed; the number of tasks follows the number of values, so that
a task's memory does not grow with the uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.columns import ID_PATTERNS_OUTLIERS
from tableaudit.functions.lineage import cut_lineage
from tableaudit.functions.stat_tests import ks_p_value
from tableaudit.operators.drift import psi_severity, psi_term, wasserstein_severity


def previous_uploads(summaries: DataFrame) -> DataFrame:
    """(path, previous_path, next_path) by time of upload among ``summaries(path, modified_at, header)`` of equal header."""
    order = Window.partitionBy("header").orderBy("modified_at", "path")
    return summaries.select("path", F.lag("path").over(order).alias("previous_path"),
                            F.lead("path").over(order).alias("next_path"))


def compared_columns(types: DataFrame, links: DataFrame) -> DataFrame:
    """(path, column_no, column_name, previous_path, kind) of all columns that have one kind in both files.

    Numeric columns with the name of an identifier are left out.
    """
    old = types.select(F.col("path").alias("previous_path"), "column_no", F.col("numeric").alias("old_numeric"))
    both = types.join(links.drop("next_path"), "path").join(old, ["previous_path", "column_no"])
    named_as_id = F.lower("column_name").rlike("|".join(ID_PATTERNS_OUTLIERS))
    return both.where((F.col("numeric") == F.col("old_numeric")) & ~(F.col("numeric") & named_as_id)).select(
        "path", "column_no", "column_name", "previous_path",
        F.when(F.col("numeric"), "numeric").otherwise("categorical").alias("kind"))


def upload_drift(values: DataFrame, types: DataFrame, summaries: DataFrame, min_values: int = 10, alpha: float = 0.05,
                 high_share: float = 0.3, task_values: int = 1_000_000) -> DataFrame:
    """One row per file and compared column: its drift, severity, and the severity of the whole file.

    ``values`` counts the present values of all files (path, column_no, value, cnt), ``types``
    tells numeric columns (path, column_no, column_name, numeric), and ``summaries`` lists
    the files that have records.  A task compares about ``task_values`` counts.
    """
    links = cut_lineage(previous_uploads(summaries))
    # A number for every file and column keeps the many rows below short.
    columns = cut_lineage(compared_columns(types, links).withColumn("row", F.monotonically_increasing_id()).withColumn(
        "pair", F.min("row").over(Window.partitionBy("path", "column_no"))).drop("row"))
    sides = F.array(F.struct("path", F.col("cnt").alias("new"), F.lit(0).cast("long").alias("old")),
                    F.struct(F.col("next_path").alias("path"), F.lit(0).cast("long").alias("new"), F.col("cnt").alias("old")))
    is_number = F.col("kind") == "numeric"
    tasks = max(values.sparkSession.sparkContext.defaultParallelism, 2 * values.count() // task_values)
    dealt = values.join(links, "path").select("column_no", "value", F.inline(sides)).join(
        columns.select("path", "column_no", "pair", "kind"), ["path", "column_no"]).select(
        "pair", F.when(is_number, F.trim("value").cast("double")).alias("number"), F.when(~is_number, F.col("value")).alias("text"),
        "old", "new").repartition(tasks, "pair")
    counts = dealt.groupBy("pair", "number", "text").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).drop("text")

    along = Window.partitionBy("pair").orderBy("number", "old", "new")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = counts.select(
        "*", *[F.sum(s).over(whole).alias(f"all_{s}") for s in ("old", "new")],
        *[F.sum(s).over(along.rowsBetween(Window.unboundedPreceding, 0)).alias(f"upto_{s}") for s in ("old", "new")],
        (F.lead("number").over(along) - F.col("number")).alias("width")).where("all_old > 0 AND all_new > 0")
    gap = F.abs(F.col("upto_old") / F.col("all_old") - F.col("upto_new") / F.col("all_new"))
    old_number = F.when(F.col("old") > 0, F.col("number"))
    measures = shares.groupBy("pair").agg(
        F.max(gap).alias("ks"), F.sum(gap * F.coalesce("width", F.lit(0.0))).alias("distance"),
        (F.max(old_number) - F.min(old_number)).alias("range"), F.first("all_old").alias("n_old"),
        F.first("all_new").alias("n_new"),
        F.sum(psi_term(F.col("old") / F.col("all_old"), F.col("new") / F.col("all_new"))).alias("psi"))

    distance = F.when(F.col("range") == 0, F.lit(0.0)).otherwise(F.col("distance") / F.col("range"))
    drift = F.when(is_number, distance).otherwise(F.col("psi"))
    enough = ~is_number | (F.least("n_old", "n_new") >= min_values)
    graded = columns.join(measures, "pair", "left").select(
        "path", "column_no", "previous_path", "column_name", "kind", drift.alias("drift"),
        F.coalesce(enough, F.lit(False)).alias("enough"),
        F.when(is_number, wasserstein_severity(drift)).otherwise(psi_severity(drift)).alias("severity"),
        F.when(is_number, ks_p_value(F.col("ks"), F.col("n_old"), F.col("n_new")) < alpha).alias("distribution_changed"))
    of_file = Window.partitionBy("path")
    highs = F.count_if(is_number & F.col("enough") & (F.col("severity") == "High")).over(of_file)
    overall = (F.when(highs > high_share * F.count_if(is_number).over(of_file), "High").when(highs > 0, "Medium")
               .otherwise("Low"))
    return graded.withColumn("overall_severity", overall).where("enough AND drift IS NOT NULL").drop("enough")
