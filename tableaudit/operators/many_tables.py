"""Every column analyzer over many small tables at once.

The tables come as counts of their distinct values, ``(path, column_no, column_name,
value, cnt)``.  All findings are aggregates of these counts by table and column, so a
million files cost a few Spark jobs, and a value that fills a column is one row.
Thresholds are those of the analyzers of a single table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.columns import ID_PATTERNS_CORRELATIONS, ID_PATTERNS_OUTLIERS, missing_severity
from tableaudit.operators.inconsistencies import ASCII_LETTER_RE, DIGIT_RE, has_special, padded
from tableaudit.operators.outliers import outlier_advice
from tableaudit.operators.types import BOOLEAN_PAIRS, FLOAT_RE, strip_ws, value_kind

COLUMN = ["path", "column_no"]
#: What ``value_kind`` returns.
KINDS = ("integer", "float", "boolean", "date", "text")


def _spread(count: Column, total: Column, squares: Column) -> Column:
    """Sum of squared deviations from the mean, never below 0."""
    return F.greatest(F.lit(0.0), squares - total * total / count)


def _text_measures(values: DataFrame) -> DataFrame:
    """Counts and lengths of the values of every column.

    Kinds and yes/no words are numbered: sets or texts in the buffers would have Spark sort all
    values to aggregate them.
    """
    v, cnt = F.col("value"), F.col("cnt")
    read = values.select(
        *COLUMN, "cnt", F.lower(v).alias("folded"), F.length(v).cast("double").alias("length"),
        F.trim(v).rlike(FLOAT_RE).alias("is_number"), F.array_position(F.lit(list(KINDS)), value_kind(strip_ws(v))).alias("kind"),
        F.array_position(F.lit([word for pair in BOOLEAN_PAIRS for word in pair]), F.lower(v)).alias("flag"),
        padded(v).alias("is_padded"), has_special(v).alias("is_special"),
        (v.rlike(ASCII_LETTER_RE) & v.rlike(DIGIT_RE)).alias("is_mixed"))
    length = F.col("length")

    def rows(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(condition), cnt)), F.lit(0))

    n, total = F.sum("cnt"), F.sum(cnt * length)
    return read.groupBy(*COLUMN).agg(
        n.alias("present"), F.count(F.lit(1)).alias("unique_values"), F.bool_and("is_number").alias("numeric"),
        F.min("kind").alias("first_kind"), F.max("kind").alias("last_kind"),
        F.min("flag").alias("first_flag"), F.max("flag").alias("last_flag"),
        rows("is_padded").alias("padded"), rows("is_special").alias("special"),
        (F.count(F.lit(1)) - F.count_distinct("folded")).alias("case_variants"), rows("is_mixed").alias("alphanumeric"),
        F.count_if(cnt < 5).alias("rare_values"), (total / n).alias("mean_length"),
        F.sqrt(F.try_divide(_spread(n, total, F.sum(cnt * length * length)), n - 1)).alias("std_length"))


def _number_measures(values: DataFrame, numeric: DataFrame) -> DataFrame:
    """Statistics, fences and outliers of the numeric columns.

    A column's quartiles are taken in one task over its distinct values, no more than its file has.
    """
    numbers = values.join(numeric, COLUMN, "left_semi").groupBy(*COLUMN, F.trim("value").cast("double").alias("x")).agg(
        F.sum("cnt").alias("cnt"))
    x, cnt, n = F.col("x"), F.col("cnt"), F.sum("cnt")
    base = numbers.groupBy(*COLUMN).agg(
        n.alias("n"), F.min("x").alias("min"), F.max("x").alias("max"), (F.sum(x * cnt) / n).alias("mean"),
        F.percentile("x", [0.25, 0.5, 0.75], F.col("cnt")).alias("q"))
    reach = 1.5 * (F.col("q")[2] - F.col("q")[0])
    base = base.withColumns({"lower": F.when(F.col("n") >= 4, F.col("q")[0] - reach),
                             "upper": F.when(F.col("n") >= 4, F.col("q")[2] + reach)})
    both = numbers.join(base, COLUMN)
    off = x - F.col("mean")
    centred = both.withColumn("squares", F.sum(off * off * cnt).over(Window.partitionBy(*COLUMN)))
    sigma = F.when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(F.sqrt(F.col("squares") / F.col("n")))
    outside = (x < F.col("lower")) | (x > F.col("upper"))
    far = (F.col("n") >= 4) & (F.abs(F.try_divide(off, sigma)) > 3)
    return centred.groupBy(*COLUMN).agg(
        *[F.first(c).alias(c) for c in ("min", "max", "mean", "lower", "upper")], F.first("q").getItem(1).alias("median"),
        F.sqrt(F.try_divide(F.first("squares"), F.first("n") - 1)).alias("std"),
        F.coalesce(F.sum(F.when(outside, cnt)), F.lit(0)).alias("iqr_outliers"),
        F.coalesce(F.sum(F.when(far, cnt)), F.lit(0)).alias("z_outliers"))


def analyze_columns(values: DataFrame, headers: DataFrame, top: int = 5) -> DataFrame:
    """One row per column of every table: profile, types, text findings, outliers and advice.

    ``headers(path, rows, column_no, column_name)`` lists all columns, so that those without a
    value are reported too.
    """
    text = _text_measures(values)
    numbers = _number_measures(values, text.where("numeric").select(*COLUMN))
    ranked = values.withColumn("rank", F.row_number().over(Window.partitionBy(*COLUMN).orderBy(F.desc("cnt"), "value")))
    most = ranked.where(F.col("rank") <= top).groupBy(*COLUMN).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "value", F.col("cnt").alias("count")))),
                    lambda s: s.dropFields("rank")).alias("top_values"))
    j = headers.join(text, COLUMN, "left").join(numbers, COLUMN, "left").join(most, COLUMN, "left")
    j = j.fillna(0, ["present", "unique_values", "padded", "special", "case_variants", "rare_values"])

    n, present, distinct = F.col("rows"), F.col("present"), F.col("unique_values")
    is_text = F.coalesce(~F.col("numeric"), F.lit(False))
    missing = F.try_divide((n - present) * 100.0, n.cast("double"))
    # The words of a pair have an odd number and the next one.
    is_flag = (distinct == 2) & (F.col("first_flag") % 2 == 1) & (F.col("last_flag") == F.col("first_flag") + 1)
    advice = (F.when(is_text & (distinct > 0.8 * n) & (distinct > 100), "lookup_table").when(is_flag & is_text, "to_boolean")
              .when(is_text & (F.col("first_kind") < F.col("last_kind")), "standardize_values")
              .when(is_text & (F.col("first_kind") == KINDS.index("date") + 1), "to_timestamp"))
    identifier = F.lower("column_name").rlike("|".join(ID_PATTERNS_OUTLIERS))
    outliers = F.when(~identifier, F.greatest("iqr_outliers", "z_outliers"))
    findings = F.array_compact(F.array(*[F.when(is_text & c, F.lit(name)) for name, c in {
        "white_space": F.col("padded") > 0, "case": F.col("case_variants") > 0, "special_characters": F.col("special") > 0,
        "mixed_alphanumeric": (F.col("alphanumeric") > 0) & (F.col("alphanumeric") < 0.9 * present),
        "rare_values": (F.col("rare_values") > 0) & (F.col("rare_values") < 0.5 * distinct),
        "lengths": (F.col("std_length") > 0.5 * F.col("mean_length")) & (distinct > 10)}.items()]))
    return j.select(
        "path", "column_no", "column_name",
        F.when(present == 0, "empty").when(is_text, "text").otherwise("numeric").alias("kind"), "unique_values",
        (n - present).alias("missing_count"), F.round(missing, 2).alias("missing_percentage"),
        missing_severity(F.coalesce(missing, F.lit(0.0))).alias("missing_severity"),
        ((present == n) & (distinct == n) & (n > 0)).alias("candidate_key"), (distinct == 1).alias("constant"),
        F.coalesce("top_values", F.array()).alias("top_values"), advice.alias("type_advice"), findings.alias("text_findings"),
        "min", "max", "mean", "median", "std", "lower", "upper", "iqr_outliers", "z_outliers",
        F.when(outliers.isNotNull(), outlier_advice(outliers, n)).alias("outlier_advice"))


def strong_correlations(records: DataFrame, columns: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(path, column_a, column_b, correlation) of strongly correlated numeric columns within every table.

    ``records`` has the ``fields`` of every record, ``columns`` comes from ``analyze_columns``.
    """
    named_as_id = F.lower("column_name").rlike("|".join(ID_PATTERNS_CORRELATIONS))
    wanted = columns.where((F.col("kind") == "numeric") & ~named_as_id & (F.col("min") < F.col("max"))).groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("column_no", "column_name"))).alias("wanted")).where(F.size("wanted") > 1)

    def number(c: Column) -> Column:
        return F.trim(F.get("fields", c["column_no"] - 1)).cast("double")

    later = F.flatten(F.transform("wanted", lambda a: F.transform(
        F.filter("wanted", lambda b: b["column_no"] > a["column_no"]), lambda b: F.struct(
            a["column_name"].alias("column_a"), b["column_name"].alias("column_b"), a["column_no"].alias("no_a"),
            b["column_no"].alias("no_b"), number(a).alias("x"), number(b).alias("y")))))
    pairs = records.join(wanted, "path").select("path", F.inline(later)).where("x IS NOT NULL AND y IS NOT NULL")
    found = pairs.groupBy("path", "no_a", "no_b", "column_a", "column_b").agg(F.corr("x", "y").alias("r"))
    return found.where((F.abs("r") > threshold) & ~F.isnan("r")).select(
        "path", "column_a", "column_b", F.round("r", 3).alias("correlation"))
