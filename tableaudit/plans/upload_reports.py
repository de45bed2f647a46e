"""Per-file analysis, scoring and cleaning of uploaded CSV files.

Every file is parsed into long-form cells ``(path, record_no, column_no,
value)`` and typed on its own (a column is numeric when all its present
values are numbers).  All per-file checks are Spark aggregates keyed by
``(path, column_no)`` or ``path``; only the anomaly count runs a small
isolation forest per file inside ``applyInArrow``, since a forest is fitted
to one table at a time and a file is the unit of upload.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tableaudit.functions.columns import ID_PATTERNS_OUTLIERS
from tableaudit.functions.lineage import cut_lineage
from tableaudit.functions.ranks import quantiles_from_counts
from tableaudit.operators.cleaning import CleaningOptions, normalize_value, normalize_value_aggressive
from tableaudit.operators.forest import IsolationForest, average_path_length, grow_forest
from tableaudit.operators.inconsistencies import PADDED_RE, SPECIAL_RE
from tableaudit.operators.score import ScoreRules, grade, _stepped
from tableaudit.operators.types import FLOAT_RE
from tableaudit.sources.uploads import audit_parsed, cells, file_summaries, parse_uploads

# Ship this module's code to Python workers by value, so tasks run even
# where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parsed_uploads(files: DataFrame) -> DataFrame:
    """The rows of ``parse_uploads``, written once for all that is made from them.

    Thousands of uploads may lie in one row group of a Parquet file, which one task reads, so
    the uploads are dealt out over all cores before they are parsed.
    """
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, files.rdd.getNumPartitions())
    return cut_lineage(parse_uploads(files.repartition(tasks)))


def value_counts(c: DataFrame) -> DataFrame:
    """How often every present value occurs in its column: (path, column_no, column_name, value, cnt)."""
    return c.where("value IS NOT NULL").groupBy("path", "column_no", "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def column_types(c: DataFrame) -> DataFrame:
    """(path, column_no, column_name, numeric, identifier) from cells or from their value counts.

    A column is numeric when every present value is a number, and an identifier
    when its name says so or a value has leading zeros, as codes do.
    """
    return c.groupBy("path", "column_no", "column_name").agg(
        F.count("value").alias("present"),
        F.count_if(F.col("value").isNotNull() & ~F.trim(F.col("value")).rlike(FLOAT_RE)).alias("non_numeric"),
        F.count_if(F.trim(F.col("value")).rlike(r"^0\d")).alias("zero_led")).select(
        "path", "column_no", "column_name", ((F.col("present") > 0) & (F.col("non_numeric") == 0)).alias("numeric"),
        (F.lower("column_name").rlike("|".join(ID_PATTERNS_OUTLIERS)) | (F.col("zero_led") > 0)).alias("identifier"))


def number_text(x: F.Column) -> F.Column:
    """A number without exponent (unless it is tiny) and without needless zeros."""
    long_form = F.regexp_replace(F.format_string("%.6f", x), r"\.?0+$", "")
    return F.when(F.abs(x) >= 1e7, long_form).otherwise(F.regexp_replace(x.cast("string"), r"\.0$", ""))


def text_findings(c: DataFrame, types: DataFrame) -> DataFrame:
    """Per file: whitespace, case and special-character findings over its text columns."""
    text = c.join(types.where(~F.col("numeric")).select("path", "column_no"), ["path", "column_no"], "left_semi")
    per_col = text.where(F.col("value").isNotNull()).groupBy("path", "column_no").agg(
        F.count_if(F.col("value").rlike(PADDED_RE)).alias("ws"),
        F.count_if(F.col("value").rlike(SPECIAL_RE)).alias("sp"),
        F.count_distinct("value").alias("d"), F.count_distinct(F.lower("value")).alias("dl"))
    return per_col.groupBy("path").agg(
        (F.count_if(F.col("ws") > 0) + F.count_if(F.col("sp") > 0) + F.count_if(F.col("dl") < F.col("d")))
        .alias("findings"))


#: A fitted forest as one row: nodes of all trees, tree by tree, each padded to the same width.
MODEL_SCHEMA = ("path string, anomalies long, psi long, feature array<int>, threshold array<double>, left array<int>, "
                "right array<int>, size array<int>")


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length as rows of a matrix."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in lists.chunks]).reshape(len(lists), -1)


def _alike(files: Sequence[pa.Table], sample_rows: int, cells: int = 1_000_000) -> Iterator[list[pa.Table]]:
    """Files by number of columns and rows, in lists whose samples of at most ``sample_rows`` rows have about ``cells`` cells."""
    some, held = [], 0
    for file in sorted(files, key=lambda f: (len(f["xs"][0]), len(f))):
        size = min(sample_rows, 100 * len(file)) * len(file["xs"][0])
        if some and held + size > cells:
            yield some
            some, held = [], 0
        some.append(file)
        held += size
    if some:
        yield some


def _anomalies(forest: IsolationForest, x: np.ndarray, batch_rows: int = 10_000) -> int:
    return sum(int((forest.score(x[i:i + batch_rows]) > 0.5).sum()) for i in range(0, len(x), batch_rows))


def file_anomalies(c: DataFrame, types: DataFrame, trees: int = 100, seed: int = 42, sample_size: int = 256,
                   pool_factor: int = 2, chunk_rows: int = 100_000, broadcast_files: int = 100_000, group_rows: int = 20_000) -> DataFrame:
    """Per file: isolation-forest anomalies among complete rows of its numeric columns.

    Each file gets its own forest, built as for a table: a hash-sampled pool
    of about ``pool_factor x trees x psi`` rows, per-tree samples of ``psi``
    rows by a second hash.  Files are dealt into groups of about ``group_rows`` such
    rows, whose trees are grown together.  A file that is wholly in its pool is scored
    there too; larger ones are scored per (file, chunk of ``chunk_rows`` rows)
    in a ``cogroup`` with the file's forest, so no task holds a whole large file.
    """
    num = c.join(types.where("numeric AND NOT identifier").select("path", "column_no"), ["path", "column_no"], "left_semi").select(
        "path", "record_no", "column_no", F.trim(F.col("value")).cast("double").alias("x"))
    recs = num.groupBy("path", "record_no").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("column_no", "x"))), lambda s: s["x"]).alias("xs"),
        F.count_if(F.col("x").isNull()).alias("gaps"))
    rows = cut_lineage(recs.where(F.col("gaps") == 0).select("path", "record_no", "xs"))
    sizes = rows.groupBy("path").agg(F.count(F.lit(1)).alias("m"))
    files, pooled = sizes.agg(F.count(F.lit(1)), F.sum(F.least("m", F.lit(pool_factor * trees * sample_size)))).first()
    if files <= broadcast_files:
        sizes = F.broadcast(sizes)
    rows = rows.join(sizes, "path")
    pool_size = pool_factor * trees * F.least(F.lit(sample_size), F.col("m"))
    key = F.xxhash64(F.col("path"), F.col("record_no"))

    def uniform(tree):
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), tree, key), 11).cast("double") / float(2 ** 53)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("path", "ascending"), ("record_no", "ascending")])
        starts = np.flatnonzero(np.append(True, pc.not_equal(table["path"][1:], table["path"][:-1]).to_numpy()))
        files = [table.slice(a, b - a) for a, b in zip(starts, np.append(starts[1:], len(table)))]
        out = []
        for some in _alike(files, trees * sample_size):
            width = len(some[-1]["xs"][0])
            samples, depths, data = [], [], []
            for file in some:
                m = file["m"][0].as_py()
                psi = min(sample_size, m)
                pool = min(m, pool_factor * trees * psi)
                x, u = _matrix(file["xs"]), _matrix(file["us"])
                drawn = np.minimum((u < min(1.0, 8.0 * psi / pool)).sum(axis=0), psi)
                order = np.argsort(u, axis=0, kind="stable")
                wide = np.zeros((len(x), width))  # a constant column splits no node
                wide[:, :x.shape[1]] = x
                samples += [wide[order[:n, t]] for t, n in enumerate(drawn)]
                depths += [int(np.ceil(np.log2(psi))) if psi > 1 else 0] * trees
                data.append((file["path"][0].as_py(), m, psi, pool, x))
            grown = grow_forest(samples, seed, np.array(depths), len(some))
            for i, (path, m, psi, pool, x) in enumerate(data):
                feature, threshold, left, right, size = (a[i * trees:(i + 1) * trees] for a in grown)
                if m <= min(pool, chunk_rows):
                    forest = IsolationForest([], psi, feature, threshold, left, right, average_path_length(np.maximum(size, 0)))
                    out.append((path, _anomalies(forest, x), None, None, None, None, None, None))
                else:
                    out.append((path, None, psi, *(a.ravel() for a in (feature, threshold, left, right, size))))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), model_type)], schema=model_type)

    numbers = pa.list_(pa.int32())
    model_type = pa.schema([("path", pa.string()), ("anomalies", pa.int64()), ("psi", pa.int64()), ("feature", numbers),
                            ("threshold", pa.list_(pa.float64())), ("left", numbers), ("right", numbers), ("size", numbers)])
    pool = rows.where(uniform(F.lit(-1)) < F.least(F.lit(1.0), pool_size / F.col("m")))
    # The numbers that deal rows to trees are made after the shuffle and the sort, which they would swell.
    tasks = int(c.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # growing trees is slow for its few bytes
    groups = max(min(files, tasks), (pooled or 0) // group_rows, 1)
    dealt = pool.withColumn("part", F.pmod(F.xxhash64("path"), F.lit(groups))).repartition(max(tasks, groups), "part").sortWithinPartitions("part").select(
        "part", "path", "record_no", "xs", "m", F.array(*[uniform(F.lit(t)) for t in range(trees)]).alias("us"))
    fitted = cut_lineage(dealt.groupBy("part").applyInArrow(fit, MODEL_SCHEMA))

    n_chunks = F.ceil(F.col("m") / chunk_rows).cast("int")
    models = fitted.where("anomalies IS NULL").join(sizes, "path").select(
        *fitted.columns, F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk"))
    large = rows.where(F.col("m") > F.least(pool_size, F.lit(chunk_rows)))
    scored_rows = large.select("path", F.pmod(key, n_chunks).cast("int").alias("chunk"), "xs")

    def score(chunk: pa.Table, model: pa.Table) -> pa.Table:
        anomalies = 0
        if len(chunk):
            feature, threshold, left, right, size = (
                _matrix(model[k]).reshape(trees, -1) for k in ("feature", "threshold", "left", "right", "size"))
            forest = IsolationForest([], model["psi"][0].as_py(), feature, threshold, left, right, average_path_length(np.maximum(size, 0)))
            anomalies = _anomalies(forest, _matrix(chunk["xs"]))
        return pa.table({"path": pa.array([model["path"][0].as_py()], pa.string()), "anomalies": pa.array([anomalies], pa.int64())})

    per_chunk = scored_rows.groupBy("path", "chunk").cogroup(models.groupBy("path", "chunk")).applyInArrow(
        score, "path string, anomalies long")
    return fitted.where("anomalies IS NOT NULL").select("path", "anomalies").union(per_chunk).groupBy("path").agg(
        F.sum("anomalies").alias("anomalies"))


def upload_scores(parsed: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Score and grade of every uploaded file, with the four penalties and the audit numbers.

    ``parsed`` holds the rows of ``parse_uploads``, written or cached by the caller, as they are read several times.
    """
    c = cells(parsed)
    types = column_types(c)
    audit = audit_parsed(parsed)
    rows = audit.select("path", F.col("rows").alias("n"))
    col_missing = c.groupBy("path", "column_no").agg(F.count_if(F.col("value").isNull()).alias("miss")).join(
        rows, "path")
    pct = F.round(F.try_divide(F.col("miss") * 100.0, F.col("n").cast("double")), 2)
    missing_pen = col_missing.groupBy("path").agg(
        F.least(F.sum(_stepped(pct, rules.missing_steps)), F.lit(rules.missing_cap)).alias("missing_penalty"))
    findings = text_findings(c, types)
    anomalies = file_anomalies(c, types)
    j = (audit.join(missing_pen, "path", "left").join(findings, "path", "left").join(anomalies, "path", "left")
         .fillna(0, ["missing_penalty", "findings", "anomalies"]))
    parts = j.select(
        "*",
        _stepped(F.col("duplicate_percent"), rules.duplicate_steps).alias("duplicate_penalty"),
        _stepped(F.col("anomalies"), rules.outlier_steps).alias("outlier_penalty"),
        _stepped(F.col("findings"), rules.inconsistency_steps).alias("inconsistency_penalty"))
    total = (F.col("missing_penalty") + F.col("duplicate_penalty") + F.col("outlier_penalty")
             + F.col("inconsistency_penalty"))
    score = F.greatest(F.lit(0), F.lit(100) - total).cast("int")
    return parts.select("path", score.alias("score"), grade(score, rules).alias("grade"),
                        F.col("missing_penalty").cast("int"), F.col("duplicate_penalty").cast("int"),
                        F.col("outlier_penalty").cast("int"), F.col("inconsistency_penalty").cast("int"),
                        "rows", "columns", "missing_cells", "duplicate_rows", "duplicate_percent",
                        F.col("anomalies").cast("long").alias("anomalies"),
                        F.col("findings").cast("int").alias("text_findings"))


#: The column that flags copies stands last, those that flag outliers before it.
DUPLICATE_FLAG, DUPLICATE_COLUMN, OUTLIER_FLAGS = "_is_duplicate", 2_000_000_000, 1_000_000_000


def clean_cells(c: DataFrame, types: DataFrame, options: CleaningOptions = CleaningOptions(duplicate_strategy="remove")) -> DataFrame:
    """Per-file cleaning of parsed cells, by the options of the clean job.

    Missing numbers get the column's median, mean or 0, missing texts the most frequent
    value; texts are normalized; numbers outside the fences are clipped, or else flagged in
    a column of their own or removed with their record; copies of a record are kept,
    flagged or removed (``auto``: removed from one percent of the records on).

    Numbers that need no change keep their text, without the white space around
    it.  Identifiers are neither filled nor clipped.
    """

    typed = c.join(types.select("path", "column_no", "numeric", "identifier"), ["path", "column_no"])
    x = F.when(F.col("numeric"), F.trim(F.col("value")).cast("double"))
    key = F.concat_ws("\u0001", F.col("path"), F.col("column_no").cast("string"))
    vc = (typed.where(F.col("numeric")).select(key.alias("column_name"), x.alias("value"))
          .where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))
    q = quantiles_from_counts(vc, [0.25, 0.5, 0.75])
    stats = q.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("p", "value"))), lambda s: s["value"]).alias("q")).select(
        F.split("column_name", "\u0001")[0].alias("path"),
        F.split("column_name", "\u0001")[1].cast("int").alias("column_no"), "q")
    tc = typed.where(~F.col("numeric") & F.col("value").isNotNull()).groupBy("path", "column_no", "value").agg(
        F.count(F.lit(1)).alias("cnt"))
    w = W.partitionBy("path", "column_no").orderBy(F.desc("cnt"), F.asc("value"))
    modes = tc.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(
        "path", "column_no", F.col("value").alias("mode"))
    means = vc.groupBy("column_name").agg((F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean")).select(
        F.split("column_name", "\u0001")[0].alias("path"), F.split("column_name", "\u0001")[1].cast("int").alias("column_no"), "mean")
    j = typed.join(stats.join(means, ["path", "column_no"]), ["path", "column_no"], "left").join(
        modes, ["path", "column_no"], "left")
    q1, med, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    fill = {"mean": F.col("mean"), "zero": F.lit(0.0)}.get(options.missing_strategy, med)
    outside = F.coalesce(F.col("numeric") & ~F.col("identifier") & ~x.between(lo, hi), F.lit(False))
    clipped = F.when(x < lo, lo).otherwise(hi) if options.outlier_method == "clip" else None
    number = F.when(F.col("identifier"), F.trim(F.col("value"))).when(x.isNull(), number_text(fill))
    if clipped is not None:
        number = number.when(outside, number_text(clipped))
    text = F.coalesce(F.col("value"), F.col("mode"), F.lit("Unknown"))
    if options.normalize:
        text = (normalize_value_aggressive if options.aggressive_text else normalize_value)(text)
    out = j.select("path", "record_no", "column_no", "column_name", outside.alias("outside"),
                   F.when(F.col("numeric"), number.otherwise(F.trim(F.col("value")))).otherwise(text).alias("value"))
    if options.outlier_method == "remove":
        out = out.join(out.where("outside").select("path", "record_no").distinct(), ["path", "record_no"], "left_anti")
    elif options.outlier_method == "flag":
        checked = types.where("numeric AND NOT identifier").select("path", "column_no")
        flags = out.join(checked, ["path", "column_no"], "left_semi").select(
            "path", "record_no", (F.col("column_no") + OUTLIER_FLAGS).alias("column_no"),
            F.concat("column_name", F.lit("_is_outlier")).alias("column_name"), "outside",
            F.initcap(F.col("outside").cast("string")).alias("value"))
        out = out.unionByName(flags)
    out = out.drop("outside")
    if options.duplicate_strategy == "keep":
        return out
    recs = whole_records(out)
    groups = distinct_records(recs)
    firsts = groups.select("path", "record_no")
    if options.duplicate_strategy == "remove":
        return out.join(firsts, ["path", "record_no"], "left_semi")
    marked = recs.select("path", "record_no").join(firsts.withColumn("first", F.lit(True)), ["path", "record_no"], "left").select(
        "path", "record_no", F.lit(DUPLICATE_COLUMN).alias("column_no"), F.lit(DUPLICATE_FLAG).alias("column_name"),
        F.when(F.col("first"), "False").otherwise("True").alias("value"))
    if options.duplicate_strategy == "flag":
        return out.unionByName(marked)
    many = groups.groupBy("path").agg((F.sum(F.col("cnt") - 1) >= 0.01 * F.sum("cnt")).alias("many")).where("many").select("path")
    removed = out.join(many, "path", "left_semi").join(firsts, ["path", "record_no"], "left_semi")
    return removed.unionByName(out.unionByName(marked).join(many, "path", "left_anti"))


def whole_records(c: DataFrame) -> DataFrame:
    """(path, record_no, rec): the values of every record in the order of their columns."""
    return c.groupBy("path", "record_no").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("column_no", "value"))), lambda s: s["value"]).alias("rec"))


def distinct_records(recs: DataFrame) -> DataFrame:
    """Each different record of a file once: (path, rec, record_no of the first, cnt)."""
    return recs.groupBy("path", "rec").agg(F.min("record_no").alias("record_no"), F.count(F.lit(1)).alias("cnt"))


def csv_field(v) -> F.Column:
    """A field quoted when it holds a delimiter-like character, quote or line end."""
    needs = v.rlike('[",;|\t\r\n]') | v.rlike(r"^\s|\s$")
    return F.when(v.isNull(), F.lit("")).when(needs, F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'),
                                                                  F.lit('"'))).otherwise(v)


def join_with(arr, delimiter) -> F.Column:
    """Join a string array with a per-row delimiter column."""
    rest = F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))
    return F.aggregate(rest, F.element_at(arr, 1), lambda acc, x: F.concat(acc, delimiter, x))


def cleaned_csv_lines(cleaned: DataFrame, delimiters: DataFrame) -> DataFrame:
    """(path, line_no, line): header line 0, then one CSV line per kept record."""
    d = cleaned.join(delimiters.select("path", "delimiter"), "path")
    header = d.groupBy("path", "delimiter").agg(
        F.array_sort(F.collect_set(F.struct("column_no", "column_name"))).alias("h")).select(
        "path", F.lit(0).cast("long").alias("line_no"),
        join_with(F.transform("h", lambda s: csv_field(s["column_name"])), F.col("delimiter")).alias("line"))
    body = d.groupBy("path", "record_no", "delimiter").agg(
        F.array_sort(F.collect_list(F.struct("column_no", "value"))).alias("r")).select(
        "path", F.col("record_no").alias("line_no"),
        join_with(F.transform("r", lambda s: csv_field(s["value"])), F.col("delimiter")).alias("line"))
    return header.unionByName(body)


def write_cleaned_uploads(parsed: DataFrame, folder: str, options: CleaningOptions = CleaningOptions()) -> DataFrame:
    """Clean every uploaded file and write it as CSV text, one folder per file.

    A folder's part files, read in name order, give the header line and then
    the records in file order.  Returns (path, rows_before, rows_after,
    cleaned_folder).
    """
    c = cells(parsed)
    types = column_types(c)
    cleaned = cut_lineage(clean_cells(c, types, options))
    lines = cleaned_csv_lines(cleaned, file_summaries(parsed))
    file_id = F.sha2(F.col("path"), 256).substr(1, 16)
    # Range partitioning on (file, line) keeps each part file's lines in order
    # and splits a very large file over several consecutive part files.
    (lines.withColumn("file_id", file_id).repartitionByRange("file_id", "line_no")
     .sortWithinPartitions("file_id", "line_no")
     .select("file_id", "line").write.mode("overwrite").partitionBy("file_id").text(folder))
    before = audit_parsed(parsed).select("path", F.col("rows").alias("rows_before"))
    after = cleaned.groupBy("path").agg(F.count_distinct("record_no").alias("rows_after"))
    return before.join(after, "path", "left").select(
        "path", "rows_before", F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
        F.concat(F.lit(folder + "/file_id="), file_id).alias("cleaned_folder"))
