"""Type checks: mixed kinds of values, date, integer and boolean candidates,
high-cardinality text, per-column advice, and CSV-style load-type inference.

Everything is a regex or cast test evaluated inside one aggregate per check;
the only ordered step (the first 100 values of a column for date detection)
is a ``row_number`` limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tableaudit.functions import columns as C
from tableaudit.functions.stats import rows_of
from tableaudit.operators.profiling import high_cardinality_strings

# \z, not $: the latter also matches before a final line end.
INTEGER_RE = r"^[+-]?[0-9]+\z"
FLOAT_RE = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?\z"
BOOLEAN_RE = r"(?i)^(true|false)\z"
DATE_VALUE_RE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}-[0-9]{2}-[0-9]{4}"
                 r"|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\z")

# Substrings that make a value look like a date (unanchored, any decimal digit).
DATE_LIKE_PATTERNS = (r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}", r"\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4}",
                      r"\p{Nd}{2}-\p{Nd}{2}-\p{Nd}{4}", r"\p{Nd}{4}/\p{Nd}{2}/\p{Nd}{2}")

# Accepted date formats, in order of preference, each with an optional time.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "MM-dd-yyyy", "dd-MM-yyyy", "yyyy/MM/dd")

# Two-value spellings of a yes/no flag (lower-cased).
BOOLEAN_PAIRS = (("yes", "no"), ("true", "false"), ("y", "n"), ("1", "0"), ("t", "f"))

# Exact spellings a CSV loader reads as booleans.
BOOLEAN_WORDS = ("True", "False", "true", "false", "TRUE", "FALSE")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"^{C.WS_CLASS}+|{C.WS_CLASS}+$", "")


def value_kind(v: Column) -> Column:
    """integer, float, boolean, date or text, first match wins."""
    return (F.when(v.rlike(INTEGER_RE), "integer").when(v.rlike(FLOAT_RE), "float")
            .when(v.rlike(BOOLEAN_RE), "boolean").when(v.rlike(DATE_VALUE_RE), "date").otherwise("text"))


def mixed_types(df: DataFrame, exclude: Sequence[str] = (), tokens: Sequence[str] = C.NULL_TOKENS) -> DataFrame:
    """Per string column holding 2+ kinds of values: one row per kind with its count."""
    names = C.string_columns(df, exclude)
    long = C.long_form(df, names, "string").select("column_name", strip_ws(F.col("value")).alias("v"))
    long = long.where(F.col("v").isNotNull())
    if tokens:
        long = long.where(~F.col("v").isin(list(tokens)))
    kinds = long.groupBy("column_name", value_kind(F.col("v")).alias("kind")).agg(
        F.count(F.lit(1)).alias("value_count"))
    w = W.partitionBy("column_name")
    return (kinds.withColumn("kinds", F.count(F.lit(1)).over(w)).where(F.col("kinds") >= 2)
            .select("column_name", "kind", F.col("value_count").cast("long")))


def _format_fields(fmt: str) -> tuple[str, dict[str, int]]:
    """Anchored regex for ``fmt`` with an optional ' HH:mm:ss', and the group of each field."""
    regex, groups, i = "^", {}, 0
    while i < len(fmt):
        for token, width in (("yyyy", 4), ("MM", 2), ("dd", 2)):
            if fmt.startswith(token, i):
                regex += f"([0-9]{{{width}}})"
                groups[token] = len(groups) + 1
                i += len(token)
                break
        else:
            regex += "\\" + fmt[i]
            i += 1
    base = len(groups)
    groups.update({"HH": base + 1, "mm": base + 2, "ss": base + 3})
    return regex + "(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\\z", groups


def parse_with(v: Column, fmt: str) -> Column:
    """``v`` read as a wall-clock timestamp in ``fmt`` (optional time), or null.

    Fields are taken with a regex and assembled by ``try_make_timestamp_ntz``,
    so an impossible calendar date or time gives null and the result does not
    depend on the session time zone.
    """
    regex, g = _format_fields(fmt)

    def field(name: str, default: int | None = None) -> Column:
        raw = F.regexp_extract(v, regex, g[name])
        if default is not None:
            raw = F.when(raw == "", F.lit(str(default))).otherwise(raw)
        return raw.try_cast("int")

    sec = field("ss", 0)
    ts = F.try_make_timestamp_ntz(field("yyyy"), field("MM"), field("dd"), field("HH", 0), field("mm", 0), sec)
    return F.when(v.rlike(regex) & (sec < 60), ts)


def parses_as(v: Column, fmt: str) -> Column:
    """True when ``v`` is a valid calendar date (optionally with time) in ``fmt``."""
    return F.coalesce(parse_with(v, fmt).isNotNull(), F.lit(False))


def date_candidates(df: DataFrame, order_by: str, exclude: Sequence[str] = (), sample: int = 100) -> DataFrame:
    """String columns whose first ``sample`` non-null values look like and parse as dates."""
    names = C.string_columns(df, [*exclude, order_by])
    long = C.long_form(df, names, "string", keep=[order_by]).where(F.col("value").isNotNull())
    w = W.partitionBy("column_name").orderBy(C.col(order_by))
    head = long.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= sample)
    v = F.col("value")
    like = sum((F.when(v.rlike(p), 1).otherwise(0) for p in DATE_LIKE_PATTERNS), F.lit(0))
    agg = head.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("int").alias("sample_size"), F.sum(like).cast("int").alias("date_like_count"),
        *[F.bool_and(parses_as(v, fmt)).alias(f"f{i}") for i, fmt in enumerate(DATE_FORMATS)])
    fmt = F.coalesce(*[F.when(F.col(f"f{i}"), F.lit(f)) for i, f in enumerate(DATE_FORMATS)])
    return (agg.select("column_name", "sample_size", "date_like_count", fmt.alias("format"))
            .where((F.col("date_like_count") > 0.5 * F.col("sample_size")) & F.col("format").isNotNull()))


def integer_candidates(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Floating columns with values whose non-null values are all whole."""
    names = [f.name for f in C.analyzed_fields(df, exclude) if C.is_floating(f.dataType)]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, has_nulls boolean")
    aggs = []
    for i, n in enumerate(names):
        v = C.as_double(df, n)
        aggs += [F.count(v).alias(f"nn__{i}"), F.count_if(v.isNotNull() & ~((v % 1) == 0)).alias(f"frac__{i}"),
                 F.count_if(v.isNull()).alias(f"miss__{i}")]
    stats = df.agg(*aggs)
    structs = [F.struct(F.lit(n).alias("column_name"), (F.col(f"miss__{i}") > 0).alias("has_nulls"),
                        ((F.col(f"nn__{i}") > 0) & (F.col(f"frac__{i}") == 0)).alias("ok"))
               for i, n in enumerate(names)]
    return rows_of(stats, structs, "column_name string, has_nulls boolean, ok boolean").where("ok").select(
        "column_name", "has_nulls")


def boolean_candidates(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """String columns with exactly two stored values spelling a yes/no pair.

    Two cheap aggregates instead of exact distinct counts: the first finds
    each column's smallest and largest value, and only columns whose pair
    spells a flag are checked for a third value in the second.
    """
    names = C.string_columns(df, exclude)
    schema = "column_name string, values array<string>"
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    row = df.agg(*[F.min(C.col(n)).alias(f"lo{i}") for i, n in enumerate(names)],
                 *[F.max(C.col(n)).alias(f"hi{i}") for i, n in enumerate(names)]).collect()[0]
    pairs = {frozenset(p) for p in BOOLEAN_PAIRS}
    cands = [(i, n) for i, n in enumerate(names) if row[f"lo{i}"] is not None and row[f"lo{i}"] != row[f"hi{i}"]
             and frozenset((row[f"lo{i}"].lower(), row[f"hi{i}"].lower())) in pairs
             and row[f"lo{i}"].lower() != row[f"hi{i}"].lower()]
    if not cands:
        return df.sparkSession.createDataFrame([], schema)
    other = df.agg(*[F.count_if(~C.col(n).isin(row[f"lo{i}"], row[f"hi{i}"])).alias(f"x{i}") for i, n in cands])
    structs = [F.struct(F.lit(n).alias("column_name"),
                        F.array(F.lit(row[f"lo{i}"]), F.lit(row[f"hi{i}"])).alias("values"),
                        (F.col(f"x{i}") == 0).alias("ok")) for i, n in cands]
    return rows_of(other, structs, schema + ", ok boolean").where("ok").select("column_name", "values")


def type_recommendations(df: DataFrame, order_by: str, exclude: Sequence[str] = ()) -> DataFrame:
    """One advice per column; later checks override earlier ones.

    Order: mixed kinds, date, integer, boolean, high cardinality.
    """
    ex = [*exclude, order_by]
    spark = df.sparkSession
    mixed = mixed_types(df, ex, tokens=()).select("column_name").distinct().select(
        "column_name", F.lit(1).alias("prio"), F.lit("standardize_values").alias("advice"))
    dates = date_candidates(df, order_by, exclude).select(
        "column_name", F.lit(2).alias("prio"), F.lit("to_timestamp").alias("advice"))
    ints = integer_candidates(df, ex).select(
        "column_name", F.lit(3).alias("prio"),
        F.when(F.col("has_nulls"), "to_integer_nullable").otherwise("to_integer").alias("advice"))
    bools = boolean_candidates(df, ex).select("column_name", F.lit(4).alias("prio"), F.lit("to_boolean").alias("advice"))
    high = high_cardinality_strings(df, ex).select("column_name", F.lit(5).alias("prio"),
                                                   F.lit("lookup_table").alias("advice"))
    types = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in C.analyzed_fields(df, ex)],
                                  "column_name string, data_type string")
    best = mixed.unionByName(dates).unionByName(ints).unionByName(bools).unionByName(high).groupBy(
        "column_name").agg(F.max_by("advice", "prio").alias("advice"))
    return best.join(F.broadcast(types), "column_name").select("column_name", "data_type", "advice")


def infer_types(df: DataFrame, exclude: Sequence[str] = (), tokens: Sequence[str] = C.NULL_TOKENS) -> DataFrame:
    """Load type a CSV reader would give each text column: bigint, double, boolean or string."""
    names = C.string_columns(df, exclude)
    toks = list(tokens)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, n in enumerate(names):
        v = C.col(n)
        present = v.isNotNull() & ~v.isin(toks)
        aggs += [F.count_if(~present).alias(f"miss__{i}"), F.count_if(present).alias(f"pres__{i}"),
                 F.count_if(present & ~v.rlike(INTEGER_RE)).alias(f"nonint__{i}"),
                 F.count_if(present & ~v.rlike(FLOAT_RE)).alias(f"nonnum__{i}"),
                 F.count_if(present & ~v.isin(list(BOOLEAN_WORDS))).alias(f"nonbool__{i}")]
    stats = df.agg(*aggs)
    structs = []
    for i, n in enumerate(names):
        t = (F.when(F.col(f"pres__{i}") == 0, "double").when(F.col(f"nonint__{i}") == 0, "bigint")
             .when(F.col(f"nonnum__{i}") == 0, "double").when(F.col(f"nonbool__{i}") == 0, "boolean")
             .otherwise("string"))
        structs.append(F.struct(F.lit(n).alias("column_name"), t.alias("inferred_type"),
                                F.col(f"miss__{i}").cast("long").alias("missing_count")))
    return rows_of(stats, structs, "column_name string, inferred_type string, missing_count bigint")


def apply_load_types(df: DataFrame, exclude: Sequence[str] = (), tokens: Sequence[str] = C.NULL_TOKENS) -> DataFrame:
    """Type a raw text table as a CSV loader would: null tokens become null and
    each text column is cast to its inferred bigint, double or boolean type."""
    inferred = {r["column_name"]: r["inferred_type"] for r in infer_types(df, exclude, tokens).collect()}
    toks = list(tokens)
    whole = [n for n, t in inferred.items() if t == "bigint"]
    if whole:  # whole numbers beyond 64 bits stay text
        too_long = df.agg(*[F.count_if(~C.col(n).isin(toks) & C.col(n).try_cast("bigint").isNull()).alias(f"n{i}")
                            for i, n in enumerate(whole)]).first()
        inferred |= {n: "string" for n, count in zip(whole, too_long) if count}
    out = []
    for f in df.schema.fields:
        t = inferred.get(f.name)
        if t is None:
            out.append(C.col(f.name))
            continue
        v = F.when(~C.col(f.name).isin(toks), C.col(f.name))
        if t == "boolean":
            v = F.lower(v) == "true"
        elif t != "string":
            v = v.cast(t)
        out.append(v.alias(f.name))
    return df.select(*out)
