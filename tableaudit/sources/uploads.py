"""Uploaded CSV files: encoding and delimiter detection, parsing, auditing.

Input is a frame of files with ``path`` and ``content`` (raw bytes), as read
from a table of uploads or from a folder with ``read_upload_folder``
(Spark's ``binaryFile`` source).  Every file is handled on its own, so the
work spreads over files:

* encodings are decided in Spark from the first 10,000 bytes;
* delimiters are decided in Spark from the first 2,048 decoded characters,
  both as per-file expressions (no shuffle, no join back to the contents);
* records are split by Python's standard ``csv`` module inside
  ``mapInArrow``, one file at a time, because every file has its own
  dialect and CSV quoting is a per-file state machine;
* per-file audits (rows, missing cells, duplicate records) are Spark
  aggregates over the parsed records.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions.columns import NULL_TOKENS

# Ship this module's code to Python workers by value, so tasks run even
# where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENCODING_SAMPLE = 10_000
DELIMITER_SAMPLE = 2_048
# Candidate delimiters in order of preference.
DELIMITERS = (",", ";", "\t", "|")

PARSED_SCHEMA = ("kind string, path string, modified_at timestamp_ntz, record_no long, header array<string>, "
                 "fields array<string>, raw string, encoding string, delimiter string, loaded long, skipped long, padded long")
_ARROW_SCHEMA = pa.schema([
    ("kind", pa.string()), ("path", pa.string()), ("modified_at", pa.timestamp("us")), ("record_no", pa.int64()),
    ("header", pa.list_(pa.string())), ("fields", pa.list_(pa.string())), ("raw", pa.string()), ("encoding", pa.string()),
    ("delimiter", pa.string()), ("loaded", pa.int64()), ("skipped", pa.int64()), ("padded", pa.int64())])


def read_upload_folder(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Files of a folder (recursively) as (path, modified_at, size_bytes, content)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        F.col("length").alias("size_bytes"), "content")


def _valid_utf8(b) -> F.Column:
    return F.is_valid_utf8(b.cast("string"))


def encoding_of(content: F.Column) -> F.Column:
    """utf-8-sig, utf-16, utf-8 or iso-8859-1 from the first 10,000 bytes.

    A multi-byte character cut off at the end of the sample still counts as
    valid UTF-8: the sample is also tried with its last character completed
    by one to three continuation bytes.
    """
    sample = F.substring(content, 1, ENCODING_SAMPLE)
    head = F.hex(F.substring(content, 1, 3))
    cut = F.lit(False)
    for filler in ("80", "BF"):
        for j in (1, 2, 3):
            cut = cut | _valid_utf8(F.concat(sample, F.unhex(F.lit(filler * j))))
    cut = cut & (F.length(content) > ENCODING_SAMPLE)
    return (F.when(head.startswith("EFBBBF"), "utf-8-sig")
            .when(head.startswith("FFFE") | head.startswith("FEFF"), "utf-16")
            .when(_valid_utf8(sample) | cut, "utf-8").otherwise("iso-8859-1"))


def detect_encodings(files: DataFrame) -> DataFrame:
    """One row per file: (path, encoding, sample_bytes)."""
    return files.select("path", encoding_of(F.col("content")).alias("encoding"),
                        F.least(F.length("content"), F.lit(ENCODING_SAMPLE)).cast("long").alias("sample_bytes"))


def decode_bytes(raw: bytes, encoding: str) -> str:
    """Decode with the detected encoding; on failure, UTF-8 dropping bad bytes
    (and a leading byte-order mark)."""
    try:
        return raw.decode(encoding)
    except (UnicodeDecodeError, LookupError):
        return raw.decode("utf-8-sig", errors="ignore")


def decoded_prefix(raw: bytes, encoding: str, chars: int) -> str:
    """The first ``chars`` + 1 decoded characters (the extra one tells whether
    the file is longer than the sample)."""
    return decode_bytes(raw, encoding)[: chars + 1]


@F.pandas_udf(T.StringType())
def decoded_sample(content: pd.Series, encoding: pd.Series) -> pd.Series:
    return pd.Series([decoded_prefix(bytes(c), e, DELIMITER_SAMPLE) for c, e in zip(content, encoding)])


def sample_bytes(content: F.Column, encoding: F.Column) -> F.Column:
    """The bytes that hold a file's first ``DELIMITER_SAMPLE`` + 1 characters.

    UTF-16 files go as a whole, since a bad byte anywhere changes how they are decoded.
    """
    return F.when(encoding == "utf-16", content).otherwise(F.substring(content, 1, 4 * (DELIMITER_SAMPLE + 2)))


def file_dialects(files: DataFrame, *columns: F.Column | str) -> DataFrame:
    """``columns`` of every file with its ``encoding``, ``delimiter`` and the delimiter's ``share``; no shuffle."""
    encoded = files.select(*columns, F.col("content").alias("__bytes"), encoding_of(F.col("content")).alias("encoding"))
    sample = decoded_sample(sample_bytes(F.col("__bytes"), F.col("encoding")), F.col("encoding"))
    return with_delimiter(encoded.withColumn("__sample", sample).drop("__bytes"), "__sample")


def _sample_lines(text: F.Column) -> F.Column:
    """Non-empty lines of the first 2,048 characters with quoted spans removed;
    the last, cut line is dropped when the text is longer than the sample."""
    sample = F.substring(text, 1, DELIMITER_SAMPLE)
    longer = F.length(text) > DELIMITER_SAMPLE
    lines = F.split(F.regexp_replace(sample, r'"[^"]*"', ""), r"\r\n|\n|\r")
    lines = F.when(longer & (F.size(lines) > 1), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return F.filter(lines, lambda x: F.length(x) > 0)


def with_delimiter(df: DataFrame, text: str) -> DataFrame:
    """Add ``delimiter`` and ``share`` computed from the decoded text column.

    For each candidate, the most frequent per-line count (ties: the larger
    count) and the share of lines having it; the candidate with a non-zero
    modal count and the highest share wins, earlier candidates on ties.
    Without any, the delimiter is ``,`` with a null share.  Each step is its
    own projection so the sample lines are split once per file.
    """

    def count_of(d: str):
        return lambda x: F.size(F.split(x, re.escape(d))) - 1

    def frequency_in(counts: F.Column):
        return lambda c: F.struct(F.size(F.filter(counts, lambda x: x == c)).alias("f"), c.alias("c"))

    keep = [c for c in df.columns if c != text]
    step = df.select(*keep, _sample_lines(F.col(text)).alias("__lines"))
    step = step.select(*keep, "__lines", *[F.transform("__lines", count_of(d)).alias(f"__c{i}")
                                           for i, d in enumerate(DELIMITERS)])
    n = F.size("__lines")
    options = []
    for i, d in enumerate(DELIMITERS):
        counts = F.col(f"__c{i}")
        modal = F.array_max(F.transform(F.array_distinct(counts), frequency_in(counts)))
        options.append(F.when(modal["c"] > 0, F.struct(
            (modal["f"] / n).alias("share"), F.lit(-i).alias("rank"), F.lit(d).alias("delimiter"))))
    step = step.select(*keep, F.array_max(F.filter(F.array(*options), lambda o: o.isNotNull())).alias("__best"))
    return step.select(*keep, F.coalesce(F.col("__best.delimiter"), F.lit(",")).alias("delimiter"),
                       F.col("__best.share").cast("double").alias("share"))


def detect_delimiters(files: DataFrame) -> DataFrame:
    """One row per file: the delimiter whose per-line count is steadiest, with its share.

    A projection over the files: each file's decoded sample is examined on
    its own, so there is no shuffle.
    """
    return file_dialects(files, "path").drop("encoding")


def _parse_file(raw: bytes, encoding: str, delimiter: str, tokens: frozenset) -> Iterator[tuple]:
    """(kind, record_no, header, fields, raw text, loaded, skipped, padded) of one file, its summary last."""
    text = decode_bytes(raw, encoding)
    lines = io.StringIO(text, newline="").readlines()
    reader = csv.reader(iter(lines), delimiter=delimiter, quotechar='"', doublequote=True, strict=False)
    header = None
    record_no = loaded = skipped = padded = 0
    start = 0
    for fields in reader:
        begin, start = start, reader.line_num
        if not fields:
            continue
        if header is None:
            header = fields
            continue
        record_no += 1
        if len(fields) > len(header):
            skipped += 1
            yield "skipped", record_no, header, fields, "".join(lines[begin:start]), None, None, None
            continue
        loaded += 1
        padded += len(fields) < len(header)
        values = [None if v in tokens else v for v in fields]
        yield "record", record_no, header, values + [None] * (len(header) - len(fields)), None, None, None, None
    yield "file", None, header or [], None, None, loaded, skipped, padded


def parse_uploads(files: DataFrame, tokens: Sequence[str] = NULL_TOKENS, batch_fields: int = 50_000) -> DataFrame:
    """Parse every file with its own encoding and delimiter into tagged rows, all with the file's ``header``.

    ``kind`` is ``record`` (record_no and fields, one for each header column),
    ``skipped`` (record_no, fields and raw text) for records with more fields
    than the header, or ``file``, one summary per file: encoding, delimiter and
    the numbers of records loaded, skipped and padded.  Output leaves each task
    in batches of about ``batch_fields`` fields, whatever the file size.
    """
    modified = F.col("modified_at").cast("timestamp_ntz") if "modified_at" in files.columns else F.lit(None).cast("timestamp_ntz")
    work = file_dialects(files, "path", modified.alias("modified_at"), "content").select(
        "path", "modified_at", "content", "encoding", "delimiter")
    toks = frozenset(tokens)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW_SCHEMA, strict=True)], schema=_ARROW_SCHEMA)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        buf: list[tuple] = []
        held = 0
        for batch in batches:
            for path, modified_at, content, encoding, delim in zip(*batch.columns, strict=True):
                path, modified_at, encoding, delim = (x.as_py() for x in (path, modified_at, encoding, delim))
                for kind, no, header, fields, raw, *counts in _parse_file(content.as_py(), encoding, delim, toks):
                    buf.append((kind, path, modified_at, no, header, fields, raw, encoding, delim, *counts))
                    held += len(header) + 1
                    if held >= batch_fields:
                        yield batch_of(buf)
                        buf, held = [], 0
        if buf:
            yield batch_of(buf)

    return work.mapInArrow(parse, PARSED_SCHEMA)


def records(parsed: DataFrame) -> DataFrame:
    """Kept records: (path, modified_at, record_no, header, fields)."""
    return parsed.where("kind = 'record'").select("path", "modified_at", "record_no", "header", "fields")


def cells(parsed: DataFrame) -> DataFrame:
    return records(parsed).select("path", "record_no", "header", F.posexplode("fields").alias("at", "value")).select(
        "path", "record_no", (F.col("at") + 1).alias("column_no"), F.get("header", F.col("at")).alias("column_name"), "value")


def file_summaries(parsed: DataFrame) -> DataFrame:
    return parsed.where("kind = 'file'").select(
        "path", "encoding", "delimiter", F.size("header").alias("columns"), F.col("loaded").alias("rows_loaded"),
        F.col("skipped").alias("rows_skipped"), F.col("padded").alias("rows_padded"))


def skipped_records(parsed: DataFrame) -> DataFrame:
    return parsed.where("kind = 'skipped'").select(
        "path", "record_no", F.size("fields").alias("field_count"), F.col("raw").alias("raw_text"))


def read_uploaded_csv(files: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Cells of every kept record: (path, record_no, column_no, column_name, value)."""
    return cells(parse_uploads(files, tokens))


def audit_parsed(parsed: DataFrame) -> DataFrame:
    """Per file: rows, columns, missing cells and duplicate records from parsed rows, which are read once."""
    is_record = F.col("kind") == "record"
    groups = parsed.where("kind != 'skipped'").groupBy("path", "kind", "fields").agg(
        F.when(is_record, F.count(F.lit(1))).alias("cnt"), F.max(F.size("header")).alias("columns"))
    nulls = F.size(F.filter("fields", lambda v: v.isNull()))
    per_file = groups.groupBy("path").agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("rows"), F.max("columns").alias("columns"),
        F.coalesce(F.sum(F.col("cnt") * nulls), F.lit(0)).alias("missing_cells"),
        F.coalesce(F.sum(F.col("cnt") - 1), F.lit(0)).alias("duplicate_rows"))
    total = (F.col("rows") * F.col("columns")).cast("double")
    return per_file.select(
        "path", "rows", "columns", "missing_cells",
        F.round(F.try_divide(F.col("missing_cells") * 100.0, total), 2).alias("missing_percentage"), "duplicate_rows",
        F.coalesce(F.round(F.try_divide(F.col("duplicate_rows") * 100.0, F.col("rows").cast("double")), 2),
                   F.lit(0.0)).alias("duplicate_percent"))


def upload_file_audit(files: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """One audit row per file: size of the parsed table, missing cells, duplicate records."""
    return audit_parsed(parse_uploads(files, tokens))
