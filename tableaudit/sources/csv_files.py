"""Writing tables as CSV folders that read back to the same rows.

Spark's CSV writer is used with header lines in every part file, double-quote
quoting with doubled quotes, and no white-space trimming.  Nulls are written
as empty unquoted fields and empty strings as ``""``; reading back with a
null marker that never occurs keeps the two apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# A null marker that text values do not contain, so only unquoted empty
# fields read back as null and ``""`` reads back as the empty string.
READ_NULL_MARKER = "\u0000"


def cleaned_name(stem: str) -> str:
    """Output name for a cleaned table: ``<stem>_cleaned``."""
    return f"{stem}_cleaned"


def write_csv(df: DataFrame, folder: str, stem: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV under ``folder/<stem>_cleaned`` and return that path."""
    path = os.path.join(folder, cleaned_name(stem))
    (df.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_written_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``write_csv``: every column as string."""
    return (spark.read.option("header", True).option("multiLine", True).option("quote", '"')
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("nullValue", READ_NULL_MARKER)
            .option("mode", "FAILFAST").csv(path))


# Java charset names for the detected encodings.
SPARK_CHARSETS = {"utf-8": "UTF-8", "utf-8-sig": "UTF-8", "utf-16": "UTF-16", "iso-8859-1": "ISO-8859-1"}
CORRUPT = "_corrupt_record"


def _fields_outside_quotes(raw, delimiter: str):
    from pyspark.sql import functions as F

    unquoted = F.regexp_replace(raw, r'"[^"]*"', "")
    return F.size(F.split(F.regexp_replace(unquoted, r"[\r\n]+$", ""), "\\Q" + delimiter + "\\E"))


def _header(content, encoding):
    """The first record of a file as it stands in it, to tell files with other columns apart."""
    from pyspark.sql import functions as F

    # One byte reads as one character where ASCII bytes can only be ASCII characters.
    text = F.when(encoding.startswith("utf-16"), F.decode(content, "UTF-16")).otherwise(F.decode(content, "ISO-8859-1"))
    return F.regexp_extract(text, r'^(?:"[^"]*+"|[^"\r\n]++)*+', 0)


def read_csv(spark: SparkSession, path: str, sep: str | None = None, encoding: str | None = None,
             pattern: str = "*.csv") -> DataFrame:
    """Read a folder of headered CSV files of one table, every column as text.

    Each file's encoding and delimiter are detected (unless given) from its
    own bytes; files sharing a dialect and a header are read together by Spark's CSV
    reader (``multiLine`` for quoted line ends) and the groups are unioned by
    column name.  Rows with more fields than the header are dropped; shorter
    rows are padded with nulls.  Null tokens stay text (see ``infer_types``).
    """
    from pyspark.sql import functions as F

    from tableaudit.sources.uploads import encoding_of, file_dialects, read_upload_folder

    header = _header(F.col("content"), encoding_of(F.col("content")) if encoding is None else F.lit(encoding))
    dialect = file_dialects(read_upload_folder(spark, path, pattern), "path", header.alias("header"))
    if encoding is not None:
        dialect = dialect.withColumn("encoding", F.lit(encoding))
    if sep is not None:
        dialect = dialect.withColumn("delimiter", F.lit(sep))
    groups: dict[tuple[str, str, str], list[str]] = {}
    for r in dialect.select("path", "encoding", "delimiter", "header").collect():
        groups.setdefault((r["encoding"], r["delimiter"], r["header"]), []).append(r["path"])
    frames = []
    for (enc, delim, _), paths in sorted(groups.items()):
        reader = (spark.read.option("header", True).option("multiLine", True).option("sep", delim)
                  .option("encoding", SPARK_CHARSETS.get(enc, enc)).option("quote", '"').option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                  .option("nullValue", READ_NULL_MARKER).option("mode", "PERMISSIVE"))
        names = [c.lstrip("\ufeff") for c in reader.csv(paths).columns]
        schema = ", ".join(f"`{n}` string" for n in names) + f", {CORRUPT} string"
        df = reader.option("columnNameOfCorruptRecord", CORRUPT).schema(schema).csv(paths)
        fits = F.col(CORRUPT).isNull() | (_fields_outside_quotes(F.col(CORRUPT), delim) <= len(names))
        frames.append(df.where(fits).drop(CORRUPT))
    if not frames:
        return spark.createDataFrame([], "value string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
