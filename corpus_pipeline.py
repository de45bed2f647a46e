"""From a table of documents to packed training sequences.

``STAGES`` run in order; each reads what the one before it kept:

1. documents that break the quality rules go;
2. one document of each group of near duplicates stays;
3. passages that still occur more than once are cut out;
4. sources are mixed to their target weights;
5. the documents are tokenized and packed into sequences.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.near_duplicates import link_near_duplicates
from tableaudit.llm.packing import pack_documents
from tableaudit.llm.quality_rules import judge_documents
from tableaudit.llm.queries import mixture, vocabulary_file
from tableaudit.llm.repeated_passages import remove_repeated
from tableaudit.llm.tables import read_corpus, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return judge_documents(docs, verdict="_quality").where("_quality.kept").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group, with the smallest id (five-word shingles, similarity of 0.8 or more).

    Rows are told apart by id and text, so repeated rows and copies without an id leave one row as well.
    They are numbered, as Spark groups by buckets in far less memory with numbers than with structs.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    rows = written(docs.withColumn("_row", row).dropDuplicates(["_row"]).withColumn("_no", F.monotonically_increasing_id()),
                   "distinct-rows")
    group = link_near_duplicates(rows, "_no").select(F.col("id").alias("_no"), "component")
    first = rows.select("_no", "_row").join(group, "_no").groupBy("component").agg(F.min_by("_no", "_row").alias("_no"))
    return rows.join(first, "_no", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what repeats out of the texts; characters that are cut in part go as a whole."""
    return remove_repeated(docs, as_text=True).withColumn("text", F.col("kept_text")).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixture(docs).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, vocabulary_file(), capacity=1024, end_id=2)


STAGES = [("quality rules", keep_good_documents), ("near duplicates", keep_one_of_near_duplicates),
          ("repeated passages", cut_repeated_passages), ("source mixture", mix_to_target_weights),
          ("packed sequences", pack_into_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``, each written before the next."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
