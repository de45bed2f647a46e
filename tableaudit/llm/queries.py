"""Corpus jobs over a data folder: each reads its whole table and returns one row per page, document or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.license_notices import NOTICES, PHRASES, find_notices
from tableaudit.llm.main_text import page_texts
from tableaudit.llm.mixing import mix_sources, word_count
from tableaudit.llm.near_duplicates import link_near_duplicates
from tableaudit.llm.packing import pack_documents
from tableaudit.llm.quality_classifier import THRESHOLD_SCORE, fit_quality, quality_score
from tableaudit.llm.quality_rules import judge_documents
from tableaudit.llm.ranked_search import rank_documents
from tableaudit.llm.repeated_passages import remove_repeated
from tableaudit.llm.repeated_paragraphs import repeated_paragraphs as find_repeated_paragraphs
from tableaudit.llm.source_divergence import source_divergence
from tableaudit.llm.tables import read_corpus
from tableaudit.llm.url_rules import Rule, judge_urls

#: Which parts of the web are taken: com, but English pages of example.com only from its www host.
URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]

#: Sources of the reference domain; all others are web sources.
REFERENCE_SOURCES = [f"src{i}" for i in range(10, 20)]
#: Target weights by domain, then language; sources of a language share equally.
MIXTURE = {"web": (0.6, {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.1, "*": 0.05}),
           "reference": (0.4, {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.1, "*": 0.05})}


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text, with its length."""
    return page_texts(read_corpus(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 200-byte passages that occur again anywhere."""
    kept = remove_repeated(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
                       "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paragraphs that repeat a passage of another document, and where that passage is kept."""
    return find_repeated_paragraphs(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "paragraph", "kept_doc_id", "kept_paragraph")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs, and the one document of each that is kept."""
    groups = link_near_duplicates(read_corpus(spark, data_dir, "documents"), width=2, percent=80)
    return groups.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                         F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of 1,024 tokens: where each piece of a document lies."""
    return pack_documents(read_corpus(spark, data_dir, "documents"), vocabulary_file(), capacity=1024, end_id=2).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def mixture(docs: DataFrame) -> DataFrame:
    domain = F.when(F.col("source").isin(REFERENCE_SOURCES), "reference").otherwise("web")
    return mix_sources(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, MIXTURE)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mixture with the target weights, once for every time a document is read."""
    docs = read_corpus(spark, data_dir, "documents")
    return mixture(docs).select("doc_id", "lang", "source", "epoch", word_count(F.col("text")).alias("n_tokens"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_quality(docs, read_corpus(spark, data_dir, "labels").where(~held_out))
    scores = docs.select("doc_id", held_out.alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD_SCORE).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, repeats and language distances of every document, and whether it passes the quality rules."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge_documents(docs, verdict="quality").select("doc_id", "quality.*")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or quotes, where it names them, and how much of a notice it holds."""
    templates = [*PHRASES, *NOTICES]
    labels = F.lit([t.label for t in templates])
    found = find_notices(read_corpus(spark, data_dir, "documents"), templates).withColumn(
        "named", F.filter("notices", lambda n: n["template"] < len(PHRASES)))

    def label_list(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(notices, lambda n: F.element_at(labels, n["template"] + 1)))), ",")

    return found.select(
        "doc_id", "n_words", F.array_size("named").cast("long").alias("n_base"),
        F.array_min("named.first").alias("first_word"), F.array_max("named.first").alias("last_word"),
        label_list("named").alias("base_labels"), label_list("notices").alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that score highest for the words of each benchmark item."""
    return rank_documents(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"), k=50)


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words differ from those of the other sources of its language, and its most typical words."""
    return source_divergence(read_corpus(spark, data_dir, "documents"), least_docs=30, top=50)
