"""From raw documents to token ids: a corpus pipeline in five stages.

Each stage takes ``(spark, docs, tables_dir)``.  What it returns is written as
Parquet and read again as the next stage's documents, so a failure repeats one
stage at most.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm import decontamination, language_id, line_templates, simhash_dedup, word_bpe
from cabmetrics.llm.jobs import tokenizer_file
from cabmetrics.llm.tables import read_table, spare_name, stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or letters.

    If no document with text has a ``lang`` to learn from, those with letters stay all the same.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = {c: spare_name(docs, f"_{c}") for c in docs.columns if c in ("lang_pred", "score")}  # the prediction has such columns too
    named = language_id.predict(docs.withColumnsRenamed(own), model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return named.drop("lang_pred", "score").withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and bring ``n_chars`` in line with the text."""
    return line_templates.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and all documents without an id."""
    named = docs.where("doc_id IS NOT NULL")
    groups = simhash_dedup.near_duplicates(named, words=3, distance=3)
    kept = named.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return kept.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = stored(spark, decontamination.find_items(docs, read_table(spark, tables_dir, "benchmark")), "benchmark-items")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit token ids) and their number."""
    return word_bpe.encode(docs, tokenizer_file("word_bpe_49k.json")).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [("language", known_language), ("recurring lines", without_recurring_lines), ("near copies", one_of_near_copies),
          ("benchmark items", without_benchmark_items), ("token ids", encoded)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
