"""Named jobs over a folder of tables; each takes ``(spark, tables_dir)``.

Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm import decontamination, language_id, line_templates, packing, perspectives, pseudonyms
from cabmetrics.llm import simhash_dedup, token_files, url_reputation, vector_codes, vector_search, word_bpe
from cabmetrics.llm.tables import read_table, stored
from cabmetrics.session import new_run_dir

URL_RULES = [url_reputation.UrlRule("org/", True), url_reputation.UrlRule("example.org/es/", False),
             url_reputation.UrlRule("example.org/en/1", False), url_reputation.UrlRule("com/fr/", True),
             url_reputation.UrlRule("com/de/", False)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal values replaced; the key is the setting ``spark.cabmetrics.pseudonymKey``."""
    key = spark.conf.get("spark.cabmetrics.pseudonymKey", "cabmetrics")
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), key)


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, seen by each of its participants."""
    return perspectives.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def word_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    path = tokenizer_file("word_bpe_49k.json")
    encoded = word_bpe.encode(read_table(spark, tables_dir, "documents"), path)
    return word_bpe.decode(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC files, and return what a reader finds in them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_token_index(spark, path)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines whose template an earlier document holds."""
    return line_templates.drop_recurring_lines(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.quantised(read_table(spark, tables_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page address."""
    return url_reputation.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences that mirror the mix of sources."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 16-byte code for every vector, its error, the error of its label, and a digest of the codebooks."""
    vectors = vector_search.quantised(read_table(spark, tables_dir, "embeddings"), keep=["label"])
    books = vector_codes.train_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(spark, vector_codes.compress(vectors, books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
