"""Store token ids in ORC files for training, in the order of document ids.

ORC run-length encodes the integers of each stripe.  Row indexes and a Bloom
filter on ``doc_id`` let readers skip stripes and rows, and stripes can be read
in parallel.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmetrics.llm.tables import stored
from cabmetrics.llm.word_bpe import ship_tokenizer
from cabmetrics.session import ship_package

#: How byte-level vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ORC = {"orc.compress": "ZSTD", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
       "orc.create.index": "true", "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20)}


def byte_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file of the tokenizers library.

    Such files write each byte as a visible character: the printable ones stand for
    themselves, the others for the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {x["content"]: x["id"] for x in stored["added_tokens"]}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in stored["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (``doc_id`` and ``text``) and write ``doc_id, ids`` to ``path``.

    ``end_id`` is appended to each document; NULL counts as empty.  Files
    follow each other in ascending ``doc_id`` order, as do the rows of each file.
    """
    ship_package(docs.sparkSession)
    name = ship_tokenizer(docs, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_encoder(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                codes = [model.encode_to_numpy(text.as_py() or "", allowed_special="all") for text in part.column("text")]
                values = np.concatenate([x for code in codes for x in (code, [end_id])]).astype(np.int32)
                starts = np.concatenate([[0], np.cumsum([len(code) + 1 for code in codes])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts), pa.array(values))], ["doc_id", "ids"])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>")
     .write.options(**ORC).orc(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the files at ``path``.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    files = spark.read.orc(path).select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            at = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                ["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = stored(spark, files.mapInArrow(
        measure, f"file string, doc_id {dict(files.dtypes)['doc_id']}, n_tokens long, ids_crc32 long"), "token-index")
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # one row per file is few enough for one task
    ahead = rows.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"), F.min("doc_id").alias("first")).select(
        "file", before(Window.orderBy("first", "file")).alias("before"))
    return (rows.withColumn("within", before(Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32")))
            .join(ahead, "file")
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
