"""Encode and decode texts through a table of their distinct words.

Words repeat, so each distinct one is encoded once.  Documents are dealt into
blocks.  A block asks for the words it holds, sorted and split into buckets by
their hash; the requests meet by bucket, where the tokenizer runs; the ids return
to the block by position and are laid out in the order of each text.  Texts, words
and ids move in compressed packs.  Decoding looks the
pieces of all ids up in the vocabulary.

White space never reaches a token of the tokenizers meant here (those that drop
white space and end words with a mark), so encoding the words between ASCII
white space equals encoding the whole text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabmetrics.session import ship_package

#: Special tokens are written in lower case and would swallow differently written text.
SPECIAL = b"<|"


def ship_tokenizer(docs: DataFrame, path: str) -> str:
    """Copy the tokenizer's file to every executor and return its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def words_of(text: bytes) -> list[bytes]:
    return (text if SPECIAL in text else text.lower()).split()


def _texts(pack: bytes, sizes: list[int]) -> Iterator[bytes]:
    """The texts of a pack, whose sizes are in bytes."""
    data, at = zstandard.decompress(pack), 0
    for size in sizes:
        yield data[at:at + size]
        at += size


def _distinct(packs: pa.ChunkedArray | pa.Array, sizes: pa.ChunkedArray | pa.Array) -> set[bytes]:
    words: set[bytes] = set()
    for pack, lengths in zip(packs, sizes):
        for text in _texts(pack.as_py(), lengths.as_py()):
            words.update(words_of(text))
    return words


def _by_bucket(words: set[bytes], buckets: int) -> dict[int, list[bytes]]:
    """Words in sorted order under the bucket where requests for them meet."""
    out: dict[int, list[bytes]] = {}
    for word in sorted(words):
        out.setdefault(zlib.crc32(word) % buckets, []).append(word)
    return out


def pack_texts(docs: DataFrame, blocks: int, most: int = 32 << 20) -> DataFrame:
    """``block, doc_ids, sizes, pack``: texts of the same block, compressed together.

    Each task packs about ``most`` bytes at a time.  Compressed packs keep the
    shuffle to the blocks smaller than the texts themselves.
    """
    id_type = dict(docs.dtypes)["doc_id"]

    def packed(held: dict[int, list[tuple[object, bytes]]], kind: pa.DataType) -> pa.RecordBatch:
        rows = list(held.values())
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.int32()), pa.array([[i for i, _ in row] for row in rows], pa.list_(kind)),
             pa.array([[len(text) for _, text in row] for row in rows], pa.list_(pa.int64())),
             pa.array([zstandard.compress(b"".join(text for _, text in row)) for row in rows], pa.binary())],
            ["block", "doc_ids", "sizes", "pack"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[object, bytes]]] = {}
        size, kind = 0, pa.null()
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for block, doc, text in zip(batch.column("block").to_pylist(), batch.column("doc_id").to_pylist(),
                                        batch.column("text")):
                data = (text.as_py() or "").encode()
                held.setdefault(block, []).append((doc, data))
                size += len(data)
                if size >= most:
                    yield packed(held, kind)
                    held, size = {}, 0
        if held:
            yield packed(held, kind)

    return (docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text")
            .mapInArrow(pack, f"block int, doc_ids array<{id_type}>, sizes array<long>, pack binary"))


def encode(docs: DataFrame, tokenizer: str, block_chars: int = 5_000_000) -> DataFrame:
    """``doc_id, ids`` of each row of ``docs`` (``doc_id`` and ``text``).

    ``ids`` is binary: token ids as little-endian unsigned 32-bit integers,
    empty for NULL and for texts without words.  ``tokenizer`` is the path of a
    file of the tokenizers library; no special tokens are added, but those
    written in a text are recognised.  ``block_chars`` bounds a block's text,
    which one task holds in memory with its words.
    """
    ship_package(docs.sparkSession)
    name = ship_tokenizer(docs, tokenizer)
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2)
    placed = pack_texts(docs, blocks).repartition(blocks, "block").sortWithinPartitions("block")

    def requests(block: int, words: set[bytes]) -> pa.RecordBatch:
        asked = _by_bucket(words, blocks)
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * len(asked), pa.int32()), pa.array(list(asked), pa.int32()),
             pa.array([zstandard.compress(b"\n".join(part)) for part in asked.values()], pa.binary())],
            ["block", "bucket", "words"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words = None, set()
        for batch in batches:
            for at, block in enumerate(batch.column("block").to_pylist()):
                if words and block != last:  # rows come sorted, so the last block is complete
                    yield requests(last, words)
                    words = set()
                last, one = block, batch.slice(at, 1)
                words |= _distinct(one.column("pack"), one.column("sizes"))
        if words:
            yield requests(last, words)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core; threads would only hold memory
        model = Tokenizer.from_file(SparkFiles.get(name))
        known: dict[bytes, bytes] = {}
        last = None
        for batch in batches:
            answers = []
            for bucket, asked in zip(batch.column("bucket").to_pylist(), batch.column("words")):
                if bucket != last:  # rows come sorted, so no other request has these words
                    known, last = {}, bucket
                words = zstandard.decompress(asked.as_py()).split(b"\n")
                new = [w for w in words if w not in known]
                for at in range(0, len(new), 1000):
                    some = new[at:at + 1000]
                    for word, code in zip(some, model.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)):
                        known[word] = np.array([len(code.ids), *code.ids], "<u4").tobytes()
                answers.append(zstandard.compress(b"".join([known[w] for w in words])))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("bucket"), pa.array(answers, pa.binary())],
                                             ["block", "bucket", "ids"])

    def lay_out(texts: pa.Table, answers: pa.Table) -> pa.Table:
        asked = _by_bucket(_distinct(texts["pack"], texts["sizes"]), blocks)
        ids: dict[bytes, bytes] = {}
        for bucket, packed in zip(answers["bucket"].to_pylist(), answers["ids"]):
            codes, at = zstandard.decompress(packed.as_py()), 0
            for word in asked.pop(bucket):
                end = at + 4 + 4 * int.from_bytes(codes[at:at + 4], "little")
                ids[word] = codes[at + 4:end]
                at = end
        laid = [b"".join(map(ids.__getitem__, words_of(text)))
                for pack, sizes in zip(texts["pack"], texts["sizes"]) for text in _texts(pack.as_py(), sizes.as_py())]
        return pa.table({"doc_id": pc.list_flatten(texts["doc_ids"]), "ids": pa.array(laid, pa.binary())})

    answers = (placed.mapInArrow(ask, "block int, bucket int, words binary").repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(answer, "block int, bucket int, ids binary"))
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lay_out, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``: the pieces of ``ids`` joined by spaces, special tokens included."""
    ship_package(encoded.sparkSession)
    name = ship_tokenizer(encoded, tokenizer)
    schema = ", ".join(f"`{c}` {t}" for c, t in encoded.dtypes if c != "decoded") + ", decoded string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Tokenizer.from_file(SparkFiles.get(name))
        pieces = pa.array([model.id_to_token(i) for i in range(model.get_vocab_size())], pa.string())
        del model  # the pieces are all that decoding needs
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # the texts of a whole batch could be too long for one array
                part = batch.slice(at, 256)
                ids = part.column("ids")
                sizes = pc.fill_null(pc.binary_length(ids), 0).to_numpy(zero_copy_only=False) // 4
                flat = np.frombuffer(b"".join(x.as_py() or b"" for x in ids), "<u4")
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pieces.take(pa.array(flat)))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(lists, " ")],
                                                 [*part.schema.names, "decoded"])

    return encoded.drop("decoded").mapInArrow(read, schema)
