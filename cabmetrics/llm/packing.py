"""Pack documents into training sequences that each hold the wanted mix of sources.

Every source is a queue of tokens.  Queues are served in rounds of about one
sequence: each may send its share of the round, in whole grains, and what it may
not send yet is carried to the next round (deficit round-robin).  The tokens sent
form one stream, which is cut into sequences.  After any number of rounds, a
queue has sent its share of them rounded down to grains.  So a task can tell
where its tokens go from the totals alone, and deficits carry on from sequence to
sequence and from partition to partition without a task that sees all tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.llm.token_files import byte_encoder
from cabmetrics.llm.word_bpe import ship_tokenizer
from cabmetrics.session import new_run_dir, ship_package

#: Shares of a round are counted in this fraction of a token.
FINE = 1 << 16


class Schedule:
    """Where in the stream each queue's tokens go."""

    def __init__(self, totals: np.ndarray, shares: np.ndarray, length: int, grain: int):
        self.totals, self.length, self.grain = totals, length, grain
        self.quanta = np.maximum(1, np.round(shares * length * FINE).astype(np.int64))
        self.last = -(-(-(-totals // grain) * grain * FINE) // self.quanta)  # rounds until a queue is empty
        rest = int(totals.sum()) % length
        sizes = [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if rest >> bit & 1]
        self.full = int(totals.sum()) // length
        self.tail = self.full * length + np.cumsum([0, *sizes])

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue (column) has sent before each of ``rounds`` (row)."""
        passed = np.minimum(rounds[:, None], self.last)
        return np.minimum(self.totals, passed * self.quanta // (self.grain * FINE) * self.grain)

    def round_of(self, step: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """The round in which a queue sends its grain number ``step``."""
        return -(-((step + 1) * self.grain * FINE) // self.quanta[queue]) - 1

    def sequence_of(self, at: np.ndarray) -> np.ndarray:
        """The sequence that holds each position of the stream."""
        return np.where(at < self.full * self.length, at // self.length,
                        self.full + np.searchsorted(self.tail, at, side="right") - 1)

    def start_of(self, sequence: np.ndarray) -> np.ndarray:
        return np.where(sequence < self.full, sequence * self.length, self.tail[np.maximum(sequence - self.full, 0)])

    def pieces(self, queue: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents that lie at ``begin`` in their queues.

        Returns each piece's document (its number), start there, length, sequence
        and offset in the sequence.  Pieces of a document follow each other.
        """
        doc, step = _spans(begin // self.grain, (begin + size - 1) // self.grain)
        turn = self.round_of(step, queue[doc])
        first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (turn[1:] != turn[:-1])])
        doc, turn, low = doc[first], turn[first], np.maximum(begin[doc[first]], step[first] * self.grain)
        high = np.where(np.r_[doc[1:] != doc[:-1], True], begin[doc] + size[doc], np.r_[low[1:], 0])

        turns, at = np.unique(turn, return_inverse=True)
        before, after = self.sent(turns), self.sent(turns + 1)
        earlier = np.cumsum(after - before, axis=1) - (after - before) + before.sum(axis=1, keepdims=True)
        place = earlier[at, queue[doc]] + low - before[at, queue[doc]]

        piece, sequence = _spans(self.sequence_of(place), self.sequence_of(place + high - low - 1))
        start = np.maximum(place[piece], self.start_of(sequence))
        end = np.minimum((place + high - low)[piece], self.start_of(sequence + 1))
        doc = doc[piece]
        return doc, low[piece] - begin[doc] + start - place[piece], end - start, sequence, start - self.start_of(sequence)


def _spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number, repeated, beside all whole numbers from ``first`` to ``last``."""
    count = last - first + 1
    row = np.repeat(np.arange(len(first)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]


def _queues(docs: DataFrame, named: list, most: int) -> list:
    """Sources with a queue of their own: the named ones and the ``most`` largest."""
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).alias("size"))
    return named + [r["source"] for r in sizes.orderBy(F.desc("size"), "source").limit(most).collect() if r["source"] not in named]


def _encoded(docs: DataFrame, tokenizer: str, sources: list, end_id: int) -> DataFrame:
    """Write each document's ids with its queue and its place among the queue's tokens of the same task."""
    spark = docs.sparkSession
    ship_package(spark)
    name = ship_tokenizer(docs, tokenizer)
    kind = dict(docs.dtypes)["doc_id"]
    number = {source: i for i, source in enumerate(sources)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, task = byte_encoder(SparkFiles.get(name)), TaskContext.get().partitionId()
        sent = np.zeros(len(number) + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                ids = [np.append(model.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                       for text in part.column("text")]
                queue = [number.get(source, len(number)) for source in part.column("source").to_pylist()]
                begin = []
                for q, code in zip(queue, ids):
                    begin.append(sent[q])
                    sent[q] += len(code)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([task] * len(ids), pa.int32()), pa.array(queue, pa.int32()),
                     pa.array(begin, pa.int64()), pa.array([len(code) for code in ids], pa.int64()),
                     pa.array([code.tobytes() for code in ids], pa.binary())],
                    ["doc_id", "task", "queue", "begin", "doc_tokens", "ids"])

    path = new_run_dir(spark, "queued-tokens")
    schema = f"doc_id {kind}, task int, queue int, begin long, doc_tokens long, ids binary"
    docs.select("doc_id", "text", "source").mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def pack(docs: DataFrame, tokenizer: str, shares: Mapping[str | None, float] | None = None, length: int = 1024,
         grain: int = 16, queues: int = 64, end_id: int = 0) -> DataFrame:
    """Pack all tokens of ``docs`` (``doc_id, text, source``) into sequences of ``length``.

    ``tokenizer`` is the path of a byte-level BPE file; NULL text counts as empty,
    and ``end_id`` ends each document.  ``shares`` gives the part of each sequence
    that a source shall fill.  Sources without one divide the rest by their
    size, so without ``shares`` every sequence mirrors the corpus.  A source that
    runs out leaves its part to the others.  A sequence departs from the shares by
    less than two grains of ``grain`` tokens per source.  The largest ``queues``
    sources and those with a share are mixed one by one, and all others together.

    Returns one row per piece of a document: ``doc_id, start, length, ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens, sequence_id, offset``.  No token is left
    out or repeated.  Pieces of a sequence follow each other from offset 0.  Only
    the end of the stream can't fill a sequence; it is cut into sequences whose
    lengths are powers of two, so nothing needs padding.  Rows may share a
    ``doc_id``, which may be NULL; each counts as a document.
    """
    spark, shares = docs.sparkSession, dict(shares or {})
    sources = _queues(docs, list(shares), queues)
    rows = _encoded(docs, tokenizer, sources, end_id)

    # one row per task and queue; stored, so that Spark knows its size when it joins
    sizes = rows.groupBy("task", "queue").agg(F.sum("doc_tokens").alias("tokens"))
    ahead = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    path = new_run_dir(spark, "queue-starts")
    sizes.withColumn("ahead", F.coalesce(F.sum("tokens").over(ahead), F.lit(0))).write.parquet(path)
    starts = spark.read.parquet(path)

    totals = np.zeros(len(sources) + 1, np.int64)
    for r in starts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect():
        totals[r["queue"]] = r["tokens"]
    wanted = np.array([shares.get(source, np.nan) for source in [*sources, object()]], float)
    free = np.isnan(wanted)
    left = max(0.0, 1 - wanted[~free].sum())
    plan = Schedule(totals, np.where(free, left * totals / max(1, totals[free].sum()), wanted), length, grain)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                size = part.column("doc_tokens").to_numpy()
                begin = part.column("begin").to_numpy() + part.column("ahead").to_numpy()
                doc, start, count, sequence, offset = plan.pieces(part.column("queue").to_numpy(), begin, size)
                ends = np.concatenate([[0], np.cumsum(4 * count)]).astype(np.int32)
                data = pa.py_buffer(b"".join(x.as_py() for x in part.column("ids")))
                ids = pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(ends), data])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(count), ids, pa.array(size[doc]),
                     pa.array(sequence), pa.array(offset)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return rows.join(starts.select("task", "queue", "ahead"), ["task", "queue"]).mapInArrow(
        cut, f"doc_id {dict(docs.dtypes)['doc_id']}, start long, length long, ids binary, doc_tokens long, "
             "sequence_id long, offset long")
