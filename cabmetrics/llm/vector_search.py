"""Exact inner-product search by branch and bound over column blocks.

Candidates lie in vertical blocks: one row of a matrix per dimension.  Scores
are accumulated a few dimensions at a time.  After each step, a candidate stays
only if its partial score plus the most that the remaining dimensions can add
(the product of the remaining lengths, by Cauchy and Schwarz) reaches the
query's k-th best score so far.  Survivors are compacted, so later dimensions
are read for few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.session import ship_package

HITS = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int = 256, keep: Sequence[str] = ()) -> DataFrame:
    """``vec_id``, the columns of ``keep``, and ``v``: each component times ``scale``, rounded down.

    Vectors that are NULL, or hold a NULL or non-finite component, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), *keep,
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def as_columns(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as columns of a matrix with one row per dimension, padded with zeros to ``width``."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    column = np.repeat(np.arange(len(sizes)), sizes)
    row = np.arange(len(column)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((max(width, sizes.max(initial=0)), len(sizes)), dtype=np.int64)
    out[row, column] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _lengths(block: np.ndarray, step: int) -> np.ndarray:
    """Per step and column, the length of the column from that step on, rounded up a little."""
    squares = np.add.reduceat(block.astype(np.float64) ** 2, np.arange(0, len(block), step), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1]) * (1 + 1e-9)


class QueryBlock:
    """Some queries and the best candidates that each has met so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, step: int):
        self.ids, self.vectors, self.k, self.step = ids, vectors, k, step
        self.left = _lengths(vectors, step)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)

    def meet(self, ids: np.ndarray, block: np.ndarray) -> None:
        """Compare every query with the candidates in the columns of ``block``."""
        width = max(len(block), len(self.vectors))
        if len(self.vectors) < width:
            self.vectors = np.pad(self.vectors, ((0, width - len(self.vectors)), (0, 0)))
            self.left = _lengths(self.vectors, self.step)
        block = np.pad(block, ((0, width - len(block)), (0, 0)))
        left = _lengths(block, self.step)
        # doubles hold whole numbers below 2**53 exactly and multiply faster
        exact = width * float(np.abs(block).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) < 2 ** 53
        kind = np.float64 if exact else np.int64
        block, queries = block.astype(kind), self.vectors.T.astype(kind)
        for q, own_id in enumerate(self.ids):
            self._search(q, own_id, queries[q], ids, block, left)

    def _search(self, q: int, own_id: int, query: np.ndarray, ids: np.ndarray, block: np.ndarray,
                left: np.ndarray) -> None:
        known, scores = self.best[q]
        least = float(scores[-1]) if len(known) == self.k else -np.inf
        alive = np.flatnonzero(ids != own_id)
        partial = np.zeros(len(alive), block.dtype)
        for i, at in enumerate(range(0, len(query), self.step)):
            keep = partial + self.left[i, q] * left[i, alive] >= least
            alive, partial = alive[keep], partial[keep]
            if not len(alive):
                return
            partial = partial + query[at:at + self.step] @ block[at:at + self.step, alive]
        ids, scores = np.concatenate([known, ids[alive]]), np.concatenate([scores, partial.astype(np.int64)])
        first = np.lexsort((ids, -scores))[:self.k]
        self.best[q] = ids[first], scores[first]

    def hits(self) -> pa.RecordBatch:
        found = [len(ids) for ids, _ in self.best]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, found)), pa.array(np.concatenate([x for x, _ in self.best])),
             pa.array(np.concatenate([x for _, x in self.best]))], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int, query_block: int = 16384, step: int = 16,
          slice_rows: int = 1 << 19) -> DataFrame:
    """The ``k`` candidates of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and an integer vector ``v``; a query never finds its
    own id.  Returns ``query_id, rank, vec_id, score``, fewer than ``k`` rows
    if there are fewer candidates; ties go to the smaller ``vec_id``.  Shorter
    vectors count as padded with zeros.  Scores must fit into 64 bits.

    Queries are dealt into blocks of about ``query_block``, candidates into
    slices of at most about ``slice_rows``.  A task reads a block of queries, then streams a slice past it, and
    returns at most ``k`` rows per query.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-queries.count() // query_block))
    slices = max(1, tasks // blocks, -(-vectors.count() // slice_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = queries.select(deal(blocks).alias("block"), every(slices).alias("slice"),
                           F.lit(False).alias("candidate"), "vec_id", "v")
    offered = vectors.select(every(blocks).alias("block"), deal(slices).alias("slice"),
                             F.lit(True).alias("candidate"), "vec_id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, current = None, [], None
        for batch in batches:
            place = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]).astype(np.int64)
            cuts = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                block, slice_, candidate = place[:, a]
                part = batch.slice(a, b - a)
                if (block, slice_) != at:
                    if current:
                        yield current.hits()
                    at, waiting, current = (block, slice_), [], None
                if not candidate:
                    waiting.append(part)
                    continue
                if waiting:
                    table = pa.Table.from_batches(waiting).combine_chunks()
                    current = QueryBlock(table["vec_id"].to_numpy(), as_columns(table["v"].combine_chunks(), 1), k, step)
                    waiting = []
                if current:
                    current.meet(part.column("vec_id").to_numpy(), as_columns(part.column("v"), 1))
        if current:
            yield current.hits()

    ship_package(vectors.sparkSession)
    hits = (asked.unionByName(offered).repartition("block", "slice")
            .sortWithinPartitions("block", "slice", "candidate").mapInArrow(search, HITS))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
