"""Mine hard negatives with an inverted multi-index over two half spaces.

Two codebooks, one for each half of the dimensions, cut the space into cells,
one per pair of entries.  For an anchor, the best inner product that a half can
reach is its product with the entry plus its length times the entry's radius;
the two halves add up to a bound for the cell.  A heap visits the cells in the
order of their bounds.  It stops when no cell left can change a window of scores
that the anchor asks for, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.llm.tables import stored
from cabmetrics.llm.vector_search import as_columns
from cabmetrics.session import ship_package

HITS = "anchor_id long, place int, vec_id long, score long"


def _nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((entries ** 2).sum(axis=1) - 2 * points @ entries.T).argmin(axis=1)


def half_codebooks(vectors: DataFrame, width: int, codes: int = 16, sample: int = 4096, rounds: int = 8) -> list[np.ndarray]:
    """A codebook for each half of the ``width`` dimensions, fitted on ``sample`` vectors drawn by the hash of their ids.

    The sample only shapes the cells; every vector is indexed and found.
    """
    drawn = vectors.select("vec_id", "v").orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(sample).select("v").toArrow()["v"]
    points = as_columns(drawn.combine_chunks(), width).T.astype(float) if len(drawn) else np.zeros((1, width))
    books = []
    for half in (points[:, :width // 2], points[:, width // 2:]):
        different = np.unique(half, axis=0)
        entries = different[np.linspace(0, len(different) - 1, min(codes, len(different))).astype(int)]
        for _ in range(rounds):
            code = _nearest(half, entries)
            entries = np.stack([half[code == i].mean(axis=0) if (code == i).any() else e for i, e in enumerate(entries)])
        books.append(entries)
    return books


class MultiIndex:
    """Candidates ordered by cell, with the radius of each codebook entry."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        cut = vectors.shape[1] // 2
        halves = vectors[:, :cut], vectors[:, cut:]
        codes = [_nearest(half.astype(float), book) for half, book in zip(halves, books)]
        self.books, self.cut, self.radii = books, cut, []
        for half, book, code in zip(halves, books, codes):
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(axis=1)))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.largest = int(np.abs(vectors).max(initial=0))

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """All cells with the highest score that each can hold, best first."""
        bounds = []
        for part, book, radius in zip((query[:self.cut], query[self.cut:]), self.books, self.radii):
            length = np.sqrt((part.astype(float) ** 2).sum())
            bounds.append(book @ part + length * radius + 1e-9 * length * (np.abs(book).max(initial=0) + radius) * len(query) + 1e-6)
        first, second = (np.argsort(-b) for b in bounds)
        best = lambda i, j: -(bounds[0][first[i]] + bounds[1][second[j]])
        heap = [(best(0, 0), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, first[i] * len(second) + second[j]
            # each pair enters once: from its left, or from above in the first column
            if j + 1 < len(second):
                heapq.heappush(heap, (best(i, j + 1), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (best(i + 1, 0), i + 1, 0))

    def search(self, own_id: int, label: object, query: np.ndarray, same: bool, windows: np.ndarray, k: int,
               run: int = 2048) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window (lowest and highest score), ids and scores of its ``k`` best candidates, ties to the smaller id.

        Only candidates with the anchor's label count, or only those with another one.
        """
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(windows)
        whole = len(query) * self.largest * int(np.abs(query).max(initial=0)) < 2 ** 53  # doubles hold such sums exactly
        query_as = query.astype(float) if whole else query
        waiting, rows = [], 0
        for bound, cell in self.cells(query):
            open_ = [bound >= low and (len(ids) < k or bound >= scores[-1]) for (low, _), (ids, scores) in zip(windows, found)]
            if rows >= run or not any(open_):
                self._visit(own_id, label, query_as, same, windows, k, waiting, found)
                waiting, rows = [], 0
                if not any(open_):
                    return found
            if self.starts[cell] < self.starts[cell + 1]:
                waiting.append(np.arange(self.starts[cell], self.starts[cell + 1]))
                rows += len(waiting[-1])
        self._visit(own_id, label, query_as, same, windows, k, waiting, found)
        return found

    def _visit(self, own_id: int, label: object, query: np.ndarray, same: bool, windows: np.ndarray, k: int,
               waiting: list[np.ndarray], found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        if not waiting:
            return
        at = np.concatenate(waiting)
        at = at[((self.labels[at] == label) == same) & (self.ids[at] != own_id)]
        scores = (self.vectors[at].astype(query.dtype) @ query).astype(np.int64)
        for i, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                ids, best = np.r_[found[i][0], self.ids[at[inside]]], np.r_[found[i][1], scores[inside]]
                first = np.lexsort((ids, -best))[:k]
                found[i] = ids[first], best[first]


def best_in_windows(vectors: DataFrame, anchors: DataFrame, books: list[np.ndarray], width: int, k: int, same: bool,
                    slices: int) -> DataFrame:
    """``anchor_id, place, rank, vec_id, score``: the ``k`` best candidates in each window of each anchor.

    ``anchors`` has ``vec_id, label, v`` and ``windows``, an array of structs ``low, high``;
    ``place`` is a window's position in it.  Candidates are dealt into ``slices`` by
    the hash of their ids, so equal vectors do not gather.  A task indexes one
    slice, then streams all anchors past it.
    """
    deal = F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")
    nothing = F.lit(None).cast("array<struct<low:long,high:long>>")
    rows = vectors.select(deal.alias("slice"), F.lit(False).alias("asks"), "vec_id", "label", "v", nothing.alias("windows")).unionByName(
        anchors.select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(True).alias("asks"),
                       "vec_id", "label", "v", "windows"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, candidates, index = None, [], None
        for batch in batches:
            place = batch.column("slice").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(place)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(a, b - a)
                if place[a] // 2 != at:
                    at, candidates, index = place[a] // 2, [], None
                cells = (part.column("vec_id").to_numpy(), part.column("label").to_numpy(zero_copy_only=False),
                         as_columns(part.column("v"), width).T)
                if place[a] % 2 == 0:
                    candidates.append(cells)
                    continue
                if candidates:
                    index, candidates = MultiIndex(*(np.concatenate(c) for c in zip(*candidates)), books), []
                if not index:
                    continue
                hits = []
                for own_id, label, query, windows in zip(*cells, part.column("windows").to_pylist()):
                    limits = [(w["low"], w["high"]) for w in windows]
                    for n, (ids, scores) in enumerate(index.search(own_id, label, query, same, limits, k)):
                        hits.append((np.full(len(ids), own_id), np.full(len(ids), n, np.int32), ids, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*hits)],
                                                 ["anchor_id", "place", "vec_id", "score"])

    ship_package(vectors.sparkSession)
    hits = rows.repartition(slices, "slice").sortWithinPartitions("slice", "asks").mapInArrow(search, HITS)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        lowest: int = 80, highest: int = 100, slice_rows: int = 8192) -> DataFrame:
    """Negatives that score nearly as high as an anchor's positives.

    Both tables have ``vec_id, label`` and an integer vector ``v``.  An anchor's
    positives are the ``positives`` other vectors of its label with the highest
    inner product.  For each, the ``negatives`` best vectors of other labels are
    returned whose score lies from ``lowest`` to ``highest`` percent of the
    positive's: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Ties go to the smaller id, and there are fewer rows where fewer fit.

    Rows without a label take no part.  An anchor id that comes repeatedly counts
    once (its least row); repeated candidates count each time.  Shorter vectors
    count as padded with zeros.  Scores times 100 must fit into 64 bits.  A task
    indexes about ``slice_rows`` candidates at a time.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("label IS NOT NULL").select("vec_id", "label", "v")
    anchors = anchors.where("label IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("v")).alias("width")).first()
    width = max(2, size["width"] or 0)
    slices = max(1, -(-size["rows"] // slice_rows))
    books = half_codebooks(vectors, width)

    every = F.array(F.struct(F.lit(-2 ** 63).cast("long").alias("low"), F.lit(2 ** 63 - 1).cast("long").alias("high")))
    found = stored(spark, best_in_windows(vectors, anchors.withColumn("windows", every), books, width, positives, True, slices)
                   .select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                           F.col("score").alias("positive_score")), "positives")

    # the first whole score at or above the lower limit and the last at or below the upper one
    low = F.expr(f"(positive_score * {lowest} + pmod(-positive_score * {lowest}, 100)) div 100").alias("low")
    high = F.expr(f"(positive_score * {highest} - pmod(positive_score * {highest}, 100)) div 100").alias("high")
    windows = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", low, high))).alias("windows"))
    asked = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "v", F.transform("windows", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))).alias("windows"))
    hits = best_in_windows(vectors, asked, books, width, negatives, False, slices)
    return hits.join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
