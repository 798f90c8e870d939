"""Compress vectors to one byte per part by codebooks, in whole numbers throughout.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry in its position's codebook.  Parts and entries are padded with
zeros to a power of two and put through the Walsh-Hadamard transform, which
multiplies every squared distance by the padded width and gathers most of it in
the coefficients with few sign changes.  Squared differences are added up in that
order, and an entry is given up once it exceeds the distance to the entry that
looked best at first.  All sums are integers, so the result is exact and the same
on any number of machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.vector_search import as_columns
from cabmetrics.session import ship_package


def sequency_transform(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for a power of two, its rows ordered by their number of sign changes."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < size:
        rows = np.kron([[1, 1], [1, -1]], rows)
    return rows[np.argsort(np.count_nonzero(np.diff(rows, axis=1), axis=1))]


def transformed(parts: np.ndarray) -> np.ndarray:
    """The last axis of ``parts`` padded with zeros to a power of two and transformed."""
    size = 1 << max(parts.shape[-1] - 1, 0).bit_length()
    padded = np.pad(parts, [(0, 0)] * (parts.ndim - 1) + [(0, size - parts.shape[-1])])
    return padded @ sequency_transform(size).T


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry, ties to the lower one, and the squared distance.

    ``points`` and ``entries`` are transformed; distances are divided by their width again.
    """
    partial = (points[:, :1] - entries[:, 0]) ** 2
    most = ((points - entries[partial.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(partial <= most[:, None])
    total = partial[row, entry]
    for at in range(1, points.shape[1]):
        total = total + (points[row, at] - entries[entry, at]) ** 2
        alive = total <= most[row]
        row, entry, total = row[alive], entry[alive], total[alive]
    # the entry that looked best always stays, so every row has survivors, in order
    first = np.searchsorted(row, np.arange(len(points)))
    least = np.minimum.reduceat(total, first)
    best = np.flatnonzero(total == least[row])
    return entry[best[np.searchsorted(row[best], np.arange(len(points)))]], least // points.shape[1]


def _assigned(batch: pa.RecordBatch, books: np.ndarray, most: int = 4096) -> Iterator[tuple]:
    """For runs of rows: where they start, their parts, and the index and distance of each part's entry."""
    parts, _, width = books.shape
    entries = transformed(books)
    for at in range(0, batch.num_rows, most):
        cut = as_columns(batch.column("v").slice(at, most), parts * width).T.reshape(-1, parts, width)
        points = transformed(cut)
        found = [nearest_entries(points[:, p], entries[p]) for p in range(parts)]
        yield at, cut, np.stack([i for i, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def train_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks as an array of ``parts`` x entries x part width.

    ``vectors`` has ``vec_id`` and an integer vector ``v``.  The entries start as
    the parts of the ``entries`` vectors with the smallest ids (fewer if there are
    fewer).  Each round moves every entry to the mean of the parts nearest to
    it, rounded down; entries that no part is nearest to stay.  Vectors are padded
    with zeros to the longest one's length and to a multiple of ``parts``.
    Squared distances must fit into 64 bits.

    Tasks return sums per entry, so the driver receives as many numbers as the codebooks hold.
    """
    longest = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = vectors.select("vec_id", "v").orderBy("vec_id", "v").limit(entries).select("v").toArrow()["v"]
    books = as_columns(first.combine_chunks(), parts * width).T.reshape(-1, parts, width).transpose(1, 0, 2)
    if not books.size:
        return books
    ship_package(vectors.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], width + 1), np.int64)  # the last number counts the parts
        position = np.arange(parts)
        for batch in batches:
            for _, cut, code, _ in _assigned(batch, books):
                np.add.at(total, (position, code), np.pad(cut, ((0, 0), (0, 0), (0, 1)), constant_values=1))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["slot", "total"])

    for _ in range(rounds):
        found = vectors.select("v").mapInArrow(sums, "slot long, total long").groupBy("slot").agg(F.sum("total")).toArrow()
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        total.ravel()[found[0].to_numpy()] = found[1].to_numpy()
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)
    return books


def compress(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The columns of ``vectors`` with ``v`` replaced by ``code`` and ``error``.

    ``code`` is binary with the index of each part's nearest entry, one byte a
    part.  ``error`` adds up the squared distances.  Rows are neither dropped
    nor merged, so repeated ones come back each time.
    """
    ship_package(vectors.sparkSession)
    others = [c for c in vectors.columns if c not in ("v", "code", "error")]
    types = dict(vectors.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in others), "code binary", "error long"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, code, distance in _assigned(batch, books):
                rows = batch.slice(at, len(code))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in others), pa.array([c.tobytes() for c in code.astype(np.uint8)], pa.binary()),
                     pa.array(distance.sum(axis=1))], [*others, "code", "error"])

    return vectors.select(*others, "v").mapInArrow(encode, schema)
