"""Group near copies by SimHash fingerprints that differ in few bits.

The candidate search splits the 64 bits into groups and gives each a threshold,
so that two fingerprints within the distance must agree up to the threshold in
at least one group (the general pigeonhole principle: the thresholds plus one
add up to the distance plus one).  Bits that tend to agree share a group, and
dynamic programming picks the thresholds with the least expected work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.components import connected_components
from cabmetrics.llm.tables import stored
from cabmetrics.llm.textbytes import byte_slices, sums_between
from cabmetrics.session import ship_package

BITS = 64
SEED = 42
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Work of moving one key through a shuffle, in comparisons of two fingerprints.
KEY_COST = 50


def shingle_hashes(data: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``words`` words, and where each text's hashes begin.

    A-Z are lower-cased and words are joined by single spaces.  A shorter text has
    one hash, of all its words; one without words has none.
    """
    inside = ~SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[starts[:-1][starts[:-1] < len(data)]] = True
    opens &= inside
    word = np.cumsum(opens)[inside] - 1  # the word of each byte that is in one
    first = np.flatnonzero(opens)
    sizes = np.bincount(word, minlength=len(first)) if len(first) else np.zeros(0, np.int64)
    joined = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    joined[np.arange(len(word)) + word] = LOWER[data[inside]]
    begin = np.cumsum(sizes + 1) - sizes - 1
    end = begin + sizes
    bounds = np.searchsorted(first, starts)
    have = np.diff(bounds)
    count = np.where(have >= words, have - words + 1, np.minimum(have, 1))
    at = np.concatenate([[0], np.cumsum(count)])
    left = np.arange(at[-1]) - np.repeat(at[:-1], count) + np.repeat(bounds[:-1], count)
    right = left + np.repeat(np.minimum(have, words), count) - 1
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(begin[left].tolist(), end[right].tolist())),
                         np.uint64, len(left))
    return hashes, at


def simhash(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A bit is 1 if it is set in over half of a text's hashes; without hashes, all are 0."""
    ones = sums_between(unpacked(hashes), at)
    return np.packbits((2 * ones > np.diff(at)[:, None]).ravel(), bitorder="little").view(np.int64)


def unpacked(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per value, the lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8), bitorder="little").reshape(-1, BITS)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, fp`` of each whole text; NULL and empty texts have fingerprint 0."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [simhash(*shingle_hashes(data, starts, words))
                   for _, data, starts in byte_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(fps or [[]]), pa.int64())],
                                             ["doc_id", "fp"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(mark, f"doc_id {dict(docs.dtypes)['doc_id']}, fp long")


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """A 64 x 64 matrix: in how many fingerprints both bits are set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            ones = unpacked(batch.column("fp").to_numpy()).astype(np.float32)
            both += (ones.T @ ones).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS ** 2)), pa.array(both.ravel())], ["cell", "n"])

    cells = prints.select("fp").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(BITS ** 2)
    for row in cells.collect():
        out[row["cell"]] = row["n"]
    return out.reshape(BITS, BITS)


def correlated_groups(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into groups of nearly equal size, each grown around correlated bits."""
    mean = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    like = np.abs((both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread))
    free, groups = list(range(BITS)), []
    for part in range(parts):
        group = [free.pop(int(np.argmax(like[np.ix_(free, free)].sum(axis=1))))]
        while len(group) < BITS * (part + 1) // parts - BITS * part // parts:
            group.append(free.pop(int(np.argmax(like[np.ix_(free, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def plan_groups(both: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, for the least estimated work.

    A group's candidates are estimated from how often its bits differ between
    two of the ``n`` fingerprints; its keys from the ways to flip up to the
    threshold's number of bits.
    """
    mean = np.diag(both) / max(n, 1)
    differ = 2 * mean * (1 - mean)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = correlated_groups(both, n, parts)
        # table[s]: least work of the groups so far whose thresholds plus one add up to s
        table: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            chance = np.array([1.0])
            for bit in group:
                chance = np.convolve(chance, [1 - differ[bit], differ[bit]])
            work = [0.0] + [n * KEY_COST * sum(comb(len(group), j) for j in range(t + 1))
                            + n * n / 2 * chance[:t + 1].sum() for t in range(distance + 1)]
            table = {s: min(((cost + work[u], [*chosen, (group, u - 1)]) for r, (cost, chosen) in table.items()
                             for u in (s - r,) if 0 <= u < len(work)), key=lambda x: x[0])
                     for s in range(distance + 2) if any(0 <= s - r < len(work) for r in table)}
        if table[distance + 1][0] < best[0]:
            best = table[distance + 1]
    return [(group, t) for group, t in best[1] if t >= 0]


def _signed(bits: list[int] | tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _keys(nodes: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``mask, value, node, fp, own``: the keys under which each fingerprint is looked up."""
    keys = F.array(*[F.struct(F.lit(_signed(group)).alias("mask"), F.lit(_signed(flip)).alias("flip"))
                     for group, t in plan for size in range(t + 1) for flip in combinations(group, size)])
    rows = nodes.select("node", "fp", F.explode(keys).alias("k"))
    return rows.select(F.col("k.mask").alias("mask"),
                       F.col("fp").bitwiseXOR(F.col("k.flip")).bitwiseAND(F.col("k.mask")).alias("value"),
                       "node", "fp", (F.col("k.flip") == 0).alias("own"))


def _split_large(keys: DataFrame, distance: int, limit: int, levels: int = 12) -> DataFrame:
    """Give keys with more than ``limit`` fingerprints further bits, losing no pair.

    Two fingerprints under one key that lie within the distance agree in one of
    ``distance + 1`` parts of the other bits.  Each level deals these bits into
    parts anew.
    """
    done = None
    for level in range(levels):
        keys = stored(keys.sparkSession, keys, "simhash-keys")
        large = keys.where("mask != -1").groupBy("mask", "value").count().where(F.col("count") > limit).select(
            "mask", "value", F.lit(True).alias("large"))
        marked = keys.join(large, ["mask", "value"], "left")
        small = marked.where(F.col("large").isNull()).drop("large")
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            return done
        order = np.random.default_rng(level).permutation(BITS).tolist()
        parts = F.array(*[F.lit(_signed(order[i::distance + 1])) for i in range(distance + 1)])
        finer = marked.where("large").select("*", F.explode(parts).alias("part"))
        keys = finer.select(F.col("mask").bitwiseOR(F.col("part")).alias("mask"),
                            F.col("value").bitwiseOR(F.col("fp").bitwiseAND(F.col("part")).bitwiseAND(F.bitwise_not("mask"))).alias("value"),
                            "node", "fp", "own")
    return done.unionByName(keys)


def _linked(bucket: np.ndarray, node: np.ndarray, fp: np.ndarray, own: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Links between nodes of the same bucket; rows come sorted by bucket.

    Rows are compared with the next one, the one after, and so on.  Pairs that
    earlier links already connect are left out, so a bucket of near copies
    gives about as many links as rows.
    """
    fp = fp.view(np.uint64)  # a signed number's magnitude would be counted otherwise
    root = np.arange(len(node))
    at = np.arange(len(node))
    step = 0
    while True:
        step += 1
        at = at[at + step < len(node)]
        at = at[bucket[at] == bucket[at + step]]
        if not len(at):
            return
        near = at[(np.bitwise_count(fp[at] ^ fp[at + step]) <= distance) & (own[at] | own[at + step])]
        a, b = root[near], root[near + step]
        new = a != b
        if not new.any():
            continue
        yield np.stack([node[near[new]], node[near[new] + step]])
        np.minimum.at(root, np.maximum(a[new], b[new]), np.minimum(a[new], b[new]))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def near_links(nodes: DataFrame, distance: int, bucket_limit: int = 20_000) -> DataFrame:
    """``a, b``: links that connect all ``nodes`` (``node``, distinct ``fp``) within ``distance`` bits."""
    spark = nodes.sparkSession
    ship_package(spark)
    plan = plan_groups(bit_statistics(nodes), nodes.count(), distance)
    keys = _split_large(_keys(nodes, plan), distance, bucket_limit)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("mask", "value", "node", "fp", "own")]
                rest = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows)]
            if rest is None or not len(rest[0]):
                continue
            mask, value = rest[:2]
            new = np.concatenate([[True], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])])
            cut = len(mask) if batch is None else int(np.flatnonzero(new)[-1])  # the last bucket may go on
            bucket = np.cumsum(new)
            for a, b in _linked(bucket[:cut], *(x[:cut] for x in rest[2:]), distance):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            rest = [x[cut:] for x in rest]

    return (keys.repartition("mask", "value").sortWithinPartitions("mask", "value")
            .mapInArrow(link, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id`` and ``text``).

    Fingerprints of ``words``-word shingles link when they differ in at most
    ``distance`` bits; the component's id is the smallest ``doc_id`` reachable
    over links.  Texts without words have fingerprint 0 and link like others.
    Equal fingerprints are searched once, however many documents share them.
    """
    spark = docs.sparkSession
    prints = stored(spark, fingerprints(docs, words), "simhash")
    nodes = stored(spark, prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"), "simhash-nodes")
    groups = connected_components(near_links(nodes, distance))
    known = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(known, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
