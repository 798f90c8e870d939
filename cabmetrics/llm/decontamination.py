"""Find benchmark items in documents, in full or slightly changed.

Every document is read in windows as long as the middle of each item.  A
window's SimHash over its word pairs is looked up among the items with a
multi-index: fingerprints within the radius agree in at least one of four
blocks, but for a quarter of the radius.  Each value of a block lists the items near it,
so a window is compared with about one item in a hundred.  Around each candidate, the whole item is then
compared exactly, by the weighted Jaccard similarity of five-word shingles.

The middle leaves out a ninth at either end.  An item that keeps a similarity
of 0.8 can lose no more than that at its ends, or else few words inside, so
its middle stays within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.textbytes import byte_slices
from cabmetrics.session import ship_package

BLOCKS, BLOCK_BITS = 4, 16
#: Letters, digits and every byte of a character beyond ASCII belong to words.
WORD = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
BASE = 0x9E3779B97F4A7C15
#: Positions that are fingerprinted at once, so that their counts stay in the processor's cache.
CHUNK = 4096


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[1], np.full(n, base, np.uint64)]).astype(np.uint64))[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


#: A random number per byte, the same for A-Z and a-z.
LETTERS = _mixed(np.array([(b + 32 if 65 <= b <= 90 else b) + 1 for b in range(256)], np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and where each text's words begin; A-Z count as a-z."""
    inside = WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]  # a word never spans two texts
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(opens)
    sizes = np.flatnonzero(closes) + 1 - first
    begin = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum()), dtype=np.int32) - np.repeat(begin.astype(np.int32), sizes)
    terms = LETTERS.take(data[inside]) * _powers(BASE, int(sizes.max(initial=0)) + 1).take(place)
    hashes = np.add.reduceat(terms, begin) if len(first) else np.zeros(0, np.uint64)
    return _mixed(hashes), np.searchsorted(first, starts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; runs across texts are made too."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + words[i:i + n]
    return _mixed(out)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles."""
    kinds, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    n, m = (np.bincount(x, minlength=len(kinds)) for x in (place[:len(a)], place[len(a):]))
    return float(np.minimum(n, m).sum() / np.maximum(n, m).sum())


@dataclass
class Item:
    id: int
    shingles: np.ndarray
    size: int  # words in a shingle
    before: int  # words before the middle


@dataclass
class ItemIndex:
    """Items whose middles have one width, their fingerprints and the blocks' lookup tables."""

    width: int  # word pairs in the middle
    items: list[Item]
    prints: np.ndarray
    tables: np.ndarray  # per block, whether a value lies near some item's
    starts: np.ndarray  # per block, where the list of items near a value begins
    lists: np.ndarray  # per block, the numbers of those items


    def near(self, block: int, windows: np.ndarray, values: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
        """Pairs of a window and an item, as one number, whose fingerprints lie within ``radius`` and whose ``block`` is close."""
        first = self.starts[block].take(values)
        count = self.starts[block].take(values.astype(np.int32) + 1) - first
        window = np.repeat(windows, count)
        item = self.lists[block].take(np.arange(len(window)) + np.repeat(first - np.cumsum(count) + count, count))
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= radius
        return window[close] * len(self.items) + item[close]


def _near_values(radius: int) -> np.ndarray:
    """All differences of one block of at most ``radius`` bits."""
    return np.array([sum(1 << b for b in flips) for size in range(radius + 1)
                     for flips in combinations(range(BLOCK_BITS), size)], np.uint16)


def window_prints(features: np.ndarray, widths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """``(width, SimHash of every run of so many shingles)``; a bit is 1 if set in over half of a run.

    A window's counts per bit are differences of running counts.
    """
    n = len(features)
    lane = np.uint8 if max(widths) < 1 << 8 else np.uint16 if max(widths) < 1 << 16 else np.uint32
    bits = np.unpackbits(features.view(np.uint8), bitorder="little").astype(lane, copy=False)
    # several counts are added at once as one number; a difference has none too large for its place
    counts = np.zeros((n + 1, 8 * lane().itemsize), np.uint64)
    np.cumsum(bits.view(np.uint64).reshape(n, -1), axis=0, out=counts[1:])
    for width in widths:
        if width <= n:
            most = (counts[width:] - counts[:n + 1 - width]).view(lane) > width // 2
            yield width, np.packbits(most.ravel(), bitorder="little").view(np.uint64)


def window_width(n: int) -> int:
    """The largest step of 1, 2, 3, ... growing by about a sixth that is at most ``n``."""
    width = 1
    while width + max(1, width // 6) <= n:
        width += max(1, width // 6)
    return width


def build_index(items: list[tuple[int, str]], size: int, radius: int) -> list[ItemIndex]:
    """Items grouped by the width of their middles; those without two words are left out."""
    groups: dict[int, list[tuple[Item, np.ndarray]]] = {}
    for item, text in items:
        data = np.frombuffer((text or "").encode(), np.uint8)
        words, _ = word_hashes(data, np.array([0, len(data)]))
        if len(words) > 1:
            pairs = shingles(words, 2)
            width = window_width(len(pairs) - 2 * (len(words) // 9))
            before = (len(pairs) - width) // 2
            own = min(size, len(words))
            groups.setdefault(width, []).append(
                (Item(item, shingles(words, own), own, before), pairs[before:before + width]))
    near = _near_values(radius // BLOCKS)
    out = []
    for width, members in sorted(groups.items()):
        prints = np.concatenate([next(window_prints(x, [width]))[1] for _, x in members])
        close = (prints.view(np.uint16).reshape(-1, BLOCKS, 1) ^ near).transpose(1, 0, 2).reshape(BLOCKS, -1)
        starts = np.stack([np.searchsorted(np.sort(values), np.arange((1 << BLOCK_BITS) + 1)) for values in close]).astype(np.int32)
        lists = (np.argsort(close, axis=1, kind="stable") // len(near)).astype(np.int32)
        out.append(ItemIndex(width, [x for x, _ in members], prints, starts[:, 1:] > starts[:, :-1], starts, lists))
    return out


def candidates(words: np.ndarray, index: list[ItemIndex], radius: int) -> Iterator[tuple[Item, int]]:
    """``(item, first word of its middle)`` wherever a window lies within ``radius`` bits of an item's middle."""
    pairs = shingles(words, 2)
    groups = {group.width: group for group in index}
    for at in range(0, len(pairs), CHUNK):
        for width, prints in window_prints(pairs[at:at + CHUNK + max(groups) - 1], list(groups)):
            group, prints = groups[width], prints[:CHUNK]
            blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
            hit = group.tables[0].take(blocks[:, 0])
            for b in range(1, BLOCKS):
                hit |= group.tables[b].take(blocks[:, b])
            some = np.flatnonzero(hit)
            pairs_found = [group.near(b, some, blocks[some, b], prints, radius) for b in range(BLOCKS)]
            for pair in np.unique(np.concatenate(pairs_found)):
                i, which = divmod(int(pair), len(group.items))
                yield group.items[which], at + i


def find_items(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.8, radius: int = 11,
               items_at_once: int = 20_000) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity``: the best window for each item a document holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Words are runs of letters and digits, without regard to ASCII case.  Items of fewer than ``shingle`` words are compared as one shingle.
    NULL and empty texts and items of a single word match nothing.  A repeated item is reported under each
    of its ids; of equally similar windows, the first counts.

    The items are broadcast in runs of ``items_at_once``; the documents are read
    once for each run.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = "doc_id {}, item_id long, first_word long, n_words long, similarity double".format(dict(docs.dtypes)["doc_id"])
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    runs = max(1, -(-items.count() // items_at_once))
    out = spark.createDataFrame([], schema)
    for run in range(runs):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(runs)) == run)
        index = build_index([tuple(r) for r in chosen.toLocalIterator()], shingle, radius)
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found: dict[tuple[int, int], tuple[float, int, int]] = {}
                for rows, data, starts in byte_slices(batch.column("text")) if shared.value else ():
                    words, bounds = word_hashes(data, starts)
                    runs = {size: shingles(words, size) for size in {x.size for g in shared.value for x in g.items}}
                    for item, middle in candidates(words, shared.value, radius):
                        doc = int(np.searchsorted(bounds, middle, side="right")) - 1
                        first = max(middle - item.before, int(bounds[doc]))
                        last = min(first + len(item.shingles), int(bounds[doc + 1]) - item.size + 1)
                        like = similarity(runs[item.size][first:max(first, last)], item.shingles)
                        key = (rows.start + doc, item.id)
                        if like >= least and like > found.get(key, (0,))[0]:
                            found[key] = (like, first - int(bounds[doc]), last - first + item.size - 1)
                keys = list(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([r for r, _ in keys], pa.int64())),
                     pa.array([i for _, i in keys], pa.int64()), pa.array([found[k][1] for k in keys], pa.int64()),
                     pa.array([found[k][2] for k in keys], pa.int64()), pa.array([found[k][0] for k in keys], pa.float64())],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return out
