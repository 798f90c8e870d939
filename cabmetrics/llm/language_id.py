"""Name the language of texts by prediction by partial matching.

For each language, a tree of byte contexts up to ``order`` bytes long holds how
often each next byte followed.  A text's score is the number of bits in which
the frozen statistics of a language would encode it: a byte that a context has
never seen costs an escape and is encoded in the next shorter context.  The
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cabmetrics.llm.textbytes import byte_slices, sums_between
from cabmetrics.session import ship_package

UNDETERMINED = "und"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def gram_counts(labelled: DataFrame, order: int) -> DataFrame:
    """``lang, gram, n``: how often each run of ``order + 1`` bytes occurs, packed into a number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in np.unique(langs):
                for _, data, starts in byte_slices(batch.filter(pa.array(langs == lang)).column("text")):
                    code = np.zeros(max(0, len(data) - order), np.int64)
                    for i in range(order + 1):
                        code = code << 8 | LOWER[data[i:i + len(code)]]
                    inside = np.ones(len(code), bool)
                    for i in range(1, order + 1):  # runs that reach into the next text
                        ends = starts[1:-1] - i
                        inside[ends[(ends >= 0) & (ends < len(code))]] = False
                    grams, n = np.unique(code[inside], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    ship_package(labelled.sparkSession)
    return (labelled.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


@dataclass
class ContextTrees:
    """The languages' trees, laid over each other.

    Node 0 of every depth is "not seen".  ``child[d][node, symbol]`` leads one
    byte deeper.  ``bits[d][node]`` is the cost per language of the node's last
    byte after the bytes before it, and ``escape[d][node]`` what it costs to
    leave the node as a context.
    """

    languages: list[str]
    symbol: np.ndarray
    child: list[np.ndarray]
    bits: list[np.ndarray]
    escape: list[np.ndarray]

    @classmethod
    def build(cls, counts: pd.DataFrame, order: int) -> ContextTrees:
        languages = sorted(counts["lang"].unique())
        column = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
        codes, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
        last = codes & 255
        symbol = np.zeros(256, np.int64)
        symbol[np.unique(np.concatenate([codes >> 8 * i & 255 for i in range(order + 1)] or [last]))] = 1
        symbol = np.where(symbol, np.cumsum(symbol), 0)
        width = int(symbol.max()) + 1
        child, bits, escape = [], [], []
        grams_before = np.zeros(1, np.int64)
        lower = None
        for depth in range(order + 1):  # runs of depth + 1 bytes
            mask = (1 << 8 * (depth + 1)) - 1
            tails = codes & mask  # the last bytes of each run
            heads = codes >> 8 * (order - depth)  # every run of the corpus is some run's head or tail
            grams = np.unique(np.concatenate([tails, heads]))
            seen = np.zeros((len(grams) + 1, len(languages)))
            np.add.at(seen, (np.searchsorted(grams, tails) + 1, column), n)
            context = np.searchsorted(grams_before, grams >> 8) + (depth > 0)
            table = np.zeros((len(grams_before) + (depth > 0), width), np.int32)
            table[context, symbol[grams & 255]] = np.arange(1, len(grams) + 1)
            total, kinds = np.zeros((len(table), len(languages))), np.zeros((len(table), len(languages)))
            np.add.at(total, context, seen[1:])
            np.add.at(kinds, context, (seen[1:] > 0).astype(np.float64))
            leave = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0.0)
            shorter = np.full((len(grams), len(languages)), 8.0) if lower is None else lower(grams)
            with np.errstate(divide="ignore"):
                own = -np.log2(seen[1:] / np.maximum(total + kinds, 1)[context])
            cost = np.where(seen[1:] > 0, own, leave[context] + shorter)
            child.append(table)
            escape.append(leave.astype(np.float32))
            bits.append(np.vstack([np.zeros(len(languages)), cost]).astype(np.float32))
            lower = lambda deeper, g=grams, c=cost, m=mask: c[np.searchsorted(g, deeper & m)]
            grams_before = grams
        return cls(languages, symbol, child, bits, escape)

    def code_lengths(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits per text and language."""
        symbols = self.symbol[LOWER].astype(np.int32)[data]
        first = starts[:-1][starts[:-1] < len(data)]
        nodes = [np.zeros(len(data), np.int32)]
        for table in self.child:
            before = np.zeros(len(data), np.int32)
            if len(nodes) > 1:
                before[1:] = nodes[-1][:-1]
                before[first] = 0
            nodes.append(table.ravel().take(before * table.shape[1] + symbols))
        cost = self.bits[-1].take(nodes[-1], axis=0)
        left = np.flatnonzero(nodes[-1] == 0)
        for depth in range(len(self.child) - 1, 0, -1):
            before = nodes[depth][left - 1]
            before[np.isin(left, first)] = 0
            node = nodes[depth][left]
            cost[left] += self.escape[depth][before] + self.bits[depth - 1][node]
            left = left[node == 0]
        cost[left] += self.escape[0][0] + 8
        return sums_between(cost, starts)


def train(labelled: DataFrame, order: int = 3, texts_per_language: int = 1000) -> ContextTrees:
    """Fit the trees on ``doc_id, text, lang`` rows whose text and language are known.

    At most ``texts_per_language`` texts of each language are read, chosen by a
    hash of the id, so that the ids that are broadcast and the statistics that
    reach the driver are bounded.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    order_by = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # a language's smallest hashes lie below a bound that its size gives, so few ids are sorted
    enough = texts_per_language + 6 * texts_per_language ** 0.5 + 10
    # one row per language, and the model itself holds all languages in memory
    sizes = F.broadcast(known.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("texts")))
    low = known.select("doc_id", "lang").join(sizes, F.col("lang") == F.col("of")).where(
        (F.xxhash64("doc_id").cast("double") + 2.0 ** 63) * F.col("texts") <= enough * 2.0 ** 64)
    chosen = (low.withColumn("place", F.row_number().over(order_by))
              .where(F.col("place") <= texts_per_language).select("doc_id"))
    counts = gram_counts(known.join(F.broadcast(chosen), "doc_id", "left_semi"), order).toPandas()
    return ContextTrees.build(counts, order)


def _without_letters(texts: pa.Array, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    none = sums_between(ASCII_LETTER[data].astype(np.uint8), starts) == 0
    for i in np.flatnonzero(none):
        none[i] = not any(map(str.isalpha, texts[int(i)].as_py() or ""))
    return none


def predict(docs: DataFrame, model: ContextTrees) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the winner's share of the probability (0 to 1), to each row.

    Whole texts are read.  A NULL text or one without a letter is ``und`` with
    score 0, as is every text if the model knows no language.  Ties go to the
    language that comes first in the alphabet.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        languages = np.array([*trees.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = batch.column("text")
            best, score = np.full(len(texts), len(trees.languages)), np.zeros(len(texts))
            for rows, data, starts in byte_slices(texts) if trees.languages else ():
                bits = trees.code_lengths(data, starts)
                known = ~_without_letters(texts[rows], data, starts)
                share = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                best[rows] = np.where(known, bits.argmin(axis=1), len(trees.languages))
                score[rows] = np.where(known, share, 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages[best], pa.string()), pa.array(score)],
                [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(name, schema)
