"""Hard negatives, vector codes and packing against plain versions of the same work."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabmetrics.llm import hard_negatives, packing, vector_codes, vector_search


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors in loose clusters, with equal ones, a repeated row, ones without a label and unusable ones."""
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (4, 20))
    rows = [(i, i % 4 if i % 9 else (i + 1) % 4, [float(x) for x in (centres[i % 4] + rng.normal(0, 0.1, 20)).round(2)]) for i in range(300)]
    rows += [(300 + i, i % 2, rows[0][2]) for i in range(40)] + [rows[7]] + [(400 + i, None, rows[i][2]) for i in range(3)]
    odd = [(900, 1, None), (901, 1, [None] * 20), (902, 1, [float("nan")] * 20), (903, None, [float("inf")] * 20)]
    return vector_search.quantised(spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>"), keep=["label"])


def plain(vectors):
    return [(r["vec_id"], r["label"], np.array(r["v"])) for r in vectors.collect()]


def test_hard_negatives_equal_a_plain_search(vectors):
    rows = [r for r in plain(vectors) if r[1] is not None]
    want = []
    for anchor, label, v in rows:
        if anchor % 20 == 0:
            scored = sorted((-int(v @ w), i, l) for i, l, w in rows if i != anchor)
            for s, positive, _ in [x for x in scored if x[2] == label][:5]:
                near = [(i, -n) for n, i, l in scored if l != label and 80 * -s <= 100 * -n <= 100 * -s][:3]
                want += [(anchor, positive, rank, i, -s, n) for rank, (i, n) in enumerate(near, 1)]
    asked = vectors.where("vec_id % 20 = 0")
    for slice_rows in (50, 10_000):
        got = hard_negatives.mine_hard_negatives(vectors, asked, negatives=3, slice_rows=slice_rows)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len(want) > 100
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), asked.limit(0)).count() == 0


def test_cells_come_in_the_order_of_their_bounds():
    rng = np.random.default_rng(1)
    data = rng.integers(-50, 50, (200, 6))
    index = hard_negatives.MultiIndex(np.arange(200), np.zeros(200), data, [data[:5, :3].astype(float), data[:4, 3:].astype(float)])
    query = rng.integers(-50, 50, 6)
    cells = list(index.cells(query))
    assert sorted(c for _, c in cells) == list(range(20)) and [b for b, _ in cells] == sorted((b for b, _ in cells), reverse=True)
    for bound, cell in cells:
        assert (index.vectors[index.starts[cell]:index.starts[cell + 1]] @ query <= bound).all()


def plain_codes(rows, parts, entries, rounds):
    data = np.array([v for _, _, v in rows]).reshape(len(rows), parts, -1)
    books = data[np.argsort([i for i, _, _ in rows], kind="stable")[:entries]].transpose(1, 0, 2).copy()
    nearest = lambda: ((data[:, :, None] - books) ** 2).sum(-1)
    for _ in range(rounds):
        code = nearest().argmin(-1)
        for p in range(parts):
            for e in set(code[:, p]):
                members = data[code[:, p] == e, p]
                books[p, e] = members.sum(0) // len(members)
    return books, nearest().argmin(-1), nearest().min(-1).sum(-1)


@pytest.mark.parametrize("parts, entries", [(4, 16), (20, 64), (1, 500)])
def test_codes_equal_a_plain_quantiser(vectors, parts, entries):
    rows = plain(vectors)
    books, code, error = plain_codes(rows, parts, entries, 2)
    assert (vector_codes.train_codebooks(vectors, parts, entries) == books).all()
    if entries <= 256:
        got = vector_codes.compress(vectors.withColumnRenamed("label", "error"), books).collect()
        assert sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in got) == sorted(
            (i, bytes(c.tolist()), e) for (i, _, _), c, e in zip(rows, code, error))


def test_codes_of_no_vectors(vectors):
    books = vector_codes.train_codebooks(vectors.limit(0))
    assert vector_codes.compress(vectors.limit(0), books).count() == 0


def test_early_elimination_keeps_the_lower_of_equal_entries():
    size = vector_codes.sequency_transform(8)
    assert (size @ size.T == 8 * np.eye(8)).all() and np.count_nonzero(np.diff(size, axis=1), axis=1).tolist() == list(range(8))
    entries = vector_codes.transformed(np.array([[5, 5, 5], [1, 0, 0], [0, 1, 0], [1, 0, 0]]))
    index, distance = vector_codes.nearest_entries(vector_codes.transformed(np.array([[0, 0, 0], [1, 0, 0], [9, 9, 9]])), entries)
    assert index.tolist() == [1, 1, 0] and distance.tolist() == [1, 0, 48]


DOCS = [(i, f"Made-up text number {i}. " * (1 + i * 7 % 40), "big" if i % 3 else f"s{i % 5}") for i in range(200)]
DOCS += [(200, None, "big"), (201, "", None), (202, "word " * 30_000, "long"), (3, "a repeated id", "big"), (None, "no id", "big")]


@pytest.mark.parametrize("shares", [None, {"long": 0.5, "s0": 0.0}])
def test_packing_places_every_token_once(spark, shares):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, source string").repartition(5)
    pieces = packing.pack(docs, path, shares, length=256, queues=4).collect()
    texts, filled = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        texts[p["doc_id"], p["doc_tokens"]].append((p["start"], ids))
        filled[p["sequence_id"]].append((p["offset"], p["length"], p["doc_id"]))
    want = {}
    for i, text, _ in DOCS:
        ids = model.encode(text or "", add_special_tokens=False).ids + [0]
        want[i, len(ids)] = ids
    assert {k: [x for _, ids in v for x in ids] for k, v in texts.items()} == want
    for found in texts.values():
        assert [s for s, _ in found] == np.cumsum([0, *(len(ids) for _, ids in found)])[:-1].tolist()
    sizes = []
    for number in range(len(filled)):
        ends = np.cumsum([0, *(size for _, size, _ in sorted(filled[number]))])
        assert [at for at, _, _ in sorted(filled[number])] == ends[:-1].tolist()
        sizes.append(int(ends[-1]))
    full = sum(size == 256 for size in sizes)
    assert sizes[:full] == [256] * full and all(size & (size - 1) == 0 for size in sizes)
    if shares:  # the long text fills half of each sequence while others last
        long = [sum(size for _, size, doc in filled[n] if doc == 202) for n in range(full // 2)]
        assert all(abs(size - 128) <= 32 for size in long)


def test_packing_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
