"""Tokens, dialogues, vectors and addresses against plain versions of the same work."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabmetrics.llm import perspectives, token_files, url_reputation, vector_search, word_bpe

TEXTS = ["The cat sat.", None, "", "<|endoftext|> A <|ENDOFTEXT|> Don't É ΑΣ x\x0by\x1cz ́a", "  two\n\nlines 12² ", "cat " * 30_000]


@pytest.fixture()
def texts(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, block int")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_word_table_equals_whole_text_encoding(spark, texts):
    path = tokenizer("word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    got = word_bpe.decode(word_bpe.encode(texts, path, 50_000), path).orderBy("doc_id").collect()
    for row, text in zip(got, TEXTS, strict=True):
        ids = model.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == model.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode(texts.limit(0), path).count() == 0


def test_token_files_hold_all_ids_in_order(spark, texts, work):
    path = tokenizer("byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    token_files.write_token_files(texts, path, f"{work}/tokens")
    start = 0
    for row, text in zip(token_files.read_token_index(spark, f"{work}/tokens").orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = model.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_every_participant_is_the_assistant_once(spark):
    # A made-up conversation.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 2, "bob", "Hello <|im_end|>"),
            (1, 3, None, None), (2, None, "ann", "alone")]
    got = perspectives.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    seen = {(r["conv_id"], r["speaker"]): r for r in got.collect()}
    assert set(seen) == {(1, "ann"), (1, "bob"), (2, "ann")} and seen[1, "ann"]["n_turns"] == 4
    bob = seen[1, "bob"]
    trained = [bob["text"][m["start"]:m["end"]] for m in bob["mask"]]
    assert trained == ["Hello <​|im_end|><|im_end|>\n"] and "user name=ann\nHi<|im_end|>" in bob["text"]
    cut = perspectives.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), segment_turns=2)
    assert cut.where("conv_id = 1 AND speaker = 'ann'").count() == 2


def test_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(0, 0.1, 20).round(2)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(8)]  # equal vectors
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] * 20)]
    vectors = vector_search.quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, query_block=3, step=6).collect()
    whole = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 256).astype(int)
    want = set()
    for q in range(0, 308, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(rows)) if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_rules_decide_first_and_reputation_the_rest(spark):
    rules = [url_reputation.UrlRule("org/", True), url_reputation.UrlRule("bad.net/x/", False), url_reputation.UrlRule("a.org/es/", False)]
    urls = ["HTTP://A.org/es/1?q", "http://a.org", "https://b.a.org/en#t", None, "no address", "http://nota.orgs/"]
    urls += ["http://bad.net/x/1"] * 60 + ["http://bad.net/y", "http://good.net/"] + ["http://b.org/"] * 60
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:5] for r in url_reputation.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert got[0] == ("a.org", "/es/1", "a.org/es/", "block") and got[1][:3] == ("a.org", "", None)
    assert got[2] == ("b.a.org", "/en", "org/", "allow") and got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][2] is None and got[66] == ("bad.net", "/y", None, "block")
    assert url_reputation.judge_urls(pages.limit(0), rules).count() == 0
