"""Texts that strain the operators: very long values, chains of similar lines, columns named like their own."""

import os
import time

import numpy as np

from cabmetrics.llm import decontamination, line_templates, perspectives, pseudonyms, token_files, url_reputation


def docs(spark, texts, **extra):
    columns = ", ".join(["doc_id long", "text string", *(f"`{c}` string" for c in extra)])
    return spark.createDataFrame([(i, t, *extra.values()) for i, t in enumerate(texts)], columns)


def replaced(spark, *texts):
    got = pseudonyms.pseudonymise(docs(spark, texts, _old="a", _new="b"), "key").orderBy("doc_id").collect()
    assert all((r["_old"], r["_new"]) == ("a", "b") for r in got)
    return [r["text"] for r in got]


def test_personal_values_stay_linked_however_they_are_written(spark):
    # Made-up personal data.
    one, two, local, ann, upper = replaced(spark, "+12025550143", "+1 202 555 0143", "202-555-0143", "ann.lee@x.com", "Ann.LEE@x.com")
    assert one[:2] == "+1" and one != "+12025550143"
    assert one[1:] == two[1:].replace(" ", "") == "1" + local.replace("-", "")
    assert ann == upper.lower() != "ann.lee@x.com" and upper[:1].isupper() and upper[4:7].isupper()


def test_card_after_other_groups_of_four_digits_is_replaced(spark):
    # Made-up personal data.
    card, other = "4111 1111 1111 1111", "4012 8888 8888 1881"
    alone, second, *got = replaced(spark, card, other, f"ref 1234 {card}", f"1234 5678 {card} 2027", f"{card} {other}", f"1234 {card} 123")
    assert card != alone and got == [f"ref 1234 {alone}", f"1234 5678 {alone} 2027", f"{alone} {second}", f"1234 {alone} 123"]


def test_a_very_long_address_takes_no_stack_and_little_time(spark):
    # Made-up personal data.
    long = "ann@ab" + ".c-d.ab" * 150_000 + ".com"
    start = time.monotonic()
    got = replaced(spark, long, "a" * 1_000_000 + "@x.com", "1234 " * 200_000)
    assert time.monotonic() - start < 60
    assert got[0] != long and got[0].endswith(long[3:]) and len(got[0]) == len(long)
    assert got[1:] == ["a" * 1_000_000 + "@x.com", "1234 " * 200_000]


def plain_drop(lines):
    """Lines in the order of their documents; drop those that agree with an earlier kept one in all but two of eight parts."""
    kept, out = [], []
    for line in lines:
        tokens = line.split()
        gone = any(k[:4] == tokens[:4] and sum(a != b for a, b in zip(k, tokens)) <= 2 for k in kept)
        out.append("" if gone else line)
        if not gone:
            kept.append(tokens)
    return out


def test_lines_are_dropped_only_for_lines_that_stay(spark):
    a = "one two three four a b c d e f g h"
    b, c = a.replace(" a b ", " A B "), a.replace(" a b c d ", " A B C D ")
    got = line_templates.drop_recurring_lines(docs(spark, [a, b, c], _gone="x", _flags="y")).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [a, "", c] and {(r["_gone"], r["_flags"]) for r in got} == {("x", "y")}
    rng = np.random.default_rng(6)
    lines = ["one two three four " + " ".join("ab"[x] + str("xyz"[y % 3]) for x, y in zip(rng.integers(0, 2, 8), range(8))) for _ in range(150)]
    got = line_templates.drop_recurring_lines(docs(spark, lines)).orderBy("doc_id").collect()
    want = plain_drop(lines)
    assert [r["text"] for r in got] == want and 3 < sum(map(bool, want)) < 60


def test_a_very_long_token_takes_little_time(spark):
    long = "one two three four five " + "x" * 1_000_000
    start = time.monotonic()
    got = line_templates.drop_recurring_lines(docs(spark, [long + " 7", long, long + " 8", None, ""])).orderBy("doc_id").collect()
    assert time.monotonic() - start < 60
    assert [len(r["text"] or "") for r in got] == [len(long) + 2, len(long), 0, 0, 0]


def item_words(rng, n):
    return " ".join(f"w{x}" for x in rng.integers(0, 3000, n))


def test_item_index_finds_what_a_plain_comparison_finds():
    rng = np.random.default_rng(8)
    items = [(i, item_words(rng, 30)) for i in range(300)]
    changed = [text.replace(" w1", " x", 1) for _, text in items[:100]]
    data = np.frombuffer(" ".join(changed + [item_words(rng, 3000)]).encode(), np.uint8)
    words, _ = decontamination.word_hashes(data, np.array([0, len(data)]))
    index = decontamination.build_index(items, 5, 11)
    got = sorted((item.id, at) for item, at in decontamination.candidates(words, index, 11))
    want = []
    for group in index:
        _, prints = next(decontamination.window_prints(decontamination.shingles(words, 2), [group.width]))
        near = np.bitwise_count(prints[:, None] ^ group.prints) <= 11
        want += [(group.items[j].id, int(i)) for i, j in zip(*np.nonzero(near))]
    assert got == sorted(want) and len({i for i, _ in got}) >= 95


def test_many_items_do_not_slow_the_search_in_proportion():
    rng = np.random.default_rng(9)
    data = np.frombuffer(item_words(rng, 100_000).encode(), np.uint8)
    words, _ = decontamination.word_hashes(data, np.array([0, len(data)]))
    took = []
    for n in (400, 8000):
        index = decontamination.build_index([(i, item_words(rng, 30)) for i in range(n)], 5, 11)
        start = time.process_time()
        sum(1 for _ in decontamination.candidates(words, index, 11))
        took.append(time.process_time() - start)
    assert took[1] < 12 * took[0]


def test_files_follow_their_documents_not_their_names(spark, work):
    # Two files whose names sort against the order of their documents.
    rows = [(5, [1, 2, 0]), (6, [3, 0])], [(1, [7, 7, 7, 0])]
    for i, part in enumerate(rows):
        spark.createDataFrame(part, "doc_id long, ids array<int>").coalesce(1).write.mode("append").orc(f"{work}/{i}")
    for i in range(2):
        name = next(f for f in os.listdir(f"{work}/{i}") if f.endswith(".orc"))
        os.makedirs(f"{work}/all", exist_ok=True)
        os.link(f"{work}/{i}/{name}", f"{work}/all/part-{i}.orc")
    got = token_files.read_token_index(spark, f"{work}/all").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["start"]) for r in got] == [(1, 0), (5, 4), (6, 7)]


def test_long_dialogues_are_handed_on_piece_by_piece(spark):
    # A made-up conversation.
    turns = spark.createDataFrame([(1, i, "ann" if i % 2 else "bob", f"turn {i} " * 50) for i in range(40)], "conv_id long, turn long, role string, text string")
    ways = [perspectives.rotate_perspectives(turns, segment_turns=8, most_chars=n).drop("mask") for n in (1, 1 << 22)]
    assert ways[0].count() == 10 and ways[0].exceptAll(ways[1]).isEmpty()
    assert perspectives.rotate_perspectives(turns.limit(0)).count() == 0


def test_suffixes_of_registered_names_are_a_setting(spark):
    hosts = spark.createDataFrame([("a.b.co.zz", 1, 1, 0)], "host string, pages long, labelled long, blocked long")
    domain = lambda **x: url_reputation.host_reputation(hosts, url_reputation.Reputation(**x)).first()["domain"]
    assert domain() == "co.zz" and domain(suffixes=("co.zz",)) == "b.co.zz"
