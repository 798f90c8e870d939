"""Language, duplicate, benchmark and pseudonym operators against plain versions of themselves."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cabmetrics.llm import decontamination, language_id, line_templates, pseudonyms, simhash_dedup

DOCS = "doc_id long, text string, score string, first string"


def docs(spark, *texts):
    """Rows with two extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def words(seed, n):
    rng = np.random.default_rng(seed)
    return [f"w{x}" for x in rng.integers(0, 5000, n)]


def test_personal_values_become_linked_valid_pseudonyms(spark):
    # Made-up personal data.
    text = ("card 4111 1111 1111 1111, again 4111111111111111, not 4111111111111112; born 1985-02-28 or 28.02.1985, "
            "not 1985-02-30; from 97.51.17.173, ssn 123-45-6789, +1 (017) 555-7713, joe.d42@mail.example.com")
    got = pseudonyms.pseudonymise(docs(spark, text, "mail joe.d42@mail.example.com", None, "", "x" * 100_000), "key").orderBy("doc_id").collect()
    new = got[0]["text"]
    cards = re.findall(r"card ([\d ]+), again (\d+), not (\d+)", new)[0]
    assert cards[0].replace(" ", "") == cards[1] != "4111111111111111" and cards[2] == "4111111111111112"
    luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(cards[1])))
    assert luhn % 10 == 0
    year, month, day = re.search(r"born (\d{4})-(\d\d)-(\d\d)", new).groups()
    assert f"{day}.{month}.{year}" in new and "1985-02-30" in new and got[0]["n_pseudonyms"] == 8
    for old in ("1985-02-28", "97.51.17.173", "123-45-6789", "555-7713", "joe.d42"):
        assert old not in new
    assert got[1]["text"].split()[1] in new and got[2]["text"] is None and got[3]["text"] == ""
    assert got[4]["text"] == "x" * 100_000 and got[4]["n_pseudonyms"] == 0
    assert pseudonyms.pseudonymise(docs(spark).limit(0), "key").count() == 0


def test_values_next_to_other_numbers_are_replaced_alone(spark):
    # Made-up personal data.
    card, phone, ssn = "4111 1111 1111 1111", "+1 (017) 555-7713", "123-45-6789"
    plain = "4111111111111111"
    cases = [([card], "{} 12/25"), ([card], "{} 123"), ([plain], "{} 123"), ([plain], "12 {} 12/25"), ([card], "12 {}"),
             ([phone, ssn], "{} {}"), ([ssn, phone], "{} {}"), (["202-555-0143"], "{} 1200"), (["202-555-0143"], "1200 {}"),
             ([card, "4012 8888 8888 1881"], "{} {}"), ([plain, ssn], "{} {}"), ([phone], "{} 1200"),
             (["+44 20 7946 0958"], "{} 1200"), ([card, "1985-02-28"], "{} {}")]
    alone = sorted({v for values, _ in cases for v in values})
    got = pseudonyms.pseudonymise(docs(spark, *alone, *[form.format(*values) for values, form in cases]), "key").orderBy("doc_id").collect()
    new = {v: r["text"] for v, r in zip(alone, got)}
    assert all(v != new[v] for v in alone)
    assert [r["text"] for r in got[len(alone):]] == [form.format(*[new[v] for v in values]) for values, form in cases]


def test_permutations_lose_no_value(spark):
    new = spark.range(17 * 43).select(pseudonyms.permute_number(F.col("id"), (17, 43), "k", "t"))
    assert sorted(r[0] for r in new.collect()) == list(range(17 * 43))


def test_languages_are_told_apart_on_held_out_text(spark):
    kinds = {"aa": "the cat sat on the mat with that hat", "bb": "le chat est sur une table avec son chapeau"}
    rng = np.random.default_rng(1)
    say = lambda lang: " ".join(rng.permutation(kinds[lang].split()))
    train = spark.createDataFrame([(i, say(g), g) for i in range(40) for g in kinds] + [(99, None, "aa"), (98, "x", None)],
                                  "doc_id long, text string, lang string")
    model = language_id.train(train)
    test = docs(spark, say("aa"), say("bb"), None, "", "12 !?", say("aa") * 3000)
    got = [(r["lang_pred"], r["score"]) for r in language_id.predict(test, model).orderBy("doc_id").collect()]
    assert [g for g, _ in got] == ["aa", "bb", "und", "und", "und", "aa"] and all(0 <= s <= 1 for _, s in got)
    assert language_id.predict(test.limit(0), model).count() == 0
    untrained = language_id.train(train.limit(0))
    assert {r["lang_pred"] for r in language_id.predict(test, untrained).collect()} == {"und"}


def test_recurring_templates_stay_in_their_first_document(spark):
    line = "User {} logged in from Berlin today"
    got = line_templates.drop_recurring_lines(docs(
        spark, line.format(7) + "\nshort line", "own words stand in here\n" + line.format(12), line.format(3) + "\n" + line.format(3),
        None, "", "short line")).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [line.format(7) + "\nshort line", "own words stand in here", "", None, "", "short line"]
    assert [r["n_dropped"] for r in got] == [0, 1, 2, 0, 0, 0] and got[0]["first"] == "y"
    assert line_templates.drop_recurring_lines(docs(spark).limit(0)).count() == 0


def letter_words(seed, n):
    return [w.translate(str.maketrans("0123456789", "abcdefghij")) for w in words(seed, n)]


def test_more_copies_bring_no_dropped_line_back(spark):
    line = letter_words(5, 20)
    changed = [" ".join(line[:at] + ["new"] + line[at + 1:]) for at in (5, 9, 12, 15, 18)]
    for n in range(1, 6):
        got = line_templates.drop_recurring_lines(docs(spark, " ".join(line), *changed[:n])).orderBy("doc_id").collect()
        assert [r["n_dropped"] for r in got] == [0] + [1] * n
    far = " ".join(line[:4] + letter_words(6, 8) + line[12:])
    got = line_templates.drop_recurring_lines(docs(spark, " ".join(line), far, *changed)).orderBy("doc_id").collect()
    assert [r["n_dropped"] for r in got] == [0, 0] + [1] * 5


def test_short_lines_of_several_documents_stay_in_the_first(spark):
    note = "All rights reserved."
    texts = [f"Home\n\n{note}", f"{note}\n\nPage 1\n{note}", f"Page 2\n \n {note}\r", "Home\nPage 3\n\nend"]
    got = line_templates.drop_recurring_lines(docs(spark, *texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [texts[0], "\nPage 1", "Page 2\n ", texts[3]]
    got = line_templates.drop_recurring_lines(docs(spark, *texts), short_documents=2).orderBy("doc_id").collect()
    assert got[3]["text"] == "Page 3\n\nend"


def test_rows_of_numbers_are_compared_by_their_full_text(spark):
    rows = ["12 40 33 18 95 61", "2021 4.5 3.2 8.8 9.1 7", "12 40 33 18 95 61", "total of 7 9 12 items"]
    got = line_templates.drop_recurring_lines(docs(spark, *rows, "total of 8 3 55 items")).orderBy("doc_id").collect()
    assert [r["n_dropped"] for r in got] == [0, 0, 1, 0, 0]


def plain_simhash(text):
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(bytes(simhash_dedup.LOWER)))
    runs = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("limit", [20_000, 3])
def test_near_copies_group_as_all_pairs_would(spark, limit, monkeypatch):
    texts = [None, "", " \n", "one", "One", "two words"]
    for seed in range(12):
        base = words(seed, 300)
        texts += [" ".join(base[:i * 7] + [f"new{i}"] + base[i * 7:]) for i in range(6)] + [" ".join(base)] * 2
    search = simhash_dedup.near_links
    monkeypatch.setattr(simhash_dedup, "near_links", lambda nodes, distance: search(nodes, distance, limit))
    got = simhash_dedup.near_duplicates(docs(spark, *texts)).orderBy("doc_id").collect()
    prints = [plain_simhash(t) for t in texts]
    assert [r["fingerprint"] for r in got] == [f"{p:016x}" for p in prints]
    group = list(range(len(texts)))
    while True:
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
        if new == group:
            break
        group = new
    assert [r["component_id"] for r in got] == group


def test_benchmark_items_are_found_in_full_and_changed(spark):
    item = words(1, 50)
    near, far = item[2:] + ["x", "y"], item[:20] + words(2, 30)
    text = lambda inner: " ".join(words(3, 200) + inner + words(4, 200))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "word")], "item_id long, text string")
    found = decontamination.find_items(docs(spark, text(item), text(near), text(far), None, "", " ".join(item).upper()), bench)
    assert {(r["doc_id"], r["item_id"], r["similarity"] == 1) for r in found.collect()} == {(0, 1, True), (1, 1, False), (5, 1, True)}
    assert decontamination.find_items(docs(spark, "a b"), bench.limit(0)).count() == 0
