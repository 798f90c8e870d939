"""Which documents the stages of the corpus pipeline keep."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "слова", None), (3, "12 !?", None), (4, "", None), (5, None, "en")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_documents_without_an_id_are_no_near_copies(spark):
    text = "one two three four five six seven"
    rows = [(1, text, "en"), (2, text, "en"), (None, text, "en"), (None, "quite another text", "en")]
    kept = corpus_pipeline.one_of_near_copies(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, text), (0, "quite another text"), (1, text)]


def test_language_stage_keeps_columns_named_like_its_own(spark):
    rows = [(i, "the cat sat on the mat", "en", 0.123, "mine") for i in range(3)] + [(9, "12", "en", 0.5, "mine")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCS + ", score double, lang_pred string"), "").collect()
    assert sorted(map(tuple, kept)) == rows[:3]


def test_line_stage_brings_the_length_in_line(spark):
    line = "all of these words stand in two documents"
    docs = spark.createDataFrame([(1, line, 41), (2, f"own\n{line}", 45), (3, None, None)], "doc_id long, text string, n_chars long")
    got = corpus_pipeline.without_recurring_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, line, len(line)), (2, "own", 3), (3, None, None)]


def test_benchmark_stage_and_encoding(spark, work):
    item = " ".join(f"word{i}" for i in range(40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"before {item} after", "en"), (2, "clean text", "en"), (3, None, "en")], DOCS)
    kept = corpus_pipeline.without_benchmark_items(spark, docs, work)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    got = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.encoded(spark, kept, work).collect()}
    assert got == {2: 2, 3: 0}


def test_whole_pipeline(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    got = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < got.count() < docs.count() and got.where("n_tokens * 4 != octet_length(ids)").isEmpty()
