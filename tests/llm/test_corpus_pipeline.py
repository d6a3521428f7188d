"""The whole document pipeline on rows made for the test; the password is made up."""

import corpus_pipeline


def test_stages_remove_only_what_they_should(spark, tmp_path):
    say = lambda a, n=60: " ".join(f"{a}{i % 37}x{i}" for i in range(n)) + "."
    item = "Which gateway keeps its readings until the nightly run asks for them? The one on the north wall of the hall."
    rows = [
        (1, say("a"), "en", "s", 0), (2, say("a"), "en", "s", 0), (3, "too short", "en", "s", 0), (4, None, "en", "s", 0),
        (5, say("b") + " " + item, None, "s", 0), (6, say("c") + ' password = "madeup12345"', "en", None, 0),
        (7, "home | news | help | about | more\n" + say("d"), "en", "s", None), (None, say("e"), "en", "s", 0),
        (8, "!! ".join(say("f").split()), "en", "s", 0),
    ]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    extra = ("_words", "n_words", "clean_text", "kept", "_text_hash", "others")  # names that stages use themselves
    docs = docs.selectExpr("*", *(f"concat('own ', doc_id) as {c}" for c in extra))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    assert all(r[c] == (r.doc_id and f"own {r.doc_id}") for r in docs.collect() for c in extra)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts == {1: say("a"), 6: say("c") + " [SECRET]\"", 7: say("d"), None: say("e")}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(texts)
