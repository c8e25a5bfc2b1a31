from corpus import frame, rows_of

from corpus_pipeline import COLUMNS, known_language


def test_language_stage_names_the_language_of_each_text(spark):
    texts = ["lumo kesi vanta", "grok strin blod", "lumo vanta", "strin grok", None, "", "12 --", "lumo vanta"]
    docs = frame(spark, rows_of(texts, ["aa", "bb", None, None, "aa", None, "bb", None]))
    got = known_language(spark, docs, "")
    assert got.columns == COLUMNS
    assert sorted((r.doc_id, r.lang) for r in got.collect()) == [(0, "aa"), (1, "bb"), (2, "aa"), (3, "bb"), (7, "aa")]


def test_language_stage_keeps_a_corpus_without_named_languages(spark):
    docs = frame(spark, rows_of(["some words", None, "12 --"], [None] * 3))
    assert [(r.doc_id, r.lang) for r in known_language(spark, docs, "").collect()] == [(0, None)]
