import random

from corpus import DOC_SCHEMA, frame, rows_of
from pyspark.sql import functions as F

from pitlane.llm.language import identify_languages, learn_languages

STEMS = {"aa": ["lumo", "kesi", "vanta", "ori"], "bb": ["grok", "strin", "blod", "kurz"]}


def corpus(seed, n):
    """Made-up languages that share no syllables."""
    rng = random.Random(seed)
    texts, langs = [], []
    for _ in range(n):
        lang = rng.choice(sorted(STEMS))
        texts.append(" ".join("".join(rng.choices(STEMS[lang], k=rng.randint(1, 3))).title() for _ in range(12)) + ".")
        langs.append(lang)
    return texts, langs


def test_held_out_documents_and_unseen_words(spark):
    texts, langs = corpus(1, 200)
    odd = [(900, None, "aa", None, 0), (901, "lumo", None, None, 0), (902, "", "bb", None, 0), (903, "12 --", "cc", None, 0)]
    model = learn_languages(frame(spark, rows_of(texts, langs) + odd))
    assert model.languages == ["aa", "bb"]
    fresh, truth = corpus(2, 100)
    docs = frame(spark, rows_of(fresh, truth)).withColumns({"score": F.lit("x"), "word": F.lit(1)})
    got = identify_languages(docs, model).collect()
    assert [r.lang_pred for r in got] == truth
    assert all(0.5 < r.score <= 1 for r in got)


def test_odd_texts(spark):
    texts, langs = corpus(1, 50)
    model = learn_languages(frame(spark, rows_of(texts, langs)))
    odd = [None, "", "12 ½ -- _", "漢字", "lumokesi " * 30000, "lumo", "lumo"]
    got = [r.lang_pred for r in identify_languages(frame(spark, rows_of(odd)), model).collect()]
    assert got == ["und", "und", "und", "aa", "aa", "aa", "aa"]


def test_nothing_to_learn_from_and_empty_table(spark):
    empty = spark.createDataFrame([], DOC_SCHEMA)
    model = learn_languages(empty)
    assert identify_languages(empty, model).count() == 0
    assert [r.lang_pred for r in identify_languages(frame(spark, rows_of(["some words"])), model).collect()] == ["und"]


def test_rare_words_count_by_their_frequency(spark):
    # "mokara" is a word of aa only, though most of its letters are usual in bb; it is one word in 300,000
    texts = ["lumo kesi " * 75000 + "mokara", "mokari " * 150000]
    model = learn_languages(frame(spark, rows_of(texts, ["aa", "bb"])))
    got = identify_languages(frame(spark, rows_of(["mokara"])), model).first()
    assert got.lang_pred == "aa"
