"""Small documents that the corpus tests build, odd ones included. All texts are made up for the tests."""

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def rows_of(texts, langs=None, sources=None):
    """Document rows with ids from 0, in the order of the texts."""
    return [
        (i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA)
