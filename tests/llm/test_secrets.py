import random

from corpus import DOC_SCHEMA, frame, rows_of
from pyspark.sql import functions as F

from pitlane.llm.secrets import base_spans, find_secrets, learn_format


def hexes(rng, n):
    return "".join(rng.choices("0123456789abcdef", k=n))


def test_patterns():
    # all credentials here are made up
    text = 'é Token: "abcdefgh1" password=short AKIAABCDEFGHIJKL x' + "0f" * 16 + " secret: api_key: abcdefghijkl"
    kinds = [(text[s:e], k) for s, e, k in base_spans(text)]
    assert kinds == [('Token: "abcdefgh1', "assign"), ("AKIAABCDEFGHIJKL", "access"), ("0f" * 16, "hex")]
    assert base_spans("toKen=abcdefghij") == []


def test_learned_format_finds_unlabelled_credentials(spark):
    rng = random.Random(4)
    texts = [f"words secret={hexes(rng, 24)} more" for _ in range(300)]
    model = learn_format(frame(spark, rows_of(texts)))
    bare = hexes(rng, 24)
    odd = [f"see {bare}!", "averyveryverylongword1 mail6.example-site.com", None, "", "w " * 60000 + bare, f"see {bare}!"]
    docs = frame(spark, rows_of(odd)).withColumn("spans", F.lit("x"))
    got = [[(s.start, s.end, s.kind) for s in r.spans] for r in find_secrets(docs, model).collect()]
    assert got == [[(4, 28, "format")], [], [], [], [(120000, 120024, "format")], [(4, 28, "format")]]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], DOC_SCHEMA)
    model = learn_format(empty)
    assert find_secrets(empty, model).count() == 0
    assert find_secrets(frame(spark, rows_of(["token=abcdefgh12"])), model).first().spans[0].kind == "assign"


def test_short_credentials_without_digits(spark):
    # all credentials here are made up
    rng = random.Random(5)
    *known, bare = ["".join(rng.choices("BCDFGHJKLMNPQRSTVWXZ", k=10)) for _ in range(301)]
    model = learn_format(frame(spark, rows_of([f"words secret={value} more" for value in known])))
    found = find_secrets(frame(spark, rows_of([f"see {bare} somewhere", "ordinary sentences"])), model).orderBy("doc_id").collect()
    assert [[(s.start, s.end, s.kind) for s in r.spans] for r in found] == [[(4, 14, "format")], []]
