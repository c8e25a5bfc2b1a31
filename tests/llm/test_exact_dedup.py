from collections import defaultdict
from hashlib import sha256

from corpus import DOC_SCHEMA, frame, rows_of
from pyspark.sql import functions as F

from pitlane.llm.exact_dedup import exact_dedup

LONG = "ab cd " * 40
TEXTS = ["one", "", None, "One", "one", LONG, LONG + "x", LONG, "x" + LONG, "é" * 30, "é" * 30, "one ", LONG + "x"]


def expected(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    return {
        (i, max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


def test_groups_equal_texts_of_any_length(spark):
    rows = rows_of(TEXTS)
    got = exact_dedup(frame(spark, rows), block_bytes=16).collect()
    assert {tuple(r) for r in got} == expected(rows)
    assert len(got) == len(rows)


def test_names_stay_distinct_when_digests_clash(spark, monkeypatch):
    real = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda seed, block: real(seed, block) % 2)
    rows = rows_of(TEXTS[:5])
    got = exact_dedup(frame(spark, rows), digest_longs=1).collect()
    assert {tuple(r) for r in got} == expected(rows)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = rows_of(["a", "b", "a"]) + [(0, "a", "en", "s0", 1), (None, "b", None, None, None), (None, "c", None, None, None)]
    docs = frame(spark, rows).withColumns({"name": F.lit(1), "block": F.lit(2), "keep_id": F.lit(3), "id": F.lit(4)})
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup(docs).collect()}
    assert got == {(0, 2, 2, False), (2, 2, 2, True), (1, 1, 2, True), (None, 1, 2, False), (None, None, 1, True)}


def test_empty_table(spark):
    assert exact_dedup(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
