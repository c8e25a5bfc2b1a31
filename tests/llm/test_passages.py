import random

from corpus import DOC_SCHEMA, frame, rows_of
from pyspark.sql import functions as F

from pitlane.llm.passages import remove_repeated_passages, spread_large_anchors


def brute(texts, window):
    """Words that stay, judging every window against those of all earlier documents."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        grams = [tuple(words[a : a + window]) for a in range(len(words) - window + 1)]
        gone = {a + k for a, g in enumerate(grams) if g in seen for k in range(window)}
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
        seen |= set(grams)
    return out


def test_removes_what_brute_force_removes(spark):
    rng = random.Random(7)

    def words(n):
        return [rng.choice("ab") * rng.randint(1, 3) for _ in range(n)]

    shared = [words(rng.randint(4, 40)) for _ in range(6)]
    texts = []
    for _ in range(80):
        parts = [w for _ in range(rng.randint(0, 4)) for w in (rng.choice(shared) if rng.random() < 0.6 else words(20))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += [None, "", texts[0], "é " * 40, "é " * 40, "long x y z " * 20000, " ".join(shared[0])]
    docs = frame(spark, rows_of(texts)).withColumns({"words": F.lit(1), "anchor": F.lit("x"), "id": F.lit(3)})
    got = remove_repeated_passages(docs, window_words=7, shard_stretches=100).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute(dict(enumerate(texts)), 7)
    assert len(got) == len(texts)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = " ".join(map(str, range(20)))
    docs = frame(spark, rows_of([text]) + rows_of([text]) + [(None, text, None, None, None), (None, "a b", None, None, None), (0, "a", None, None, None)])
    got = sorted((r.doc_id is None, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(False, 0), (False, 0), (False, 0), (True, 0), (True, 20)]
    assert remove_repeated_passages(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


def test_a_common_phrase_does_not_fill_a_shard(spark):
    # 60 stretches around one phrase, all with its anchor; every third repeats the one before
    rows = [(i, 5, 9, 7, " ".join([f"a{i - (i % 3 == 1)}", "b", "very", "common", "phrase", "in", "all", "c", f"d{i}"]).encode()) for i in range(60)]
    rows.append((99, 0, 7, 8, b"a few words with another anchor here"))
    parts = spark.createDataFrame(rows, "doc_id bigint, start int, n int, anchor bigint, words binary")
    parts = parts.withColumn("digest", F.unhex(F.md5("words")))
    got = spread_large_anchors(parts, 7, 50).select("doc_id", "start", "n", "anchor", "words").collect()
    cut = [(i, 5 + a, 7, b" ".join(w.split()[a : a + 7])) for i, _, _, _, w in rows[:60] for a in range(3)]
    assert sorted((r.doc_id, r.start, r.n, bytes(r.words)) for r in got if r.doc_id < 99) == sorted(cut)
    keys = {(r.anchor, bytes(r.words)) for r in got}
    assert len({a for a, _ in keys}) == len({w for _, w in keys}) == len(keys)
    rng = random.Random(3)
    texts = [" ".join(rng.choices("uvw", k=6) + ["very", "common", "phrase", "here"] + rng.choices("xyz", k=6)) for _ in range(90)]
    left = remove_repeated_passages(frame(spark, rows_of(texts)), window_words=7, shard_stretches=5).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in left} == brute(dict(enumerate(texts)), 7)
