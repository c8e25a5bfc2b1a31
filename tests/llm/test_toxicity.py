import math
import random
from collections import Counter

import pytest
from corpus import frame, rows_of
from pyspark.sql import functions as F

from pitlane.llm.toxicity import learn_toxicity, learn_words, score_toxicity


def corpus(seed, n):
    """Made-up sentences; the bad ones hold forms of one invented insult."""
    rng = random.Random(seed)
    texts, toxic = [], []
    for _ in range(n):
        words = ["".join(rng.choices(["la", "mi", "to", "ren", "sa"], k=rng.randint(1, 4))) for _ in range(40)]
        bad = rng.random() < 0.3
        if bad:
            for at in rng.sample(range(40), 3):
                words[at] = "Blurg" + rng.choice(["", "o", "ish", "ren", "sa"]) + "!"
        texts.append(" ".join(words))
        toxic.append(int(bad))
    return texts, toxic


def labelled(spark, texts, toxic):
    rows = [(i, t, x) for i, (t, x) in enumerate(zip(texts, toxic))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_held_out_documents(spark):
    texts, toxic = corpus(1, 300)
    known = labelled(spark, texts + [None, ""], toxic + [1, None])
    model = learn_toxicity(known, known)
    fresh, truth = corpus(2, 100)
    docs = frame(spark, rows_of(fresh)).withColumns({"score": F.lit("x"), "seq": F.lit(1)})
    got = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [int(r.score >= 0.5) for r in got] == truth
    odd = [None, "", "42 --", "blurgy", "blurgy", "lami " * 30000]
    scores = [r.score for r in score_toxicity(frame(spark, rows_of(odd)), model).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] == scores[2] < 0.3 < scores[3] == scores[4]
    assert scores[5] < 0.3


def test_nothing_to_learn_from_and_empty_table(spark):
    known = labelled(spark, ["one kind only"], [0])
    model = learn_toxicity(known, known)
    docs = frame(spark, rows_of(["some words"]))
    assert score_toxicity(docs, model).first().score < 0.01
    assert score_toxicity(docs.filter("false"), model).count() == 0


def test_rare_insults_count_in_large_corpora(spark):
    # the invented insult is one word in 110,000 of the toxic texts, which share all others with the ordinary ones
    usual = "lami toren sala mito " * 2500
    texts = [usual] * 420 + [usual + " zwyxqu"] * 20
    model = learn_words(labelled(spark, texts, [0] * 220 + [1] * 220))
    got = score_toxicity(frame(spark, rows_of(["zwyxqu", "lami"])), model).orderBy("doc_id").collect()
    assert got[0].evidence > 0 == got[1].evidence


def plain_evidence(texts, toxic):
    """Evidence of every word, by the formulas written out over plain counts."""
    uses = [Counter(w for text, x in set(zip(texts, toxic)) if x == c for w in set(text.split())) for c in (0, 1)]
    sizes, kinds = [sum(u.values()) for u in uses], [len(u) for u in uses]
    found = {}
    for word in uses[0] | uses[1]:
        n = [u[word] for u in uses]
        shared = sum(n) / sum(sizes)
        chance = [(max(n[c] - 0.75, 0) + 0.75 * kinds[c] * shared) / sizes[c] for c in (0, 1)]
        surplus = 2 * sum(n[c] * math.log(n[c] / (shared * sizes[c])) for c in (0, 1) if n[c])
        if surplus > 9:
            found[word] = math.log(chance[1] / chance[0]) * (1 - 9 / surplus)
    return found


def test_evidence_equals_the_plain_model_and_copies_count_once(spark):
    texts, toxic = corpus(3, 200)
    texts = [t.lower().replace("!", "") for t in texts]
    known = labelled(spark, texts + texts[:1] * 50, toxic + toxic[:1] * 50)
    expected = plain_evidence(texts, toxic)
    words = learn_toxicity(known, known).words.filter("ratio != 0 and word not like '^%'")
    got = {r.word: r.ratio * 1e-6 for r in words.collect()}
    assert len(expected) >= 5
    assert got == pytest.approx(expected, abs=1e-6)
