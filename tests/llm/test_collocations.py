"""Collocations against a plain count of every word sequence (all texts made up for the tests)."""

import random
import re
from collections import Counter

import pytest

from corpus import frame, rows_of
from pitlane.llm import collocations as c


def plain(rows, min_count, percent, top):
    """The same report from counts of all sequences of one to four words."""
    counts, words = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang if lang is not None else "und"
        lower = "".join(chr(ord(ch) + 32) if "A" <= ch <= "Z" else ch for ch in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        kept = []
        for p, a in phrases.items():
            if any(
                len(q) > len(p) and 100 * n >= percent * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, n in phrases.items()
            ):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("common_share", [0.02, 2.0])
def test_against_counts_of_all_sequences(spark, monkeypatch, common_share):
    monkeypatch.setattr(c, "COMMON_SHARE", common_share)
    rng = random.Random(5)
    vocabulary = ["of", "the", "New", "york", "city", "é", "Éa", "x y", "a-b", "😀", "rare1", "rare2"]
    texts = []
    for _ in range(120):
        w = rng.choices(vocabulary, [20, 20, 5, 5, 5, 3, 3, 2, 2, 2, 1, 1], k=rng.randint(0, 25))
        texts.append(rng.choice([" ", "\t", "  "]).join(w + ["new york city hall"] * rng.randint(0, 2)).replace("york", rng.choice(["york", "york.", "york"])))
    texts += [None, "", " . ", "one two three four five six. " * 40, "Word\n" * 500]
    rows = rows_of(texts, langs=[rng.choice(["en", "de", None]) for _ in texts])
    rows += rows[:3]
    got = c.collocations(frame(spark, rows).withColumnRenamed("source", "phrase"), 5, 80, 30)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain(rows, 5, 80, 30)
    assert len(want) > 30 and sorted(map(tuple, got.collect())) == want


def test_no_documents(spark):
    assert c.collocations(frame(spark, [])).collect() == []


def test_sequences_too_rare_for_a_phrase_are_not_passed_on(spark):
    texts = [f"one{i} two{i} new york city hall three{i} four{i}, york five{i}" for i in range(40)]
    docs = frame(spark, rows_of(texts, langs=["en"] * 40)).select("lang", "text")
    counted = docs.mapInArrow(c.edge_counter(4, c.frequent_numbers(docs, 30)), c.PACKED).collect()
    found = Counter()
    for row in counted:
        found.update({sequence: row["n"] for sequence in row["sequences"].split("\n")})
    assert set(found) == {"", "new york city hall", "york city hall", "city hall", "hall", "york"}
