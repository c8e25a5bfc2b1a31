"""Token alignment against a plain version that adds up decoded bytes (all texts made up for the tests)."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus import frame, rows_of
from pitlane.llm import alignment

TEXTS = [
    "The cat sat on the mat, didn't it?",
    "The cat sat on the mat, didn't it?",
    "el niño comió piñas; 你好 𠀀 🏳️‍🌈 é",
    "a  b   c \n", " ", "\n x", "", None,
    "<|endoftext|> </s> <0x0A> <unk>",
    "a ▁ b",  # the piece model writes a space for this character, so its bytes differ
    "wordy " * 3000, "x" * 5000,
    "the mat", "cat​ \x00 \x1c y",
]


@pytest.fixture(scope="module")
def tool():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.aligner(os.path.join(folder, alignment.BYTE_FILE), os.path.join(folder, alignment.PIECE_FILE))


def plain(tool, text):
    """Token counts, groups and links from whole-text encodings and the sizes of their decoded bytes."""
    nothing = (0, 0, 0, "", Counter())
    if not text:
        return nothing
    a, b = tool.a.encode(" " + text, add_special_tokens=False).ids, tool.b.encode(text)
    parts = [tool.a_bytes[i] for i in a], [tool.b_bytes[i] for i in b]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return nothing
    a_ends, b_ends = ([0, *np.cumsum([len(t) for t in p]).tolist()] for p in parts)
    links = Counter()
    first = 0
    for i, token in enumerate(a):
        while b_ends[first + 1] <= a_ends[i]:
            first += 1
        j = first
        while j < len(b) and b_ends[j] < a_ends[i + 1]:
            links[token * tool.width + b[j]] += 1
            j += 1
    groups, start = [], 0
    for cut in sorted(set(a_ends[1:]) & set(b_ends[1:])):
        sides = [",".join(str(t) for t, e in zip(ids, ends[1:]) if start < e <= cut) for ids, ends in ((a, a_ends), (b, b_ends))]
        groups.append("|".join(sides))
        start = cut
    return len(a), len(b), len(groups), ";".join(groups), links


def test_words_put_together_equal_whole_texts(tool):
    texts = [t for t in TEXTS if t is None or len(t) < 1000]
    for text, (n_a, n_b, n_groups, n_links, groups, pairs, times) in zip(texts, tool.texts(texts)):
        want = plain(tool, text)
        assert (n_a, n_b, n_groups, groups) == want[:4], text
        assert dict(zip(map(int, pairs), map(int, times))) == want[4] and n_links == want[4].total()


@pytest.mark.parametrize("common", [0, 8, 1 << 18])
def test_documents_against_plain_counts(spark, tool, tmp_path, common):
    rows = rows_of(TEXTS)
    docs = frame(spark, [*rows, rows[0], (None, "the mat", None, None, None)])
    docs.withColumn("pairs", F.lit("clash")).write.parquet(str(tmp_path / "documents.parquet"))
    got = alignment.aligned_documents(spark, str(tmp_path), common=common).collect()
    texts = [*TEXTS, TEXTS[0], "the mat"]
    all_links = [plain(tool, t)[4] for t in texts]
    n_docs = Counter(pair for links in all_links for pair in links)
    most = {}
    for pair, n in n_docs.items():
        most[pair // tool.width] = max(n, most.get(pair // tool.width, 0))
    want = []
    for doc_id, text, links in zip([*range(len(TEXTS)), 0, None], texts, all_links):
        n_a, n_b, n_groups, groups, _ = plain(tool, text)
        best = sum(k for p, k in links.items() if n_docs[p] == most[p // tool.width])
        total = sum(k * n_docs[p] for p, k in links.items())
        digest = hashlib.sha256(groups.encode()).hexdigest() if n_a else ""
        want.append((doc_id, n_a, n_b, n_groups, links.total(), best, total, digest))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_no_documents(spark, tmp_path):
    frame(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.aligned_documents(spark, str(tmp_path)).collect() == []
