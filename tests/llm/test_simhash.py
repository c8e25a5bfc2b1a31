import random
from itertools import combinations

import numpy as np
import pytest
from corpus import DOC_SCHEMA, frame, rows_of
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitlane.llm.components import connected_components
from pitlane.llm.simhash import fingerprint, near_duplicates, near_links


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(values, max_bits=3):
    """Smallest key reachable over links of at most max_bits, by comparing everything with everything."""
    root = {k: k for k in values}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(values, 2):
        if (values[a] ^ values[b]).bit_count() <= max_bits:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: find(k) for k in values}


def clustered(rng, n):
    """Distinct fingerprints, half of them in one dense group."""
    out = {rng.getrandbits(64) for _ in range(n // 4)}
    core = rng.getrandbits(64)
    while len(out) < n:
        base = core if rng.random() < 0.6 else rng.choice(sorted(out))
        out.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    return out


@pytest.mark.parametrize("subtree_rows", [50_000, 40])
def test_links_connect_what_brute_force_connects(spark, subtree_rows):
    values = dict(enumerate(sorted(clustered(random.Random(5), 600), key=lambda v: hash((v, 1)))))
    rows = [(i, int(np.uint64(v).view(np.int64))) for i, v in values.items()]
    distinct = spark.createDataFrame(rows, "doc_id bigint, bits bigint")
    links = near_links(distinct, subtree_rows=subtree_rows)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: got.get(i, i) for i in values} == groups_of(values)


def test_fingerprints_and_groups_of_documents(spark):
    rng = random.Random(1)
    base = " ".join(rng.choice("abcdefgh") * 3 + str(rng.randint(0, 99)) for _ in range(400))
    texts = [base, None, "", "One two", "one\ttwo", "ONE É two\x0b", base + " end", base.upper(), base.replace(" ", "\n", 50), "x y z " * 30000, " \r "]
    rows = rows_of(texts) + [(0, base, None, None, None), (None, base, None, None, None)]
    docs = frame(spark, rows).withColumns({"bits": F.lit("x"), "node": F.lit(0), "fingerprint": F.lit(1)})
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    want = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = groups_of(want)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{v:016x}", groups[i]) for i, v in want.items()
    } | {(None, f"{want[0]:016x}", groups[0])}
    assert fingerprint(base) == want[0]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
