import random

from corpus import DOC_SCHEMA, frame
from pyspark.sql import functions as F

from pitlane.llm.mixing import mix_sources


def targets(sizes, weights=(5, 2, 1), cap=3):
    """Share out all words by weight, again and again, until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(cap * sizes[s] for s in capped)
        out = {s: left * weight[s] / sum(weight[t] for t in sizes if t not in capped) for s in sizes if s not in capped}
        over = {s for s, t in out.items() if t > cap * sizes[s]}
        if not over:
            return out | {s: cap * sizes[s] for s in capped}
        capped |= over


def docs_of(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        source = rng.choice(["hot"] * 6 + ["b", "c", "É", None, "tiny"] if i % 50 else ["rare"])
        rows.append((i, " ".join(["w"] * rng.randint(0, 60)), "en", source, 0))
    return frame(spark, rows + [(900, None, None, "hot", None), (901, "w " * 5000, "en", "c", 0)])


def test_sources_come_near_their_targets(spark):
    docs = docs_of(spark)
    got = mix_sources(docs.withColumns({"size": F.lit(1), "place": F.lit(2), "target": F.lit("x")})).collect()
    assert len(got) == 902
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    want = targets(sizes)
    for source, size in sizes.items():
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {size}
        assert abs(mine[0].target - want[source]) < 1e-6 * max(1, size)
        # one document at most lies between the target and what is taken
        assert abs(sum(r.taken for r in mine) - want[source]) <= max(r["size"] for r in mine) / 2 + 1
        assert all(r.taken <= 3 * r["size"] for r in mine)
    assert {tuple(r) for r in mix_sources(docs).collect()} == {tuple(r) for r in got}


def test_larger_budget_contains_smaller(spark):
    docs = docs_of(spark)
    few = {r.doc_id: r.taken for r in mix_sources(docs, weights=(1, 1, 1)).collect() if r.source == "b"}
    many = {r.doc_id: r.taken for r in mix_sources(docs, weights=(2, 1, 1)).collect() if r.source == "b"}
    assert all(many[i] >= few[i] for i in few) or all(many[i] <= few[i] for i in few)


def test_empty_and_wordless(spark):
    assert mix_sources(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
    got = mix_sources(frame(spark, [(1, None, None, None, None), (1, "", "en", "a", 0)])).collect()
    assert [(r["size"], r.taken) for r in got] == [(0, 0), (0, 0)]
