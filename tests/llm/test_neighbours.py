import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.llm.neighbours import nearest, visited_cells

SCHEMA = "vec_id bigint, embedding array<float>"


def brute(vectors, k):
    """Every query against every other vector, in double precision."""
    out = set()
    for q, x in vectors.items():
        if q % 5 == 0:
            scores = sorted((-(np.float64(x) * np.float64(y)).sum(), i) for i, y in vectors.items() if i != q)
            out |= {(q, rank, i, round(-s, 9)) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_all_cells_give_exact_neighbours_and_half_most_of_them(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).astype(np.float32) for i in range(400)}
    vectors |= {i: vectors[0] for i in range(400, 460)}  # many copies of one vector
    odd = [(500, None), (505, [0.0] * 8), (510, [float("nan")] * 8), (515, [1.0, None] * 4), (520, [1.0]), (None, [1.0] * 8)]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + odd + [(5, vectors[5].tolist())]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"one": F.lit("x"), "vector": F.lit(1)})
    want = brute(vectors, 7)

    def found(visited):
        got = nearest(table, F.col("vec_id") % 5 == 0, k=7, visited=visited, centroids=4, block_rows=100).collect()
        return {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in got}

    assert found(1.0) == want
    some = {(q, i) for q, _, i, _ in found(0.6)}
    assert len(some & {(q, i) for q, _, i, _ in want}) >= 0.8 * len(want)


def test_recall_with_the_default_settings(spark):
    rng = np.random.default_rng(4)
    vectors = {i: v.astype(np.float32) for i, v in enumerate(rng.normal(size=(3000, 32)))}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], SCHEMA)
    asked = {i: vectors[i].astype(np.float64) for i in range(0, 3000, 20)}
    every = np.array(list(vectors.values()), np.float64)
    want = {(q, int(i)) for q, x in asked.items() for i in np.argsort(-np.where(np.arange(3000) == q, -np.inf, every @ x))[:20]}
    got = {(r.query_id, r.vec_id) for r in nearest(table, F.col("vec_id") % 20 == 0).collect()}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


@pytest.mark.parametrize("n", [2, 5, 25, 40])
def test_small_tables_give_every_neighbour_asked_for(spark, n):
    rng = np.random.default_rng(n)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, 8)))], SCHEMA)
    got = nearest(table, F.col("vec_id") % 20 == 0).groupBy("query_id").count().collect()
    assert {tuple(r) for r in got} == {(q, min(20, n - 1)) for q in range(0, n, 20)}


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], SCHEMA)
    got = nearest(table, F.col("vec_id") == 0, visited=1.0).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_cells_come_by_summed_distance():
    first, second, sizes = np.array([3.0, 0.0, 1.0]), np.array([0.5, 0.0]), np.ones((3, 2), int)
    assert visited_cells(first, second, sizes, 3).tolist() == [[False, False], [True, True], [False, True]]
