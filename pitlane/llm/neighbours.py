"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Vectors are cut in two halves, and each half is assigned to the nearest of its own centroids. A pair of
centroids is a cell. A query visits cells in the order of its summed distance to both centroids, taken from
a heap, until they hold enough vectors, and those are compared exactly.

Equal vectors are indexed together by their smallest ids, as no others can be among the nearest. Cells with
the same first centroid are searched in one place, in blocks of bounded size.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import staged
from pitlane.sources.tables import read_table

CENTROIDS = 32
SAMPLE_VECTORS = 20_000
#: Part of all vectors that the cells a query visits hold at least; measured to find over nine in ten. Cells
#: are visited on until they hold as many neighbours as asked for.
VISITED = 0.6
BLOCK_ROWS = 20_000


def _centroids(half: np.ndarray, k: int) -> np.ndarray:
    """Lloyd's algorithm from evenly spread starting points."""
    k = min(k, len(half))
    centres = half[np.linspace(0, len(half) - 1, k).astype(int)].copy()
    for _ in range(15):
        near = _distances(half, centres).argmin(axis=1)
        for c in range(k):
            if (near == c).any():
                centres[c] = half[near == c].mean(axis=0)
    return centres


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> np.ndarray:
    """Cells (one flag each) in order of summed distance until they hold ``enough`` vectors."""
    rows, columns = first.argsort(kind="stable"), second.argsort(kind="stable")
    seen = np.zeros(sizes.shape, bool)
    heap, held = [(first[rows[0]] + second[columns[0]], 0, 0)], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        seen[rows[i], columns[j]] = True
        held += sizes[rows[i], columns[j]]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return seen


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(array), -1)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    visited: float = VISITED,
    centroids: int = CENTROIDS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query is never its own neighbour, and ties go to the smaller id. Vectors that are null, zero, of
    another length than most or hold a null or non-finite component take no part, as queries neither.
    Repeated rows count once. With ``visited`` = 1 the result is exact.
    """
    spark = vectors.sparkSession
    whole = F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x <> 0)")
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asks")
    ).filter(F.col("vector").isNotNull() & F.col("vec_id").isNotNull()).filter(whole)
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], schema)
    rows = rows.filter(F.size("vector") == length["length"])
    half = length["length"] // 2
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = staged(rows.select("vec_id", "vector").distinct().withColumn("copy", place).filter(F.col("copy") <= k + 1), "vectors")
    n = entries.count()
    share = min(1.0, SAMPLE_VECTORS / n)
    picked = F.shiftrightunsigned(F.xxhash64("vec_id"), 34) <= int(share * 2**30)
    sample = _matrix(entries.filter(picked).select("vector").toArrow().column(0)) if n else np.zeros((0, 2 * half))
    if not len(sample):
        sample = _matrix(entries.limit(1).select("vector").toArrow().column(0))
    first, second = _centroids(sample[:, :half], centroids), _centroids(sample[:, half:], centroids)

    def assign(batches):
        for batch in batches:
            x = _matrix(batch.column("vector"))
            cells = [_distances(x[:, :half], first).argmin(axis=1), _distances(x[:, half:], second).argmin(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), *[pa.array(c.astype(np.int32)) for c in cells]],
                ["vec_id", "vector", "one", "two"],
            )

    kind = dict(rows.dtypes)["vector"]
    index = staged(entries.select("vec_id", "vector").mapInArrow(assign, f"vec_id bigint, vector {kind}, one int, two int"), "index")
    sizes = np.zeros((len(first), len(second)), np.int64)
    for one, two, count in index.groupBy("one", "two").count().collect():
        sizes[one, two] = count
    blocks = [max(1, int(np.ceil(s / block_rows))) for s in sizes.sum(axis=1)]

    def plan(batches):
        """For each query and first centroid, the second centroids to visit; once for each block of the cells."""
        for batch in batches:
            x = _matrix(batch.column("vector"))
            near, far = _distances(x[:, :half], first), _distances(x[:, half:], second)
            at, one, block, cells = [], [], [], []
            for i in range(len(x)):
                seen = visited_cells(near[i], far[i], sizes, max(visited * n, k + 1))
                for c in np.flatnonzero(seen.any(axis=1)):
                    for b in range(blocks[c]):
                        at.append(i), one.append(c), block.append(b), cells.append(np.packbits(seen[c]).tobytes())
            asked = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [asked.column("asker"), asked.column("vector"), pa.array(one, pa.int32()), pa.array(block, pa.int32()), pa.array(cells, pa.binary())],
                ["asker", "vector", "one", "block", "cells"],
            )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"asker": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            asking, held = _matrix(left.column("vector")), _matrix(right.column("vector"))
            ids, two = right.column("vec_id").to_numpy(), right.column("two").to_numpy()
            cells = np.array([np.unpackbits(np.frombuffer(c.as_py(), np.uint8)) for c in left.column("cells")], bool)
            askers = left.column("asker").to_numpy()
            for at in range(0, len(asking), 256):
                scores = np.where(cells[at : at + 256][:, two], asking[at : at + 256] @ held.T, -np.inf)
                if scores.shape[1] > k + 1:
                    floor = np.partition(scores, -(k + 1), axis=1)[:, -(k + 1)]
                else:
                    floor = np.full(len(scores), -np.inf)
                for i, row in enumerate(scores):
                    # products are summed again in a fixed order, so that equal vectors score the same
                    near = np.flatnonzero((row >= floor[i] - 1e-9 * max(1, abs(floor[i]) if np.isfinite(floor[i]) else 1)) & (row > -np.inf))
                    exact = (held[near] * asking[at + i]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[: k + 1]
                    out["asker"].append(np.full(len(best), askers[at + i]))
                    out["vec_id"].append(ids[near][best])
                    out["score"].append(exact[best])
        kinds = {"asker": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([*v, np.array([], kinds[c])]).astype(kinds[c]) for c, v in out.items()})

    queries = rows.filter("asks").select("vec_id", "vector").distinct()
    # equal queries are searched once, in the name of the smallest id
    askers = staged(queries.groupBy("vector").agg(F.min("vec_id").alias("asker")), "askers")
    asked = askers.select("asker", "vector").mapInArrow(plan, f"asker bigint, vector {kind}, one int, block int, cells binary")
    count = F.element_at(F.array(*[F.lit(b) for b in blocks]), F.col("one") + 1)
    index = index.withColumn("block", F.pmod(F.xxhash64("vec_id"), count).cast("int"))
    found = asked.groupBy("one", "block").cogroup(index.groupBy("one", "block")).applyInArrow(
        search, "asker bigint, vec_id bigint, score double"
    )
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    lists = (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k + 1)
        .groupBy("asker")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    )
    answers = queries.join(askers, "vector").select(F.col("vec_id").alias("query_id"), "asker").join(lists, "asker")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
