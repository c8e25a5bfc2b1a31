"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.tables import staged


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours of every node to the smallest among them: the larger neighbours, or the smaller ones and itself."""
    if large:
        links = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = links.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
    near = links.join(least, "node")
    if large:
        tied = near.filter("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        tied = near.select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
    return tied.filter("node > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``node``, ``low``; both bigint).

    Links may point either way and repeat. Only the smallest neighbour of a node is ever gathered, so a
    node with very many links is no burden, and every pass is written to the shared folder.
    """
    links = links.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low"))
    links = staged(links.filter("node > low").distinct(), "links")
    state = None
    while True:
        links = staged(_star(_star(links, large=True), large=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.withColumnRenamed("low", "component").unionByName(roots)
