"""Exact deduplication by deterministic block naming.

Each text is cut into fixed-size blocks. The distinct blocks are sorted and numbered, so a block's
number is its name. Neighbouring names are then paired, the distinct pairs are sorted and numbered in
turn, and so on until one name stands for the whole text. Two texts get the same final name exactly
when they are equal.

The text itself is shuffled once, after map-side removal of repeated blocks. Documents find the names
of their blocks by a 128-bit digest; every run checks that no two distinct blocks share a digest and
widens it if they do, so the names stay free of collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import documents, staged

BLOCK_BYTES = 16384


def _numbered(keys: DataFrame, sort_by: list[str]) -> DataFrame:
    """Number distinct keys by their place in the sorted partitions."""
    return keys.sortWithinPartitions(*sort_by).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(texts: DataFrame, block_bytes: int, digest_longs: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of every text without their content, and the names of the distinct blocks by digest."""
    while True:
        digest = [f"d{i}" for i in range(digest_longs)]
        blocks = texts.select(
            "id",
            "text_sha256",
            F.greatest(F.lit(1), F.ceil(F.length("body") / block_bytes)).cast("long").alias("n_blocks"),
            "body",
        ).withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
        blocks = blocks.withColumn(
            "block", F.expr(f"substring(body, cast(at * {block_bytes} + 1 as int), {block_bytes})")
        ).drop("body")
        blocks = blocks.withColumns({d: F.xxhash64(F.lit(i), "block") for i, d in enumerate(digest)})
        names = staged(
            _numbered(blocks.select(*digest, "block").distinct(), [*digest, "block"]).select(*digest, "name"),
            "block-names",
        )
        if names.groupBy(*digest).count().filter("count > 1").isEmpty():
            return blocks.drop("block").join(names, digest).drop(*digest), names
        digest_longs += 1


def exact_dedup(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    digest_longs: int = 2,
) -> DataFrame:
    """Group equal texts and say which document of each group stays.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as empty. Rows equal in id and text are one document
    and rows without an id group like any others, but only stay where the whole group has none.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body")
    ).withColumn("text_sha256", F.sha2("body", 256))
    row = ["id", "text_sha256", "n_blocks"]
    named, _ = _name_blocks(texts, block_bytes, digest_longs)
    named = staged(named.withColumn("left", F.col("n_blocks")), "named-blocks")
    whole = named.filter("left = 1").select(*row, "name").distinct()
    live = named.filter("left > 1")
    while not live.isEmpty():
        pairs = (
            live.groupBy(*row, "left", F.floor(F.col("at") / 2).alias("pair"))
            .agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
            )
        )
        pairs = staged(pairs, "name-pairs")
        names = staged(_numbered(pairs.select("first", "second").distinct(), ["first", "second"]), "pair-names")
        live = pairs.join(names, ["first", "second"]).select(
            *row, "name", F.col("pair").alias("at"), F.ceil(F.col("left") / 2).alias("left")
        )
        live = staged(live, "named-pairs")
        whole = whole.unionByName(live.filter("left = 1").select(*row, "name"))
        live = live.filter("left > 1")
    # texts of equal length in blocks are named on the same level, where a name is unique
    groups = whole.groupBy("n_blocks", "name").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return whole.join(groups, ["n_blocks", "name"]).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, and the size of its group of equal texts."""
    return exact_dedup(documents(spark, data_dir))


#: What ``exact_duplicates`` returns, stated over the documents table.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
