"""Mix document sources to target weights with nested hash thresholds.

Every document gets a fixed place on a hash line. For each source, a histogram of words over coarse
stretches of the line shows in which stretch the source's budget runs out; only that stretch is counted
again, more finely, until it holds a single document. What remains is one threshold per source, applied
as a filter. No documents are sorted, and a larger budget always contains a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import WORD, documents, staged

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
LINE_BITS = 63
STEP_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words each source should give: its weighted share of all words, at most ``max_repeats`` times its own.

    What a capped source cannot give is shared out among the others by weight. The table has one row per
    source, which is what the unpartitioned windows here run over.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # sources reach their cap in the order of cap per weight; the first that does not sets the level for the rest
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    levels = weighted.withColumns({
        "place": F.row_number().over(order),
        "capped": F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "open": F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        "words": F.sum("source_size").over(everything),
    }).withColumn("level", (F.col("words") - F.col("capped")) / F.col("open"))
    holds = F.when(F.col("most") / F.col("weight") >= F.col("level"), F.struct("place", "level"))
    return levels.withColumn("level", F.min(holds).over(everything)["level"]).select(
        "source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target")
    )


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the last place on the hash line that its budget still covers (-1: none)."""
    found, live, bits = None, budgets.select("source", F.col("rest").alias("budget")), 0
    while True:
        finer = min(bits + STEP_BITS, LINE_BITS)
        inside = sized
        if bits:
            inside = sized.alias("d").join(
                live.alias("b"),
                F.col("d.source").eqNullSafe(F.col("b.source"))
                & (F.shiftright("d.place", LINE_BITS - bits) == F.col("b.stretch")),
                "left_semi",
            )
        histogram = inside.groupBy("source", F.shiftright("place", LINE_BITS - finer).alias("stretch")).agg(
            F.sum("size").alias("size"), F.min("place").alias("low"), F.max("place").alias("high")
        )
        histogram = histogram.alias("c").join(
            live.alias("b"), F.col("c.source").eqNullSafe(F.col("b.source"))
        ).select("c.*", "b.budget")
        line = Window.partitionBy("source").orderBy("stretch")
        cumulated = histogram.withColumn("upto", F.sum("size").over(line)).withColumn(
            "before", F.col("upto") - F.col("size")
        )
        edge = staged(
            cumulated.filter("before < budget and upto >= budget").select(
                "source", "stretch", "low", "high", "size", (F.col("budget") - F.col("before")).alias("budget")
            ),
            "mix-edges",
        )
        # the documents at the last place are taken together, if that brings the source nearer to its budget
        settled = edge.filter("low = high").select(
            "source", F.when(F.col("size") - F.col("budget") <= F.col("budget"), F.col("low"))
            .otherwise(F.col("low") - 1).alias("threshold")
        )
        found = settled if found is None else found.unionByName(settled)
        live = edge.filter("low < high").select("source", "budget", "stretch")
        bits = finer
        if bits == LINE_BITS or live.isEmpty():
            return staged(found, "mix-thresholds")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document so that every source comes near its target.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``repeats`` and ``taken`` (words taken, repeats counted). A null text has no words; a null source is a
    source of its own, the last in order. Rows with the same id are taken alike. An empty table gives an
    empty result; other columns are ignored.
    """
    sized = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 1).alias("place"),
        ),
        "mix-sizes",
    )
    targets = source_targets(sized, weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(
        targets.withColumn("whole", whole).withColumn(
            "rest", F.col("target") - F.col("whole") * F.col("source_size")
        ),
        "mix-targets",
    )
    thresholds = _thresholds(sized, targets.filter("rest > 0"))
    rules = targets.alias("t").join(
        thresholds.alias("h"), F.col("t.source").eqNullSafe(F.col("h.source")), "left"
    ).select("t.*", F.coalesce("h.threshold", F.lit(-1)).alias("threshold"))
    repeats = F.col("whole") + (F.col("place") <= F.col("threshold")).cast("long")
    return (
        sized.alias("d")
        .join(rules.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
        .select("d.*", "r.source_size", "r.target", repeats.alias("repeats"))
        .select("doc_id", "source", "size", "source_size", "target", "repeats",
                (F.col("size") * F.col("repeats")).alias("taken"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed by source with weights 5, 2, 1 in turn, no document more than three times."""
    mix = mix_sources(documents(spark, data_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")
