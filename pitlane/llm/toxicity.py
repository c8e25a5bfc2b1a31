"""Toxicity scores from two Kneser-Ney models of words, one of toxic and one of ordinary documents.

A word counts once for every different text that uses it, so that neither copies nor repetition within a text
raise it. Each class has its own counts; what they leave over is shared out by the counts of both classes
together, so a rare word that tells nothing about the class is about as likely in both. A text's evidence is the
difference of its two log-likelihoods, divided by its number of different words.

The difference of a word weighs as much as it is certain: it shrinks by the part that chance alone explains, told
by the likelihood-ratio statistic of the word's counts in the two classes. Common words of the language and words
seen once or twice so drop out by themselves, at every size of the corpus. A word that no labelled document uses
has the evidence of its first five letters, so new forms of a known insult count. All labelled documents are counted.
Only the curve from evidence to probability is fitted on a sample, of about ``curve_docs`` labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import documents, held_out, staged
from pitlane.llm.wordscores import UNIT, in_units, looked_up
from pitlane.sources.tables import read_table

DISCOUNT = 0.75
CURVE_DOCS = 20_000
#: Letters of a word's beginning, to which words that training never saw are taken back.
STEM = 5
TOXIC_FROM = 0.3
#: Likelihood-ratio statistic (one degree of freedom) that chance may reach: three standard deviations.
CHANCE = 9.0


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Evidence of words (none if there was nothing to learn from), and the curve from evidence to probability."""

    words: DataFrame | None
    slope: float = 0.0
    offset: float = -30.0


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def _different_words(text: str) -> Column:
    """The different lower-case words (runs of letters) of a text; none for null."""
    found = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))
    return F.array_distinct(found)


def _stem(word: str) -> Column:
    return F.concat(F.lit("^"), F.substring(word, 1, STEM))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the labelled documents, of texts with the same label one each.

    Texts stay where they are as long as the labels are few enough to be sent to them.
    """
    labels = labels.filter("toxic is not null").select("doc_id", "toxic").distinct()
    docs = docs.filter("text is not null").select("doc_id", "text")
    digests = docs.select("doc_id", _digest("text").alias("digest")).join(looked_up(labels), "doc_id")
    first = staged(digests.groupBy("digest", "toxic").agg(F.min("doc_id").alias("doc_id")), "labelled-texts")
    return docs.join(looked_up(first.select("doc_id", "toxic")), "doc_id")


def _evidence(counted: DataFrame) -> DataFrame | None:
    """Evidence ``ratio`` of every ``word`` that tells the classes apart, from its counts ``t`` and ``o`` in both.

    None if one of the classes has no counts.
    """
    sums = counted.agg(
        *[f.alias(n) for c in "to" for f, n in ((F.sum(c), f"all_{c}"), (F.count_if(F.col(c) > 0), f"kinds_{c}"))]
    ).first()
    if not sums.all_t or not sums.all_o:
        return None
    total = sums.all_t + sums.all_o
    both = F.col("t") + F.col("o")

    def log_likelihood(c: str) -> Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
        return F.log((own + DISCOUNT * sums[f"kinds_{c}"] * both / total) / sums[f"all_{c}"])

    def surplus(c: str) -> Column:
        return F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) * total / (both * sums[f"all_{c}"]))).otherwise(0.0)

    statistic = 2 * (surplus("t") + surplus("o"))
    ratio = (log_likelihood("t") - log_likelihood("o")) * (1 - CHANCE / F.col("statistic"))
    return counted.withColumn("statistic", statistic).filter(F.col("statistic") > CHANCE).select("word", in_units(ratio).alias("ratio"))


def learn_words(labelled: DataFrame) -> ToxicityModel:
    """Evidence of the words of labelled texts (``text``, ``toxic`` 0 or 1), in whole numbers of ``UNIT``.

    Beginnings of words are counted too, and kept as words that start with ``^``.
    """
    counted = staged(
        labelled.select("toxic", F.explode(_different_words("text")).alias("word"))
        .groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o")),
        "toxicity-words",
    )
    words = _evidence(counted)
    if words is None:
        return ToxicityModel(None)
    long = counted.filter(F.length("word") >= STEM).withColumn("stem", _stem("word"))
    stems = _evidence(staged(long.groupBy(F.col("stem").alias("word")).agg(F.sum("t").alias("t"), F.sum("o").alias("o")), "toxicity-stems"))
    if stems is not None:
        # known words never fall back to their beginning
        known = long.join(stems.select(F.col("word").alias("stem")), "stem", "left_semi").select("word", F.lit(0).alias("ratio"))
        words = words.unionByName(known).groupBy("word").agg(F.sum("ratio").alias("ratio")).unionByName(stems)
    return ToxicityModel(staged(words, "toxicity-evidence"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``evidence`` (log-likelihood difference per word) and ``score`` (0 to 1) to every row.

    Texts without words, null ones included, have no evidence and get the score that goes with it. Earlier
    columns with those names are replaced; all others are kept.
    """
    docs = docs.drop("evidence", "score")
    names, evidence = docs.columns, F.lit(0.0)
    if model.words:
        # the empty word stands for the text itself: it has no evidence, and counts the copies added up together
        docs = docs.withColumn("_digest", _digest(text_col))
        texts = docs.select(F.col("_digest").alias("_text"), _different_words(text_col).alias("_words"))
        parts = texts.select("_text", F.size("_words").alias("_n"), F.explode(F.concat(F.array(F.lit("")), "_words")).alias("word"))
        itself = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(0).cast("bigint").alias("ratio"))
        words = looked_up(model.words.unionByName(itself))
        stems = words.select(F.col("word").alias("stem"), F.col("ratio").alias("stem_ratio"))
        parts = parts.join(words, "word", "left").join(stems, _stem("word") == F.col("stem"), "left")
        parts = parts.withColumn("ratio", F.coalesce("ratio", "stem_ratio")).filter("ratio is not null")
        sums = parts.groupBy("_text").agg(
            F.sum("ratio").alias("_ratio"), F.count_if(F.col("word") == "").alias("_copies"), F.max("_n").alias("_n")
        )
        docs = docs.join(sums, F.col("_digest") == F.col("_text"), "left")
        evidence = F.col("_ratio") * UNIT / (F.col("_copies") * F.greatest("_n", F.lit(1)))
    docs = docs.select(*names, evidence.alias("evidence"))
    certain = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("evidence") * model.slope + model.offset))
    return docs.withColumn("score", 1 / (1 + F.exp(-certain)))


def fit_curve(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Logistic curve from evidence to probability, by Newton's method on a bounded set of labelled documents."""
    rows = score_toxicity(labelled, model).select("evidence", "toxic").toPandas()
    if rows.toxic.nunique() < 2:
        return model
    spread = rows.evidence.std() or 1.0
    x = np.column_stack([rows.evidence / spread, np.ones(len(rows))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (rows.toxic - p) - 0.01 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        weights += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return replace(model, slope=float(weights[0] / spread), offset=float(weights[1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, curve_docs: int = CURVE_DOCS) -> ToxicityModel:
    """The model of documents (``doc_id``, ``text``) with labels (``doc_id``, ``toxic``); the others are left out."""
    labelled = labelled_texts(docs, labels)
    model = learn_words(labelled)
    share = min(1.0, curve_docs / max(1, labelled.select("toxic").count()))
    picked = F.shiftrightunsigned(F.xxhash64("doc_id"), 34) < int(share * 2**30)
    return fit_curve(model, labelled.filter(picked).select("text", "toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
