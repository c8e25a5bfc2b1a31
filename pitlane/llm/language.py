"""Language identification by word frequency, backing off to character n-grams.

A word that the training documents use is scored by its log frequency in each language. Any other word is
scored by its character n-grams: the longest length of which at least one n-gram is known counts, down to
single letters. A document gets the language with the highest mean score of its words.

All labelled documents are counted, and all their words and n-grams are known, however large the corpus is:
they stay in tables, and words are scored by joins with them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import documents, held_out, staged
from pitlane.llm.wordscores import UNIT, WordScorer, counted_words, in_units, looked_up, summed

NGRAM = 4
UNKNOWN = "und"
#: Occurrences that an entry unseen in one language is taken to have there.
UNSEEN = 0.5
#: All n-grams of a word.
GRAMS = f"""flatten(transform(sequence(1, {NGRAM}), size ->
    transform(sequence(1, greatest(1, length(word) + 3 - size)), at -> substring(concat('^', word, '$'), at, size))))"""


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The languages seen, by code point, and the scores of words in each (none without languages)."""

    languages: list[str]
    words: WordScorer | None


def _log_frequencies(counts: DataFrame, width: int) -> DataFrame:
    """Add ``scores``, the log frequencies of every row in each language, to counts ``n`` by language.

    Frequencies are among rows of the same ``size``.
    """
    totals = {r["size"]: r.n for r in counts.groupBy("size").agg(summed("n", width).alias("n")).collect()}
    nothing = [0] * width
    scores = []
    for i in range(width):
        total = F.get(F.array(*[F.lit(totals.get(size, nothing)[i] + 1) for size in range(NGRAM + 1)]), F.col("size"))
        n = F.get("n", F.lit(i))
        scores.append(in_units(F.log(F.when(n > 0, n).otherwise(UNSEEN) / total)))
    return counts.withColumn("scores", F.array(*scores))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count words and n-grams of labelled documents (``text``, ``lang``); rows without either are left out."""
    labelled = labelled.filter("text is not null and lang is not null")
    lettered = labelled.filter(F.col("text").rlike(r"\p{L}"))
    languages = sorted(r.lang for r in lettered.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], None)
    width = len(languages)
    words = staged(counted_words(labelled, F.col("text"), "lang", languages), "language-words")
    grams = words.select("n", F.explode(F.expr(GRAMS)).alias("entry")).groupBy("entry").agg(summed("n", width).alias("n"))
    grams = staged(grams.withColumn("size", F.length("entry")), "language-ngrams")
    grams = looked_up(staged(_log_frequencies(grams, width).drop("n"), "ngram-scores"), width)
    known = _log_frequencies(words.withColumn("size", F.lit(0)), width).select("word", "scores")

    def score_words(words: DataFrame) -> DataFrame:
        found = words.join(known, "word", "left")
        parts = found.filter("scores is null").select("word", F.explode(F.expr(GRAMS)).alias("entry"))
        means = F.array(*[F.round(F.avg(F.get("scores", F.lit(i)))).cast("bigint") for i in range(width)])
        by_size = parts.join(grams, "entry").groupBy("word", "size").agg(means.alias("means"))
        longest = by_size.groupBy("word").agg(F.max_by("means", "size").alias("means"))
        nothing = F.array(*[F.lit(0).cast("bigint") for _ in languages])
        return found.join(longest, "word", "left").select("word", F.coalesce("scores", "means", nothing).alias("scores"))

    occurrences = F.aggregate("n", F.lit(0).cast("bigint"), lambda a, b: a + b)
    return LanguageModel(languages, WordScorer(words.select("word", occurrences.alias("n")), score_words, width))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row.

    A text that is null or has no letter gets ``und`` and score 0, and so does every text if the model has
    seen no language. Of languages that score alike, the first by code point is taken. Earlier columns
    named ``lang_pred`` or ``score`` are replaced; all others are kept.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    if not model.words:
        return docs.select(*names, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    docs = model.words.add_totals(docs, text_col)
    best = F.array_max("_totals")
    found = F.get(F.array(*map(F.lit, model.languages)), (F.array_position("_totals", best) - 1).cast("int"))
    others = F.transform("_totals", lambda total: F.exp((total - best) * UNIT / F.col("_words")))
    sure = 1 / F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
    some = F.col("_words") > 0
    return docs.select(
        *names, F.when(some, found).otherwise(UNKNOWN).alias("lang_pred"), F.when(some, sure).otherwise(0.0).alias("score")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))).select("text", "lang"))
    scored = identify_languages(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
