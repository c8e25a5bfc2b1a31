"""Counting words of labelled documents, and adding up per-word scores over whole texts.

Every word is scored by joins against tables of any size. Words that make up at least ``FREQUENT`` of the
training texts are scored beforehand and travel to every task, so that only the others are shuffled; both
get the same scores. Scores are whole numbers of ``UNIT``, so sums don't depend on the order of their parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.tables import staged

FREQUENT = 5e-7
UNIT = 1e-6
#: Numbers in a table that is sent to every task rather than shuffled together with all parts of all words.
SENT_NUMBERS = 6_000_000
_LETTERS = re.compile(r"[^\W\d_]+")


def counted_words(docs: DataFrame, text: Column, by: str, values: list[str]) -> DataFrame:
    """Occurrences of every lower-case ``word`` (a run of letters): ``n`` has one number for each of the values of ``by``."""
    words = F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)))
    counts = F.array(*[F.count_if(F.col(by) == value) for value in values])
    return docs.select(by, words.alias("word")).groupBy("word").agg(counts.alias("n"))


def summed(column: str, width: int, times: Column | None = None) -> Column:
    """The arrays of a column (``width`` whole numbers each) added up, each taken so many times."""
    parts = [F.get(column, F.lit(i)) for i in range(width)]
    return F.array(*[F.sum(part if times is None else part * times) for part in parts])


def in_units(score: Column) -> Column:
    return F.round(score / UNIT).cast("bigint")


def looked_up(table: DataFrame, width: int = 1) -> DataFrame:
    """The table, to be joined in the way that suits its size."""
    return F.broadcast(table) if table.count() * (width + 1) <= SENT_NUMBERS else table


class WordScorer:
    """Scores of words: ``score_words`` adds ``scores`` (``width`` whole numbers) to a table of distinct ``word``.

    ``counted`` holds each word of the training texts with its occurrences ``n``.
    """

    def __init__(self, counted: DataFrame, score_words: Callable[[DataFrame], DataFrame], width: int):
        self.score_words = score_words
        self.width = width
        least = FREQUENT * (counted.agg(F.sum("n")).first()[0] or 0)
        frequent = counted.filter(F.col("n") >= least).select("word")
        scored = score_words(frequent).select("word", "scores").toArrow()
        self.places = {word: at for at, word in enumerate(scored["word"].to_pylist())}
        rows = scored["scores"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        #: The last row is for words that are not frequent.
        self.rows = np.vstack([rows, np.zeros((1, width), np.int64)]).astype(np.int64)

    def add_totals(self, docs: DataFrame, text_col: str) -> DataFrame:
        """Add ``_totals``, the summed scores of a text's words, and ``_words``, their number.

        Equal texts are added up together, which changes both alike and leaves the mean as it is.
        """
        shared = docs.sparkSession.sparkContext.broadcast((self.places, self.rows))
        digest = F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit(""))))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            places, rows = shared.value
            for batch in batches:
                totals, sizes, others = [], [], []
                for text in batch.column("text"):
                    words = _LETTERS.findall((text.as_py() or "").lower())
                    at = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
                    missing = np.flatnonzero(at < 0).tolist()
                    rest = Counter(words[i] for i in missing if any(map(str.isalpha, words[i])))
                    others.append(list(rest.items()))
                    totals.append(rows[at].sum(axis=0))
                    sizes.append(len(words) - len(missing) + rest.total())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_text"), pa.array(totals, pa.list_(pa.int64())),
                        pa.array(sizes, pa.int64()), pa.array(others, pa.map_(pa.string(), pa.int64())),
                    ],
                    ["_text", "_totals", "_words", "others"],
                )

        texts = docs.select(digest.alias("_text"), F.col(text_col).alias("text"))
        parts = texts.mapInArrow(look_up, "_text binary, _totals array<bigint>, _words bigint, others map<string,bigint>")
        # the table fixes the short numbers that stand for the texts while their words are away
        parts = staged(parts.withColumn("_row", F.monotonically_increasing_id()), "frequent-words")
        others = parts.select("_row", F.explode("others").alias("word", "times")).repartition("word")
        scored = self.score_words(others.select("word").distinct())
        others = others.join(scored, "word").groupBy("_row").agg(summed("scores", self.width, F.col("times")).alias("_others"))
        both = F.zip_with("_totals", "_others", lambda a, b: a + b)
        totals = (
            parts.select("_row", "_text", "_totals", "_words").join(others, "_row", "left")
            .select("_text", "_words", F.coalesce(both, "_totals").alias("_totals"))
            .groupBy("_text").agg(summed("_totals", self.width).alias("_totals"), F.sum("_words").alias("_words"))
        )
        docs = docs.withColumn("_digest", digest)
        return docs.join(staged(totals, "text-scores"), F.col("_digest") == F.col("_text"), "left").drop("_text", "_digest")
