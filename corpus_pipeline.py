"""Prepare a training corpus: keep texts in a known language, drop copies, mix the sources, encode.

``run(spark, data_dir)`` takes the documents table through all stages. Each stage is a function of
(spark, docs, data_dir), works on every document that its predecessor kept and has its result written to
the shared folder before the next one starts. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.bpe import TOKENIZER_FILE, encode_documents, read_definition
from pitlane.llm.exact_dedup import exact_dedup
from pitlane.llm.language import UNKNOWN, identify_languages, learn_languages
from pitlane.llm.mixing import mix_sources
from pitlane.llm.simhash import near_duplicates
from pitlane.llm.tables import documents, staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the language that each text is in to ``lang``; drop null texts and those without a letter.

    If no document names its language there is nothing to learn from, and ``lang`` stays null.
    """
    docs = docs.select(*COLUMNS)
    model = learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model).filter(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id, and of its repeated rows one."""

    def key(doc_id: str, digest: Column):
        return F.concat_ws(":", digest, F.col(doc_id).cast("string"))

    kept = staged(exact_dedup(docs).filter("kept").select(key("doc_id", F.col("text_sha256")).alias("key")), "kept")
    text = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return (
        docs.select(*COLUMNS, key("doc_id", text).alias("key"))
        .join(kept, "key", "left_semi")
        .dropDuplicates(["key"])
        .select(*COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with linked fingerprints, keep the one with the smallest id.

    Rows without an id cannot be told apart by it: they stay, each text once.
    """
    kept = staged(near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct(), "kept")
    named = docs.select(*COLUMNS).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.select(*COLUMNS).filter("doc_id is null").dropDuplicates(["text"]))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as the source weights ask for; some not at all, some up to three times."""
    repeats = staged(mix_sources(docs).select("doc_id", "repeats").distinct(), "repeats")
    named = docs.select(*COLUMNS).alias("d").join(repeats.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")))
    return named.filter("repeats > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select(
        *[F.col(f"d.{c}").alias(c) for c in COLUMNS]
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids and their number, and check the length of the text they decode to."""
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    encoded = encode_documents(docs.select(*COLUMNS), definition)
    return encoded.withColumn("n_decoded", F.length("decoded")).drop("decoded")


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the encoded corpus."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
