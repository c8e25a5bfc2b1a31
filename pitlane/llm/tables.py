"""Shared plumbing of the corpus operators: their input tables, and results kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.session import scratch_root
from pitlane.sources.tables import read_table

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    It cuts the lineage, so later steps neither repeat the work nor depend on one executor's disk,
    and Spark plans them with the table's real size.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """One document in four, by a checksum of its id, is kept from every training step."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
