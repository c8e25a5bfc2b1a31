"""The feed tables the lake is built from, read as Parquet.

race_calendar   one row per circuit listed for a season (round NULL when cancelled)
race_roster     one row per car entered in a race
lap_feed        one row per lap delivered by the timing feed, every session (the large table)
pit_payloads    one row per fetch of a race's pit stops, JSON text
landed_files    raw lake files landed earlier, one row per file
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CALENDAR = "race_calendar"
ROSTER = "race_roster"
LAP_FEED = "lap_feed"
PIT_PAYLOADS = "pit_payloads"
LANDED_FILES = "landed_files"
FEED_TABLES = (CALENDAR, ROSTER, LAP_FEED, PIT_PAYLOADS, LANDED_FILES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One feed table, ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Feeds:
    """Lazy handles on the feed tables of one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def calendar(self) -> DataFrame:
        return self.table(CALENDAR)

    @property
    def roster(self) -> DataFrame:
        return self.table(ROSTER)

    @property
    def lap_feed(self) -> DataFrame:
        return self.table(LAP_FEED)

    @property
    def pit_payloads(self) -> DataFrame:
        return self.table(PIT_PAYLOADS)

    @property
    def landed_files(self) -> DataFrame:
        return self.table(LANDED_FILES)
