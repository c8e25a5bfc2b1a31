"""Raw zone to formatted zone: lap CSV and pit JSON files become typed, partitioned Parquet.

A lap file is ``raw/lapData/{year}/{circuit}/{team}/{driver}/*.csv`` and a pit file
``raw/pitData/{year}/{circuit}/*.json`` (bare or ``key=value`` directory names). Lap rows get
``lapTimeInSeconds`` by the strict duration rule. The formatted lap table is partitioned down to
the driver and the pit table by race, and both are replaced partition by partition, so
converting one file replaces exactly its own partition and leaves every other file untouched. A file
that no longer gives any row has its partition emptied.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.paths import is_lap_path, is_pit_path, lake_dimensions
from pitlane.sources.lake import (
    FORMATTED_LAP_COLUMNS,
    FORMATTED_LAP_SCHEMA,
    FORMATTED_PIT_SCHEMA,
    lake_listing,
    lap_rows_with_dimensions,
    pit_rows_with_dimensions,
    read_formatted_laps,
    read_lap_csv,
    read_pit_json,
)
from pitlane.sources.sinks import (
    LAP_PARTITIONS,
    RACE_PARTITIONS,
    clear_partitions,
    write_formatted_laps,
    write_formatted_pits,
    write_manifest,
)

_GLOB_CHARS = set("[]{}*?\\")


class Conversion:
    """What a conversion run produced: the converted lap rows and the directories it wrote.

    Both are built on first use: each lists the formatted zone, which a caller that only needs the
    files written (a refresh, say) should not pay for.
    """

    def __init__(self, spark: SparkSession, root: str, laps: DataFrame, pits: DataFrame):
        self._spark, self._root = spark, root
        self._kept = (laps, pits)

    @cached_property
    def laps(self) -> DataFrame:
        """The formatted lap rows of the partitions this run wrote."""
        written = self._kept[0].select(*LAP_PARTITIONS).distinct()
        formatted = read_formatted_laps(self._spark, self._root)
        # null-safe: a path whose year segment is not a year is stored under Spark's null partition
        same_partition = [formatted[c].eqNullSafe(written[c]) for c in LAP_PARTITIONS]
        return formatted.join(written, same_partition, "left_semi").select(*FORMATTED_LAP_COLUMNS)

    @cached_property
    def manifest(self) -> DataFrame:
        """Directories this run wrote data files into, with their file counts."""
        laps, pits = self._kept
        return write_manifest(self._spark, self._root, "formatted", "lapData", laps, LAP_PARTITIONS).unionByName(
            write_manifest(self._spark, self._root, "formatted", "pitData", pits, RACE_PARTITIONS)
        )

    def release(self) -> None:
        """Drops the rows kept in memory for the run; the results stay valid (they are recomputed
        from the files if used again)."""
        for df in self._kept:
            df.unpersist()


def _convert(spark: SparkSession, root: str, lap_rows: DataFrame, pit_rows: DataFrame, files: DataFrame) -> Conversion:
    laps = lap_rows_with_dimensions(lap_rows.where(is_lap_path(F.col("path")))).drop("path")
    pits = pit_rows_with_dimensions(pit_rows.where(is_pit_path(F.col("path"))))
    # kept for the write and the manifest, recomputed from the raw files if an executor is lost
    laps = laps.persist(StorageLevel.MEMORY_AND_DISK)
    pits = pits.persist(StorageLevel.MEMORY_AND_DISK)
    write_formatted_laps(laps, root)
    write_formatted_pits(pits, root)
    path, formatted = F.col("path"), f"{root.rstrip('/')}/formatted"
    for kind, rows, partitions, schema, data in (
        (is_lap_path(path), laps, LAP_PARTITIONS, FORMATTED_LAP_SCHEMA, "lapData"),
        (is_pit_path(path), pits, RACE_PARTITIONS, FORMATTED_PIT_SCHEMA, "pitData"),
    ):
        converted = files.where(kind).select(*lake_dimensions(path)).select(*partitions)
        clear_partitions(spark, f"{formatted}/{data}", converted.subtract(rows.select(*partitions)), schema)
    return Conversion(spark, root, laps, pits)


def convert_lake(spark: SparkSession, root: str, subtree: str = "") -> Conversion:
    """Converts every lap and pit file below ``root/raw`` (or ``root/raw/{subtree}``).

    Stray files (notes, files at the wrong depth or with another suffix) are ignored.
    """
    base = f"{root.rstrip('/')}/raw" + (f"/{subtree.strip('/')}" if subtree.strip("/") else "")
    sub = subtree.strip("/")
    lap_base = base if sub.startswith("lapData") else f"{root.rstrip('/')}/raw/lapData"
    pit_base = base if sub.startswith("pitData") else f"{root.rstrip('/')}/raw/pitData"
    lap_rows = read_lap_csv(spark, root, lap_base if not sub.startswith("pitData") else [])
    pit_rows = read_pit_json(spark, root, pit_base if not sub.startswith("lapData") else [])
    return _convert(spark, root, lap_rows, pit_rows, lake_listing(spark, root, base[len(root.rstrip("/")) :]))


def _escape_glob(path: str) -> str:
    return "".join("\\" + ch if ch in _GLOB_CHARS else ch for ch in path)


def convert_files(spark: SparkSession, root: str, files: list[str]) -> Conversion:
    """Converts exactly the listed raw files (paths relative to the root); others stay untouched.

    Listed paths that are neither lap nor pit files are ignored.
    """
    r = root.rstrip("/")
    laps = [f"{r}/{_escape_glob(p)}" for p in files if p.endswith(".csv") and p.split("/")[:2] == ["raw", "lapData"]]
    pits = [f"{r}/{_escape_glob(p)}" for p in files if p.endswith(".json") and p.split("/")[:2] == ["raw", "pitData"]]
    listed = spark.createDataFrame([(p,) for p in files], "path string")
    return _convert(spark, root, read_lap_csv(spark, root, laps), read_pit_json(spark, root, pits), listed)
