"""Tables in very many partition folders (rows made up for the tests)."""

import os

from pyspark.sql.types import StructType

from pitlane.sources.folders import read_folders, write_folders
from pitlane.sources.lake import FEED_LAP_SCHEMA, LAP_KEY_SCHEMA, read_landed_laps
from pitlane.sources.sinks import write_lap_csv

KEYS = ["year", "team"]
COLUMNS = "year int, team string, n double"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_partitions_are_replaced_one_by_one(spark, tmp_root):
    schema = StructType.fromDDL(COLUMNS)
    first = [(2022, "a + b%25", 1.0), (2022, "o'é=/{", 2.0), (2023, None, 3.0), (2023, "", 4.0)]
    assert write_folders(spark.createDataFrame(first, schema), tmp_root, KEYS, "parquet")
    assert write_folders(spark.createDataFrame([(2022, "a + b%25", 5.0)] * 2, schema), tmp_root, KEYS, "parquet")
    want = [(2022, "a + b%25", 5.0)] * 2 + [(2022, "o'é=/{", 2.0), (2023, None, 3.0), (2023, None, 4.0)]
    assert _rows(read_folders(spark, tmp_root, schema, KEYS)) == sorted(want, key=str)
    assert _rows(spark.read.schema(schema).parquet(tmp_root).select("n")) == [(2.0,), (3.0,), (4.0,), (5.0,), (5.0,)]


def test_files_of_another_writer_are_left_to_it(spark, tmp_root):
    rows = spark.createDataFrame([(2022, "a", 1.0)], COLUMNS)
    rows.write.mode("append").partitionBy(*KEYS).parquet(tmp_root)
    listing = lambda: sorted(f for _, _, files in os.walk(tmp_root) for f in files)
    before = listing()
    assert not write_folders(rows, tmp_root, KEYS, "parquet")
    assert listing() == before


def test_folders_are_listed_in_few_tasks(spark, tmp_root):
    most = 4 * spark.sparkContext.defaultParallelism
    for n in range(most + 40):
        os.makedirs(f"{tmp_root}/year=2022/team={n}")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, tracker = spark.conf.get(setting), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(tmp_root, "listing")
    read_folders(spark, tmp_root, StructType.fromDDL(COLUMNS), KEYS)
    spark.sparkContext.setJobGroup("", "")
    stages = [s for job in tracker.getJobIdsForGroup(tmp_root) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(s).numTasks for s in stages) <= most
    assert spark.conf.get(setting) == before


def test_landed_laps_keep_text_longer_than_the_read_buffer(spark, tmp_root):
    schema = StructType([*LAP_KEY_SCHEMA, FEED_LAP_SCHEMA["LapNumber"], FEED_LAP_SCHEMA["Compound"]])
    laps = [(2022, "harbour", "red", "ada", 1.0, 'a "b",\n' * 5000), (2022, "harbour", "red", "ada", 2.0, "SOFT")]
    write_lap_csv(spark.createDataFrame(laps, schema), tmp_root)
    assert _rows(read_landed_laps(spark, tmp_root, StructType(schema.fields[-2:]))) == sorted(laps, key=str)
