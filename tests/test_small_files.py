"""Reading very many small files (names and rows made up for the tests)."""

import os

from pyspark.sql.types import StructType
from pitlane.sources import lake, sinks
from pitlane.sources.small_files import DEALT_FOLDERS, list_files

SCHEMA = StructType([*lake.LAP_KEY_SCHEMA, *lake.FEED_LAP_SCHEMA])


def test_a_lake_is_read_without_a_task_for_each_few_files(spark, tmp_root):
    drivers = DEALT_FOLDERS + 500
    laps = spark.range(drivers).selectExpr("2022 as year", "'harbour' as circuit", "'red' as team", "concat('d', id) as driverId", "1D as LapNumber")
    sinks.write_lap_csv(laps, tmp_root, fresh=True)
    back = lake.read_landed_laps(spark, tmp_root, StructType([lake.FEED_LAP_SCHEMA["LapNumber"]]))
    assert back.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert back.distinct().count() == back.count() == drivers


def test_hidden_files_are_left_out_and_names_kept(spark, tmp_root):
    for name in ("a b%.txt", ".hidden", "_SUCCESS", "_later/x", "k=1/_x=2/é"):
        os.makedirs(os.path.dirname(f"{tmp_root}/{name}"), exist_ok=True)
        with open(f"{tmp_root}/{name}", "w") as file:
            file.write("text")
    found = sorted((r.path[len(tmp_root) + 1 :], r.length) for r in list_files(spark, tmp_root).collect())
    assert found == [("a b%.txt", 4), ("k=1/_x=2/é", 4)]


def test_landed_laps_come_back_as_they_were(spark, tmp_root):
    texts = ['"', 'a "b",\nc', "\\", 'x\\"y', " blank ", None, "a\rb", "é,ü", "\n", '""', "#", "a\\", "\r\n"]
    keys = [(2022, "c+1/2", None if i % 2 else "t=%", f"d{i % 3}") for i in range(len(texts))]
    rows = [(*k, *[{"string": t, "double": float(i), "boolean": None}[f.dataType.simpleString()] for f in lake.FEED_LAP_SCHEMA])
            for i, (k, t) in enumerate(zip(keys, texts))]
    sinks.write_lap_csv(spark.createDataFrame(rows, SCHEMA), tmp_root, fresh=True)
    assert sorted(map(tuple, lake.read_landed_laps(spark, tmp_root).collect()), key=str) == sorted(rows, key=str)


def _jobs_to_open(spark, group, read):
    spark.sparkContext.setJobGroup(group, "opening a table")
    read()
    spark.sparkContext.setJobGroup("", "")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_the_driver_gets_no_list_of_formatted_laps(spark, tmp_root):
    for race in range(40):
        os.makedirs(f"{tmp_root}/formatted/lapData/year=2022/circuit={race}")
    assert _jobs_to_open(spark, tmp_root, lambda: lake.read_formatted_laps(spark, tmp_root)) == 0


def test_the_driver_gets_no_list_for_a_manifest(spark, tmp_root):
    for race in range(40):
        os.makedirs(f"{tmp_root}/formatted/pitData/year=2022/circuit={race}")
    written = spark.createDataFrame([(2022, "1")], "year int, circuit string")
    opened = lambda: sinks.write_manifest(spark, tmp_root, "formatted", "pitData", written, sinks.RACE_PARTITIONS)
    assert _jobs_to_open(spark, tmp_root, opened) == 0
