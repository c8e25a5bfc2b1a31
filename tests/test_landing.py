"""Laps through the raw and formatted zones of a run, and refreshes after changed or stopped runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pitlane.operators import reconcile
from pitlane.sources.tables import Feeds


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def small_feeds(spark, data_root):
    """Two races each of two seasons."""
    f = Feeds(spark, os.path.join(data_root, "sf0.001"))
    return f, f.calendar.where("year between 2022 and 2023 and race_round <= 2")


def renamed(table, column, old, new):
    return table.withColumn(column, F.when(F.col(column) == old, F.lit(new)).otherwise(F.col(column)))


def test_reconcile_tells_changed_from_missing(spark):
    columns = "year int, circuit string, team string, driverId string, LapNumber double, Stint double, Compound string, LapTime string"
    lap = lambda n, time, team="t", circuit="c", compound="SOFT": (2022, circuit, team, "d", n, 1.0, compound, time)
    lake = [lap(1.0, "a"), lap(1.0, "a"), lap(2.0, "old"), lap(3.0, ""), lap(4.0, "x"), lap(None, "y"), lap(6.0, "z", team="t1")]
    feed = [lap(1.0, "a"), lap(2.0, "new"), lap(3.0, None), lap(5.0, "x"), lap(None, "w"), lap(6.0, "z", team="t2"), lap(1.0, "a", circuit="elsewhere")]
    frame = lambda r: spark.createDataFrame(r, columns)
    races = frame(lake).select("year", "circuit")
    got = {(r.source, r.kind, r.LapNumber, r.LapTime) for r in reconcile.lake_reconcile(frame(lake), frame(feed), races).collect()}
    assert got == {
        ("lake", "changed", 2.0, "old"), ("feed", "changed", 2.0, "new"),
        ("lake", "missing", 4.0, "x"), ("feed", "missing", 5.0, "x"),
        ("lake", "missing", None, "y"), ("feed", "missing", None, "w"),
        ("lake", "changed", 6.0, "z"), ("feed", "changed", 6.0, "z"),
    }
    assert reconcile.lake_reconcile(frame(lake), frame(lake[::-1]), races).collect() == []
