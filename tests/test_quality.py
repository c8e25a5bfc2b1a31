"""Quarantine reasons and payload flags on hand-made rows (made up for the tests)."""

import datetime as dt
import os

from pitlane.operators import ingest

T0 = dt.datetime(2024, 5, 1, 12, 0)
CAL = [(2024, 1, "harbour", 1, dt.date(2024, 5, 1))]
ROSTER = [(2024, 1, "7", "ada", "red", "Ada"), (2024, 1, "7", "ada", "red", "Ada"), (2024, 1, "8", "bo", "blue", None),
          (2024, 1, "8", "cy", "blue", None)]


def _feed(spark, rows):
    return spark.createDataFrame(
        rows,
        "year int, race_round int, session string, DriverNumber string, LapTime string, LapNumber double, Stint double, Compound string, ingested_at timestamp_ntz",
    )


def _cal(spark):
    return spark.createDataFrame(CAL, "year int, race_round int, circuitId string, list_pos int, race_date date")


def _roster(spark):
    return spark.createDataFrame(ROSTER, "year int, race_round int, DriverNumber string, driverId string, team string, FullName string")


def test_corrections_and_copies(spark):
    rows = [
        (2024, 1, "Race", "7", "0 days 00:01:30.000000", 1.0, 1.0, "SOFT", T0),
        (2024, 1, "Race", "7", "0 days 00:01:29.000000", 1.0, 1.0, "SOFT", T0 + dt.timedelta(days=1)),
        (2024, 1, "Race", "7", None, None, 1.0, "SOFT", T0),
        (2024, 1, "Race", "7", None, None, 1.0, "SOFT", T0),
        (2024, 1, "Race", "7", None, None, 2.0, "SOFT", T0),
    ]
    cur = ingest.lap_feed_current(_feed(spark, rows)).collect()
    assert sorted((r.LapNumber or 0, r.LapTime or "", r.Stint) for r in cur) == [
        (0, "", 1.0), (0, "", 2.0), (1.0, "0 days 00:01:29.000000", 1.0)
    ]
    again = ingest.lap_feed_current(ingest.lap_feed_current(_feed(spark, rows)).select(*_feed(spark, rows).columns))
    assert sorted(map(str, again.collect())) == sorted(map(str, cur))


def test_only_a_whole_json_list_counts(spark):
    texts = {"[]": True, ' [{"a": [1]}] ': True, "[1] x": False, "[1],[2]": False, "[1]] [": False, "[1],0] x": False, "{}": False, "": False}
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "payload string")
    got = {r[0]: r[1] for r in df.select("payload", ingest.is_json_list(df.payload)).collect()}
    assert got == texts | {None: False}
