"""Round trips through the lake's files, on small hand-made lakes (all content made up for the tests)."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fixtures import GOLDEN_LAPS, GOLDEN_STINTS, GOLDEN_STOPS, LAP_COLUMNS, STOP_COLUMNS
from pitlane.operators import stints
from pitlane.plans import convert
from pitlane.sources import lake, sinks

HEADER = "Time,DriverNumber,LapTime,LapNumber,Stint,Compound,TyreLife,Team,Position"


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _golden_raw_lake(root):
    """The golden laps and stops as raw files in the bare layout, with awkward extras."""
    by_file = {}
    for y, c, t, dr, n, s, comp, lt in GOLDEN_LAPS:
        by_file.setdefault(f"raw/lapData/{y}/{c}/{t}/{dr}/laps.csv", []).append((n, s, comp, lt))
    for i, (rel, rows) in enumerate(sorted(by_file.items())):
        fmt = lambda v: "" if v is None else str(v)
        if i % 2:
            body = "LapTime,Compound,Stint,LapNumber,Team\n" + "".join(
                f"{fmt(lt)},{fmt(comp)},{fmt(s)},{fmt(n)},Some Team\n" for n, s, comp, lt in rows
            )
        else:
            body = "LapNumber,Stint,Compound,LapTime\n" + "".join(
                f"{fmt(n)},{fmt(s)},{fmt(comp)},{fmt(lt)}\n" for n, s, comp, lt in rows
            )
        _write(root, rel, body)
    _write(root, "raw/lapData/2022/harbour/red/reserve_x/laps.csv", "LapNumber,Stint,Compound,LapTime\n")
    labels = [str(i) for i in range(len(GOLDEN_STOPS))]
    cols = {c: dict(zip(labels, (r[k] for r in GOLDEN_STOPS))) for k, c in ((3, "driverId"), (4, "lap"), (5, "stop"), (6, "time"), (7, "duration"))}
    import json

    _write(root, "raw/pitData/2022/harbour/pits.json", json.dumps(cols))
    _write(root, "raw/pitData/2022/harbour/notes.txt", "stray")


def test_lap_csv_round_trip_keeps_text_and_names(spark, tmp_root):
    rows = [
        (2022, "monaco", "racing + works", "o'neil_é", 1.0, 1.0, "SOFT", " 0 days 00:01:33.100000"),
        (2022, "monaco", "racing + works", "o'neil_é", 2.0, None, None, None),
        (2022, "monaco", "red, bull", "max raw", 1.0, 1.0, "", "0 days 00:01:33"),
    ]
    laps = spark.createDataFrame(rows, LAP_COLUMNS)
    sinks.write_lap_csv(laps, tmp_root)
    sinks.write_lap_csv(laps, tmp_root)
    back = lake.lap_rows_with_dimensions(lake.read_lap_csv(spark, tmp_root)).select(*laps.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_scan_matches_columns_by_header(spark, tmp_root):
    _write(tmp_root, "raw/lapData/2022/c/t/d/laps.csv", HEADER + "\n,44,0 days 00:01:30.000000,1.0,1.0,SOFT,1.0,Team A,3.0\n")
    _write(tmp_root, "raw/lapData/2022/c/t/e/laps.csv", "Position,Team,TyreLife,Compound,Stint,LapNumber,LapTime,DriverNumber\n2,\"B, Team\",4,HARD,2,7,0 days 00:01:31.000000,5\n")
    _write(tmp_root, "raw/lapData/2022/c/t/f/laps.csv", HEADER + "\n")
    got = {r.DriverNumber: r for r in lake.csv_scan(spark, tmp_root).collect()}
    assert set(got) == {"44", "5"}
    assert (got["5"].LapNumber, got["5"].Stint, got["5"].Team, got["5"].Position) == (7.0, 2.0, "B, Team", 2.0)
    assert got["44"].path == "raw/lapData/2022/c/t/d/laps.csv"


def test_pit_json_round_trip_in_payload_order(spark, tmp_root):
    stops = [(2022, "x", i, f"d{i % 3}", str(i), "1", "12:00:00", f"2{i % 10}.000") for i in range(13)]
    df = spark.createDataFrame(stops, STOP_COLUMNS)
    sinks.write_pit_json(df, tmp_root)
    back = lake.read_pit_json(spark, tmp_root).orderBy("row").collect()
    assert [r.row for r in back] == list(range(13))
    assert [(r.driverId, r.lap) for r in back] == [(s[3], s[4]) for s in stops]
    races = spark.createDataFrame([(2022, "x")], "year int, circuit string")
    sinks.write_pit_json(df.limit(0), tmp_root, races)
    assert lake.read_pit_json(spark, tmp_root).count() == 0


def test_convert_lake_gives_golden_stints(spark, tmp_root):
    _golden_raw_lake(tmp_root)
    result = convert.convert_lake(spark, tmp_root)
    laps = result.laps
    assert laps.count() == len(GOLDEN_LAPS)
    assert laps.where(F.col("driverId") == "crawley").select("lapTimeInSeconds").collect()[0][0] == 95.75
    pits = lake.read_formatted_pits(spark, tmp_root)
    got = {
        (r.year, r.team, r.driver, r.Stint, r.Compound): (r.avgLapTime, r.NoOfLaps)
        for r in stints.stint_summary(laps, pits).collect()
    }
    assert got == {k: (v[0], v[1]) for k, v in GOLDEN_STINTS.items() if v[1] is not None}
    manifest = {r.path: r.n_files for r in result.manifest.collect()}
    assert manifest["formatted/pitData/year=2022/circuit=harbour"] == 1
    assert manifest["formatted/lapData/year=2022/circuit=harbour/team=blue/driverId=crawley"] == 1


def test_convert_files_touches_only_listed_files(spark, tmp_root):
    _golden_raw_lake(tmp_root)
    convert.convert_lake(spark, tmp_root)
    fdir = os.path.join(tmp_root, "formatted/lapData")

    def snapshot():
        out = {}
        for d, _, files in os.walk(fdir):
            for f in files:
                with open(os.path.join(d, f), "rb") as fh:
                    out[os.path.relpath(os.path.join(d, f), fdir)] = fh.read()
        return out

    before = snapshot()
    listed = ["raw/lapData/2023/harbour/blue/ada/laps.csv", "raw/pitData/2022/harbour/notes.txt"]
    converted = convert.convert_files(spark, tmp_root, listed).laps
    assert converted.count() == 1
    after = snapshot()
    changed = {k for k in set(before) | set(after) if before.get(k) != after.get(k)}
    assert changed and all("year=2023" in k for k in changed)


def test_listing_and_dispatch(spark, tmp_root):
    _golden_raw_lake(tmp_root)
    listing = {r.path: r.length for r in lake.lake_listing(spark, tmp_root, "raw/pitData").collect()}
    assert listing == {"raw/pitData/2022/harbour/notes.txt": 5, "raw/pitData/2022/harbour/pits.json": listing["raw/pitData/2022/harbour/pits.json"]}
    assert lake.lake_listing(spark, tmp_root, "raw/nothing").count() == 0


def test_a_listed_file_must_exist(spark, tmp_root):
    with pytest.raises(AnalysisException):
        convert.convert_files(spark, tmp_root, ["raw/lapData/2024/monza/team/driver/laps.csv"])


def test_wide_lap_files_and_line_breaks_in_text(spark, tmp_root):
    extra = [f"x{i}" for i in range(70)]
    _write(tmp_root, "raw/lapData/2022/c/t/d/laps.csv", ",".join([*extra, "LapNumber", "Team"]) + "\n" + "," * 70 + "3.0,A\n")
    rows = [(2022, "monaco", "t", "e", 1.0, 1.0, 'a\nb, "c"\r\n\\', "0 days 00:01:33"), (2022, "monaco", "t", "e", 2.0, 1.0, '"', None)]
    sinks.write_lap_csv(spark.createDataFrame(rows, LAP_COLUMNS), tmp_root)
    back = lake.lap_rows_with_dimensions(lake.read_lap_csv(spark, tmp_root))
    assert back.where("driverId = 'd'").select("LapNumber", "TeamName").collect() == [(3.0, "A")]
    assert sorted(map(tuple, back.where("driverId = 'e'").select(*[c.split()[0] for c in LAP_COLUMNS.split(", ")]).collect())) == rows


def test_a_file_that_lost_its_rows_empties_its_partition(spark, tmp_root):
    _golden_raw_lake(tmp_root)
    convert.convert_lake(spark, tmp_root)
    changed = "raw/lapData/2023/harbour/blue/ada/laps.csv"
    _write(tmp_root, changed, "LapNumber,Stint,Compound,LapTime\n")
    convert.convert_files(spark, tmp_root, [changed])
    left = lake.read_formatted_laps(spark, tmp_root)
    assert left.where("year = 2023 and driverId = 'ada'").count() == 0
    assert left.count() == len(GOLDEN_LAPS) - 1
