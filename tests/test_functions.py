"""Duration, clock and path expressions on edge-case text (all values made up for the tests)."""

import pytest

from pitlane.functions import durations as d
from pitlane.functions import paths as p

LAP_TIMES = [
    # text, strict seconds, lenient seconds
    ("0 days 00:01:33.123000", 93.123, 93.123),
    ("0 days 00:01:33.123456789", 93.123, 93.123),
    ("0 days 00:01:33", None, 93.0),
    ("0 days 00:01:31.2", None, 91.2),
    ("0 days 00:01:31.25", None, 91.25),
    ("1 days 01:00:00.001000", 90000.001, 90000.001),
    ("0 days 02:15:00.500000", 8100.5, 8100.5),
    (" 0 days 00:01:33.123000", None, None),
    ("-1 days +23:58:30.000000", None, None),
    ("n/a", None, None),
    ("", None, None),
    (None, None, None),
    ("0 days 00:01:33.", None, 93.0),
    ("99999999999999999999 days 00:00:00.000", None, None),
]


@pytest.mark.parametrize("strict", [True, False])
def test_lap_time_seconds(spark, strict):
    df = spark.createDataFrame([(t,) for t, _, _ in LAP_TIMES], "t string")
    got = [r[0] for r in df.select(d.lap_time_seconds("t", strict)).collect()]
    want = [s if strict else l for _, s, l in LAP_TIMES]
    assert got == want


def test_lenient_agrees_with_strict_wherever_strict_parses(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in LAP_TIMES], "t string")
    rows = df.select(d.lap_time_millis("t", True).alias("s"), d.lap_time_millis("t", False).alias("l")).collect()
    assert all(r.s == r.l for r in rows if r.s is not None)


def test_half_up_mean_on_exact_millis(spark):
    df = spark.createDataFrame([(180301, 2), (1, 2), (3, 2), (0, 0), (5, 1)], "s long, n long")
    got = [r[0] for r in df.select(d.half_up_mean_seconds("s", "n")).collect()]
    assert got == [90.151, 0.001, 0.002, None, 0.005]


def test_pit_values(spark):
    rows = [("22.418", "15:07:10", "2"), ("1:04.250", "9:07:10", "2.0"), ("abc", "15:07", "2.5"), (None, None, None),
            ("22.41", "25:00:00", "x")]
    df = spark.createDataFrame(rows, "dur string, clock string, lap string")
    got = df.select(d.pit_duration_seconds("dur"), d.clock_seconds("clock"), d.whole_number("lap")).collect()
    assert [tuple(r) for r in got] == [
        (22.418, 54430, 2), (64.25, None, 2), (None, None, None), (None, None, None), (None, 90000, None)
    ]


PATHS = [
    ("raw/lapData/2022/monaco/red bull/max_v/laps.csv", (2022, "monaco", "red bull", "max_v")),
    ("raw/lapData/2023/spa/racing + works/o'neil_raw/laps.csv", (2023, "spa", "racing + works", "o'neil_raw")),
    ("raw/pitData/2022/monaco/pits.json", (2022, "monaco", None, None)),
    ("raw/pitData/2022/monaco/notes.txt", (2022, "monaco", None, None)),
    ("raw/lapData/20x2/monaco/t/d/laps.csv", (None, "monaco", "t", "d")),
    ("raw/other/2022/monaco/x.csv", (None, None, None, None)),
    ("formatted/lapData/2022/monaco/t/d/laps.parquet", (None, None, None, None)),
    ("raw/lapData/2022", (2022, None, None, None)),
]


def test_path_dimensions(spark):
    df = spark.createDataFrame([(x,) for x, _ in PATHS], "path string")
    got = [tuple(r) for r in df.select(*p.path_dimensions("path")).collect()]
    assert got == [w for _, w in PATHS]


def test_dispatch_and_lineage(spark):
    df = spark.createDataFrame([(x,) for x, _ in PATHS[:4]], "path string")
    got = df.select(p.reader_of("path"), p.formatted_target("path"), p.race_pit_file("path")).collect()
    assert [r[0] for r in got] == ["laps", "laps", "pits", "skip"]
    assert got[1][1] == "formatted/lapData/2023/spa/racing + works/o'neil_raw/laps.parquet"
    assert got[0][2] == "raw/pitData/2022/monaco/pits.json"


def test_lake_dimensions_reads_both_layouts(spark):
    rows = [
        ("raw/lapData/2022/monaco/red bull/o'neil/laps.csv",),
        ("raw/lapData/year=2022/circuit=monaco/team=red bull/driverId=o%27neil/part-0.csv",),
        ("formatted/pitData/year=2022/circuit=mon%3Aaco/part-0.parquet",),
    ]
    got = [tuple(r) for r in spark.createDataFrame(rows, "path string").select(*p.lake_dimensions("path")).collect()]
    assert got == [(2022, "monaco", "red bull", "o'neil"), (2022, "monaco", "red bull", "o'neil"), (2022, "mon:aco", None, None)]


def test_whole_numbers_are_digits_only(spark):
    texts = ["5", "5.0", "-3", "5d", "1e1", "5\n", "5.5", "", "99999999999", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(d.whole_number("t")).collect()]
    assert got == [5, 5, -3] + [None] * 7
