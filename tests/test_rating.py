"""Pace factors against a dense least-squares solution, on made-up races."""

import math
import random

import numpy as np

from pitlane.operators import rating

LAPS = "year int, circuit string, driverId string, LapTime string"


def text(seconds):
    millis = round(seconds * 1000)
    return f"0 days 00:{millis // 60000:02d}:{millis // 1000 % 60:02d}.{millis % 1000:03d}000"


def solved(rows):
    """Factor, races and group size per driver from medians, a dense solver and a walk over the groups."""
    times = {}
    for year, circuit, driver, lap in rows:
        if lap and "." in lap and not lap.startswith("-"):
            minutes, seconds = lap[10:].split(":")
            value = int(minutes) * 60 + float(seconds[:6])
            if value > 0:
                times.setdefault((driver, (year, circuit)), []).append(value)
    drivers, races = (sorted({k[i] for k in times}) for i in (0, 1))
    a, b = np.zeros((len(times), len(drivers) + len(races))), np.zeros(len(times))
    for i, ((d, r), values) in enumerate(times.items()):
        a[i, drivers.index(d)] = a[i, len(drivers) + races.index(r)] = 1
        b[i] = math.log(np.median(values))
    x = np.linalg.lstsq(a, b, rcond=None)[0]
    group = {d: {d} for d in drivers}
    for race in races:
        joined = set().union(*(group[d] for d, r in times if r == race))
        group.update(dict.fromkeys(joined, joined))
    mean = {d: np.mean([x[drivers.index(o)] for o in group[d]]) for d in drivers}
    return {
        d: (math.exp(x[i] - mean[d]), sum(k[0] == d for k in times), len(group[d])) for i, d in enumerate(drivers)
    }


def made_up_laps():
    rng = random.Random(3)
    rows = []
    for race in range(14):
        # the field changes slowly, so the first and the last drivers never meet; two races stand alone
        field = [f"d{race + k}" for k in range(4)] if race < 12 else [f"other{race}", f"other{race}b"]
        for driver in field:
            pace = (80 + 3 * race) * (1 + 0.01 * len(driver))
            laps = [text(pace * rng.uniform(0.98, 1.03)) for _ in range(rng.randint(1, 6))]
            rows += [(2022 + race // 5, f"c{race}", driver, lap) for lap in laps]
    rows += [(2022, "c0", "d0", None), (2022, "c0", "d0", "-1 days +23:59:00.000000"), (2022, "c0", "idle", "0 days 00:01:30")]
    return rows


def test_factors_are_the_least_squares_solution(spark):
    rows = made_up_laps()
    got = {r.driverId: r for r in rating.driver_pace_rating(spark.createDataFrame(rows, LAPS)).collect()}
    want = solved(rows)
    assert set(got) == set(want) and "idle" not in got
    for driver, (factor, n_races, size) in want.items():
        assert abs(got[driver].pace_factor - factor) < 1e-7
        assert (got[driver].n_races, got[driver].group_size) == (n_races, size)


def test_a_slower_race_changes_no_factor(spark):
    """Even milliseconds, so that doubling the times of one race is exact."""
    rows = [(2022, c, d, text(t)) for c, d, t in [("a", "x", 80), ("a", "y", 82), ("b", "x", 90), ("b", "z", 88), ("b", "y", 91)]]
    slower = [(y, c, d, text(164) if (c, d) == ("a", "y") else text(160) if c == "a" else t) for y, c, d, t in rows]
    first, second = (
        {r.driverId: r.pace_factor for r in rating.driver_pace_rating(spark.createDataFrame(r, LAPS)).collect()} for r in (rows, slower)
    )
    assert first.keys() == second.keys() and all(abs(first[d] - second[d]) < 1e-9 for d in first)


def test_no_laps_and_a_lone_driver(spark):
    assert rating.driver_pace_rating(spark.createDataFrame([], LAPS)).collect() == []
    alone = rating.driver_pace_rating(spark.createDataFrame([(2022, "a", "x", text(80))], LAPS)).collect()
    assert [tuple(r) for r in alone] == [("x", 1.0, 1, 1)]
