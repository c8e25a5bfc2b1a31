"""Race analytics over labelled laps, stops and stints.

Every aggregate here is mergeable (sums, counts, min/max over structs, HyperLogLog, quantile
sketches, integer moment sums), so Spark aggregates map-side before each shuffle and a race or car
holding a large share of the rows never has to fit in one task. Means are computed from integer
milliseconds and rounded half-up, so results do not depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.durations import (
    clock_seconds,
    half_up_mean_seconds,
    lap_time_millis,
    lap_time_seconds as _lap_time_seconds,
    pit_duration_seconds as _pit_duration_seconds,
    whole_number,
)
from pitlane.operators.ingest import LAP_INGEST_SQL, PIT_INGEST_SQL
from pitlane.operators.stints import (
    STINT_SUMMARY_CORRECTED_SQL,
    half_up_mean_sql,
    lap_millis_sql,
    stint_groups,
    stop_counts_per_driver,
)


def _ms(strict: bool = True):
    return lap_time_millis(F.col("LapTime"), strict)


def lap_time_seconds(lap_feed: DataFrame, strict: bool = True) -> DataFrame:
    """Every feed row with lapTimeInSeconds added, duplicates kept."""
    return lap_feed.select(
        "year", "race_round", "session", "DriverNumber", "LapNumber", "LapTime",
        _lap_time_seconds(F.col("LapTime"), strict).alias("lapTimeInSeconds"),
    )


def stop_counts(stops: DataFrame) -> DataFrame:
    """Stops of each driver in each race, with the highest stop number and first/last stop lap."""
    return stops.groupBy("year", "circuit", "driverId").agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.max(whole_number("stop")).alias("max_stop"),
        F.min(whole_number("lap")).alias("first_lap"),
        F.max(whole_number("lap")).alias("last_lap"),
    )


def pit_duration_seconds(stops: DataFrame) -> DataFrame:
    """Every stop with its duration and time of day as numbers."""
    return stops.select(
        "year",
        "circuit",
        "driverId",
        whole_number("lap").alias("lap"),
        whole_number("stop").alias("stop"),
        _pit_duration_seconds("duration").alias("duration_s"),
        clock_seconds("time").alias("stop_time_s"),
    )


def pit_duration_quantiles(durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile stop duration per circuit (mergeable sketches)."""
    d = durations.where(F.col("duration_s").isNotNull())
    return d.groupBy("circuit").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_s", 0.5, accuracy).alias("p50"),
        F.percentile_approx("duration_s", 0.9, accuracy).alias("p90"),
        F.min("duration_s").alias("min_s"),
        F.max("duration_s").alias("max_s"),
    )


def compound_pace_by_race(laps: DataFrame) -> DataFrame:
    """Field-wide mean race lap time per tyre compound in every race."""
    ms = _ms(True)
    # two plain levels (per driver, then per compound) instead of a distinct aggregate, which would
    # expand every lap row; both levels combine map-side
    per_driver = laps.groupBy("year", "circuit", "Compound", "driverId").agg(
        F.sum(ms).alias("sum_ms"), F.count(ms).alias("n_timed"), F.count(F.lit(1)).alias("n_laps")
    )
    return per_driver.groupBy("year", "circuit", "Compound").agg(
        half_up_mean_seconds(F.sum("sum_ms"), F.sum("n_timed")).alias("avg_lap_s"),
        F.sum("n_timed").alias("n_timed"),
        F.sum("n_laps").alias("n_laps"),
        F.count(F.lit(1)).alias("n_drivers"),
    )


def team_race_pace(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Each team's lap-weighted mean race pace, drivers and their stops in every race.

    Laps are reduced per driver first, so the stop counts join a table of one row per driver and
    race, and the team totals are sums over a handful of drivers.
    """
    ms = _ms(True)
    per_driver = laps.groupBy("year", "circuit", "team", "driverId").agg(
        F.sum(ms).alias("sum_ms"), F.count(ms).alias("n_ms")
    )
    k = stop_counts_per_driver(stops)
    return (
        per_driver.join(k, ["year", "circuit", "driverId"], "left")
        .groupBy("year", "circuit", "team")
        .agg(
            F.sum("sum_ms").alias("sum_ms"),
            F.sum("n_ms").alias("n_ms"),
            F.count(F.lit(1)).alias("n_drivers"),
            F.sum(F.coalesce(F.col("k"), F.lit(0))).alias("n_stops"),
        )
        .select(
            "year",
            "circuit",
            "team",
            half_up_mean_seconds("sum_ms", "n_ms").alias("avg_lap_s"),
            F.col("n_drivers").cast("bigint").alias("n_drivers"),
            F.col("n_stops").cast("bigint").alias("n_stops"),
        )
    )


def _exact_millis(seconds_col: str):
    return F.round(F.col(seconds_col) * 1000).cast("bigint")


def driver_season_summary(stints: DataFrame) -> DataFrame:
    """Per driver and season: races, stints, laps, mean stint pace and the teams driven for.

    The mean of stint paces is taken on exact milliseconds (stint paces are whole milliseconds),
    so it does not depend on the order rows are summed in.
    """
    pace_ms = _exact_millis("avgLapTime")
    # per race first, then per season: the distinct race count becomes a plain count
    per_race = stints.groupBy("year", "driver", "circuit").agg(
        F.count(F.lit(1)).alias("stints"),
        F.sum("NoOfLaps").alias("laps"),
        F.sum(pace_ms).alias("_pace_sum"),
        F.count(pace_ms).alias("_pace_n"),
        F.collect_set("team").alias("teams"),
    )
    return (
        per_race.groupBy("year", "driver")
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.sum("stints").alias("stints"),
            F.sum("laps").alias("laps"),
            F.sum("_pace_sum").alias("_pace_sum"),
            F.sum("_pace_n").alias("_pace_n"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("teams")))).alias("teams"),
        )
        .select(
            "year",
            "driver",
            F.col("races").cast("bigint").alias("races"),
            F.col("stints").cast("bigint").alias("stints"),
            F.col("laps").cast("bigint").alias("laps"),
            F.when(
                F.col("_pace_n") > 0,
                F.col("_pace_sum").cast("double") / (F.col("_pace_n").cast("double") * F.lit(1000.0)),
            ).alias("mean_stint_pace"),
            "teams",
        )
    )


def stint_pace_rank(stints: DataFrame) -> DataFrame:
    """Rank each stint against the other stints on the same compound in the same race.

    The window holds the stints of one compound in one race (a few dozen rows at most).
    """
    s = stints.where(F.col("avgLapTime").isNotNull() & F.col("Compound").isNotNull())
    group = Window.partitionBy("year", "circuit", "Compound")
    ranked = Window.partitionBy("year", "circuit", "Compound").orderBy("avgLapTime")
    best_ms = F.min(_exact_millis("avgLapTime")).over(group)
    return s.select(
        "year",
        "circuit",
        "Compound",
        "team",
        "driver",
        "Stint",
        "avgLapTime",
        F.rank().over(ranked).cast("int").alias("pace_rank"),
        F.count(F.lit(1)).over(group).cast("int").alias("n_in_group"),
        ((_exact_millis("avgLapTime") - best_ms).cast("double") / F.lit(1000.0)).alias("gap_s"),
    )


def fastest_stint_per_race(laps: DataFrame, min_timed_laps: int = 5) -> DataFrame:
    """The fastest stint of each race among stints with at least min_timed_laps timed laps.

    Stint paces follow the corrected rules (each lap once, whole-second times accepted). Ties go to
    the smallest (team, driver, Stint, Compound), NULL compound first; ``min`` over that struct is a
    mergeable aggregate, so no per-race sort is needed.
    """
    g = stint_groups(laps, strict=False).where(
        (F.col("n_timed") >= min_timed_laps) & F.col("Stint").isNotNull()
    )
    g = g.select(
        "year",
        "circuit",
        half_up_mean_seconds("sum_ms", "n_timed").alias("avgLapTime"),
        "team",
        F.col("driverId").alias("driver"),
        F.col("Stint").try_cast("int").alias("Stint"),
        "Compound",
        F.col("n_laps").alias("NoOfLaps"),
    ).where(F.col("avgLapTime").isNotNull())
    best = g.groupBy("year", "circuit").agg(
        F.min(F.struct("avgLapTime", "team", "driver", "Stint", "Compound", "NoOfLaps")).alias("b")
    )
    return best.select(
        "year", "circuit",
        *[F.col(f"b.{c}").alias(c) for c in ("team", "driver", "Stint", "Compound", "avgLapTime", "NoOfLaps")],
    )


def stint_lap_ranges(laps: DataFrame) -> DataFrame:
    """First and last lap, lap count, timed-lap count and compounds of every stint."""
    ms = _ms(True)
    l = laps.where(F.col("Stint").isNotNull() & F.col("LapNumber").isNotNull())
    return l.groupBy("year", "circuit", "driverId", "Stint").agg(
        F.min("team").alias("team"),
        F.min("LapNumber").alias("first_lap"),
        F.max("LapNumber").alias("last_lap"),
        F.count(F.lit(1)).alias("n_laps"),
        F.count(ms).alias("n_timed"),
        F.array_sort(F.collect_set("Compound")).alias("compounds"),
    ).select(
        "year",
        "circuit",
        "driverId",
        F.col("Stint").try_cast("int").alias("Stint"),
        "team",
        F.col("first_lap").try_cast("int").alias("first_lap"),
        F.col("last_lap").try_cast("int").alias("last_lap"),
        "n_laps",
        "n_timed",
        "compounds",
    )


def tyre_degradation(laps: DataFrame, min_laps: int = 3) -> DataFrame:
    """Least-squares lap-time slope per lap of every race stint.

    Uses timed laps of each stint except its first and last (by lap number), so out-laps and in-laps
    do not bend the line. The fit is computed from exact integer moment sums (lap numbers and
    milliseconds), which are mergeable and independent of row order; only the final ratio is
    floating point.
    """
    key = ["year", "circuit", "driverId", "Stint"]
    t = lap_time_millis(F.col("LapTime"), True)
    # Stint as an integer key: grouping on a double is normalised (NaN, -0.0), which would keep the
    # aggregations below from reusing the window's partitioning
    timed = laps.where(F.col("Stint").isNotNull() & F.col("LapNumber").isNotNull()).select(
        "year", "circuit", "driverId", F.col("Stint").try_cast("int").alias("Stint"),
        "Compound", F.col("LapNumber").try_cast("bigint").alias("x"), t.alias("y"),
    ).where(F.col("y").isNotNull() & F.col("x").isNotNull() & F.col("Stint").isNotNull())
    stint = Window.partitionBy(*key)
    bounded = timed.select("*", F.min("x").over(stint).alias("lo"), F.max("x").over(stint).alias("hi"))
    inner = bounded.where((F.col("x") > F.col("lo")) & (F.col("x") < F.col("hi")))
    dec = "decimal(38,0)"
    x, y = F.col("x").cast(dec), F.col("y").cast(dec)
    per_compound = inner.groupBy(*key, "Compound").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
    )
    fit = per_compound.groupBy(*key).agg(
        F.sum("n").alias("n"),
        F.sum("sx").alias("sx"),
        F.sum("sy").alias("sy"),
        F.sum("sxx").alias("sxx"),
        F.sum("sxy").alias("sxy"),
        # most frequent compound; ties to the smallest name
        F.min(F.when(F.col("Compound").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), "Compound"))).alias("c"),
    ).where(F.col("n") >= min_laps)
    n = F.col("n").cast(dec)
    det = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double") / (det.cast("double") * 1000.0)
    intercept = (F.col("sy") * F.col("sxx") - F.col("sx") * F.col("sxy")).cast("double") / (det.cast("double") * 1000.0)
    return fit.select(
        "year",
        "circuit",
        "driverId",
        "Stint",
        F.col("c.Compound").alias("Compound"),
        F.col("n").cast("bigint").alias("n"),
        F.when(det != 0, slope).alias("slope_s"),
        F.when(det != 0, intercept).alias("intercept_s"),
    )


def distinct_drivers_approx(lap_feed: DataFrame, roster: DataFrame, rsd: float | None = None) -> DataFrame:
    """Rows, distinct cars and distinct drivers per season over the whole lap feed.

    The feed is scanned once and reduced to one row per car and race; that reduction is combined
    map-side, so what crosses the shuffle is the small set of cars, never the laps. Distinct counts
    over that set are then exact and cheap. With ``rsd`` they use HyperLogLog sketches of that
    relative standard deviation instead (for feeds whose car sets are themselves huge).
    """
    cars = lap_feed.groupBy("year", "race_round", "DriverNumber").agg(F.count(F.lit(1)).alias("rows"))
    car_count = (
        F.approx_count_distinct(F.struct("race_round", "DriverNumber"), rsd) if rsd else F.count(F.lit(1))
    )
    per_year = cars.groupBy("year").agg(F.sum("rows").alias("n_rows"), car_count.alias("n_cars"))
    lines = roster.select("year", "race_round", "DriverNumber", "driverId")
    reached = lines.join(cars.select("year", "race_round", "DriverNumber"), ["year", "race_round", "DriverNumber"], "left_semi")
    driver_count = F.approx_count_distinct("driverId", rsd) if rsd else F.count_distinct("driverId")
    drivers = reached.groupBy("year").agg(driver_count.alias("n_drivers"))
    return per_year.join(drivers, "year", "left").select(
        "year",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_cars").cast("bigint").alias("n_cars"),
        F.coalesce(F.col("n_drivers"), F.lit(0)).cast("bigint").alias("n_drivers"),
    )


# --- the same results in plain SQL ------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) over the feed tables, for testing the plans above.

_LAPS = f"({LAP_INGEST_SQL})"
_STOPS = f"({PIT_INGEST_SQL})"


def whole_number_sql(text: str) -> str:
    d = f"TRY_CAST({text} AS DOUBLE)"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END)"


def pit_seconds_sql(text: str) -> str:
    sec, mins = r"^([0-9]+)\.([0-9]{3})$", r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"

    def g(p, i):
        return f"TRY_CAST(regexp_extract({text}, '{p}', {i}) AS BIGINT)"

    return (
        f"(CAST(CASE WHEN regexp_matches({text}, '{sec}') THEN {g(sec, 1)} * 1000 + {g(sec, 2)} "
        f"WHEN regexp_matches({text}, '{mins}') THEN {g(mins, 1)} * 60000 + {g(mins, 2)} * 1000 + {g(mins, 3)} END"
        f" AS DOUBLE) / 1000)"
    )


def clock_seconds_sql(text: str) -> str:
    p = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    parts = " + ".join(
        f"TRY_CAST(regexp_extract({text}, '{p}', {i}) AS INTEGER) * {s}" for i, s in ((1, 3600), (2, 60), (3, 1))
    )
    return f"(CASE WHEN regexp_matches({text}, '{p}') THEN {parts} END)"


LAP_TIME_SECONDS_SQL = f"""
SELECT year, race_round, session, DriverNumber, LapNumber, LapTime,
       CAST({lap_millis_sql("LapTime", True)} AS DOUBLE) / 1000 AS lapTimeInSeconds
FROM lap_feed
"""

LAP_TIME_SECONDS_LENIENT_SQL = f"""
SELECT year, race_round, session, DriverNumber, LapNumber, LapTime,
       CAST({lap_millis_sql("LapTime", False)} AS DOUBLE) / 1000 AS lapTimeInSeconds
FROM lap_feed
"""

STOP_COUNTS_SQL = f"""
SELECT year, circuit, driverId, count(*) AS n_stops, max({whole_number_sql("stop")}) AS max_stop,
       min({whole_number_sql("lap")}) AS first_lap, max({whole_number_sql("lap")}) AS last_lap
FROM {_STOPS} GROUP BY year, circuit, driverId
"""

PIT_DURATION_SECONDS_SQL = f"""
SELECT year, circuit, driverId, {whole_number_sql("lap")} AS lap, {whole_number_sql("stop")} AS stop,
       {pit_seconds_sql("duration")} AS duration_s, {clock_seconds_sql("time")} AS stop_time_s
FROM {_STOPS}
"""

COMPOUND_PACE_BY_RACE_SQL = f"""
WITH t AS (SELECT *, {lap_millis_sql("LapTime", True)} AS ms FROM {_LAPS})
SELECT year, circuit, Compound, {half_up_mean_sql("sum(ms)", "count(ms)")} AS avg_lap_s,
       count(ms) AS n_timed, count(*) AS n_laps, count(DISTINCT driverId) AS n_drivers
FROM t GROUP BY year, circuit, Compound
"""

TEAM_RACE_PACE_SQL = f"""
WITH t AS (SELECT *, {lap_millis_sql("LapTime", True)} AS ms FROM {_LAPS}),
k AS (SELECT year, circuit, driverId, count(*) AS k FROM {_STOPS} GROUP BY year, circuit, driverId),
d AS (SELECT year, circuit, team, driverId, sum(ms) AS s, count(ms) AS n FROM t GROUP BY year, circuit, team, driverId)
SELECT d.year, d.circuit, d.team, {half_up_mean_sql("sum(d.s)", "sum(d.n)")} AS avg_lap_s,
       CAST(count(*) AS BIGINT) AS n_drivers, CAST(coalesce(sum(k.k), 0) AS BIGINT) AS n_stops
FROM d LEFT JOIN k ON k.year = d.year AND k.circuit = d.circuit AND k.driverId = d.driverId
GROUP BY d.year, d.circuit, d.team
"""

DRIVER_SEASON_SUMMARY_SQL = f"""
SELECT year, driver, count(DISTINCT circuit) AS races, count(*) AS stints, CAST(sum(NoOfLaps) AS BIGINT) AS laps,
       CASE WHEN count(avgLapTime) > 0 THEN
         CAST(sum(CAST(round(avgLapTime * 1000) AS BIGINT)) AS DOUBLE) / (CAST(count(avgLapTime) AS DOUBLE) * 1000.0)
       END AS mean_stint_pace,
       list_sort(list_distinct(list(team))) AS teams
FROM ({STINT_SUMMARY_CORRECTED_SQL}) GROUP BY year, driver
"""

STINT_PACE_RANK_SQL = f"""
WITH s AS (SELECT * FROM ({STINT_SUMMARY_CORRECTED_SQL}) WHERE avgLapTime IS NOT NULL AND Compound IS NOT NULL)
SELECT year, circuit, Compound, team, driver, Stint, avgLapTime,
       CAST(rank() OVER (PARTITION BY year, circuit, Compound ORDER BY avgLapTime) AS INTEGER) AS pace_rank,
       CAST(count(*) OVER (PARTITION BY year, circuit, Compound) AS INTEGER) AS n_in_group,
       CAST(CAST(round(avgLapTime * 1000) AS BIGINT)
            - min(CAST(round(avgLapTime * 1000) AS BIGINT)) OVER (PARTITION BY year, circuit, Compound) AS DOUBLE)
         / 1000 AS gap_s
FROM s
"""

FASTEST_STINT_PER_RACE_SQL = f"""
WITH t AS (SELECT *, {lap_millis_sql("LapTime", False)} AS ms FROM {_LAPS}),
g AS (SELECT year, circuit, team, driverId AS driver, CAST(Stint AS INTEGER) AS Stint, Compound,
             {half_up_mean_sql("sum(ms)", "count(ms)")} AS avgLapTime, count(LapNumber) AS NoOfLaps,
             count(ms) AS n_timed
      FROM t WHERE Stint IS NOT NULL GROUP BY year, circuit, team, driverId, Stint, Compound),
r AS (SELECT *, row_number() OVER (PARTITION BY year, circuit
                 ORDER BY avgLapTime, team, driver, Stint, Compound NULLS FIRST) AS rn
      FROM g WHERE n_timed >= 5 AND avgLapTime IS NOT NULL)
SELECT year, circuit, team, driver, Stint, Compound, avgLapTime, NoOfLaps FROM r WHERE rn = 1
"""

STINT_LAP_RANGES_SQL = f"""
WITH t AS (SELECT *, {lap_millis_sql("LapTime", True)} AS ms FROM {_LAPS}
           WHERE Stint IS NOT NULL AND LapNumber IS NOT NULL)
SELECT year, circuit, driverId, CAST(Stint AS INTEGER) AS Stint, min(team) AS team,
       CAST(min(LapNumber) AS INTEGER) AS first_lap, CAST(max(LapNumber) AS INTEGER) AS last_lap,
       count(*) AS n_laps, count(ms) AS n_timed,
       list_sort(list_distinct(list(Compound) FILTER (WHERE Compound IS NOT NULL))) AS compounds
FROM t GROUP BY year, circuit, driverId, Stint
"""

TYRE_DEGRADATION_SQL = f"""
WITH t AS (SELECT year, circuit, driverId, Stint, Compound, CAST(LapNumber AS HUGEINT) AS x,
                  CAST({lap_millis_sql("LapTime", True)} AS HUGEINT) AS y
           FROM {_LAPS} WHERE Stint IS NOT NULL AND LapNumber IS NOT NULL),
u AS (SELECT *, min(x) OVER w AS lo, max(x) OVER w AS hi FROM t WHERE y IS NOT NULL
      WINDOW w AS (PARTITION BY year, circuit, driverId, Stint)),
v AS (SELECT * FROM u WHERE x > lo AND x < hi),
c AS (SELECT year, circuit, driverId, Stint, Compound, count(*) AS n FROM v WHERE Compound IS NOT NULL
      GROUP BY year, circuit, driverId, Stint, Compound),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY year, circuit, driverId, Stint
                                                    ORDER BY n DESC, Compound) AS rn FROM c) WHERE rn = 1),
f AS (SELECT year, circuit, driverId, Stint, CAST(count(*) AS HUGEINT) AS n, sum(x) AS sx, sum(y) AS sy,
             sum(x * x) AS sxx, sum(x * y) AS sxy
      FROM v GROUP BY year, circuit, driverId, Stint HAVING count(*) >= 3)
SELECT f.year, f.circuit, f.driverId, CAST(f.Stint AS INTEGER) AS Stint, best.Compound, CAST(f.n AS BIGINT) AS n,
       CASE WHEN f.n * f.sxx - f.sx * f.sx <> 0 THEN
         CAST(f.n * f.sxy - f.sx * f.sy AS DOUBLE) / (CAST(f.n * f.sxx - f.sx * f.sx AS DOUBLE) * 1000.0) END AS slope_s,
       CASE WHEN f.n * f.sxx - f.sx * f.sx <> 0 THEN
         CAST(f.sy * f.sxx - f.sx * f.sxy AS DOUBLE) / (CAST(f.n * f.sxx - f.sx * f.sx AS DOUBLE) * 1000.0) END AS intercept_s
FROM f LEFT JOIN best ON best.year = f.year AND best.circuit = f.circuit AND best.driverId = f.driverId
                      AND best.Stint = f.Stint
"""

DISTINCT_DRIVERS_EXACT_SQL = """
WITH cars AS (SELECT year, race_round, DriverNumber, count(*) AS n FROM lap_feed GROUP BY year, race_round, DriverNumber),
per_year AS (SELECT year, sum(n) AS n_rows, count(*) AS n_cars FROM cars GROUP BY year),
drivers AS (SELECT r.year, count(DISTINCT r.driverId) AS n_drivers FROM race_roster r
            JOIN cars c ON c.year = r.year AND c.race_round = r.race_round AND c.DriverNumber = r.DriverNumber
            GROUP BY r.year)
SELECT p.year, CAST(p.n_rows AS BIGINT) AS n_rows, CAST(p.n_cars AS BIGINT) AS n_cars,
       CAST(coalesce(d.n_drivers, 0) AS BIGINT) AS n_drivers
FROM per_year p LEFT JOIN drivers d ON d.year = p.year
"""

PIT_DURATION_QUANTILES_SQL = f"""
WITH d AS (SELECT circuit, duration_s FROM ({PIT_DURATION_SECONDS_SQL}) WHERE duration_s IS NOT NULL),
r AS (SELECT circuit, duration_s, row_number() OVER (PARTITION BY circuit ORDER BY duration_s) AS rk,
             count(*) OVER (PARTITION BY circuit) AS n FROM d)
SELECT circuit, n,
       min(CASE WHEN rk = ceil(0.5 * n) THEN duration_s END) AS p50,
       min(CASE WHEN rk = ceil(0.9 * n) THEN duration_s END) AS p90,
       min(duration_s) AS min_s, max(duration_s) AS max_s
FROM r GROUP BY circuit, n
"""
