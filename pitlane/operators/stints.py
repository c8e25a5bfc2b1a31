"""Tyre-stint summary: mean lap time and lap count of every stint, per driver and race.

A stint is a run of laps on one set of tyres. The classic summary joins every lap to every pit stop
of its driver and aggregates the pairs, which has three consequences users rely on:

* the lap count is laps x stops, because the join fans out (``lap_count="joined"``);
* drivers who never stopped have no rows (``require_stop=True``);
* lap times without three fraction digits do not parse (``strict=True``).

The plan below gives the same rows without building the fan-out: laps are aggregated per stint
(partial aggregation before the shuffle), stops are counted per driver and race, and the two small
results are joined on the race and driver. The mean is computed on exact integer milliseconds and
rounded half-up, so it never depends on float summation order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.durations import half_up_mean_seconds, lap_time_millis, lap_time_seconds
from pitlane.operators.ingest import LAP_INGEST_SQL, PIT_INGEST_SQL

STINT_COLUMNS = ["avgLapTime", "Stint", "driver", "NoOfLaps", "Compound", "team", "year", "circuit"]
STINT_KEY = ["year", "circuit", "team", "driver", "Stint", "Compound"]
RACE = ["year", "circuit"]


def with_lap_seconds(laps: DataFrame, strict: bool = True) -> DataFrame:
    """Adds lapTimeInSeconds from LapTime (strict or lenient duration rule)."""
    return laps.withColumn("lapTimeInSeconds", lap_time_seconds(F.col("LapTime"), strict))


def stop_counts_per_driver(stops: DataFrame) -> DataFrame:
    """k: number of stop rows of each driver in each race (repeats counted)."""
    return stops.groupBy("year", "circuit", "driverId").agg(F.count(F.lit(1)).alias("k"))


def stint_groups(laps: DataFrame, strict: bool = True) -> DataFrame:
    """Per (race, team, driver, Stint, Compound): exact sum and count of timed milliseconds, and
    the number of laps with a lap number. NULL Stint and NULL Compound form their own groups."""
    ms = lap_time_millis(F.col("LapTime"), strict)
    return laps.groupBy("year", "circuit", "team", "driverId", "Stint", "Compound").agg(
        F.sum(ms).alias("sum_ms"),
        F.count(ms).alias("n_timed"),
        F.count("LapNumber").alias("n_laps"),
    )


def stint_summary(
    laps: DataFrame,
    stops: DataFrame | None,
    lap_count: str = "joined",
    require_stop: bool = True,
    strict: bool = True,
) -> DataFrame:
    """The stint table: avgLapTime, Stint, driver, NoOfLaps, Compound, team, year, circuit.

    laps: labelled race laps (year, circuit, team, driverId, LapNumber, Stint, Compound, LapTime).
    stops: labelled pit stops (year, circuit, driverId, ...); only their count per driver matters.
    lap_count: "joined" multiplies the lap count by the driver's stop count, as the lap-by-stop
        join does; "actual" counts each lap once.
    require_stop: drop drivers without a stop in the race (inner join); False keeps them with k=1.
    strict: lap time text must carry three fraction digits; False also accepts whole seconds.
    """
    if lap_count not in ("joined", "actual"):
        raise ValueError(f"lap_count must be 'joined' or 'actual', not {lap_count!r}")
    groups = stint_groups(laps, strict)
    if stops is None:
        if require_stop:
            raise ValueError("require_stop needs the stops table")
        counted = groups.withColumn("k", F.lit(1).cast("bigint"))
    else:
        k = stop_counts_per_driver(stops)
        counted = groups.join(k, ["year", "circuit", "driverId"], "inner" if require_stop else "left")
        counted = counted.withColumn("k", F.coalesce(F.col("k"), F.lit(1).cast("bigint")))
    n = F.col("n_laps") * F.col("k") if lap_count == "joined" else F.col("n_laps")
    return counted.select(
        half_up_mean_seconds("sum_ms", "n_timed").alias("avgLapTime"),
        F.col("Stint").try_cast("int").alias("Stint"),
        F.col("driverId").alias("driver"),
        n.cast("bigint").alias("NoOfLaps"),
        "Compound",
        "team",
        F.col("year").cast("int").alias("year"),
        "circuit",
    )


def stint_summary_corrected(laps: DataFrame) -> DataFrame:
    """Each lap counted once, drivers without stops kept, whole-second lap times accepted."""
    return stint_summary(laps, None, lap_count="actual", require_stop=False, strict=False)


def driver_stints(stints: DataFrame, driver: str) -> DataFrame:
    """One driver's stints; the id is a bound value, never SQL text."""
    return stints.where(F.col("driver") == F.lit(driver))


def driver_stints_sql(spark, stints: DataFrame, driver: str) -> DataFrame:
    """The same filter through SQL with a named parameter marker, for SQL users of the stint view."""
    stints.createOrReplaceTempView("stints")
    return spark.sql("SELECT * FROM stints WHERE driver = :driver", args={"driver": driver})


# The stint summary in Spark SQL over the views ``laps`` (with lap_ms) and ``pits``; :driver
# (NULL for everyone) is a bound parameter, never pasted text.
STINT_SUMMARY_SPARK_SQL = """
WITH k AS (
  SELECT year, circuit, driverId, count(*) AS k FROM pits GROUP BY year, circuit, driverId
),
g AS (
  SELECT year, circuit, team, driverId, Stint, Compound,
         sum(lap_ms) AS sum_ms, count(lap_ms) AS n_timed, count(LapNumber) AS n_laps
  FROM laps
  WHERE :driver IS NULL OR driverId = :driver
  GROUP BY year, circuit, team, driverId, Stint, Compound
)
SELECT CASE WHEN g.n_timed > 0
            THEN CAST(floor((2 * g.sum_ms + g.n_timed) / (2 * g.n_timed)) AS DOUBLE) / 1000.0 END AS avgLapTime,
       try_cast(g.Stint AS INT) AS Stint,
       g.driverId AS driver,
       g.n_laps * k.k AS NoOfLaps,
       g.Compound,
       g.team,
       g.year,
       g.circuit
FROM g JOIN k ON k.year = g.year AND k.circuit = g.circuit AND k.driverId = g.driverId
"""


def stint_summary_sql(spark, laps: DataFrame, stops: DataFrame, driver: str | None = None) -> DataFrame:
    """The stint summary through Spark SQL: laps and stops named as views, the driver bound."""
    laps.withColumn("lap_ms", lap_time_millis(F.col("LapTime"))).createOrReplaceTempView("laps")
    stops.createOrReplaceTempView("pits")
    return spark.sql(STINT_SUMMARY_SPARK_SQL, args={"driver": driver})


def stint_order(stints: DataFrame) -> DataFrame:
    """Total order: year, circuit, team, driver, Stint, Compound, ascending with NULL first."""
    return stints.orderBy(*[F.col(c).asc_nulls_first() for c in STINT_KEY])


def stint_preview(stints: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows of the ordered stint table (a top-n sort, not a full global sort)."""
    return stint_order(stints).limit(n)


def stint_union(parts: list[DataFrame]) -> DataFrame:
    """Bag union of partial stint tables, matched by column name."""
    if not parts:
        raise ValueError("nothing to union")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def lap_pit_join(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Every race lap paired with every stop of the same driver in the same race."""
    s = stops.select("year", "circuit", "driverId", F.col("lap").alias("stop_lap"), "stop")
    return laps.join(s, ["year", "circuit", "driverId"]).select(
        "year", "circuit", "team", "driverId", "LapNumber", "Stint", "Compound", "LapTime", "stop_lap", "stop"
    )


def race_pairing(laps: DataFrame, stops: DataFrame, fetched_races: DataFrame) -> DataFrame:
    """Each race with lap data, paired with its pit data.

    fetched_races: (year, circuit) of races having any pit payload fetch.
    """
    lap_races = laps.groupBy("year", "circuit").agg(F.count_distinct("driverId").alias("n_drivers"))
    stop_rows = stops.groupBy("year", "circuit").agg(F.count(F.lit(1)).alias("n_stops"))
    fetched = fetched_races.select("year", "circuit").distinct().withColumn("has_pits", F.lit(True))
    return (
        lap_races.join(fetched, RACE, "left")
        .join(stop_rows, RACE, "left")
        .select(
            "year",
            "circuit",
            F.coalesce(F.col("has_pits"), F.lit(False)).alias("has_pits"),
            F.coalesce(F.col("n_stops"), F.lit(0)).cast("bigint").alias("n_stops"),
            F.col("n_drivers").cast("bigint").alias("n_drivers"),
        )
    )


# --- the same results in plain SQL ------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) over the feed tables, for testing the plans above.

def lap_millis_sql(column: str = "LapTime", strict: bool = True) -> str:
    """SQL text of the lap duration in milliseconds, NULL when it does not parse."""
    if strict:
        pat = r"^([0-9]+) days ([0-9]+):([0-9]+):([0-9]+)\.([0-9]{3})"
        frac = f"TRY_CAST(regexp_extract({column}, '{pat}', 5) AS BIGINT)"
    else:
        pat = r"^([0-9]+) days ([0-9]+):([0-9]+):([0-9]+)(\.([0-9]+))?"
        frac = f"TRY_CAST(rpad(substr(regexp_extract({column}, '{pat}', 6), 1, 3), 3, '0') AS BIGINT)"
    parts = " + ".join(
        f"TRY_CAST(regexp_extract({column}, '{pat}', {i}) AS BIGINT) * {scale}"
        for i, scale in ((1, 86_400_000), (2, 3_600_000), (3, 60_000), (4, 1000))
    )
    return f"(CASE WHEN regexp_matches({column}, '{pat}') THEN {parts} + {frac} END)"


def half_up_mean_sql(total: str, n: str) -> str:
    return f"(CASE WHEN {n} > 0 THEN CAST((2 * {total} + {n}) // (2 * {n}) AS DOUBLE) / 1000 END)"


def _stint_summary_sql(lap_count: str, require_stop: bool, strict: bool, with_stops: bool = True) -> str:
    k_expr = "coalesce(k.k, 1)" if with_stops else "1"
    n_expr = f"g.nl * {k_expr}" if lap_count == "joined" else "g.nl"
    join = ""
    if with_stops:
        kind = "JOIN" if require_stop else "LEFT JOIN"
        join = f"{kind} k ON k.year = g.year AND k.circuit = g.circuit AND k.driverId = g.driverId"
    return f"""
WITH laps AS ({LAP_INGEST_SQL}),
stops AS ({PIT_INGEST_SQL}),
k AS (SELECT year, circuit, driverId, count(*) AS k FROM stops GROUP BY year, circuit, driverId),
t AS (SELECT *, {lap_millis_sql("LapTime", strict)} AS ms FROM laps),
g AS (SELECT year, circuit, team, driverId, Stint, Compound,
             sum(ms) AS s, count(ms) AS n, count(LapNumber) AS nl
      FROM t GROUP BY year, circuit, team, driverId, Stint, Compound)
SELECT {half_up_mean_sql("g.s", "g.n")} AS avgLapTime, CAST(g.Stint AS INTEGER) AS Stint, g.driverId AS driver,
       CAST({n_expr} AS BIGINT) AS NoOfLaps, g.Compound, g.team, g.year, g.circuit
FROM g {join}
"""


STINT_SUMMARY_SQL = _stint_summary_sql("joined", True, True)
STINT_SUMMARY_ACTUAL_COUNT_SQL = _stint_summary_sql("actual", True, True)
STINT_SUMMARY_ALL_DRIVERS_SQL = _stint_summary_sql("joined", False, True)
STINT_SUMMARY_CORRECTED_SQL = _stint_summary_sql("actual", False, False, with_stops=False)

STINT_ORDER_SQL = f"""
SELECT * FROM ({STINT_SUMMARY_SQL})
ORDER BY year NULLS FIRST, circuit NULLS FIRST, team NULLS FIRST, driver NULLS FIRST,
         Stint NULLS FIRST, Compound NULLS FIRST
"""

STINT_PREVIEW_SQL = STINT_ORDER_SQL + "LIMIT 20\n"

LAP_PIT_JOIN_SQL = f"""
WITH laps AS ({LAP_INGEST_SQL}), stops AS ({PIT_INGEST_SQL})
SELECT l.year, l.circuit, l.team, l.driverId, l.LapNumber, l.Stint, l.Compound, l.LapTime,
       s.lap AS stop_lap, s.stop
FROM laps l JOIN stops s ON s.year = l.year AND s.circuit = l.circuit AND s.driverId = l.driverId
"""

RACE_PAIRING_SQL = f"""
WITH laps AS ({LAP_INGEST_SQL}), stops AS ({PIT_INGEST_SQL}),
lr AS (SELECT year, circuit, count(DISTINCT driverId) AS n_drivers FROM laps GROUP BY year, circuit),
pr AS (SELECT DISTINCT c.year, c.circuitId AS circuit FROM pit_payloads p
       JOIN race_calendar c ON c.year = p.year AND c.race_round = p.race_round),
sr AS (SELECT year, circuit, count(*) AS n FROM stops GROUP BY year, circuit)
SELECT lr.year, lr.circuit, pr.year IS NOT NULL AS has_pits,
       CAST(coalesce(sr.n, 0) AS BIGINT) AS n_stops, CAST(lr.n_drivers AS BIGINT) AS n_drivers
FROM lr LEFT JOIN pr ON pr.year = lr.year AND pr.circuit = lr.circuit
LEFT JOIN sr ON sr.year = lr.year AND sr.circuit = lr.circuit
"""

STINT_GROUPS_SQL = f"""
WITH laps AS ({LAP_INGEST_SQL}),
t AS (SELECT *, {lap_millis_sql("LapTime", True)} AS ms FROM laps)
SELECT year, circuit, team, driverId, Stint, Compound, sum(ms) AS sum_ms, count(ms) AS n_timed,
       count(LapNumber) AS n_laps
FROM t GROUP BY year, circuit, team, driverId, Stint, Compound
"""
