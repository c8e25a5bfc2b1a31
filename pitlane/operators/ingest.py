"""From landed feeds to labelled laps and stops.

The lap feed is the large table: every lap of every session, delivered more than once and sometimes
corrected later. The calendar and roster are small dimension tables keyed by race. The plans here
filter and project at the Parquet scan, deduplicate deliveries with a mergeable aggregate (partial
``max`` combined map-side, shuffled by lap), and only then meet the dimensions on the car-in-race
key, so a car or race holding a large share of rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.sources.lake import FEED_LAP_SCHEMA, LAP_KEY_SCHEMA

RACE_SESSION = "Race"
LAP_COLUMNS = ["LapNumber", "Stint", "Compound", "LapTime"]

PIT_STOP_FIELDS = ["driverId", "lap", "stop", "time", "duration"]
PIT_STOP = T.StructType([T.StructField(name, T.StringType()) for name in PIT_STOP_FIELDS])
# Payload JSON: a list whose first element holds the race and its list of stops.
PIT_PAYLOAD = T.ArrayType(
    T.StructType([
        T.StructField("season", T.StringType()),
        T.StructField("round", T.StringType()),
        T.StructField("raceName", T.StringType()),
        T.StructField("PitStops", T.ArrayType(PIT_STOP)),
    ])
)


# --- calendar -------------------------------------------------------------------------------------

def calendar_races(calendar: DataFrame) -> DataFrame:
    """One row per held race: (year, race_round, circuit). Listing copies count once."""
    return (
        calendar.where(F.col("race_round").isNotNull())
        .select("year", "race_round", F.col("circuitId").alias("circuit"))
        .distinct()
    )


def season_calendar(calendar: DataFrame, as_of: _dt.date, first_year: int = 2022) -> DataFrame:
    """Races of completed seasons: first_year <= year < year of as_of, cancelled races left out."""
    last = as_of.year
    return (
        calendar.where(
            F.col("race_round").isNotNull() & (F.col("year") >= first_year) & (F.col("year") < last)
        )
        .select("year", "race_round", F.col("circuitId").alias("circuit"), "race_date")
        .distinct()
    )


def round_ordinal(calendar: DataFrame) -> DataFrame:
    """Number each season's circuits from 1 in listing order (a listing position, not a race order).

    The listing is not in race order, so the ordinal may differ from the real round; ``matches``
    says where it does. The window is per season, which holds at most a few dozen circuits.
    """
    listed = calendar.select("year", F.col("circuitId").alias("circuit"), "list_pos", "race_round").distinct()
    w = Window.partitionBy("year").orderBy("list_pos", "circuit")
    numbered = listed.withColumn("ordinal", F.row_number().over(w).cast("int"))
    return numbered.select(
        "year",
        "circuit",
        "list_pos",
        "ordinal",
        "race_round",
        F.when(F.col("race_round").isNotNull(), F.col("ordinal") == F.col("race_round")).alias("matches"),
    )


# --- roster ---------------------------------------------------------------------------------------

def resolved_roster(roster: DataFrame) -> DataFrame:
    """Car number to (driverId, team) per race, keeping only numbers that name one entry.

    Exact copies of a line count once; a number listed with two different (driverId, team) pairs is
    ambiguous and left out. min/max of the pair are mergeable, so this aggregates map-side.
    """
    pair = F.struct("driverId", "team")
    return (
        roster.groupBy("year", "race_round", "DriverNumber")
        .agg(F.min(pair).alias("lo"), F.max(pair).alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("year", "race_round", "DriverNumber", F.col("lo.driverId"), F.col("lo.team"))
    )


def race_entries(calendar: DataFrame, roster: DataFrame) -> DataFrame:
    """(year, race_round, DriverNumber) -> circuit, driverId, team for every resolvable car.

    Joining the two small tables first leaves one join against the lap feed, on its finest race key.
    """
    return resolved_roster(roster).join(calendar_races(calendar), ["year", "race_round"])


# --- laps -----------------------------------------------------------------------------------------

def race_session_filter(lap_feed: DataFrame) -> DataFrame:
    """Race-session laps only, as delivered, with the lap columns."""
    return lap_feed.where(F.col("session") == RACE_SESSION).select(
        "year", "race_round", "DriverNumber", *LAP_COLUMNS
    )


CAR_IN_RACE = ["year", "race_round", "DriverNumber"]


def _current_version(feed: DataFrame, key: list[str], keep: list[str], numbered: bool = False) -> DataFrame:
    """One row per lap: the latest delivery (then greatest LapTime, Stint, Compound; NULL lowest).

    Rows without a lap number cannot be matched to a lap, so each distinct one is kept; exact copies
    count once everywhere. A single aggregation does both: rows without a lap number are grouped by
    their whole content, the others by the lap key, and ``max`` over a struct ordered by
    (ingested_at, LapTime, ...) picks the current version. The aggregate is mergeable, so Spark
    combines deliveries map-side before the shuffle: a lap delivered a million times leaves each
    task as one row, and the shuffle is keyed by lap, not by car or race.

    With ``numbered``, rows without a lap number are left out. Only they are told apart by their whole
    content, so the scan then reads no more than the key, the ordering and the returned columns.
    """
    if numbered:
        feed, groups = feed.where(F.col("LapNumber").isNotNull()), key
    else:
        everything = [c for c in feed.columns if c not in key]
        groups = [*key, F.when(F.col("LapNumber").isNull(), F.struct(*everything)).alias("_row")]
    # only the returned columns follow the ordering columns: remaining ties give identical rows,
    # and the aggregation buffer (what crosses the shuffle) stays as narrow as the result
    first = ["ingested_at", "LapTime", "Stint", "Compound"]
    ranked = first + [c for c in keep if c not in first]
    picked = feed.groupBy(*groups).agg(F.max(F.struct(*ranked)).alias("_v"))
    return picked.select(*key, *[F.col(f"_v.{c}").alias(c) for c in keep if c not in key])


def lap_feed_current(lap_feed: DataFrame) -> DataFrame:
    """The current version of every lap of every session."""
    key = ["year", "race_round", "session", "DriverNumber", "LapNumber"]
    keep = ["LapTime", "Stint", "Compound", "ingested_at"]
    current = _current_version(lap_feed, key, keep)
    return current.select(
        "year", "race_round", "session", "DriverNumber", "LapNumber", "LapTime", "Stint", "Compound", "ingested_at"
    )


def labelled_laps(
    lap_feed: DataFrame, roster: DataFrame, calendar: DataFrame, extra: list[str] = (), numbered: bool = False
) -> DataFrame:
    """Current race laps labelled with circuit, team and driver; keeps race_round for joins.

    Laps of races missing from the calendar, of car numbers missing from the roster, or of numbers
    the roster lists for two drivers are dropped; with ``numbered``, laps without a lap number too.
    """
    race = lap_feed.where(F.col("session") == RACE_SESSION)
    # the feed's display column `Team` would clash with the roster key `team` (names are case-blind)
    race = race.select(*[F.col(c).alias("feed_" + c) if c.lower() == "team" else F.col(c) for c in race.columns])
    key = ["year", "race_round", "DriverNumber", "LapNumber"]
    keep = [c for c in LAP_COLUMNS if c != "LapNumber"] + list(extra)
    # Deduplicate first: the aggregate combines map-side, so repeated deliveries of a lap collapse
    # before the shuffle and a busy car is spread over its laps. The (small) race entries are then
    # shuffled to the laps' car key and hashed per task, so the lap side is never broadcast,
    # whatever the size estimates say.
    current = _current_version(race.drop("session"), key, keep, numbered)
    labelled = current.join(race_entries(calendar, roster).hint("shuffle_hash"), CAR_IN_RACE)
    return labelled.select(
        "year", "race_round", "circuit", "team", "driverId", *LAP_COLUMNS, *[c for c in extra]
    )


def lap_ingest(lap_feed: DataFrame, roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per current race lap with year, circuit, team and driver."""
    return labelled_laps(lap_feed, roster, calendar).drop("race_round")


def full_laps(lap_feed: DataFrame, roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """The rows of lap_ingest with every column of the feed's lap; TeamName is the feed's Team."""
    named = {c: "feed_Team" if c == "TeamName" else c for c in FEED_LAP_SCHEMA.names}
    laps = labelled_laps(lap_feed, roster, calendar, [f for c, f in named.items() if c not in LAP_COLUMNS])
    return laps.select(*LAP_KEY_SCHEMA.names, *[F.col(f).alias(c) for c, f in named.items()])


def drivers_with_laps(lap_feed: DataFrame, roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """(year, circuit, driverId) of everyone with a race lap, from the feed's distinct cars."""
    cars = lap_feed.where(F.col("session") == RACE_SESSION).select(*CAR_IN_RACE).distinct()
    return cars.join(race_entries(calendar, roster), CAR_IN_RACE).select("year", "circuit", "driverId")


def driver_filter(table: DataFrame, driver: str, column: str = "driverId") -> DataFrame:
    """Rows of one driver; the id is compared as a bound value (quotes are ordinary characters)."""
    return table.where(F.col(column) == F.lit(driver))


def roster_lookup(lap_feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Every race lap as delivered, joined to each distinct roster line of its car number."""
    lines = roster.select("year", "race_round", "DriverNumber", "driverId", "team", "FullName").distinct()
    return (
        lap_feed.where(F.col("session") == RACE_SESSION)
        .select("year", "race_round", "DriverNumber", "LapNumber")
        .join(lines.hint("shuffle_hash"), ["year", "race_round", "DriverNumber"])
        .select("year", "race_round", "DriverNumber", "LapNumber", "driverId", "team")
    )


def dropped_laps(lap_feed: DataFrame, roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """Race laps that lap_ingest leaves out, with the reason: no_race, no_driver or ambiguous_driver."""
    race = lap_feed.where(F.col("session") == RACE_SESSION).select("year", "race_round", "DriverNumber", *LAP_COLUMNS)
    races = calendar_races(calendar).select("year", "race_round", F.lit(True).alias("_race"))
    lines = roster.groupBy("year", "race_round", "DriverNumber").agg(
        F.count_distinct(F.col("driverId"), F.col("team")).alias("_n")
    )
    # verdicts per car (a small set), then one join back on the car key
    cars = race.select(*CAR_IN_RACE).distinct().join(races, ["year", "race_round"], "left").join(lines, CAR_IN_RACE, "left")
    return (
        race.join(cars.hint("shuffle_hash"), CAR_IN_RACE, "left")
        .select(
            *race.columns,
            F.when(F.col("_race").isNull(), F.lit("no_race"))
            .when(F.col("_n").isNull(), F.lit("no_driver"))
            .when(F.col("_n") > 1, F.lit("ambiguous_driver"))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def races_without_calendar(lap_feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """(year, race_round) of race laps that no calendar row names."""
    races = calendar_races(calendar)
    return (
        lap_feed.where(F.col("session") == RACE_SESSION)
        .select("year", "race_round")
        .distinct()
        .join(races, ["year", "race_round"], "left_anti")
    )


# --- pit payloads ---------------------------------------------------------------------------------

def _latest_fetch_struct() -> Column:
    return F.max(F.struct("fetched_at", "fetch_id", "payload")).alias("_f")


def pit_payload_latest(pit_payloads: DataFrame) -> DataFrame:
    """The latest fetch of each race (tie: greatest fetch_id), with its number of stops.

    ``max`` over (fetched_at, fetch_id) is associative and commutative, so fetches applied in any
    order or batching give the same rows.
    """
    latest = pit_payloads.groupBy("year", "race_round").agg(_latest_fetch_struct())
    return latest.select(
        "year",
        "race_round",
        F.col("_f.fetch_id").alias("fetch_id"),
        F.col("_f.fetched_at").alias("fetched_at"),
        F.col("_f.payload").alias("payload"),
        payload_stop_count(F.col("_f.payload")).alias("n_stops"),
    )


def parsed_payload(payload: Column) -> Column:
    """Payload text as an array of race records; NULL when it is not a JSON list."""
    return F.from_json(payload, PIT_PAYLOAD, {"mode": "PERMISSIVE"})


def is_json_list(payload: Column) -> Column:
    """Whether the text is one JSON list and nothing else.

    The JSON functions stop reading where the first value ends. So the text is also read as the only
    element of a list, and as the first of two: text after the value breaks one of them.
    """

    def elements(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), payload, F.lit(end)))

    whole = F.json_array_length(payload).isNotNull() & (elements("]") == 1) & (elements(",0]") == 2)
    return F.coalesce(whole, F.lit(False))


def payload_stops(payload: Column) -> Column:
    """The stop list of the payload's first element; NULL when missing or unparseable.

    Only a JSON list counts: the JSON reader would otherwise wrap a lone object into a list.
    """
    return F.when(is_json_list(payload), F.get(parsed_payload(payload), 0).getField("PitStops"))


def payload_stop_count(payload: Column) -> Column:
    return F.coalesce(F.size(payload_stops(payload)), F.lit(0)).cast("int").alias("n_stops")


def latest_stops(pit_payloads: DataFrame) -> DataFrame:
    """One row per stop of each race's latest fetch, in payload order (``stop_idx`` from 0)."""
    latest = pit_payloads.groupBy("year", "race_round").agg(_latest_fetch_struct())
    return latest.select(
        "year", "race_round", F.posexplode(payload_stops(F.col("_f.payload"))).alias("stop_idx", "s")
    ).select("year", "race_round", "stop_idx", *[F.col(f"s.{c}").alias(c) for c in PIT_STOP_FIELDS])


def labelled_stops(pit_payloads: DataFrame, calendar: DataFrame) -> DataFrame:
    """latest_stops labelled with the race's circuit; races missing from the calendar give no rows."""
    return latest_stops(pit_payloads).join(calendar_races(calendar), ["year", "race_round"]).select(
        "year", "race_round", "circuit", "stop_idx", *PIT_STOP_FIELDS
    )


def pit_ingest(pit_payloads: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per stop of every race's latest pit payload, labelled with year and circuit."""
    return labelled_stops(pit_payloads, calendar).select("year", "circuit", *PIT_STOP_FIELDS)


def races_without_pits(calendar: DataFrame, pit_payloads: DataFrame) -> DataFrame:
    """Held races whose latest fetch has no stops, or that were never fetched."""
    counts = pit_payload_latest(pit_payloads).select("year", "race_round", "n_stops")
    return (
        calendar_races(calendar)
        .join(counts, ["year", "race_round"], "left")
        .where(F.coalesce(F.col("n_stops"), F.lit(0)) == 0)
        .select("year", "race_round", "circuit", F.col("n_stops").isNotNull().alias("fetched"))
    )


# --- the same results in plain SQL ------------------------------------------------------------------
# Plain SQL statements of the same results over the feed tables (race_calendar, race_roster, lap_feed,
# pit_payloads), written for an independent SQL engine (DuckDB dialect) and used to test the plans.

CALENDAR_RACES_SQL = """
SELECT DISTINCT year, race_round, circuitId AS circuit FROM race_calendar WHERE race_round IS NOT NULL
"""

RESOLVED_ROSTER_SQL = """
SELECT year, race_round, DriverNumber, min(driverId) AS driverId, min(team) AS team
FROM (SELECT DISTINCT year, race_round, DriverNumber, driverId, team FROM race_roster)
GROUP BY year, race_round, DriverNumber
HAVING count(*) = 1
"""


def labelled_laps_sql(*extra: str) -> str:
    """Current race laps with their labels, and the feed columns named."""
    more = [c for c in extra if c != "DriverNumber"]
    columns = ", ".join(["year", "race_round", "DriverNumber", "LapNumber", "Stint", "Compound", "LapTime", *more])
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["ingested_at", "LapTime", "Stint", "Compound", *more])
    return f"""
WITH race AS (SELECT DISTINCT * FROM lap_feed WHERE session = 'Race'),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY year, race_round, DriverNumber, LapNumber ORDER BY {order}) AS rn
  FROM race WHERE LapNumber IS NOT NULL
),
cur AS (
  SELECT {columns} FROM numbered WHERE rn = 1
  UNION ALL
  SELECT {columns} FROM race WHERE LapNumber IS NULL
)
SELECT c.year, c.race_round, cal.circuit, r.team, r.driverId, c.LapNumber, c.Stint, c.Compound, c.LapTime
       {"".join(f", c.{c}" for c in extra)}
FROM cur c
JOIN ({CALENDAR_RACES_SQL}) cal ON cal.year = c.year AND cal.race_round = c.race_round
JOIN ({RESOLVED_ROSTER_SQL}) r ON r.year = c.year AND r.race_round = c.race_round AND r.DriverNumber = c.DriverNumber
"""


LAP_INGEST_WITH_ROUND_SQL = labelled_laps_sql()

# The feed's team name gets another name first: column names are case-blind, and team is the roster's key.
FULL_LAPS_SQL = labelled_laps_sql(
    "DriverNumber", "Time", "PitOutTime", "PitInTime", "Sector1Time", "Sector2Time", "Sector3Time", "IsPersonalBest",
    "TyreLife", "FreshTyre", "feed_team", "TrackStatus", "Position",
).replace("SELECT DISTINCT * FROM lap_feed", "SELECT DISTINCT * RENAME (Team AS feed_team) FROM lap_feed")

LAP_INGEST_SQL = f"""
SELECT year, circuit, team, driverId, LapNumber, Stint, Compound, LapTime FROM ({LAP_INGEST_WITH_ROUND_SQL})
"""

LATEST_PAYLOAD_SQL = """
SELECT year, race_round, fetch_id, fetched_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY year, race_round ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM pit_payloads
) WHERE rn = 1
"""

PAYLOAD_STOPS_SQL = """
CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN
  from_json(json_extract(payload, '$[0].PitStops'),
            '[{"driverId":"VARCHAR","lap":"VARCHAR","stop":"VARCHAR","time":"VARCHAR","duration":"VARCHAR"}]')
END
"""

PIT_PAYLOAD_LATEST_SQL = f"""
SELECT year, race_round, fetch_id, fetched_at, payload,
       CAST(coalesce(len({PAYLOAD_STOPS_SQL}), 0) AS INTEGER) AS n_stops
FROM ({LATEST_PAYLOAD_SQL})
"""

PIT_INGEST_WITH_ORDER_SQL = f"""
WITH latest AS (SELECT year, race_round, {PAYLOAD_STOPS_SQL} AS stops FROM ({LATEST_PAYLOAD_SQL})),
flat AS (SELECT year, race_round, u.s, u.i FROM latest, unnest(stops) WITH ORDINALITY AS u(s, i))
SELECT f.year, cal.circuit, f.race_round, f.i - 1 AS stop_idx,
       f.s.driverId AS driverId, f.s.lap AS lap, f.s.stop AS stop, f.s.time AS time, f.s.duration AS duration
FROM flat f JOIN ({CALENDAR_RACES_SQL}) cal ON cal.year = f.year AND cal.race_round = f.race_round
"""

PIT_INGEST_SQL = f"""
SELECT year, circuit, driverId, lap, stop, time, duration FROM ({PIT_INGEST_WITH_ORDER_SQL})
"""

RACE_SESSION_FILTER_SQL = """
SELECT year, race_round, DriverNumber, LapNumber, Stint, Compound, LapTime FROM lap_feed WHERE session = 'Race'
"""

LAP_FEED_CURRENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM lap_feed),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY year, race_round, session, DriverNumber, LapNumber
                               ORDER BY ingested_at DESC, LapTime DESC NULLS LAST, Stint DESC NULLS LAST,
                                        Compound DESC NULLS LAST) AS rn
  FROM d WHERE LapNumber IS NOT NULL
)
SELECT year, race_round, session, DriverNumber, LapNumber, LapTime, Stint, Compound, ingested_at FROM numbered WHERE rn = 1
UNION ALL
SELECT year, race_round, session, DriverNumber, LapNumber, LapTime, Stint, Compound, ingested_at FROM d WHERE LapNumber IS NULL
"""

ROSTER_LOOKUP_SQL = """
SELECT l.year, l.race_round, l.DriverNumber, l.LapNumber, r.driverId, r.team
FROM lap_feed l
JOIN (SELECT DISTINCT * FROM race_roster) r
  ON r.year = l.year AND r.race_round = l.race_round AND r.DriverNumber = l.DriverNumber
WHERE l.session = 'Race'
"""

ROUND_ORDINAL_SQL = """
WITH d AS (SELECT DISTINCT year, circuitId AS circuit, list_pos, race_round FROM race_calendar)
SELECT year, circuit, list_pos,
       CAST(row_number() OVER (PARTITION BY year ORDER BY list_pos, circuit) AS INTEGER) AS ordinal,
       race_round,
       CASE WHEN race_round IS NOT NULL
            THEN row_number() OVER (PARTITION BY year ORDER BY list_pos, circuit) = race_round END AS matches
FROM d
"""
