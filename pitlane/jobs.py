"""Runnable queries: each takes a SparkSession and the folder holding the feed tables.

These are the entry points a scheduler or notebook calls. Each reads the feed tables it needs from
``data_dir`` (``{data_dir}/{table}.parquet``), runs one plan and returns a DataFrame; nothing is
collected to the driver. Jobs that write lake files put them in a fresh folder below the session's
shared folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.functions import paths
from pitlane.operators import analysis, forecast, ingest, quality, rating, reconcile, stints, timing
from pitlane.plans import landing, publish, refresh
from pitlane.session import scratch_root
from pitlane.sources import lake, sinks
from pitlane.sources.tables import Feeds

# --- feeds and labels ---------------------------------------------------------------------------


def _laps(f: Feeds) -> DataFrame:
    return ingest.lap_ingest(f.lap_feed, f.roster, f.calendar)


def _numbered_laps(f: Feeds, *extra: str) -> DataFrame:
    return ingest.labelled_laps(f.lap_feed, f.roster, f.calendar, extra, numbered=True).drop("race_round")


def _stops(f: Feeds) -> DataFrame:
    return ingest.pit_ingest(f.pit_payloads, f.calendar)


def race_session_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race-session laps of the feed exactly as delivered, with the lap columns only."""
    return ingest.race_session_filter(Feeds(spark, data_dir).lap_feed)


def lap_feed_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every lap of every session (latest delivery wins)."""
    return ingest.lap_feed_current(Feeds(spark, data_dir).lap_feed)


def lap_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current race laps labelled with season, circuit, team and driver, written as raw CSV with reports of
    what was left out, and read back."""
    f = Feeds(spark, data_dir)
    return landing.land_laps(spark, f.lap_feed, f.roster, f.calendar, scratch_root(spark, "lap_ingest"))


def pit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops of each race's latest pit payload, one row per stop, labelled with season and circuit, written as
    raw JSON with a report of races without stops, and read back."""
    f = Feeds(spark, data_dir)
    return landing.land_stops(spark, f.pit_payloads, f.calendar, scratch_root(spark, "pit_ingest"))


def pit_payload_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetch of each race's pit payload and its number of stops."""
    return ingest.pit_payload_latest(Feeds(spark, data_dir).pit_payloads).select(
        "year", "race_round", "fetch_id", "fetched_at", "payload", "n_stops"
    )


def roster_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race laps as delivered, resolved to driver and team through every distinct roster line."""
    f = Feeds(spark, data_dir)
    return ingest.roster_lookup(f.lap_feed, f.roster)


def season_calendar(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None, first_year: int = 2022) -> DataFrame:
    """Completed seasons as of today unless a date is given."""
    return ingest.season_calendar(Feeds(spark, data_dir).calendar, as_of or _dt.date.today(), first_year)


def round_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's circuits numbered in listing order, next to the real round."""
    return ingest.round_ordinal(Feeds(spark, data_dir).calendar)


# --- stint summary family -----------------------------------------------------------------------


def _stint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return stints.stint_summary(_laps(f), _stops(f))


def stint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: mean lap time and lap count of every stint, per driver and race.

    The stint table is written to a usage zone partitioned by race (each race replaced whole) and
    returned as read back from there.
    """
    usage = refresh.usage_stints_path(scratch_root(spark, "stint_summary"))
    refresh.write_stints_by_race(spark, _stint_rows(spark, data_dir), usage)
    return refresh.read_usage_stints(spark, usage)


def stint_summary_actual_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stint summary counting each lap once instead of once per pit stop."""
    f = Feeds(spark, data_dir)
    return stints.stint_summary(_laps(f), _stops(f), lap_count="actual")


def stint_summary_all_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stint summary keeping drivers who made no pit stop (taken as one stop)."""
    f = Feeds(spark, data_dir)
    return stints.stint_summary(_laps(f), _stops(f), require_stop=False)


def stint_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stint summary with each lap once, every driver kept and whole-second times accepted."""
    return stints.stint_summary_corrected(_laps(Feeds(spark, data_dir)))


def driver_stints(spark: SparkSession, data_dir: str, driver: str = "hollwenmarq_x") -> DataFrame:
    """One driver's stints (by default the car entered in every race)."""
    return stints.driver_stints(_stint_rows(spark, data_dir), driver)


def stint_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stint table in a total order: race, team, driver, stint and compound, NULL first."""
    return stints.stint_order(_stint_rows(spark, data_dir))


def stint_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n rows of the ordered stint table, as shown before export."""
    return stints.stint_preview(_stint_rows(spark, data_dir), n)


def stint_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stints computed season by season, then combined.

    Each season's plan reads only that season's rows (the filter reaches the Parquet scan). The
    seasons are the years of the calendar, found by a distributed distinct; only that short list
    of years comes back to the driver to build one plan per season.
    """
    f = Feeds(spark, data_dir)
    years = sorted(r.year for r in f.calendar.select("year").distinct().collect())
    parts = []
    for y in years:
        feed = f.lap_feed.where(F.col("year") == y)
        pay = f.pit_payloads.where(F.col("year") == y)
        laps = ingest.lap_ingest(feed, f.roster, f.calendar)
        parts.append(stints.stint_summary(laps, ingest.pit_ingest(pay, f.calendar)))
    if not parts:
        return _stint_rows(spark, data_dir).limit(0)
    return stints.stint_union(parts)


def driver_filter(spark: SparkSession, data_dir: str, driver: str = "hollwenmarq_x") -> DataFrame:
    """One driver's race laps (by default the car entered in every race)."""
    return ingest.driver_filter(_laps(Feeds(spark, data_dir)), driver)


def sql_views(spark: SparkSession, data_dir: str, driver: str | None = None) -> DataFrame:
    """The stint summary run as Spark SQL over the laps and pits views (all drivers by default)."""
    f = Feeds(spark, data_dir)
    return stints.stint_summary_sql(spark, _laps(f), _stops(f), driver)


def stint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact timed-millisecond sums and counts and lap counts of every stint group."""
    return stints.stint_groups(_laps(Feeds(spark, data_dir)))


def lap_pit_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every race lap paired with every pit stop of the same driver in the same race."""
    f = Feeds(spark, data_dir)
    return stints.lap_pit_join(_laps(f), _stops(f))


def race_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each race with lap data, flagged for pit data, with its stop and driver counts."""
    f = Feeds(spark, data_dir)
    fetched = (
        f.pit_payloads.select("year", "race_round").distinct()
        .join(ingest.calendar_races(f.calendar), ["year", "race_round"])
        .select("year", "circuit")
    )
    return stints.race_pairing(_laps(f), _stops(f), fetched)


def stop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit stops of each driver in each race, with the highest stop number and stop laps."""
    return analysis.stop_counts(_stops(Feeds(spark, data_dir)))


def lap_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed lap with its time in seconds by the strict three-digit rule."""
    return analysis.lap_time_seconds(Feeds(spark, data_dir).lap_feed, strict=True)


def lap_time_seconds_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed lap with its time in seconds, whole-second times accepted."""
    return analysis.lap_time_seconds(Feeds(spark, data_dir).lap_feed, strict=False)


def pit_duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pit stop with its duration and time of day as numbers."""
    return analysis.pit_duration_seconds(_stops(Feeds(spark, data_dir)))


def pit_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile pit-stop duration per circuit, with count and range."""
    return analysis.pit_duration_quantiles(analysis.pit_duration_seconds(_stops(Feeds(spark, data_dir))))


def compound_pace_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-wide mean race lap time per tyre compound in every race."""
    return analysis.compound_pace_by_race(_laps(Feeds(spark, data_dir)))


def team_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's lap-weighted mean race pace, drivers and stops in every race."""
    f = Feeds(spark, data_dir)
    return analysis.team_race_pace(_laps(f), _stops(f))


def driver_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and season: races, stints, laps, mean stint pace and teams."""
    return analysis.driver_season_summary(stint_summary_corrected(spark, data_dir))


def stint_pace_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stint ranked against the other stints on its compound in its race."""
    return analysis.stint_pace_rank(stint_summary_corrected(spark, data_dir))


def fastest_stint_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest stint of each race among stints with at least five timed laps."""
    return analysis.fastest_stint_per_race(_laps(Feeds(spark, data_dir)))


def stint_lap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last lap, lap counts and compounds of every stint."""
    return analysis.stint_lap_ranges(_numbered_laps(Feeds(spark, data_dir)))


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lap-time slope per lap of every race stint."""
    return analysis.tyre_degradation(_numbered_laps(Feeds(spark, data_dir)))


def sector_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and mean time of each driver in each of the three sectors of every race."""
    f = Feeds(spark, data_dir)
    return timing.sector_pace(ingest.labelled_laps(f.lap_feed, f.roster, f.calendar, timing.SECTOR_COLUMNS))


def race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result sheet of every race: finishing order, gaps, laps down and the tyres each car used."""
    return timing.race_results(_numbered_laps(Feeds(spark, data_dir), "DriverNumber", "Time"))


def race_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order and time gaps of all cars at the end of every race lap."""
    return timing.race_trace(_numbered_laps(Feeds(spark, data_dir), "DriverNumber", "Time"))


def pit_lane_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time spent in the pit lane and time lost by a stop at each circuit, over all races."""
    return timing.pit_lane_loss(_numbered_laps(Feeds(spark, data_dir), "DriverNumber", "PitInTime", "PitOutTime"))


def driver_pace_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every driver's race pace over all seasons, with the differences between races taken out."""
    return rating.driver_pace_rating(_laps(Feeds(spark, data_dir)))


def lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps on which the older landed lake and the current feed disagree, for races the lake has lap files of."""
    f = Feeds(spark, data_dir)
    path = F.col("path")
    files = f.landed_files.where(paths.is_lap_path(path)).select("path", F.col("body").alias("value"))
    races = files.select(*paths.lake_dimensions(path)[:2]).distinct()
    return reconcile.lake_reconcile(lake.lap_rows_with_dimensions(lake.lap_csv_rows(files)), _laps(f), races)


def distinct_drivers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct cars and distinct drivers per season over the whole feed."""
    f = Feeds(spark, data_dir)
    return analysis.distinct_drivers_approx(f.lap_feed, f.roster)


def orphan_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit stops of drivers who have no race lap in that race."""
    f = Feeds(spark, data_dir)
    return quality.orphan_stops(_stops(f), ingest.drivers_with_laps(f.lap_feed, f.roster, f.calendar))


def stint_pit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the feed's stint numbers agree with each driver's pit stops in each race."""
    f = Feeds(spark, data_dir)
    return quality.stint_pit_consistency(_numbered_laps(f), _stops(f))


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster entries naming two drivers under one car number, or one driver under two."""
    return quality.roster_conflicts(Feeds(spark, data_dir).roster)


def lap_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows failing a check, each with the first reason it failed, from the table they are quarantined in.

    Clean rows pass on unchanged into a table of their own beside it.
    """
    f = Feeds(spark, data_dir)
    root = scratch_root(spark, "lap_feed_validation")
    quality.write_quarantine(f.lap_feed, f.roster, f.calendar, f"{root}/clean_laps", f"{root}/quarantined_laps")
    return quality.read_quarantine(spark, f"{root}/quarantined_laps")


def pit_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pit fetch with flags describing what is wrong with its payload."""
    return quality.pit_payload_validation(Feeds(spark, data_dir).pit_payloads)


# --- lake files, sinks and publishing -----------------------------------------------------------


def format_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which reader each landed file goes to."""
    p = F.col("path")
    return Feeds(spark, data_dir).landed_files.select(
        "path",
        paths.dataset_of(p).alias("dataset"),
        paths.format_of(p).alias("format"),
        paths.reader_of(p).alias("reader"),
    )


def path_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season, circuit, team and driver of each landed file, from its path."""
    return Feeds(spark, data_dir).landed_files.select("path", *paths.path_dimensions(F.col("path")))


def path_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season of each landed file, read from its year directory only."""
    return Feeds(spark, data_dir).landed_files.select("path", paths.path_dimensions(F.col("path"))[0])


def path_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw lap or pit file with its formatted counterpart and, for laps, its race's pit file."""
    files = Feeds(spark, data_dir).landed_files.select("path")
    p = F.col("path")
    data = files.where(paths.is_lap_file(p) | paths.is_pit_file(p)).select(
        "path",
        paths.formatted_target(p).alias("target"),
        F.when(paths.is_lap_file(p), paths.race_pit_file(p)).alias("pit_source"),
    )
    known = files.select(F.col("path").alias("pit_source"), F.lit(True).alias("_found")).distinct()
    return data.join(known, "pit_source", "left").select(
        "path",
        "target",
        "pit_source",
        F.when(F.col("pit_source").isNotNull(), F.coalesce(F.col("_found"), F.lit(False))).alias("pit_exists"),
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race laps written as raw CSV per driver and race in a fresh lake, read back from the files."""
    laps = _laps(Feeds(spark, data_dir))
    root = scratch_root(spark, "csv_sink")
    sinks.write_lap_csv(laps, root, fresh=True)
    columns = T.StructType([laps.schema[c] for c in ingest.LAP_COLUMNS])
    return lake.read_landed_laps(spark, root, columns)


def formatted_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race laps with every column of the feed, through raw CSV into the formatted zone of a fresh lake."""
    f = Feeds(spark, data_dir)
    return landing.formatted_laps(spark, f.lap_feed, f.roster, f.calendar, scratch_root(spark, "formatted_laps"))


def columnar_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each race's latest stops written as one column-oriented JSON file; rows read back per file."""
    f = Feeds(spark, data_dir)
    root = scratch_root(spark, "columnar_json_sink")
    sinks.write_pit_json(ingest.labelled_stops(f.pit_payloads, f.calendar), root)
    back = lake.pit_rows_with_dimensions(lake.read_pit_json(spark, root))
    return back.groupBy("year", "circuit").agg(F.count(F.lit(1)).alias("n_rows"))


def index_mapping_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stint table typed as the search-index mapping declares its fields."""
    return publish.index_mapping_cast(_stint_rows(spark, data_dir))


def index_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stint table as documents of the stint index, written as JSON lines to a fresh folder."""
    root = scratch_root(spark, "index_sink")
    return sinks.write_index_documents(
        _stint_rows(spark, data_dir), publish.STINT_INDEX, stints.STINT_KEY, f"{root}/documents"
    )


def publish_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stint table published as typed documents with stable ids (JSON lines)."""
    root = scratch_root(spark, "publish_stints")
    return publish.publish_stints(_stint_rows(spark, data_dir), f"{root}/documents")


def stint_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's stint rows appended to a (new, empty) usage table."""
    root = scratch_root(spark, "stint_append")
    return refresh.stint_append(spark, _stint_rows(spark, data_dir), refresh.usage_stints_path(root))


def lake_refresh(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None, first_year: int = 2022) -> DataFrame:
    """Full refresh of all completed seasons into a fresh lake; returns the usage stint table."""
    f = Feeds(spark, data_dir)
    root = scratch_root(spark, "lake_refresh")
    return refresh.lake_refresh(
        spark, f.lap_feed, f.pit_payloads, f.roster, f.calendar, root, as_of or _dt.date.today(), first_year
    )


# --- the same results in plain SQL ------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) over the feed tables, for testing the jobs above.

SEASON_CALENDAR_SQL = """
SELECT DISTINCT year, race_round, circuitId AS circuit, race_date
FROM race_calendar
WHERE race_round IS NOT NULL AND year >= 2022 AND year < year(current_date)
"""

DRIVER_STINTS_SQL = f"SELECT * FROM ({stints.STINT_SUMMARY_SQL}) WHERE driver = 'hollwenmarq_x'"

INDEX_MAPPING_CAST_SQL = f"""
SELECT TRY_CAST(avgLapTime AS FLOAT) AS avgLapTime, TRY_CAST(Stint AS INTEGER) AS Stint, driver,
       TRY_CAST(NoOfLaps AS INTEGER) AS NoOfLaps, Compound, team, TRY_CAST(year AS INTEGER) AS year, circuit
FROM ({stints.STINT_SUMMARY_SQL})
"""

COLUMNAR_JSON_SINK_SQL = f"""
SELECT year, circuit, count(*) AS n_rows FROM ({ingest.PIT_INGEST_SQL}) GROUP BY year, circuit
"""

CSV_SINK_SQL = ingest.LAP_INGEST_SQL

FORMATTED_LAPS_SQL = f"""
SELECT year, circuit, team, driverId, Time, DriverNumber, LapTime, LapNumber, Stint, PitOutTime, PitInTime,
       Sector1Time, Sector2Time, Sector3Time, IsPersonalBest, Compound, TyreLife, FreshTyre, feed_team AS TeamName,
       TrackStatus, Position, CAST({stints.lap_millis_sql("LapTime", True)} AS DOUBLE) / 1000 AS lapTimeInSeconds
FROM ({ingest.FULL_LAPS_SQL})
"""

LAKE_REFRESH_SQL = f"SELECT * FROM ({stints.STINT_SUMMARY_SQL}) WHERE year >= 2022 AND year < year(current_date)"

FORMAT_DISPATCH_SQL = """
WITH f AS (SELECT path, split_part(path, '/', 2) AS seg2,
                  CASE WHEN suffix(path, '.csv') THEN 'csv' WHEN suffix(path, '.json') THEN 'json' ELSE 'other' END AS format
           FROM landed_files)
SELECT path, CASE WHEN seg2 IN ('lapData', 'pitData') THEN seg2 END AS dataset, format,
       CASE WHEN seg2 = 'lapData' AND format = 'csv' THEN 'laps'
            WHEN seg2 = 'pitData' AND format = 'json' THEN 'pits' ELSE 'skip' END AS reader
FROM f
"""

_SEGMENTS_SQL = """
SELECT path, len(string_split(path, '/')) AS n,
       split_part(path, '/', 1) AS s1, split_part(path, '/', 2) AS s2, split_part(path, '/', 3) AS s3,
       split_part(path, '/', 4) AS s4, split_part(path, '/', 5) AS s5, split_part(path, '/', 6) AS s6,
       split_part(path, '/', 7) AS s7
FROM landed_files
"""

PATH_DIMENSIONS_SQL = f"""
WITH s AS ({_SEGMENTS_SQL}),
k AS (SELECT *, s1 = 'raw' AND s2 = 'lapData' AND n = 7 AND s7 = 'laps.csv' AS lap,
                s1 = 'raw' AND s2 = 'pitData' AND n = 5 AND s5 = 'pits.json' AS pit,
                s1 = 'raw' AND s2 IN ('lapData', 'pitData') AS inds,
                regexp_matches(s3, '^[0-9]{{4}}$') AS y4
      FROM s)
SELECT path,
       CASE WHEN (lap OR pit OR inds) AND y4 THEN CAST(s3 AS INTEGER) END AS year,
       CASE WHEN lap OR pit THEN s4 WHEN inds AND y4 AND n >= 4 THEN s4 END AS circuit,
       CASE WHEN lap THEN s5 END AS team,
       CASE WHEN lap THEN s6 END AS driverId
FROM k
"""

PATH_LINEAGE_SQL = f"""
WITH s AS ({_SEGMENTS_SQL}),
k AS (SELECT *, s1 = 'raw' AND s2 = 'lapData' AND n = 7 AND s7 = 'laps.csv' AS lap,
                s1 = 'raw' AND s2 = 'pitData' AND n = 5 AND s5 = 'pits.json' AS pit
      FROM s),
d AS (SELECT path, regexp_replace(regexp_replace(path, '^raw/', 'formatted/'), '\\.(csv|json)$', '.parquet') AS target,
             CASE WHEN lap THEN 'raw/pitData/' || s3 || '/' || s4 || '/pits.json' END AS pit_source
      FROM k WHERE lap OR pit)
SELECT path, target, pit_source,
       CASE WHEN pit_source IS NOT NULL THEN pit_source IN (SELECT path FROM landed_files) END AS pit_exists
FROM d
"""


# --- forecasting ------------------------------------------------------------------------------------


def lap_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap times of the latest season predicted by a model trained on the seasons before."""
    f = Feeds(spark, data_dir)
    laps = ingest.labelled_laps(f.lap_feed, f.roster, f.calendar, extra=["TyreLife"]).drop("race_round")
    return forecast.lap_time_forecast(laps, f.calendar)

DRIVER_FILTER_SQL = f"SELECT * FROM ({ingest.LAP_INGEST_SQL}) WHERE driverId = 'hollwenmarq_x'"

PATH_YEAR_SQL = f"SELECT path, year FROM ({PATH_DIMENSIONS_SQL})"

INDEX_SINK_SQL = f"""
WITH s AS ({stints.STINT_SUMMARY_SQL})
SELECT 'stint_data' AS index,
       sha256(json_object('year', year, 'circuit', circuit, 'team', team, 'driver', driver,
                          'Stint', Stint, 'Compound', Compound)) AS doc_id,
       json_object('avgLapTime', avgLapTime, 'Stint', Stint, 'driver', driver, 'NoOfLaps', NoOfLaps,
                   'Compound', Compound, 'team', team, 'year', year, 'circuit', circuit)::VARCHAR AS doc
FROM s
"""
