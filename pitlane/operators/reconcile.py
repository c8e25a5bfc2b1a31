"""Compare two sources of race laps and tell changed laps from missing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.ingest import LAP_INGEST_SQL

LAP = ["year", "circuit", "team", "driverId", "LapNumber", "Stint", "Compound", "LapTime"]


def lake_reconcile(lake_laps: DataFrame, feed_laps: DataFrame, races: DataFrame) -> DataFrame:
    """Every lap found in only one of the two sources, over the listed races (year, circuit).

    Laps are equal if all columns of LAP are; NULL equals NULL, empty text counts as NULL, and equal laps of
    one source count once. ``kind`` is 'changed' if the other source has some lap of that number by the
    driver in the race, else 'missing'; a lap without a number can't be matched and is 'missing'.
    """

    def laps(table: DataFrame, source: str) -> DataFrame:
        text = {c: F.nullif(F.col(c), F.lit("")) for c in ("Compound", "LapTime")}
        return table.select(*LAP).withColumns(text).withColumn("source", F.lit(source))

    feed = feed_laps.join(races.select("year", "circuit").distinct(), ["year", "circuit"], "left_semi")
    # a lap in both sources ends up with two different sources; one aggregate drops copies and finds those
    sources = laps(lake_laps, "lake").unionByName(laps(feed, "feed")).groupBy(*LAP).agg(
        F.min("source").alias("source"), F.max("source").alias("last")
    )
    same_lap = Window.partitionBy("year", "circuit", "driverId", "LapNumber")
    in_both = (F.min("source").over(same_lap) != F.max("last").over(same_lap)) & F.col("LapNumber").isNotNull()
    kind = F.when(in_both, "changed").otherwise("missing")
    return sources.withColumn("kind", kind).where(F.col("source") == F.col("last")).select("source", "kind", *LAP)


#: The same over landed_files and the feed tables; for lap files without quoted fields.
LAKE_RECONCILE_SQL = f"""
WITH files AS (
  SELECT string_split(path, '/') AS p, string_split(body, chr(10)) AS lines FROM landed_files
  WHERE regexp_full_match(path, 'raw/lapData/[^/]+/[^/]+/[^/]+/[^/]+/laps\\.csv')
),
lines AS (SELECT p, string_split(lines[1], ',') AS h, unnest(lines[2:]) AS line FROM files),
cells AS (SELECT p, h, string_split(line, ',') AS v FROM lines WHERE line <> ''),
lake AS (
  SELECT TRY_CAST(p[3] AS INTEGER) AS year, p[4] AS circuit, p[5] AS team, p[6] AS driverId,
         TRY_CAST(v[list_position(h, 'LapNumber')] AS DOUBLE) AS LapNumber,
         TRY_CAST(v[list_position(h, 'Stint')] AS DOUBLE) AS Stint,
         nullif(v[list_position(h, 'Compound')], '') AS Compound, nullif(v[list_position(h, 'LapTime')], '') AS LapTime
  FROM cells
),
feed AS (
  SELECT year, circuit, team, driverId, LapNumber, Stint, nullif(Compound, '') AS Compound, nullif(LapTime, '') AS LapTime
  FROM ({LAP_INGEST_SQL}) WHERE (year, circuit) IN (SELECT (TRY_CAST(p[3] AS INTEGER), p[4]) FROM files)
)
SELECT 'lake' AS source,
       CASE WHEN (year, circuit, driverId, LapNumber) IN (SELECT (year, circuit, driverId, LapNumber) FROM feed WHERE LapNumber IS NOT NULL)
            AND LapNumber IS NOT NULL THEN 'changed' ELSE 'missing' END AS kind, *
FROM (SELECT * FROM lake EXCEPT SELECT * FROM feed)
UNION ALL
SELECT 'feed' AS source,
       CASE WHEN (year, circuit, driverId, LapNumber) IN (SELECT (year, circuit, driverId, LapNumber) FROM lake WHERE LapNumber IS NOT NULL)
            AND LapNumber IS NOT NULL THEN 'changed' ELSE 'missing' END AS kind, *
FROM (SELECT * FROM feed EXCEPT SELECT * FROM lake)
"""
