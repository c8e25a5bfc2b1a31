"""Reading the lake's raw and formatted zones.

Raw lap files are CSV with a header (one file per driver and race, columns in any order); raw pit
files are one column-oriented JSON object per race (``{column: {row label: value}}``). Both are read
with one distributed scan each: every file arrives as one record (files are one driver's race or one
race's stops, so each is small), and the header or the object keys are resolved per record with
column expressions. Directory names give the race, team and driver, in either the bare layout
(``2022/monaco/team/driver``) or Spark's ``key=value`` layout.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from pitlane.functions.durations import lap_time_seconds
from pitlane.functions.paths import is_lap_path, is_pit_path, lake_dimensions, relative_to_root, root_anchor
from pitlane.session import few_listing_tasks
from pitlane.sources.folders import mounted_folder, read_folders
from pitlane.sources.small_files import list_files, read_csv_files, read_parquet_files, whole_files

# Columns a raw lap file may carry, with the type each is read as. Text stays as written.
LAP_FILE_TYPES = {
    "Time": "string",
    "DriverNumber": "string",
    "LapTime": "string",
    "LapNumber": "double",
    "Stint": "double",
    "PitOutTime": "string",
    "PitInTime": "string",
    "Sector1Time": "string",
    "Sector2Time": "string",
    "Sector3Time": "string",
    "IsPersonalBest": "string",
    "Compound": "string",
    "TyreLife": "double",
    "FreshTyre": "string",
    "Team": "string",
    "TrackStatus": "string",
    "Position": "double",
}
# Every column of a lap as the feed delivers it, in the formatted table's order. TeamName is the feed's Team:
# column names are case-blind, and team is the key of the roster.
FEED_LAP_SCHEMA = T.StructType([
    T.StructField("Time", T.StringType()),
    T.StructField("DriverNumber", T.StringType()),
    T.StructField("LapTime", T.StringType()),
    T.StructField("LapNumber", T.DoubleType()),
    T.StructField("Stint", T.DoubleType()),
    T.StructField("PitOutTime", T.StringType()),
    T.StructField("PitInTime", T.StringType()),
    T.StructField("Sector1Time", T.StringType()),
    T.StructField("Sector2Time", T.StringType()),
    T.StructField("Sector3Time", T.StringType()),
    T.StructField("IsPersonalBest", T.BooleanType()),
    T.StructField("Compound", T.StringType()),
    T.StructField("TyreLife", T.DoubleType()),
    T.StructField("FreshTyre", T.BooleanType()),
    T.StructField("TeamName", T.StringType()),
    T.StructField("TrackStatus", T.StringType()),
    T.StructField("Position", T.DoubleType()),
])
LAP_KEY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("circuit", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("driverId", T.StringType()),
])
FULL_LAP_SCHEMA = T.StructType(
    [*LAP_KEY_SCHEMA, *FEED_LAP_SCHEMA, T.StructField("lapTimeInSeconds", T.DoubleType())]
)
PIT_FILE_COLUMNS = ["driverId", "lap", "stop", "time", "duration"]

FORMATTED_LAP_COLUMNS = [
    "year", "circuit", "team", "driverId", "LapNumber", "Stint", "Compound", "LapTime", "lapTimeInSeconds",
]
FORMATTED_LAP_SCHEMA = T.StructType([
    T.StructField("LapNumber", T.DoubleType()),
    T.StructField("Stint", T.DoubleType()),
    T.StructField("Compound", T.StringType()),
    T.StructField("LapTime", T.StringType()),
    T.StructField("lapTimeInSeconds", T.DoubleType()),
    T.StructField("DriverNumber", T.StringType()),
    T.StructField("TyreLife", T.DoubleType()),
    T.StructField("Position", T.DoubleType()),
    T.StructField("TeamName", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("circuit", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("driverId", T.StringType()),
])
FORMATTED_PIT_SCHEMA = T.StructType(
    [T.StructField("row", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in PIT_FILE_COLUMNS]
    + [T.StructField("year", T.IntegerType()), T.StructField("circuit", T.StringType())]
)


def _empty(spark: SparkSession, schema: str | T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _existing_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a mounted folder, if it is one; Spark's readers take it otherwise, or say that it is missing."""
    folder = mounted_folder(spark, path)
    return folder if folder is not None and os.path.isdir(folder) else None


def _below(path: Column, root: str) -> Column:
    """A path as it is on disk, relative to the lake root."""
    anchor = root_anchor(root) + "/"
    return F.substring(path, F.locate(anchor, path) + F.lit(len(anchor)), F.length(path))


def _whole_files(spark: SparkSession, paths: str | list[str], glob: str, root: str) -> DataFrame | None:
    """(path relative to root, text) per file; None without paths, or when a zone does not exist yet.

    A zone is given as one path. Files listed one by one must all exist.
    """
    zone = isinstance(paths, str)
    folder = _existing_folder(spark, paths) if zone else None
    if folder is not None:
        files = whole_files(spark, folder, glob.removeprefix("*"))
        return files.select(_below(F.col("path"), root).alias("path"), "value")
    paths = [paths] if zone else list(paths)
    if not paths:
        return None
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    try:
        with few_listing_tasks(spark):
            files = reader.text(paths, wholetext=True)
    except AnalysisException as err:
        if zone and ("PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)):
            return None
        raise
    return files.select(relative_to_root(F.col("_metadata.file_path"), root).alias("path"), F.col("value"))


# Stand-in for a quoted empty field while parsing, so that "" stays an empty string and only a
# bare empty field reads as NULL.
_EMPTY = "\u0001"
# A CSV record: line breaks inside a quoted field belong to it, any other ends the record.
_RECORD = r'(?:(?<![^,\r\n])"(?:[^"\\]++|\\[\s\S]|"")*+"|[^\r\n"]++|")++'


def _parse_csv(line: Column, width: int) -> Column:
    """A CSV record as a struct of string fields c0, c1, ... (quoted fields honoured)."""
    options = {"mode": "PERMISSIVE", "emptyValue": _EMPTY, "multiLine": "true", "maxColumns": str(max(width, 20480))}
    return F.from_csv(line, ", ".join(f"c{i} STRING" for i in range(width)), options)


def _fields(parsed: Column, width: int) -> Column:
    """The parsed struct as an array of strings; bare empty fields NULL, quoted empty ones ''.

    ``parsed`` must be a column already computed by an earlier projection, so the parser runs once
    per line rather than once per field.
    """
    fields = F.array(*[parsed.getField(f"c{i}") for i in range(width)])
    return F.transform(fields, lambda v: F.when(v == F.lit(_EMPTY), F.lit("")).otherwise(v))


def lap_csv_rows(files: DataFrame, columns: dict[str, str] = LAP_FILE_TYPES) -> DataFrame:
    """One row per data record of each lap CSV file in ``files`` (path, value).

    The header names each file's columns, so files whose columns come in a different order are read
    correctly; missing columns are NULL and unknown ones are ignored. Header-only files give nothing.
    The header is parsed once per file and each data record once. The widest header, looked up first,
    sets how many fields a record may have.
    """
    header = F.regexp_extract("value", _RECORD, 0)
    width = files.agg(F.max(F.size(F.split(header, ",")))).first()[0] or 1
    lines = F.regexp_extract_all("value", F.lit(_RECORD), F.lit(0))
    with_lines = files.select("path", lines.alias("lines")).where(F.size("lines") > 1)
    headed = with_lines.select("path", "lines", _parse_csv(F.get(F.col("lines"), 0), width).alias("h"))
    body = headed.select(
        "path",
        _fields(F.col("h"), width).alias("header"),
        F.posexplode(F.slice(F.col("lines"), F.lit(2), F.size("lines") - 1)).alias("line_no", "line"),
    )
    parsed = body.select("path", "header", "line_no", _parse_csv(F.col("line"), width).alias("p"))
    fields = parsed.select("path", "header", "line_no", _fields(F.col("p"), width).alias("f"))

    def field(name: str, kind: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        raw = F.when(pos > 0, F.element_at(F.col("f"), pos.cast("int")))
        return (raw if kind == "string" else raw.try_cast(kind)).alias(name)

    return fields.select("path", "line_no", *[field(n, k) for n, k in columns.items()])


def read_lap_csv(spark: SparkSession, root: str, paths: str | list[str] | None = None) -> DataFrame:
    """Raw lap files below ``root/raw/lapData`` (or the given paths) as typed rows with their path."""
    target = paths if paths is not None else f"{root.rstrip('/')}/raw/lapData"
    files = _whole_files(spark, target, "*.csv", root)
    if files is None:
        schema = T.StructType(
            [T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType())]
            + [T.StructField(n, T.StringType() if k == "string" else T.DoubleType()) for n, k in LAP_FILE_TYPES.items()]
        )
        return _empty(spark, schema)
    return lap_csv_rows(files)


def read_landed_laps(spark: SparkSession, root: str, schema: T.StructType = FEED_LAP_SCHEMA) -> DataFrame:
    """Raw lap files that the lake wrote itself, labelled from their directories.

    All of them have the columns of ``schema`` in its order, so Spark's CSV reader takes them as they are.
    Files of other tools, with columns in any order, are for read_lap_csv.
    """
    columns, path = T.StructType([*schema, *LAP_KEY_SCHEMA]), f"{root.rstrip('/')}/raw/lapData"
    folder = _existing_folder(spark, path)
    if folder is not None:
        return read_csv_files(spark, folder, columns, LAP_KEY_SCHEMA.names).select(*LAP_KEY_SCHEMA.names, *schema.names)
    options = {"header": "true", "multiLine": "true", "lineSep": "\n"}
    # the reader makes its buffers anew for each file: the default ones take longer than reading a driver's race
    options |= {"inputBufferSize": "16384", "maxColumns": str(len(schema) + 64)}
    try:
        laps = read_folders(spark, path, columns, LAP_KEY_SCHEMA.names, "csv", **options)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        laps = _empty(spark, columns)
    return laps.select(*LAP_KEY_SCHEMA.names, *schema.names)


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw lap CSV rows: path relative to the root and the lap columns by header name."""
    rows = read_lap_csv(spark, root).where(is_lap_path(F.col("path")))
    return rows.select(
        "path", "DriverNumber", "LapNumber", "Stint", "Compound", "LapTime", "TyreLife", "Team", "Position"
    )


def pit_json_rows(files: DataFrame) -> DataFrame:
    """One row per row label of each column-oriented pit JSON file in ``files`` (path, value).

    Labels are the union over all columns of a file; a column without a label gives NULL there.
    """
    parsed = files.select(
        "path", F.from_json("value", "map<string, map<string, string>>").alias("m")
    )
    labels = F.array_distinct(F.flatten(F.transform(F.map_values("m"), lambda inner: F.map_keys(inner))))
    exploded = parsed.select("path", "m", F.explode(labels).alias("label"))
    return exploded.select(
        "path",
        F.col("label").try_cast("int").alias("row"),
        *[F.try_element_at(F.col("m").getItem(c), F.col("label")).alias(c) for c in PIT_FILE_COLUMNS],
    )


def read_pit_json(spark: SparkSession, root: str, paths: str | list[str] | None = None) -> DataFrame:
    """Raw pit files below ``root/raw/pitData`` (or the given paths), one row per row label."""
    target = paths if paths is not None else f"{root.rstrip('/')}/raw/pitData"
    files = _whole_files(spark, target, "*.json", root)
    if files is None:
        return _empty(spark, "path string, row int, driverId string, lap string, stop string, time string, duration string")
    return pit_json_rows(files)


def columnar_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw pit files as rows: path relative to the root, row label and the stop columns."""
    return read_pit_json(spark, root).where(is_pit_path(F.col("path")))


def lap_rows_with_dimensions(rows: DataFrame, strict: bool = True) -> DataFrame:
    """Raw lap rows labelled from their path and given lap seconds: the formatted lap table."""
    dims = lake_dimensions(F.col("path"))
    return rows.select(
        "LapNumber",
        "Stint",
        "Compound",
        "LapTime",
        lap_time_seconds(F.col("LapTime"), strict).alias("lapTimeInSeconds"),
        "DriverNumber",
        "TyreLife",
        "Position",
        F.col("Team").alias("TeamName"),
        *dims,
    )


def pit_rows_with_dimensions(rows: DataFrame) -> DataFrame:
    dims = lake_dimensions(F.col("path"))
    return rows.select("row", *PIT_FILE_COLUMNS, dims[0], dims[1])


def read_formatted_laps(spark: SparkSession, root: str) -> DataFrame:
    """The formatted lap table (Parquet, partitioned by year, circuit, team and driver)."""
    path = f"{root.rstrip('/')}/formatted/lapData"
    folder = _existing_folder(spark, path)
    if folder is not None:
        return read_parquet_files(spark, folder, FORMATTED_LAP_SCHEMA, LAP_KEY_SCHEMA.names)
    try:
        return read_folders(spark, path, FORMATTED_LAP_SCHEMA, LAP_KEY_SCHEMA.names)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return _empty(spark, FORMATTED_LAP_SCHEMA)
        raise


def read_formatted_pits(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/formatted/pitData"
    folder = _existing_folder(spark, path)
    if folder is not None:
        return read_parquet_files(spark, folder, FORMATTED_PIT_SCHEMA, ["year", "circuit"])
    try:
        return read_folders(spark, path, FORMATTED_PIT_SCHEMA, ["year", "circuit"])
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return _empty(spark, FORMATTED_PIT_SCHEMA)
        raise


def lake_listing(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every file below ``root/prefix`` with its size in bytes; paths relative to the root.

    Tasks list mounted folders. In other stores the binary-file source does and, with only path and length
    selected, never reads file contents.
    """
    target = f"{root.rstrip('/')}/{prefix.strip('/')}" if prefix.strip("/") else root.rstrip("/")
    folder = _existing_folder(spark, target)
    if folder is not None:
        return list_files(spark, folder).select(_below(F.col("path"), root).alias("path"), "length")
    try:
        with few_listing_tasks(spark):
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(target)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return _empty(spark, "path string, length bigint")
        raise
    return files.select(_below(F.col("path"), root).alias("path"), F.col("length").cast("bigint").alias("length"))
