"""Lake paths as data: zone, dataset, season, circuit, team and driver recovered from directory names.

The lake keeps one directory level per dimension: ``raw/lapData/{year}/{circuit}/{team}/{driver}/``
and ``raw/pitData/{year}/{circuit}/``. Files landed by older tools use bare names; files written by
Spark use ``key=value`` names (``year=2022``). Both are read here, segment by segment, so text such
as ``raw`` inside a driver id is never mistaken for a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAP_FILE = "laps.csv"
PIT_FILE = "pits.json"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment(path: Column | str, i: int) -> Column:
    """The i-th '/'-separated segment (1-based; negative counts from the end), NULL if absent."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(i))


def n_segments(path: Column | str) -> Column:
    return F.size(F.split(_col(path), "/"))


def url_decode_path(text: Column | str) -> Column:
    """Decode %XX escapes, keeping '+' literal (URL form decoding would turn it into a space)."""
    c = _col(text)
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)


def dimension_value(seg: Column, key: str) -> Column:
    """A directory name as a value: 'key=value' (Spark partition directory, escaped) or bare text."""
    prefix = key + "="
    return F.when(
        seg.startswith(prefix),
        url_decode_path(F.substring(seg, F.lit(len(prefix) + 1), F.length(seg))),
    ).otherwise(seg)


def four_digit_year(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{4}$"), text.cast("int"))


def relative_to_root(file_uri: Column | str, root: str) -> Column:
    """Path of a file relative to the lake root, from Spark's percent-encoded file URI."""
    decoded = url_decode_path(file_uri)
    anchor = root_anchor(root) + "/"
    pos = F.locate(anchor, decoded)
    return F.when(pos > 0, F.substring(decoded, pos + F.lit(len(anchor)), F.length(decoded)))


def root_anchor(root: str) -> str:
    """Scheme-free form of a root path, as it appears inside qualified file URIs."""
    r = root.rstrip("/")
    if "://" in r:
        r = r.split("://", 1)[1]
        r = r[r.find("/"):] if "/" in r else ""
    elif r.startswith("file:"):
        r = r[len("file:"):]
    return "/" + r.lstrip("/") if r.startswith("/") else r


def lake_dimensions(rel_path: Column | str) -> list[Column]:
    """year, circuit, team, driverId of a path below the lake root, for both directory layouts.

    Lap files sit four levels below their dataset (year/circuit/team/driver/file), pit files two
    (year/circuit/file). Segments that are not there give NULL.
    """
    p = _col(rel_path)
    n = n_segments(p)
    is_lap = segment(p, 2) == F.lit("lapData")
    year = four_digit_year(dimension_value(segment(p, 3), "year"))
    circuit = F.when(n >= 5, dimension_value(segment(p, 4), "circuit"))
    team = F.when(is_lap & (n >= 7), dimension_value(segment(p, 5), "team"))
    driver = F.when(is_lap & (n >= 7), dimension_value(segment(p, 6), "driverId"))
    return [year.alias("year"), circuit.alias("circuit"), team.alias("team"), driver.alias("driverId")]


def is_lap_file(path: Column | str) -> Column:
    """raw/lapData/Y/C/T/D/laps.csv: six directories and the lap file name."""
    p = _col(path)
    return (
        (segment(p, 1) == "raw") & (segment(p, 2) == "lapData")
        & (n_segments(p) == 7) & (segment(p, 7) == LAP_FILE)
    )


def is_pit_file(path: Column | str) -> Column:
    """raw/pitData/Y/C/pits.json."""
    p = _col(path)
    return (
        (segment(p, 1) == "raw") & (segment(p, 2) == "pitData")
        & (n_segments(p) == 5) & (segment(p, 5) == PIT_FILE)
    )


def path_dimensions(path: Column | str) -> list[Column]:
    """year, circuit, team, driverId of a raw landed file, from whole path segments.

    Lap files give all four, pit files year and circuit. Any other file below raw/lapData or
    raw/pitData gives year and circuit when its third segment is a four-digit year.
    """
    p = _col(path)
    lap, pit = is_lap_file(p), is_pit_file(p)
    in_dataset = (segment(p, 1) == "raw") & segment(p, 2).isin("lapData", "pitData")
    y_text = segment(p, 3)
    year = four_digit_year(y_text)
    circuit = F.when(lap | pit, segment(p, 4)).when(
        in_dataset & y_text.rlike(r"^[0-9]{4}$"), segment(p, 4)
    )
    return [
        F.when(lap | pit | in_dataset, year).alias("year"),
        circuit.alias("circuit"),
        F.when(lap, segment(p, 5)).alias("team"),
        F.when(lap, segment(p, 6)).alias("driverId"),
    ]


def dataset_of(path: Column | str) -> Column:
    seg = segment(_col(path), 2)
    return F.when(seg == "lapData", F.lit("lapData")).when(seg == "pitData", F.lit("pitData"))


def format_of(path: Column | str) -> Column:
    p = _col(path)
    return (
        F.when(p.endswith(".csv"), F.lit("csv"))
        .when(p.endswith(".json"), F.lit("json"))
        .otherwise(F.lit("other"))
    )


def reader_of(path: Column | str) -> Column:
    """Which reader a file goes to: 'laps' (lap CSV), 'pits' (pit JSON) or 'skip'."""
    p = _col(path)
    ds, fmt = dataset_of(p), format_of(p)
    return (
        F.when((ds == "lapData") & (fmt == "csv"), F.lit("laps"))
        .when((ds == "pitData") & (fmt == "json"), F.lit("pits"))
        .otherwise(F.lit("skip"))
    )


def formatted_target(path: Column | str) -> Column:
    """The formatted-zone counterpart of a raw file: first segment and data suffix swapped."""
    p = _col(path)
    body = F.regexp_replace(p, r"^raw/", "formatted/")
    return F.regexp_replace(body, r"\.(csv|json)$", ".parquet")


def race_pit_file(path: Column | str) -> Column:
    """raw/pitData/{year}/{circuit}/pits.json of the race a lap file belongs to."""
    p = _col(path)
    return F.concat_ws("/", F.lit("raw"), F.lit("pitData"), segment(p, 3), segment(p, 4), F.lit(PIT_FILE))


def _data_file(path: Column, depth: int, name: str, suffix: str) -> Column:
    """The named data file at its depth, or a Spark part file with the same suffix."""
    last = segment(path, depth)
    return (n_segments(path) == depth) & ((last == name) | (last.startswith("part-") & last.endswith(suffix)))


def is_lap_path(path: Column) -> Column:
    """raw/lapData/{year}/{circuit}/{team}/{driver}/laps.csv (or a Spark part-*.csv there)."""
    return (segment(path, 1) == "raw") & (dataset_of(path) == "lapData") & _data_file(path, 7, "laps.csv", ".csv")


def is_pit_path(path: Column) -> Column:
    """raw/pitData/{year}/{circuit}/pits.json (or a Spark part-*.json there)."""
    return (segment(path, 1) == "raw") & (dataset_of(path) == "pitData") & _data_file(path, 5, "pits.json", ".json")
