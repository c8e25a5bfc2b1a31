"""Writing the lake: raw CSV and column-oriented JSON, formatted and usage Parquet, index documents.

Partitioned tables are replaced partition by partition, so a run that converts one driver's race rewrites
only that directory. Rows are clustered on the partition columns before writing, so each partition directory
gets one file from one task instead of one small file per task. In mounted folders the tasks write those files
themselves (see folders.py); in other stores Spark's writers do, with dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlane.functions.paths import dataset_of, url_decode_path
from pitlane.sources.folders import NULL_PARTITION, mounted_folder, partition_dir_name, read_folders, write_folders
from pitlane.sources.lake import lake_listing

LAP_PARTITIONS = ["year", "circuit", "team", "driverId"]
RACE_PARTITIONS = ["year", "circuit"]

def _writer(df: DataFrame, partitions: list[str], mode: str = "overwrite", fresh: bool = False):
    # An explicit task count keeps adaptive execution from coalescing a small write into one task
    # that would then create every partition directory alone; hashing on the partition columns
    # still sends each directory's rows to exactly one task, so each gets one file.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = df.repartition(n, *[F.col(c) for c in partitions]) if partitions else df
    w = clustered.write.mode("errorifexists" if fresh else mode)
    if partitions:
        w = w.partitionBy(*partitions)
    if fresh:
        # nothing is there to replace, so tasks put their files in place themselves, all at the same time
        w = w.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    elif mode == "overwrite" and partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    return w


def parquet_overwrite(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Writes Parquet, replacing only the partitions present in ``df``."""
    folder = mounted_folder(df.sparkSession, path)
    if folder is None or not write_folders(df, folder, partitions, "parquet"):
        _writer(df, partitions).parquet(path)


def text_overwrite(
    lines: DataFrame, path: str, partitions: list[str], suffix: str, header: str | None = None, fresh: bool = False
) -> bool:
    """Writes text files below a mounted folder, replacing only the partitions present in ``lines``.

    False, with nothing written, where Spark's own writer has to do it.
    """
    folder = mounted_folder(lines.sparkSession, path)
    return folder is not None and write_folders(lines, folder, partitions, suffix, header, fresh=fresh)


def parquet_append(df: DataFrame, path: str, partitions: list[str] | None = None) -> None:
    """Appends Parquet files to a table, keeping every earlier file."""
    _writer(df, partitions or [], mode="append").parquet(path)


def write_lap_csv(laps: DataFrame, root: str, fresh: bool = False) -> None:
    """Raw lap CSV with a header, one directory per race, team and driver, replacing those drivers.

    ``fresh`` says that the lake has no lap files yet, which spares replacing directories one by one. Files of
    a run that is stopped may then be there in part, so only use it for folders that count once complete.
    """
    cols = [c for c in laps.columns if c not in LAP_PARTITIONS]
    path = f"{root.rstrip('/')}/raw/lapData"
    # text is kept byte for byte: surrounding blanks are trimmed unless told not to
    options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    lines = laps.select(*LAP_PARTITIONS, F.to_csv(F.struct(*cols), options).alias("line"))
    if not text_overwrite(lines, path, LAP_PARTITIONS, "csv", ",".join(cols), fresh):
        writer = _writer(laps.select(*cols, *LAP_PARTITIONS), LAP_PARTITIONS, fresh=fresh)
        writer.options(header="true", **options).csv(path)


def _label_map(value: Column) -> Column:
    """Map from row label to value, labels '0', '1', ... in stop order."""
    entries = F.array_sort(F.collect_list(F.struct(F.col("stop_idx"), value.alias("v"))))
    return F.map_from_entries(
        F.transform(entries, lambda e: F.struct(e.getField("stop_idx").cast("string"), e.getField("v")))
    )


def pit_objects(stops: DataFrame, races: DataFrame | None = None) -> DataFrame:
    """One column-oriented object per race: a label-to-value map for each stop column.

    stops: (year, circuit, stop_idx, driverId, lap, stop, time, duration), stop_idx in payload order.
    races: optional (year, circuit) to write even when they have no stop; they get empty maps, so a
    race whose latest fetch lost its stops is replaced rather than left stale.
    """
    grouped = stops.groupBy(*RACE_PARTITIONS).agg(
        *[_label_map(F.col(c)).alias(c) for c in ("driverId", "lap", "stop", "time", "duration")]
    )
    if races is None:
        return grouped
    empty = F.create_map().cast("map<string,string>")
    return races.select(*RACE_PARTITIONS).distinct().join(grouped, RACE_PARTITIONS, "left").select(
        *RACE_PARTITIONS,
        *[F.coalesce(F.col(c), empty).alias(c) for c in ("driverId", "lap", "stop", "time", "duration")],
    )


def write_pit_json(stops: DataFrame, root: str, races: DataFrame | None = None, fresh: bool = False) -> None:
    """One column-oriented JSON object per race under raw/pitData, replacing those races' files.

    Each race's stops are gathered into one object; a race holds a few dozen stops, so the group is
    small whatever the size of the season or of the whole table.
    """
    objects = pit_objects(stops, races)
    path, options = f"{root.rstrip('/')}/raw/pitData", {"ignoreNullFields": "false"}
    columns = [c for c in objects.columns if c not in RACE_PARTITIONS]
    lines = objects.select(*RACE_PARTITIONS, F.to_json(F.struct(*columns), options).alias("line"))
    if not text_overwrite(lines, path, RACE_PARTITIONS, "json", fresh=fresh):
        _writer(objects, RACE_PARTITIONS, fresh=fresh).options(**options).json(path)


def write_formatted_laps(laps: DataFrame, root: str) -> None:
    parquet_overwrite(laps, f"{root.rstrip('/')}/formatted/lapData", LAP_PARTITIONS)


def write_formatted_pits(pits: DataFrame, root: str) -> None:
    parquet_overwrite(pits, f"{root.rstrip('/')}/formatted/pitData", RACE_PARTITIONS)


def clear_partitions(
    spark: SparkSession, table_path: str, keys: DataFrame, schema: StructType, file_format: str = "parquet"
) -> None:
    """Empties the given partitions of a partitioned table, as far as they are there.

    Overwriting replaces only partitions that receive rows, so a partition whose recomputed content is
    empty is replaced explicitly with an empty file. ``keys`` holds the partition values to empty.
    """
    if keys.isEmpty():
        return
    cols, keys, folder = keys.columns, keys.distinct(), mounted_folder(spark, table_path)
    data_schema = StructType([f for f in schema.fields if f.name not in cols])
    header = ",".join(data_schema.names) if file_format == "csv" else None
    blank = keys.select(*cols, *[F.lit(None).cast(f.dataType).alias(f.name) for f in data_schema])
    suffix = "txt" if file_format == "text" else file_format
    if folder is not None and write_folders(blank, folder, cols, suffix, header, empty=True):
        return
    held = read_folders(spark, table_path, schema, cols, file_format).select(*cols)
    for row in held.intersect(keys).collect():
        sub = "/".join(partition_dir_name(c, row[c]) for c in cols)
        empty = spark.createDataFrame([], data_schema).write.mode("overwrite").format(file_format)
        (empty.option("header", "true") if file_format == "csv" else empty).save(f"{table_path.rstrip('/')}/{sub}")


# --- search index ---------------------------------------------------------------------------------

def document_id(columns: list[str]) -> Column:
    """Stable id from the values of ``columns`` (NULLs included): SHA-256 of their JSON form.

    The JSON keeps NULL fields, so (NULL, 'a') and ('a', NULL) differ; a separator-joined string
    would not.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), 256)


def index_documents(table: DataFrame, index: str, id_columns: list[str]) -> DataFrame:
    """(index, doc_id, doc): every row as a JSON document with a stable id; NULL fields kept."""
    doc = F.to_json(F.struct(*[F.col(c) for c in table.columns]), {"ignoreNullFields": "false"})
    return table.select(F.lit(index).alias("index"), document_id(id_columns).alias("doc_id"), doc.alias("doc"))


def document_line(index: Column, doc_id: Column, doc: Column) -> Column:
    """A bulk-style JSON line ``{"_index": ..., "_id": ..., "_source": {...}}``.

    The typed document text is spliced in as ``_source`` so its numbers stay numbers.
    """
    head = F.to_json(F.struct(index.alias("_index"), doc_id.alias("_id")))
    return F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"_source":'), doc, F.lit("}"))


def document_lines(docs: DataFrame) -> DataFrame:
    """JSON lines of (index, doc_id, doc) documents, one ``value`` per document."""
    return docs.select(document_line(F.col("index"), F.col("doc_id"), F.col("doc")).alias("value"))


def write_index_documents(
    table: DataFrame,
    index: str,
    id_columns: list[str],
    path: str,
    connector: dict | None = None,
) -> DataFrame:
    """Writes ``table`` as search-index documents with stable ids; returns (index, doc_id, doc).

    Documents always go to JSON lines files at ``path`` (replaced on every run). When the caller
    passes ``connector`` -- a Spark data source ``format`` and its options, endpoint, credentials and
    id-field option included -- the typed rows plus ``doc_id`` are also written through it. No
    endpoint or credential is built in.
    """
    docs = index_documents(table, index, id_columns)
    document_lines(docs).write.mode("overwrite").text(path)
    if connector:
        opts = dict(connector)
        fmt = opts.pop("format")
        target = opts.pop("resource", index)
        typed = table.withColumn("doc_id", document_id(id_columns))
        typed.write.format(fmt).options(**opts).mode("append").save(target)
    return docs


# --- manifests ------------------------------------------------------------------------------------

def write_manifest(spark: SparkSession, root: str, zone: str, dataset: str, written: DataFrame, partitions: list[str]) -> DataFrame:
    """Directories a write filled, with their number of data files, relative to the lake root.

    ``written`` holds the partition values just written (one row per partition is enough). Spark's
    marker and checksum files are hidden from listings, so only data files are counted.
    """
    base = f"{zone}/{dataset}"
    files = lake_listing(spark, root, base)
    depth = 2 + len(partitions)
    in_dir = files.select(
        F.array_join(F.slice(F.split("path", "/"), 1, depth), "/").alias("dir"),
        F.size(F.split("path", "/")).alias("n"),
    ).where(F.col("n") == depth + 1)
    dir_name = F.concat_ws(
        "/",
        F.lit(zone),
        F.lit(dataset),
        *[
            F.concat(F.lit(c + "="), F.coalesce(F.col(c).cast("string"), F.lit(NULL_PARTITION)))
            for c in partitions
        ],
    )
    wanted = written.select(*partitions).distinct().select(dir_name.alias("decoded"))
    # listed directory names carry Spark's escapes; decode them to compare and report
    decoded = in_dir.select(F.array_join(F.transform(F.split("dir", "/"), url_decode_path), "/").alias("decoded"))
    counted = decoded.groupBy("decoded").agg(F.count(F.lit(1)).cast("int").alias("n_files"))
    return counted.join(wanted, "decoded").select(
        F.lit(zone).alias("zone"),
        dataset_of(F.col("decoded")).alias("dataset"),
        F.col("decoded").alias("path"),
        "n_files",
    )
