"""Writing tables whose partition folders are very many: a lake has one per driver and race.

Spark's writers prepare, check and move every folder by itself, which on a mounted file system takes far
longer than writing its few rows. Here each task writes the files of its folders itself, hidden at first. Once
all are complete, they are put in place at the same time from all tasks, each in one step. The folders are named
as Spark names them, so they are read like any other partitioned table. Reading them here takes the values from
each file's path, in the tasks, as Spark's own discovery of partitions takes ever longer for each folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlane.functions.paths import url_decode_path
from pitlane.session import few_listing_tasks

# Directory value Spark uses for a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters Spark escapes as %XX in partition directory names (besides control characters).
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_dir_name(column: str, value) -> str:
    """The directory name Spark gives a partition value (``key=value`` with Spark's escaping)."""
    if value is None:
        return f"{column}={NULL_PARTITION}"
    text = str(value)
    out = "".join(f"%{ord(ch):02X}" if (ch in _ESCAPED or ord(ch) < 0x20) else ch for ch in text)
    return f"{column}={out}"


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder that every machine has mounted; None if it is in another kind of store."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return os.path.abspath(path) if "://" not in path and default.startswith("file:") else None


class _TextFile:
    """Lines of text, below a header if there is one."""

    def __init__(self, path: str, schema: pa.Schema, header: str | None):
        self._file = open(path, "w", encoding="utf-8", newline="")
        if header is not None:
            self._file.write(header + "\n")

    def write(self, rows: pa.RecordBatch) -> None:
        self._file.writelines(f"{line}\n" for line in rows.column(0).to_pylist())

    def close(self) -> None:
        self._file.close()


class _ParquetFile:
    def __init__(self, path: str, schema: pa.Schema, header: str | None):
        self._file = pq.ParquetWriter(path, schema)

    def write(self, rows: pa.RecordBatch) -> None:
        self._file.write_batch(rows)

    def close(self) -> None:
        self._file.close()


def _prepare(folder: str, name: str) -> bool:
    """Makes the folder if it is missing; whether it holds data files besides ``name``."""
    try:
        os.mkdir(folder)
        return False
    except FileNotFoundError:
        os.makedirs(folder, exist_ok=True)
    except FileExistsError:
        pass
    return any(f != name and f[0] not in "._" for f in os.listdir(folder))


def _runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of rows with equal keys."""
    start = 0
    for end in sorted({e for k in keys for e in pc.run_end_encode(batch.column(k)).run_ends.to_pylist()}):
        yield tuple(batch.column(k)[start].as_py() for k in keys), batch.slice(start, end - start)
        start = end


def write_folders(
    rows: DataFrame,
    folder: str,
    partitions: list[str],
    suffix: str,
    header: str | None = None,
    empty: bool = False,
    fresh: bool = False,
) -> bool:
    """Writes one file per partition, replacing the earlier one; other partitions stay as they are.

    ``suffix`` is parquet, or that of a text file whose lines are the one column besides ``partitions``. With
    ``empty`` the files get no rows, and only partitions that exist get one. ``fresh`` says that the folder counts
    only once it is complete, so each file is put in place as soon as it is written. False, with nothing changed, if
    a partition holds files of another writer, which must replace them.
    """
    name, kind = f"part-0.{suffix}", _ParquetFile if suffix == "parquet" else _TextFile
    content = [c for c in rows.columns if c not in partitions]
    write_id = uuid.uuid4().hex  # Parquet files tell which write they come from

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, file, written = None, None, []

        def close() -> None:
            if file is not None:
                file.close()
                if fresh:
                    os.replace(written[-1]["hidden"], written.pop()["target"])

        for batch in batches:
            for found, part in _runs(batch, partitions) if batch.num_rows else ():
                part = part.select(content)
                if file is None or found != key:
                    target = os.path.join(folder, *map(partition_dir_name, partitions, found))
                    if empty and not os.path.isdir(target):
                        continue
                    close()
                    key, others = found, _prepare(target, name)
                    hidden = os.path.join(target, f".{uuid.uuid4().hex}")
                    file = kind(hidden, part.schema.with_metadata({"write_id": write_id}), header)
                    written.append({"hidden": hidden, "target": os.path.join(target, name), "others": others})
                file.write(part.slice(0, 0) if empty else part)
        close()
        if written:
            yield pa.RecordBatch.from_pylist(written)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for f in (f for batch in batches for f in batch.to_pylist()):
            if os.path.exists(f["hidden"]):  # else an earlier attempt of this task has moved it
                os.replace(f["hidden"], f["target"])
        yield from ()

    def take_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for f in (f for batch in batches for f in batch.to_pylist()):
            if os.path.exists(f["hidden"]):
                os.remove(f["hidden"])
        yield from ()

    # an empty text and NULL share a folder
    texts = {c for c, kind in rows.dtypes if kind == "string"}
    named = rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in partitions if c in texts})
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = named.repartition(tasks, *partitions).sortWithinPartitions(*partitions)
    files = clustered.mapInArrow(write, "hidden string, target string, others boolean")
    os.makedirs(folder, exist_ok=True)
    if fresh:
        files.write.format("noop").mode("overwrite").save()
        return True
    files.persist(StorageLevel.DISK_ONLY)
    alone = files.where("others").count() == 0
    files.mapInArrow(put if alone else take_back, files.schema).write.format("noop").mode("overwrite").save()
    files.unpersist()
    return alone


def read_folders(
    spark: SparkSession, path: str, schema: StructType, partitions: list[str], source: str = "parquet", **options: str
) -> DataFrame:
    """A table in ``key=value`` folders, one level for each of ``partitions``, with the columns of ``schema``."""
    data = StructType([f for f in schema if f.name not in partitions])
    with few_listing_tasks(spark):
        files = spark.read.format(source).schema(data).options(recursiveFileLookup="true", **options).load(path)
    levels = F.slice(F.split("_metadata.file_path", "/"), -len(partitions) - 1, len(partitions))
    rows = files.select(url_decode_path(F.array_join(levels, "/")).alias("_folder"), *data.names)
    rows = rows.select(F.split("_folder", "/").alias("_levels"), *data.names)

    def value(column: str):
        level = F.get("_levels", F.lit(partitions.index(column)))
        text = url_decode_path(F.substring(level, F.lit(len(column) + 2), F.length(level)))
        return F.nullif(text, F.lit(NULL_PARTITION)).cast(schema[column].dataType).alias(column)

    return rows.select(*[value(c) if c in partitions else c for c in schema.names])
