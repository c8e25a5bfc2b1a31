"""Reading tables of very many small files: a lake has one per driver and race.

Spark's readers gather the list of all files on the driver and open them in tasks of a few dozen. In mounted
folders the tasks find the files themselves here and read each as they come to it, so the driver holds no list
and the number of tasks stays the same. Folders are listed when rows are computed: a table read from here shows
the files that are there at that time. Files and folders that Spark's readers hide are left out here too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitlane.sources.folders import NULL_PARTITION

#: Folders are dealt to the tasks from the first level that has this many.
DEALT_FOLDERS = 1000
#: Rows, and bytes of text, that a task passes on at a time.
BATCH_ROWS, BATCH_BYTES = 10_000, 1 << 22

# A CSV record: line breaks inside a quoted field belong to it.
_RECORD = re.compile(rb'(?:(?<![^,\n])"(?:[^"\\]++|\\[\s\S]|"")*+"|[^\n"]++|")++')


def _entries(folder: str) -> Iterator[os.DirEntry]:
    with os.scandir(folder) as found:
        for entry in found:
            if entry.name[0] != "." and (entry.name[0] != "_" or "=" in entry.name):
                yield entry


def _files(path: str) -> Iterator[str]:
    """Every file below a folder, or the file itself."""
    if not os.path.isdir(path):
        yield path
        return
    folders = [path]
    while folders:
        for entry in _entries(folders.pop()):
            if entry.is_dir():
                folders.append(entry.path)
            else:
                yield entry.path


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folders that hold all files together, and the files above them."""
    for batch in batches:
        files, folders = [], batch.column(0).to_pylist()
        while folders and len(folders) < DEALT_FOLDERS:
            entries = [e for folder in folders for e in _entries(folder)]
            files += [e.path for e in entries if not e.is_dir()]
            folders = [e.path for e in entries if e.is_dir()]
        yield pa.record_batch([pa.array(files + folders, pa.string())], names=["path"])


def _from_files(spark: SparkSession, folder: str, suffix: str, read: Callable[[str], pa.Table], schema: str | StructType) -> DataFrame:
    """The rows that ``read`` gives for each file below ``folder`` whose name ends in ``suffix``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_rows, n_bytes = [], 0, 0
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            for table in (read(file) for file in _files(path) if file.endswith(suffix)):
                held.append(table)
                n_rows, n_bytes = n_rows + table.num_rows, n_bytes + table.nbytes
                if n_rows >= BATCH_ROWS or n_bytes >= BATCH_BYTES:
                    yield from pa.concat_tables(held).combine_chunks().to_batches(max_chunksize=BATCH_ROWS)
                    held, n_rows, n_bytes = [], 0, 0
        if n_rows:
            yield from pa.concat_tables(held).combine_chunks().to_batches(max_chunksize=BATCH_ROWS)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = spark.range(1).select(F.lit(folder).alias("path")).mapInArrow(_deal, "path string").repartition(tasks, "path")
    return dealt.mapInArrow(rows, schema)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length) of every file below a mounted folder."""

    def entry(path: str) -> pa.Table:
        return pa.table({"path": [path], "length": [os.path.getsize(path)]})

    return _from_files(spark, folder, "", entry, "path string, length long")


def whole_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """(path, value) of every file below a mounted folder: its whole text."""

    def text(path: str) -> pa.Table:
        with open(path, "rb") as file:
            return pa.table({"path": [path], "value": [file.read()]})

    files = _from_files(spark, folder, suffix, text, "path string, value binary")
    return files.select("path", F.col("value").cast("string").alias("value"))


def _partition_values(path: str, partitions: list[str]) -> dict[str, str | None]:
    """Values in the names of the folders right above a file, ``key=value`` each."""
    levels = path.split("/")[-len(partitions) - 1 : -1]
    values = [unquote(level[len(name) + 1 :]) for name, level in zip(partitions, levels)]
    return {name: None if value == NULL_PARTITION else value for name, value in zip(partitions, values)}


def _labelled(table: pa.Table, path: str, partitions: list[str]) -> pa.Table:
    for name, value in _partition_values(path, partitions).items():
        table = table.append_column(name, pa.repeat(pa.scalar(value, pa.string()), table.num_rows))
    return table


def _typed(rows: DataFrame, schema: StructType, partitions: list[str]) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in partitions else f.name for f in schema])


def read_parquet_files(spark: SparkSession, folder: str, schema: StructType, partitions: list[str]) -> DataFrame:
    """A Parquet table in ``key=value`` folders of a mounted folder, with the columns of ``schema``."""
    data = to_arrow_schema(StructType([f for f in schema if f.name not in partitions]))

    def rows(path: str) -> pa.Table:
        with pq.ParquetFile(path) as file:
            table = file.read(columns=[c for c in data.names if c in file.schema_arrow.names])
        columns = [table[f.name].cast(f.type) if f.name in table.column_names else pa.nulls(table.num_rows, f.type) for f in data]
        return _labelled(pa.table(columns, schema=data), path, partitions)

    texts = StructType([f for f in schema if f.name not in partitions])
    for name in partitions:
        texts = texts.add(name, "string")
    return _typed(_from_files(spark, folder, ".parquet", rows, texts), schema, partitions)


def read_csv_files(spark: SparkSession, folder: str, schema: StructType, partitions: list[str]) -> DataFrame:
    """CSV files with a header in ``key=value`` folders of a mounted folder; all have the same columns in one order."""
    data = StructType([f for f in schema if f.name not in partitions])
    options = {"multiLine": "true", "lineSep": "\n", "maxColumns": str(len(data) + 64), "maxCharsPerColumn": "-1"}

    def records(path: str) -> pa.Table:
        with open(path, "rb") as file:
            text = file.read()
        found = _RECORD.findall(text) if b'"' in text else [line for line in text.split(b"\n") if line]
        return _labelled(pa.table({"record": pa.array(found[1:], pa.binary())}), path, partitions)

    texts = ", ".join(["record binary", *[f"`{name}` string" for name in partitions]])
    lines = _from_files(spark, folder, ".csv", records, texts)
    # as an array, records are parsed once and not again for each of their fields
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data)
    parsed = F.array(F.from_csv(F.col("record").cast("string"), fields, options))
    return _typed(lines.select(*partitions, F.inline(parsed)), schema, partitions)
