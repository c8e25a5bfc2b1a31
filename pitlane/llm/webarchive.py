"""Keep web pages as WARC records in ZIP packages, and read them back by byte range.

A package is a ZIP file with two stored (uncompressed) members: the archive, in which each record is its own
gzip member, and an index that gives each record's place in it. So a record is read by one ranged read of the
package, and nothing is ever extracted. The reader finds the members through the central directory, and its
ZIP64 form for packages of over 4 GiB.

Pages with equal payloads are stored once: the one with the smallest id is a response, the others are revisits
that name it and carry its digest. Payloads below ``min_revisit`` bytes are always stored. A null payload is
empty, a page without an id is a revisit if another has one, and rows that share the smallest id are all
responses. Packages are written with pyarrow's file systems, so their folder may be a local or a remote one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import staged
from pitlane.session import scratch_root
from pitlane.sources.tables import read_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: A task starts a new package once the archive is so large.
PACKAGE_BYTES = 1 << 30
#: Records are read in runs of about so many bytes.
RUN_BYTES = 4 << 20
#: Payloads that make up at least this share of all pages are looked up in memory: 1 / COMMON_SHARE at most.
COMMON_SHARE = 0.001

PACKAGES = "package string, n_records long"
RUNS = "package string, start long, lengths array<long>"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
RECORD = pa.schema([(name, _KINDS[kind]) for name, kind in map(str.split, RECORDS.split(", "))])


# --- records ----------------------------------------------------------------------------------------


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = record[len("<urn:page:") : -1] if record else ""
    return int(number) if number else None


def write_record(page_id: int | None, url: str | None, payload: bytes, revisits: bool, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits else http + payload
    lines = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        lines["WARC-Target-URI"] = quote(url, safe="")
    if revisits:
        lines["WARC-Refers-To"] = record_id(refers_to)
        lines["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def read_record(member: bytes) -> tuple:
    """The columns of RECORDS of one gzip member; its payload is checked against its digest."""
    data = gzip.decompress(member)
    head, rest = data.split(b"\r\n\r\n", 1)
    warc = headers(head)
    http, payload = rest[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    revisits = warc["WARC-Type"] == "revisit"
    if not revisits and payload_digest(payload) != digest:
        raise ValueError(f"the payload of record {warc['WARC-Record-ID']} doesn't match its digest")
    url = warc.get("WARC-Target-URI")
    return (
        page_of(warc["WARC-Record-ID"]),
        None if url is None else unquote(url),
        warc["WARC-Type"],
        page_of(warc.get("WARC-Refers-To")),
        int(headers(http)["Content-Length"]),
        digest,
        None if revisits else payload,
    )


# --- packages ---------------------------------------------------------------------------------------


class Package:
    """A package that is being written: the archive first, then its index."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = fs.FileSystem.from_uri(self.path)
        self.stream = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.archive = self.zip.open(ARCHIVE, "w", force_zip64=True)
        self.places: list[tuple[int, int]] = []
        self.size = 0

    def add(self, record: bytes) -> None:
        self.archive.write(record)
        self.places.append((self.size, len(record)))
        self.size += len(record)

    def close(self) -> tuple[str, int]:
        self.archive.close()
        with self.zip.open(INDEX, "w", force_zip64=True) as index:
            for offset, length in self.places:
                index.write(json.dumps({"offset": offset, "length": length}).encode() + b"\n")
        self.zip.close()
        self.stream.close()
        return self.path, len(self.places)


def zip64_values(extra: bytes, values: list[int]) -> list[int]:
    """Sizes and offsets too large for 32 bits, replaced by those in the ZIP64 extra field, in order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the content of each stored member starts in a ZIP file, and its size."""
    end = file.size()
    tail_at = max(0, end - 65_557)  # the end record and the longest comment
    tail = file.read_at(end - tail_at, tail_at)
    at = tail.rindex(b"PK\x05\x06")
    count, size, start = struct.unpack_from("<HII", tail, at + 10)
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\x06\x07":
        (record_at,) = struct.unpack_from("<Q", tail, at - 12)
        count, size, start = struct.unpack_from("<QQQ", file.read_at(56, record_at), 32)
    directory = file.read_at(size, start)
    members, at = {}, 0
    for _ in range(count):
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, unpacked, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        unpacked, packed, header = zip64_values(extra, [unpacked, packed, header])
        if method == zipfile.ZIP_STORED:
            local_name, local_extra = struct.unpack("<HH", file.read_at(4, header + 26))
            members[name] = header + 30 + local_name + local_extra, packed
        at += 46 + n_name + n_extra + n_comment
    return members


def open_package(path: str) -> pa.NativeFile:
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


# --- jobs -------------------------------------------------------------------------------------------


def with_first_copy(pages: DataFrame, min_revisit: int) -> DataFrame:
    """(page_id, url, payload, revisits, refers_to): each page with the first one of the same payload."""
    keyed = pages.withColumn("key", F.sha2("payload", 256))
    sizes = keyed.filter(F.length("payload") >= min_revisit).groupBy("key").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    copied = staged(sizes.filter("n > 1"), "copied-payloads")
    least = max(2, COMMON_SHARE * pages.count())
    common = copied.filter(F.col("n") >= least).select("key", F.col("first").alias("common_first"), F.lit(True).alias("common"))
    others = copied.filter(F.col("n") < least).select(F.col("key").alias("other"), F.col("first").alias("other_first"))
    found = keyed.join(F.broadcast(common), "key", "left")
    # pages that have found theirs are dealt out by id instead, so that common payloads don't meet in one task
    other = F.when(F.col("common").isNull(), F.col("key")).otherwise(F.concat(F.lit("page "), F.coalesce("page_id", F.lit(-1))))
    found = found.withColumn("other", other).join(others, "other", "left")
    first = F.coalesce("common_first", "other_first")
    revisits = first.isNotNull() & ~first.eqNullSafe(F.col("page_id"))
    return found.select("page_id", "url", "payload", revisits.alias("revisits"), F.when(revisits, first).alias("refers_to"))


def write_packages(pages: DataFrame, folder: str, min_revisit: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write (page_id, url, payload) rows into packages below ``folder``; returns the packages and their sizes.

    Only packages listed in the result count: a task that is run again writes new ones.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None
        done = []
        for batch in batches:
            for page_id, url, payload, revisits, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                package = package or Package(folder)
                package.add(write_record(page_id, url, payload, revisits, refers_to))
                if package.size >= package_bytes:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["package", "n_records"])

    return staged(with_first_copy(pages, min_revisit).mapInArrow(write, PACKAGES), "packages")


def read_packages(packages: DataFrame, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Every record of the listed packages (a column ``package``). Runs of records are dealt to all tasks."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_package(path) as file:
                    members = stored_members(file)
                    archive = members[ARCHIVE][0]
                    start, size = members[INDEX]
                    places = [json.loads(line) for line in file.read_at(size, start).splitlines()]
                starts, lengths = [], []
                for place in places:
                    if not starts or place["offset"] - starts[-1] >= run_bytes:
                        starts.append(place["offset"])
                        lengths.append([])
                    lengths[-1].append(place["length"])
                columns = [[path] * len(starts), [archive + s for s in starts], lengths]
                kinds = [pa.string(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["package", "start", "lengths"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                with open_package(path) as file:
                    run = file.read_at(sum(lengths), start)
                ends = list(accumulate(lengths))
                found = [read_record(run[end - length : end]) for end, length in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), RECORD)], schema=RECORD)

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = packages.select("package").repartition(tasks).mapInArrow(runs, RUNS)
    return places.repartition(tasks).mapInArrow(records, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in an archive written for this run tells it: size, digest, and what it revisits."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", payload.alias("payload"))
    packages = write_packages(pages, scratch_root(spark, "web-archive"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
