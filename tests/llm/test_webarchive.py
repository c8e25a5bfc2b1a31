"""Pages through WARC records and ZIP packages and back (all pages made up for the tests)."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitlane.llm import webarchive as w

PAGES = "page_id long, url string, payload binary"
ROWS = [
    (5, "http://a.example/?q=ü x\r\n", "<p>é\r\n\r\nWARC/1.1</p>".encode()),
    (3, "http://b.example", "<p>é\r\n\r\nWARC/1.1</p>".encode()),
    (9, None, "<p>é\r\n\r\nWARC/1.1</p>".encode()),
    (1, "", b""),
    (2, "x", b""),
    (4, "x", b"tiny"), (6, "x", b"tiny"),
    (7, "long", b"ab" * 300_000),
    (None, "no id", b"alone"),
    (None, "no id", b"tiny"),
    (8, "twice", b"same"), (8, "twice", b"same"),
    *[(100 + i, "copy", b"shared by many") for i in range(40)],
]


def expected(rows, min_revisit):
    first = {}
    for page_id, _, payload in rows:
        if page_id is not None:
            first[payload] = min(page_id, first.get(payload, page_id))
    out = []
    for page_id, url, payload in rows:
        revisits = len(payload) >= min_revisit and payload in first and first[payload] != page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        refers_to = first[payload] if revisits else None
        out.append((page_id, url, "revisit" if revisits else "response", refers_to, len(payload), digest, None if revisits else payload))
    return sorted(out, key=str)


@pytest.mark.parametrize("min_revisit, common_share", [(0, 0.1), (5, 0.1), (0, 1.0)])
def test_round_trip(spark, tmp_path, monkeypatch, min_revisit, common_share):
    monkeypatch.setattr(w, "COMMON_SHARE", common_share)
    pages = spark.createDataFrame(ROWS, PAGES)
    packages = w.write_packages(pages, f"file://{tmp_path}", min_revisit, package_bytes=300)
    assert packages.count() > 1 and packages.agg(F.sum("n_records")).first()[0] == len(ROWS)
    got = w.read_packages(packages, run_bytes=200)
    got = sorted([tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in got.collect()], key=str)
    assert got == expected(ROWS, min_revisit)


def test_archived_pages(spark, tmp_path):
    rows = [(2, "u", "<p>", "clash"), (1, "u", "<p>", "clash"), (3, None, None, "clash")]
    spark.createDataFrame(rows, "page_id long, url string, html string, payload string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in w.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {1: (3, "response", None), 2: (3, "revisit", 1), 3: (0, "response", None)}


def test_no_pages(spark, tmp_path):
    packages = w.write_packages(spark.createDataFrame([], PAGES), f"file://{tmp_path}")
    assert w.read_packages(packages).collect() == []


def test_directory_of_other_writers(tmp_path):
    """Members are found behind comments, compressed members and local headers of another length."""
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("packed.txt", "x" * 1000, zipfile.ZIP_DEFLATED)
        with z.open("é.bin", "w", force_zip64=True) as member:
            member.write(b"content")
        z.comment = b"a comment"
    with w.open_package(f"file://{path}") as file:
        members = w.stored_members(file)
        assert list(members) == ["é.bin"]
        start, size = members["é.bin"]
        assert file.read_at(size, start) == b"content"


def test_zip64_directory(monkeypatch):
    """With lower limits, the standard library writes the records that large packages have."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for name in ("one", "two", "three"):
            z.writestr(name, f"content of member {name}")
    assert b"PK\x06\x07" in data.getvalue()
    file = pa.PythonFile(io.BytesIO(data.getvalue()), mode="r")
    for name, (start, size) in w.stored_members(file).items():
        assert file.read_at(size, start).decode() == f"content of member {name}"
