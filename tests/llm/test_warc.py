"""Test WARC round trips, reproducibility, size-based file rollover and corruption detection."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import shutil

import duckdb
import pytest
from pyspark.errors import PythonException

from loggrove.llm import warc
from tests.helpers import assert_results_equal, create_df

SCHEMA = "page_id long, url string, html string, payload string, range string"
# Synthetic pages, including text that mimics WARC header and record delimiters.
PAGES = [
    *(
        (n * 7, f"http://a.example/{n}", random.Random(n % 90).randbytes(400).hex())
        for n in range(120)
    ),
    (-1, None, None),
    (1, "", ""),
    (
        2,
        "http://b.example/ä b\r\nWARC-Type: x",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (3, "http://b.example/long", random.Random(0).randbytes(300_000).hex()),
    (4, "http://b.example/twice", "twice"),
    (4, "http://b.example/twice", "twice"),
    (None, "http://b.example/no-id", "lost"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archive"
    warc.write_warc(
        create_df(spark, PAGES, SCHEMA), archive_dir.as_uri(), 3, max_file_bytes=20_000
    )
    return archive_dir


def test_pages_round_trip(spark, folder):
    records = sorted(
        warc.read_warc(spark, folder.as_uri()).collect(), key=lambda row: row.page_id
    )
    pages = sorted(
        (page[0], (page[2] or "").encode()) for page in PAGES if page[0] is not None
    )
    first_id_by_payload = {payload: page_id for page_id, payload in reversed(pages)}
    for record, (page_id, payload) in zip(records, pages, strict=True):
        is_original = first_id_by_payload[payload] == page_id
        expected = (
            ("response", None, payload)
            if is_original
            else (
                "revisit",
                first_id_by_payload[payload],
                None,
            )
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
        assert (record.page_id, record.payload_bytes) == (page_id, len(payload))
    assert records[0].url == "urn:page:-1"
    assert records[3].url == "http://b.example/%C3%A4%20b%0D%0AWARC-Type:%20x"


def test_files_are_sorted_size_limited_and_listed_in_manifest(spark, folder):
    manifest = sorted(spark.read.parquet(f"{folder}/manifest").collect())
    assert {file.name for file in folder.iterdir()} == {
        "manifest",
        *(row.file for row in manifest),
    }
    assert len(manifest) > 5

    decompressed = b""
    for entry in manifest:
        data = (folder / entry.file).read_bytes()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (
            entry.n_bytes,
            entry.sha256,
        )
        assert len(data) <= 20_000 or entry.n_records == 1
        decompressed += gzip.decompress(data)
    page_ids = [
        int(raw_id) for raw_id in re.findall(rb"WARC-Page-ID: (\S+)", decompressed)
    ]
    assert page_ids == sorted(page_ids)
    record_ids = re.findall(rb"WARC-Record-ID: (\S+)", decompressed)
    assert len(set(record_ids)) == len(page_ids) + len(manifest)
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed)) < set(record_ids)


def test_output_is_byte_identical_after_repartitioning(spark, folder, tmp_path, limits):
    pages = create_df(spark, PAGES[::-1], SCHEMA).repartition(5)
    warc.write_warc(pages, f"{tmp_path}/again", 3, max_file_bytes=20_000)
    first, second = (
        {file.name: file.read_bytes() for file in archive_dir.glob("*.gz")}
        for archive_dir in (folder, tmp_path / "again")
    )
    assert first == second


def test_ignores_orphan_files_and_raises_on_corruption(spark, folder, tmp_path):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    (copy_dir / "pages-999999-00000.warc.gz").write_bytes(b"half a file")
    assert warc.read_warc(spark, str(copy_dir)).count() == len(PAGES) - 1

    file = min(copy_dir.glob("*.gz"))
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"200 OK", b"200 NO"))
    )
    with pytest.raises(PythonException, match="damaged"):
        warc.read_warc(spark, str(copy_dir)).count()


def test_handles_small_payloads_and_empty_input(spark, tmp_path):
    pages = create_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        SCHEMA,
    )
    warc.write_warc(pages, f"{tmp_path}/small", 1, min_revisit_bytes=3)
    actual = (
        warc.read_warc(spark, f"{tmp_path}/small")
        .select("page_id", "refers_to")
        .collect()
    )
    assert dict(actual) == {1: None, 2: None, 3: None, 4: 3}

    warc.write_warc(pages.limit(0), f"{tmp_path}/none", 4)
    assert warc.read_warc(spark, f"{tmp_path}/none").collect() == []


def test_archived_pages_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(warc.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_results_equal(warc.archived_pages(spark, small_dir), expected)
