"""Write web pages as sharded, byte-for-byte reproducible WARC 1.1 archives, and read them back.

Pages are range-partitioned by id and sorted. Each task writes one gzip member per record and rolls
over to a new file when the compressed size would exceed a limit. All headers, record ids and
digests are derived from the rows, and the range boundaries are sampled by hashing the ids. The
output therefore depends only on the rows and parameters, not on input partitioning, the clock or
task retries.

Files are written atomically. The directory's ``manifest`` table, which Spark commits once all tasks
finish, lists the files that make up the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import math
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    pmod,
    sha1,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loggrove.llm.tasks import (
    open_atomic_file,
    split_batches_by_size,
    resolve_filesystem,
)
from loggrove.relational.joins import lookup_join
from loggrove.session import new_scratch_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_BYTES = 512
_SAMPLES_PER_RANGE = 32
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    archive_dir: str,
    n_ranges: int,
    date: str = "1970-01-01T00:00:00Z",
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 0,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, in ``n_ranges`` tasks.

    ``archive_dir`` is the URI of a new directory accessible to all executors, and ``date`` is the
    capture time of all records. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response, and the others as revisit
    records without a payload. Only a file with a single record can exceed ``max_file_bytes``.

    Null html becomes an empty payload, and a missing URL becomes ``urn:page:`` plus the id.
    Characters that are invalid in a header are percent-encoded. Duplicate rows each get their own
    record id; rows with a null id are dropped. Other columns are ignored. Empty input produces an
    empty manifest.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        length(payload).cast("long").alias("payload_bytes"),
        # Deduplicate on SHA-256, since SHA-1 collisions can be crafted.
        unhex(sha2(payload, 256)).alias("content"),
    )
    index_dir = new_scratch_path(spark, "warc-index")
    records.drop("payload").write.parquet(index_dir)
    index = spark.read.parquet(index_dir)

    originals = (
        index.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .where(col("n_pages") > 1)
        .select("content", "original")
    )

    # Sample about 32 pages per range, with probability proportional to size.
    size = col("payload_bytes") + _HEADER_BYTES
    stride = 1 + (index.agg(F.sum(size)).first()[0] or 0) // (
        n_ranges * _SAMPLES_PER_RANGE
    )
    sample = index.where(pmod(xxhash64("page_id"), lit(stride)) < size)
    ids = sorted(
        float(row.page_id) for row in sample.select("page_id").distinct().collect()
    )
    boundaries = {ids[len(ids) * i // n_ranges] for i in range(1, n_ranges) if ids}
    splits = [-math.inf, *sorted(boundaries or [2.0**64]), math.inf]

    def assign_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, bytes]]:
        """Yield (file index, page id, gzip member) per record, rolling over at the size limit."""
        slices = split_batches_by_size(batches, "payload", _BATCH_BYTES)
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in slices)
        file_index, file_bytes = 0, 0
        for _, duplicates in itertools.groupby(
            rows, lambda row: (row["page_id"], row["sha1"])
        ):
            for occurrence, row in enumerate(duplicates):
                member = _build_page_record(row, occurrence, date)
                if (
                    file_bytes
                    and _HEADER_BYTES + file_bytes + len(member) > max_file_bytes
                ):
                    file_index, file_bytes = file_index + 1, 0
                file_bytes += len(member)
                yield file_index, row["page_id"], member

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, members in itertools.groupby(
            assign_files(batches), lambda item: item[0]
        ):
            file_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:05d}.warc.gz"
            )
            warcinfo = _build_warcinfo_record(file_name, date)
            entry = {"file": file_name, "n_records": 0, "n_bytes": len(warcinfo)}
            checksum = hashlib.sha256(warcinfo)
            with open_atomic_file(archive_dir, file_name) as stream:
                stream.write(warcinfo)
                for _, page_id, member in members:
                    stream.write(member)
                    checksum.update(member)
                    entry["n_records"] += 1
                    entry["n_bytes"] += len(member)
                    entry.setdefault("first_page_id", page_id)
            entry |= {"last_page_id": page_id, "sha256": checksum.hexdigest()}
            yield pa.RecordBatch.from_pylist([entry])

    is_revisit = col("page_id") > col("original.page_id")
    deduplicated = lookup_join(records, originals, ["content"], "left").select(
        "page_id",
        "url",
        "payload_bytes",
        unhex(sha1("payload")).alias("sha1"),
        when(is_revisit, col("original")).alias("original"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    (
        Bucketizer(splits=splits, inputCol="page_id", outputCol="range")
        .transform(deduplicated)
        .repartitionById(len(boundaries) + 1, col("range").cast("int"))
        .sortWithinPartitions("page_id", "sha1", "url")
        .mapInArrow(
            write_files,
            "file string, n_records long, n_bytes long, first_page_id long, last_page_id long, "
            "sha256 string",
        )
        .write.parquet(f"{archive_dir}/manifest")
    )


def read_warc(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the page records of the files in an archive's manifest, streaming one file at a time.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (base32
    SHA-1) of the full payload, ``refers_to`` (a revisit's original page), ``payload`` (responses
    only) and ``file``. The read fails on a digest mismatch or a missing record.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(archive_dir)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            rows, buffered_bytes, n_records = [], 0, 0
            with fs.open_input_stream(
                f"{path}/{entry['file']}", compression=None
            ) as stream:
                for row in _parse_records(gzip.GzipFile(fileobj=stream)):
                    rows.append(row | {"file": entry["file"]})
                    n_records += 1
                    buffered_bytes += row["payload_bytes"] + _HEADER_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            if n_records != entry["n_records"]:
                raise ValueError(
                    f"{entry['file']} has {n_records} of {entry['n_records']} records"
                )
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return (
        spark.read.parquet(f"{archive_dir}/manifest")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        .mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archive_dir = new_scratch_path(spark, "warc")
    write_warc(
        pages, archive_dir, n_ranges=int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _build_page_record(row: dict, occurrence: int, date: str) -> bytes:
    digest = f"sha1:{base64.b32encode(row['sha1']).decode()}"

    def build_record_id(page: dict, occurrence: int) -> str:
        name = f"{date} {page['page_id']} {digest} {occurrence}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_target_uri(page: dict) -> str:
        return quote(
            page["url"] or f"urn:page:{page['page_id']}", safe=string.punctuation
        )

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(row, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(row),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if original := row["original"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original, 0),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Truncated": "length",
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['payload_bytes']}\r\n\r\n"
    )
    return _build_gzip_record(fields, http_header.encode() + row["payload"])


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {file_name}').urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_record(
        fields, b"software: loggrove\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_gzip_record(fields: dict, block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member with no timestamp."""
    fields = fields | {
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", wbits=31
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("Not the start of a WARC record")
        header_lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        fields = dict(line.split(": ", 1) for line in header_lines)
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != b"\r\n\r\n"
            or fields["WARC-Block-Digest"] != f"sha1:{_sha1(block)}"
        ):
            raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged")
        if fields["WARC-Type"] == "warcinfo":
            continue

        http_header, _, payload = block.partition(b"\r\n\r\n")
        row = {
            "page_id": int(fields["WARC-Page-ID"]),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
        }
        if fields["WARC-Type"] == "response":
            row |= {"payload_bytes": len(payload), "payload_digest": _sha1(payload)}
            yield row | {"payload": payload}
        else:
            yield row | {
                "payload_bytes": int(http_header.rpartition(b"Content-Length: ")[2]),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                "refers_to": int(fields["WARC-Refers-To-Page-ID"]),
            }


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id,
       payload_bytes,
       -- Five hexadecimal digits make four base32 characters.
       array_to_string(list_transform(range(32), lambda i: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + ((('0x' || substr(hex, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31),
           1)), '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""
