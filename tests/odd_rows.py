"""Synthetic edge-case documents and export lines for tests. Some are intentionally malformed."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loggrove.dataset import SCHEMAS, SECOND_WEEK_START, WATCHED_POD_UID

EDGE_CASE_MESSAGES = [
    None,
    "",
    "{}",
    ":/",
    "VAR",
    "$ <*> = ?",
    "100% %25 a%2Fb",
    "/leading slash/",
    "a b",
    "a! b",
    "a b c",
    "a * b=c|d",
    " indented",
    "\tat frame",
    'back\\slash "quoted" \x00 \x1f',
    "caf\u00e9 cafe\u0301 \U0001f600 \uff5e",
    "a,\u2028",
    "one two three four five six seven eight nine ten",
    "one two three four five six seven eight nine ten eleven",
    "one two three four five six seven eight nine ten eleven req-0123456789ab",
    're"q-0123456789ab req-0123456789ab req-0123456789abc xreq-0123456789ab',
    "2025-13-45 99:00:00,5Z  ",
]

# 02:30 on 2025-03-09 does not exist in New York because of the DST transition.
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2025, 3, 9, 1, 59, 59),
    datetime(2025, 3, 9, 2, 30),
    SECOND_WEEK_START,
]

EXPORT_BODIES = [
    " \t\x0b",
    "null",
    "7",
    '"text"',
    '[{"log_id": 1, "message": "in an array"}]',
    '{"log_id": 2, "message": "trailing"} text',
    '{"log_id": 3, "message": "two"}{"log_id": 4, "message": "objects"}',
    '{"log_id": 3, "message": "two"},{"log_id": 4, "message": "objects"}',
    '{"log_id": 5, "message": "closed twice"}]',
    "{'log_id': 6, 'message': 'single quotes'}",
    '{"log_id": 7, "message": "cut off"',
    '{"log_id": 7, "message": "short escape \\u12"}',
    '{"log_id": 7, "message": "stray bracket", "kubernetes": {]"pod": {}}}',
    "{}",
    '{"log_id": "8", "message": "id as text"}',
    '{"log_id": 9.0, "message": "id with a point"}',
    '{"log_id": 9223372036854775808, "message": "id too large"}',
    '{"log_id": -9223372036854775808, "doc_version": "2", "message": ""}',
    '{"log_id": 10, "message": {"nested":[1,true]}, "kubernetes": "none"}',
    '{"log_id": 11, "message": false, "kubernetes": {"pod": 5, "labels": {"app": "x"}}}',
    '{"log_id": 12, "message": "a\\u00e9\\n", "kubernetes": {"pod": [1], "labels": {"app": "x"}}}',
    '\r{"log_id": 13,\r"ts": "2025-03-09T02:30:00", "message": "carriage returns"}\r',
    '{"log_id": 14, "ts": "2025-03-09T00:15:00.123456-02:30", "message": "offset"}',
    '{"log_id": 15, "ts": "2025-02-30T00:00:00", "message": "no such day"}',
    '{"log_id": 16, "doc_version": 2, "index_name": "filebeat-x", "message": "tie a"}',
    '{"log_id": 16, "doc_version": 2, "index_name": "journal-x", "message": "tie b"}',
    '{"log_id": 16, "doc_version": 3}',
]


def make_kubernetes_metadata(pod_uid: str | None, app: str | None) -> dict | None:
    if pod_uid is None and app is None:
        return None
    return {"pod": {"uid": pod_uid}, "labels": {"app": app}}


def build_edge_case_documents() -> list[dict]:
    rng = random.Random(5)
    pod_app_pairs = [
        (pod_uid, app)
        for pod_uid in (None, "", "odd-1", "odd-2")
        for app in (None, "", "odd")
    ]
    pod_app_pairs += [(f"few-{i}", f"few-{i % 7}") for i in range(25)]
    pod_app_pairs.append((WATCHED_POD_UID, "odd"))
    docs = []
    for log_id, message in zip(itertools.count(-50), EDGE_CASE_MESSAGES * 8):
        ts = rng.choice(EDGE_CASE_TIMESTAMPS)
        docs.append(
            {
                "log_id": log_id,
                "ts": ts and ts + timedelta(seconds=rng.choice([0, 0, 1, 2])),
                "ingested_at": datetime(2025, 3, rng.choice([3, 9, 16])),
                "index_name": rng.choice(
                    ["filebeat-", "filebeat-a=b/c", "Filebeat-x", "filebeat"]
                ),
                "kubernetes": make_kubernetes_metadata(*rng.choice(pod_app_pairs)),
                "log_offset": rng.choice([None, 0, 1]),
                "message": message,
            }
        )
    return docs


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    export_lines = [
        {"file_name": "odd.jsonl", "line_no": line_no, "body": body}
        for line_no, body in enumerate(EXPORT_BODIES, start=1)
    ]
    extra_rows = {
        "log_docs": build_edge_case_documents(),
        "log_exports": export_lines + export_lines[-5:],
    }
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), target_dir / f"{name}.parquet"
        )
