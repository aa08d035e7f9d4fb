"""Test queries against hand-computed results for a small synthetic cluster.

The tree for pod ``p`` (app ``shop``) is learned from 20 lines, of which ``oops`` is pruned:

    root 20 ─┬─ get 12 ─ <*> 12 ─ <*> 11 ─ end 11
             └─ put 7 ─┬─ a 5 ─ end 5
                       └─ b 2 ─ end 2
"""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loggrove.catalog import QUERIES
from loggrove.dataset import SCHEMAS, SECOND_WEEK_START
from tests.helpers import START_TIME, rows, null_safe_sort_key

WEEK_SECONDS = (SECOND_WEEK_START - START_TIME).total_seconds()
REQUEST_ID = "req-0123456789ab"
GET = "/=get"
VALUE = "/=get/<*>"
STATUS = "/=get/<*>/<*>"
PUT = "/=put"
UP, OLD, NEW = "/=up/$", "/=old/$", "/=new/$"

SHOP_MESSAGES = [f"get u{n} ok" for n in range(10)] + ["get u10 bad", "get"]
SHOP_MESSAGES += ["put a"] * 5 + ["put b"] * 2 + ["oops", None]

# Maps (app, pod) to (seconds since START_TIME, message) pairs. Log IDs are sequential across pods.
LOGS_BY_POD = {
    ("shop", "p"): list(enumerate(SHOP_MESSAGES)),
    ("web", "q"): list(enumerate("xxxxyyyyyz")),
    ("long", "r"): [(0, "a b c d"), (1, "a b c d e")],
    ("trace", "t"): [
        (0, "boom"),
        (1, " at a"),
        (1, " at a"),
        (2.000001, "\tat b"),
        (None, " lone"),
    ],
    ("drift", "d1"): [(0, "up"), (1, "up"), (3, "old"), (6, "up")],
    ("drift", "d2"): [
        (WEEK_SECONDS, "up"),
        (WEEK_SECONDS + 2, "up"),
        (WEEK_SECONDS + 3, "new"),
        (WEEK_SECONDS + 4, "new"),
    ],
    ("beat", "b"): [
        *((second, "tick") for second in range(10)),
        *((second + 1, "tock") for second in range(10)),
        *((second, "few") for second in range(9)),
        *[(12, "last")] * 4,
    ],
    ("20 zones", "z1"): [(0, f"zone z{n % 20}") for n in range(40)]
    + [(WEEK_SECONDS, "zone fresh")],
    ("21 zones", "z2"): [(0, f"zone z{n % 21}") for n in range(42)]
    + [(WEEK_SECONDS, "zone fresh")],
    ("unsettled", "z3"): [(0, f"zone z{n % 20}") for n in range(39)]
    + [(WEEK_SECONDS, "zone fresh")],
    ("timer", "m"): [(0, f"took {n}") for n in range(20)]
    + [
        (WEEK_SECONDS, "took 7"),
        (WEEK_SECONDS, "took never"),
    ],
    ("front", "f"): [(5, f"sent {REQUEST_ID}"), (6, f"x{REQUEST_ID}")],
    ("back", "k"): [(4, f"got {REQUEST_ID}")],
}
TABLES = {
    "pods": [
        {
            "pod_uid": "d2",
            "app": "drift",
            "image_tag": "1.10",
            "created_at": SECOND_WEEK_START,
        },
        {"pod_uid": "d1", "app": "drift", "image_tag": "1.9", "created_at": START_TIME},
        {"pod_uid": "silent", "created_at": START_TIME},
    ],
    "line_labels": [
        {"log_id": log_id, "event_name": event}
        for log_id, event in {0: "A", 1: "A", 2: "A", 19: "A", 12: "B", 17: "B"}.items()
    ],
    "tree_settings": [
        dict(
            setting_id=n,
            theta1=theta1,
            theta2=0.9,
            theta3=0.9,
            theta4=0,
            theta5=1,
            max_levels=11,
        )
        for n, theta1 in [(1, 0.1), (2, 0.3), (3, 0.3)]
    ],
}

# Each case is (query name, row filters, columns to compare, expected rows).
CASES = [
    (
        "root_line_count",
        {"pod_uid": ["p", "silent"]},
        "n_docs n_missing line_count is_listed",
        [(21, 1, 20, False), (0, 0, 0, True)],
    ),
    (
        "next_token",
        {"log_id": [12]},
        "depth token tokens_left",
        [(1, "put", 1), (2, "a", 0), (3, "*", 0)],
    ),
    (
        "next_token_counts",
        {"pod_uid": ["p"], "path": [""]},
        "token n_votes",
        [("get", 12), ("put", 7), ("oops", 1)],
    ),
    (
        "path_frequency",
        {"path": [VALUE]},
        "token depth pf is_frequent",
        [("ok", 3, 10 / 12, True), ("bad", 3, 1 / 12, False)],
    ),
    (
        "frequent_tokens",
        {"pod_uid": ["q"], "path": [""]},
        "token pf",
        [("x", 0.4), ("y", 0.5)],
    ),
    (
        "branch_statistics",
        {"pod_uid": ["p"], "path": ["", VALUE]},
        "line_count n_votes frequent_tokens frequent_mass rare_mass",
        [(20, 20, ["get", "put"], 0.95, 0.05), (12, 11, ["ok"], 10 / 12, 1 / 12)],
    ),
    (
        "active_lines_per_level",
        {"pod_uid": ["p"]},
        "depth n_entering n_finished n_pruned n_continuing",
        [(1, 20, 0, 1, 19), (2, 19, 1, 0, 18), (3, 18, 7, 0, 11), (4, 11, 11, 0, 0)],
    ),
    (
        "route_lines",
        {"log_id": [10, 11, 19]},
        "log_id token path tokens_left",
        [
            (10, "get", GET, 2),
            (10, "u10", VALUE, 1),
            (10, "bad", STATUS, 0),
            (11, "get", GET, 0),
        ],
    ),
    ("prune_rare_lines", {}, "log_id path depth token pf", [(19, "", 1, "oops", 0.05)]),
    (
        "drop_finished_lines",
        {"log_id": [11, 12, 19]},
        "log_id path depth is_matched",
        [(11, VALUE, 2, True), (12, f"{PUT}/=a/$", 3, True)],
    ),
    (
        "variable_nodes",
        {"pod_uid": ["p", "q"]},
        "path reason line_count n_end_votes n_values",
        [
            (VALUE, "none_frequent", 12, 1, 11),
            (STATUS, "weak_single", 11, 0, 2),
            ("/<*>", "weak_branch", 10, 0, 3),
        ],
    ),
    (
        "fixed_nodes",
        {"pod_uid": ["p"]},
        "path line_count n_dropped",
        [(f"{STATUS}/$", 11, 0), (f"{PUT}/=a/$", 5, 0), (f"{PUT}/=b/$", 2, 0)],
    ),
    (
        "branch_nodes",
        {"pod_uid": ["p"]},
        "token n_branches pf branch_mass",
        [
            ("get", 2, 0.6, 0.95),
            ("put", 2, 0.35, 0.95),
            ("a", 2, 5 / 7, 1.0),
            ("b", 2, 2 / 7, 1.0),
        ],
    ),
    (
        "depth_limited_tree",
        {"pod_uid": ["r"]},
        "depth line_count n_cut",
        [(0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 2, 0), (4, 2, 1)],
    ),
    (
        "subtree_losses",
        {"app": ["shop"], "path": ["", PUT, f"{STATUS}/$"]},
        "n_nodes n_leaves height n_dropped",
        [(10, 3, 4, 1), (5, 2, 2, 0), (1, 1, 0, 0)],
    ),
    ("internal_nodes", {"pod_uid": ["q"]}, "path n_children", [("", 1), ("/<*>", 1)]),
    (
        "node_children",
        {"path": [PUT]},
        "child_tokens child_counts",
        [(["a", "b"], [5, 2])],
    ),
    (
        "node_numbering",
        {"pod_uid": ["p"], "path": ["", PUT, VALUE, f"{STATUS}/$"]},
        "node_id parent_id child_ids",
        [(0, None, [1, 2]), (2, 0, [4, 5]), (3, 1, [6]), (9, 6, [])],
    ),
    (
        "assemble_multiline_events",
        {"pod_uid": ["t"]},
        "message n_lines",
        [("boom\n at a", 2), ("\tat b", 1), (" lone", 1)],
    ),
    (
        "tree_drift",
        {"app": ["drift"], "path": [UP, OLD, NEW]},
        "drift old_count new_count old_share new_share",
        [
            ("kept", 3, 2, 0.75, 0.5),
            ("removed", 1, None, 0.25, None),
            ("added", None, 2, None, 0.5),
        ],
    ),
    (
        "release_template_changes",
        {},
        "image_tag previous_tag path drift line_count",
        [("1.10", "1.9", NEW, "added", 2), ("1.10", "1.9", OLD, "removed", 1)],
    ),
    (
        "deviant_replicas",
        {},
        "pod_uid n_peer_lines distance n_own_templates",
        [("d1", 4, 0.5, 1), ("d2", 4, 0.5, 1)],
    ),
    (
        "vanished_templates",
        {"app": ["beat"]},
        "template n_times longest_gap_us silence_us",
        [("/=tick/$", 10, 1_000_000, 3_000_000)],
    ),
    (
        "template_catalog",
        {"app": ["shop"]},
        "pattern n_lines share example",
        [
            ("get <*> <*>", 11, 0.55, "get u0 ok"),
            ("get <*>", 1, 0.05, "get"),
            ("put a", 5, 0.25, "put a"),
            ("put b", 2, 0.1, "put b"),
        ],
    ),
    (
        "template_hourly_counts",
        {"pod_uid": ["d1"]},
        "hour_start template n_lines share",
        [(START_TIME, UP, 3, 0.75), (START_TIME, OLD, 1, 0.25)],
    ),
    (
        "new_variable_values",
        {},
        "app slot_no slot_value n_known",
        [("20 zones", 1, "fresh", 20)],
    ),
    (
        "variable_top_values",
        {"app": ["timer"]},
        "value_rank slot_value share",
        [
            (1, "7", 2 / 22),
            (2, "0", 1 / 22),
            (3, "1", 1 / 22),
            (4, "10", 1 / 22),
            (5, "11", 1 / 22),
        ],
    ),
    (
        "variable_type_violations",
        {},
        "app slot_value value_type",
        [("timer", "never", "integer")],
    ),
    (
        "parser_grouping_accuracy",
        {},
        "n_labelled template_pairs event_pairs agreeing_pairs f1",
        [(6, 3, 7, 3, 0.6)],
    ),
    (
        "tune_thresholds",
        {},
        "app setting_id train_f1 test_f1",
        [("shop", 2, 4 / 6, 0.0)],
    ),
    (
        "template_transitions",
        {"from_template": [UP]},
        "to_template n_transitions probability mean_gap_ms",
        [(UP, 2, 0.5, 1500.0), (OLD, 1, 0.25, 2000.0), (NEW, 1, 0.25, 1000.0)],
    ),
    (
        "unseen_template_sequences",
        {},
        "template_1 template_2 template_3 n_runs",
        [(UP, UP, NEW, 1), (UP, NEW, NEW, 1)],
    ),
    (
        "mismatch_context",
        {},
        "message lines_before lines_after",
        [("oops", ["put a", "put b", "put b"], [])],
    ),
    (
        "request_traces",
        {},
        "apps templates duration_us",
        [
            (
                ["back", "front"],
                [f"/=got/={REQUEST_ID}/$", f"/=sent/={REQUEST_ID}/$"],
                1_000_000,
            )
        ],
    ),
    (
        "mismatch_summary",
        {"app": ["drift"]},
        "path fail_token expected n_lines n_pods",
        [("", "new", ["old", "up"], 2, 1)],
    ),
    (
        "parse_coverage_rollup",
        {"app": ["drift"]},
        "grain n_lines n_matched n_mismatched coverage",
        [("app", 4, 2, 2, 0.5), ("app_day", 4, 2, 2, 0.5)],
    ),
    (
        "stream_node_counts",
        {"app": ["drift"], "path": ["", UP, OLD]},
        "path line_count n_hits",
        [("", 4, 4), (UP, 3, 2), (OLD, 1, 0)],
    ),
    (
        "template_archive",
        {"log_id": [0, 12, 19, 20]},
        "stored_as message n_saved",
        [
            ("template", "get u0 ok", 3),
            ("template", "put a", 4),
            ("raw", "oops", 0),
            ("missing", None, 0),
        ],
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    docs = []
    for (app, pod), lines in LOGS_BY_POD.items():
        for offset_seconds, message in lines:
            ts = (
                None
                if offset_seconds is None
                else START_TIME + timedelta(seconds=offset_seconds)
            )
            k8s_metadata = {"pod": {"uid": pod}, "labels": {"app": app}}
            doc = {
                "ts": ts,
                "ingested_at": ts or START_TIME,
                "kubernetes": k8s_metadata,
                "message": message,
            }
            docs.append(doc | {"log_id": len(docs)})
    dataset_dir = tmp_path_factory.mktemp("cluster")
    for table_name, records in (TABLES | {"log_docs": docs}).items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        pq.write_table(
            pa.Table.from_pylist(records, schema), dataset_dir / f"{table_name}.parquet"
        )
    return str(dataset_dir)


@pytest.mark.parametrize(
    "name, selection, columns, expected", CASES, ids=[case[0] for case in CASES]
)
def test_query_returns_expected_rows(spark, folder, name, selection, columns, expected):
    result_df = QUERIES[name](spark, folder)
    for column, values in selection.items():
        result_df = result_df.where(col(column).isin(values))
    assert rows(result_df, *columns.split()) == sorted(expected, key=null_safe_sort_key)
