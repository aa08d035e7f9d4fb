"""Tests for inferring call edges from healthy requests and finding shortest paths of any length."""

from __future__ import annotations

import random

from loggrove.analysis.dependencies import build_dependency_map
from loggrove.relational.reachability import all_pairs_shortest_paths
from tests.helpers import START_TIME, create_docs_df, create_df, rows


def make_request_lines(request_id: int, apps: str, **fields: object) -> list[dict]:
    """Return one synthetic log line per letter in `apps`. Uppercase marks a failing app."""
    streams = {True: "stderr", False: None}
    common_fields = {"message": f"got req-{request_id:012x}"} | fields
    return [
        {"app": app.lower(), "log_stream": streams[app.isupper()]} | common_fields
        for app in apps
    ]


def test_call_direction_follows_majority_of_healthy_requests(spark):
    lines = (
        make_request_lines(1, "abab", ts=START_TIME)
        + make_request_lines(2, "abc")
        + make_request_lines(3, "ba")
        + make_request_lines(4, "ca")
    )
    lines += make_request_lines(5, "cd") + make_request_lines(6, "dc")
    lines += (
        make_request_lines(7, "eCAAb")
        + make_request_lines(8, "AC")
        + make_request_lines(8, "B", ts=None)
    )
    lines += make_request_lines(
        9, "x", message="req-00000000000a,req-00000000000b req-00000000000cd"
    )
    lines += (
        make_request_lines(10, "y")
        + make_request_lines(11, "y")
        + make_request_lines(12, "z")
        + make_request_lines(10, "Z", app=None)
    )
    assert rows(build_dependency_map(create_docs_df(spark, lines))) == [
        ("a", "b", 1, 2, 0),
        ("a", "c", 2, 0, 2),
        ("b", "a", 2, 1, 0),
        ("b", "c", 1, 1, 0),
        ("c", "a", 1, 1, 2),
        ("c", "b", 2, 0, 0),
        ("x", "y", 1, 2, 0),
    ]
    assert rows(build_dependency_map(create_docs_df(spark, []))) == []


def test_shortest_paths_match_bfs_from_every_vertex(spark):
    rng = random.Random(6)
    edges = [(n, n + 1) for n in range(90)] + [(0, 0), (0, 1)]
    edges += [(rng.randrange(30), rng.randrange(30)) for _ in range(12)]
    expected = []
    for start in range(91):
        hops, queue = {start: 0}, [start]
        for vertex in queue:
            for b in {b for a, b in edges if a == vertex} - hops.keys():
                hops[b] = hops[vertex] + 1
                queue.append(b)
        expected += [(start, b, n_hops) for b, n_hops in hops.items() if n_hops]
    assert rows(
        all_pairs_shortest_paths(create_df(spark, edges, "a int, b int"))
    ) == sorted(expected)
