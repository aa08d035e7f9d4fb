"""Boundary tests for session detection. All log lines are synthetic."""

from __future__ import annotations

from loggrove.analysis.sessions import find_sessions
from loggrove.session import IterationTable, materialize_as_table
from tests.helpers import create_df, rows, capture_materialized_dfs

SCHEMA = (
    "log_id bigint, app string, pod_uid string, template string, variables array<string>,"
    " is_matched boolean"
)


def make_line(
    template: str, *values: object, app="shop", pod="p", is_matched=True
) -> tuple:
    return app, pod, template, [str(value) for value in values], is_matched


def find_sessions_from_lines(spark, lines: list[tuple]):
    return find_sessions(
        create_df(spark, [(n, *line) for n, line in enumerate(lines)], SCHEMA)
    )


def test_session_missing_common_step_is_incomplete(spark, limits):
    def make_job_lines(app: str, n_complete: int) -> list[tuple]:
        steps = [
            (step, n)
            for n in range(n_complete + 2)
            for step in ("begin", "work", "énd")
        ]
        return [
            make_line(step, n, "ok", app=app)
            for step, n in steps
            if n >= 2 or step != "énd"
        ]

    unrelated_lines = [
        make_line("énd", 0, **overrides)
        for overrides in ({"pod": "q"}, {"pod": None}, {"app": None})
    ]
    unrelated_lines.append(make_line("énd", 0, is_matched=False))
    sessions = find_sessions_from_lines(
        spark,
        make_job_lines("shop", 20)
        + make_job_lines("bank", 19)
        + unrelated_lines
        + [make_line("work", 0)],
    )
    session_types = sessions.select(
        "app", "templates", "n_alike", "is_incomplete"
    ).distinct()
    assert rows(session_types) == [
        ("bank", ["begin", "work"], 2, False),
        ("bank", ["begin", "work", "énd"], 19, False),
        ("shop", ["begin", "work"], 2, True),
        ("shop", ["begin", "work", "énd"], 20, False),
    ]
    assert rows(sessions.filter("is_incomplete"), "session_id", "n_lines") == [
        (0, 3),
        (2, 2),
    ]


def test_identifier_and_link_threshold_boundaries(spark):
    cases = {
        "ten values": (range(10), range(10)),
        "nine values": (range(9), range(9)),
        "four in five distinct": (range(12), [*range(12), 0, 1, 2]),
        "fewer distinct": (range(12), [*range(12), 0, 1, 2, 3]),
        "over half shared": (range(10), range(4, 90)),
        "half shared": (range(10), range(5, 90)),
    }
    lines = [
        make_line(template, value, app=app)
        for app, slots in cases.items()
        for template, values in zip("ab", slots)
        for value in values
    ]
    lines += [
        make_line("a", value, value, app="one template") for value in [*range(20), 0]
    ]
    assert rows(find_sessions_from_lines(spark, lines).groupBy("app").count()) == [
        ("four in five distinct", 12),
        ("over half shared", 6),
        ("ten values", 10),
    ]


def test_sessions_merge_transitively_but_not_across_unlinked_slots(spark):
    chain = [make_line("ab"[n % 2], f"x{n}", f"x{n + 1}") for n in range(200)]
    cd_lines = [make_line(template, value) for template in "cd" for value in range(10)]
    ef_lines = [
        make_line(template, value) for template in "ef" for value in range(9, 19)
    ]
    counts = (
        find_sessions_from_lines(spark, chain + cd_lines + ef_lines)
        .groupBy("templates", "n_lines")
        .count()
    )
    assert rows(counts) == [
        (["a", "b"], 200, 1),
        (["c", "d"], 2, 10),
        (["e", "f"], 2, 10),
    ]


def test_session_includes_all_lines_with_repeated_value(spark, limits):
    lines = [make_line(template, value) for template in "ab" for value in range(40)]
    lines += [make_line("b", value) for value in (0, 1, 1, 2, 2, 2, 2)]
    sessions = find_sessions_from_lines(spark, lines).filter("n_lines > 2")
    assert rows(sessions, "session_id", "n_lines") == [(0, 3), (1, 4), (2, 6)]


def test_template_and_pod_names_are_not_materialized_per_value(spark, monkeypatch):
    # Retain the output of earlier iterations so that it can be collected below.
    monkeypatch.setattr(IterationTable, "replace", staticmethod(materialize_as_table))
    steps = ("named begin", "named end")
    lines = [
        make_line(step, n, f"x{n}", pod="named pod")
        for step in steps
        for n in range(100)
    ]
    with capture_materialized_dfs() as materialized_dfs:
        assert find_sessions_from_lines(spark, lines).count() == 100
    n_rows_with_names = sum(
        "named" in str(row) for df in materialized_dfs for row in df.collect()
    )
    assert n_rows_with_names < 1.2 * len(lines)


def test_empty_input_returns_no_sessions(spark):
    assert rows(find_sessions_from_lines(spark, [])) == []
