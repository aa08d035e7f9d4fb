from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from loggrove import TreeLearner, TreeSettings, match_lines
from loggrove.functions import paths
from loggrove.session import BROADCAST_BYTES, PAGE_BYTES, session_conf
from tests.brute_force import learn, match_message
from tests.helpers import create_docs_df, get_query_plan, rows
from tests.odd_rows import EDGE_CASE_MESSAGES

PER_APP_LEARNER = TreeLearner(["app"])


def test_match_reports_status_and_failure_position(spark):
    nodes = PER_APP_LEARNER.nodes(
        create_docs_df(spark, [f"get u{n} ok" for n in range(10)])
    )
    test_lines = [
        "get x ok",
        "get x bad",
        "get x",
        "get",
        "get x ok more",
        {"app": None, "message": ""},
    ]
    results_df = match_lines(
        create_docs_df(spark, [*test_lines, None]), nodes, PER_APP_LEARNER, ["log_id"]
    )
    assert rows(results_df, "log_id", "status", "path", "fail_depth", "fail_token") == [
        (0, "matched", "/=get/<*>/=ok/$", None, None),
        (1, "mismatch", "/=get/<*>", 3, "bad"),
        (2, "mismatch", "/=get/<*>", 3, "*"),
        (3, "matched", "/=get/<*>", None, None),
        (4, "mismatch", "/=get/<*>/=ok", 4, "more"),
        (5, "no_tree", None, None, None),
    ]
    assert get_query_plan(results_df).count(") BroadcastHashJoin") == 1


def test_traversal_generates_small_methods_and_does_not_pass_page_downstream(
    spark, capsys
):
    docs = create_docs_df(spark, ["w " * 40])
    learner = TreeLearner(["app"], TreeSettings(max_levels=32))
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        results_df = match_lines(docs, learner.nodes(docs), learner, ["tokens"])
        variables_df = results_df.select(
            paths.extract_variable_values(col("path"), col("tokens"))
        )
        variables_df.explain(mode="codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
    assert "_children" not in get_query_plan(variables_df).strip().split("\n\n")[-1]


def test_empty_node_table_yields_no_tree_status(spark):
    nodes = PER_APP_LEARNER.nodes(create_docs_df(spark, []))
    assert rows(
        match_lines(create_docs_df(spark, ["a"]), nodes, PER_APP_LEARNER), "status"
    ) == [("no_tree",)]


@pytest.mark.parametrize(
    "conf",
    [{}, {BROADCAST_BYTES.key: 0}, {PAGE_BYTES.key: 12_000}, {PAGE_BYTES.key: 0}],
    ids=["broadcast", "salted", "in bands", "level by level"],
)
@pytest.mark.parametrize("by", [[], ["app"]], ids=["one tree", "many trees"])
def test_traversal_matches_brute_force(spark, conf, by):
    rng = random.Random(8)
    words = ["a", "a!", "a0", "%", "$", "", "<", "\x00"]

    def make_random_line(app: str | None) -> dict:
        text = " ".join(rng.choices(words, k=rng.randrange(6)))
        return {
            "app": app if by else None,
            "message": rng.choice([text] * 90 + EDGE_CASE_MESSAGES[1:]),
        }

    apps = [None, "", "x", "y"]
    train_lines = [
        make_random_line(app)
        for app, size in zip(apps, [3, 6, 9, 60])
        for _ in range(size)
    ]
    test_lines = train_lines + [make_random_line(app) for app in apps * 100]
    trees = {}
    for app in apps:
        messages = [doc["message"] for doc in train_lines if doc["app"] == app]
        trees[app] = learn(dict(enumerate(messages))).counts
    learner = TreeLearner(by)
    with session_conf(spark, conf):
        nodes = learner.nodes(create_docs_df(spark, train_lines))
        results_df = match_lines(
            create_docs_df(spark, test_lines), nodes, learner, ["log_id"]
        )
    assert "NestedLoop" not in get_query_plan(results_df)
    assert rows(results_df.selectExpr("log_id", "path", "status = 'matched'")) == [
        (n, *match_message(trees[doc["app"]], doc["message"]))
        for n, doc in enumerate(test_lines)
    ]
