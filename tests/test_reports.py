from __future__ import annotations

import json

from loggrove import StoredTable, TreeLearner, level_report, match_lines
from loggrove.dataset import PER_APP_LEARNER
from loggrove.jobs.expected_sql import TREE_TABLE
from loggrove.jobs.merging import merge_branches, merge_similar_branches
from loggrove.jobs.report import export_parser_models, write_models, store_reports
from loggrove.jobs.trees import parser_tree_per_source
from loggrove.session import session_conf
from loggrove.sources.documents import with_origin
from tests.brute_force import learn, get_path_segment
from tests.helpers import (
    create_docs_df,
    load_messages_by_app,
    rows,
    null_safe_sort_key,
    sql,
    read_stored_rows,
)


def test_report_lists_internal_nodes_breadth_first(spark):
    report = level_report(
        TreeLearner().nodes(create_docs_df(spark, ["a", "a b"] * 5)), []
    )
    assert rows(report, "node_id", "report_line") == [
        (0, "(0,Node:0  10 [ 1 ])"),
        (1, "(1,Node:1 a 10 [ 2 3 ])"),
        (3, "(2,Node:3 b 5 [ 4 ])"),
    ]


def test_report_is_empty_for_root_only_tree(spark):
    assert level_report(TreeLearner().nodes(create_docs_df(spark, [])), []).isEmpty()


def test_stored_reports_are_sorted_by_tree_and_node_id(spark, small_dir, tmp_path):
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store_reports(
            parser_tree_per_source(spark, small_dir), ["pod_uid"], str(tmp_path)
        )
    stored_keys = [
        (row["pod_uid"], row["node_id"]) for row in read_stored_rows(tmp_path)
    ]
    assert len(stored_keys) > 100
    assert stored_keys == sorted(stored_keys, key=null_safe_sort_key)


def flatten(node: dict, path: str = ""):
    assert set(node) == {"kind", "token", "line_count", "children"}
    sort_keys = [
        (child["kind"] != "end", child["token"].encode()) for child in node["children"]
    ]
    assert sort_keys == sorted(sort_keys)
    yield path, node["kind"], node["token"], node["line_count"]
    for child in node["children"]:
        segment = get_path_segment([child["token"]], 0)
        yield from flatten(
            child, path + {"variable": "/<*>", "end": "/$"}.get(child["kind"], segment)
        )


def test_exported_models_round_trip_to_node_table(spark, data_dir):
    flattened = []
    for app, n_nodes, max_depth, n_lines, model_json in rows(
        export_parser_models(spark, data_dir)
    ):
        nodes = list(flatten(json.loads(model_json)))
        assert (n_nodes, n_lines) == (len(nodes), nodes[0][3])
        assert max_depth == max(path.count("/") for path, *_ in nodes)
        flattened += [(app, *node) for node in nodes]
    tree_table = sql(data_dir, TREE_TABLE)
    expected = rows(tree_table, "app", "path", "kind", "token", "line_count")
    assert sorted(flattened, key=null_safe_sort_key) == expected


def test_models_are_stored_as_one_json_line_per_tree(spark, tmp_path):
    docs = create_docs_df(spark, ["a", {"app": None, "message": "b"}])
    write_models(TreeLearner(["app"]).nodes(docs), ["app"], str(tmp_path))
    records = [
        json.loads(line)
        for (line,) in rows(StoredTable(spark, str(tmp_path), "text").read())
    ]
    first_tokens = {
        record["app"]: record["model"]["children"][0]["token"] for record in records
    }
    assert first_tokens == {"shop": "a", None: "b"}


def test_merges_only_similar_branches_at_every_depth(spark):
    requests = [
        f"{verb} item {zone} done"
        for verb in ("GET", "P|T")
        for zone in ("eu", "us", "%")
    ]
    nodes = TreeLearner().nodes(
        create_docs_df(spark, [*requests, "stop now", "stop now"])
    )
    assert rows(
        merge_branches(nodes, []), "path", "kind", "words", "line_count", "n_merged"
    ) == [
        ("", "root", [], 8, 1),
        ("/(GET|P%7CT)", "choice", ["GET", "P|T"], 6, 2),
        ("/(GET|P%7CT)/=item", "literal", ["item"], 6, 2),
        ("/(GET|P%7CT)/=item/(%25|eu|us)", "choice", ["%", "eu", "us"], 6, 6),
        ("/(GET|P%7CT)/=item/(%25|eu|us)/=done", "literal", ["done"], 6, 6),
        ("/(GET|P%7CT)/=item/(%25|eu|us)/=done/$", "end", [], 6, 6),
        ("/=stop", "literal", ["stop"], 2, 1),
        ("/=stop/=now", "literal", ["now"], 2, 1),
        ("/=stop/=now/$", "end", [], 2, 1),
    ]


def test_merged_trees_are_smaller_and_preserve_original_paths(spark, data_dir):
    merged = merge_similar_branches(spark, data_dir).collect()
    child_paths = {}
    for node in merged:
        markers = {"variable": ["/<*>"], "end": ["/$"]}.get(node.kind, [])
        for segment in markers + [get_path_segment([word], 0) for word in node.words]:
            assert (
                child_paths.setdefault((node.app, node.parent_path, segment), node.path)
                == node.path
            )

    totals = {(node.app, node.path): [0, 0] for node in merged}
    for app, messages in load_messages_by_app(data_dir).items():
        for path, count in learn(messages).counts.items():
            merged_path = ""
            for segment in path.split("/")[1:]:
                merged_path = child_paths[app, merged_path, f"/{segment}"]
            totals[app, merged_path][0] += count
            totals[app, merged_path][1] += 1
    assert totals == {
        (node.app, node.path): [node.line_count, node.n_merged] for node in merged
    }
    assert len(merged) < 0.95 * sum(node.n_merged for node in merged)


def test_matched_lines_still_match_after_merging(spark, data_dir):
    docs = with_origin(spark.read.parquet(f"{data_dir}/log_docs.parquet"))
    before, after = (
        set(
            rows(
                match_lines(docs, nodes, PER_APP_LEARNER, ["log_id"]),
                "log_id",
                "status",
            )
        )
        for nodes in (
            PER_APP_LEARNER.nodes(docs),
            merge_similar_branches(spark, data_dir),
        )
    )
    assert {row for row in before if row[1] == "matched"} <= after


def test_merge_never_makes_variable_and_literal_siblings(spark):
    lines = ["get a b x"] * 12 + [f"put a b u{n}" for n in range(12)]
    nodes = TreeLearner().nodes(create_docs_df(spark, lines))
    assert rows(merge_branches(nodes, [], threshold=0.3), "path") == rows(nodes, "path")
