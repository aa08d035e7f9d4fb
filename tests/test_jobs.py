from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from loggrove import (
    ExportSource,
    Selection,
    StoredTable,
    Tokenizer,
    TreeLearner,
    TreeSettings,
)
from loggrove.cli import main
from loggrove.dataset import SCHEMAS, WATCHED_POD_UID
from loggrove.jobs.archive import read_archive, write_archive
from loggrove.jobs.expected_sql import POD_TREE_REPORT
from loggrove.jobs.exports import InvalidExportError, DocumentStore, validate_lines
from loggrove.jobs.requests import read_requested_tree, process_build_requests
from loggrove.jobs.resumable import ResumableBuild
from loggrove.jobs.stored_trees import TreeStore
from loggrove.sources.documents import with_origin, write_by_index
from tests.helpers import create_docs_df, create_df, rows, sql, write_exports


def read(spark, path, file_format="parquet"):
    return StoredTable(spark, str(path), file_format).read()


def test_strict_validation_quarantines_invalid_lines_and_preserves_raw_text(
    spark, tmp_path
):
    valid_line = ' {"log_id": 1, "message": ""} '
    lines = create_df(
        spark,
        [("f", 1, valid_line), ("f", 2, " {"), ("f", 2, " {")],
        SCHEMAS["log_exports"],
    )
    with pytest.raises(InvalidExportError, match="1 unusable"):
        validate_lines(lines, str(tmp_path), strict=True)
    assert rows(read(spark, tmp_path / "quarantine")) == [("f", 2, " {", "malformed")]
    assert not (tmp_path / "clean").exists()

    validate_lines(lines.filter("line_no = 1"), str(tmp_path), strict=True)
    assert rows(read(spark, tmp_path / "clean", "text")) == [(valid_line,)]


def test_merging_an_export_is_idempotent(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path / "docs"))
    store.load(
        create_docs_df(spark, ["old", "old"]).selectExpr("*", "'i' AS index_name")
    )
    write_exports(
        tmp_path / "dump" / "a", (0, 1, "stale"), (1, 2, "edited"), (2, None, "new")
    )
    export_df = ExportSource(str(tmp_path / "dump")).read(spark)
    assert rows(
        store.merge(export_df), "log_id", "doc_version", "message", "outcome"
    ) == [
        (0, 1, "old", "kept"),
        (1, 2, "edited", "updated"),
        (2, 1, "new", "inserted"),
    ]
    merged = rows(store.read())
    assert rows(store.merge(export_df)) == [(*doc, "kept") for doc in merged]


def test_refresh_replaces_only_affected_trees(spark, tmp_path):
    unchanged_doc = {"pod_uid": "quiet", "message": "x"}
    docs = create_docs_df(
        spark, [unchanged_doc, "gone", {"pod_uid": "quiet"}, *["new"] * 20]
    )
    store = TreeStore(spark, str(tmp_path), TreeLearner(["pod_uid"]))
    store.learn(docs.filter("log_id < 2"))
    for _ in range(2):
        store.refresh(docs, docs.filter("log_id >= 2"))
        actual = rows(
            store.read().filter("depth = 1"), "pod_uid", "token", "is_refreshed"
        )
        assert actual == [("p", "new", True), ("quiet", "x", False)]


def test_build_resumes_after_each_depth_and_writes_lines_once(
    spark, small_dir, tmp_path
):
    docs = with_origin(spark.read.parquet(f"{small_dir}/log_docs.parquet"))
    learner = TreeLearner(["app"], TreeSettings(max_levels=5))
    ResumableBuild(spark, str(tmp_path)).start(docs, learner, stop_after=0)
    for depth in range(1, 6):
        build = ResumableBuild(spark, str(tmp_path))
        assert build.finished_depth() == depth - 1
        build.resume(stop_after=depth)
    assert set(rows(build.nodes(), "depth", "run_no")) == {(n, n + 1) for n in range(6)}
    assert rows(build.nodes().drop("run_no")) == rows(learner.nodes(docs))
    assert len(list(tmp_path.glob("lines/v*"))) == 1


def test_build_recovers_from_partially_written_level(spark, small_dir, tmp_path):
    docs = with_origin(spark.read.parquet(f"{small_dir}/log_docs.parquet"))
    learner = TreeLearner(
        ["app"], TreeSettings(0.2, max_levels=3), Tokenizer(delimiters=" =")
    )
    ResumableBuild(spark, str(tmp_path)).start(docs, learner, stop_after=2)

    # Simulate a failed write of the last level: no _SUCCESS marker and a corrupt part file.
    (level_dir,) = tmp_path.glob("levels/v00000002-*")
    (level_dir / "_SUCCESS").unlink()
    (level_dir / "part-torn.parquet").write_text("garbage")

    restarted = ResumableBuild(spark, str(tmp_path))
    assert restarted.finished_depth() == 1
    restarted.resume()
    restarted.resume()
    nodes = restarted.nodes()
    assert set(rows(nodes, "depth", "run_no")) == {(0, 1), (1, 1), (2, 2), (3, 2)}
    assert rows(nodes.drop("run_no")) == rows(learner.nodes(docs))
    with pytest.raises(FileExistsError):
        restarted.start(docs, learner)


def test_build_requests_store_trees_and_rejection_reasons(spark, small_dir, tmp_path):
    requests = [(1, "*", None, None), (2, "*/", None, "ignored"), (3, "", None, None)]
    requests_df = create_df(
        spark, [*requests, (4, "*", "colour", "red")], SCHEMAS["tree_requests"]
    )
    docs = with_origin(spark.read.parquet(f"{small_dir}/log_docs.parquet"))
    process_build_requests(docs, requests_df, str(tmp_path))

    stored_trees = [
        read_requested_tree(spark, str(tmp_path), request_id)
        for request_id in (1, 2, 3, 4)
    ]
    actual = [rows(nodes, "path", "line_count") for nodes in stored_trees]
    full_tree = rows(TreeLearner().nodes(docs), "path", "line_count")
    assert actual == [full_tree, full_tree, [("", 0)], []]
    reasons = rows(read(spark, tmp_path / "rejected"), "request_id", "reason")
    assert reasons == [(4, "unknown match field colour")]


def test_small_request_batch_prunes_unrelated_index_partitions(
    spark, small_dir, tmp_path
):
    docs = spark.read.parquet(f"{small_dir}/log_docs.parquet")
    write_by_index(docs, str(tmp_path / "docs"))
    # Corrupt the partitions that should be pruned, so that reading them fails the job.
    for file in tmp_path.glob("docs/index_name=filebeat*/part-*"):
        file.write_text("garbage")
    partitioned_df = spark.read.schema(docs.schema).parquet(str(tmp_path / "docs"))
    requests_df = create_df(
        spark, [(1, "journal-*", None, None)], SCHEMAS["tree_requests"]
    )
    actual = process_build_requests(partitioned_df, requests_df, str(tmp_path / "out"))
    expected = TreeLearner().nodes(Selection("journal-*").apply(docs))
    assert rows(actual, "path", "line_count") == rows(expected, "path", "line_count")


@pytest.mark.parametrize(
    "tokenizer", [Tokenizer(), Tokenizer(deleted="", delimiters=" ")]
)
def test_archive_round_trips_messages_and_deduplicates_literals(
    spark, tmp_path, tokenizer
):
    rng = random.Random(4)
    fragments = ["word", "%2F", "é🙂", " ", " ", "/", "\n", '"', "{}"]
    messages = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)
    ]
    lines = [
        {"app": f"a{n % 150}", "message": message} for n, message in enumerate(messages)
    ]
    lines += [{"app": None, "message": f' {{lo"g"in: u{n} done'} for n in range(30)] + [
        None
    ]
    docs = create_docs_df(spark, lines)
    learner = TreeLearner(["app"], TreeSettings(max_levels=3), tokenizer)

    write_archive(docs, learner, str(tmp_path))
    restored = read_archive(spark, str(tmp_path), ["app"])
    assert rows(restored, "log_id", "app", "message") == rows(
        docs, "log_id", "app", "message"
    )
    stored_row = (
        spark.read.parquet(str(tmp_path / "lines")).filter(col("log_id") == 600).first()
    )
    assert "u0" in stored_row["values"] and "lo" not in str(tuple(stored_row))


@pytest.mark.parametrize("n_words", [3, 20])
def test_archive_stores_insertions_only_when_needed(spark, tmp_path, n_words):
    messages = [f'{"w, " * n_words}"u{n}" done ' for n in range(30)]
    docs = create_docs_df(spark, [*messages, messages[0].replace("done", 'do"ne')])
    write_archive(
        docs, TreeLearner(["app"], TreeSettings(max_levels=n_words + 3)), str(tmp_path)
    )
    restored = read_archive(spark, str(tmp_path), ["app"]).filter(
        "stored_as = 'template'"
    )
    assert rows(restored, "log_id", "message") == rows(docs, "log_id", "message")
    stored_df = spark.read.parquet(str(tmp_path / "lines"))
    assert rows(stored_df.filter("insertions IS NOT NULL"), "log_id") == [(30,)]


def test_report_command_prints_and_writes_tree(spark, small_dir, tmp_path, capsys):
    selection_args = [
        "--index-pattern",
        "filebeat-*/",
        "--match",
        f"kubernetes.pod.uid={WATCHED_POD_UID}",
    ]
    main(
        [
            "report",
            f"{small_dir}/log_docs.parquet",
            *selection_args,
            "--output",
            str(tmp_path),
        ]
    )
    expected = "".join(
        f"{line}\n" for *_, line in rows(sql(small_dir, POD_TREE_REPORT))
    )
    assert capsys.readouterr().out == expected
    assert (
        "".join(part.read_text() for part in sorted(tmp_path.glob("*/part-*")))
        == expected
    )


def test_learn_parse_and_match_commands_are_consistent(spark, small_dir, tmp_path):
    source = f"{small_dir}/log_docs.parquet"
    common_args = [source, "--by", "team=kubernetes.namespace"]
    learner_args = ["--theta2", "0.7", "--max-levels", "6", "--delimiters", " ="]
    main(["learn", *common_args, *learner_args, "--output", f"{tmp_path}/trees"])
    main(["parse", *common_args, *learner_args, "--output", f"{tmp_path}/parsed"])
    main(
        [
            "match",
            *common_args,
            "--trees",
            f"{tmp_path}/trees",
            "--output",
            f"{tmp_path}/verdicts",
        ]
    )
    parsed = rows(
        read(spark, tmp_path / "parsed"), "log_id", "team", "template", "is_matched"
    )
    results_df = read(spark, tmp_path / "verdicts")
    assert (
        rows(results_df.selectExpr("log_id", "team", "path", "status = 'matched'"))
        == parsed
    )


def test_export_commands_overwrite_outputs_on_rerun(spark, tmp_path):
    export_dir = tmp_path / "dump"
    output_dir = tmp_path / "out"
    write_exports(export_dir / "a", (1, 1, "first"), (2, 1, None))
    main(["validate-exports", str(export_dir), "--output", str(tmp_path / "checked")])
    summary = rows(
        read(spark, tmp_path / "checked" / "summary"), "verdict", "first_line_no"
    )
    assert summary == [("no_message", 2), ("ok", 1)]

    main(["learn-exports", str(export_dir), "--output", str(output_dir)])
    write_exports(export_dir / "b", (1, 2, "second"))
    main(["learn-exports", str(export_dir), "--output", str(output_dir)])
    assert rows(read(spark, output_dir / "quarantine"), "file_name", "verdict") == [
        ("a", "no_message")
    ]
    assert rows(read(spark, output_dir / "report"), "label") == [
        ("Node:0  1 [ 1 ]",),
        ("Node:1 second 1 [ 2 ]",),
    ]


def test_queries_can_be_listed_and_run(spark, small_dir, capsys):
    main(["list"])
    assert "root_line_count" in capsys.readouterr().out
    main(["query", "root_line_count", small_dir])
    assert "n_missing" in capsys.readouterr().out
