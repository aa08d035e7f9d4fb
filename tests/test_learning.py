from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loggrove import Tokenizer, TreeLearner, TreeSettings, parse_lines
from loggrove.analysis.templates import parse_exhaustively
from loggrove.dataset import SCHEMAS
from loggrove.jobs.trees import run_parameter_sweep
from loggrove.session import BROADCAST_BYTES, PAGE_BYTES, SUBTREE_BYTES, session_conf
from loggrove.settings import SettingsGrid
from tests.brute_force import learn
from tests.helpers import (
    create_docs_df,
    create_df,
    get_query_plan,
    rows,
    null_safe_sort_key,
    capture_materialized_dfs,
)


def ids(n: int, pattern: str) -> list[str]:
    return [pattern.format(f"u{i}") for i in range(n)]


TEN_WORDS = "a b c d e f g h i j"
TEN_WORD_PATH = "/=a/=b/=c/=d/=e/=f/=g/=h/=i/=j"
RARE_BRANCH_MESSAGES = ["a"] * 4 + ["b"] * 4 + ["c", "d"]

# Case name -> (messages, TreeSettings overrides, expected line count per leaf path).
CASES = {
    "fixed chain": (["a b"] * 10, {}, {"/=a/=b/$": 10}),
    "exactly theta1 is rare": (ids(10, "id {} ok"), {}, {"/=id/<*>/=ok/$": 10}),
    "no minimum support": (ids(2, "id {}"), {}, {"/=id/=u0/$": 1, "/=id/=u1/$": 1}),
    "exactly theta2 is a variable": (["a"] * 9 + ["b"], {}, {"/<*>/$": 10}),
    "a fixed word drops the rare line": (["a"] * 19 + ["b"], {}, {"/=a/$": 19}),
    "a branch drops the rare line": (
        ["a"] * 10 + ["b"] * 9 + ["c"],
        {},
        {"/=a/$": 10, "/=b/$": 9},
    ),
    "weak branch": (RARE_BRANCH_MESSAGES, {}, {"/<*>/$": 10}),
    "exactly theta3 is a variable": (list("aabbbbcccd"), {}, {"/<*>/$": 10}),
    "end in a branch": (["a", "a b"] * 5, {}, {"/=a/$": 5, "/=a/=b/$": 5}),
    "ended lines dilute the next vote": (
        ["a"] * 2 + ids(8, "a {} z"),
        {},
        {"/=a/<*>/<*>/$": 8},
    ),
    "a dominant end drops the longer line": (["a"] * 19 + ["a b"], {}, {"/=a/$": 19}),
    "ten tokens get an end": ([TEN_WORDS], {}, {TEN_WORD_PATH + "/$": 1}),
    "eleven levels": ([TEN_WORDS + " k l"], {}, {TEN_WORD_PATH + "/=k": 1}),
    "an empty token is no end": (["{}", ":"] * 5, {}, {"/$": 5, "/=/$": 5}),
    "the word VAR": (ids(10, "VAR {}"), {}, {"/=VAR/<*>/$": 10}),
    "theta1": (["a"] * 9 + ["b"], {"theta1": 0.05}, {"/=a/$": 9, "/=b/$": 1}),
    "theta2": (["a"] * 9 + ["b"], {"theta2": 0.7}, {"/=a/$": 9}),
    "theta3": (RARE_BRANCH_MESSAGES, {"theta3": 0.7}, {"/=a/$": 4, "/=b/$": 4}),
    "all lines end in a variable": ([":"] * 30, {"theta2": 1.0}, {"/<*>": 30}),
    "one level": (["a b"] * 10, {"max_levels": 1}, {"/=a": 10}),
    "no level": (["a b"] * 30, {"max_levels": 0}, {"": 30}),
}


@pytest.fixture(
    scope="module", params=[SUBTREE_BYTES.default, 1900], ids=["in tasks", "by scans"]
)
def leaves_by_case(request, spark):
    """Learn all cases in one job and return their leaves. Ten lines exceed the small budget."""
    grid = SettingsGrid(
        {n: TreeSettings(**case[1]) for n, case in enumerate(CASES.values())}
    )
    lines = [
        (n, message) for n, case in enumerate(CASES.values()) for message in case[0]
    ]
    with session_conf(spark, {SUBTREE_BYTES.key: request.param}):
        docs = create_df(spark, lines, "setting_id int, message string")
        nodes = TreeLearner(["setting_id"], grid).nodes(docs).collect()
    parents = {(node.setting_id, node.parent_path) for node in nodes}
    leaves = defaultdict(list)
    for node in nodes:
        if (node.setting_id, node.path) not in parents:
            leaves[list(CASES)[node.setting_id]].append((node.path, node.line_count))
    return leaves


@pytest.mark.parametrize("case", CASES)
def test_learns_expected_leaves(leaves_by_case, case):
    assert sorted(leaves_by_case[case]) == sorted(CASES[case][2].items())


@pytest.mark.parametrize(
    ("thresholds", "flags"),
    [
        ({}, [(True, False), (True, False)]),
        ({"theta4": 1.0}, [(False, False), (False, True)]),
        ({"theta4": 0.5, "theta5": 0.4}, [(False, True), (True, False)]),
    ],
)
def test_is_optional_takes_precedence_over_is_end(spark, thresholds, flags):
    nodes = TreeLearner(settings=TreeSettings(**thresholds)).nodes(
        create_docs_df(spark, ["a", "a b"])
    )
    end_nodes = rows(nodes.filter("kind = 'end'"), "depth", "is_optional", "is_end")
    assert [node[1:] for node in end_nodes] == flags


def generate_random_messages(rng: random.Random, n_lines: int) -> list[str]:
    """Generate messages with token frequencies near the thresholds, where sampling is unreliable."""
    distributions = [
        [1],
        [89, 11],
        [91, 9],
        [45, 44, 11],
        [11, 11, 69, 9],
        [30, 70],
        [0, 1],
    ]
    position_weights = rng.choices(distributions, k=5)
    messages = []
    for _ in range(n_lines):
        words = [
            rng.choices([*"a%c"[: len(weights) - 1], str(rng.random())], weights)[0]
            for weights in position_weights
        ]
        messages.append(" ".join(words[: rng.choices([2, 3, 5], [5, 11, 84])[0]]))
    return messages


def assert_matches_brute_force(spark, messages: dict, settings: TreeSettings) -> None:
    lines = [
        (tree, *line) for tree, texts in messages.items() for line in enumerate(texts)
    ]
    docs = create_df(
        spark, lines, "tree int, log_id bigint, message string"
    ).repartition(3)
    trees = {n: learn(dict(enumerate(messages[n])), settings) for n in messages}
    learner = TreeLearner(["tree"], settings)

    expected_nodes = [
        (n, *node) for n, tree in trees.items() for node in tree.counts.items()
    ]
    assert rows(learner.nodes(docs), "tree", "path", "line_count") == sorted(
        expected_nodes, key=null_safe_sort_key
    )
    expected_assignments = [
        (n, log_id, *assignment)
        for n, tree in trees.items()
        for log_id, assignment in tree.places.items()
    ]
    assigned_df = learner.place(docs, ["log_id"])
    assert rows(assigned_df, "tree", "log_id", "path", "is_matched") == sorted(
        expected_assignments, key=null_safe_sort_key
    )


THRESHOLD_STRATEGY = st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0])


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text("ab% {", max_size=7), min_size=1, max_size=25), min_size=4
    ),
    st.builds(
        TreeSettings,
        THRESHOLD_STRATEGY,
        THRESHOLD_STRATEGY,
        THRESHOLD_STRATEGY,
        max_levels=st.integers(1, 5),
    ),
)
def test_arbitrary_lines_and_thresholds_match_brute_force(
    spark, message_groups, settings
):
    assert_matches_brute_force(spark, dict(enumerate(message_groups)), settings)


def test_subtrees_can_span_arrow_batches(spark):
    rng = random.Random(2)
    messages = {
        tree: generate_random_messages(rng, rng.choice([1, 7, 14, 60]))
        for tree in range(60)
    }
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_matches_brute_force(spark, messages, TreeSettings())


@pytest.mark.parametrize(
    "conf", [{}, {BROADCAST_BYTES.key: 0, PAGE_BYTES.key: 3000}], ids=str
)
def test_large_nodes_are_exact_despite_sampling_error(spark, conf):
    rng = random.Random(3)
    sizes = {None: 900, 0: 900, 1: 900, 2: 600, 3: 600, 4: 20, 5: 3}
    messages = {
        tree: generate_random_messages(rng, size) for tree, size in sizes.items()
    }
    with session_conf(spark, {SUBTREE_BYTES.key: 120_000, **conf}):
        assert_matches_brute_force(spark, messages, TreeSettings())


@pytest.mark.parametrize("drafts_err", [False, True])
def test_line_assignment_for_large_trees_scans_input_four_times(spark, drafts_err):
    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)
    messages = {
        tree: (
            generate_random_messages(rng, size)
            if drafts_err
            else ids(size, "get {} ok")
        )
        for tree, size in enumerate([900, 900, 900, 20, 3])
    }

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines = [
        (tree, *line) for tree, texts in messages.items() for line in enumerate(texts)
    ]
    docs = create_df(spark, lines, "tree int, log_id bigint, message string")
    with session_conf(spark, {SUBTREE_BYTES.key: 120_000}):
        assigned_df = TreeLearner(["tree"]).place(
            docs.mapInArrow(count_rows, docs.schema), ["log_id"]
        )
        actual = rows(assigned_df, "tree", "log_id", "path", "is_matched")
    trees = {n: learn(dict(enumerate(texts))) for n, texts in messages.items()}
    assert actual == sorted(
        (n, log_id, *assignment)
        for n in trees
        for log_id, assignment in trees[n].places.items()
    )
    assert rows_read.value == 4 * len(lines)


def test_skewed_tree_sizes_match_brute_force(spark):
    rng = random.Random(5)
    messages = {tree: generate_random_messages(rng, 300) for tree in range(4)} | {
        4: ids(700, "get {}")
    }
    with session_conf(spark, {SUBTREE_BYTES.key: 120_000}):
        assert_matches_brute_force(spark, messages, TreeSettings())


def test_level_by_level_learning_without_drafts_matches_default(spark):
    docs = create_docs_df(spark, ["a b c d e", "a b c x"])
    with session_conf(spark, {SUBTREE_BYTES.key: 0}):
        level_by_level_nodes = rows(TreeLearner().nodes(docs))
    assert level_by_level_nodes == rows(TreeLearner().nodes(docs))


def test_input_without_messages_yields_only_root_or_no_trees(spark):
    docs = create_docs_df(spark, [None])
    assert rows(TreeLearner().nodes(docs)) == [
        ("", None, 0, "root", "", 0, None, False, False)
    ]
    assert TreeLearner(["app"]).nodes(docs).isEmpty()


def test_strict_learning_fails_on_null_message(spark):
    with pytest.raises(Exception, match="has no message"):
        TreeLearner(strict=True).nodes(create_docs_df(spark, ["a", None])).collect()


def test_supports_composite_keys_and_non_string_messages(spark):
    docs = create_df(
        spark, [(None, "x", 7), ("x", None, 8)], "a string, b string, message int"
    )
    literal_nodes = TreeLearner(["a", "b"]).nodes(docs).filter("kind = 'literal'")
    assert rows(literal_nodes, "a", "b", "token") == [
        (None, "x", "7"),
        ("x", None, "8"),
    ]


def test_custom_delimiters_keep_slashes_and_asterisks_as_literals(spark):
    nodes = TreeLearner(tokenizer=Tokenizer(delimiters=" ")).nodes(
        create_docs_df(spark, ["/a%2F *"])
    )
    assert rows(nodes.filter("depth > 0"), "path", "kind", "token") == [
        ("/=%2Fa%252F", "literal", "/a%2F"),
        ("/=%2Fa%252F/=*", "literal", "*"),
        ("/=%2Fa%252F/=*/$", "end", "*"),
    ]


def test_line_ending_at_variable_node_extracts_no_value(spark):
    docs = create_docs_df(spark, ["a"] * 2 + ids(8, "a {} z"))
    parsed = parse_lines(docs, TreeLearner(), ["log_id", "variables"]).filter(
        "log_id IN (0, 2)"
    )
    assert rows(parsed) == [
        (0, [], "/=a/<*>", True),
        (2, ["u0", "z"], "/=a/<*>/<*>/$", True),
    ]


def test_exhaustive_parsing_assigns_every_line_a_template(spark):
    messages = ["a"] * 400 + ["b x"] * 30 + ["b y", "c", ""]
    messages += [
        f"a {text}" for text in generate_random_messages(random.Random(4), 300)
    ]
    unmatched = dict(enumerate(messages))
    expected = []
    iteration = 0
    while unmatched:
        iteration += 1
        for log_id, (path, is_matched) in learn(unmatched).places.items():
            if is_matched:
                expected.append((log_id, iteration, path))
                del unmatched[log_id]
    assert iteration >= 3
    assert rows(
        parse_exhaustively(create_docs_df(spark, messages), TreeLearner())
    ) == sorted(expected)


@pytest.mark.parametrize("n_settings", [0, 18])
def test_parameter_sweep_accepts_any_number_of_settings(spark, n_settings):
    settings_rows = [(n, 0.1, 0.9, 0.9, 0.1, 0.9, n) for n in range(n_settings)]
    docs = create_docs_df(spark, ["w " * 30])
    nodes = run_parameter_sweep(
        docs, TreeLearner(), create_df(spark, settings_rows, SCHEMAS["tree_settings"])
    )
    depths = nodes.groupBy("setting_id").agg(F.max("depth"))
    assert rows(depths) == [(n, n) for n in range(n_settings)]


@pytest.mark.parametrize(
    "budget", [SUBTREE_BYTES.default, 120_000], ids=["in tasks", "by scans"]
)
def test_parameter_sweep_tokenizes_once_for_all_settings(spark, budget):
    messages = generate_random_messages(random.Random(6), 400)
    settings_rows = [(1, 0.1, 0.9, 0.9, 0.1, 0.9, 6), (2, 0.05, 0.7, 0.8, 0.1, 0.9, 3)]
    settings_df = create_df(spark, settings_rows, SCHEMAS["tree_settings"])
    with session_conf(
        spark, {SUBTREE_BYTES.key: budget}
    ), capture_materialized_dfs() as materialized_dfs:
        nodes = run_parameter_sweep(
            create_docs_df(spark, messages).repartition(2), TreeLearner(), settings_df
        )
    trees = {
        row[0]: learn(dict(enumerate(messages)), TreeSettings(*row[1:]))
        for row in settings_rows
    }
    expected = sorted(
        (n, *node) for n, tree in trees.items() for node in tree.counts.items()
    )
    assert rows(nodes, "setting_id", "path", "line_count") == expected

    # Tokenization must precede per-setting replication, and MapInArrow must get no replicated rows.
    for plan in map(get_query_plan, [*materialized_dfs, nodes]):
        _, replication_marker, downstream_plan = plan.partition("[1,2]")
        assert "regexp_extract_all" not in downstream_plan
        assert not (replication_marker and "MapInArrow" in plan)


@pytest.mark.parametrize(
    "parameters", [{"theta1": -0.1}, {"theta3": 1.5}, {"max_levels": -1}]
)
def test_invalid_settings_are_rejected(parameters):
    with pytest.raises(ValueError, match=next(iter(parameters))):
        TreeSettings(**parameters)
