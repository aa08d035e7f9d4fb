"""Match statistics for new lines against stored trees. ``match_results`` is from ``match_lines``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from loggrove.dataset import LOG_DOCS_SCHEMA, PER_APP_LEARNER
from loggrove.functions import paths
from loggrove.jobs.stored_trees import build_first_week_trees
from loggrove.operators.learning import TreeLearner
from loggrove.operators.matching import MATCHED, MISMATCH, NO_TREE, match_lines
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize
from loggrove.sources.documents import require_message, with_origin


def summarize_mismatches(match_results: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one alert per node and unexpected token, with the node's ``expected`` tokens."""
    expected_tokens = (
        nodes.filter(col("parent_path").isNotNull())
        .groupBy("app", col("parent_path").alias("path"))
        .agg(sort_array(collect_list("token")).alias("expected"))
    )
    alerts = (
        match_results.filter(col("status") == MISMATCH)
        .groupBy("app", "path", "fail_token")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("pod_uid").alias("n_pods"),
            F.min("ts").alias("first_ts"),
            F.min("log_id").alias("example_log_id"),
        )
    )
    return lookup_join(alerts, expected_tokens, ["app", "path"], "left").select(
        "app",
        "path",
        "fail_token",
        coalesce("expected", array()).alias("expected"),
        "n_lines",
        "n_pods",
        "first_ts",
        "example_log_id",
    )


def compute_coverage_rollup(match_results: DataFrame) -> DataFrame:
    """Compute the fraction of matched lines per app and day, per app, per day and overall."""
    grains = lit(["app_day", "app", "day", "all"])
    statuses = {"n_matched": MATCHED, "n_mismatched": MISMATCH, "n_no_tree": NO_TREE}

    # Pre-aggregate to daily counts, because the cube expands each input row into four.
    daily_counts = match_results.groupBy(
        "app", col("ingested_at").cast("date").alias("log_day")
    ).agg(
        count("*").alias("n_lines"),
        *(
            count_if(col("status") == status).alias(name)
            for name, status in statuses.items()
        ),
    )
    return (
        daily_counts.cube("app", "log_day")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            *(F.sum(name).alias(name) for name in ("n_lines", *statuses)),
        )
        .select("grain", "app", "log_day", "n_lines", *statuses)
        .withColumn("coverage", col("n_matched") / col("n_lines"))
    )


def find_candidate_sources(
    docs: DataFrame, nodes: DataFrame, learner: TreeLearner
) -> DataFrame:
    """Search the per-app trees in ``nodes`` for the apps that could have emitted each line.

    An app is a candidate if the line matches its tree on a path with a non-empty literal. Returns
    each line's ``log_id``, ``n_candidates``, and the ``likely_app`` with its ``template``. Matches
    are ranked by most non-empty literals, then highest line count, then app name. ``likely_app``
    and ``template`` are null if there is no candidate.

    An inverted index avoids a cross join of lines and trees. A variable node has no siblings, so an
    app matches if and only if one of its paths matches the line in full. Paths are aggregated
    across apps and indexed by their rarest literal. Each line probes the index with its tokens and
    applies the resulting variable masks to generate the few candidate paths that it could match.
    """
    path = col("path")
    depth = col("depth")
    max_levels = learner.settings.max_levels

    def is_nonempty_literal(segment: Column) -> Column:
        return segment.startswith(paths.LITERAL) & (segment != paths.LITERAL)

    is_terminal = (
        (depth == max_levels) | path.endswith(paths.END) | path.endswith(paths.VARIABLE)
    )
    top_app = F.min(struct((-col("line_count")).alias("rank"), "app"))
    terminal_paths = materialize(
        nodes.filter(col("app").isNotNull() & is_terminal)
        .groupBy("path", "depth")
        .agg(count("*").alias("n_apps"), top_app.alias("favourite"))
    )
    index_key = ["depth", "position", "word"]
    literals = terminal_paths.select(
        "*", posexplode(paths.segments(path)).alias("position", "word")
    )
    literals = literals.filter(is_nonempty_literal(col("word")))
    literal_counts = literals.groupBy(*index_key).agg(count("*").alias("n_paths"))
    path_index = materialize(
        lookup_join(literals, literal_counts, index_key)
        .groupBy(*terminal_paths.columns)
        .agg(
            F.min(struct("n_paths", "position", "word")).alias("rarest"),
            count("*").alias("n_words"),
        )
        .select(*terminal_paths.columns, "n_words", "rarest.position", "rarest.word")
    )
    is_variable = transform(
        paths.segments(path), lambda segment: segment == paths.VARIABLE
    )
    variable_masks = path_index.select(
        *index_key, is_variable.alias("is_variable")
    ).distinct()

    lines = require_message(docs, learner.strict).select("log_id", "message")
    literal_segments = transform(
        F.slice(learner.tokenizer.tokens(), 1, max_levels),
        lambda token: concat(lit(paths.LITERAL), paths.escape(token)),
    )
    line_segments = (
        lines.withColumn(
            "votes", F.slice(array_append(literal_segments, paths.END), 1, max_levels)
        )
        .withColumn("depth", size("votes"))
        .select(
            "log_id", "votes", "depth", posexplode("votes").alias("position", "word")
        )
    )
    masked_segments = zip_with(
        "is_variable",
        "votes",
        lambda is_masked, segment: when(is_masked, paths.VARIABLE).otherwise(segment),
    )
    candidate_paths = lookup_join(line_segments, variable_masks, index_key).select(
        "log_id", "position", array_join(masked_segments, "").alias("path")
    )
    best_matches = (
        lookup_join(candidate_paths, path_index, ["path", "position"])
        .groupBy("log_id")
        .agg(
            F.sum("n_apps").alias("n_candidates"),
            F.min(struct(-col("n_words"), "favourite", "path")).alias("best"),
        )
    )
    return lines.join(best_matches, "log_id", "left").select(
        "log_id",
        zeroifnull("n_candidates").alias("n_candidates"),
        col("best.favourite.app").alias("likely_app"),
        col("best.path").alias("template"),
    )


def match_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match later lines against the stored first-week trees and report where mismatches occur."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    nodes, new_docs = build_first_week_trees(docs)
    match_results = match_lines(new_docs, nodes, PER_APP_LEARNER, ["log_id"])
    return match_results.select(
        "log_id", "app", "status", "path", "fail_depth", "fail_token"
    )


def identify_line_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the app whose tree best matches each line that has no app label."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    nodes = PER_APP_LEARNER.nodes(docs.filter(col("app").isNotNull()))
    return find_candidate_sources(
        docs.filter(col("app").isNull()), nodes, PER_APP_LEARNER
    )


def mismatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mismatches after the first week by failing node and unexpected token."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    nodes, new_docs = build_first_week_trees(docs)
    match_results = match_lines(
        new_docs, nodes, PER_APP_LEARNER, ["log_id", "pod_uid", "ts"]
    )
    return summarize_mismatches(match_results, nodes)


def parse_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-week trees' coverage of later lines, by app and day with totals."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    nodes, new_docs = build_first_week_trees(docs)
    return compute_coverage_rollup(
        match_lines(new_docs, nodes, PER_APP_LEARNER, ["ingested_at"])
    )
