"""Learn parser trees per pod or app, with custom tokenizers, sampling or parameter sweeps."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from loggrove.dataset import (
    LOG_DOCS_SCHEMA,
    PER_APP_LEARNER,
    PER_POD_LEARNER,
    TREE_SETTINGS_SCHEMA,
    WATCHED_POD_UID,
)
from loggrove.functions.tokens import ASCII_WHITESPACE, ISO_TIMESTAMP, Tokenizer
from loggrove.jobs.report import number_nodes
from loggrove.operators.learning import TreeLearner
from loggrove.relational.sequences import sample_per_group
from loggrove.session import materialize
from loggrove.settings import SettingsGrid, TreeSettings
from loggrove.sources.documents import (
    POD_FIELD,
    Selection,
    require_message,
    with_origin,
)

_SETTINGS_PER_BUILD = 16


def run_parameter_sweep(
    docs: DataFrame,
    learner: TreeLearner,
    settings_df: DataFrame,
    build_fn: Callable[[TreeLearner, DataFrame], DataFrame] = TreeLearner.nodes,
) -> DataFrame:
    """Run ``build_fn`` for each row of ``settings_df`` and union the results, keyed by ``setting_id``.

    ``settings_df`` has ``setting_id`` and the fields of ``TreeSettings``. Its rows are job parameters:
    the driver fetches them in small batches, and each batch shares one shuffle of the documents.
    """
    field_names = [field.name for field in fields(TreeSettings)]
    settings_rows = settings_df.select("setting_id", *field_names).toLocalIterator()

    def build_batch(batch: tuple) -> DataFrame:
        grid = SettingsGrid({row[0]: TreeSettings(*row[1:]) for row in batch})
        grid_learner = replace(learner, by=[grid.key, *learner.by], settings=grid)
        return build_fn(grid_learner, docs.withColumn(grid.key, lit(None).cast("long")))

    results = [
        build_batch(batch)
        for batch in itertools.batched(settings_rows, _SETTINGS_PER_BUILD)
    ]
    return reduce(DataFrame.unionByName, results or [build_batch(())])


def learn_sampled_trees(
    docs: DataFrame, learner: TreeLearner, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Learn each tree from a uniform sample of its lines, for quick exploration.

    Each node has its ``sample_count``, the tree's exact ``n_lines``, and ``est_count``: the
    sample count extrapolated to all lines.
    """
    lines = require_message(docs, learner.strict).select(
        *learner.by, "log_id", "message"
    )
    sample = materialize(
        sample_per_group(lines, learner.by, "log_id", sample_size, seed)
    )
    n_lines = col("group_size")
    n_sampled = least(n_lines, lit(sample_size))
    return (
        replace(learner, by=[*learner.by, "group_size"])
        .nodes(sample)
        .select(
            *learner.by,
            "path",
            n_lines.alias("n_lines"),
            col("line_count").alias("sample_count"),
            (col("line_count") * n_lines / n_sampled).alias("est_count"),
        )
    )


def parser_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watched pod's tree as a numbered node table."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    selection = Selection(match_field=POD_FIELD, match_value=WATCHED_POD_UID)
    nodes = TreeLearner().nodes(selection.apply(docs))
    path_col, parent_path_col, *other_cols = nodes.columns
    return number_nodes(nodes, []).select(
        path_col, parent_path_col, "node_id", *other_cols
    )


def parser_tree_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn one tree per pod in a single job."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return PER_POD_LEARNER.nodes(docs)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn one tree for each combination of app and parameter set."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    settings_df = spark.read.schema(TREE_SETTINGS_SCHEMA).parquet(
        f"{data_dir}/tree_settings.parquet"
    )
    return run_parameter_sweep(docs, PER_APP_LEARNER, settings_df).select(
        "setting_id", "app", "path", "depth", "line_count", "is_optional", "is_end"
    )


def custom_tokenizer_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn per-app trees, splitting key=value pairs but keeping paths and times as single tokens."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    tokenizer = Tokenizer(deleted='{}[]"', delimiters="=," + ASCII_WHITESPACE)
    nodes = replace(PER_APP_LEARNER, tokenizer=tokenizer).nodes(docs)
    return nodes.select("app", "path", "kind", "token", "line_count")


def timestamp_stripped_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn per-app trees, stripping leading timestamps so they do not count towards the depth."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    learner = replace(
        PER_APP_LEARNER, tokenizer=Tokenizer(prefix_pattern=ISO_TIMESTAMP)
    )
    return learner.nodes(docs).select("app", "path", "depth", "line_count")


def deep_parser_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn per-app trees of up to 32 levels, so that long lines get complete templates."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    learner = replace(PER_APP_LEARNER, settings=TreeSettings(max_levels=32))
    return learner.nodes(docs).select("app", "path", "depth", "line_count")


def sampled_parser_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn per-app trees from 1,000 sampled lines each and extrapolate counts to the whole app."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    nodes = learn_sampled_trees(docs, PER_APP_LEARNER)
    return nodes.withColumnRenamed("n_lines", "app_lines")
