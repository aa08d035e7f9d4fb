"""Persist parser trees for later analysis and refresh them incrementally.

A tree is only usable with the tokenizer and depth limit it was learned with, so the learner is
stored in the same files, as metadata on the ``path`` column.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loggrove.dataset import (
    LAST_DAY_START,
    LOG_DOCS_SCHEMA,
    PER_APP_LEARNER,
    PER_POD_LEARNER,
    SECOND_WEEK_START,
)
from loggrove.functions.times import timestamp_ntz_literal
from loggrove.functions.tokens import Tokenizer
from loggrove.operators.learning import TreeLearner
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize, new_scratch_path
from loggrove.settings import TreeSettings
from loggrove.sources.documents import require_message, with_origin
from loggrove.sources.tables import StoredTable


def tag_with_learner(df: DataFrame, learner: TreeLearner) -> DataFrame:
    """Store the learner in the schema metadata of a node table or of lines assigned to nodes."""
    if not isinstance(learner.settings, TreeSettings):
        raise TypeError("Only a learner with a single parameter set can be stored")
    return df.withMetadata("path", {"learner": json.dumps(asdict(learner))})


def get_tagged_learner(df: DataFrame) -> TreeLearner:
    """Deserialize the learner that ``tag_with_learner`` stored in the schema metadata."""
    config = json.loads(df.schema["path"].metadata["learner"])
    settings = TreeSettings(**config["settings"])
    tokenizer = Tokenizer(**config["tokenizer"])
    return TreeLearner(tuple(config["by"]), settings, tokenizer, config["strict"])


def write_trees(nodes: DataFrame, learner: TreeLearner, folder: str) -> None:
    """Write a node table with its learner, overwriting any trees already in ``folder``."""
    StoredTable(nodes.sparkSession, folder).replace(tag_with_learner(nodes, learner))


def read_trees(spark: SparkSession, folder: str) -> tuple[DataFrame, TreeLearner]:
    """Read the node table and learner most recently written by ``write_trees``."""
    nodes = StoredTable(spark, folder).read()
    return nodes.withMetadata("path", {}), get_tagged_learner(nodes)


class TreeStore:
    """A persisted node table that relearns only the trees that received new lines."""

    def __init__(self, spark: SparkSession, folder: str, learner: TreeLearner) -> None:
        self._learner = learner
        self._table = StoredTable(spark, folder)

    def learn(self, docs: DataFrame) -> None:
        """Learn trees from ``docs`` and upsert them, replacing stored trees with the same keys."""
        nodes = self._learner.nodes(docs)
        key_cols = self._learner.by
        nodes = nodes.withColumn("is_refreshed", lit(True))
        if self._table.version() is not None:
            nodes = materialize(nodes)
            refreshed_keys = nodes.filter(col("depth") == 0).select(*key_cols)
            unchanged_nodes = lookup_join(
                self.read(), refreshed_keys, key_cols, "left_anti"
            )
            nodes = nodes.unionByName(
                unchanged_nodes.withColumn("is_refreshed", lit(False))
            )
        self._table.replace(tag_with_learner(nodes, self._learner))

    def refresh(self, all_docs: DataFrame, new_docs: DataFrame) -> None:
        """Use ``all_docs`` to relearn the trees that have at least one line in ``new_docs``."""
        key_cols = self._learner.by
        affected_keys = (
            require_message(new_docs, self._learner.strict).select(*key_cols).distinct()
        )
        lines = self._learner.at_roots(all_docs).drop("path", "depth")
        self.learn(lookup_join(lines, affected_keys, key_cols, "left_semi"))

    def read(self) -> DataFrame:
        """Read the stored nodes. ``is_refreshed`` flags those learned by the latest write."""
        return self._table.read()


def materialize_app_trees(docs: DataFrame) -> DataFrame:
    """Learn per-app trees, write them to a new folder on shared storage, and read them back."""
    folder = new_scratch_path(docs.sparkSession, "trees")
    write_trees(PER_APP_LEARNER.nodes(docs), PER_APP_LEARNER, folder)
    nodes, _ = read_trees(docs.sparkSession, folder)
    return nodes


def build_first_week_trees(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first week's materialized per-app trees and the remaining documents."""
    is_first_week = col("ts") < timestamp_ntz_literal(SECOND_WEEK_START)
    return materialize_app_trees(docs.filter(is_first_week)), docs.filter(
        col("ts").isNull() | ~is_first_week
    )


def tree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one tree per app, after a round trip through storage."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return materialize_app_trees(docs)


def refresh_stored_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored per-pod trees, relearning only pods with documents ingested on the last day."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    is_new = col("ingested_at") >= timestamp_ntz_literal(LAST_DAY_START)
    store = TreeStore(spark, new_scratch_path(spark, "trees"), PER_POD_LEARNER)
    store.learn(docs.filter(~is_new))
    store.refresh(docs, docs.filter(is_new))
    return store.read().select("pod_uid", "path", "depth", "line_count", "is_refreshed")
