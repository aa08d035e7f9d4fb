"""Streaming jobs that update their parser trees after every micro-batch or once a day.

A tree's *vote counts* aggregate the votes of all its lines at each node: exactly for values that
are child nodes, and by hash bucket for all others. The number of rows per node is bounded, and the
counts are additive across sets of lines. A tree can therefore be updated incrementally from new
lines alone, as long as they cannot have changed its structure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    inline,
    lag,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from loggrove.dataset import LOG_DOCS_SCHEMA, PER_APP_LEARNER
from loggrove.operators import votes
from loggrove.operators.learning import TreeLearner
from loggrove.operators.matching import MISMATCH, NO_TREE, match_lines
from loggrove.operators.nodes import build_node_table
from loggrove.relational.joins import null_safe_join, hash_keys, lookup_join
from loggrove.session import AQE_CONF, materialize, new_scratch_path, session_conf
from loggrove.sources.documents import require_message, with_origin
from loggrove.sources.tables import BatchDirectories, StoredTable
from loggrove.streaming.base import (
    ROCKSDB_STATE_STORE_CONF,
    ForeachBatchJob,
    replay_documents,
)
from loggrove.streaming.state import replay_immature_group_lines

# Number of hash partitions for mature trees' lines and vote counts. Few trees share a partition.
_SHELVES = 4096


class TreeRefreshJob(ForeachBatchJob):
    """After each micro-batch, publishes the same trees as a full recompute over all lines so far.

    A new line can change any fork decision and reroute earlier lines, so all lines are retained.
    An immature tree keeps its lines in the state store and is relearned whenever it gets new ones.
    Once it reaches ``mature_lines``, a tree keeps vote counts and is updated from the batch alone.
    Its lines are written to Parquet and read back only if a fork decision may have changed. Lines
    and vote counts are hash-partitioned by tree key, and a batch only accesses its own partitions.
    """

    conf = ROCKSDB_STATE_STORE_CONF

    def __init__(
        self,
        docs: DataFrame,
        folder: str,
        learner: TreeLearner,
        mature_lines: int = 1_000,
    ) -> None:
        lines = require_message(docs, learner.strict).select(
            *learner.by, "log_id", "message"
        )
        replayed_lines = replay_immature_group_lines(lines, learner.by, mature_lines)
        super().__init__(
            lines.unionByName(replayed_lines, allowMissingColumns=True), folder
        )
        self._learner = learner
        self._mature_lines = mature_lines
        self._shelf = pmod(hash_keys(learner.by), lit(_SHELVES))
        self._lines = BatchDirectories(self.spark, f"{folder}/lines")
        self._tallies = BatchDirectories(self.spark, f"{folder}/tallies")
        self._trees = BatchDirectories(self.spark, f"{folder}/trees")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Refresh the trees from the vote counts of earlier batches, so replays are idempotent."""
        # Materializing the batch commits the streaming state; the rest is ordinary batch processing.
        batch = materialize(batch)
        with session_conf(batch.sparkSession, AQE_CONF):
            self._refresh(batch, batch_id)

    def result(self) -> DataFrame:
        nodes, by = self._trees.read(), self._learner.by
        roots = nodes.filter(col("depth") == 0)
        latest_batches = roots.groupBy(*by).agg(F.max("batch_id").alias("batch_id"))
        return lookup_join(nodes, latest_batches, [*by, "batch_id"], "left_semi").drop(
            "batch_id"
        )

    def _refresh(self, batch: DataFrame, batch_id: int) -> None:
        learner, by = self._learner, self._learner.by
        batch_keys = materialize(
            batch.select(*by).distinct().withColumn("_is_touched", lit(True))
        )
        stored_counts = self._tallies.read_last_parts(
            self._shelves_of(batch_keys), before=batch_id
        )
        lines = batch
        updated_trees = []
        count_dfs = []
        mature_keys = batch.select(*by).limit(0)

        if stored_counts is not None:
            stored_counts = materialize(
                lookup_join(stored_counts, batch_keys, by, "left")
            )
            prior_counts = stored_counts.filter(col("_is_touched")).drop("_is_touched")
            updated_counts = materialize(
                update_stable_tree_counts(prior_counts, batch, learner)
            )
            updated_trees.append(updated_counts.drop("votes"))
            # A partition is rewritten in full, so its unchanged trees must be carried forward.
            count_dfs += [
                updated_counts,
                stored_counts.filter(col("_is_touched").isNull()).drop("_is_touched"),
            ]

            # The batch has all lines of its immature trees. Mature trees need history only if stale.
            mature_keys = _get_tree_keys(prior_counts, by)
            stable_keys = _get_tree_keys(updated_counts, by)
            stale_keys = materialize(
                null_safe_join(mature_keys, stable_keys, by, "left_anti")
            )
            lines = lookup_join(batch, stable_keys, by, "left_anti")
            if partitions := self._shelves_of(stale_keys):
                history = self._lines.read_parts(
                    partitions, batch.schema, before=batch_id
                )
                # Materialize: history has a file per batch, and learning and counting scan it repeatedly.
                lines = lines.unionByName(
                    materialize(lookup_join(history, stale_keys, by, "left_semi"))
                )

        relearned = materialize(learner.nodes(lines).filter(col("line_count") > 0))
        trees = reduce(DataFrame.unionByName, updated_trees, relearned)
        self._trees.write(
            trees.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )

        new_mature_keys = _get_tree_keys(
            relearned.filter(col("line_count") >= self._mature_lines), by
        )
        mature_keys = materialize(mature_keys.union(new_mature_keys).distinct())
        if not mature_keys.isEmpty():
            self._lines.write(
                lookup_join(batch, mature_keys, by, "left_semi"), batch_id, self._shelf
            )
            nodes = lookup_join(relearned, mature_keys, by, "left_semi")
            if not nodes.isEmpty():
                count_dfs.append(
                    attach_vote_counts(nodes, count_votes(lines, nodes, learner), by)
                )
            self._tallies.write(
                reduce(DataFrame.unionByName, count_dfs), batch_id, self._shelf
            )

    def _shelves_of(self, trees: DataFrame) -> list[int]:
        return [
            partition for (partition,) in trees.select(self._shelf).distinct().collect()
        ]


def update_stable_tree_counts(
    nodes_with_votes: DataFrame, docs: DataFrame, learner: TreeLearner
) -> DataFrame:
    """Add ``docs`` to the output of ``attach_vote_counts``, keeping only provably stable trees."""
    nodes = nodes_with_votes.drop("votes")
    prior_counts = nodes_with_votes.select(
        *learner.by, "path", "depth", inline("votes")
    )
    vote_counts = materialize(
        merge_vote_counts(prior_counts, count_votes(docs, nodes, learner))
    )
    return attach_vote_counts(
        get_stable_trees(vote_counts, nodes, learner), vote_counts, learner.by
    )


def attach_vote_counts(
    nodes: DataFrame, vote_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Attach each node's vote counts as the array column ``votes``."""
    votes_col = collect_list(struct("segment", "n_votes")).alias("votes")
    return null_safe_join(
        nodes, vote_counts.groupBy(*by, "path").agg(votes_col), [*by, "path"], "left"
    )


def count_votes(docs: DataFrame, nodes: DataFrame, learner: TreeLearner) -> DataFrame:
    """Count the votes of the lines in ``docs``, skipping those without a tree in ``nodes``."""
    match_results = match_lines(docs, nodes, learner, ["tokens"]).filter(
        col("status") != NO_TREE
    )
    return votes.count_bucketed_votes(
        match_results, learner.by, learner.settings, is_pooled=lit(True)
    )


def merge_vote_counts(first: DataFrame, second: DataFrame) -> DataFrame:
    """Sum the vote counts of two sets of lines."""
    keys = first.drop("n_votes").columns
    return (
        first.unionByName(second).groupBy(*keys).agg(F.sum("n_votes").alias("n_votes"))
    )


def get_stable_trees(
    vote_counts: DataFrame, nodes: DataFrame, learner: TreeLearner
) -> DataFrame:
    """Return the updated nodes of trees whose vote counts prove their structure is unchanged."""
    by = learner.by
    counts = votes.with_line_counts(vote_counts, by)
    summaries = materialize(votes.summarize_votes(counts, by, learner.settings))
    updated_nodes = build_node_table(
        votes.decide_forks(summaries, by, learner.settings), by, learner.settings
    )

    all_paths = updated_nodes.select(*by, "path").unionByName(nodes.select(*by, "path"))
    changed_keys = (
        all_paths.groupBy(*by, "path").count().filter(col("count") == 1).select(*by)
    )
    inexact_keys = summaries.filter(~votes.is_fork_exact(learner.settings)).select(*by)
    return lookup_join(
        updated_nodes,
        changed_keys.unionByName(inexact_keys).distinct(),
        by,
        "left_anti",
    )


class DailyRelearningJob(ForeachBatchJob):
    """Matches each day's lines against their key's tree from the latest earlier day that has one.

    A line's day is the date of its ``ingested_at``. A day closes when a line from a later day
    arrives; its trees are then learned and stored in a table for that ``model_day``. With in-order
    data, each line is matched once and a batch reads only the day partitions it needs. A late line
    for a closed day triggers reprocessing from that day onward.
    """

    def __init__(self, docs: DataFrame, folder: str, learner: TreeLearner) -> None:
        day = col("ingested_at").cast("date").alias("log_day")
        lines = require_message(docs, learner.strict).select(
            *learner.by, day, "log_id", "message"
        )
        super().__init__(lines, folder)
        self._by = list(learner.by)
        self._day = [*learner.by, "log_day"]
        self._learner = replace(learner, by=[*learner.by, "model_day"])
        self._history = BatchDirectories(self.spark, f"{folder}/lines")
        self._counts = BatchDirectories(self.spark, f"{folder}/counts")
        # Each tree's latest count row has the only two days in-order lines need: log_day and model_day.
        self._newest = BatchDirectories(self.spark, f"{folder}/newest")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        day = col("log_day")
        batch_path = self._history.write(batch, batch_id, day)
        stored_batch = self.spark.read.schema(batch.schema).parquet(batch_path)
        latest_counts = self._newest.read(batch_id - 1) if batch_id else None
        open_day = latest_counts.agg(F.max(day)).first()[0] if batch_id else None
        batch_days = map(date.fromisoformat, self._history.part_values(batch_id))
        affected_days = [d for d in (*batch_days, open_day) if d]
        first_day = min(affected_days, default=date.max)
        last_day = max(affected_days, default=date.max)

        learned = empty_days = batch.select(*self._day).limit(0)
        if first_day < last_day:
            days = (
                first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
            )
            history = self._history.read_parts(days, batch.schema, before=batch_id + 1)
            learned = self._store_models(history.filter(day < last_day))
        # The last day has no trees yet, and the open day's trees also cover earlier batches.
        get_days = partial(
            self._days_of,
            learned=learned,
            partial_days=[open_day or last_day, last_day],
        )
        if open_day is None:
            counts = self._judge(batch, get_days(stored_batch), empty_days)
        elif first_day < open_day:
            counts = self._judge(
                history, get_days(history), self._counts.read().select(*self._day)
            )
        else:
            known_days = explode(array_compact(array("log_day", "model_day"))).alias(
                "log_day"
            )
            counts = self._judge(
                batch,
                get_days(stored_batch),
                latest_counts.select(*self._by, known_days),
            )
            counts = self._summed(
                counts.unionByName(latest_counts.filter(day == open_day))
            )

        counts = materialize(counts)
        self._counts.write(
            counts.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
        if latest_counts is not None:
            counts = counts.unionByName(
                null_safe_join(latest_counts, counts, self._by, "left_anti")
            )
        self._newest.write(_get_latest_by_key(counts, self._by, "log_day"), batch_id)

    def result(self) -> DataFrame:
        return _get_latest_by_key(self._counts.read(), self._day, "batch_id").drop(
            "batch_id"
        )

    def models(self, day: date) -> StoredTable:
        """Return the node table of a closed day's trees."""
        return StoredTable(self.spark, f"{self.folder}/models/{day}")

    def _store_models(self, lines: DataFrame) -> DataFrame:
        """Learn and store each day's trees, and return each tree's key and ``log_day``."""
        nodes = materialize(
            self._learner.nodes(lines.withColumnRenamed("log_day", "model_day"))
        )
        for (day,) in nodes.select("model_day").distinct().collect():
            self.models(day).replace(nodes.filter(col("model_day") == day))
        return _get_tree_keys(nodes, self._learner.by).withColumnRenamed(
            "model_day", "log_day"
        )

    def _days_of(
        self, lines: DataFrame, learned: DataFrame, partial_days: list[date]
    ) -> DataFrame:
        """Return the tree keys and days of day-partitioned ``lines``, without deduplicating.

        For complete days these come from the newly ``learned`` trees, so those partitions are pruned.
        """
        is_partial = col("log_day").isin(partial_days) | col("log_day").isNull()
        return (
            lines.filter(is_partial)
            .select(*self._day)
            .unionByName(learned.filter(~is_partial))
        )

    def _judge(
        self, lines: DataFrame, days: DataFrame, earlier_days: DataFrame
    ) -> DataFrame:
        """Count lines and mismatches per tree and day, given the lines' days and earlier days."""
        previous_day = lag("log_day").over(
            Window.partitionBy(*self._by).orderBy("log_day")
        )
        model_day_lookup = materialize(
            days.withColumn("is_judged", lit(True))
            .unionByName(earlier_days, allowMissingColumns=True)
            .groupBy(*self._day)
            .agg(F.max("is_judged").alias("is_judged"))
            .withColumn("model_day", previous_day)
            .filter(col("is_judged"))
            .drop("is_judged")
        )
        lines_with_model_day = lookup_join(lines, model_day_lookup, self._day)
        match_results = lines_with_model_day.withColumn("status", lit(NO_TREE))
        if (
            model_days := model_day_lookup.select("model_day")
            .dropna()
            .distinct()
            .collect()
        ):
            nodes = reduce(
                DataFrame.union, (self.models(day).read() for (day,) in model_days)
            )
            match_results = match_lines(
                lines_with_model_day, nodes, self._learner, ["log_day"]
            )
        is_mismatch = when(col("model_day").isNotNull(), col("status") == MISMATCH)
        return self._summed(
            match_results.withColumns(
                {"n_lines": lit(1), "n_mismatched": is_mismatch.cast("int")}
            )
        )

    def _summed(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._day, "model_day").agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_mismatched").alias("n_mismatched"),
        )


def stream_tree_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-app trees that were updated incrementally after each micro-batch."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    docs = docs.select("log_id", "ingested_at", "app", "message")
    job = replay_documents(
        docs,
        new_scratch_path(spark, "stream"),
        partial(TreeRefreshJob, learner=PER_APP_LEARNER),
    )
    return job.result().select("app", "path", "line_count")


def stream_daily_relearn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per app and day, the lines that do not match the app's latest earlier tree."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    docs = docs.select("log_id", "ingested_at", "app", "message")
    make_job = partial(DailyRelearningJob, learner=PER_APP_LEARNER)
    return replay_documents(docs, new_scratch_path(spark, "stream"), make_job).result()


def _get_tree_keys(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    return nodes.filter(col("depth") == 0).select(*by)


def _get_latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    latest_row = max_by(struct(*df.columns), order_col).alias("last")
    return (
        df.groupBy(*keys)
        .agg(latest_row)
        .filter(col("last").isNotNull())
        .select("last.*")
    )
