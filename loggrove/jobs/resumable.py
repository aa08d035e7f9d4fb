"""A tree build that checkpoints its progress, so that a later Spark application can resume it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loggrove.dataset import LOG_DOCS_SCHEMA, PER_APP_LEARNER
from loggrove.functions import paths
from loggrove.jobs.stored_trees import get_tagged_learner, tag_with_learner
from loggrove.operators.learning import TreeLearner
from loggrove.operators.matching import match_lines
from loggrove.operators.nodes import build_node_table
from loggrove.session import materialize, new_scratch_path
from loggrove.sources.documents import with_origin
from loggrove.sources.tables import BatchDirectories, StoredTable


class ResumableBuild:
    """Writes the input lines once, then commits each level's nodes to a separate folder.

    One pass over the lines learns up to ``levels_per_pass`` levels, at about the cost of learning
    one. To continue, the stored lines are matched against the committed levels, so lines are never
    rewritten and committed levels are never counted twice. Partial writes are never read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, levels_per_pass: int = 6
    ) -> None:
        if levels_per_pass < 1:
            raise ValueError("A pass must cover at least one level")
        self._levels_per_pass = levels_per_pass
        self._lines = StoredTable(spark, f"{folder}/lines")
        self._levels = BatchDirectories(spark, f"{folder}/levels")

    def start(
        self, docs: DataFrame, learner: TreeLearner, stop_after: int | None = None
    ) -> None:
        """Start a new build, stopping early once depth ``stop_after`` is committed."""
        if self._lines.version() is not None:
            raise FileExistsError(
                f"{self._lines.folder} holds the progress of another build"
            )
        self._lines.replace(tag_with_learner(learner.at_roots(docs), learner))
        self._grow(stop_after, run_no=1)

    def resume(self, stop_after: int | None = None) -> None:
        """Resume the build from its checkpoint, without reading the source again."""
        has_levels = self.finished_depth() is not None
        last_run_no = (
            self.nodes().agg(F.max("run_no")).first()[0] if has_levels else None
        )
        self._grow(stop_after, run_no=(last_run_no or 1) + 1)

    def finished_depth(self) -> int | None:
        """Return the deepest committed level, or ``None`` if the roots are not yet committed."""
        return self._levels.latest()

    def nodes(self) -> DataFrame:
        """Return the nodes of the committed levels, each with the ``run_no`` that wrote it."""
        return self._levels.read()

    def _grow(self, stop_after: int | None, run_no: int) -> None:
        stored_lines = self._lines.read()
        depth = col("depth")
        learner = get_tagged_learner(stored_lines)
        lines = stored_lines.drop("path", "depth")
        max_levels = learner.settings.max_levels
        last_level = max_levels if stop_after is None else min(max_levels, stop_after)

        while (next_level := len(self._levels.finished())) <= last_level:
            current_depth = max(next_level - 1, 0)
            target_depth = min(current_depth + self._levels_per_pass, last_level)
            pass_learner = replace(
                learner, settings=replace(learner.settings, max_levels=target_depth)
            )
            active_lines = stored_lines
            if current_depth:
                active_lines = (
                    match_lines(lines, self.nodes(), learner, lines.columns)
                    .filter((depth == current_depth) & ~col("path").endswith(paths.END))
                    .select(*stored_lines.columns)
                )
            nodes = build_node_table(
                pass_learner.forks_below(active_lines), learner.by, learner.settings
            )
            nodes = tag_with_learner(materialize(nodes), learner).withColumn(
                "run_no", lit(run_no)
            )
            for level in range(next_level, target_depth + 1):
                self._levels.write(nodes.filter(depth == level), level)


def resume_tree_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-app trees in two runs: stop after depth 5, then resume to completion."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    folder = new_scratch_path(spark, "build")
    ResumableBuild(spark, folder).start(docs, PER_APP_LEARNER, stop_after=5)
    second_run = ResumableBuild(spark, folder)
    second_run.resume()
    return second_run.nodes().select("app", "path", "depth", "line_count", "run_no")
