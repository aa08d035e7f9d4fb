"""Score templates against hand-labelled events and use the scores to tune thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, struct, try_divide, when

from loggrove.dataset import (
    LINE_LABELS_SCHEMA,
    LOG_DOCS_SCHEMA,
    PER_APP_LEARNER,
    TREE_SETTINGS_SCHEMA,
)
from loggrove.jobs.trees import run_parameter_sweep
from loggrove.operators.parsing import parse_lines
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize_as_table
from loggrove.sources.documents import with_origin


def compute_pairwise_agreement(
    df: DataFrame, by: Sequence[str], group: Column, label: Column
) -> DataFrame:
    """Compute the pairwise agreement between ``group`` and the non-null ``label``.

    Returns ``n_rows``, ``group_pairs``, ``label_pairs``, ``agreeing_pairs`` and their ``f1``. A
    row with a null group is a singleton. Pair counts are derived from group sizes without
    materializing the pairs, and are decimals because they can overflow 64-bit integers.
    """
    contingency_table = df.groupBy(
        *by, group.alias("group"), label.alias("label")
    ).count()
    grouping_sets = [[*by, "group", "label"], [*by, "group"], [*by, "label"]]
    group_sizes = contingency_table.groupingSets(
        grouping_sets, *by, "group", "label"
    ).agg(F.sum("count").alias("n"), (grouping("group") == 1).alias("is_label_total"))
    has_group = col("group").isNotNull()
    has_label = col("label").isNotNull()
    n = col("n").cast("decimal(15,0)")

    def count_pairs(condition: Column) -> Column:
        return (F.sum(when(condition, n * (n - 1)).otherwise(0)) / 2).cast(
            "decimal(32,0)"
        )

    total_pairs = col("group_pairs") + col("label_pairs")
    f1 = try_divide(
        (2 * col("agreeing_pairs")).cast("double"), total_pairs.cast("double")
    )
    return (
        group_sizes.groupBy(*by)
        .agg(
            F.sum(when(col("is_label_total"), col("n"))).alias("n_rows"),
            count_pairs(has_group & ~has_label).alias("group_pairs"),
            count_pairs(col("is_label_total")).alias("label_pairs"),
            count_pairs(has_group & has_label).alias("agreeing_pairs"),
        )
        .withColumn("f1", coalesce(f1, lit(0.0)))
    )


def compute_grouping_accuracy(
    parsed: DataFrame, labels: DataFrame, docs: DataFrame | None = None
) -> DataFrame:
    """Score each app's templates against the ``event_name`` values in ``labels``.

    When ``labels`` is large, the join counts the line ids first. Pass the ``docs`` that were parsed
    to read the ids from there and avoid parsing the lines twice.
    """
    event_labels = labels.select("log_id", "event_name").dropna()
    labelled = lookup_join(parsed, event_labels, ["log_id"], row_keys=docs)
    return _compute_event_agreement(labelled, ["app"]).select(
        "app",
        col("n_rows").alias("n_labelled"),
        col("group_pairs").cast("long").alias("template_pairs"),
        col("label_pairs").cast("long").alias("event_pairs"),
        col("agreeing_pairs").cast("long"),
        "f1",
    )


def select_best_settings(parsed: DataFrame, is_held_out: Column) -> DataFrame:
    """Select the ``setting_id`` with the best training F1 per app, breaking ties by smallest id.

    ``parsed`` has one row per line and setting, with a nullable ``event_name``. Unlabelled lines
    are filtered out before the shuffle. Held-out labels are used only for ``test_f1``.
    """
    labelled = parsed.filter(col("event_name").isNotNull()).withColumn(
        "is_test", is_held_out
    )
    is_test, f1 = col("is_test"), col("f1")
    scores = (
        _compute_event_agreement(labelled, ["app", "setting_id", "is_test"])
        .groupBy("app", "setting_id")
        .agg(
            F.max(when(~is_test, f1)).alias("train_f1"),
            F.max(when(is_test, f1).otherwise(0.0)).alias("test_f1"),
        )
        .filter(col("train_f1").isNotNull())
    )
    best_setting = F.min(struct(-col("train_f1"), "setting_id", "train_f1", "test_f1"))
    best_per_app = scores.groupBy("app").agg(best_setting.alias("best"))
    return best_per_app.select(
        "app", "best.setting_id", "best.train_f1", "best.test_f1"
    )


def is_held_out_line() -> Column:
    """Return whether a line is in the 20% of lines held out for evaluation."""
    return col("log_id") % 5 == 0


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameter set that best fits each app's event labels, with its held-out score."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    labels = spark.read.schema(LINE_LABELS_SCHEMA).parquet(
        f"{data_dir}/line_labels.parquet"
    )
    settings = spark.read.schema(TREE_SETTINGS_SCHEMA).parquet(
        f"{data_dir}/tree_settings.parquet"
    )
    event_labels = labels.select("log_id", "event_name").dropna()
    # Materialized below: learning makes several passes, and a large join would reshuffle on each.
    labelled = lookup_join(
        docs.select("log_id", "app", "message"), event_labels, ["log_id"], "left"
    )
    parsed = run_parameter_sweep(
        materialize_as_table(labelled),
        PER_APP_LEARNER,
        settings,
        lambda learner, docs: parse_lines(docs, learner, ["log_id", "event_name"]),
    )
    return select_best_settings(parsed, is_held_out_line())


def parser_grouping_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each app's templates against hand-labelled events."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    labels = spark.read.schema(LINE_LABELS_SCHEMA).parquet(
        f"{data_dir}/line_labels.parquet"
    )
    return compute_grouping_accuracy(
        parse_lines(docs, PER_APP_LEARNER, ["log_id"]), labels, docs
    )


def _compute_event_agreement(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    template = when(col("is_matched"), col("template"))
    return compute_pairwise_agreement(labelled, by, template, col("event_name"))
