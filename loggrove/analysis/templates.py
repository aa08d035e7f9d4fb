"""Template catalog, usage statistics and anomaly detection."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from loggrove.dataset import LOG_DOCS_SCHEMA, PER_APP_LEARNER
from loggrove.functions import paths
from loggrove.functions.times import (
    MICROS_PER_HOUR,
    truncate_to_hour,
    micros_between,
    period_number,
)
from loggrove.operators.learning import TreeLearner
from loggrove.operators.parsing import UNPARSED, parse_lines, template_or_unparsed
from loggrove.relational.joins import lookup_join
from loggrove.relational.sequences import OrderedGroups, sample_per_group
from loggrove.session import materialize, materialize_as_table, new_scratch_path
from loggrove.sources.documents import with_origin

# Products of two counts overflow 64 bits on large datasets.
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def build_template_catalog(parsed: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each template's readable ``pattern``, usage stats and an ``example`` from ``docs``.

    Only fixed-width values are aggregated, which avoids a sort-based aggregation. The few example
    messages are joined in afterwards on ``log_id``.
    """
    n_lines = col("n_lines")
    usage_stats = (
        parsed.groupBy("app", template_or_unparsed().alias("template"))
        .agg(
            count("*").alias("n_lines"),
            count_distinct("pod_uid").alias("n_pods"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("log_id").alias("log_id"),
        )
        .withColumn("share", n_lines / F.sum(n_lines).over(Window.partitionBy("app")))
        .filter(col("template") != UNPARSED)
    )
    return lookup_join(
        docs.select("log_id", "message"), usage_stats, ["log_id"]
    ).select(
        "app",
        "template",
        paths.readable_pattern(col("template")).alias("pattern"),
        "n_lines",
        "share",
        "n_pods",
        "first_ts",
        "last_ts",
        col("message").alias("example"),
    )


def sample_lines_per_template(
    parsed: DataFrame, sample_size: int = 3, seed: int = 0
) -> DataFrame:
    """Sample lines uniformly from each template and from each app's unparsed lines."""
    lines = materialize(
        parsed.select(
            "app", template_or_unparsed().alias("template"), "log_id", "message"
        )
    )
    sampled = sample_per_group(lines, ["app", "template"], "log_id", sample_size, seed)
    return sampled.select(
        "app",
        "template",
        "sample_no",
        col("group_size").alias("n_lines"),
        "log_id",
        "message",
    )


def compute_hourly_counts(parsed: DataFrame) -> DataFrame:
    """Count lines per app, pod, hour and template, with their ``share`` of the pod's hourly total."""
    pod_hour_key = ["app", "pod_uid", "hour_start"]
    derived_cols = {
        "hour_start": truncate_to_hour(col("ts")),
        "template": template_or_unparsed(),
    }
    return (
        parsed.withColumns(derived_cols)
        .groupBy(*pod_hour_key, "template")
        .agg(count("*").alias("n_lines"))
        .withColumn(
            "share",
            col("n_lines") / F.sum("n_lines").over(Window.partitionBy(*pod_hour_key)),
        )
    )


def detect_spikes(
    parsed: DataFrame, baseline_hours: int = 24, n_sigmas: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find hours in which an app's count for a template is far above its rolling baseline.

    Hours without lines count as zero and need no gap filling, as they add nothing to the sums. The
    test uses integer arithmetic, so a count exactly at the threshold is never flagged.
    """
    hourly_counts = materialize(
        parsed.filter(col("ts").isNotNull())
        .withColumns(
            {
                "hour_start": truncate_to_hour(col("ts")),
                "template": template_or_unparsed(),
            }
        )
        .groupBy("app", "template", "hour_start")
        .agg(count("*").alias("n_lines"))
        .withColumn("hour", period_number(col("hour_start"), MICROS_PER_HOUR))
    )
    first_hour = hourly_counts.agg(F.min("hour")).first()[0]

    baseline_window = (
        Window.partitionBy("app", "template")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    n = col("n_lines").cast(_EXACT_DECIMAL_TYPE)
    total, sum_of_squares = (
        zeroifnull(F.sum(value).over(baseline_window)) for value in (n, n * n)
    )
    scaled_deviation = col("excess")
    scaled_variance = col("spread")
    return (
        hourly_counts.withColumns(
            {
                "total": total,
                "excess": baseline_hours * n - total,
                "spread": baseline_hours * sum_of_squares - total * total,
            }
        )
        .filter((n >= min_lines) & (col("hour") - baseline_hours >= lit(first_hour)))
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > n_sigmas**2 * scaled_variance)
        )
        .select(
            "app",
            "template",
            "hour_start",
            "n_lines",
            (col("total").cast("double") / baseline_hours).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_hours).alias("baseline_sd"),
        )
    )


def find_vanished_templates(
    parsed: DataFrame, min_timestamps: int = 10, gap_factor: int = 2
) -> DataFrame:
    """Find recurring templates absent far beyond their longest gap while their app kept logging."""
    timestamps = (
        parsed.filter(col("ts").isNotNull())
        .select("app", template_or_unparsed().alias("template"), "ts")
        .distinct()
    )
    ordered = OrderedGroups.of(timestamps, ["app", "template"], ["ts"]).with_neighbours(
        ["ts"], before=1
    )
    app_last_ts = F.max("last_ts").over(Window.partitionBy("app"))
    return (
        ordered.rows()
        .groupBy("app", "template")
        .agg(
            count("*").alias("n_times"),
            F.max("ts").alias("last_ts"),
            F.max(micros_between(col("before_1.ts"), col("ts"))).alias(
                "longest_gap_us"
            ),
        )
        .withColumn("silence_us", micros_between(col("last_ts"), app_last_ts))
        .filter((col("template") != UNPARSED) & (col("n_times") >= min_timestamps))
        .filter(col("silence_us") > gap_factor * col("longest_gap_us"))
    )


def compute_replica_distances(parsed: DataFrame) -> DataFrame:
    """Compare each pod's template distribution with the pooled distribution of its app's other pods.

    ``distance`` is the total variation distance: 0 for identical distributions and 1 for disjoint
    ones. It equals one minus their overlap, so templates missing from a pod need no zero-count row.
    """
    pod_counts = materialize(
        parsed.filter(col("app").isNotNull() & col("pod_uid").isNotNull())
        .groupBy("app", "pod_uid", template_or_unparsed().alias("template"))
        .agg(count("*").alias("n"))
    )
    app_counts = (
        pod_counts.groupBy("app", "template")
        .agg(F.sum("n").alias("n_pooled"))
        .withColumn("app_lines", F.sum("n_pooled").over(Window.partitionBy("app")))
    )
    own_count = col("n").cast(_EXACT_DECIMAL_TYPE)
    peer_count = (col("n_pooled") - col("n")).cast(_EXACT_DECIMAL_TYPE)
    n_lines = col("n_lines")
    n_peer_lines = col("n_peer_lines")
    denominator = n_lines.cast(_EXACT_DECIMAL_TYPE) * n_peer_lines
    overlap = F.sum(least(own_count * n_peer_lines, peer_count * n_lines))
    return (
        lookup_join(pod_counts, app_counts, ["app", "template"])
        .withColumn("n_lines", F.sum("n").over(Window.partitionBy("app", "pod_uid")))
        .withColumn("n_peer_lines", col("app_lines") - n_lines)
        .filter(n_peer_lines > 0)
        .groupBy("app", "pod_uid", "n_lines", "n_peer_lines")
        .agg(
            ((denominator - overlap).cast("double") / denominator.cast("double")).alias(
                "distance"
            ),
            count_if(peer_count == 0).alias("n_own_templates"),
        )
    )


def parse_exhaustively(docs: DataFrame, learner: TreeLearner) -> DataFrame:
    """Retrain on the unmatched lines until every line has a ``template``.

    ``round_no`` is the training round that matched the line. A branching node leaves only a bounded
    fraction of its lines unmatched, so the remainder shrinks geometrically.
    """
    matched_dfs = []
    for round_no in itertools.count(1):
        parsed = parse_lines(docs, learner, ["log_id", "message"])
        unmatched_message = when(~col("is_matched"), col("message"))
        parsed = materialize_as_table(parsed.withColumn("message", unmatched_message))
        matched_dfs.append(
            parsed.filter(col("is_matched")).withColumn("round_no", lit(round_no))
        )
        docs = parsed.filter(~col("is_matched"))
        if docs.isEmpty():
            break
    return reduce(DataFrame.unionByName, matched_dfs).select(
        "log_id", *learner.by, "round_no", "template"
    )


def deviant_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each pod's template distribution is from that of its app's other pods."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return compute_replica_distances(parse_lines(docs, PER_APP_LEARNER, ["pod_uid"]))


def template_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an app logged a template far more often than in the previous 24 hours."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return detect_spikes(parse_lines(docs, PER_APP_LEARNER, ["ts"]))


def vanished_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring templates that stopped appearing while their app kept logging."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return find_vanished_templates(parse_lines(docs, PER_APP_LEARNER, ["ts"]))


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each line's template and variable values to Parquet and return the stored table."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    parsed = parse_lines(docs, PER_APP_LEARNER, ["log_id", "variables"])
    output_path = new_scratch_path(spark, "parsed")
    parsed.select("log_id", "app", "template", "is_matched", "variables").write.parquet(
        output_path
    )
    return spark.read.parquet(output_path)


def residual_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a template to every line by retraining on unmatched lines until none remain."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return parse_exhaustively(docs, PER_APP_LEARNER)


def template_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each app's templates in readable form, with usage stats and an example line."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    parsed = parse_lines(docs, PER_APP_LEARNER, ["log_id", "pod_uid", "ts"])
    return build_template_catalog(parsed, docs)


def template_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three random lines from each template and from each app's unparsed lines."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return sample_lines_per_template(
        parse_lines(docs, PER_APP_LEARNER, ["log_id", "message"])
    )


def template_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the line counts per pod, hour and template used by anomaly detectors."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    output_path = new_scratch_path(spark, "counts")
    compute_hourly_counts(
        parse_lines(docs, PER_APP_LEARNER, ["pod_uid", "ts"])
    ).write.parquet(output_path)
    return spark.read.parquet(output_path)
