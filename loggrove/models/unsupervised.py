"""Unsupervised models: pod-hour anomaly scores, next-template prediction and line clustering."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from loggrove.analysis.workflows import with_previous_lines
from loggrove.dataset import (
    LINE_LABELS_SCHEMA,
    LOG_DOCS_SCHEMA,
    PER_APP_LEARNER,
    SECOND_WEEK_START,
)
from loggrove.functions.times import truncate_to_hour, timestamp_ntz_literal
from loggrove.functions.tokens import ERROR_WORDS_PATTERN, extract_static_words
from loggrove.operators.parsing import parse_lines
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize
from loggrove.sources.documents import (
    LINE_SORT_KEYS,
    has_pod_and_timestamp,
    require_message,
    with_origin,
)

POD_HOUR_KEYS = ("pod_uid", "hour_start")

_SEVERITY_COLUMNS = ("is_stderr", "has_error_word")
_LINE_TYPE_COLUMNS = ("app", "template", "is_matched", *_SEVERITY_COLUMNS)


def score_pod_hours(parsed: DataFrame) -> DataFrame:
    """Return ``n_lines`` and an unsupervised anomaly ``score`` per pod and hour.

    The model is each app's distribution over line types. A line type combines a template (or the
    last node that an unmatched line reached) with a severity: whether the line went to stderr and
    whether it contains an error word. The score sums two terms, both in nats and so comparable
    across apps. The first is the log-likelihood ratio of the hour's distribution against its
    app's. The second is the surprisal of the lines' severities under the cluster-wide
    distribution, so that an app that fails often is not scored as normal.
    """
    derived_cols = {
        "hour_start": truncate_to_hour(col("ts")),
        "is_stderr": col("log_stream").eqNullSafe("stderr"),
        "has_error_word": col("message").rlike(ERROR_WORDS_PATTERN),
    }
    counts = (
        parsed.filter(has_pod_and_timestamp())
        .withColumns(derived_cols)
        .groupBy(*POD_HOUR_KEYS, *_LINE_TYPE_COLUMNS)
        .count()
    )
    counts, n = materialize(counts), col("count")
    n_lines = counts.agg(F.sum(n)).first()[0] or 1

    line_types = counts.groupBy(*_LINE_TYPE_COLUMNS).agg(F.sum(n).alias("count"))
    line_types = line_types.select(
        *_LINE_TYPE_COLUMNS,
        (n / F.sum(n).over(Window.partitionBy("app"))).alias("p_kind"),
    )
    severities = counts.groupBy(*_SEVERITY_COLUMNS).agg(
        (F.sum(n) / n_lines).alias("p_tone")
    )

    log_likelihood_ratio = F.sum(n * log(n / col("p_kind"))) - F.sum(n) * log(F.sum(n))
    severity_surprisal = -F.sum(n * log("p_tone"))
    return (
        lookup_join(
            lookup_join(counts, line_types, _LINE_TYPE_COLUMNS),
            severities,
            _SEVERITY_COLUMNS,
        )
        .groupBy(*POD_HOUR_KEYS)
        .agg(
            F.sum(n).alias("n_lines"),
            (log_likelihood_ratio + severity_surprisal).alias("score"),
        )
    )


def aggregate_pod_hour_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ground truth ``reviewed_anomaly`` for each pod and hour with labelled lines."""
    return (
        require_message(docs)
        .filter(has_pod_and_timestamp())
        .join(labels.select("log_id", "is_anomaly"), "log_id")
        .groupBy("pod_uid", truncate_to_hour(col("ts")).alias("hour_start"))
        .agg(F.max("is_anomaly").alias("reviewed_anomaly"))
    )


def predict_templates(
    parsed: DataFrame, train_until: datetime, context_length: int = 2
) -> DataFrame:
    """Predict the template of each line at or after ``train_until``.

    Returns the ``predicted_template`` and the ``probability`` of the line's actual template.

    Fits one n-gram model per app on its earlier lines, conditioned on the previous
    ``context_length`` templates. Orders are interpolated with Witten-Bell smoothing, so an unseen
    context backs off to a shorter one. The model is evaluated once per distinct n-gram rather than
    per line. Apps without training lines produce no rows.
    """
    history_cols = [f"before_{lag}" for lag in range(1, context_length + 1)]
    lines = materialize(
        with_previous_lines(parsed, context_length).select(
            "log_id",
            "app",
            "template",
            *(col(f"{name}.template").alias(name) for name in history_cols),
            (col("ts") < timestamp_ntz_literal(train_until)).alias("is_training"),
        )
    )
    ngram_keys = ["app", *history_cols, "template"]
    ngram_counts = materialize(
        lines.groupBy(*ngram_keys).agg(count_if("is_training").alias("n"))
    )

    model = _fit_unigram_model(ngram_counts)
    for length in range(1, context_length + 1):
        model = _interpolate_higher_order(
            ngram_counts, model, ["app", *history_cols[:length]]
        )
    return lookup_join(lines.filter(~col("is_training")), model, ngram_keys).select(
        "log_id", "app", "template", "predicted_template", "probability"
    )


def cluster_lines(
    lines: DataFrame, min_variants: int = 3, min_words: int = 4
) -> DataFrame:
    """Return ``cluster_id`` (the cluster's smallest ``log_id``) and ``cluster_size`` per line.

    Lines with the same sequence of static words share a cluster, regardless of ids, numbers and
    logging framework. Sequences of at least ``min_words`` words are also merged if at least
    ``min_variants`` of them differ only at the same single position, since that word is then a
    variable such as a name or a state. Uses aggregations instead of pairwise comparisons.
    """
    tokenized = lines.select(
        "log_id", extract_static_words(col("message")).alias("words")
    )
    # The key is the XOR of one hash per word, so masking a word takes a single XOR.
    hashes = transform("words", lambda word, position: xxhash64(position, word))
    sequence_key = aggregate(
        "hashes", xxhash64(size("hashes")), lambda acc, x: acc.bitwiseXOR(x)
    )
    hashed = tokenized.select("log_id", hashes.alias("hashes"))
    tokenized = materialize(hashed.withColumn("key", sequence_key))

    masked_keys = materialize(
        tokenized.filter(size("hashes") >= min_words)
        .select("key", "hashes")
        .distinct()
        .select("key", explode("hashes").alias("word"))
        .select("key", col("key").bitwiseXOR(col("word")).alias("gapped"))
    )
    frequent_patterns = (
        masked_keys.groupBy("gapped").count().filter(col("count") >= min_variants)
    )
    key_to_pattern = (
        lookup_join(masked_keys, frequent_patterns, ["gapped"])
        .groupBy("key")
        .agg(F.max(struct("count", "gapped"))["gapped"].alias("gapped"))
    )
    members = lookup_join(tokenized, key_to_pattern, ["key"], "left").select(
        "log_id", coalesce("gapped", "key").alias("cluster")
    )
    clusters = members.groupBy("cluster").agg(
        F.min("log_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["cluster"]).drop("cluster")


def pod_hour_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised anomaly scores per pod and hour, and join the labels for evaluation."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    labels = spark.read.schema(LINE_LABELS_SCHEMA).parquet(
        f"{data_dir}/line_labels.parquet"
    )
    lines = parse_lines(
        docs, PER_APP_LEARNER, ["pod_uid", "ts", "log_stream", "message"]
    )
    scores = score_pod_hours(lines)
    pod_hour_labels = aggregate_pod_hour_labels(docs, labels)
    return scores.join(pod_hour_labels, list(POD_HOUR_KEYS), "left")


def next_template_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the template of each line after the first week from the preceding lines."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return predict_templates(
        parse_lines(docs, PER_APP_LEARNER, ["pod_uid", *LINE_SORT_KEYS]),
        SECOND_WEEK_START,
    )


def cluster_unparsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the unmatched lines of all apps, and join the labels for evaluation."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    labels = spark.read.schema(LINE_LABELS_SCHEMA).parquet(
        f"{data_dir}/line_labels.parquet"
    )
    unmatched = parse_lines(docs, PER_APP_LEARNER, ["log_id", "message"]).filter(
        ~col("is_matched")
    )
    event_labels = labels.select("log_id", "event_name")
    return cluster_lines(unmatched).join(event_labels, "log_id", "left")


def _fit_unigram_model(ngram_counts: DataFrame) -> DataFrame:
    app_window = Window.partitionBy("app")
    return (
        ngram_counts.groupBy("app", "template")
        .agg(F.sum("n").alias("n"))
        .withColumn("probability", try_divide("n", F.sum("n").over(app_window)))
        .filter(col("probability").isNotNull())
        .withColumn(
            "predicted_template",
            _most_likely_observed_template().over(app_window)["template"],
        )
        .drop("n")
    )


def _interpolate_higher_order(
    ngram_counts: DataFrame, lower_order: DataFrame, context_cols: Sequence[str]
) -> DataFrame:
    """Extend the model by one order using Witten-Bell interpolation.

    The more distinct templates follow a context, the more weight goes to the lower-order model.
    """
    context_window = Window.partitionBy(*context_cols)
    n_observed = F.sum("n").over(context_window)
    n_distinct = greatest(count_if(col("n") > 0).over(context_window), lit(1))
    interpolated = (col("n") + n_distinct * col("probability")) / (
        n_observed + n_distinct
    )
    prediction = coalesce(
        _most_likely_observed_template().over(context_window)["template"],
        "predicted_template",
    )
    counts = ngram_counts.groupBy(*context_cols, "template").agg(F.sum("n").alias("n"))
    return (
        lookup_join(counts, lower_order, [*context_cols[:-1], "template"])
        .withColumn("probability", interpolated)
        .withColumn("predicted_template", prediction)
        .drop("n")
    )


def _most_likely_observed_template() -> Column:
    return F.min(when(col("n") > 0, struct(-col("probability"), "template")))
