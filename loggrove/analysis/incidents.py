"""Detect error bursts that span multiple apps and rank their likely root causes.

A large cluster always has some failures, so timing alone is not enough to correlate errors. Bursts
are detected per pod, and two bursts are linked only if they are close in time and share a
correlation key: a failing request ID or a node. An incident is a connected component of bursts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    avg,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    lit,
    min_by,
    regexp_extract_all,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loggrove.analysis.workflows import REQUEST_ID_PATTERN
from loggrove.dataset import (
    INCIDENT_REVIEWS_SCHEMA,
    LOG_DOCS_SCHEMA,
    PER_APP_LEARNER,
    PODS_SCHEMA,
)
from loggrove.functions.times import MICROS_PER_MINUTE, micros_between, period_number
from loggrove.functions.tokens import ERROR_WORDS_PATTERN
from loggrove.operators.parsing import parse_lines, template_or_unparsed
from loggrove.relational.components import connected_components
from loggrove.relational.joins import lookup_join
from loggrove.relational.sequences import OrderedGroups
from loggrove.session import materialize, materialize_as_table
from loggrove.sources.documents import with_origin

_PERIOD_MICROS = 10 * MICROS_PER_MINUTE
_BISECTIONS_PER_INCIDENT = 20


class Incidents(NamedTuple):
    """The result of ``find_incidents``.

    Attributes:
        suspects: The ranked pods and templates of each ``incident_id``.
        periods: The ``incident_id`` of each ``pod_uid`` and ``period`` whose burst is linked.
    """

    suspects: DataFrame
    periods: DataFrame


def is_error_line() -> Column:
    """Return whether a document was written to stderr or contains a common error keyword."""
    return col("log_stream").eqNullSafe("stderr") | col("message").rlike(
        ERROR_WORDS_PATTERN
    )


def rank_root_causes(parsed: DataFrame, pods: DataFrame, **settings: int) -> DataFrame:
    """Return the ranked suspects from ``find_incidents``."""
    return find_incidents(parsed, pods, **settings).suspects


def find_incidents(
    parsed: DataFrame,
    pods: DataFrame,
    period_micros: int = _PERIOD_MICROS,
    min_errors: int = 4,
    min_apps: int = 2,
) -> Incidents:
    """Detect incidents and rank the suspects (pod and template pairs) of each one.

    A period is anomalous for a pod if its error count is far above the pod's baseline, and a burst
    is a run of consecutive anomalous periods. An incident has at least ``min_errors`` errors across
    at least ``min_apps`` apps. Errors with a null pod or timestamp are excluded.

    Root causes fail first, but the pods they affect often log more errors. A suspect's ``score`` is
    therefore the number of requests that failed there before failing in another pod
    (``n_first_failures``), plus its share of the incident's errors. That share is halved for every
    twentieth of the incident's duration that elapsed before the suspect's first error. Pods are
    ranked by total score, and templates within a pod by their own score. Each pod's node and
    release are looked up in ``pods``.
    """
    errors = materialize_as_table(
        parsed.filter(
            col("pod_uid").isNotNull() & col("ts").isNotNull() & is_error_line()
        )
        .withColumn("template", template_or_unparsed())
        .withColumn("period", period_number(col("ts"), period_micros))
        .withColumn(
            "requests", regexp_extract_all("message", lit(REQUEST_ID_PATTERN), 0)
        )
        .groupBy("pod_uid", "app", "period", "template", "requests")
        .agg(
            count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )

    # Detect bursts. Each window partition has one row per period, regardless of the pod's volume.
    period, baseline = col("period"), col("usual")
    n_periods = errors.agg(F.max(period) - F.min(period) + 1).first()[0] or 1
    pod_window = Window.partitionBy("pod_uid").orderBy("period")
    is_consecutive = lag("period").over(pod_window).eqNullSafe(period - 1)
    bursts = (
        errors.groupBy("pod_uid", "period")
        .agg(F.sum("n").alias("n"))
        .withColumn("usual", F.sum("n").over(Window.partitionBy("pod_uid")) / n_periods)
        .filter(col("n") > baseline + 3 * sqrt(baseline))
        .withColumn("start", when(~is_consecutive, period))
        .withColumn("burst", xxhash64("pod_uid", F.max("start").over(pod_window)))
        .join(pods, "pod_uid", "left")
        .select("pod_uid", "period", "burst", "node_name", "image_tag")
    )
    errors = materialize_as_table(lookup_join(errors, bursts, ["pod_uid", "period"]))

    # Link each burst only to the earliest burst with the same key, to avoid all-pairs edges.
    correlation_keys = array_compact(
        array_append("requests", concat(lit("node "), "node_name"))
    )
    # A request can cross a period boundary, so it also counts toward the next period.
    is_request = ~col("clue").startswith("node ")
    key_occurrences = errors.select(
        explode(correlation_keys).alias("clue"),
        "period",
        "burst",
        "first_ts",
        "template",
    ).withColumn("period", explode(sequence(period, period + is_request.cast("int"))))
    key_stats = materialize(
        key_occurrences.groupBy("clue", "period").agg(
            F.min(struct("first_ts", "burst", "template")).alias("first"),
            (F.min("burst") < F.max("burst")).alias("is_shared"),
        )
    )
    shared_keys = key_stats.filter(col("is_shared"))
    edges = lookup_join(key_occurrences, shared_keys, ["clue", "period"]).select(
        "burst", "first.burst"
    )
    burst_to_incident = connected_components(edges.toDF("a", "b").distinct()).toDF(
        "burst", "incident"
    )

    first_failures = (
        key_stats.filter(is_request)
        .groupBy("clue")
        .agg(F.min("first").alias("first"), bool_or("is_shared").alias("has_spread"))
        .filter(col("has_spread"))
        .groupBy("first.burst", "first.template")
        .agg(count("*").alias("n_first_failures"))
    )
    time_range_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    suspect_keys = ["pod_uid", "template", "node_name", "image_tag"]
    suspects = materialize(
        errors.groupBy("burst", *suspect_keys)
        .agg(F.max("app").alias("app"), F.sum("n").alias("n"), *time_range_aggs)
        .join(first_failures, ["burst", "template"], "left")
        .join(burst_to_incident, "burst")
        .groupBy("incident", *suspect_keys)
        .agg(
            F.max("app").alias("app"),
            F.sum("n").alias("n_errors"),
            zeroifnull(F.sum("n_first_failures")).alias("n_first_failures"),
            *time_range_aggs,
        )
    )
    incidents = (
        suspects.groupBy("incident")
        .agg(
            F.min("first_ts").alias("incident_start"),
            F.max("last_ts").alias("incident_end"),
            count_distinct("app").alias("n_apps"),
            F.sum("n_errors").alias("incident_errors"),
        )
        .filter((col("n_apps") >= min_apps) & (col("incident_errors") >= min_errors))
    )

    start = col("incident_start")
    duration_micros = greatest(micros_between(start, col("incident_end")), lit(1))
    half_lives = _BISECTIONS_PER_INCIDENT * (
        micros_between(start, col("first_ts")) / duration_micros
    )
    decayed_share = col("n_errors") / col("incident_errors") * F.pow(0.5, half_lives)
    scored = (
        lookup_join(suspects, incidents, ["incident"])
        .withColumn("score", col("n_first_failures") + decayed_share)
        .withColumn(
            "pod_order", -F.sum("score").over(Window.partitionBy("incident", "pod_uid"))
        )
        .withColumn("order", -col("score"))
    )
    ranked = (
        OrderedGroups.of(
            scored, ["incident"], ["pod_order", "pod_uid", "order", "template"]
        )
        .with_running_sum("suspect_rank", lit(1))
        .rows()
        .select(
            col("incident").alias("incident_id"),
            "incident_start",
            "incident_end",
            "n_apps",
            "incident_errors",
            "suspect_rank",
            "app",
            *suspect_keys,
            "first_ts",
            "n_errors",
            "n_first_failures",
            "score",
        )
    )
    periods = (
        errors.select("pod_uid", "period", "burst")
        .distinct()
        .join(burst_to_incident, "burst")
    )
    return Incidents(
        ranked, periods.drop("burst").withColumnRenamed("incident", "incident_id")
    )


def evaluate_incidents(
    docs: DataFrame,
    incidents: Incidents,
    root_cause_labels: DataFrame,
    period_micros: int = _PERIOD_MICROS,
) -> DataFrame:
    """Evaluate incidents against manually reviewed ``root_cause_labels``, joined on ``log_id``.

    Returns one row per stderr document with a non-null message, timestamp, app and pod. If an
    incident has such lines in at least two apps, their ``incident_id`` is their smallest ``log_id``
    and ``top_pod`` is the highest-ranked of their pods. ``hit_rate`` is the same in every row: the
    fraction of labeled rows whose pod is their ``top_pod``, or null if no rows are labeled.
    """
    is_error = col("log_stream") == "stderr"
    errors = docs.filter(is_error).dropna(subset=["message", "ts", "app", "pod_uid"])
    period = period_number(col("ts"), period_micros).alias("period")
    lines = errors.select("log_id", "pod_uid", "app", period)
    lines = materialize_as_table(
        lookup_join(lines, incidents.periods, ["pod_uid", "period"], "left")
    )

    incident_pod_keys = ["incident_id", "pod_uid"]
    pod_ranks = incidents.suspects.groupBy(*incident_pod_keys).agg(
        F.min("suspect_rank").alias("rank")
    )
    predictions = (
        lines.groupBy(*incident_pod_keys, "app")
        .agg(F.min("log_id").alias("first_id"))
        .join(pod_ranks, incident_pod_keys)
        .groupBy("incident_id")
        .agg(
            F.min("first_id").alias("first_id"),
            min_by("pod_uid", "rank").alias("top_pod"),
            (F.min("app") < F.max("app")).alias("has_spread"),
        )
        .filter(col("has_spread"))
    )
    label_flags = root_cause_labels.select(
        "log_id", lit(True).alias("is_blamed")
    ).distinct()
    evaluated = materialize_as_table(
        lookup_join(lines, predictions, ["incident_id"], "left")
        .join(label_flags, "log_id", "left")
        .select(
            "log_id",
            "pod_uid",
            col("first_id").alias("incident_id"),
            "top_pod",
            "is_blamed",
        )
        .fillna(False, "is_blamed")
    )
    is_hit = col("top_pod").eqNullSafe(col("pod_uid")).cast("int")
    hit_rate = evaluated.filter(col("is_blamed")).agg(avg(is_hit)).first()[0]
    return evaluated.withColumn("hit_rate", lit(hit_rate).cast("double"))


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pods and templates most likely to have caused each cross-app error burst."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    pods = spark.read.schema(PODS_SCHEMA).parquet(f"{data_dir}/pods.parquet")
    lines = parse_lines(
        docs, PER_APP_LEARNER, ["pod_uid", "ts", "log_stream", "message"]
    )
    return rank_root_causes(lines, pods)


def cascade_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the likely root causes of the cascading failures in ``incident_docs``."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/incident_docs.parquet")
    )
    return _find_incidents_without_inventory(docs).suspects


def root_cause_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error line's incident and predicted root cause, with the overall hit rate."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/incident_docs.parquet")
    )
    root_cause_labels = spark.read.schema(INCIDENT_REVIEWS_SCHEMA).parquet(
        f"{data_dir}/incident_reviews.parquet"
    )
    return evaluate_incidents(
        docs, _find_incidents_without_inventory(docs), root_cause_labels
    )


def _find_incidents_without_inventory(docs: DataFrame) -> Incidents:
    pods = docs.groupBy("pod_uid").agg(
        F.max("kubernetes.node.name").alias("node_name"),
        lit(None).cast("string").alias("image_tag"),
    )
    lines = parse_lines(
        docs, PER_APP_LEARNER, ["pod_uid", "ts", "log_stream", "message"]
    )
    return find_incidents(lines, pods)
