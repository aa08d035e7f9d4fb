"""Log sequence analysis: multiline events, transitions, co-occurrence rules and request traces."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loggrove.dataset import LOG_DOCS_SCHEMA, PER_APP_LEARNER, SECOND_WEEK_START
from loggrove.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    timestamp_ntz_literal,
    micros_between,
    period_number,
)
from loggrove.operators.learning import TreeLearner
from loggrove.operators.parsing import parse_lines, template_or_unparsed
from loggrove.relational.joins import lookup_join
from loggrove.relational.sequences import OrderedGroups
from loggrove.session import materialize
from loggrove.sources.documents import (
    LINE_DEDUP_KEYS,
    LINE_SORT_KEYS,
    has_pod_and_timestamp,
    require_message,
    with_origin,
)

REQUEST_ID_PATTERN = "req-[0-9a-f]{12}"

_ANTECEDENT_KEY = ("app", "if_template")
_NUM_SLICES = 32


def with_previous_lines(parsed: DataFrame, n_previous: int) -> DataFrame:
    """Add the ``template`` and ``ts`` of the preceding lines within each app and pod.

    The lagged values are stored in the structs ``before_1`` (the nearest), ``before_2`` and so on.
    """
    lines = parsed.filter(has_pod_and_timestamp()).select(
        "app", "pod_uid", *LINE_SORT_KEYS, template_or_unparsed().alias("template")
    )
    sequences = OrderedGroups.of(lines, ["app", "pod_uid"], LINE_SORT_KEYS)
    return sequences.with_neighbours(["template", "ts"], before=n_previous).rows()


def compute_transitions(parsed: DataFrame) -> DataFrame:
    """Compute the count, probability and mean time gap of each template transition per app."""
    n_transitions = col("n_transitions")
    n_outgoing = F.sum(n_transitions).over(Window.partitionBy("app", "from_template"))
    gap_micros = micros_between(col("before_1.ts"), col("ts")).cast("decimal(19,0)")
    return (
        with_previous_lines(parsed, 1)
        .filter(col("before_1").isNotNull())
        .groupBy(
            "app",
            col("before_1.template").alias("from_template"),
            col("template").alias("to_template"),
        )
        .agg(
            count("*").alias("n_transitions"),
            F.sum(gap_micros).cast("double").alias("micros"),
        )
        .withColumns(
            {
                "probability": n_transitions / n_outgoing,
                "mean_gap_ms": col("micros") / n_transitions / 1000,
            }
        )
        .drop("micros")
    )


def find_unseen_sequences(parsed: DataFrame, since: datetime) -> DataFrame:
    """Find template trigrams first seen at or after ``since``, in apps with earlier trigrams."""
    trigrams = materialize(
        with_previous_lines(parsed, 2)
        .filter(col("before_2").isNotNull())
        .groupBy(
            "app",
            col("before_2.template").alias("template_1"),
            col("before_1.template").alias("template_2"),
            col("template").alias("template_3"),
        )
        .agg(
            count("*").alias("n_runs"),
            count_distinct("pod_uid").alias("n_pods"),
            F.min("ts").alias("first_ts"),
            F.min("log_id").alias("example_log_id"),
        )
    )
    is_known = col("first_ts") < timestamp_ntz_literal(since)
    apps_with_history = trigrams.filter(is_known).select("app").distinct()
    return lookup_join(
        trigrams.filter(~is_known), apps_with_history, ["app"], "left_semi"
    )


def get_unmatched_with_context(
    parsed: DataFrame, n_lines: int = 3, docs: DataFrame | None = None
) -> DataFrame:
    """Return each unmatched line with the preceding and following messages from the same pod."""

    def collect_context(direction: str, offsets: range) -> Column:
        messages = array(*(f"{direction}_{offset}.message" for offset in offsets))
        return array_compact(messages).alias(f"lines_{direction}")

    return (
        build_pod_sequences(
            parsed.select("pod_uid", *LINE_SORT_KEYS, "message", "is_matched"), docs
        )
        .with_neighbours(["message"], before=n_lines, after=n_lines)
        .rows()
        .filter(~col("is_matched"))
        .select(
            "log_id",
            "pod_uid",
            "message",
            collect_context("before", range(n_lines, 0, -1)),
            collect_context("after", range(1, n_lines + 1)),
        )
    )


def trace_requests(
    docs: DataFrame, learner: TreeLearner, pattern: str = REQUEST_ID_PATTERN
) -> DataFrame:
    """Collect the apps and time-ordered templates for each request ID matching ``pattern``."""
    parsed = parse_lines(docs, learner, ["app", "log_id", "ts", "message"])
    request_tokens = array_distinct(learner.tokenizer.tokens_like(pattern))
    trace_step = struct(
        col("ts").isNull(), "ts", "log_id", template_or_unparsed().alias("template")
    )
    return (
        parsed.withColumn("request_token", explode(request_tokens))
        .groupBy("request_token")
        .agg(
            count("*").alias("n_lines"),
            count_if(~col("is_matched")).alias("n_unmatched"),
            sort_array(collect_set("app")).alias("apps"),
            sort_array(collect_list(trace_step))["template"].alias("templates"),
            F.min("ts").alias("first_ts"),
            micros_between(F.min("ts"), F.max("ts")).alias("duration_us"),
        )
    )


def mine_cooccurrence_rules(
    parsed: DataFrame,
    min_support: int = 5,
    min_confidence: float = 0.9,
    window_micros: int = MICROS_PER_MINUTE,
) -> DataFrame:
    """Mine association rules between templates that occur in the same pod and time window.

    Prefix filtering gives an exact result without generating all template pairs in every window.
    A rule can be violated in only a small fraction of its antecedent's windows, so any slightly
    larger fraction contains every possible consequent. Candidates are generated from the windows
    with the fewest templates, and only those candidates are then counted across all windows.
    """
    windows = materialize(
        parsed.filter(col("is_matched") & has_pod_and_timestamp())
        .groupBy(
            "app", "pod_uid", period_number(col("ts"), window_micros).alias("period")
        )
        .agg(collect_set("template").alias("templates"))
        .select(
            "app",
            "templates",
            size("templates").alias("size"),
            pmod(xxhash64("pod_uid", "period"), lit(_NUM_SLICES)).alias("slice"),
        )
    )
    antecedents = windows.withColumn("if_template", explode("templates"))

    candidates = (
        lookup_join(
            antecedents,
            _select_prefix_filter_slices(antecedents, min_support, min_confidence),
            [*_ANTECEDENT_KEY, "size", "slice"],
        )
        .select(*_ANTECEDENT_KEY, "n_windows", explode("templates").alias("candidate"))
        .filter(col("candidate") != col("if_template"))
        .groupBy(*_ANTECEDENT_KEY, "n_windows")
        .agg(collect_set("candidate").alias("candidates"))
    )
    n_both = col("n_both")
    n_windows = col("n_windows")
    return (
        lookup_join(antecedents.filter(col("size") > 1), candidates, _ANTECEDENT_KEY)
        .withColumn(
            "then_template", explode(array_intersect("templates", "candidates"))
        )
        .groupBy(*_ANTECEDENT_KEY, "then_template", "n_windows")
        .agg(count("*").alias("n_both"))
        .withColumns(
            {"confidence": n_both / n_windows, "n_violations": n_windows - n_both}
        )
        .filter((n_both >= min_support) & (col("confidence") >= min_confidence))
    )


def build_pod_sequences(
    lines: DataFrame, docs: DataFrame | None = None
) -> OrderedGroups:
    """Group lines by pod in write order. A line without a pod or timestamp gets its own group.

    Pass the source ``docs`` of the lines to compute the group sizes more cheaply.
    """
    singleton_key = when(~has_pod_and_timestamp(), col("log_id"))
    source = None if docs is None else docs.withColumn("_apart", singleton_key)
    lines = lines.withColumn("_apart", singleton_key)
    return OrderedGroups.of(lines, ["pod_uid", "_apart"], LINE_SORT_KEYS, source)


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate lines on ``LINE_DEDUP_KEYS``, keeping the smallest ``log_id``."""
    return docs.groupBy(*LINE_DEDUP_KEYS).agg(F.min("log_id").alias("log_id"))


def assemble_events(
    docs: DataFrame, max_gap_micros: int = MICROS_PER_SECOND
) -> DataFrame:
    """Deduplicate lines and merge indented lines, such as stack frames, into multiline events.

    A line continues an event if it starts with a space or tab and follows its pod's previous
    line within ``max_gap_micros``. An event has the ``log_id``, ``pod_uid`` and ``ts`` of its
    first line.
    """

    def continues_event(message_col: str, ts_col: str, previous_ts_col: str) -> Column:
        is_indented = col(message_col).startswith(" ") | col(message_col).startswith(
            "\t"
        )
        is_within_gap = (
            micros_between(col(previous_ts_col), col(ts_col)) <= max_gap_micros
        )
        return (is_indented & is_within_gap).eqNullSafe(True)

    is_continuation = continues_event("message", "ts", "before_1.ts")
    has_continuation = continues_event("after_1.message", "after_1.ts", "ts")
    lines = materialize(
        build_pod_sequences(deduplicate_lines(require_message(docs)), docs)
        .with_neighbours(["ts", "message"], before=1, after=1)
        .rows()
        .withColumns(
            {
                "is_first": ~is_continuation,
                "is_alone": ~is_continuation & ~has_continuation,
            }
        )
        .drop("before_1", "after_1")
    )

    # Most events are a single line and need no further shuffle.
    single_line_events = lines.filter(col("is_alone")).select(
        "log_id", "pod_uid", "ts", lit(1).cast("long").alias("n_lines"), "message"
    )
    sorted_lines = sort_array(collect_list(struct(*LINE_SORT_KEYS, "message")))
    return single_line_events.unionByName(
        OrderedGroups.of(lines.filter(~col("is_alone")), ["pod_uid"], LINE_SORT_KEYS)
        .with_running_max("first", when(col("is_first"), struct(*LINE_SORT_KEYS)))
        .rows()
        .groupBy("first.log_id", "pod_uid")
        .agg(
            F.min("ts").alias("ts"),
            count("*").alias("n_lines"),
            array_join(sorted_lines["message"], "\n").alias("message"),
        )
    )


def template_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute template transition counts, probabilities and mean time gaps per app."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return compute_transitions(
        parse_lines(docs, PER_APP_LEARNER, ["pod_uid", *LINE_SORT_KEYS])
    )


def unseen_template_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find template trigrams that an app did not produce in the first week."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return find_unseen_sequences(
        parse_lines(docs, PER_APP_LEARNER, ["pod_uid", *LINE_SORT_KEYS]),
        SECOND_WEEK_START,
    )


def template_cooccurrence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine template co-occurrence rules over one-minute pod windows, with violation counts."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return mine_cooccurrence_rules(
        parse_lines(docs, PER_APP_LEARNER, ["pod_uid", "ts"])
    )


def mismatch_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched line with the three lines before and after it in the same pod."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    lines = parse_lines(docs, PER_APP_LEARNER, ["pod_uid", *LINE_SORT_KEYS, "message"])
    return get_unmatched_with_context(lines, docs=docs)


def request_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps and template sequence for each request ID."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return trace_requests(docs, PER_APP_LEARNER)


def assemble_multiline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and merge each stack trace into a single event."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return assemble_events(docs)


def _select_prefix_filter_slices(
    antecedents: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Select the slices to scan for each antecedent's candidate consequents.

    Slices are taken in ascending order of template count until the remaining windows cannot meet
    the support and confidence thresholds on their own.
    """
    antecedent_window = Window.partitionBy(*_ANTECEDENT_KEY)
    cumulative_window = antecedent_window.orderBy(desc("size"), "slice")
    return (
        antecedents.groupBy(*_ANTECEDENT_KEY, "size", "slice")
        .count()
        .withColumn("n_windows", F.sum("count").over(antecedent_window))
        .withColumn("n_left", F.sum("count").over(cumulative_window))
        .filter(col("n_left") >= min_support)
        .filter(col("n_left") / col("n_windows") >= min_confidence)
        .drop("count", "n_left")
    )
