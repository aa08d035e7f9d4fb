"""Sessionize log lines using identifiers shared between their templates.

Job and transaction ids are inferred from the data. A *slot*, one variable of one template, is an
*identifier* if its values are mostly unique. Two identifiers of different templates are *linked* if
their values mostly overlap. A value is a token scoped to one pod, as pods generate ids independently.

Templates and pods have long names, so they are replaced with surrogate keys and joined back only
for the output. Surrogate keys are unique across apps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from loggrove.dataset import LOG_DOCS_SCHEMA, PER_APP_LEARNER
from loggrove.operators.parsing import parse_lines
from loggrove.relational.components import connected_components
from loggrove.relational.joins import lookup_join, salted_join
from loggrove.session import materialize_as_table
from loggrove.sources.documents import with_origin

_VALUE_KEY = ("pod", "token")
_SLOT_KEY = ("template", "position")


def find_sessions(
    parsed: DataFrame,
    min_distinct: int = 10,
    min_distinct_ratio: float = 0.8,
    superset_factor: int = 10,
) -> DataFrame:
    """Return one row per session: lines connected by equal values in linked slots, ignoring time.

    Each row has ``session_id`` (the smallest ``log_id``), ``app``, ``pod_uid``, ``n_lines`` and the
    sorted ``templates``. ``n_alike`` counts the app's sessions with exactly that template set.
    ``is_incomplete`` is true if at least ``superset_factor`` times as many have a strict superset.

    ``parsed`` must include the ``variables`` column. Lines that are unmatched, have a null app or
    pod, or are not connected to another line are excluded.
    """
    matched_lines = materialize_as_table(
        parsed.filter(col("is_matched") & (size("variables") > 0))
        .select("log_id", "app", "pod_uid", col("template").alias("name"), "variables")
        .dropna(subset=["app", "pod_uid"])
    )
    templates = _assign_surrogate_keys(matched_lines.select("app", "name"), "template")
    pods = _assign_surrogate_keys(matched_lines.select("app", "pod_uid"), "pod")
    lines = lookup_join(matched_lines, templates, ["app", "name"]).drop("name")
    lines = materialize_as_table(
        lookup_join(lines, pods, ["app", "pod_uid"]).drop("app", "pod_uid")
    )
    occurrences = lines.select(
        "log_id", "pod", "template", posexplode("variables").alias("position", "token")
    )
    shared_values = materialize_as_table(
        find_shared_values(occurrences, min_distinct, min_distinct_ratio)
    )
    session_ids = connected_components(
        build_line_edges(occurrences, shared_values)
    ).toDF("log_id", "session_id")
    sessions = materialize_as_table(
        lines.join(session_ids, "log_id")
        .groupBy("session_id", "pod")
        .agg(
            count("*").alias("n_lines"),
            sort_array(collect_set("template")).alias("kind"),
        )
    )

    kind_templates = summarize_session_kinds(sessions).withColumn(
        "template", explode("kind")
    )
    kinds = (
        lookup_join(kind_templates, templates, ["template"])
        .groupBy("kind", "n_alike", "n_fuller")
        .agg(sort_array(collect_list("name")).alias("templates"))
    )
    is_incomplete = (col("n_fuller") >= superset_factor * col("n_alike")).alias(
        "is_incomplete"
    )
    return lookup_join(lookup_join(sessions, pods, ["pod"]), kinds, ["kind"]).select(
        "session_id", "app", "pod_uid", "n_lines", "templates", "n_alike", is_incomplete
    )


def find_shared_values(
    occurrences: DataFrame, min_distinct: int, min_distinct_ratio: float
) -> DataFrame:
    """Return the values that occur in more than one identifier slot.

    ``holders`` lists those slots, each with its cardinality ``n_distinct``, the number ``n`` of its
    lines that contain the value, and their first and last ids. ``signature`` is a hash of the set
    of slots.
    """
    n, n_distinct = col("n"), col("n_distinct")
    id_bounds = F.min("log_id").alias("first_id"), F.max("log_id").alias("last_id")
    value_counts = materialize_as_table(
        occurrences.groupBy(*_VALUE_KEY, *_SLOT_KEY)
        .agg(count("*").alias("n"), *id_bounds)
        .withColumn("last_id", when(n > 1, col("last_id")))
    )
    identifier_slots = (
        value_counts.groupBy(*_SLOT_KEY)
        .agg(count("*").alias("n_distinct"), F.sum(n).alias("n"))
        .filter((n_distinct >= min_distinct) & (n_distinct / n >= min_distinct_ratio))
        .drop("n")
    )
    slot_stats = struct(
        struct(*_SLOT_KEY).alias("slot"), n_distinct, n, "first_id", "last_id"
    )
    # Repartition first: a map-side collect_list would sort and spill without shrinking the shuffle.
    return (
        lookup_join(value_counts, identifier_slots, _SLOT_KEY)
        .repartition(*_VALUE_KEY)
        .groupBy(*_VALUE_KEY)
        .agg(sort_array(collect_list(slot_stats)).alias("holders"))
        .filter(size("holders") > 1)
        .withColumn("signature", unhex(sha2(to_json("holders.slot"), 256)))
    )


def build_line_edges(occurrences: DataFrame, shared_values: DataFrame) -> DataFrame:
    """Build edges from each linked line to the first line with its value, avoiding a pairwise join.

    Identifier values rarely repeat, and ``holders`` already stores the first and last line ids, so
    lines are looked up in ``occurrences`` only if a value occurs more than twice in a slot.
    """
    value_slots = shared_values.select(*_VALUE_KEY, "signature", inline("holders"))
    linked_values = materialize_as_table(
        lookup_join(
            value_slots, group_linked_slots(shared_values), ["signature", "slot"]
        )
        .select(*_VALUE_KEY, "slot.*", "group", "n", "first_id", "last_id")
        .withColumn(
            "b", F.min("first_id").over(Window.partitionBy(*_VALUE_KEY, "group"))
        )
        .drop("group")
    )
    repeated_values = linked_values.filter(col("n") > 2).select(
        *_VALUE_KEY, *_SLOT_KEY, "b"
    )
    candidates = lookup_join(
        occurrences,
        repeated_values.select(*_SLOT_KEY).distinct(),
        _SLOT_KEY,
        "left_semi",
    )
    extra_edges = lookup_join(
        candidates, repeated_values, [*_VALUE_KEY, *_SLOT_KEY]
    ).select("log_id", "b")
    boundary_ids = explode(array_compact(array("first_id", "last_id"))).alias("a")
    return linked_values.select(boundary_ids, "b").union(extra_edges)


def group_linked_slots(shared_values: DataFrame) -> DataFrame:
    """Assign each linked ``slot`` its connected component (``group``) within each ``signature``.

    Slot pairs are generated once per distinct signature rather than once per value.
    """
    signatures = shared_values.groupBy("signature").agg(
        count("*").alias("n_values"), F.min("holders").alias("holders")
    )
    slot_pairs = materialize_as_table(
        signatures.withColumn("a", explode("holders"))
        .withColumn("b", explode("holders"))
        .filter(col("a.slot.template") < col("b.slot.template"))
        .withColumn("n_fewer", least("a.n_distinct", "b.n_distinct"))
        .withColumns({"a": col("a.slot"), "b": col("b.slot")})
        .drop("holders")
    )
    linked_pairs = (
        slot_pairs.groupBy("a", "b", "n_fewer")
        .agg(F.sum("n_values").alias("n_shared"))
        .filter(2 * col("n_shared") > col("n_fewer"))
    )
    edges = lookup_join(slot_pairs, linked_pairs, ["a", "b"], "left_semi").select(
        *(struct("signature", col(side).alias("slot")).alias(side) for side in "ab")
    )
    return connected_components(edges).select(
        "vertex.*", col("component.slot").alias("group")
    )


def summarize_session_kinds(sessions: DataFrame) -> DataFrame:
    """Count the sessions with exactly each template set (``kind``), and with a strict superset.

    To avoid a cross join, a kind is compared only with the kinds that contain its rarest template.
    """
    kinds = materialize_as_table(
        sessions.groupBy("kind").agg(count("*").alias("n_alike"))
    )
    postings = kinds.withColumn("template", explode("kind"))
    template_counts = postings.groupBy("template").agg(count("*").alias("n_kinds"))
    probes = (
        lookup_join(postings, template_counts, ["template"])
        .groupBy("kind", "n_alike")
        .agg(F.min(struct("n_kinds", "template"))["template"].alias("template"))
    )
    candidate_supersets = postings.toDF("other_kind", "n_others", "template")
    # Every kind matches itself, so the join and the subset filter never drop a kind.
    return (
        salted_join(materialize_as_table(probes), candidate_supersets, ["template"])
        .filter(size(array_except("kind", "other_kind")) == 0)
        .groupBy("kind", "n_alike")
        .agg((F.sum("n_others") - col("n_alike")).alias("n_fuller"))
    )


def discover_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize lines by inferred identifiers and flag sessions missing an expected template."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return find_sessions(
        parse_lines(docs, PER_APP_LEARNER, ["log_id", "pod_uid", "variables"])
    )


def _assign_surrogate_keys(df: DataFrame, name: str) -> DataFrame:
    """Deduplicate rows and add a surrogate key, materializing the result to keep the keys stable."""
    return materialize_as_table(
        df.distinct().withColumn(name, monotonically_increasing_id())
    )
