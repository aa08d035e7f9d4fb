"""Align each host's page trees and assign every node a *slot* in the host's template.

Each distinct tree, or *shape*, is processed once. Nodes can only match if they have the same label
path, so a host's template is stored as a table with one row per path and is never loaded whole into
a single task. Each step joins a shape with only the few host-level rows that it references.

1. A class or id that occurs on only one page is not part of the template and is removed from the
   node's label.
2. Sibling containers with the same label form a *run*. For each path, the template stores a run of
   the most common width. Every page's run is aligned to it, which assigns each container a column.
3. A run whose width varies across pages is a *repeat*, such as comments or article sections, and
   its containers share one slot. Runs with a stable width are layout columns.
"""

from __future__ import annotations

import itertools
import json
from collections import defaultdict
from collections.abc import Callable
from enum import IntEnum

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    inline,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from loggrove.llm.html_pages import CONTAINER_TAGS, Node, deserialize_tree
from loggrove.llm.tree_matching import TreeMatcher
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize_as_table

_MIN_SIMILARITY = 0.7
_STABLE_WIDTH_RATIO = 0.7
_MIN_REPEAT_WIDTHS = 3

_RUN_FIELDS = {"path": pa.int64(), "width": pa.int32(), "run": pa.string()}
_POSITION_FIELDS = {
    "place": pa.int64(),
    "family": pa.int64(),
    "width": pa.int32(),
    "likeness": pa.int32(),
}
_SLOT_FIELDS = {"slot": pa.int64(), "is_repeat": pa.bool_()}


class RepeatLikelihood(IntEnum):
    """How likely a container is to be part of a repeat, based only on its own page."""

    NONE = 0
    POSSIBLE = 1
    LIKELY = 2


def align_shapes(shapes: DataFrame, min_pages: int) -> DataFrame:
    """Return ``slots`` for each ``host`` and ``shape``: every node's ``slot`` and ``is_repeat``.

    ``shapes`` must also contain the ``tree``, its element ``names`` and its page count ``n_pages``.
    """
    runs_df = join_host_facts(
        shapes, col("names"), find_recurring_names(shapes), "name"
    )
    runs_df = materialize_as_table(
        runs_df.withColumn("runs", _map_shapes(_runs, _RUN_FIELDS, "tree", "facts"))
    )

    positions_df = join_host_facts(
        runs_df.withColumnRenamed("facts", "recurring"),
        col("runs.path"),
        select_run_templates(runs_df),
        "path",
    )
    positions = _map_shapes(
        _assign_positions, _POSITION_FIELDS, "tree", "recurring", "facts"
    ).alias("places")
    positions_df = materialize_as_table(
        positions_df.select("host", "shape", "tree", "n_pages", positions)
    )

    classified_df = join_host_facts(
        positions_df,
        col("places.family"),
        classify_run_families(positions_df, min_pages),
        "family",
    )
    slots = _map_shapes(
        _assign_slots, _SLOT_FIELDS, "tree", to_json("places"), "facts"
    ).alias("slots")
    return materialize_as_table(classified_df.select("host", "shape", slots))


def join_host_facts(
    shapes: DataFrame, lookup_keys: Column, facts: DataFrame, join_key: str
) -> DataFrame:
    """Add a ``facts`` JSON array to each shape with its host's rows that match ``lookup_keys``."""
    keys_df = shapes.select(
        "host", "shape", explode(array_distinct(lookup_keys)).alias(join_key)
    )
    matched_df = (
        lookup_join(keys_df, facts, ["host", join_key])
        .groupBy("host", "shape")
        .agg(collect_list(struct(*facts.drop("host").columns)).alias("facts"))
        .withColumn("facts", to_json(sort_array("facts")))
    )
    return shapes.join(matched_df, ["host", "shape"], "left").fillna("[]", "facts")


def find_recurring_names(shapes: DataFrame) -> DataFrame:
    """Return the (``host``, ``name``) pairs that occur on at least two pages."""
    return (
        shapes.select("host", "n_pages", explode("names").alias("name"))
        .groupBy("host", "name")
        .agg(F.sum("n_pages").alias("n_pages"))
        .where(col("n_pages") > 1)
        .drop("n_pages")
    )


def select_run_templates(shapes: DataFrame) -> DataFrame:
    """Select a ``run`` of the most common width for each ``host`` and ``path``.

    Only paths with a multi-container run on at least two pages are included.
    """
    return (
        shapes.select("host", "n_pages", inline("runs"))
        .where(col("width") > 1)
        .groupBy("host", "path", "width")
        .agg(
            F.sum("n_pages").alias("n_pages"),
            F.max(struct("n_pages", "run")).alias("usual"),
        )
        .groupBy("host", "path")
        .agg(
            F.sum("n_pages").alias("n_pages"),
            F.max(struct("n_pages", -col("width"), "usual.run"))["run"].alias("run"),
        )
        .where(col("n_pages") > 1)
        .drop("n_pages")
    )


def classify_run_families(shapes: DataFrame, min_pages: int) -> DataFrame:
    """Compute ``is_repeat`` per ``host`` and ``family`` of aligned runs, omitting unclear cases."""
    n_pages = col("n_pages")
    n_widths = col("n_widths")
    n_modal_pages = col("n_usual")
    is_optional = (n_widths < _MIN_REPEAT_WIDTHS) & (col("n_rarest") >= min_pages)
    is_stable = (n_modal_pages >= min_pages) & (
        (n_modal_pages >= _STABLE_WIDTH_RATIO * n_pages) | is_optional
    )
    return (
        shapes.where(n_pages > 0)
        .select("host", "n_pages", inline("places"))
        .where(col("width") > 0)
        .groupBy("host", "family", "width")
        .agg(F.sum(n_pages).alias("n_pages"))
        .groupBy("host", "family")
        .agg(
            count("*").alias("n_widths"),
            F.sum(n_pages).alias("n_pages"),
            F.min(n_pages).alias("n_rarest"),
            F.max(when(col("width") > 1, n_pages).otherwise(0)).alias("n_usual"),
        )
        .where(is_stable | (n_widths >= _MIN_REPEAT_WIDTHS))
        .select("host", "family", (~is_stable).alias("is_repeat"))
    )


class _LabelledTree:
    """A tree labelled using its host's recurring names, with containers grouped into runs."""

    def __init__(self, nodes: list[Node], recurring: list[dict]) -> None:
        names = {fact["name"] for fact in recurring}
        self.nodes = nodes
        self.labels = []
        self.paths = []
        self.runs: dict[tuple[int, str], list[int]] = defaultdict(list)
        for node_id, node in enumerate(nodes):
            label = f"{node.tag}{'?' * node.is_suspect}.{node.name if node.name in names else ''}"
            self.labels.append(label)
            self.paths.append(_hash(label, self.paths[node.parent] if node_id else 0))
            if node.tag in CONTAINER_TAGS:
                self.runs[node.parent, label].append(node_id)

    def cut_out(self, run: list[int]) -> str:
        """Serialize a run's subtrees to JSON as a flat forest plus each root's index and caption."""
        forest, roots = [], []
        for root in run:
            roots.append((len(forest), self.nodes[root].caption))
            offset = len(forest) - root
            forest.append((-1, self.labels[root]))
            descendants = range(root + 1, self.nodes[root].stop)
            forest += [
                (self.nodes[node_id].parent + offset, self.labels[node_id])
                for node_id in descendants
            ]
        return json.dumps([forest, roots], separators=(",", ":"))


def _runs(nodes: list[Node], recurring: list[dict]) -> list[tuple]:
    """Return the widest run for each container path."""
    tree = _LabelledTree(nodes, recurring)
    widest_runs = {
        tree.paths[run[0]]: run for run in sorted(tree.runs.values(), key=len)
    }.items()
    return [
        (path, len(run), tree.cut_out(run) if len(run) > 1 else None)
        for path, run in widest_runs
    ]


def _assign_positions(
    nodes: list[Node], recurring: list[dict], template: list[dict]
) -> list[tuple]:
    """Return each node's position under its parent, plus the run family and width for containers.

    A container that matches no template column is positioned relative to the last one that did.
    """
    tree = _LabelledTree(nodes, recurring)
    matcher = TreeMatcher()
    subtrees = matcher.add(
        [(node.parent, label) for node, label in zip(nodes, tree.labels)]
    )
    columns_by_path = {}
    for fact in template:
        forest, roots = json.loads(fact["run"])
        template_subtrees = matcher.add(forest)
        columns_by_path[fact["path"]] = [
            (template_subtrees[root], caption) for root, caption in roots
        ]

    def estimate_repeat_likelihood(a: int, b: int) -> RepeatLikelihood:
        same_name = nodes[a].name == nodes[b].name
        min_score = _MIN_SIMILARITY * max(
            matcher.sizes[subtrees[a]], matcher.sizes[subtrees[b]]
        )
        if nodes[a].has_headline or nodes[b].has_headline:
            return RepeatLikelihood.NONE
        if (same_name and nodes[a].name) or matcher.score(
            subtrees[a], subtrees[b]
        ) >= min_score:
            return RepeatLikelihood.LIKELY if same_name else RepeatLikelihood.POSSIBLE
        return RepeatLikelihood.NONE

    positions = [_hash(label, 0) for label in tree.labels]
    likelihoods = [RepeatLikelihood.NONE] * len(nodes)
    widths = [0] * len(nodes)
    for run in tree.runs.values():
        siblings = [(subtrees[node_id], nodes[node_id].caption) for node_id in run]
        template_columns = columns_by_path.get(tree.paths[run[0]])
        alignment = (
            matcher.align(siblings, template_columns) if template_columns else {}
        )
        column, n_inserted = -1, 0
        for index, node_id in enumerate(run):
            column = alignment.get(index, column)
            n_inserted = 0 if index in alignment else n_inserted + 1
            positions[node_id] = _hash(f"{column}+{n_inserted}", positions[node_id])
        for a, b in itertools.pairwise(run):
            likelihoods[b] = estimate_repeat_likelihood(a, b)
            likelihoods[a] = max(likelihoods[a], likelihoods[b])
        if len(run) == 1 and not nodes[run[0]].has_headline:
            likelihoods[run[0]] = RepeatLikelihood.POSSIBLE
        widths[run[0]] = len(run)

    rows, slots = [], {-1: 0}
    for node_id, node in enumerate(nodes):
        slots[node_id] = _hash(str(positions[node_id]), slots[node.parent])
        family = (
            _hash(tree.labels[node_id], slots[node.parent])
            if node.tag in CONTAINER_TAGS
            else 0
        )
        rows.append(
            (positions[node_id], family, widths[node_id], int(likelihoods[node_id]))
        )
    return rows


def _assign_slots(
    nodes: list[Node], places: list[dict], known: list[dict]
) -> list[tuple[int, bool]]:
    """Return each node's slot and repeat flag.

    Falls back to the page's own repeat likelihood for families not classified in ``known``.
    """
    is_repeat_by_family = {fact["family"]: fact["is_repeat"] for fact in known}
    rows = []
    for node, position in zip(nodes, places):
        likelihood = position["likeness"]
        is_repeat = bool(likelihood) and is_repeat_by_family.get(
            position["family"], likelihood == RepeatLikelihood.LIKELY
        )
        path_segment = position["family"] if is_repeat else position["place"]
        rows.append(
            (_hash(str(path_segment), rows[node.parent][0] if rows else 0), is_repeat)
        )
    return rows


def _map_shapes(func: Callable, fields: dict, *columns: Column | str) -> Column:
    """Apply ``func`` as an Arrow UDF to a tree column and any additional JSON columns.

    ``func`` receives the deserialized values and returns a list of tuples matching ``fields``.
    """
    result_type = pa.list_(pa.struct(fields))

    @arrow_udf(from_arrow_type(result_type))
    def apply(trees: pa.Array, *json_arrays: pa.Array) -> pa.Array:
        results = (
            func(
                deserialize_tree(tree.as_py()),
                *(json.loads(value.as_py()) for value in values),
            )
            for tree, *values in zip(trees, *json_arrays)
        )
        return pa.array(results, result_type, size=len(trees))

    return apply(*columns)


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
