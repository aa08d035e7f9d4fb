"""Extract the main text of web pages using per-host wrapper induction.

Pages from one host are rendered from the same template, which is inferred by aligning their trees:

1. ``parse_pages`` parses each page into a DOM tree and text blocks.
2. ``deduplicate_stories`` drops recrawls and near-duplicates so that each article votes once.
3. ``html_slots.align_shapes`` assigns each node a *slot* using simple tree matching.
4. ``induce_wrappers`` aggregates over all stories. Text that appears in a container on nearly all
   its pages is a template *constant*. A container whose other texts nearly all recur is *rotating*,
   e.g. teasers and ads. Each story then votes on which of its variable slots contain the article,
   and the slots chosen by majority vote become the wrapper's *content slots*.
5. ``apply_wrappers`` returns the variable text of a page's content slots, in document order.

Templates and wrappers are rows keyed by host and path or slot. Every count is a Spark aggregate,
and each page is joined only to the rows for its own nodes, so no value grows with the number of
pages per host.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from loggrove.llm.html_articles import PageLayout, ArticleExtraction
from loggrove.llm.html_pages import TextBlock, ParsedPage, deserialize_tree
from loggrove.llm.html_slots import align_shapes, join_host_facts
from loggrove.llm.tasks import split_batches_by_size
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize_as_table, new_scratch_path

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_BATCH_BYTES = 2 << 20
_BATCH_PAGES = 512

# Sentinel digests for a container itself and for all its rare texts. Real digests are non-negative.
_BOX, _RARE_TEXTS = -1, -2

_BLOCK_TYPES = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
_PARSED_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.string(),
        "story": pa.int64(),
        "shape": pa.int64(),
        "tree": pa.string(),
        "names": pa.list_(pa.string()),
        "headline": pa.int32(),
        "blocks": pa.list_(pa.struct(zip(TextBlock._fields, _BLOCK_TYPES))),
        "texts": pa.list_(pa.string()),
    }
)
_VOTE_TYPE = pa.struct({"slot": pa.int64(), "is_chosen": pa.bool_()})


def extract_main_text(
    pages: DataFrame, constant_share: float = 0.8, min_pages: int = 3
) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by blank lines. Text that appears on at least ``constant_share`` of the pages with its container
    is removed as boilerplate, except for headings between two content blocks. Slots seen on fewer
    than ``min_pages`` distinct pages fall back to single-page heuristics, as do pages whose URL is
    null or has no host. A container next to the article is excluded if at least ``constant_share``
    of its variable texts recur on ``min_pages`` or more pages.

    Null or empty HTML, or a page without an article, yields an empty string. Malformed markup is
    parsed much as in a browser, with no limit on length, width or depth. Ties between containers go
    to the first. Each input row produces one output row, including duplicates and rows with a null
    ID. Extra columns are ignored. Empty input returns no rows.
    """
    spark = pages.sparkSession
    scratch_path = new_scratch_path(spark, "parsed-pages")
    parse_pages(pages).write.parquet(scratch_path, compression="zstd")
    parsed = spark.read.parquet(scratch_path)

    stories = materialize_as_table(deduplicate_stories(parsed))
    layouts = align_shapes(
        materialize_as_table(count_page_shapes(parsed, stories)), min_pages
    )
    wrappers = induce_wrappers(stories, layouts, constant_share, min_pages)
    return apply_wrappers(parsed, layouts, wrappers)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in ``pages.parquet`` under ``data_dir``."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``page_id``, ``url``, ``host`` and the ``ParsedPage.outline`` columns."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html", _BATCH_BYTES):
            rows = [
                row | ParsedPage(row["html"]).outline() for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _PARSED_PAGE_SCHEMA)

    return pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")).alias("host"),
        coalesce("html", lit("")).alias("html"),
    ).mapInArrow(parse_batches, from_arrow_schema(_PARSED_PAGE_SCHEMA))


def deduplicate_stories(parsed: DataFrame) -> DataFrame:
    """Keep one page per ``host`` and ``story``, dropping the ``texts`` column."""
    return (
        parsed.where((col("host") != "") & (size("blocks") > 0))
        .groupBy("host", "story")
        .agg(
            F.min(struct("shape", "tree", "names", "headline", "blocks")).alias("page")
        )
        .select("host", "page.*")
    )


def count_page_shapes(parsed: DataFrame, stories: DataFrame) -> DataFrame:
    """Return each host's distinct trees, with the number of stories per tree as ``n_pages``."""
    shape_cols = ["host", "shape", "tree", "names"]
    return (
        stories.select(*shape_cols, lit(1).alias("n_pages"))
        .union(parsed.select(*shape_cols, lit(0)))
        .groupBy(*shape_cols)
        .agg(F.sum("n_pages").alias("n_pages"))
    )


def induce_wrappers(
    stories: DataFrame, layouts: DataFrame, constant_share: float, min_pages: int
) -> DataFrame:
    """Return the ``find_boilerplate`` columns and ``is_content`` per ``host`` and ``slot``.

    ``is_content`` is null if the slot has variable text on fewer than ``min_pages`` pages.
    """
    boilerplate = materialize_as_table(
        find_boilerplate(stories, layouts, constant_share, min_pages)
    )
    content_labels = (
        _join_slot_rules(stories, layouts, boilerplate)
        .select("host", inline(_map_pages(ArticleExtraction.votes, _VOTE_TYPE)))
        .groupBy("host", "slot")
        .agg(count("*").alias("n_pages"), count_if("is_chosen").alias("n_chosen"))
        .where(col("n_pages") >= min_pages)
        .select(
            "host", "slot", (2 * col("n_chosen") >= col("n_pages")).alias("is_content")
        )
    )
    wrappers = content_labels.join(boilerplate, ["host", "slot"], "full")
    return wrappers.withColumn("constants", coalesce("constants", array()))


def find_boilerplate(
    stories: DataFrame, layouts: DataFrame, constant_share: float, min_pages: int
) -> DataFrame:
    """Return ``constants`` (text digests) and ``is_rotating`` per ``host`` and container ``slot``.

    The number of constants is roughly bounded by one page's block count. Rotation is measured over
    distinct texts, so many near-duplicates of one article do not mark its container as rotating.
    """

    def build_occurrences(digest_fn: Callable[[Column], Column]) -> Column:
        def to_occurrence(block: Column) -> Column:
            slot = get("slots", block["box"])["slot"]
            return struct(slot.alias("slot"), digest_fn(block).alias("digest"))

        return transform("blocks", to_occurrence)

    # Count each text once per page, and each container once per page under the sentinel digest.
    occurrences = concat(
        build_occurrences(lambda block: block["digest"]),
        build_occurrences(lambda _: lit(_BOX)),
    )
    sorted_occurrences = col("mentions")
    deduplicated = F.filter(
        sorted_occurrences, lambda x, i: ~x.eqNullSafe(get(sorted_occurrences, i - 1))
    )
    digest = col("digest")
    n_pages = col("n_pages")
    digest_counts = materialize_as_table(
        lookup_join(
            stories.select("host", "shape", "blocks"), layouts, ["host", "shape"]
        )
        # Explode a single-element array so Spark does not recompute the expression for every use.
        .select("host", explode(array(sort_array(occurrences))).alias("mentions"))
        .select("host", inline(deduplicated))
        .groupBy("host", "slot", "digest")
        .agg(count("*").alias("n_pages"))
        .where((digest != _BOX) | (n_pages >= min_pages))
        .withColumn("digest", when(n_pages >= min_pages, digest).otherwise(_RARE_TEXTS))
        .groupBy("host", "slot", "digest")
        .agg(F.max(n_pages).alias("n_pages"), count("*").alias("n_texts"))
    )
    container_counts = digest_counts.where(digest == _BOX).select(
        "host", "slot", n_pages.alias("n_with_box")
    )
    is_constant = (digest >= 0) & (n_pages >= constant_share * col("n_with_box"))
    n_recurring = count_if((digest >= 0) & ~is_constant)
    n_variable = greatest(F.sum(when(~is_constant, col("n_texts"))), lit(1))
    return (
        lookup_join(
            digest_counts.where(digest != _BOX), container_counts, ["host", "slot"]
        )
        .groupBy("host", "slot")
        .agg(
            sort_array(collect_list(when(is_constant, digest))).alias("constants"),
            (n_recurring >= constant_share * n_variable).alias("is_rotating"),
        )
        .where((size("constants") > 0) | col("is_rotating"))
    )


def apply_wrappers(
    parsed: DataFrame, layouts: DataFrame, wrappers: DataFrame
) -> DataFrame:
    """Extract the main text of parsed pages. Only outlines go to Python; texts stay in the JVM."""
    block_indexes = _map_pages(lambda extraction: extraction.article, pa.int32())
    text = concat_ws(
        "\n\n", transform(block_indexes, lambda index: get("texts", index))
    )
    return (
        _join_slot_rules(parsed.drop("story", "names"), layouts, wrappers)
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def _join_slot_rules(
    pages: DataFrame, layouts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Join each page to its ``slots`` and their rules (``facts``), looked up once per shape."""
    layouts = join_host_facts(layouts, col("slots.slot"), rules, "slot")
    return lookup_join(
        pages, layouts.withColumn("slots", to_json("slots")), ["host", "shape"]
    )


def _map_pages(
    result_fn: Callable[[ArticleExtraction], list], item_type: pa.DataType
) -> Column:
    """Return an array column of ``result_fn`` applied to each page's article extraction.

    The pages must already be joined to their slot rules.
    """

    def extract_batch(trees, slots, rules, headlines, blocks) -> Iterator[list]:
        fields = (
            field.to_numpy(False).tolist() for field in blocks.flatten().flatten()
        )
        all_blocks = map(TextBlock._make, zip(*fields))
        layout_cache = {}
        shapes = zip(trees.to_pylist(), slots.to_pylist(), rules.to_pylist())
        for shape, headline, n_blocks in zip(
            shapes, headlines.to_pylist(), blocks.value_lengths()
        ):
            if shape not in layout_cache:
                layout_cache[shape] = PageLayout(
                    deserialize_tree(shape[0]), *map(json.loads, shape[1:])
                )
            page_blocks = list(itertools.islice(all_blocks, n_blocks.as_py()))
            yield result_fn(layout_cache[shape].read(page_blocks, headline))

    @arrow_udf(from_arrow_type(pa.list_(item_type)))
    def extract_articles(*columns: pa.Array) -> pa.Array:
        results = []
        for start in range(0, len(columns[0]), _BATCH_PAGES):
            results += extract_batch(
                *(column.slice(start, _BATCH_PAGES) for column in columns)
            )
        return pa.array(results, pa.list_(item_type))

    return extract_articles("tree", "slots", "facts", "headline", "blocks")
