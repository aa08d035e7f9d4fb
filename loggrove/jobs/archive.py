"""Compress logs into templates and variable values, and restore every message losslessly.

An archive consists of two tables. ``templates`` stores each tree's matched templates once. In
``lines``, a matched line references its template and stores only what the template omits:

* ``gaps``: the text before, between and after the words that the template covers. The last gap
  includes everything beyond the depth limit.
* ``values``: for each of those words, the word itself for a variable, and null for a literal.
* ``insertions``: for a literal containing characters that the tokenizer deletes, such as the quote
  in ``msg="done``, each run of them with the number of retained characters since the previous run.
  It is null for a line that has no such word.

An unmatched line is stored verbatim in ``raw``, and a null message is stored with no content.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from loggrove.dataset import LOG_DOCS_SCHEMA, PER_APP_LEARNER
from loggrove.functions import paths
from loggrove.functions.tokens import character_class
from loggrove.operators.learning import TreeLearner
from loggrove.operators.matching import MATCHED, match_lines
from loggrove.relational.joins import null_safe_join, lookup_join
from loggrove.session import materialize, new_scratch_path
from loggrove.sources.documents import with_origin

# Arrays up to this length are combined element by element in generated code.
_MAX_UNROLLED_LENGTH = 12


def write_archive(docs: DataFrame, learner: TreeLearner, folder: str) -> None:
    """Archive the ``log_id``, tree key and ``message`` of every document in a new folder."""
    spark = docs.sparkSession
    tokenizer = learner.tokenizer
    if tokenizer.prefix_pattern:
        raise ValueError("An archive needs a tokenizer that cuts no prefix")
    deleted_char = character_class(tokenizer.deleted)
    token_char = character_class(tokenizer.deleted + tokenizer.delimiters, negated=True)
    word_pattern = f"{token_char}++(?:{deleted_char}++{token_char}++)*+"
    gap_pattern = f"{character_class(tokenizer.deleted + tokenizer.delimiters)}*+"
    literal_prefix = paths.LITERAL[1:]
    variable_step = paths.VARIABLE[1:]

    def extract_insertions(step: Column, word: Column) -> Column:
        runs = regexp_extract_all(word, lit(f"{deleted_char}+"), 0)
        parts = F.slice(split(word, f"{deleted_char}+"), 1, size(runs))
        insertions = zip_with(
            parts,
            runs,
            lambda part, run: struct(F.length(part).alias("after"), run.alias("text")),
        )
        return when(
            step.startswith(literal_prefix) & word.rlike(deleted_char), insertions
        )

    # A leading delimiter produces an empty first token, whose template step has no word.
    starts_empty = col("text").rlike(rf"\A{deleted_char}*+{tokenizer.delimiter_class}")
    # Reuse the line's tokens as its words, unless a word contains deleted characters.
    has_insertions = col("has_insertions")
    words = when(
        has_insertions, regexp_extract_all("text", lit(word_pattern), 0)
    ).otherwise(array_remove("tokens", ""))
    values = _zip_with_unrolled(
        "steps", "words", lambda step, word: when(step == variable_step, word)
    )

    # Splitting the text on its words would recompile the regex for every line.
    gaps = regexp_extract_all("text", lit(rf"\G({gap_pattern}){word_pattern}"), 1)
    last_gap = substr("text", F.length(concat_ws("", "gaps", "words")) + 1)
    is_matched = col("status") == MATCHED
    nodes = materialize(learner.nodes(docs))
    encoded = (
        match_lines(docs, nodes, learner, ["log_id", "message", "tokens"])
        .withColumn("template", when(is_matched, col("path")))
        .withColumn("text", when(is_matched, col("message")))
        .withColumn("starts_empty", starts_empty)
        .withColumn(
            "has_insertions",
            col("text").rlike(f"{token_char}{deleted_char}++{token_char}"),
        )
        .withColumn("steps", split("template", "/"))
        .withColumn("steps", _slice_word_steps(col("steps"), first=2))
        .withColumn("words", F.slice(words, 1, size("steps")))
        .withColumn("gaps", F.slice(gaps, 1, size("steps")))
        .select(
            "log_id",
            *learner.by,
            when(is_matched, xxhash64("template")).alias("template_id"),
            "starts_empty",
            concat("gaps", array(last_gap)).alias("gaps"),
            values.alias("values"),
            when(has_insertions, zip_with("steps", "words", extract_insertions)).alias(
                "insertions"
            ),
            when(~is_matched, col("message")).alias("raw"),
        )
    )
    null_message_docs = docs.filter(col("message").isNull()).select(
        "log_id", *learner.by
    )
    lines = encoded.unionByName(null_message_docs, allowMissingColumns=True)
    lines.write.parquet(f"{folder}/lines", compression="zstd")

    join_keys = [*learner.by, "template_id"]
    used_keys = spark.read.parquet(f"{folder}/lines").select(*join_keys).distinct()
    templates = nodes.select(*learner.by, xxhash64("path"), "path").toDF(
        *join_keys, "template"
    )
    templates = null_safe_join(templates, used_keys, join_keys, "left_semi")
    templates.write.parquet(f"{folder}/templates", compression="zstd")


def read_archive(spark: SparkSession, folder: str, by: Sequence[str]) -> DataFrame:
    """Return every archived document with its original ``message`` restored.

    ``stored_as`` is ``template``, ``raw`` or ``missing``. ``template`` is null unless the line
    matched, and ``n_saved`` counts the characters saved by storing the literals in the template.
    """

    def extract_literal(segment: Column) -> Column:
        return when(segment.startswith(paths.LITERAL), paths.segment_token(segment))

    def apply_insertions(word: Column, insertions: Column) -> Column:
        def insert_run(acc: Column, run: Column) -> Column:
            prefix = concat(acc["done"], F.left(acc["rest"], run["after"]), run["text"])
            return struct(
                prefix.alias("done"),
                substr(acc["rest"], run["after"] + 1).alias("rest"),
            )

        initial = struct(F.left(word, lit(0)).alias("done"), word.alias("rest"))
        restored_word = aggregate(
            insertions,
            initial,
            insert_run,
            lambda acc: concat(acc["done"], acc["rest"]),
        )
        return coalesce(restored_word, word)

    templates = (
        spark.read.parquet(f"{folder}/templates")
        .withColumn(
            "literals", transform(paths.segments(col("template")), extract_literal)
        )
        .withColumn("n_saved", F.length(array_join("literals", "")).cast("long"))
    )
    template_literals = _slice_word_steps(col("literals"))
    literals = when(col("insertions").isNull(), template_literals).otherwise(
        zip_with(template_literals, "insertions", apply_insertions)
    )
    words = _zip_with_unrolled(
        "values", "literals", lambda value, word: coalesce(value, word)
    )
    restored_message = array_join(
        _zip_with_unrolled("gaps", "words", lambda gap, word: concat_ws("", gap, word)),
        "",
    )
    stored_as = (
        when(col("template_id").isNotNull(), "template")
        .when(col("raw").isNotNull(), "raw")
        .otherwise("missing")
    )
    lines = spark.read.parquet(f"{folder}/lines")
    lines = lookup_join(lines, templates, [*by, "template_id"], "left")
    return (
        lines.withColumn("literals", literals)
        .withColumn("words", words)
        .select(
            "log_id",
            *by,
            stored_as.alias("stored_as"),
            "template",
            coalesce("raw", restored_message).alias("message"),
            zeroifnull("n_saved").alias("n_saved"),
        )
    )


def template_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every message through an archive of templates and variable values."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    folder = new_scratch_path(spark, "archive")
    write_archive(docs, PER_APP_LEARNER, folder)
    return read_archive(spark, folder, PER_APP_LEARNER.by)


def _zip_with_unrolled(
    left: str, right: str, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``zip_with``, unrolled for short arrays to avoid Spark's interpreted lambdas."""
    length = greatest(array_size(left), array_size(right))
    is_short = (
        col(left).isNotNull()
        & col(right).isNotNull()
        & (length <= _MAX_UNROLLED_LENGTH)
    )
    unrolled = array(
        *(combine(get(left, i), get(right, i)) for i in range(_MAX_UNROLLED_LENGTH))
    )
    return when(is_short, F.slice(unrolled, 1, length)).otherwise(
        zip_with(left, right, combine)
    )


def _slice_word_steps(steps: Column, first: int = 1) -> Column:
    """Slice a template's steps from position ``first``, skipping that of an empty first token."""
    return F.slice(steps, first + col("starts_empty").cast("int"), size(steps))
