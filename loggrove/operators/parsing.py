"""Parse log lines into structured records: a template and its variable values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from loggrove.functions import paths
from loggrove.operators.learning import TreeLearner

UNPARSED = "?"


def parse_lines(
    docs: DataFrame, learner: TreeLearner, keep: Sequence[str] = ()
) -> DataFrame:
    """Learn trees from the lines and return each line's ``template`` and ``is_matched``.

    The template is the path of the deepest node that counts the line. ``keep`` lists the columns
    of ``docs`` to pass through. It may also include ``variables``, which holds the line's tokens
    at the variable positions of its template.
    """
    routed_lines = learner.place(
        docs, ["tokens" if name == "variables" else name for name in keep]
    )
    if "variables" in keep:
        variable_values = paths.extract_variable_values(col("path"), col("tokens"))
        routed_lines = routed_lines.withColumn("variables", variable_values)
    return routed_lines.select(
        *dict.fromkeys([*learner.by, *keep]),
        col("path").alias("template"),
        "is_matched",
    )


def template_or_unparsed() -> Column:
    """Return a parsed line's template, or ``UNPARSED`` if the line is unmatched."""
    return when(col("is_matched"), col("template")).otherwise(UNPARSED)
