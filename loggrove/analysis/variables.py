"""Profile the values of template variables. A slot is one variable position of one template."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from loggrove.dataset import LOG_DOCS_SCHEMA, PER_APP_LEARNER, SECOND_WEEK_START
from loggrove.functions.times import timestamp_ntz_literal
from loggrove.operators.parsing import parse_lines
from loggrove.relational.joins import null_safe_join, lookup_join
from loggrove.relational.sequences import OrderedGroups, top_k_per_group
from loggrove.session import materialize
from loggrove.sources.documents import with_origin

SLOT_KEY = ("app", "template", "slot_no")

# Patterns for type inference, narrowest first. Anything else falls back to text.
VALUE_TYPES = {
    "integer": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "ipv4": r"[0-9]{1,3}(\.[0-9]{1,3}){3}",
    "hex": r"[0-9a-fA-F]+",
}

# The pattern for values treated as numeric, and a type that stores them without precision loss.
NUMBER_PATTERN = r"-?[0-9]{1,15}(\.[0-9]{1,6})?"
_NUMBER_TYPE = "decimal(21,6)"


def explode_slot_values(parsed: DataFrame) -> DataFrame:
    """Return one row per matched line and variable, with 1-based ``slot_no`` and ``slot_value``."""
    return (
        parsed.filter(col("is_matched"))
        .select("*", posexplode("variables").alias("slot_no", "slot_value"))
        .withColumn("slot_no", col("slot_no") + 1)
        .drop("variables", "is_matched")
    )


def profile_slot_types(parsed: DataFrame) -> DataFrame:
    """Infer the narrowest ``value_type`` for each slot, with value counts and min/max lengths."""
    return (
        _count_slot_values(parsed)
        .groupBy(*SLOT_KEY)
        .agg(
            _infer_narrowest_type(),
            F.sum("n_lines").alias("n_values"),
            count("*").alias("n_distinct"),
            F.min(length("slot_value")).alias("min_length"),
            F.max(length("slot_value")).alias("max_length"),
        )
    )


def get_top_values(parsed: DataFrame, k: int = 5) -> DataFrame:
    """Return each slot's ``k`` most frequent values and their ``share``, with ties in byte order."""
    value_counts = materialize(_count_slot_values(parsed))
    totals = value_counts.groupBy(*SLOT_KEY).agg(F.sum("n_lines").alias("n_values"))
    top_values = top_k_per_group(
        value_counts, SLOT_KEY, [desc("n_lines"), "slot_value"], k, "value_rank"
    )
    share = (col("n_lines") / col("n_values")).alias("share")
    return null_safe_join(top_values, totals, SLOT_KEY).select(
        *SLOT_KEY, "value_rank", "slot_value", "n_lines", share
    )


def find_new_values(
    parsed: DataFrame, since: datetime, max_cardinality: int = 20
) -> DataFrame:
    """Find values first seen at or after ``since`` in slots that were categorical until then."""
    is_baseline = col("ts") < timestamp_ntz_literal(since)
    value_history = materialize(
        explode_slot_values(parsed.filter(col("ts").isNotNull()))
        .groupBy(*SLOT_KEY, "slot_value")
        .agg(
            count_if(is_baseline).alias("n_early"),
            count("*").alias("n_lines"),
            F.min("ts").alias("first_ts"),
        )
    )
    categorical_slots = (
        value_history.filter(col("n_early") > 0)
        .groupBy(*SLOT_KEY)
        .agg(count("*").alias("n_known"), F.sum("n_early").alias("n_seen"))
        .filter(
            (col("n_known") <= max_cardinality) & (col("n_seen") >= 2 * col("n_known"))
        )
    )
    new_values = lookup_join(
        value_history.filter(col("n_early") == 0), categorical_slots, SLOT_KEY
    )
    return new_values.select(*SLOT_KEY, "slot_value", "n_known", "n_lines", "first_ts")


def find_type_violations(
    parsed: DataFrame, since: datetime, min_values: int = 20
) -> DataFrame:
    """Find values at or after ``since`` that violate the type inferred from a slot's earlier values.

    A variable accepts any token, so a line with error text in place of a latency still matches its
    template. Slots with fewer than ``min_values`` earlier values have no reliable type and are skipped.
    """
    values = materialize(
        explode_slot_values(parsed).select("log_id", "ts", *SLOT_KEY, "slot_value")
    )
    is_baseline = col("ts") < timestamp_ntz_literal(since)
    inferred_types = (
        values.filter(is_baseline)
        .groupBy(*SLOT_KEY)
        .agg(_infer_narrowest_type(), count("*").alias("n_known"))
        .filter((col("value_type") != "text") & (col("n_known") >= min_values))
    )
    type_checks = [
        when(col("value_type") == name, _matches_pattern(VALUE_TYPES[name]))
        for name in VALUE_TYPES
    ]
    violations = lookup_join(
        values.filter(~is_baseline), inferred_types, SLOT_KEY
    ).filter(~coalesce(*type_checks))
    return violations.select("log_id", *SLOT_KEY, "slot_value", "value_type")


def find_numeric_outliers(
    parsed: DataFrame, min_values: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find values of numeric slots more than ``iqr_multiplier`` IQRs below Q1 or above Q3.

    The quartiles are exact. They are computed from each slot's cumulative histogram, so no single
    task has to hold all of a slot's values.
    """
    values = materialize(
        explode_slot_values(parsed).select(
            "log_id", *SLOT_KEY, _parse_number(_NUMBER_TYPE).alias("number")
        )
    )
    numeric_slots = (
        values.groupBy(*SLOT_KEY)
        .agg(count("*").alias("n_values"), count("number").alias("n_numbers"))
        .filter((col("n_numbers") == col("n_values")) & (col("n_values") >= min_values))
    )
    histogram = (
        lookup_join(values, numeric_slots, SLOT_KEY)
        .groupBy(*SLOT_KEY, "n_values", "number")
        .count()
    )
    ranked = OrderedGroups.of(histogram, SLOT_KEY, ["number"]).with_running_sum(
        "rank", col("count")
    )

    def quartile(n: int) -> Column:
        reaches_quartile = 4 * col("rank") >= n * col("n_values")
        return F.min(when(reaches_quartile, col("number"))).alias(f"q{n}")

    quartiles = ranked.rows().groupBy(*SLOT_KEY).agg(quartile(1), quartile(3))
    number = col("number")
    q1 = col("q1")
    q3 = col("q3")
    return (
        lookup_join(values, quartiles, SLOT_KEY)
        .filter(
            ~number.between(
                q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
            )
        )
        .select(
            "log_id",
            "slot_no",
            "app",
            "template",
            number.cast("double").alias("slot_value"),
            q1.cast("double"),
            q3.cast("double"),
        )
    )


def estimate_cardinalities(parsed: DataFrame, log2_registers: int = 13) -> DataFrame:
    """Estimate each slot's distinct count per ``log_day``, and overall with a null ``log_day``.

    The overall estimate merges the daily HyperLogLog sketches, so the values are scanned once.
    """
    # Hash values first: the sketch ignores empty strings, but the empty token is a valid value.
    sketch = hll_sketch_agg(xxhash64("slot_value"), log2_registers)
    return (
        explode_slot_values(parsed)
        .groupBy(*SLOT_KEY, col("ingested_at").cast("date").alias("log_day"))
        .agg(count("*").alias("n_values"), sketch.alias("sketch"))
        .withColumn("log_day", explode(array("log_day", lit(None))))
        .groupBy(*SLOT_KEY, "log_day")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("est_distinct"),
        )
    )


def estimate_quantiles(parsed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute each numeric slot's min, max and percentiles, with rank error up to ``1 / accuracy``."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        explode_slot_values(parsed)
        .withColumn("number", _parse_number("double"))
        .groupBy(*SLOT_KEY)
        .agg(
            count("*").alias("n_values"),
            count("number").alias("n_numbers"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            percentile_approx("number", list(percentiles.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .filter(col("n_numbers") == col("n_values"))
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(percentiles)}
        )
        .drop("n_numbers", "quantiles")
    )


def new_variable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new second-week values of variables that had low cardinality in the first week."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return find_new_values(
        parse_lines(docs, PER_APP_LEARNER, ["ts", "variables"]), SECOND_WEEK_START
    )


def variable_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find second-week values that violate their variable's type as inferred from the first week."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    parsed = parse_lines(docs, PER_APP_LEARNER, ["log_id", "ts", "variables"])
    return find_type_violations(parsed, SECOND_WEEK_START)


def numeric_variable_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with an outlier in a numeric variable, such as a latency or size."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return find_numeric_outliers(
        parse_lines(docs, PER_APP_LEARNER, ["log_id", "variables"])
    )


def variable_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each variable."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return profile_slot_types(parse_lines(docs, PER_APP_LEARNER, ["variables"]))


def variable_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each variable."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return get_top_values(parse_lines(docs, PER_APP_LEARNER, ["variables"]))


def approx_variable_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each variable, per day and overall."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return estimate_cardinalities(
        parse_lines(docs, PER_APP_LEARNER, ["ingested_at", "variables"])
    )


def approx_variable_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each numeric variable."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return estimate_quantiles(parse_lines(docs, PER_APP_LEARNER, ["variables"]))


def _count_slot_values(parsed: DataFrame) -> DataFrame:
    return (
        explode_slot_values(parsed)
        .groupBy(*SLOT_KEY, "slot_value")
        .agg(count("*").alias("n_lines"))
    )


def _matches_pattern(pattern: str) -> Column:
    return col("slot_value").rlike(rf"\A(?:{pattern})\z")


def _infer_narrowest_type() -> Column:
    candidate_types = [
        when(bool_and(_matches_pattern(pattern)), name)
        for name, pattern in VALUE_TYPES.items()
    ]
    return coalesce(*candidate_types, lit("text")).alias("value_type")


def _parse_number(data_type: str) -> Column:
    return when(_matches_pattern(NUMBER_PATTERN), col("slot_value").try_cast(data_type))
