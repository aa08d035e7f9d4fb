"""Filter documents on text statistics using two fixed rules and an isolation forest.

Hand-tuned thresholds on symbols, word lengths and repetition only suit one corpus and language. An
isolation forest (Liu, Ting and Zhou, 2008) needs none. Its trees randomly split the statistics of
normal documents, and a document that is isolated after a few splits is an outlier, whichever
statistics cause it. Labelled documents are then used to calibrate the anomaly score threshold.

The texts are scanned once. All later steps use a materialized table of per-document counts.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, greatest, lit, when, xxhash64

from loggrove.llm.runs import ByteRuns, build_byte_mask, find_runs, to_terminated_bytes
from loggrove.llm.tasks import split_batches_by_size, unpack_rows
from loggrove.relational.sequences import sample_per_group
from loggrove.session import materialize_as_table
from loggrove.sources.tables import StoredTable

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
COUNT_COLUMNS = (
    *BASE_COUNT_COLUMNS,
    *("n_lines", "n_closed_lines", "n_letters"),
    *("n_symbol_words", "n_letterless_words", "n_short_words", "n_top_word"),
)

# Isolation forest features as (numerator, denominator). Ratios normalize for document length.
RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_symbol_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_closed_lines", "n_lines"),
)

_ANOMALY_REASONS = [
    f"{direction} {numerator} per {denominator}"
    for numerator, denominator in RATIO_FEATURES
    for direction in ("low", "high")
]

# Lookup tables that classify UTF-8 bytes. Every non-ASCII character counts as a letter.
_IS_WORD_BYTE = ~build_byte_mask(b" \t\n\v\f\r")
_IS_CHAR_START = ~build_byte_mask(range(0x80, 0xC0))
_IS_LETTER_START = build_byte_mask(
    [*string.ascii_letters.encode(), *range(0xC0, 0x100)]
)
_IS_SYMBOL = build_byte_mask(b"#*$%&|<>")
_IS_TERMINAL_PUNCTUATION = build_byte_mask(b'.!?"')

_SHORT_WORD_CHARS = 3
_BATCH_BYTES = 1 << 19
_N_SCORE_BINS = 10_000


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    rejection_cost: float = 2.0,
) -> DataFrame:
    """Return each document's ``doc_id``, statistics, ``anomaly_score``, ``kept`` and ``reason``.

    The statistics come from ``compute_rule_statistics``. A document is kept unless it fails a base
    rule or scores above the threshold. The forest is trained on at most ``max_examples`` documents
    whose ``quality`` label is 1. The threshold is calibrated on all labelled documents, where
    rejecting a good one costs ``rejection_cost`` times as much as keeping a bad one. Documents that
    fail a base rule are excluded from both training and calibration.

    A null or empty text has no words and fails the base rules. Texts are never truncated. Every
    input row produces one output row, including duplicates and rows with a null id, and identical
    texts get identical results. Labels other than 0 and 1 are ignored, and a document with
    conflicting labels is treated as bad. If either class has no examples, only the base rules
    apply. Other columns are ignored. Empty input returns no rows.
    """
    stats = materialize_as_table(compute_rule_statistics(docs))
    return fit_quality_filter(stats, labels, max_examples, rejection_cost).judge(stats)


def fit_quality_filter(
    stats: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    rejection_cost: float = 2.0,
) -> QualityFilter:
    """Fit a reusable filter on ``compute_rule_statistics`` output. See ``apply_quality_rules``."""
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
    )
    passing = stats.filter(~col("base_failed"))
    labelled = materialize_as_table(passing.distinct().join(doc_labels, "doc_id"))

    good_docs = labelled.filter("is_good").withColumn(
        "row_id", xxhash64("doc_id", *COUNT_COLUMNS)
    )
    sample = sample_per_group(good_docs, ["is_good"], "row_id", max_examples, seed=0)
    examples = sample.select(
        "sample_no", compute_rule_ratios().alias("ratios")
    ).toArrow()
    points = _to_feature_matrix(
        examples.sort_by("sample_no")["ratios"].combine_chunks()
    )
    forest = IsolationForest.grow(points)
    score = forest.score(compute_rule_ratios()).alias("anomaly_score")
    threshold = calibrate_threshold(labelled.select("is_good", score), rejection_cost)
    medians = (
        np.median(points, axis=0) if len(points) else np.zeros(len(RATIO_FEATURES))
    )
    return QualityFilter(forest, threshold, medians)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, filter decision and rejection reason."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return apply_quality_rules(docs, labels).select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept", "anomaly_score", "reason"
    )


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the exact ``COUNT_COLUMNS`` of each full ``text``, and ``base_failed``.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line, and ``n_closed_lines`` those ending in terminal punctuation.
    ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    ``n_top_word`` is the count of the most frequent word. A text fails the base rules if it has
    fewer than 50 words or if more than half of its words are in repeated trigrams.
    """

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            counts = compute_rule_counts(batch["text"])
            columns = [
                batch["doc_id"],
                *(counts[name].astype(np.int64) for name in COUNT_COLUMNS),
            ]
            yield pa.record_batch(columns, ["doc_id", *COUNT_COLUMNS])

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(
            compute_partition_counts,
            ", ".join(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS)),
        )
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
    )


def compute_rule_ratios() -> Column:
    """Return the ``RATIO_FEATURES`` of a statistics row, all 0 for a text without words."""
    return F.array(
        *(
            col(numerator) / greatest(denominator, lit(1))
            for numerator, denominator in RATIO_FEATURES
        )
    )


def compute_rule_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for a batch of texts."""
    data, bounds = to_terminated_bytes(texts)
    words = find_runs(data, bounds, _IS_WORD_BYTE.take(data))

    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts))

    # Compute statistics once per distinct word, then weight them by its frequency in each text.
    word_bytes, word_bounds = unpack_rows(words.distinct, "u1")
    n_chars, n_letters, n_symbols = (
        np.diff(np.append(0, byte_mask.take(word_bytes).cumsum())[word_bounds])
        for byte_mask in (_IS_CHAR_START, _IS_LETTER_START, _IS_SYMBOL)
    )
    text_word_keys, word_counts = np.unique(
        words.rows << 32 | words.ids, return_counts=True
    )
    text_ids = text_word_keys >> 32
    word_ids = text_word_keys & 0xFFFFFFFF
    word_stats = {
        "word_chars": n_chars,
        "n_symbols": n_symbols,
        "n_letters": n_letters,
        "n_symbol_words": n_symbols > 0,
        "n_letterless_words": n_letters == 0,
        "n_short_words": (n_letters > 0) & (n_chars <= _SHORT_WORD_CHARS),
    }
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, text_ids, word_counts)

    lines = find_runs(data, bounds, data != ord("\n"))
    cumulative_words = np.searchsorted(words.starts, lines.stops)
    has_word = cumulative_words > np.searchsorted(words.starts, lines.starts)
    line_rows = lines.rows[has_word]
    last_bytes = data[words.stops[cumulative_words[has_word] - 1] - 1]
    distinct_line_rows = np.unique(line_rows << 32 | lines.ids[has_word]) >> 32

    return {
        name: count_per_text(text_ids, word_counts * values[word_ids])
        for name, values in word_stats.items()
    } | {
        "n_words": count_per_text(text_ids, word_counts),
        "n_top_word": n_top_word,
        "n_repeat_words": count_per_text(words.rows[_in_repeated_trigram(words)]),
        "n_lines": count_per_text(line_rows),
        "n_dup_lines": count_per_text(line_rows) - count_per_text(distinct_line_rows),
        "n_closed_lines": count_per_text(
            line_rows, _IS_TERMINAL_PUNCTUATION[last_bytes]
        ),
    }


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees stored as arrays with one row per tree. Node n has children 2n and 2n + 1.

    Attributes:
        features: The index of the feature that each internal node splits on.
        cuts: The split threshold; greater values go right. Below a leaf all points go left.
        lengths: The path length at each node of the last level, normalized by the mean length.
    """

    features: np.ndarray
    cuts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        n_trees: int = 200,
        tree_points: int = 256,
        margin: float = 0.5,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on a sample of ``tree_points`` rows from the inlier matrix ``points``.

        A split between two training points never separates the most extreme one from an outlier far
        beyond it. Thresholds are therefore drawn from a node's range extended by ``margin`` times
        its width on each side, and those outside the range isolate such outliers immediately. With
        no training points, all scores are 0.5.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(tree_points, len(points))
        n_leaves = 1 << math.ceil(math.log2(tree_points))
        features = np.zeros((n_trees, n_leaves), np.intp)
        cuts = np.full((n_trees, n_leaves), np.inf)
        lengths = np.ones((n_trees, n_leaves))
        total_length = 0.0

        for tree in range(n_trees if sample_size > 1 else 0):
            queue = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
            for node, node_points in queue:
                if node >= n_leaves or len(node_points) < 2:
                    depth = node.bit_length() - 1
                    length = depth + expected_path_length(len(node_points))
                    lengths[tree, node * (n_leaves >> depth) - n_leaves] = length
                    total_length += length * len(node_points)
                    continue
                feature = features[tree, node] = rng.integers(points.shape[1])
                low = node_points[:, feature].min()
                high = node_points[:, feature].max()
                # A constant feature has zero range, so fall back to 1, a ratio's natural scale.
                padding = margin * (high - low or 1.0)
                cut = cuts[tree, node] = rng.uniform(low - padding, high + padding)
                goes_right = node_points[:, feature] > cut
                queue += [
                    (2 * node, node_points[~goes_right]),
                    (2 * node + 1, node_points[goes_right]),
                ]
        mean_length = total_length / (n_trees * sample_size) if total_length else 1.0
        return cls(features, cuts, lengths / mean_length)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: about 0.5 for inliers and approaching 1 for outliers."""
        values = points.ravel()
        row_starts = np.arange(len(points)) * points.shape[1]
        n_trees, n_leaves = self.lengths.shape
        total_lengths = np.zeros(len(points))
        for features, cuts, lengths in zip(self.features, self.cuts, self.lengths):
            nodes = np.ones(len(points), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (values[row_starts + features[nodes]] > cuts[nodes])
            total_lengths += lengths[nodes - n_leaves]
        return 0.5 ** (total_lengths / n_trees)

    def oddest_features(self, points: np.ndarray, baseline: np.ndarray) -> np.ndarray:
        """Return the index of each point's most anomalous feature, taking the first on ties.

        Each feature is scored by substituting it alone into ``baseline``. Resetting one feature at
        a time to the baseline instead would show no effect when several are anomalous.
        """
        masks = np.eye(len(baseline), dtype=bool)
        return np.argmax(
            [self.scores(np.where(mask, points, baseline)) for mask in masks], axis=0
        )

    def score(self, ratios: Column) -> Column:
        """Return the anomaly score for a ``compute_rule_ratios`` column."""

        @arrow_udf("double")
        def anomaly_score_udf(rows: pa.Array) -> pa.Array:
            return pa.array(self.scores(_to_feature_matrix(rows)))

        return anomaly_score_udf(ratios)


@dataclass(frozen=True)
class QualityFilter:
    """An isolation forest, its score threshold, and the median training ratios (``typical``).

    Save the filter to apply the same criteria to later crawls.
    """

    forest: IsolationForest
    threshold: float
    typical: np.ndarray

    def judge(self, stats: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, ``kept`` and ``reason`` to batch or streaming statistics.

        The reason is null for a kept document. Otherwise it is "too short", "repetitive", or the
        most anomalous ratio, such as "high n_symbols per word_chars".
        """
        # Capture only these fields: serializing self would require the package on the executors.
        forest = self.forest
        threshold = self.threshold
        medians = self.typical

        @arrow_udf("anomaly_score double, oddity string")
        def detect_anomalies_udf(ratios: pa.Array, base_failed: pa.Array) -> pa.Array:
            points = _to_feature_matrix(ratios)
            scores = forest.scores(points)
            is_outlier = (scores > threshold) & ~base_failed.to_numpy(False)
            features = np.zeros(len(points), np.intp)
            outliers = points[is_outlier]
            if len(outliers):
                features[is_outlier] = forest.oddest_features(outliers, medians)
            is_high = points[np.arange(len(points)), features] > medians[features]
            reasons = pa.array(_ANOMALY_REASONS).take(
                pa.array(2 * features + is_high, mask=~is_outlier)
            )
            return pa.StructArray.from_arrays(
                [scores, reasons], ["anomaly_score", "oddity"]
            )

        reason = (
            when(col("n_words") < MIN_WORDS, "too short")
            .when(col("base_failed"), "repetitive")
            .otherwise(col("_assessed.oddity"))
        )
        decision_columns = {"kept": reason.isNull(), "reason": reason}
        return (
            stats.withColumn(
                "_assessed", detect_anomalies_udf(compute_rule_ratios(), "base_failed")
            )
            .withColumns(
                {"anomaly_score": col("_assessed.anomaly_score"), **decision_columns}
            )
            .drop("_assessed")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the filter as a table with one row per tree, overwriting any existing one."""
        arrays = {
            name: pa.array(list(array)) for name, array in vars(self.forest).items()
        }
        trees = pa.table(arrays | {"tree": np.arange(len(self.forest.cuts))})
        constant_columns = {
            "threshold": lit(self.threshold),
            "typical": lit(self.typical.tolist()),
        }
        model_df = spark.createDataFrame(trees).withColumns(constant_columns)
        StoredTable(spark, path).replace(model_df.coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityFilter:
        """Load the filter most recently saved at ``path``."""
        trees = StoredTable(spark, path).read().toArrow().sort_by("tree")
        arrays = (
            np.array(trees[field.name].to_pylist()) for field in fields(IsolationForest)
        )
        threshold, medians = (
            trees[name][0].as_py() for name in ("threshold", "typical")
        )
        return cls(IsolationForest(*arrays), threshold, np.array(medians))


def expected_path_length(n_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_points``."""
    return 2 * sum(1 / n for n in range(2, n_points + 1))


def calibrate_threshold(scored: DataFrame, rejection_cost: float) -> float:
    """Return the ``anomaly_score`` threshold that minimizes misclassification cost on ``is_good``.

    Spark aggregates all rows into bins of width 0.0001, so the driver collects a bounded histogram.
    Ties resolve to the middle optimal bin. If rejecting nothing is also optimal, returns 1.
    """
    score_bin = ceil(col("anomaly_score") * _N_SCORE_BINS)
    n_bad, n_good = counts = np.zeros((2, _N_SCORE_BINS + 1), np.int64)
    for is_good, bin_index, n_rows in (
        scored.groupBy("is_good", score_bin).count().collect()
    ):
        counts[int(is_good), bin_index] = n_rows
    costs = n_bad.cumsum() + rejection_cost * (n_good.sum() - n_good.cumsum())
    best_bins = np.flatnonzero(costs == costs.min())
    if best_bins[-1] == _N_SCORE_BINS or not n_good.any():
        return 1.0
    return float(best_bins[len(best_bins) // 2] / _N_SCORE_BINS)


def _to_feature_matrix(ratios: pa.Array) -> np.ndarray:
    return ratios.flatten().to_numpy().reshape(-1, len(RATIO_FEATURES))


def _in_repeated_trigram(words: ByteRuns) -> np.ndarray:
    """Return whether each word is part of a trigram that occurs more than once in its text."""
    is_repeated = np.zeros(len(words.ids), bool)
    trigram_starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    if not len(trigram_starts):
        return is_repeated
    # Pack the text index and three word ids into one key, re-encoding keys before they overflow.
    keys = words.rows[trigram_starts]
    base = len(words.distinct)
    for offset in range(3):
        if keys.max() >= np.iinfo(np.int64).max // base:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + words.ids[trigram_starts + offset]
    trigram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeated_starts = trigram_starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


BASE_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), triples AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
