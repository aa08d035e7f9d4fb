"""Score text quality with a compression-based classifier trained on good and bad examples.

One Zstandard dictionary is trained on good texts and one on bad ones. A text's *margin* is the
number of bytes that the good dictionary saves over the bad one, per byte of text. A logistic
regression, fitted on out-of-fold margins, calibrates the margin to a probability.

On long texts the compressor's own history outweighs the dictionary and the margin shrinks, so texts
are compressed in chunks and the compressed sizes are summed. On very short texts a single byte
would skew the margin, so every margin is smoothed with a prior of a few bytes at the mean margin.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    exp,
    lit,
    octet_length,
    zeroifnull,
)

from loggrove.relational.sequences import sample_per_group
from loggrove.session import materialize_as_table

MIN_QUALITY_SCORE = 0.3

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 2048
_SNIPPET_BYTES, _FULL_SAY_BYTES = 512, 4096
_PRIOR_BYTES = 100
_N_FOLDS = 5


@dataclass(frozen=True)
class CompressionClassifier:
    """The good and bad compression dictionaries and the margin calibration parameters."""

    dictionaries: tuple[bytes, bytes]
    typical_margin: float
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, based only on its full, untruncated content.

        A null or empty text falls back to the prior and is scored at ``typical_margin``.
        """

        @arrow_udf("long")
        def bytes_saved_udf(texts: pa.Array) -> pa.Array:
            encoded = (value.as_py() or b"" for value in texts.cast(pa.binary()))
            return pa.array(
                _compute_bytes_saved(encoded, self.dictionaries), pa.int64()
            )

        n_bytes = zeroifnull(octet_length(text)) + _PRIOR_BYTES
        margin = (bytes_saved_udf(text) + self.typical_margin * _PRIOR_BYTES) / n_bytes
        return 1 / (1 + exp(-self.slope * margin - self.intercept))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_bytes: int = 32 << 20,
    dictionary_bytes: int = 1 << 18,
) -> CompressionClassifier:
    """Fit a classifier on the ``text`` of documents with ``quality`` label 1 (good) or 0 (bad).

    The model is fitted on the driver from a bounded sample: at most ``max_examples`` labelled
    documents, sampled by a hash of their id and limited to ``max_bytes`` in total. Texts are never
    truncated, and the dictionaries are trained on all chunks of the sample.

    Other label values, null labels, labels without a matching document and all other columns are
    ignored. Texts are deduplicated, and a document with conflicting labels is treated as bad. For
    duplicate ids, the lexicographically greatest text is used. If a class has no training text,
    every score is the smoothed fraction of good labels, which is 0.5 for empty tables.
    """
    unique_examples = set(_sample_examples(docs, labels, max_examples, max_bytes))
    examples = sorted(
        (zlib.crc32(data), data, quality) for data, quality in unique_examples
    )

    # Cross-validation: compress each fold with dictionaries trained on the other folds.
    out_of_fold = []
    for fold in range(_N_FOLDS):
        held_out = [
            example[1:] for example in examples if example[0] % _N_FOLDS == fold
        ]
        train = [example[1:] for example in examples if example[0] % _N_FOLDS != fold]
        savings = _compute_bytes_saved(
            (data for data, _ in held_out), _train_dictionaries(train, dictionary_bytes)
        )
        out_of_fold += [
            (saved, len(data), quality)
            for saved, (data, quality) in zip(savings, held_out)
        ]
    bytes_saved, n_bytes, is_good = np.array(out_of_fold, float).reshape(-1, 3).T

    mean_margin = float(bytes_saved.sum() / max(n_bytes.sum(), 1))
    margins = (bytes_saved + mean_margin * _PRIOR_BYTES) / (n_bytes + _PRIOR_BYTES)
    dictionaries = _train_dictionaries(
        [example[1:] for example in examples], dictionary_bytes
    )
    return CompressionClassifier(
        dictionaries, mean_margin, *_fit_logistic(margins, is_good)
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    classifier = fit_classifier(docs, labels.filter(~is_held_out(col("doc_id"))))
    return docs.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        classifier.score("text").alias("score"),
    ).withColumn("predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int"))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> list[tuple[bytes, int]]:
    """Sample (text, label) pairs, skipping any text that exceeds the remaining byte budget."""
    labelled = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("is_labelled", col("quality").isNotNull())
    )
    sampled_labels = sample_per_group(
        labelled, ["is_labelled"], "doc_id", max_examples, seed=0
    )
    sample = materialize_as_table(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("sample_no", "quality")
        .agg(F.max(coalesce("text", lit(""))).alias("text"))
    )
    skipped, remaining_bytes = [], max_bytes
    for sample_no, n_bytes in sorted(
        sample.select("sample_no", octet_length("text")).collect()
    ):
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
        else:
            skipped.append(sample_no)
    within_budget = sample.filter(~col("sample_no").isin(skipped))
    return [(row.text.encode(), row.quality) for row in within_budget.collect()]


def _split_into_chunks(data: bytes) -> list[bytes]:
    """Split a text into the fewest evenly sized chunks of at most ``_CHUNK_BYTES``."""
    n_chunks = math.ceil(len(data) / _CHUNK_BYTES)
    return [
        data[len(data) * i // n_chunks : len(data) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def _compute_bytes_saved(
    texts: Iterable[bytes], dictionaries: tuple[bytes, bytes]
) -> list[int]:
    """Return the bytes saved per text by compressing with the good dictionary over the bad one."""
    good_compressor, bad_compressor = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dict_data),
            write_dict_id=False,
        )
        for dict_data in dictionaries
    )
    return [
        sum(
            len(bad_compressor.compress(chunk)) - len(good_compressor.compress(chunk))
            for chunk in _split_into_chunks(data)
        )
        for data in texts
    ]


def _train_dictionaries(
    examples: list[tuple[bytes, int]], max_bytes: int
) -> tuple[bytes, bytes]:
    """Train the good and bad dictionaries with a shared size limit to avoid majority-class bias."""

    def get_oversampling_factor(data: bytes) -> int:
        """Oversample mid-sized texts: the trainer weights by bytes, so long ones would dominate."""
        return (
            math.ceil(_FULL_SAY_BYTES / len(data)) if len(data) > _SNIPPET_BYTES else 1
        )

    def get_training_chunks(label: int) -> list[bytes]:
        """Return all chunks of a class, interleaved as the trainer works on contiguous ranges."""
        chunked_texts = [
            _split_into_chunks(data) * get_oversampling_factor(data)
            for data, quality in examples
            if quality == label
        ]
        return [
            chunk
            for group in itertools.zip_longest(*chunked_texts)
            for chunk in group
            if chunk
        ]

    def train_dictionary(chunks: list[bytes]) -> bytes:
        try:
            return zstandard.train_dictionary(
                dict_size, chunks, k=200, d=6, split_point=1.0
            ).as_bytes()
        except zstandard.ZstdError:
            # Training needs several chunks. With too few, fall back to a raw-content dictionary.
            return b"".join(chunks)[:dict_size]

    good_chunks = get_training_chunks(1)
    bad_chunks = get_training_chunks(0)
    dict_size = min(max_bytes, sum(map(len, good_chunks)), sum(map(len, bad_chunks)))
    return train_dictionary(good_chunks), train_dictionary(bad_chunks)


def _fit_logistic(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. Platt's smoothed targets keep them finite."""
    n_good, n_bad = is_good.sum(), (1 - is_good).sum()
    if len(np.unique(margins)) < 2:
        return 0.0, math.log((n_good + 1) / (n_bad + 1))
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum()

    weights = np.zeros(2)
    for _ in range(50):
        predicted = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (predicted * (1 - predicted)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (targets - predicted), rcond=None)[
            0
        ]
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(weights[0]), float(weights[1])
