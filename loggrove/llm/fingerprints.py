"""Fingerprint documents with bottom-k sketches of their word shingles.

A sketch is the sorted array of a text's ``k`` smallest distinct shingle hashes (Broder, 1997).
It contains every shingle hash up to its maximum, and hashing makes that range a uniform sample.
Two sketches therefore estimate the overlap of their texts, one sketch estimates the shingle count,
and the sketch of a union is the bottom k of its parts' sketches. A sketch with fewer than ``k``
hashes is the whole set, and estimates from it are exact. Pass the same ``k`` throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lpad,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from loggrove.llm.tasks import split_batches_by_size

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = (1 << 63) - 1
_BATCH_BYTES = 1 << 20


def bottom_k_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text of any length.

    Null, empty or blank text yields an empty sketch. The result depends only on the text, so equal
    texts have equal sketches regardless of the other rows.
    """

    @arrow_udf("array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sketches = []
        for batch in split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        ):
            for hashes in hash_shingles(batch["text"], shingle_words):
                sorted_hashes = np.sort((hashes >> 1).view(np.int64))
                sketches.append(
                    sorted_hashes[
                        np.flatnonzero(np.diff(sorted_hashes, prepend=-1))[:k]
                    ]
                )
        return pa.array(sketches, pa.list_(pa.int64()))

    return sketch(text)


def merge_sketches(
    sketches_df: DataFrame, by: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in each ``by`` group into the exact ``sketch`` of all its shingles.

    Input rows can be the documents of a source, or chunks of a text that overlap by one word less
    than a shingle. Null is a valid grouping key. Null sketches and duplicate rows contribute no
    hashes, and empty input returns no rows. Each task emits only its k smallest hashes per group,
    regardless of group size.
    """
    hash_window = Window.partitionBy("key").orderBy(col("hash").asc_nulls_last())
    return (
        sketches_df.select(
            struct(*by).alias("key"), explode_outer("sketch").alias("hash")
        )
        .distinct()
        .withColumn("rank", row_number().over(hash_window))
        .filter(col("rank") <= k)
        .groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def estimate_jaccard_similarity(
    a: Column | str, b: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
    n_intersection = size(array_intersect(a, b))
    n_union = (
        _count_comparable_hashes(a, b, k)
        + _count_comparable_hashes(b, a, k)
        - n_intersection
    )
    return when(n_union == 0, 1.0).otherwise(n_intersection / n_union)


def estimate_containment(
    part: Column | str, whole: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``part``'s shingles that are in ``whole``; 1 if ``part`` is empty.

    Returns null if ``part`` is so much smaller that none of its hashes fall within the range
    covered by the sketch of ``whole``.
    """
    containment = try_divide(
        size(array_intersect(part, whole)), _count_comparable_hashes(part, whole, k)
    )
    return when(size(part) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the number of distinct shingles (Beyer et al., 2007)."""
    covered_fraction = (array_max(sketch) + 1.0) / _MAX_HASH
    return when(size(sketch) < k, size(sketch)).otherwise((k - 1) / covered_fraction)


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def _count_comparable_hashes(
    sketch: Column | str, other: Column | str, k: int
) -> Column:
    """Count the hashes of ``sketch`` that fall within the range fully covered by ``other``."""
    upper_bound = coalesce(get(other, k - 1), lit(_MAX_HASH))
    return size(F.filter(sketch, lambda value: value <= upper_bound))


def hash_shingles(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's shingles of ``shingle_words`` words, in order.

    Text is tokenized on whitespace and lowercased. A text shorter than a shingle yields one hash,
    and a text without words yields none.
    """
    trimmed = pc.utf8_trim_whitespace(texts.fill_null(""))
    tokenized = pc.utf8_split_whitespace(trimmed)
    words = tokenized.flatten().dictionary_encode()
    vocabulary = (
        pc.utf8_lower(words.dictionary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    pad_width = shingle_words - 1
    offsets = tokenized.offsets.to_numpy()
    padded = np.insert(
        word_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], pad_width), 0
    )
    hashes = np.zeros(max(len(padded) - pad_width, 0), np.uint64)
    for position in range(shingle_words):
        hashes *= 0x9E3779B97F4A7C15
        hashes += padded[position : position + len(hashes)]
    hashes = splitmix64_mix(hashes)

    has_words = pc.binary_length(trimmed).to_numpy() > 0
    starts = offsets[:-1] + pad_width * np.arange(len(texts))
    stops = starts + np.maximum(np.diff(offsets) - pad_width, 1) * has_words
    return [hashes[start:stop] for start, stop in zip(starts, stops)]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to decorrelate related 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
