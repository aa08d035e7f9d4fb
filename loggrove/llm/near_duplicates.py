"""Cluster near-duplicate documents with ProbMinHash, LSH banding and exact verification.

Each document is represented as a set of word shingles weighted by frequency. Two documents share an
edge if their *probability Jaccard* similarity reaches a threshold; when no shingle repeats, this
equals the ordinary Jaccard similarity. A cluster (``class_id``) is a connected component.

1. Compute a digest and a ProbMinHash signature (Ertl, 2020) for each document in one scan.
2. Remove exact duplicates by digest, keeping the smallest id for the remaining steps.
3. Split signatures into bands. Documents that match on a whole band share a *bucket*.
4. Verify each bucket member against the bucket's *pivot*, its smallest id. This merges large groups
   of near-duplicates in linear time.
5. In buckets that still contain several clusters, verify each document outside the largest cluster
   against all members. The result is the same as verifying all pairs in each bucket.

Verification runs on tiles of bounded size, and each tile emits only edges that merge two clusters.
Candidate pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from loggrove.llm.fingerprints import SHINGLE_WORDS, splitmix64_mix, hash_shingles
from loggrove.llm.tasks import split_batches_by_size, pack_rows, unpack_rows
from loggrove.relational.components import connected_components
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize, materialize_as_table, new_scratch_path

_BATCH_BYTES = 1 << 19
_DOCUMENT_OVERHEAD_BYTES = 4096
_PREFILTER_STDDEVS = 5
_FLOAT_TOLERANCE = 1e-9

WeightedSet = tuple[np.ndarray, np.ndarray]
"""Distinct 64-bit elements in ascending order, and their positive weights."""


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    n_bands: int = 32,
    band_size: int = 6,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Assign each ``doc_id`` to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id`` (the cluster's smallest id) and ``kept`` (whether they match).

    With the default bands, LSH misses a pair with probability 6e-5 at a similarity of exactly 0.8,
    and 3e-11 at 0.9. Pairs below the threshold never share an edge. Each tile holds about twice
    ``block_bytes`` of text. ``docs`` is scanned twice, so it should be a materialized table.

    Full texts are compared, ignoring case and spacing. Null, empty and blank texts are duplicates
    of each other, and a text shorter than one shingle only matches texts with the same words. Rows
    that share a ``doc_id`` are treated as one document that can match on any of its texts; rows
    with a null ``doc_id`` are excluded. Other columns are ignored. Empty input returns no rows.
    """
    spark = docs.sparkSession
    scratch_dir = new_scratch_path(spark, "near-duplicates")
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        salts = splitmix64_mix(np.arange(n_bands * band_size, dtype=np.uint64))
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            sets = compute_weighted_shingles(batch["text"], shingle_words)
            minhashes = prob_min_hash(sets, len(salts))
            buckets = (
                splitmix64_mix(minhashes ^ salts)
                .reshape(-1, band_size)
                .sum(axis=1)
                .view(np.int64)
            )
            row_offsets = np.arange(len(sets) + 1)
            digests = [
                xxhash.xxh3_128_digest(b"".join(weighted_set)) for weighted_set in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "load": batch["load"],
                    "digest": digests,
                    "signature": pack_rows(
                        minhashes.astype("u1").ravel(), row_offsets * len(salts)
                    ),
                    "buckets": pa.ListArray.from_arrays(row_offsets * n_bands, buckets),
                }
            )

    schema = (
        "doc_id long, load long, digest binary, signature binary, buckets array<long>"
    )
    doc_bytes = zeroifnull(octet_length("text")).cast("long") + _DOCUMENT_OVERHEAD_BYTES
    texts.withColumn("load", doc_bytes).mapInArrow(
        compute_signatures, schema
    ).write.parquet(f"{scratch_dir}/signed")
    signatures = spark.read.schema(schema).parquet(f"{scratch_dir}/signed")

    # Map exact duplicates to the smallest doc_id with the same digest.
    canonical_ids = (
        signatures.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
        .select("digest", "original")
    )
    with_canonical_id = lookup_join(
        signatures, canonical_ids, ["digest"], "left"
    ).withColumn("original", coalesce("original", "doc_id"))
    exact_edges = with_canonical_id.select(
        col("doc_id").alias("a"), col("original").alias("b")
    )

    # Keep only LSH buckets with more than one member.
    doc_buckets = with_canonical_id.filter(col("doc_id") == col("original")).select(
        explode("buckets").alias("bucket"), "doc_id", "load"
    )
    pivots = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("n_members"))
        .filter(col("n_members") > 1)
        .select("bucket", "pivot")
    )
    members = lookup_join(doc_buckets, pivots, ["bucket"])
    members.write.parquet(f"{scratch_dir}/members")
    members = spark.read.schema(members.schema).parquet(f"{scratch_dir}/members")

    # Join the full corpus once, so that both verification rounds read only bucket members' texts.
    member_ids = members.select("doc_id").distinct()
    texts = materialize_as_table(
        lookup_join(texts, member_ids, ["doc_id"], "left_semi")
    )

    # Round 1: verify each member against the pivots of its buckets.
    pivot_candidates = members.select(
        col("pivot").alias("group"),
        "doc_id",
        "load",
        col("doc_id").alias("class_id"),
        (col("doc_id") == col("pivot")).alias("is_probe"),
    ).distinct()
    pivot_edges = _verify_candidates(
        pivot_candidates, signatures, texts, threshold, shingle_words, block_bytes
    )
    pivot_clusters = connected_components(pivot_edges).toDF("doc_id", "class_id")

    # Round 2: verify the remaining pairs that could still merge two clusters.
    non_pivots = (
        members.filter(col("doc_id") != col("pivot"))
        .join(pivot_clusters, "doc_id", "left")
        .select(
            col("bucket").alias("group"),
            "doc_id",
            "load",
            coalesce("class_id", "doc_id").alias("class_id"),
        )
    )
    mixed_buckets = (
        non_pivots.groupBy("group", "class_id")
        .count()
        .groupBy("group")
        .agg(
            F.max(struct("count", "class_id")).alias("largest"),
            count("*").alias("n_classes"),
        )
        .filter(col("n_classes") > 1)
        .select("group", col("largest.class_id").alias("largest"))
    )
    remaining_candidates = (
        lookup_join(non_pivots, mixed_buckets, ["group"])
        .withColumn("is_probe", col("class_id") != col("largest"))
        .drop("largest")
    )
    remaining_edges = _verify_candidates(
        remaining_candidates, signatures, texts, threshold, shingle_words, block_bytes
    )

    edges = exact_edges.union(pivot_clusters.toDF("a", "b")).union(remaining_edges)
    clusters = connected_components(edges).toDF("doc_id", "class_id")
    return (
        signatures.select("doc_id")
        .distinct()
        .join(clusters, "doc_id", "left")
        .withColumn("class_id", coalesce("class_id", "doc_id"))
        .withColumn("kept", col("doc_id") == col("class_id"))
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each cluster.

    All columns and all rows with a null ``doc_id`` are preserved. If several rows share a retained
    id, one is chosen deterministically.
    """
    dropped_ids = cluster_near_duplicates(docs, threshold).filter(~col("kept"))
    dropped_ids = dropped_ids.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    retained_docs = lookup_join(docs, dropped_ids, ["doc_id"], "left_anti")

    row_counts = docs.groupBy("doc_id").agg(count("doc_id").alias("n_rows"))
    non_unique_ids = materialize(row_counts.filter(col("n_rows") > 1).select("doc_id"))
    if non_unique_ids.isEmpty():
        return retained_docs
    deduplicated_by_id = (
        lookup_join(retained_docs, non_unique_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(max_by(struct("*"), struct("text", to_json(struct("*")))).alias("row"))
        .select("row.*")
    )
    return lookup_join(
        retained_docs, non_unique_ids, ["doc_id"], "left_anti"
    ).unionByName(deduplicated_by_id)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents table using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _verify_candidates(
    candidates: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    block_bytes: int,
) -> DataFrame:
    """Compare each group's probes with its members and return edges (``a``, ``b``) between clusters.

    Each group is partitioned into a grid of tiles, with blocks of probes as rows and blocks of
    members as columns; most groups fit in one tile. Tiles are prefiltered on signatures, so texts
    are joined only for the documents that need exact verification.
    """
    grid_sizes = (
        candidates.groupBy("group")
        .agg(
            ceil(F.sum(when(col("is_probe"), col("load"))) / block_bytes).alias(
                "n_rows"
            ),
            ceil(F.sum("load") / block_bytes).alias("n_columns"),
        )
        .filter(col("n_columns") > 1)
    )
    n_rows = coalesce("n_rows", lit(1))
    n_columns = coalesce("n_columns", lit(1))
    row = pmod(xxhash64("doc_id"), n_rows)
    column = pmod(xxhash64("doc_id"), n_columns)
    column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = when(col("is_probe"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    tiled_candidates = (
        lookup_join(candidates, grid_sizes, ["group"], "left")
        .join(signatures.select("doc_id", "signature"), "doc_id")
        .withColumn("tile", explode(tiles))
        .select(
            "group",
            "tile",
            "doc_id",
            "class_id",
            "is_probe",
            (col("is_probe") & (floor(col("tile") / n_columns) == row)).alias("in_row"),
            (col("tile") % n_columns == column).alias("in_column"),
            "signature",
        )
    )

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        needs_verification = np.zeros(len(tile), bool)
        for probe, neighbors in _prefilter_pairs(tile, threshold):
            needs_verification[probe] = needs_verification[neighbors] = True
        return tile.filter(needs_verification)

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = compute_weighted_shingles(tile["text"].combine_chunks(), shingle_words)
        cluster_ids = tile["class_id"].to_numpy().copy()
        edges = list(
            _find_merge_edges(
                sets, cluster_ids, _prefilter_pairs(tile, threshold), threshold
            )
        )
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    prefiltered = tiled_candidates.groupBy("group", "tile").applyInArrow(
        prefilter_tile, tiled_candidates.schema
    )
    return (
        lookup_join(texts, prefiltered, ["doc_id"])
        .groupBy("group", "tile")
        .applyInArrow(verify_tile, "a long, b long")
    )


def _prefilter_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe in a tile with the members of other clusters that have similar signatures.

    The fraction of matching registers estimates the similarity. A pair is pruned only if that
    estimate is over five standard deviations below the threshold, which gives a false negative
    rate of a few per million.
    """
    signatures = unpack_rows(tile["signature"].combine_chunks(), "u1")[0].reshape(
        len(tile), -1
    )
    doc_ids, cluster_ids, is_probe, in_row, in_column = (
        tile[name].to_numpy()
        for name in ("doc_id", "class_id", "is_probe", "in_row", "in_column")
    )
    expected_matches = signatures.shape[1] * threshold
    min_matches = expected_matches - _PREFILTER_STDDEVS * math.sqrt(
        expected_matches * (1 - threshold)
    )
    for probe in np.flatnonzero(in_row):
        # A pair of probes appears twice in the grid, so only compare from the smaller id.
        should_compare = (cluster_ids != cluster_ids[probe]) & (
            ~is_probe | (doc_ids > doc_ids[probe])
        )
        members = np.flatnonzero(in_column & should_compare)
        n_matches = (signatures[members] == signatures[probe]).sum(
            axis=1, dtype=np.uint16
        )
        if len(neighbors := members[n_matches >= min_matches]):
            yield probe, neighbors


def _find_merge_edges(
    sets: list[WeightedSet],
    cluster_ids: np.ndarray,
    pairs: Iterator[tuple[int, np.ndarray]],
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Verify candidate pairs exactly and yield merge edges, skipping clusters already merged.

    If the shared elements make up fractions p and q of the two sets' weights, the similarity is at
    most 1 / (1/p + 1/q - 1). This upper bound is vectorized over all of a probe's neighbors and
    prunes pairs before the exact check.
    """
    sizes = np.array([len(elements) for elements, _ in sets])
    vocabulary, codes = np.unique(
        np.concatenate([s[0] for s in sets]), return_inverse=True
    )
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    normalized_weights = [weights / weights.sum() for _, weights in sets]
    probe_vector = np.zeros(len(vocabulary))

    for probe, neighbors in pairs:
        neighbors = neighbors[
            (cluster_ids[neighbors] != cluster_ids[probe]) & (sizes[neighbors] > 0)
        ]
        if not len(neighbors):
            continue
        probe_vector[codes[probe]] = normalized_weights[probe]
        probe_weights = probe_vector[
            np.concatenate([codes[neighbor] for neighbor in neighbors])
        ]
        probe_vector[codes[probe]] = 0
        neighbor_weights = np.concatenate(
            [normalized_weights[neighbor] for neighbor in neighbors]
        )
        offsets = np.cumsum(sizes[neighbors]) - sizes[neighbors]
        p = np.add.reduceat(probe_weights, offsets)
        q = np.add.reduceat(neighbor_weights * (probe_weights > 0), offsets)

        for neighbor in neighbors[
            p * q > (threshold - _FLOAT_TOLERANCE) * (p + q - p * q)
        ]:
            a, b = cluster_ids[probe], cluster_ids[neighbor]
            if (
                a != b
                and probability_jaccard(sets[probe], sets[neighbor])
                >= threshold - _FLOAT_TOLERANCE
            ):
                cluster_ids[cluster_ids == max(a, b)] = min(a, b)
                yield a, b


def compute_weighted_shingles(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> list[WeightedSet]:
    """Return each text's shingles, weighted by 1 + ln(n) for a shingle that occurs n times.

    With raw counts, heavily repeated filler would make unrelated texts look like duplicates.
    """
    shingle_counts = (
        np.unique(hashes, return_counts=True)
        for hashes in hash_shingles(texts, shingle_words)
    )
    return [(shingles, 1 + np.log(counts)) for shingles, counts in shingle_counts]


def prob_min_hash(sets: list[WeightedSet], n_registers: int) -> np.ndarray:
    """Compute each set's ProbMinHash signature: one element per register, or zeros if it is empty.

    Each element seeds a Poisson process whose rate is its weight. Each arrival is assigned to a
    random register, and a register keeps the element with the earliest arrival. Two sets match in a
    register with probability equal to their probability Jaccard similarity. An element stops
    drawing once its arrival time exceeds that of every register in its set, so n elements and m
    registers need about n + m log m arrivals rather than n * m.

    The loop is vectorized over all elements of all sets, drawing more arrivals per step as it goes.
    """
    elements = np.concatenate([elements for elements, _ in sets])
    weights = np.concatenate([weights for _, weights in sets])
    set_ids = np.repeat(np.arange(len(sets)), [len(weights) for _, weights in sets])
    last_arrivals = np.zeros(len(elements))
    min_times = np.full(len(sets) * n_registers, np.inf)
    signatures = np.zeros(len(sets) * n_registers, np.uint64)

    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64)
        n_drawn += len(draws)
        random_bits = splitmix64_mix(splitmix64_mix(draws + 1)[:, None] ^ elements)
        low = random_bits.view(np.uint32)[:, 0::2]
        high = random_bits.view(np.uint32)[:, 1::2]
        arrivals = last_arrivals - np.log((high + 0.5) / 2**32).cumsum(axis=0)
        times = (arrivals / weights).ravel()
        registers = (set_ids * n_registers + low % n_registers).ravel()

        updates = np.flatnonzero(times < min_times[registers])
        np.minimum.at(min_times, registers[updates], times[updates])
        updates = updates[times[updates] == min_times[registers[updates]]]
        signatures[registers[updates]] = elements[updates % len(elements)]

        stop_times = min_times.reshape(len(sets), n_registers).max(axis=1)
        active = np.flatnonzero(times[-len(elements) :] < stop_times[set_ids])
        elements, weights, set_ids = elements[active], weights[active], set_ids[active]
        last_arrivals = arrivals[-1, active]
    return signatures.reshape(len(sets), n_registers)


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the exact probability Jaccard similarity of two weighted sets.

    This is the sum over shared i of 1 / (sum over all j of max(x_j / x_i, y_j / y_i)). With
    elements sorted by x / y, the maximum is the second term for j < i and the first for j >= i, so
    cumulative sums give all the inner sums (Moulton and Jiang, 2018).
    """
    _, x_indices, y_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][x_indices] / left[1].sum()
    y = right[1][y_indices] / right[1].sum()
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = 1 - (x.cumsum() - x)
    y_prefix_sums = 1 - y.sum() + (y.cumsum() - y)
    return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())
