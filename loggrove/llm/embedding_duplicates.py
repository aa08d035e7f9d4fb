"""Exact all-pairs cosine similarity search over embeddings, using tiled int8 matrix products.

1. Centroids fitted on a sample assign the vectors to cells. They only affect data locality, never
   which vectors are linked.
2. One shuffle range-partitions the vectors evenly in cell order, splitting large cells and runs of
   duplicates where needed. Each task quantizes its partition once and writes it to shared storage
   as a ``vector_blocks`` file.
3. Each task compares two *panels* (groups of such files). It prunes the pairs of blocks, or
   *tiles*, that their centroids and radii rule out, multiplies the quantized codes of the rest, and
   recomputes in double precision only the candidate pairs that might reach the threshold. It
   returns one row per linked vector.

Shuffle and storage grow linearly with the number of vectors, and the tile count quadratically. Most
tiles are pruned when the vectors form distinct clusters, and none when they are evenly distributed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exists,
    forall,
    size,
    xxhash64,
    zeroifnull,
)

from loggrove.llm.tasks import open_atomic_file
from loggrove.llm.vector_blocks import (
    BlockReader,
    find_candidate_pairs,
    find_candidate_tiles,
    normalize_vectors,
    write_block,
    write_block_index,
)
from loggrove.relational.components import connected_components
from loggrove.session import materialize_as_table, new_scratch_path

_VALUES_PER_PANEL = 1 << 24
_SAMPLE_ROWS_PER_CENTROID = 16
_KMEANS_ITERATIONS = 5
_ASSIGNMENT_BATCH_SIZE = 1024


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_rows: int = 1024,
    sample_values: int = 1 << 21,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and keep one per component.

    Returns one row per ``vec_id`` with ``n_links`` (the number of linked vectors), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that id is its own). A block
    holds up to ``block_rows`` vectors, and the centroids are fitted on a sample of about
    ``sample_values`` scalar values. Every vector is stored and searched, so neither setting affects
    the result.

    An ``embedding`` that is null, empty, all zeros or has a null or non-finite element is never
    linked, nor are vectors of different dimensions. The threshold is inclusive. Rows that share a
    ``vec_id`` are deduplicated to the greatest embedding, and rows with a null ``vec_id`` are
    dropped. Other columns are ignored. Empty input returns no rows.
    """
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    id_counts = materialize_as_table(vectors.groupBy("vec_id").count())
    if not id_counts.filter(col("count") > 1).isEmpty():
        deduplicated = vectors.groupBy("vec_id").agg(
            F.max("embedding").alias("embedding")
        )
        vectors = materialize_as_table(deduplicated)

    folder = new_scratch_path(embeddings.sparkSession, "vector-blocks")
    manifest = write_vector_blocks(vectors, folder, block_rows, sample_values)
    links = materialize_as_table(compute_panel_links(manifest, folder, threshold))
    degrees = links.groupBy("original").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("original", "root").toDF("a", "b"))
    linked_vectors = (
        manifest.join(degrees, "original", "left")
        .join(components.toDF("original", "component"), "original", "left")
        .withColumn("n_links", zeroifnull("n_links") + col("n_copies") - 1)
        .filter(col("n_links") > 0)
    )
    return (
        id_counts.join(linked_vectors, "vec_id", "left")
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            coalesce("component", "original", "vec_id").alias("component_id"),
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at a cosine threshold of 0.95."""
    return find_embedding_duplicates(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def write_vector_blocks(
    vectors: DataFrame, folder: str, block_rows: int, sample_values: int
) -> DataFrame:
    """Write the valid vectors as blocks and return each ``vec_id``'s ``file`` and ``n_values``.

    Identical vectors within a batch are deduplicated: they are stored once under their smallest id,
    ``original``, with their count in ``n_copies``.
    """
    # Spark orders NaN above infinity, so one comparison rejects both.
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vectors = vectors.filter(is_finite & exists("embedding", lambda x: x != 0))
    n_values = valid_vectors.agg(F.sum(size("embedding"))).first()[0] or 1
    sample_fraction = min(sample_values / n_values, 1)
    sample = valid_vectors.filter(
        xxhash64("vec_id") / 2.0**64 + 0.5 <= sample_fraction
    ).toArrow()
    centroids_by_dim = {
        unit_vectors.shape[1]: fit_centroids(
            unit_vectors, math.ceil(len(unit_vectors) / sample_fraction / block_rows)
        )
        for _, unit_vectors in _group_by_dimension(
            sample.sort_by("vec_id")["embedding"].combine_chunks()
        )
    }

    @arrow_udf("double")
    def compute_sort_key(embeddings: pa.Array) -> pa.Array:
        """Return each vector's cell index plus a fraction that grows with its centroid distance."""
        sort_keys = np.zeros(len(embeddings))
        for rows, unit_vectors in _group_by_dimension(embeddings):
            if unit_vectors.shape[1] in centroids_by_dim:
                cells, cosines = _find_nearest_centroids(
                    unit_vectors, centroids_by_dim[unit_vectors.shape[1]]
                )
                sort_keys[rows] = cells + (2 - cosines.round(2)) / 4
        return pa.array(sort_keys)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            file_name = f"from{first_batch['vec_id'][0]}"
            yield from _write_block_file(
                itertools.chain([first_batch], batches), folder, file_name, block_rows
            )

    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    sort_cols = [size("embedding"), "place", xxhash64("embedding"), "vec_id"]
    return materialize_as_table(
        valid_vectors.withColumn("place", compute_sort_key("embedding"))
        .repartitionByRange(
            max(math.ceil(n_values / _VALUES_PER_PANEL), n_cores), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            write_partition,
            "vec_id long, original long, n_copies long, file string, n_values int",
        )
    )


def fit_centroids(unit_vectors: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit centroids using spherical k-means with k-means++ style initialization."""
    rng = np.random.default_rng(0)
    unit_vectors = unit_vectors.astype(np.float32)
    seed_indices = []
    distances = np.full(len(unit_vectors), 2.0)
    for _ in range(
        min(max_centroids, math.ceil(len(unit_vectors) / _SAMPLE_ROWS_PER_CENTROID))
    ):
        weights = distances**2 + 1e-12
        seed_indices.append(rng.choice(len(unit_vectors), p=weights / weights.sum()))
        distances = np.minimum(
            distances, 1 - unit_vectors @ unit_vectors[seed_indices[-1]]
        )
    centroids = unit_vectors[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, _find_nearest_centroids(unit_vectors, centroids)[0], unit_vectors
        )
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])
    return centroids


def compute_panel_links(
    manifest: DataFrame, folder: str, threshold: float
) -> DataFrame:
    """Return each linked ``original`` with its ``n_links`` and component ``root``, per panel pair.

    Tasks receive only the panels to read from storage, so comparisons do not shuffle any vectors.
    """
    # This collects only one row per task that wrote a file.
    file_sizes = dict(manifest.groupBy("file").agg(F.sum("n_values")).collect())
    # Make panels as large as memory allows, unless too few pairs would leave the cluster idle.
    min_panels = math.isqrt(4 * manifest.sparkSession.sparkContext.defaultParallelism)
    n_panels = min(
        max(math.ceil(sum(file_sizes.values()) / _VALUES_PER_PANEL), min_panels),
        len(file_sizes),
    )
    file_names = sorted(file_sizes)

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair_id in (
            pair_id for batch in batches for pair_id in batch["id"].to_pylist()
        ):
            high = (math.isqrt(8 * pair_id + 1) - 1) // 2
            low = pair_id - high * (high + 1) // 2
            panels = {
                index: BlockReader(folder, file_names[index::n_panels])
                for index in {low, high}
            }
            with closing(panels[low]) as left, closing(panels[high]) as right:
                yield link_panel_pair(left, right, threshold)

    n_pairs = n_panels * (n_panels + 1) // 2
    panel_pairs = manifest.sparkSession.range(n_pairs, numPartitions=max(n_pairs, 1))
    return panel_pairs.mapInArrow(
        link_partition, "original long, n_links long, root long"
    )


def link_panel_pair(
    left: BlockReader, right: BlockReader, threshold: float
) -> pa.RecordBatch:
    """Find the links between two panels, or within one panel if ``left`` is ``right``."""
    right_offset = 0 if left is right else left.n_rows
    parents = np.arange(right_offset + right.n_rows, dtype=np.int32)
    vec_ids, n_links = np.zeros((2, len(parents)), np.int64)
    for left_block, right_block in find_candidate_tiles(left, right, threshold):
        left_records = left.records(left_block)
        right_records = right.records(right_block)
        rows, columns, is_candidate = find_candidate_pairs(
            left_records, right_records, threshold, left_block is right_block
        )
        if not len(rows):
            continue
        a = left.vectors(left_block, rows)
        b = right.vectors(right_block, columns)
        cosines = (
            a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        )
        is_linked = is_candidate & (cosines >= threshold)

        left_records = left_records[rows]
        right_records = right_records[columns]
        rows = rows + left.first_row(left_block)
        columns = columns + right.first_row(right_block) + right_offset
        vec_ids[rows], vec_ids[columns] = (
            left_records["vec_id"],
            right_records["vec_id"],
        )
        n_links[rows] += (is_linked * right_records["n_copies"]).sum(axis=1)
        n_links[columns] += (is_linked * left_records["n_copies"][:, None]).sum(axis=0)
        _union_components(parents, rows, columns, is_linked)

    linked_indices = np.flatnonzero(n_links)
    columns = [
        vec_ids[linked_indices],
        n_links[linked_indices],
        vec_ids[_find_roots(parents, linked_indices)],
    ]
    return pa.record_batch(columns, ["original", "n_links", "root"])


def _write_block_file(
    batches: Iterator[pa.RecordBatch], folder: str, file_name: str, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Write sorted vectors to a file as blocks that never span more than one cell."""
    blocks = []
    with open_atomic_file(folder, file_name) as stream:
        for cell in (cell for batch in batches for cell in _split_by_cell(batch)):
            vectors = cell["embedding"].flatten().to_numpy().reshape(len(cell), -1)
            run_starts = np.flatnonzero(
                [True, *(vectors[1:] != vectors[:-1]).any(axis=1)]
            )
            n_copies = np.diff(run_starts, append=len(cell))
            canonical_ids = np.minimum.reduceat(cell["vec_id"].to_numpy(), run_starts)
            for indices in np.array_split(
                np.arange(len(run_starts)), math.ceil(len(run_starts) / block_rows)
            ):
                fields = {
                    "vec_id": canonical_ids[indices],
                    "n_copies": n_copies[indices],
                }
                blocks.append(
                    write_block(
                        stream, file_name, vectors[run_starts[indices]], **fields
                    )
                )
            yield pa.record_batch(
                {
                    "vec_id": cell["vec_id"],
                    "original": np.repeat(canonical_ids, n_copies),
                    "n_copies": np.repeat(n_copies, n_copies),
                    "file": pa.repeat(file_name, len(cell)),
                    "n_values": cell["embedding"].value_lengths(),
                }
            )
    write_block_index(folder, file_name, blocks)


def _split_by_cell(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    keys = [
        batch["embedding"].value_lengths().to_numpy(),
        np.floor(batch["place"].to_numpy()),
    ]
    starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
    for start, stop in itertools.pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, normalize_vectors(
            embeddings.take(rows).flatten().to_numpy().reshape(-1, dim)
        )


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and its cosine similarity to it."""
    batches = np.array_split(
        unit_vectors, math.ceil(len(unit_vectors) / _ASSIGNMENT_BATCH_SIZE)
    )
    cells = np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])
    return cells, np.einsum("ij,ij->i", unit_vectors, centroids[cells])


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestors := parents[nodes], nodes):
        parents[nodes] = parents[ancestors]
        nodes = parents[nodes]
    return ancestors


def _union_components(
    parents: np.ndarray, rows: np.ndarray, columns: np.ndarray, is_linked: np.ndarray
) -> None:
    """Union each root with its smallest linked root until no link spans two components."""
    while True:
        row_roots = _find_roots(parents, rows)
        column_roots = _find_roots(parents, columns)
        needs_union = is_linked & (row_roots[:, None] != column_roots)
        if not needs_union.any():
            return
        sentinel = len(parents)
        np.minimum.at(
            parents,
            row_roots,
            np.where(needs_union, column_roots, sentinel).min(axis=1),
        )
        np.minimum.at(
            parents,
            column_roots,
            np.where(needs_union.T, row_roots, sentinel).min(axis=1),
        )


EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id,
       vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
"""
