"""Store embeddings as blocks of int8 codes, with exact bounds for pruning similarity comparisons.

A *block* holds nearby vectors. It has a centroid and a radius (the largest angle to a member), so
by the triangle inequality two blocks whose centroids are far enough apart contain no similar pair.

Each unit vector is quantized to int8 codes, and the norm of its quantization error is stored. By
the Cauchy-Schwarz inequality, these norms bound the difference between the quantized dot product
and the true cosine similarity.

On disk, a block's codes are followed by its full-precision vectors, which are read only for pairs
that neither bound prunes. A *panel* is a group of files whose codes fit in one task's memory.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from loggrove.llm.tasks import open_atomic_file, resolve_filesystem

# These exceed the rounding error of a float32 cosine and of an angle derived from a float64 cosine.
_COSINE_TOLERANCE = 1e-6
_ANGLE_TOLERANCE = 1e-5
_MAX_READ_GAP_BYTES = 1 << 16


class BlockMetadata(NamedTuple):
    """A block's storage location and the spherical cap that bounds its vectors."""

    file: str
    offset: int
    n_rows: int
    value_type: str
    centre: list[float]
    radius: float


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which is exact and avoids overflow in norms."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of any magnitude."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantise(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantize unit vectors to int8 records. Each is within ``error`` of ``scale * codes``."""
    records = np.zeros(len(unit_vectors), _record_dtype(unit_vectors.shape[1]))
    records["scale"] = np.abs(unit_vectors).max(axis=1) / 127
    scales = records["scale"].astype(float)[:, None]
    records["codes"] = np.rint(unit_vectors / scales)
    records["error"] = np.linalg.norm(unit_vectors - scales * records["codes"], axis=1)
    return records


def find_candidate_pairs(
    rows: np.ndarray, columns: np.ndarray, threshold: float, is_diagonal: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of candidate records in two blocks, and a mask of their candidate pairs.

    For unit vectors with quantization errors e and f, the cosine similarity is at most the scaled
    dot product of their codes plus e + f + ef. In a diagonal tile, rows and columns are the same
    block, and each pair is returned once.
    """
    # NumPy has no optimized int8 matmul. Floats are exact as long as results fit in the mantissa.
    exact_dtype = (
        np.float32 if 127**2 * rows["codes"].shape[1] <= 1 << 24 else np.float64
    )
    products = (
        rows["codes"].astype(exact_dtype) @ columns["codes"].astype(exact_dtype).T
    )
    products *= columns["scale"].copy()
    if is_diagonal:
        products[np.tri(len(rows), dtype=bool)] = -np.inf

    scales = rows["scale"][:, None]
    errors = rows["error"][:, None]
    row_thresholds = threshold - _COSINE_TOLERANCE - errors
    row_bounds = (
        scales * products.max(axis=1, keepdims=True)
        + (1 + errors) * columns["error"].max()
    )
    shortlist = np.flatnonzero(row_bounds >= row_thresholds)
    pair_bounds = (
        scales[shortlist] * products[shortlist]
        + (1 + errors[shortlist]) * columns["error"]
    )
    is_candidate = pair_bounds >= row_thresholds[shortlist]
    row_indices, column_indices = (
        np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0)
    )
    return (
        shortlist[row_indices],
        column_indices,
        is_candidate[np.ix_(row_indices, column_indices)],
    )


def find_candidate_tiles(
    left: BlockReader, right: BlockReader, threshold: float
) -> Iterator[tuple[BlockMetadata, BlockMetadata]]:
    """Yield, once each, the block pairs whose bounding caps are close enough to hold a match."""
    max_angle = math.acos(threshold) + _ANGLE_TOLERANCE
    for n_dimensions in left.blocks.keys() & right.blocks.keys():
        right_blocks = right.blocks[n_dimensions]
        centroids = np.array([right_block.centre for right_block in right_blocks])
        radii = np.array([right_block.radius for right_block in right_blocks])
        for left_index, block in enumerate(left.blocks[n_dimensions]):
            min_angles = (
                np.arccos(np.clip(centroids @ block.centre, -1, 1))
                - radii
                - block.radius
            )
            for right_index in np.flatnonzero(min_angles <= max_angle):
                if left is not right or right_index >= left_index:
                    yield block, right_blocks[right_index]


def write_block(
    stream: pa.NativeFile, file: str, vectors: np.ndarray, **fields: np.ndarray
) -> BlockMetadata:
    """Append same-dimension vectors to a file as a block, with ``vec_id`` and ``n_copies``."""
    unit_vectors = normalize_vectors(vectors)
    records = quantise(unit_vectors)
    for name, values in fields.items():
        records[name] = values
    vector_sum = unit_vectors.sum(axis=0, keepdims=True)
    centroid = normalize_vectors(vector_sum)[0] if vector_sum.any() else unit_vectors[0]
    radius = math.acos(np.clip((unit_vectors @ centroid).min(), -1, 1))
    block = BlockMetadata(
        file,
        stream.tell(),
        len(unit_vectors),
        vectors.dtype.str,
        centroid.tolist(),
        radius,
    )
    stream.write(records.tobytes() + vectors.tobytes())
    return block


def write_block_index(folder: str, file_name: str, blocks: list[BlockMetadata]) -> None:
    """Write a file's block metadata to a Parquet sidecar file."""
    with open_atomic_file(folder, f"{file_name}.blocks") as stream:
        pq.write_table(
            pa.Table.from_pylist([block._asdict() for block in blocks]), stream
        )


class BlockReader:
    """Reads a panel of files, grouping ``blocks`` by vector dimension and loading data lazily."""

    def __init__(self, folder: str, names: Iterable[str]) -> None:
        fs, path = resolve_filesystem(folder)
        self.blocks: dict[int, list[BlockMetadata]] = defaultdict(list)
        self.n_rows = 0
        self._files = {name: fs.open_input_file(f"{path}/{name}") for name in names}
        self._first_rows: dict[tuple[str, int], int] = {}
        self._records: dict[int, np.ndarray] = {}
        for name in self._files:
            with fs.open_input_file(f"{path}/{name}.blocks") as index_file:
                index_entries = (
                    pq.ParquetFile(index_file).read(use_threads=False).to_pylist()
                )
            for block in (BlockMetadata(**entry) for entry in index_entries):
                self.blocks[len(block.centre)].append(block)
                self._first_rows[name, block.offset] = self.n_rows
                self.n_rows += block.n_rows

    def close(self) -> None:
        """Close the files."""
        for file in self._files.values():
            file.close()

    def first_row(self, block: BlockMetadata) -> int:
        """Return the row index of a block's first vector within the panel."""
        return self._first_rows[block.file, block.offset]

    def records(self, block: BlockMetadata) -> np.ndarray:
        """Return a block's ids and codes, caching them after the first read."""
        if (key := self.first_row(block)) not in self._records:
            row_dtype = _record_dtype(len(block.centre))
            data = self._files[block.file].read_at(
                block.n_rows * row_dtype.itemsize, block.offset
            )
            self._records[key] = np.frombuffer(data, row_dtype)
        return self._records[key]

    def vectors(self, block: BlockMetadata, rows: np.ndarray) -> np.ndarray:
        """Read the full-precision vectors at ascending row indices, coalescing nearby reads."""
        row_dtype = np.dtype((block.value_type, (len(block.centre),)))
        start = block.offset + self.records(block).nbytes
        row_bytes = row_dtype.itemsize
        file, chunks = self._files[block.file], []
        for run in np.split(
            rows, np.flatnonzero(np.diff(rows) * row_bytes > _MAX_READ_GAP_BYTES) + 1
        ):
            data = file.read_at(
                (run[-1] - run[0] + 1) * row_bytes, start + run[0] * row_bytes
            )
            chunks.append(np.frombuffer(data, row_dtype)[run - run[0]])
        return rescale_vectors(np.concatenate(chunks))


def _record_dtype(n_dimensions: int) -> np.dtype:
    fields = {"vec_id": "<i8", "n_copies": "<i4", "scale": "<f4", "error": "<f4"}
    return np.dtype([*fields.items(), ("codes", "i1", (n_dimensions,))])
