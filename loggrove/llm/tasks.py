"""Shared helpers for Arrow tasks: size-bounded batches, raw buffer access and atomic writes."""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

_ROW_OVERHEAD_BYTES = 256


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most ``max_bytes`` of ``column``, plus one row.

    A task's intermediate arrays are many times larger than its input text. Small slices bound
    their memory usage and keep them in the CPU cache.
    """
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
        for start, stop in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def unpack_rows(rows: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view of a null-free string or binary array, and its row offsets."""
    rows = rows.cast(pa.binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(rows) + 1, 4 * rows.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat values and row offsets. The inverse of ``unpack_rows``."""
    offsets_buffer = pa.array(
        offsets.astype(np.int64) * values.itemsize, pa.int32()
    ).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def open_atomic_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file unique to this task attempt, and rename it on success.

    A failed task leaves only a hidden file. Retries and speculative attempts write the same
    bytes, so the order of their renames does not matter.
    """
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")
