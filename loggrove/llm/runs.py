"""Tokenize a batch of texts into byte runs, such as words or lines, and dictionary-encode them."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loggrove.llm.tasks import pack_rows, unpack_rows


class ByteRuns(NamedTuple):
    """The byte runs of a batch, in order of appearance.

    Attributes:
        starts: The start offset of each run (inclusive).
        stops: The end offset of each run (exclusive).
        rows: The index of the text containing each run.
        ids: The index of each run in ``distinct``. Ids are based on byte equality, not hashes.
        distinct: The distinct run values.
    """

    starts: np.ndarray
    stops: np.ndarray
    rows: np.ndarray
    ids: np.ndarray
    distinct: pa.BinaryArray


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one buffer of newline-terminated UTF-8, and the offsets of each text."""
    binary_texts = texts.cast(pa.binary()).fill_null(b"")
    return unpack_rows(pc.binary_join_element_wise(binary_texts, b"", b"\n"), "u1")


def find_runs(data: np.ndarray, bounds: np.ndarray, mask: np.ndarray) -> ByteRuns:
    """Find the maximal runs of ``to_terminated_bytes`` output where ``mask`` is true.

    The mask must be false for every newline.
    """
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    runs_and_gaps = pack_rows(data, np.append(edges, len(data)))
    encoded = runs_and_gaps.take(np.arange(0, len(edges), 2)).dictionary_encode()
    rows = np.repeat(
        np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds))
    )
    return ByteRuns(starts, stops, rows, encoded.indices.to_numpy(), encoded.dictionary)
