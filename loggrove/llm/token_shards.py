"""Store a corpus's token ids as wavelet matrices, one compressed file per shard.

A wavelet matrix (Claude, Navarro and Ordóñez, 2015) keeps one bit plane per bit of the ids. Plane 0
holds each id's most significant bit; the ids are then stably partitioned, zeros first, and plane 1
holds the next bit in that order. *Rank* (counting bits) maps a position to the next plane, and
*select* (finding the n-th bit) maps it back to the previous one. The file therefore stores the ids
in fewer bytes than a plain array and also serves as their index.

A shard file consists of a header, a directory and the planes, split into blocks of one Zstandard
frame each. The directory holds the document ids and lengths, and each block's size and popcount,
so a rank or select decompresses a single block. The folder's ``manifest`` table lists the shards
and is written last.
"""

from __future__ import annotations

import itertools
import math
import os
import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, zeroifnull

from loggrove.llm.tasks import (
    open_atomic_file,
    split_batches_by_size,
    resolve_filesystem,
    pack_rows,
)
from loggrove.llm.tokenization import BATCH_BYTES, ID_TYPE, TextEncoder
from loggrove.session import new_scratch_path

_MAGIC = b"WAVELET1"
_HEADER_FORMAT = (
    "<8s4Q"  # magic, token count, document count, plane count, directory size in bytes
)
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_BITS = 1 << 17
_TOKENS_PER_BATCH = 1 << 19


def write_token_shards(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 23,
) -> None:
    """Write the token ids of each ``text``, followed by ``end_id``, in ascending ``doc_id`` order.

    ``folder`` is the URI of a new folder accessible to all executors. A shard holds the documents
    that start within one range of ``shard_tokens`` tokens, so even a very long text is never split.
    A null text is treated as empty and produces only ``end_id``. Rows with a duplicate ``doc_id``
    are all stored, ordered by text; rows with a null ``doc_id`` are dropped. Other columns are
    ignored, and an empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    encoder = TextEncoder(spark, tokenizer_file, memo_bits=21)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        position = 0
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            ids, offsets = encoder.encode_documents(batch["text"], end_id)
            for doc_id, doc_tokens in zip(
                batch["doc_id"].to_numpy(), np.split(ids, offsets[1:-1])
            ):
                yield position, doc_id, doc_tokens
                position += len(doc_tokens)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_id, shard_docs in itertools.groupby(
            encode_batches(batches), lambda doc: doc[0] // shard_tokens
        ):
            positions, doc_ids, ids = zip(*shard_docs)
            file_name = f"shard-{partition_id:06d}-{shard_id:05d}.wavelet"
            with open_atomic_file(folder, file_name) as stream:
                WaveletShard.write(stream, doc_ids, ids)
            entry = {"file": file_name, "part": partition_id, "start": positions[0]}
            entry |= {"n_tokens": sum(map(len, ids)), "n_documents": len(doc_ids)}
            yield pa.RecordBatch.from_pylist([entry])

    # Compute partition boundaries from doc_id alone; repartitionByRange would read all texts.
    docs_df = docs_df.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [i / n_partitions for i in range(1, n_partitions)]
    boundaries = sorted(
        set(
            docs_df.approxQuantile("doc_id", probabilities, 0.1 / n_partitions) or [0.0]
        )
    )
    schema = "file string, part long, start long, n_tokens long, n_documents long"
    (
        Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol="doc_id",
            outputCol="range",
        )
        .transform(docs_df)
        .repartitionById(len(boundaries) + 1, col("range").cast("int"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_shards, schema)
        .write.parquet(f"{folder}/parts")
    )

    # Make partition-local positions global with a prefix sum of token counts (one row per task).
    shards_df = spark.read.schema(schema).parquet(f"{folder}/parts")
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets_df = (
        shards_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "part",
            zeroifnull(F.sum("n_tokens").over(preceding_window)).alias("part_start"),
        )
    )
    (
        shards_df.join(partition_offsets_df, "part")
        .withColumn("start", col("part_start") + col("start"))
        .select("file", "start", "n_tokens", "n_documents")
        .write.parquet(f"{folder}/manifest")
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the corpus, ``n_tokens`` and packed ``ids``."""

    def read_documents(shard: WaveletShard, shard_start: int) -> Iterator[dict]:
        ids = shard.decode()
        batch_starts = np.flatnonzero(
            np.diff(shard.doc_bounds[:-1] // _TOKENS_PER_BATCH, prepend=-1)
        )
        for start, stop in itertools.pairwise([*batch_starts, len(shard.doc_ids)]):
            offsets = shard.doc_bounds[start : stop + 1]
            yield {
                "doc_id": shard.doc_ids[start:stop],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_rows(
                    ids[offsets[0] : offsets[-1]].astype(ID_TYPE), offsets - offsets[0]
                ),
            }

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _query_shards(manifest_df, folder, read_documents, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the ``token_id`` at each corpus ``position`` in the range ``[start, stop)``."""

    def read_tokens(shard: WaveletShard, shard_start: int) -> Iterator[dict]:
        positions = np.arange(
            max(start - shard_start, 0), min(stop - shard_start, shard.n_tokens)
        )
        yield {"position": shard_start + positions, "token_id": shard.access(positions)}

    overlapping_shards_df = spark.read.parquet(f"{folder}/manifest").filter(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    return _query_shards(
        overlapping_shards_df, folder, read_tokens, "position long, token_id long"
    )


def count_tokens(
    spark: SparkSession, folder: str, token_ids: Sequence[int]
) -> DataFrame:
    """Return ``n_occurrences`` for each given ``token_id``, using only rank queries."""
    unique_ids = np.unique(np.array(token_ids, np.int64))

    def count_occurrences(shard: WaveletShard, shard_start: int) -> Iterator[dict]:
        counts = [shard.count(token_id) for token_id in unique_ids.tolist()]
        yield {"token_id": unique_ids, "n_occurrences": np.array(counts, np.int64)}

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    return (
        _query_shards(
            manifest_df, folder, count_occurrences, "token_id long, n_occurrences long"
        )
        .groupBy("token_id")
        .agg(F.sum("n_occurrences").alias("n_occurrences"))
    )


def find_token(spark: SparkSession, folder: str, token_id: int) -> DataFrame:
    """Find a token's occurrences: corpus ``position``, ``doc_id`` and in-document ``offset``."""

    def find_occurrences(shard: WaveletShard, shard_start: int) -> Iterator[dict]:
        positions = shard.find(token_id)
        doc_indices = np.searchsorted(shard.doc_bounds, positions, "right") - 1
        yield {
            "position": shard_start + positions,
            "doc_id": shard.doc_ids[doc_indices],
            "offset": positions - shard.doc_bounds[doc_indices],
        }

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    return _query_shards(
        manifest_df, folder, find_occurrences, "position long, doc_id long, offset long"
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token shards and return their positions and checksums."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_scratch_path(spark, "token-shards")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_shards(docs_df, folder, tokenizer_file, end_id=2)
    return read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _query_shards(
    manifest_df: DataFrame,
    folder: str,
    query_fn: Callable[[WaveletShard, int], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Distribute shards across tasks and call ``query_fn`` with each shard and its start offset."""

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                with fs.open_input_file(f"{path}/{entry['file']}") as file:
                    yield from map(
                        pa.record_batch, query_fn(WaveletShard(file), entry["start"])
                    )

    n_partitions = int(
        manifest_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        manifest_df.select("file", "start")
        .repartition(n_partitions)
        .mapInArrow(query_partition, schema)
    )


class WaveletShard:
    """An open shard file. Only its directory is held in memory."""

    @staticmethod
    def write(
        stream: pa.NativeFile, doc_ids: Sequence[int], docs: Sequence[np.ndarray]
    ) -> None:
        """Write one or more documents as a shard. Each must have at least one token id."""
        ids = np.concatenate(docs)
        n_planes = int(ids.max()).bit_length()
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        frames, popcounts = [], []
        for shift in reversed(range(n_planes)):
            zeros, ones = [], []
            for start in range(0, len(ids), _BLOCK_BITS):
                block = ids[start : start + _BLOCK_BITS]
                bits = (block & (1 << shift)) != 0
                zeros.append(block.compress(~bits))
                ones.append(block.compress(bits))
                frames.append(compressor.compress(np.packbits(bits)))
                popcounts.append(len(ones[-1]))
            np.concatenate(zeros + ones, out=ids)

        entries = np.array(
            [*doc_ids, *map(len, docs), *map(len, frames), *popcounts], "<i8"
        )
        directory = compressor.compress(entries.tobytes())
        stream.write(
            struct.pack(
                _HEADER_FORMAT, _MAGIC, len(ids), len(docs), n_planes, len(directory)
            )
        )
        stream.writelines([directory, *frames])

    def __init__(self, file: pa.NativeFile) -> None:
        header = struct.unpack(_HEADER_FORMAT, file.read_at(_HEADER_BYTES, 0))
        magic, self.n_tokens, n_docs, self._n_planes, directory_bytes = header
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._n_blocks = -(-self.n_tokens // _BLOCK_BITS)

        directory = self._decompress(file.read_at(directory_bytes, _HEADER_BYTES))
        sections = np.cumsum([n_docs, n_docs, self._n_planes * self._n_blocks])
        self.doc_ids, doc_lengths, frame_sizes, popcounts = np.split(
            np.frombuffer(directory, "<i8"), sections
        )
        self.doc_bounds = np.cumsum(np.append(0, doc_lengths))
        self._frame_bounds = np.cumsum(
            np.append(_HEADER_BYTES + directory_bytes, frame_sizes)
        )

        # _before[bit][plane, block] is the count of that bit value in the plane's preceding blocks.
        ones = np.pad(
            popcounts.reshape(self._n_planes, self._n_blocks), ((0, 0), (1, 0))
        ).cumsum(1)
        block_starts = np.minimum(
            np.arange(self._n_blocks + 1) * _BLOCK_BITS, self.n_tokens
        )
        self._before = (block_starts - ones, ones)
        self._n_zeros = self._before[0][:, -1]

    def rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position in a plane."""
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        ranks = self._before[1][plane, blocks]
        for block in np.unique(blocks[offsets > 0]):
            mask = blocks == block
            ranks[mask] += np.searchsorted(
                np.flatnonzero(self._bits(plane, block)), offsets[mask]
            )
        return ranks

    def select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions in a plane of the zeros or ones with the given ascending ranks."""
        block_ranks = self._before[bit][plane]
        positions = np.empty_like(ranks)
        for block, (start, stop) in enumerate(
            itertools.pairwise(np.searchsorted(ranks, block_ranks))
        ):
            if start < stop:
                matches = block * _BLOCK_BITS + np.flatnonzero(
                    self._bits(plane, block) == bit
                )
                positions[start:stop] = matches[ranks[start:stop] - block_ranks[block]]
        return positions

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in range(self._n_planes):
            ranks, next_ranks = self.rank(plane, np.stack([positions, positions + 1]))
            bits = next_ranks - ranks
            ids = 2 * ids + bits
            positions = np.where(bits, self._n_zeros[plane] + ranks, positions - ranks)
        return ids

    def count(self, token_id: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token id in ``[start, stop)``."""
        return len(
            self._descend(token_id, start, self.n_tokens if stop is None else stop)
        )

    def find(self, token_id: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        leaf_range = self._descend(token_id, 0, self.n_tokens)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for shift, plane in enumerate(reversed(range(self._n_planes))):
            bit = token_id >> shift & 1
            positions = self.select(plane, bit, positions - bit * self._n_zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting each plane's permutation, last plane first."""
        src, dst = np.zeros(
            (2, self.n_tokens), "<u2" if self._n_planes <= 16 else ID_TYPE
        )
        for shift, plane in enumerate(reversed(range(self._n_planes))):
            zeros = self._before[0][plane]
            ones = self._before[1][plane] + self._n_zeros[plane]
            for block in range(self._n_blocks):
                bits = self._bits(plane, block)
                target = dst[block * _BLOCK_BITS :]
                target[np.flatnonzero(~bits)] = src[zeros[block] : zeros[block + 1]]
                target[np.flatnonzero(bits)] = src[ones[block] : ones[block + 1]] | (
                    1 << shift
                )
            src, dst = dst, src
        return src

    def _descend(self, token_id: int, start: int, stop: int) -> range:
        """Map a token id's occurrences in ``[start, stop)`` to their range in the final order."""
        if not 0 <= token_id < 1 << self._n_planes:
            return range(0)
        bounds = np.array([start, stop])
        for plane, shift in enumerate(reversed(range(self._n_planes))):
            ranks = self.rank(plane, bounds)
            bounds = (
                self._n_zeros[plane] + ranks
                if token_id >> shift & 1
                else bounds - ranks
            )
        return range(*bounds)

    def _bits(self, plane: int, block: int) -> np.ndarray:
        frame_index = plane * self._n_blocks + block
        start, stop = self._frame_bounds[frame_index : frame_index + 2]
        packed = np.frombuffer(
            self._decompress(self._file.read_at(stop - start, start)), "u1"
        )
        length = min(_BLOCK_BITS, self.n_tokens - block * _BLOCK_BITS)
        return np.unpackbits(packed, count=length).view(bool)
