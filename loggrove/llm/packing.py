"""Pack tokenized documents into training sequences with minimal padding.

Each document first fills as many full sequences as possible. The remainder, its *tail*, shares a
sequence with other tails. Spark builds a histogram of tail lengths, ``packing_plan`` computes a
plan from it using non-negative least squares, and Spark then assigns an index to the tails of each
length. A tail's index determines its slot in the plan.
"""

from __future__ import annotations

import bisect
import itertools
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from loggrove.llm.packing_plan import PackingPlan
from loggrove.llm.tasks import split_batches_by_size, pack_rows, unpack_rows
from loggrove.llm.tokenization import BATCH_BYTES, ID_TYPE, TextEncoder
from loggrove.session import new_scratch_path

_GROUPS_PER_PARTITION = 8

_PIECE_TYPE = pa.struct(dict.fromkeys(("start", "length", "position"), pa.int64()))
_RUN_SCHEMA = pa.schema(
    dict.fromkeys(("run_tail", "first_number", "stop_number"), pa.int64())
    | {"pieces": pa.list_(_PIECE_TYPE)}
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    n_classes: int = 256,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, split into pieces and assign them to sequences.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, a dense ``sequence_id``, ``offset`` within the sequence (pieces are contiguous),
    and the packed ``ids``. Every sequence except the last has a padding ratio of at most
    ``max_padding``. Tails are split only where needed to meet that limit. ``n_classes`` is the
    number of length buckets in the least-squares problem.

    A null text is treated as empty and yields only ``end_id``; a long text spans as many sequences
    as needed. Tails of equal length are assigned by document id. Each row is a separate document,
    including duplicates and rows with a null id. Other columns are ignored. Empty input returns no
    rows.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(spark, tokenizer_file)
    narrow_type = encoder.narrow_type(end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            ids, offsets = encoder.encode_documents(batch["text"], end_id)
            columns = {"doc_tokens": np.diff(offsets), "ids": pack_rows(ids, offsets)}
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    scratch_path = new_scratch_path(spark, "token-ids")
    (
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(tokenize, "doc_id long, doc_tokens long, ids binary")
        .write.parquet(scratch_path, compression="zstd")
    )
    tokenized = (
        spark.read.parquet(scratch_path)
        .withColumn("tail", col("doc_tokens") % window)
        .withColumn("body", col("doc_tokens") - col("tail"))
    )

    # Safe to collect: one row per tail length, so at most `window` rows reach the driver.
    tail_stats = tokenized.groupBy("tail").agg(F.count("*"), F.sum("body")).collect()
    histogram, body_tokens = np.zeros((2, window), np.int64)
    for tail, n_docs, n_tokens in tail_stats:
        histogram[tail], body_tokens[tail] = n_docs, n_tokens
    plan = PackingPlan(histogram, n_classes, max_padding)
    runs = spark.createDataFrame(_runs(plan, window, int(body_tokens.sum())))

    # Index the documents of each tail length. Skewed lengths are salted in proportion to their
    # token share, so there are at most window + 8 * partitions groups regardless of corpus size.
    load = histogram * np.arange(window) + body_tokens
    n_groups = _GROUPS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    n_salts = 1 + (load / max(load.sum(), 1) * n_groups).astype(np.int64)
    salts = spark.createDataFrame(
        pa.table({"tail": np.arange(window), "n_salts": n_salts})
    )
    salted = tokenized.join(broadcast(salts), "tail").withColumn(
        "salt", pmod(xxhash64("doc_id"), "n_salts")
    )
    preceding = Window.orderBy("tail", "salt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    group_offsets = (
        salted.groupBy("tail", "salt")
        .agg(F.count("*").alias("n_docs"), F.sum("body").alias("body"))
        .select(
            "tail",
            "salt",
            zeroifnull(F.sum("n_docs").over(preceding.partitionBy("tail"))).alias(
                "docs_before"
            ),
            zeroifnull(F.sum("body").over(preceding)).alias("body_before"),
        )
    )
    cumulative = Window.partitionBy("tail", "salt").orderBy("doc_id", "doc_tokens")
    cumulative = cumulative.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    indexed = salted.join(broadcast(group_offsets), ["tail", "salt"]).withColumns(
        {
            "number": col("docs_before") + row_number().over(cumulative) - 1,
            "body_position": col("body_before")
            + F.sum("body").over(cumulative)
            - col("body"),
        }
    )

    # A position is a global token offset across all sequences: sequence_id * window + offset.
    in_run = col("number").between(col("first_number"), col("stop_number") - 1)
    placed = indexed.join(
        broadcast(runs), (col("tail") == col("run_tail")) & in_run, "left"
    )

    def make_piece(start: Column, length: Column, position: Column) -> Column:
        return struct(
            "doc_id",
            start.alias("start"),
            length.cast("long").alias("length"),
            "doc_tokens",
            floor(position / window).alias("sequence_id"),
            (position % window).alias("offset"),
        )

    def make_body_piece(start: Column) -> Column:
        return make_piece(start, lit(window), col("body_position") + start)

    def make_tail_piece(base: Column) -> Column:
        shift = (col("number") - col("first_number")) * window
        return make_piece(
            col("body") + base["start"], base["length"], base["position"] + shift
        )

    def explode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids", BATCH_BYTES):
            pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            ids, _ = unpack_rows(batch["ids"], narrow_type)
            offsets = np.append(0, pc.cumulative_sum(pieces["length"]))
            yield pieces.append_column("ids", pack_rows(ids.astype(ID_TYPE), offsets))

    body_starts = array_remove(F.sequence(lit(0), "body", lit(window)), col("body"))
    tail_pieces = coalesce(transform("pieces", make_tail_piece), array())
    pieces = concat(transform(body_starts, make_body_piece), tail_pieces)
    return placed.select(pieces.alias("pieces"), "ids").mapInArrow(
        explode_pieces,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one training row per ``sequence_id`` with padded, packed ``ids`` and ``lengths``.

    ``lengths`` holds the piece lengths, which define the attention mask that prevents
    cross-document attention. Empty input returns no rows.
    """
    padding = np.array([pad_id], ID_TYPE).tobytes()
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated, window * len(padding), lit(padding)).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer_file, end_id=2).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _runs(plan: PackingPlan, window: int, base_position: int) -> pa.Table:
    """Run-length encode the plan as ranges of equal-length tails that are split the same way.

    Each row holds the run's index range and the ``pieces`` of its first tail; each subsequent tail
    is shifted by one window. The plan's sequences start at ``base_position``.
    """
    bounds = defaultdict(set)
    for batch, *_ in plan.placements:
        bounds[batch.tail] |= {batch.first, batch.first + batch.count}
    bounds = {tail: sorted(indices) for tail, indices in bounds.items()}

    runs = defaultdict(list)
    for (tail, first, count, start), length, sequence, offset in plan.placements:
        low, high = (
            bisect.bisect_left(bounds[tail], bound) for bound in (first, first + count)
        )
        for run_start, run_stop in itertools.pairwise(bounds[tail][low : high + 1]):
            position = base_position + (sequence + run_start - first) * window + offset
            runs[tail, run_start, run_stop].append((start, length, position))
    rows = [
        dict(zip(_RUN_SCHEMA.names, (*run, sorted(pieces))))
        for run, pieces in runs.items()
    ]
    return pa.Table.from_pylist(rows, _RUN_SCHEMA)
