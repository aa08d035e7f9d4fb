"""Ordered window functions and sampling that avoid processing a large group in a single task.

A standard window sorts all rows of a key in one partition. This module counts rows per key first.
Small groups use a standard window. Large groups are range-partitioned into chunks, which stay
balanced for any timestamp distribution, and only a few rows per chunk are shuffled again to
combine results across chunk boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from loggrove.relational.joins import hash_keys, lookup_join
from loggrove.session import SEQUENCE_ROWS, materialize

_SEQUENCE_KEY_COLUMN = "_sequence"
_CHUNK_COLUMN = "_chunk"
_CHUNK_FILL_FACTOR = 0.25


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped on ``by`` and sorted ascending on ``order``, nulls first and without ties."""

    by: Sequence[str]
    order: Sequence[str]
    short: DataFrame
    chunked: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        source: DataFrame | None = None,
    ) -> OrderedGroups:
        """Count the rows per group in ``df`` and split the large groups into chunks.

        This materializes ``df``. To avoid that, pass an already stored ``source`` containing at
        least the same keys. If a scan of its key columns finds no large group, no copy is made.
        """
        max_rows = SEQUENCE_ROWS.of(df.sparkSession)

        def find_large_groups(keyed_df: DataFrame) -> DataFrame:
            group_sizes = keyed_df.groupBy(
                hash_keys(by).alias(_SEQUENCE_KEY_COLUMN)
            ).agg(count("*").alias("_length"))
            return group_sizes.filter(col("_length") > max_rows)

        df = df.withColumn(_SEQUENCE_KEY_COLUMN, hash_keys(by))
        if source is not None and find_large_groups(source).isEmpty():
            return cls([_SEQUENCE_KEY_COLUMN, *by], order, df, None)
        df = materialize(df)
        large_groups = find_large_groups(df)
        n_rows = large_groups.agg(F.sum("_length")).first()[0]
        if not n_rows:
            return cls([_SEQUENCE_KEY_COLUMN, *by], order, df, None)
        with_sizes = lookup_join(df, large_groups, [_SEQUENCE_KEY_COLUMN], "left")
        n_chunks = math.ceil(n_rows / max_rows / _CHUNK_FILL_FACTOR)
        chunked = materialize(
            with_sizes.filter(col("_length").isNotNull())
            .drop("_length")
            .repartitionByRange(n_chunks, _SEQUENCE_KEY_COLUMN, *by, *order)
            .withColumn(_CHUNK_COLUMN, spark_partition_id())
        )
        short = with_sizes.filter(col("_length").isNull()).drop("_length")
        return cls(
            [_SEQUENCE_KEY_COLUMN, *by],
            order,
            short,
            chunked.repartitionById(n_chunks, _CHUNK_COLUMN),
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.chunked is None:
            return self.short.drop(_SEQUENCE_KEY_COLUMN)
        return self.short.unionByName(self.chunked.drop(_CHUNK_COLUMN)).drop(
            _SEQUENCE_KEY_COLUMN
        )

    def with_neighbours(
        self, columns: Sequence[str], before: int = 0, after: int = 0
    ) -> OrderedGroups:
        """Add lag structs ``before_1``, ... and lead structs ``after_1``, ... of ``columns``.

        A struct is null if the group has no row at that offset.
        """
        value = struct(*columns)
        offsets = {f"before_{n}": n for n in range(1, before + 1)}
        offsets |= {f"after_{n}": -n for n in range(1, after + 1)}

        def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lag(value, offset).over(window)
                for name, offset in offsets.items()
            }

        short = self.short.withColumns(build_lag_columns(self._window()))
        if self.chunked is None:
            return replace(self, short=short)

        # Only rows near a chunk boundary lack neighbours, and only such rows can supply them.
        max_offset = max(before, after)
        chunk_window = self._window(_CHUNK_COLUMN)
        is_interior = lag(_CHUNK_COLUMN, max_offset).over(chunk_window) == lead(
            _CHUNK_COLUMN, max_offset
        ).over(chunk_window)
        per_chunk_df = self.chunked.withColumns(
            {**build_lag_columns(chunk_window), "_is_inner": is_interior}
        )
        cross_chunk_columns = {
            name: coalesce(name, fallback)
            for name, fallback in build_lag_columns(self._window()).items()
        }
        boundary_df = per_chunk_df.filter(col("_is_inner").isNull()).withColumns(
            cross_chunk_columns
        )
        chunked = (
            per_chunk_df.filter(col("_is_inner"))
            .unionByName(boundary_df)
            .drop("_is_inner")
        )
        return replace(self, short=short, chunked=chunked)

    def with_running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum of ``value`` within each group, including the current row."""
        return self._with_running(
            name, value, F.sum, lambda current, prefix: current + zeroifnull(prefix)
        )

    def with_running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the running maximum of ``value`` within each group, including the current row."""
        return self._with_running(name, value, F.max, greatest)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.by, *extra_keys).orderBy(*self.order)

    def _with_running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        def running_aggregate(window: WindowSpec) -> Column:
            return aggregate(value).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )

        short = self.short.withColumn(name, running_aggregate(self._window()))
        if self.chunked is None:
            return replace(self, short=short)

        chunk_keys = [*self.by, _CHUNK_COLUMN]
        cross_chunk_window = Window.partitionBy(*self.by).orderBy(_CHUNK_COLUMN)
        prefix_total = aggregate(col("_total")).over(
            cross_chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        chunk_totals = self.chunked.groupBy(*chunk_keys).agg(
            aggregate(value).alias("_total")
        )
        chunked = (
            lookup_join(
                self.chunked,
                chunk_totals.select(*chunk_keys, prefix_total.alias("_past")),
                chunk_keys,
            )
            .withColumn(
                name,
                combine(running_aggregate(self._window(_CHUNK_COLUMN)), col("_past")),
            )
            .drop("_past")
        )
        return replace(self, short=short, chunked=chunked)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    For ``k`` up to 1,000, Spark also pushes the limit below the shuffle, so each task shuffles at
    most ``k`` rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def sample_per_group(
    df: DataFrame, by: Sequence[str], id_column: str, k: int, seed: int
) -> DataFrame:
    """Sample ``k`` rows per group uniformly without replacement, keeping smaller groups in full.

    Adds ``sample_no`` and the exact ``group_size``. The sample is the rows with the ``k`` smallest
    seeded hashes of ``id_column``, so it is independent of partitioning and retries. Rows are
    pre-filtered by hash before the shuffle, which leaves too few in less than 1 in 10**20 groups.
    """
    group_sizes = df.groupBy(*by).agg(count("*").alias("group_size"))
    row_hash = xxhash64(lit(seed), id_column)
    expected_candidates = k + 10 * math.sqrt(k) + 50
    is_candidate = (row_hash / 2.0**64 + 0.5) * col("group_size") <= expected_candidates
    candidates = lookup_join(df, group_sizes, by).filter(is_candidate)
    return top_k_per_group(candidates, by, [row_hash, id_column], k, "sample_no")
