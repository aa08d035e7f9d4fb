"""Joins that handle null and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from loggrove.session import BROADCAST_BYTES, materialize, get_shuffle_partitions

_ROW_OVERHEAD_BYTES = 64
_SHARDS_PER_PARTITION = 4
_BUCKETS_PER_SHARD = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided equi-join in which null keys match each other.

    Lines without a pod or app form their own group, which a plain ``=`` would drop. With no join
    keys, all rows form one group, as when there is only a single tree.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ] or lit(True)
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def hash_keys(keys: Sequence[str]) -> Column:
    """Hash zero or more key columns. Use this for partitioning only, never to test equality."""
    return xxhash64(lit(0), *keys)


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of ``df`` as a hash table."""
    row_bytes = octet_length(to_json(struct(*df.columns))) + _ROW_OVERHEAD_BYTES
    return coalesce(F.sum(row_bytes), lit(0))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    If the estimated size of ``lookup_df`` is small, it is broadcast and ``df`` is not shuffled.
    Otherwise hot keys are salted. Salting hashes the keys, so their types must match on both sides.

    Detecting hot keys evaluates ``df`` a second time. If that is expensive, pass ``row_keys``, a
    cheaper DataFrame with roughly the same keys. It affects only partitioning, never the result.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.agg(estimate_table_bytes(lookup_df)).first()[0] <= BROADCAST_BYTES.of(
        df.sparkSession
    ):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how, row_keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys found in ``row_keys`` (``df`` by default)."""
    keys_df = df if row_keys is None else row_keys
    return HotKeys(keys_df.select(*keys, lit(1).alias("load"))).join(
        df, lookup_df, keys, how
    )


class HotKeys:
    """Detects join keys with too much load for one task and assigns each a number of salts.

    ``key_loads`` contains some or all of the join key columns and a relative ``load``. Load is
    aggregated per hash bucket, which keeps the statistics small regardless of key cardinality.
    """

    def __init__(self, key_loads: DataFrame) -> None:
        n_shards = (
            get_shuffle_partitions(key_loads.sparkSession) * _SHARDS_PER_PARTITION
        )
        n_buckets = lit(n_shards * _BUCKETS_PER_SHARD)
        self._bucket = pmod(hash_keys(key_loads.drop("load").columns), n_buckets).alias(
            "_bucket"
        )
        bucket_loads = materialize(
            key_loads.groupBy(self._bucket).agg(F.sum("load").alias("load"))
        )
        total_load = bucket_loads.agg(F.sum("load")).first()[0] or 1

        # Load fractions sum to 1, so there are fewer hot buckets than shards: safe to broadcast.
        n_salts = ceil(col("load") / total_load * n_shards).alias("_n_salts")
        self._hot = broadcast(
            bucket_loads.select("_bucket", n_salts).filter(col("_n_salts") > 1)
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Salt the hot keys in ``df``, replicate their ``lookup_df`` rows per salt, and join.

        The salt is a hash of the row's content, so it is deterministic across task retries.
        """
        n_salts = coalesce("_n_salts", lit(1))
        atomic_columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        salted_df = self._salted(df, pmod(xxhash64(*atomic_columns), n_salts))
        replicated_df = self._salted(lookup_df, explode(sequence(lit(0), n_salts - 1)))
        return null_safe_join(
            salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
        ).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", self._bucket).join(
            self._hot, "_bucket", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_bucket", "_n_salts")
