"""Salted joins and repartitioning for skewed keys.

Adaptive query execution splits a skewed partition only if it is large in bytes and, in a join,
only if both sides come directly from a shuffle. This misses joins with an aggregate on the same
key, and keys that are skewed only in their number of matches. These operators count the rows per
key, then salt the *hot* keys to spread them across shards. Without hot keys, no key is split.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.execution import get_shuffle_partitions

MAX_KEY_ROWS = 20_000
MAX_BROADCAST_ROWS = 150_000
MAX_BROADCAST_BYTES = 32 << 20

_HOT_KEYS_PER_PARTITION = 4
_MIN_HOT_KEYS = 1_000
_SHARD = "_shard"


@dataclass(frozen=True)
class HotKeys:
    """Row counts of the keys that exceed ``max_rows``, indexed by key hash to support null keys."""

    keys: Sequence[str]
    max_rows: int
    sizes: Mapping[int, int]

    @classmethod
    def among(cls, counts: DataFrame, keys: Sequence[str], max_rows: int) -> HotKeys:
        """Find the hot keys, given the ``count`` of rows per key.

        Only the largest are collected, up to a limit that does not depend on the data. Any key
        beyond it holds under a quarter of an average shuffle partition and needs no skew handling.
        """
        num_partitions = get_shuffle_partitions(counts.sparkSession)
        limit = max(_MIN_HOT_KEYS, _HOT_KEYS_PER_PARTITION * num_partitions)
        hot_counts = counts.filter(F.col("count") > max_rows).select(
            F.xxhash64(*keys), "count"
        )
        return cls(
            keys, max_rows, dict(hot_counts.orderBy(F.desc("count")).take(limit))
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def is_hot(self) -> Column:
        """Return whether the row's key is a hot key."""
        return self._is_one_of(self.sizes)

    def shard_count(self) -> Column:
        """Return the key's shard count: a power of two targeting at most ``max_rows`` per shard."""
        hashes_by_shard_count = defaultdict(list)
        for key_hash, size in self.sizes.items():
            hashes_by_shard_count[
                2 ** math.ceil(math.log2(size / self.max_rows))
            ].append(key_hash)
        cases = (
            F.when(self._is_one_of(hashes), n)
            for n, hashes in hashes_by_shard_count.items()
        )
        return F.coalesce(*cases, F.lit(1))

    def _is_one_of(self, hashes: Iterable[int]) -> Column:
        """Match key hashes with SQL ``IN``; ``Column.isin`` makes several JVM calls per value."""
        columns = ", ".join(f"`{name}`" for name in self.keys)
        return F.expr(f"xxhash64({columns}) IN ({', '.join(map(str, hashes))})")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
    max_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Inner or left join a possibly skewed ``df`` to a ``lookup_df`` with unique keys.

    If the ``count`` of rows per key is already available, pass it as ``counts`` to save a scan.
    """
    hot_keys = HotKeys.among(
        df.groupBy(*keys).count() if counts is None else counts, keys, max_rows
    )
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    num_shards = hot_keys.shard_count()
    return (
        _salt_rows(df, num_shards)
        .join(_replicate_across_shards(lookup_df, num_shards), [*keys, _SHARD], how)
        .drop(_SHARD)
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_rows: int = 1_000
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their matches across all tasks.

    Spark plans such a join from the input size in bytes, and would broadcast an exploded side or
    coalesce the shards again. To avoid this, measure ``right`` and set the strategy explicitly.
    """
    hot_keys = HotKeys.among(right.groupBy(*keys).count(), keys, max_rows)
    if not hot_keys and _can_broadcast(right):
        return left.join(F.broadcast(right), list(keys))

    num_shards = hot_keys.shard_count()
    join_keys = [*keys, _SHARD]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_right = (
        _salt_rows(right, num_shards)
        .repartition(num_partitions, *join_keys)
        .hint("merge")
    )
    return (
        _replicate_across_shards(left, num_shards)
        .repartition(num_partitions, *join_keys)
        .join(salted_right, join_keys)
        .drop(_SHARD)
    )


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], max_rows: int = 50_000, max_shards: int = 16
) -> DataFrame:
    """Repartition by ``keys``, salting each hot key across up to ``max_shards`` shards.

    Spark splits a shard further if it is still large in bytes.
    """
    hot_keys = HotKeys.among(df.groupBy(*keys).count(), keys, max_rows)
    num_shards = F.least(hot_keys.shard_count(), F.lit(max_shards))
    return _salt_rows(df, num_shards).hint("rebalance", *keys, _SHARD).drop(_SHARD)


def _can_broadcast(df: DataFrame) -> bool:
    """Check the broadcast limits, estimating row size from string length to account for arrays."""
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def _salt_rows(df: DataFrame, num_shards: Column) -> DataFrame:
    """Assign each row a shard by content hash, so the salt is deterministic across task retries."""
    has_maps = "map<" in df.schema.simpleString()
    hash_input = F.struct("*").cast("string") if has_maps else F.struct("*")
    return df.withColumn(_SHARD, F.pmod(F.xxhash64(hash_input), num_shards))


def _replicate_across_shards(df: DataFrame, num_shards: Column) -> DataFrame:
    """Replicate each row once per shard."""
    return df.withColumn(
        _SHARD, F.explode(F.sequence(F.lit(0).cast("bigint"), num_shards - 1))
    )
