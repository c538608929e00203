"""On-disk segment layout that keeps lookup I/O proportional to the number of keys.

Rows are sorted by key and stored in small Parquet pages, so a filter on a few keys can skip pages.
Large segments are also partitioned into buckets by the hash of the first key column, so a lookup
reads only the buckets for its keys.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.model.table import Table

ROWS_PER_PAGE = 1_024
ROWS_PER_BUCKET = 250_000
MAX_FILTER_KEYS = 128

_BUCKET_COLUMN = "key_hash"


def write_sorted(df: DataFrame, table: Table, path: str, num_buckets: int = 1) -> None:
    """Write rows sorted by key. A shuffle is only needed when writing multiple buckets."""
    partition_columns = [_BUCKET_COLUMN] if num_buckets > 1 else []
    if partition_columns:
        df = df.withColumn(_BUCKET_COLUMN, _bucket_id(table, num_buckets)).hint(
            "rebalance", _BUCKET_COLUMN
        )
    if table.key:
        df = df.sortWithinPartitions(*partition_columns, *table.key)
    writer = df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)
    writer.partitionBy(*partition_columns).parquet(path)


def compute_bucket_count(row_count: int, rows_per_bucket: int) -> int:
    """Return the number of buckets, rounded up to a power of two.

    This lets a key's bucket in a small segment be derived from its bucket in a larger one.
    """
    return 1 << (max(1, math.ceil(row_count / rows_per_bucket)) - 1).bit_length()


@dataclass(frozen=True)
class KeyFilter:
    """A row predicate (``condition``) and bucket IDs (``hashes``) for pruning a key lookup.

    For either field, None means no restriction.
    """

    condition: Column | None = None
    hashes: Collection[int] | None = None

    @classmethod
    def of(
        cls, keys: DataFrame, table: Table, row_count: int, num_buckets: int
    ) -> KeyFilter:
        """Build a filter for looking up ``keys`` in a table with ``row_count`` rows.

        ``num_buckets`` is the bucket count of the table's largest segment. Data collected to the
        driver is bounded by ``MAX_FILTER_KEYS``, or else by one ID per bucket.
        """
        key_name = table.key[0]
        if key_name not in keys.columns:
            return cls()
        bucket_id = _bucket_id(table, num_buckets)
        values = keys.select(key_name).dropna()
        if max_keys := min(MAX_FILTER_KEYS, row_count // (2 * ROWS_PER_PAGE)):
            hex_key = F.hex(F.col(key_name).cast("string"))
            key_rows = values.select(hex_key, bucket_id).distinct().take(max_keys + 1)
            if len(key_rows) <= max_keys:
                # Parquet skips pages on equality predicates, but reduces a long IN list to min/max.
                key_type = table.columns[key_name]
                predicates = [
                    f"`{key_name}` = CAST(string(X'{value}') AS {key_type})"
                    for value, _ in key_rows
                ]
                return cls(
                    F.expr(" OR ".join(predicates) or "false"),
                    {bucket for _, bucket in key_rows},
                )
        if num_buckets == 1:
            return cls()
        return cls(
            hashes={
                bucket for (bucket,) in values.select(bucket_id).distinct().collect()
            }
        )

    def pattern(self, segment_path: str, num_buckets: int) -> str:
        """Return a glob for the segment's bucket directories that may contain the keys."""
        if self.hashes is None:
            return f"{segment_path}/{_BUCKET_COLUMN}=*"
        buckets = sorted({bucket % num_buckets for bucket in self.hashes})
        return f"{segment_path}/{_BUCKET_COLUMN}={{{','.join(map(str, buckets))}}}"


def _bucket_id(table: Table, num_buckets: int) -> Column:
    key_name = table.key[0]
    return F.pmod(
        F.xxhash64(F.col(key_name).cast(table.columns[key_name])), F.lit(num_buckets)
    )
