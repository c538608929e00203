"""DataFrame helpers shared by corpus operators: document keys, row packing and size-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.execution import (
    materialize_counted,
    materialize_with_metrics,
    get_shuffle_partitions,
)
from casemill.operators.skew import HotKeys, lookup_join

KEY_COLUMNS = ["ordinal", "variant"]
ROW_COLUMN = "row"
MAX_BROADCAST_BYTES = 32 << 20
MAX_ROWS_PER_KEY = 20_000

_KEY_BYTES = 32
_MAX_ORDINAL = 2**63 - 1


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def document_key() -> list[Column]:
    """Build the ``KEY_COLUMNS`` that identify and order documents, even with null or duplicate ids.

    Documents are ordered by id, nulls last. Different texts with the same id are separate
    documents, ordered by hash. Rows with the same id and the same text are one document.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ORDINAL)).alias("ordinal"),
        F.xxhash64(text_bytes(), F.col("doc_id").isNull()).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS``, ``doc_id`` and ``text`` as bytes.

    If ids are unique, ``variant`` is set to zero so that later shuffles do not carry the hash.
    """
    texts = docs.select(
        *document_key(), F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    if texts.groupBy("ordinal").count().filter(F.col("count") > 1).isEmpty():
        return texts.withColumn("variant", F.lit(0).cast("long"))
    return texts


def row_hash(df: DataFrame, seed: int) -> Column:
    """Return a deterministic, seeded bigint hash of all columns."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [
            column.isNull(),
            column if is_hashable else column.cast("string"),
        ]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def pack_rows(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest the input columns in the ``ROW_COLUMN`` struct to avoid clashes with internal columns."""
    return df.select(F.struct("*").alias(ROW_COLUMN), *extra_columns)


def pack_with_random_keys(
    df: DataFrame, seed: int, *extra_columns: Column
) -> DataFrame:
    """Apply ``pack_rows`` and add a hash ``key`` that spreads even heavily duplicated rows.

    Such duplicates are counted with map-side aggregation, then regenerated with one key per copy.
    """
    key = row_hash(df, seed).alias("key")
    check_hash = row_hash(df, ~seed).alias("check")
    keyed = pack_rows(df, key, *extra_columns)
    hot_keys = HotKeys.among(keyed.groupBy("key").count(), ["key"], MAX_ROWS_PER_KEY)
    if not hot_keys:
        return keyed

    count, start = F.col("count"), F.col("start")
    first_values = (
        F.first(name).alias(name) for name in keyed.columns if name != "key"
    )
    hot_rows = pack_rows(df, key, check_hash, *extra_columns).filter(hot_keys.is_hot())
    hot_counts = hot_rows.groupBy("key", "check").agg(
        F.count("*").alias("count"), *first_values
    )
    chunks = hot_counts.withColumn(
        "start", F.explode(F.sequence(F.lit(1), count, F.lit(hot_keys.max_rows)))
    )
    chunks = chunks.repartition(get_shuffle_partitions(df.sparkSession), "key", "start")
    copy_numbers = F.sequence(start, F.least(start + hot_keys.max_rows - 1, count))
    exploded = chunks.withColumn("copy", F.explode(copy_numbers))
    salted = exploded.withColumn("key", F.xxhash64("key", "copy"))
    return keyed.filter(~hot_keys.is_hot()).union(salted.select(*keyed.columns))


def unpack_rows(packed: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the input columns and append ``result_columns``, replacing any with the same name."""
    names = packed.schema[ROW_COLUMN].dataType.names
    input_columns = [
        F.col(ROW_COLUMN)[name].alias(name)
        for name in names
        if name.lower() not in result_columns
    ]
    return packed.select(*input_columns, *result_columns)


def with_struct_fields(df: DataFrame, struct_column: Column, *names: str) -> DataFrame:
    """Add the named fields of a struct as columns."""
    return df.withColumns({name: struct_column[name] for name in names})


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_bytes: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with unique keys, using a broadcast if it is small and salting if not."""
    lookup_df, total_bytes = materialize_counted(lookup_df, "lookup", F.sum(row_bytes))
    if total_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df, keys, how)


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row for each document marked as kept in ``keep_flags``.

    ``keep_flags`` has ``KEY_COLUMNS`` and ``kept`` for every input row. Only the keys of dropped or
    repeated documents are joined, so the join does not shuffle texts if they fit in a broadcast.
    """
    key_stats = keep_flags.groupBy(*KEY_COLUMNS).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys, counts = materialize_with_metrics(
        key_stats.filter(~F.col("kept") | (F.col("rows") > 1)),
        "exceptions",
        total=F.count("*"),
        repeated=F.count_if("kept"),
    )
    if counts["total"] * _KEY_BYTES <= MAX_BROADCAST_BYTES:
        affected_keys = F.broadcast(affected_keys)
    keyed = pack_rows(docs, *document_key())
    result = keyed.join(affected_keys, KEY_COLUMNS, "anti")
    if counts["repeated"]:
        result = result.union(
            keyed.join(
                affected_keys.filter("kept"), KEY_COLUMNS, "semi"
            ).dropDuplicates(KEY_COLUMNS)
        )
    return unpack_rows(result)
