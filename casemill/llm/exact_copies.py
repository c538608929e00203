"""Sort-based exact deduplication.

Spark samples range boundaries, range-partitions the normalised bytes and sorts each partition,
spilling to disk if needed. Duplicates are then adjacent, and are detected by comparing all their
bytes, never by hash. The sort key includes the id after the content, so a very large duplicate
group spreads over several partitions; the runs at partition boundaries are compared afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Literal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import materialize
from casemill.llm.batches import to_binary_array, flatten_bytes, make_text_udf
from casemill.llm.frames import (
    KEY_COLUMNS,
    document_key,
    filter_kept_documents,
    text_bytes,
)

KeepPolicy = Literal["smallest", "largest"]

# Sampled range keys are collected on the driver, so use a text prefix and a hash, not the full text.
SPLITTER_BYTES = 32

_RUN_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ordinal": pa.int64(),
        "variant": pa.int64(),
        "run": pa.int64(),
        "text_sha256": pa.string(),
        "edge": pa.binary(),
    }
)
_RUN_SCHEMA = (
    "doc_id long, ordinal long, variant long, run long, text_sha256 string, edge binary"
)


def find_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after lowercasing ASCII letters; null is treated as
    empty. Exactly one row per group is kept, even among identical rows: the one with the smallest
    or largest id, according to ``keep``. A null id is kept only if the group has no other id. Empty
    input gives empty output.
    """
    return _flag_duplicates(docs, keep).drop(*KEY_COLUMNS)


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return filter_kept_documents(docs, _flag_duplicates(docs, keep))


def _flag_duplicates(docs: DataFrame, keep: KeepPolicy) -> DataFrame:
    runs = materialize(
        _sort_by_content(docs, keep).mapInArrow(_assign_run_ids, _RUN_SCHEMA), "runs"
    )
    is_doc_row = F.col("edge").isNull()
    is_run_start = F.col("text_sha256").isNotNull()
    run_stats = runs.groupBy("run").agg(
        F.count_if(is_doc_row).alias("length"),
        F.max(F.when(is_run_start, F.col("doc_id"))).alias("head_id"),
        F.max("text_sha256").alias("digest"),
        F.max("edge").alias("content"),
    )
    interior_run_id = F.when(F.col("content").isNull(), F.col("run"))
    by_content = Window.partitionBy("content", interior_run_id)
    groups = run_stats.select(
        "run",
        "digest",
        F.min("run").over(by_content).alias("first_run"),
        F.min_by("head_id", "run").over(by_content).alias("keep_id"),
        F.sum("length").over(by_content).alias("group_size"),
    )
    is_kept = (is_run_start & (F.col("run") == F.col("first_run"))).alias("kept")
    digest = F.col("digest").alias("text_sha256")
    joined = runs.filter(is_doc_row).join(groups, "run")
    return joined.select(
        *KEY_COLUMNS, "doc_id", "keep_id", "group_size", is_kept, digest
    )


def _sort_by_content(docs: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Sort so that duplicate texts are adjacent, with the row to keep first."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    id_order = (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
    content = make_text_udf(_to_lowercase, "binary")(text_bytes()).alias("content")
    df = docs.select(
        F.col("doc_id").cast("long"), *document_key(), content
    ).withColumns(
        {
            "lead": F.substring("content", 1, SPLITTER_BYTES),
            "hash": F.xxhash64("content"),
        }
    )
    partitioned = df.repartitionByRange("lead", "hash", id_order, "variant")
    return partitioned.sortWithinPartitions(
        "lead", "hash", "content", id_order, "variant"
    )


def _to_lowercase(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    return to_binary_array(data.tobytes().lower(), offsets).cast(pa.binary())


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a ``run`` id to each row of a sorted partition, and a digest to each run's first row.

    A run with the partition's first or last hash may continue in another partition, so it gets an
    extra row with its content in ``edge``.
    """
    run_id = TaskContext.get().partitionId() << 36
    previous_content = previous_hash = None
    first_runs, last_runs = {}, {}
    for batch in batches:
        run_ids, digests = [], []
        for value, content_hash in zip(
            batch["content"], batch["hash"].to_pylist(), strict=True
        ):
            content, digest = value.as_py(), None
            if content != previous_content:
                run_id += 1
                digest = hashlib.sha256(content).hexdigest()
                if content_hash != previous_hash:
                    first_runs, last_runs = first_runs or last_runs, {}
                last_runs[run_id] = content
                previous_content = content
                previous_hash = content_hash
            run_ids.append(run_id)
            digests.append(digest)
        id_columns = [batch[name] for name in ("doc_id", *KEY_COLUMNS)]
        yield pa.record_batch(
            [*id_columns, run_ids, digests, [None] * len(run_ids)],
            schema=_RUN_ARROW_SCHEMA,
        )
    boundary_rows = [
        {"run": run, "edge": text} for run, text in (first_runs | last_runs).items()
    ]
    yield pa.RecordBatch.from_pylist(boundary_rows, _RUN_ARROW_SCHEMA)
