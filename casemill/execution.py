"""Helpers for session settings, scratch storage, materialization and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casemill.sources.files import TemporaryDirectory

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")

_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path accessible to all executors.

    The directory is removed when the enclosing ``scratch_scope`` exits or, outside any scope, when
    the application ends.
    """
    parent = _scope_dir.get() or _new_scratch_parent(spark).location
    return f"{parent}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so long-running jobs do not leak storage."""
    scratch_dir = _new_scratch_parent(spark)
    reset_token = _scope_dir.set(scratch_dir.location)
    try:
        yield
    finally:
        _scope_dir.reset(reset_token)
        scratch_dir.remove()


def _new_scratch_parent(spark: SparkSession) -> TemporaryDirectory:
    return TemporaryDirectory(spark, _get_scratch_root(spark).rstrip("/"), "casemill")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast if and only if it is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch files."""
    path = new_scratch_path(spark, purpose)
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **counts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a DataFrame and collect the named ``counts`` metrics in the same pass."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in counts.items())
    materialized_df = materialize(rows.observe(observation, *metric_exprs), purpose)
    return materialized_df, {
        name: count or 0 for name, count in observation.get.items()
    }


def materialize_counted(
    rows: DataFrame, purpose: str, count_expr: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and compute its row count, or ``count_expr``, in the same pass."""
    count_expr = F.count("*") if count_expr is None else count_expr
    materialized_df, metrics = materialize_with_metrics(rows, purpose, n=count_expr)
    return materialized_df, metrics["n"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and wait for all of them to finish.

    Actions inherit the caller's scratch scope and job group, so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
