"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def collect_with_peak_row_count(df: DataFrame) -> tuple[list[tuple], int]:
    """Return the collected rows and the largest output row count of any physical plan node."""
    rows = list(map(tuple, df.collect()))
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        metrics, children = node.metrics(), node.children()
        metric_names = filter(
            metrics.contains, ("numOutputRows", "pythonNumRowsReceived")
        )
        row_counts += [metrics.apply(name).value() for name in metric_names]
        nodes += map(children.apply, range(children.size()))
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
    return rows, max(row_counts)


def count_job_group_input_rows(spark, job_group):
    """Count the rows a job group's tasks read from files, as reported by Spark's listener."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def count_action_input_rows(spark, action):
    """Run an action and count the rows its jobs read from files."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return count_job_group_input_rows(spark, job_group)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, connection, sql: str) -> None:
    """Assert that the DataFrame's columns and rows match the DuckDB query result."""
    expected = connection.sql(sql)
    assert df.columns == list(expected.columns), f"{df.columns} != {expected.columns}"
    assert_same_rows(map(tuple, df.collect()), expected.fetchall())


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values, then by floats, with nulls and NaNs first."""

    def value_key(value: object) -> tuple:
        if value is None:
            return (0,)
        return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)

    def row_key(row: tuple) -> tuple:
        exact_keys = [
            (3,) if isinstance(value, float) else value_key(value) for value in row
        ]
        return exact_keys, [
            value_key(value) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=row_key)
