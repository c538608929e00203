"""Tests for scratch space management and concurrent actions."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import MagicMock, Mock

import pytest

from casemill import execution
from casemill.operators.components import connected_components


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = execution.materialize(spark.range(3), "numbers")
    assert all(f"{checkpoint_dir}/" in file for file in materialized_df.inputFiles())


def test_cluster_session_without_checkpoint_dir_raises():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.new_scratch_path(cluster_session, "numbers")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = execution.materialize(spark.range(3), "outside")
    with execution.scratch_scope(spark):
        scoped_path = Path(execution.new_scratch_path(spark, "inside"))
        spark.range(3).write.parquet(str(scoped_path))
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("rows", [0, 5])
def test_materialize_counted_returns_written_row_count(spark, rows):
    materialized_df, row_count = execution.materialize_counted(
        spark.range(rows), "numbers"
    )
    assert row_count == materialized_df.count() == rows


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert execution.run_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_local_session_without_checkpoint_dir_is_not_modified():
    local_session = MagicMock()
    local_session.conf.get.return_value = (
        local_session.sparkContext.getCheckpointDir.return_value
    ) = None
    local_session.sparkContext.master = "local[2]"
    assert execution.new_scratch_path(local_session, "numbers").startswith("file:")
    assert (
        not local_session.sparkContext.setCheckpointDir.called
        and not local_session.conf.set.called
    )


def test_connected_components_cleans_up_intermediate_results(spark):
    edges_df = spark.range(200).selectExpr("id AS src", "id + 1 AS dst")
    with execution.scratch_scope(spark):
        labels_df = connected_components(edges_df, edges_per_task=50)
        scratch_dir = Path(execution.new_scratch_path(spark, "probe")).parent
        assert [subdir.name.split("-")[0] for subdir in scratch_dir.iterdir()] == [
            "labels"
        ]
        assert labels_df.filter("component = 0").count() == 201
