"""Tests for the shared scratch directory."""

import tempfile
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from basketweave.cluster import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    get_shared_dir,
    temporary_scratch,
)
from basketweave.sources.folders import exists


def cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    assert new_scratch_path(cluster_session("hdfs:///shared/"), "rows").startswith(
        "hdfs:///shared/basketweave-"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session(None))


def test_local_mode_without_checkpoint_dir_falls_back_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = cluster_session(None)
    session.sparkContext.master = "local[2]"
    shared_dir = get_shared_dir(session)
    assert shared_dir.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_materialized_dataframe_reads_from_shared_dir(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(10), total=F.sum("id")
    )
    assert metrics == {"total": 45}
    assert materialized_df.count() == 10
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_scratch_deletes_only_files_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        temp_files = materialize(spark.range(3)).inputFiles()
        assert all(exists(spark, path) for path in temp_files)
    assert not any(exists(spark, path) for path in temp_files)
    assert outer_df.count() == materialize(spark.range(3)).count() == 3
