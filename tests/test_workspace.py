"""Tests that intermediate results use the shared directory, and never a node-local one on a cluster."""

from unittest.mock import Mock

import pytest

from embergrid.sources.workspace import create_workspace_path, get_shared_folder


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = checkpoint_dir
    return spark


def test_configured_checkpoint_dir_is_used_and_not_overridden():
    spark = session("yarn", "hdfs:///scratch/")
    assert create_workspace_path(spark, "load").startswith("hdfs:///scratch/load-")
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session(master, None))


def test_local_session_falls_back_to_temp_dir():
    spark = session("local[2]", None)
    checkpoint_dir = get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
