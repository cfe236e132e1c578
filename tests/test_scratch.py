"""Test that clusters write intermediate data to shared storage, never to a node's local disk."""

from unittest.mock import Mock

import pytest

from weatherframe.storage.scratch import new_scratch_dir


def make_session(master, **conf):
    spark = Mock(conf=conf)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_scratch_dir(spark).startswith("hdfs:///shared/")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_session(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert new_scratch_dir(make_session("local[8]")).startswith(str(tmp_path))
