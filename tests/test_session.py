"""The checkpoint directory comes from the cluster config, and temporary settings are restored."""

from types import SimpleNamespace

import pytest

from tickmart.session import CHECKPOINT_SETTING, get_checkpoint_dir, temporary_setting


def mock_cluster_session(conf, checkpoint_dirs):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    path = get_checkpoint_dir(
        mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"}, checkpoint_dirs)
    )
    assert [path] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_cluster_session({}, []))


def test_temporary_setting_is_restored_after_last_context_exits(spark):
    key = "spark.sql.files.openCostInBytes"
    original_value = spark.conf.get(key)
    first_context = temporary_setting(spark, key, "1")
    first_context.__enter__()
    with temporary_setting(spark, key, "1"):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "1"
    assert spark.conf.get(key) == original_value
