import types

import pytest

from rivulet.session import checkpoint_root, ensure_checkpoint_dir, work_dir


def _fake_session(master, conf_dir=None, context_dir=None):
    conf = types.SimpleNamespace(get=lambda key, default=None: conf_dir if key == "spark.checkpoint.dir" else default)
    context = types.SimpleNamespace(master=master, getCheckpointDir=lambda: context_dir, setCheckpointDir=lambda d: None)
    return types.SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_folder_comes_from_the_session():
    # Made-up shared-storage locations for the test.
    assert checkpoint_root(_fake_session("yarn", conf_dir="hdfs://nn/ckpt/")) == "hdfs://nn/ckpt"
    assert checkpoint_root(_fake_session("yarn", context_dir="s3a://bucket/ckpt")) == "s3a://bucket/ckpt"
    assert work_dir(_fake_session("yarn", conf_dir="hdfs://nn/ckpt"), "job").startswith("hdfs://nn/ckpt/rivulet/job-")


def test_no_machine_local_folder_on_a_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(_fake_session("yarn"))


def test_local_session_gets_a_folder_when_none_is_set():
    assert ensure_checkpoint_dir(_fake_session("local[4]"))
