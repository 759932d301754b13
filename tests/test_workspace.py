"""Choice of the shared working folder."""

import pytest

from cinerank.sources import workspace


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """Stand-in exposing only what the folder choice reads."""

    def __init__(self, conf_value, master, checkpoint=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, checkpoint)


def test_setting_wins():
    assert workspace.shared_root(_Session("hdfs:///shared/x/", "yarn")) == "hdfs:///shared/x"


def test_local_master_without_setting_gets_a_local_folder():
    session = _Session(None, "local[4]")
    root = workspace.shared_root(session)
    assert root == session.sparkContext.checkpoint and root.startswith("/")


def test_cluster_without_setting_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(_Session(None, "yarn"))
