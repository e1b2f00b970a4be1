"""The shared working folder: read from the session, own folder only for local sessions."""

import pytest

from tradeflow import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path + "/context-id"


class _Session:
    """Stands in for a SparkSession: only the attributes the folder logic reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_named_folder_is_used():
    fake = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://shared/cp"})
    assert session.checkpoint_root(fake) == "hdfs://shared/cp"
    assert session.run_dir(fake, "job").startswith("hdfs://shared/cp/tradeflow/job/")
    assert fake.sparkContext.getCheckpointDir() == "hdfs://shared/cp/context-id"


def test_cluster_without_folder_is_refused():
    with pytest.raises(ValueError):
        session.checkpoint_root(_Session("spark://cluster:7077"))


def test_local_session_gets_its_own_folder():
    fake = _Session("local[2]")
    root = session.checkpoint_root(fake)
    assert root.endswith("/context-id") and "tradeflow-" in root


def test_run_dirs_are_unique():
    fake = _Session("local[2]", {"spark.checkpoint.dir": "/shared"})
    assert session.run_dir(fake, "a") != session.run_dir(fake, "a")
