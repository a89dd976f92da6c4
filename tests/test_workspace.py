"""Where jobs keep their intermediate tables: the session's checkpoint folder."""

from __future__ import annotations

import os

import pytest

from employer_metrics.workspace import CHECKPOINT_DIR_KEY, checkpoint_root, run_folder


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self):
        self.checkpoint_dir = None

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """A stand-in exposing only the settings the workspace reads."""

    def __init__(self, **values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_uses_the_session_setting():
    session = _Session(**{CHECKPOINT_DIR_KEY: "hdfs://shared/checkpoints/", "spark.master": "yarn"})
    assert checkpoint_root(session) == "hdfs://shared/checkpoints"
    first, second = run_folder(session, "report"), run_folder(session, "report")
    assert first.startswith("hdfs://shared/checkpoints/employer-metrics/report-") and first != second


def test_local_session_without_setting_gets_its_own_folder():
    session = _Session(**{"spark.master": "local[2]"})
    root = checkpoint_root(session)
    assert os.path.isdir(root)
    assert session.conf.get(CHECKPOINT_DIR_KEY) == root == session.sparkContext.checkpoint_dir
    assert checkpoint_root(session) == root


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(**{"spark.master": "yarn"}))
