"""Tests for choosing the directory for intermediate results, using mock sessions and placeholder paths."""

from unittest.mock import Mock

import pytest

from moundwatch.session import get_shared_folder


def make_mock_session(master: str, settings: dict[str, str]) -> Mock:
    return Mock(
        conf=settings,
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
    )


def test_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "spark://example:7077"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, {}))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(make_mock_session("local[2]", {})).startswith(
        str(tmp_path)
    )
