"""Tests that intermediate results go to the shared checkpoint directory and each job cleans up only its own."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize, get_scratch_root, scratch_scope


def get_storage_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_removes_only_data_written_by_itself_and_its_threads(spark):
    outer_dir = get_storage_dir(materialize(spark.range(3)))
    with scratch_scope():
        inner_dirs = [
            get_storage_dir(df)
            for df in run_in_parallel(spark, [lambda: materialize(spark.range(3))] * 2)
        ]
        assert all(path.exists() for path in inner_dirs)
    assert outer_dir.exists() and not any(path.exists() for path in inner_dirs)
    assert outer_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock(conf={})
    cluster_session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
