"""Tests for multi-table publishing and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from reliefledger.storage.files import ClusterPath
from reliefledger.storage.scratch import materialize, shared_root, staged
from tests.builders import project


def test_intermediate_results_are_staged_in_shared_directory(spark):
    scratch_root = urlsplit(str(ClusterPath(spark, shared_root(spark)))).path
    with staged(spark, spark.range(3), "test") as staged_df:
        staged_files = [Path(urlsplit(uri).path) for uri in staged_df.inputFiles()]
        materialized_df = materialize(staged_df, "test")
    assert all(
        file.is_relative_to(scratch_root) and not file.exists() for file in staged_files
    )
    assert materialized_df.count() == 3


def test_cluster_requires_configured_shared_directory():
    def make_fake_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        shared_root(make_fake_session({"spark.checkpoint.dir": "hdfs:///checkpoints"}))
        == "hdfs:///checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_fake_session({}))
