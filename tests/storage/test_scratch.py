"""Test the storage location and cleanup of materialized intermediate results."""

from __future__ import annotations

from functools import partial

import pytest

from cardsentry.session import run_parallel, tune_session
from cardsentry.storage import scratch
from tests.support import read_files


@pytest.fixture
def shared(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    return tmp_path


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df, count = scratch.materialize_with_count(spark.range(5))
    assert count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_materialize_requires_shared_storage_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.materialize(spark.range(1))


def test_scratch_scope_cleans_up_only_files_created_by_its_threads(spark, shared):
    scratch.materialize(spark.range(3))
    files_before = read_files(shared)
    with pytest.raises(ZeroDivisionError), scratch.scratch_scope(spark):
        run_parallel(spark, partial(scratch.materialize, spark.range(9)), lambda: 1 / 0)
    assert read_files(shared) == files_before


def test_tune_session_preserves_user_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.set(config_key, 0)
    tune_session(session)
    assert (session.conf.get(config_key), spark.conf.get(config_key)) == ("0", "16")
