"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cardsentry.storage import paths

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsentry-"))
    return sc.getCheckpointDir()


def _scratch_root(spark: SparkSession) -> str:
    return _active_scope.get() or f"{shared_folder(spark)}/cardsentry"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long-running jobs.

    DataFrames materialized inside the block cannot be used after it exits.
    """
    with paths.temporary_subfolder(spark, _scratch_root(spark)) as folder:
        token = _active_scope.set(folder)
        try:
            yield
        finally:
            _active_scope.reset(token)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write to Parquet and read back, to truncate lineage and give Spark accurate size stats."""
    folder = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(paths.escape_glob(folder))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the materialized DataFrame and an aggregate metric observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count."""
    return materialize_with_metric(rows, count("*"))
