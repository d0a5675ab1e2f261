"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shiftbook.errors import ShiftbookError
from shiftbook.sources.filesystem import escape_glob, get_filesystem_and_path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under the shared folder that `spark.checkpoint.dir` names.

    Results are read lazily from here, so they are not removed afterwards; give the shared folder
    a retention rule.
    """
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/shiftbook/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to scratch storage and read them back.

    This computes them once, truncates their lineage in a way that survives executor loss, and gives
    the planner accurate size statistics.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized_for_now(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a large DataFrame for a `with` block and delete its scratch directory on exit."""
    path = new_scratch_path(rows.sparkSession, label)
    stored_df = _write_and_read(rows, path)
    try:
        yield stored_df
    finally:
        fs, fs_path = get_filesystem_and_path(rows.sparkSession, path)
        fs.delete(fs_path, True)


def materialize_with_count(
    rows: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, int]:
    """Materialize rows and count those matching `condition` during the same write."""
    observation = Observation()
    stored_df = materialize(
        rows.observe(observation, F.count_if(condition).alias("rows")), label
    )
    return stored_df, observation.get["rows"]


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, "errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ShiftbookError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="shiftbook-")
