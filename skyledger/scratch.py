"""Checkpoint and materialize intermediate results so that they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from skyledger.errors import SkyledgerError
from skyledger.files import FileSystem
from skyledger.functions.expressions import Sql, named_columns

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CHECKPOINT_FOLDER_LOCK = threading.Lock()

# The thread-local Spark property that holds the path of the current `scratch_scope`.
_SCOPE = "skyledger.scratch"

# Maps each DataFrame returned by `materialize` to its scratch path.
_SCRATCH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to every executor.

    Only a local session may leave it unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _CHECKPOINT_FOLDER_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None or urlparse(configured_dir).path not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise SkyledgerError(
                    f"Set {CHECKPOINT_SETTING} to a folder that executors share"
                )
            sc.setCheckpointDir(_get_local_temp_folder().name)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or else the checkpoint folder."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE) or get_checkpoint_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block by this thread and its children.

    DataFrames are lazy and may depend on these tables, so write or collect them inside the block.
    """
    sc = spark.sparkContext
    parent = get_checkpoint_folder(spark)
    outer_scope = sc.getLocalProperty(_SCOPE)
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        sc.setLocalProperty(_SCOPE, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE, outer_scope)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated DataFrame to compute it once and truncate its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Sql
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `checkpoint` and collect aggregate metrics in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *named_columns(**metrics))),
        observation.get,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a large DataFrame to Parquet once and reload it, so readers get column pruning."""
    path = new_scratch_path(rows.sparkSession, "table")
    materialized_df = _write_and_reload(rows, path)
    _SCRATCH_PATHS[materialized_df] = path
    return materialized_df


def discard(materialized_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `materialize`. It must not be read again."""
    path = _SCRATCH_PATHS.pop(materialized_df)
    FileSystem(materialized_df.sparkSession, path).remove_own(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Sql
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialize` and collect aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *named_columns(**metrics))),
        observation.get,
    )


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of the block and delete its files on exit."""
    parent = get_checkpoint_folder(rows.sparkSession)
    with FileSystem(rows.sparkSession, parent).temporary_folder(parent) as folder:
        yield _write_and_reload(rows, f"{folder}/table")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="skyledger-", ignore_cleanup_errors=True)
