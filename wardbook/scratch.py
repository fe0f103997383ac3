"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.filesystem import FilePath

# Per-process scratch directory. Nothing outside it is ever deleted.
_PROCESS_DIR_NAME = f"wardbook-{uuid4().hex}"
_scope: ContextVar[FilePath | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path that every executor can access.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on process exit.
    """
    base_dir = _scope.get()
    if base_dir is None:
        base_dir = FilePath(spark, _get_shared_dir(spark)) / _PROCESS_DIR_NAME
        base_dir.make_temporary_folder()
    return str(base_dir / f"{label}-{uuid4().hex[:12]}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit. Long-running jobs need this to free storage."""
    with FilePath(spark, scratch_path(spark, "scope")).borrowed_folder() as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    The copy truncates the lineage, survives executor loss, enables column pruning and gives the
    optimizer accurate size statistics. ``options`` are passed to the Parquet writer.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, label), **options)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch files."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_and_read_back(compute(), path)


def _write_and_read_back(df: DataFrame, path: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
