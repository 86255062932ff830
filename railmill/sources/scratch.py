"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from railmill.sources import files

_WORKSPACE: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the innermost :func:`workspace`, or else in the shared folder."""
    return _unique_path(_WORKSPACE.get() or get_shared_folder(spark), prefix)


def materialise(df: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a :func:`new_scratch_path` and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives
    downstream steps column pruning and accurate size statistics. For ``compact``, see
    :func:`build_writer`.
    """
    return _stored(df, new_scratch_path(df.sparkSession, "step"), compact)


def build_writer(df: DataFrame, compact: bool) -> DataFrameWriter:
    """Return a writer for Parquet output, using zstd compression if ``compact`` is set.

    Use ``compact`` only for bulk data, because Spark chooses broadcast joins based on file size.
    """
    return df.write.option("compression", "zstd") if compact else df.write


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope :func:`new_scratch_path` to a temporary folder that is deleted on exit.

    Yields a function that persists a result to the enclosing workspace, or else the shared folder.
    """
    parent_folder = _WORKSPACE.get() or get_shared_folder(spark)
    with files.temporary_folder(spark, parent_folder) as folder:
        token = _WORKSPACE.set(folder)
        try:
            yield lambda df: _stored(df, _unique_path(parent_folder, "result"))
        finally:
            _WORKSPACE.reset(token)


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def _stored(df: DataFrame, path: str, compact: bool = False) -> DataFrame:
    build_writer(df, compact).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
