"""File utilities for any Hadoop-compatible file system."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def split_path(path: str) -> tuple[str, str]:
    parent, name = posixpath.split(os.fspath(path).rstrip("/"))
    return parent or ".", name


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, src_path = _get_fs_and_path(spark, path)
    _, dst_path = _get_fs_and_path(spark, new_path)
    if fs.exists(dst_path):
        raise FileExistsError(f"{new_path} was written by another run")
    fs.mkdirs(dst_path.getParent())
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {path} to {new_path}")
    # If a concurrent run created the destination after the check, Hadoop nests the source in it.
    if fs.isDirectory(dst_path) and exists(spark, f"{new_path}/{src_path.getName()}"):
        raise FileExistsError(f"{new_path} was written by another run")


def swap_folder(spark: SparkSession, new: str, path: str, retired: str) -> None:
    """Move ``new`` to ``path``, archiving any existing folder as ``retired``.

    Idempotent: a retry completes an interrupted swap and is a no-op after a completed one.
    """
    target_exists = exists(spark, path)
    if exists(spark, new):
        if target_exists:
            rename(spark, path, retired)
        rename(spark, new, path)


def merge_into(spark: SparkSession, new: str, folder: str) -> None:
    """Recursively move files from ``new`` into ``folder``, preserving relative paths."""
    for name in list_names(spark, new):
        move = merge_into if exists(spark, f"{folder}/{name}") else rename
        move(spark, f"{new}/{name}", f"{folder}/{name}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden path under ``parent`` and delete it recursively on exit."""
    folder = f"{parent}/_work-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging folder and rename it to ``parent/name`` if the block succeeds.

    The output becomes visible atomically, and existing data is never overwritten.
    """
    with temporary_folder(spark, parent) as staging_folder:
        yield staging_folder
        rename(spark, staging_folder, f"{parent}/{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
