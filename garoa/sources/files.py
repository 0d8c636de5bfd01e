"""Hadoop FileSystem helpers for any storage that Spark can access."""

from __future__ import annotations

import re
from functools import cache
from urllib.parse import unquote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def length(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI as listed by Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not exist, but its parent directory must."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_hadoop_path_class(spark._jvm)(new_path)):
        raise OSError(f"could not rename {path} to {new_path}")


def read_bytes(spark: SparkSession, path: str, offset: int, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` bytes from a file, starting at ``offset``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(offset)
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its file system's scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in ``path``."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_path_class(spark._jvm)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _get_hadoop_path_class(jvm):
    return jvm.org.apache.hadoop.fs.Path
