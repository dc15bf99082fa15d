"""File listing and small text file I/O for any Hadoop-compatible file system (HDFS, object store or local disk)."""

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to ``folder``, that match a glob such as ``*/*.txt``."""
    fs, glob_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = fs.globStatus(glob_path) or []
    return sorted(
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    )


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the names, sizes and modification times of the files at ``paths``. Folders are listed non-recursively."""
    statuses = [
        status
        for fs, path in (resolve_hadoop_path(spark, path) for path in paths)
        for status in fs.listStatus(path)
    ]
    metadata = sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in statuses
    )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, *, overwrite: bool = True
) -> None:
    """Write a small UTF-8 file. Fails if the file exists and ``overwrite`` is false."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a hidden temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, target_path = resolve_hadoop_path(spark, path)
    if not fs.rename(resolve_hadoop_path(spark, temp_path)[1], target_path):
        raise OSError(f"could not publish {path}")
