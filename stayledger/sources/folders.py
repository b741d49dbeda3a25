"""Utilities for directories and small files on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from stayledger.session import scratch_path

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def literal_path(path: str) -> str:
    """Escape glob metacharacters in ``path`` so Spark readers treat it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a Hadoop glob pattern."""
    fs, path = _get_fs_and_path(spark, f"{literal_path(directory)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def require_folder(spark: SparkSession, directory: str) -> None:
    """Raise if ``directory`` does not exist, so a mistyped path is not treated as an empty directory."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        raise FileNotFoundError(f"There is no folder {directory}.")


def parse_partition_value(partition_dir: str) -> str:
    """Decode the value of a ``column=value`` partition directory. The null partition maps to an empty string."""
    value = partition_dir.rpartition("=")[2]
    return "" if value == NULL_PARTITION else unquote(value)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory within the same file system. ``target`` must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named temporary directory accessible to all executors, and delete it on exit."""
    temp_dir = scratch_path(spark, "temporary")
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


def write_small_file(spark: SparkSession, name: str, content: str | bytes) -> None:
    """Create a small file. An existing file is never overwritten."""
    fs, path = _get_fs_and_path(spark, name)
    with closing(fs.create(path, False)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)


def read_note(spark: SparkSession, name: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, path = _get_fs_and_path(spark, name)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_line(spark: SparkSession, name: str) -> str:
    """Return the first non-blank line of a text file. Reads only the start of the file, even if it is compressed."""
    (fs, path), jvm = _get_fs_and_path(spark, name), spark._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(path)
    with closing(fs.open(path)) as stream:
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(
                codec.createInputStream(stream) if codec else stream, "UTF-8"
            )
        )
        return next(
            (line for line in iter(reader.readLine, None) if line.strip()), ""
        ).removeprefix("\ufeff")


def _get_fs_and_path(spark: SparkSession, name: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``name`` via the JVM, since PySpark has no file system API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
