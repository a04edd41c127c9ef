"""File system helpers built on the Hadoop FileSystem API, so any path Spark can read works."""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterable, Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions that Hadoop raises when reading a partially written file.
_INCOMPLETE_FILE_ERRORS = ("ChecksumException", "EOFException")


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def literal(path: str) -> str:
    """Escape glob characters in a path, for readers that treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def list_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the full path of each name that exists under `folder`."""
    fs, hadoop_path = resolve(spark, folder)
    return [
        f"{folder}/{name}"
        for name in names
        if fs.exists(hadoop_path.suffix(f"/{name}"))
    ]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `folder`."""
    fs, hadoop_path = resolve(spark, f"{literal(folder)}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
    )


def iter_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Lazily yield the path and size of each non-hidden file, recursing into subfolders."""
    fs, hadoop_path = resolve(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        child = status.getPath().toString()
        if not posixpath.basename(child).startswith(("_", ".")):
            yield from (
                [(child, status.getLen())]
                if status.isFile()
                else iter_files(spark, child)
            )


def count_parquet_row_groups(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve(spark, path)
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    return reader.readFooter(fs.getConf(), hadoop_path).getBlocks().size()


def read_json_metadata(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file. Return an empty dict if it is missing or partially written."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _INCOMPLETE_FILE_ERRORS:
            return {}
        raise
    finally:
        stream.close()


def write_json_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(metadata).encode()))
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist. Raise `OSError` on failure."""
    fs, hadoop_path = resolve(spark, path)
    try:
        succeeded = fs.mkdirs(hadoop_path)
    except Exception as error:
        raise OSError(f"cannot use {path} as a folder") from error
    if not succeeded:
        raise OSError(f"cannot use {path} as a folder")


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve(spark, source)
    if not fs.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on randomly named folders the caller just created."""
    fs, hadoop_path = resolve(spark, path)
    fs.delete(hadoop_path, True)
