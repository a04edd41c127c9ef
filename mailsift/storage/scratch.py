"""Scratch storage for intermediate results, kept in a shared folder to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mailsift.storage import filesystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_temp_folder: ContextVar[str | None] = ContextVar("brief_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="mailsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path in the shared folder and delete anything written there on exit."""
    path = new_temp_path(spark, purpose)
    try:
        yield path
    finally:
        filesystem.remove_temp_folder(spark, path)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so recurring jobs do not accumulate them."""
    with temporary_folder(spark, "batch") as folder:
        token = _scoped_temp_folder.set(folder)
        try:
            yield
        finally:
            _scoped_temp_folder.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each write in the block completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, store it in the shared folder and truncate its lineage."""
    if _scoped_temp_folder.get():
        return write_and_reread(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_reread(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Prefer this to `materialize` in iterative algorithms.

    A checkpoint retains Spark's size estimate. Every join multiplies these estimates, and after
    about fifteen iterations they have so many digits that query planning takes minutes.
    """
    folder = _scoped_temp_folder.get()
    path = (
        f"{folder}/{uuid.uuid4().hex}"
        if folder
        else new_temp_path(rows.sparkSession, "step")
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(filesystem.literal(path))
